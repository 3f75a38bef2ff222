"""CLI entry point for the corpus queries: ``python -m affinity.llm QUERY DATA_DIR``."""

from affinity.cli import main, discover_queries
from affinity.llm import queries

if __name__ == "__main__":
    main(functions=discover_queries(queries))
