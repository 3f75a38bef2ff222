"""CLI entry point for ``python -m affinity`` and ``spark-submit``."""

from affinity.cli import main

if __name__ == "__main__":
    main()
