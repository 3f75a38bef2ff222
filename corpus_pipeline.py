"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is materialized as
Parquet on the cluster's shared storage and read back, so losing an executor only requires retrying its running tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from affinity.cli import main
from affinity.llm.corpus import read_table
from affinity.llm.decontamination.matching import drop_contaminated
from affinity.llm.language_id import fit_language_classifier, filter_by_language
from affinity.llm.near_duplicates.groups import drop_near_duplicates
from affinity.llm.packing.sequences import pack_documents, explode_pieces
from affinity.llm.secrets.labelling import label_findings
from affinity.llm.secrets.scanner import fit_scanner, redact_documents
from affinity.plans.parallel import ensure_parallelism
from affinity.plans.staging import release, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep the documents whose language it recognises.

    Texts that are null or empty, contain no letters or match no language are dropped. A row's own ``lang`` may be null
    or wrong and is left unchanged. Duplicate rows are kept or dropped together. With no labels, the result is empty.
    """
    docs = _select_document_columns(docs)
    return filter_by_language(docs, fit_language_classifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to exactly one row, keeping the smallest ID (nulls last).

    All texts that are null or contain no words form a single group.
    """
    return drop_near_duplicates(_select_document_columns(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or with different slot values.

    Each row is checked independently by its text, even if IDs are null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[REDACTED]`` and update ``n_chars``. No rows are dropped, and clean rows are unchanged."""
    docs = _select_document_columns(docs)
    redacted = redact_documents(
        docs.withColumn("original", col("text")), fit_scanner(label_findings(docs))
    )
    n_chars = when(col("text") != col("original"), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop("original")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each chunk with its position and token IDs.

    A null or empty text yields only the end token, and duplicate rows are packed separately.
    """
    return explode_pieces(pack_documents(_select_document_columns(docs)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each intermediate table is released once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        result = stage(transform(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_COLUMNS`` and ensure enough parallelism.

    Every stage drops extra columns and returns no rows for empty input.
    """
    return ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))


if __name__ == "__main__":
    main(functions={"run": run})
