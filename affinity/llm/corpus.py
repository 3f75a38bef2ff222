"""Shared Spark helpers for input tables, row keys and training samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    isnotnull,
    isnull,
    struct,
    xxhash64,
)

from affinity.functions.numeric import deterministic_uniform
from affinity.plans.joins import skew_join
from affinity.plans.parallel import ensure_parallelism
from affinity.plans.staging import release, stage
from affinity.sources.tables import read_parquet, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

NUM_FOLDS = 5
SEED = 42


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def in_fold(fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``NUM_FOLDS`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    # Cast to the exact type of a staged key so that joining against one needs no extra shuffle.
    key = struct(isnull("doc_id"), "doc_id", xxhash64("text"))
    return key.cast("struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_keyed_structs(docs: DataFrame) -> DataFrame:
    """Return ``(row, document)``: the row key, and all columns in a struct to avoid temporary column collisions."""
    return docs.select(row_key().alias("row"), struct("*").alias("document"))


def balanced_sample(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample and stage at most ``max_rows`` distinct examples, roughly balanced by ``label`` where class sizes allow.

    Sampling depends only on row values, so it is independent of partitioning and duplicates count once.
    Rows with a null label are dropped. Sorting by the added ``place`` column interleaves the labels.
    """
    labeled = examples.filter(isnotnull("label")).withColumn(
        "draw", deterministic_uniform(*examples.columns, seed=SEED)
    )
    draws = stage(labeled.select("label", "draw").distinct())
    with_counts = skew_join(
        draws, draws.groupBy("label").agg(count("*").alias("rows")), "label"
    )
    ranked = with_counts.select(
        "label", "draw", (col("draw") * col("rows")).alias("place")
    )
    sample_keys = (
        ranked.filter(col("place") < max_rows).orderBy("place", "label").limit(max_rows)
    )
    sample = stage(
        labeled.join(broadcast(sample_keys), ["label", "draw"]).drop("draw").distinct()
    )
    release(draws)
    return sample
