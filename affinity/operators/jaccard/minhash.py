"""Approximate similarity join using MinHash LSH banding, for dense data where most sets overlap."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, xxhash64

from affinity.operators.jaccard.pairs import score_pairs
from affinity.operators.jaccard.sets import pair_up, passes_size_filter
from affinity.operators.jaccard.strong import strong_pairs
from affinity.plans.joins import filter_by_keys, skew_join
from affinity.plans.staging import stage

HASHES_PER_BAND = 3
BANDS_PER_AGGREGATE = 8

HOT_BUCKET_SIZE = 500


def find_similar_pairs_lsh(
    sets: DataFrame,
    threshold: float,
    miss_rate: float = 0.002,
    crowded_bucket: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Find pairs with ``a < b`` and ``ji >= threshold``, with a false negative probability of at most ``miss_rate``.

    Two sets become candidates if all MinHash values in a band match, which always holds for identical sets.
    Candidates are then scored exactly, so there are no false positives. The result is deterministic.

    Buckets with more than ``crowded_bucket`` sets use the exact threshold join instead of generating all pairs.
    This finds every qualifying pair in the bucket, and can only add true positives.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError(
            "the threshold and the miss rate must lie strictly between 0 and 1"
        )
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-(threshold**HASHES_PER_BAND)))
    bucketed = _compute_lsh_buckets(sets, n_bands)
    shared_buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    bucketed = stage(skew_join(bucketed, shared_buckets, "bucket"))

    is_hot_bucket = col("count") > crowded_bucket
    regular = bucketed.filter(~is_hot_bucket).drop("count")
    hot = bucketed.filter(is_hot_bucket).select("entity")
    candidates = pair_up(regular, regular, ["bucket"]).filter(
        (col("a") < col("b")) & passes_size_filter(threshold)
    )
    pairs = score_pairs(sets, candidates.select("a", "b").distinct()).filter(
        col("ji") >= threshold
    )
    if hot.isEmpty():
        return pairs
    return pairs.union(
        strong_pairs(stage(filter_by_keys(sets, "entity", hot.distinct())), threshold)
    ).distinct()


def _compute_lsh_buckets(sets: DataFrame, n_bands: int) -> DataFrame:
    """Return ``(entity, size, bucket)`` for at least ``n_bands`` bands, hashing each band's MinHash values to a bucket.

    Bands are processed in batches, because a single aggregate over all of them is too large for the JVM to compile.
    """
    batches = explode(
        sequence(lit(1), lit(math.ceil(n_bands / BANDS_PER_AGGREGATE)))
    ).alias("batch")
    hashed = sets.select("*", batches).withColumn("hash", xxhash64("batch", "member"))
    minhashes = [
        F.min(xxhash64("hash", lit(seed)))
        for seed in range(BANDS_PER_AGGREGATE * HASHES_PER_BAND)
    ]
    buckets = array(
        *(
            xxhash64(*minhashes[band::BANDS_PER_AGGREGATE])
            for band in range(BANDS_PER_AGGREGATE)
        )
    )
    signatures = stage(
        hashed.groupBy("entity", "size", "batch").agg(buckets.alias("buckets"))
    )
    return signatures.select("entity", "size", explode("buckets").alias("bucket"))
