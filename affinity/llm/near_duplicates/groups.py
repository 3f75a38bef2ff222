"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from affinity.llm.corpus import row_key, to_keyed_structs
from affinity.llm.near_duplicates.links import build_hamming_edges
from affinity.llm.near_duplicates.simhash import SHINGLE_WORDS, simhash
from affinity.operators.graph import connected_components, get_nodes
from affinity.operators.ranking import top_k
from affinity.plans.joins import skew_join
from affinity.plans.staging import release, stage

MAX_DISTANCE = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, where ``component_id`` is the group's smallest id.

    Null texts and texts without words have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. A row with a null id is assigned to its group but is ignored when choosing ``component_id``, which is
    null only if every id in the group is null. Empty input returns no rows.
    """
    fingerprinted = _fingerprint_rows(docs, shingle_words)
    grouped = skew_join(
        fingerprinted,
        _find_group_representatives(fingerprinted, max_distance),
        "fingerprint",
    )
    return grouped.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    A row with a null id is kept only if its group has no non-null id. Ties on id are broken by row contents.
    """
    fingerprinted = _fingerprint_rows(docs, shingle_words)
    keys_to_keep = (
        _find_group_representatives(fingerprinted, max_distance)
        .filter("leads")
        .select(col("leader").alias("row"))
    )
    release(fingerprinted)
    tiebreaker = col("document").dropFields("text").cast("string")
    deduplicated = top_k(to_keyed_structs(docs), [tiebreaker], 1, per=["row"])
    return deduplicated.join(keys_to_keep, "row", "left_semi").select("document.*")


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        docs.select(
            row_key().alias("row"), simhash("text", shingle_words).alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's smallest row key (``leader``).

    ``leads`` is true for the fingerprint of that representative row.
    """
    min_keys = stage(
        fingerprinted.groupBy("fingerprint").agg(F.min("row").alias("first"))
    )
    edges = build_hamming_edges(min_keys, max_distance)
    components = connected_components(get_nodes(edges), edges).select(
        col("node").alias("fingerprint"), "component"
    )
    members = stage(
        min_keys.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    release(min_keys, edges)
    joined = skew_join(
        members,
        members.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    return joined.select(
        "fingerprint", "leader", (col("first") == col("leader")).alias("leads")
    )
