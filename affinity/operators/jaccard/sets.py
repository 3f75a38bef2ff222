"""Build sets in long format and compute their pairwise intersection sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least

from affinity.operators.product.kernel import Shortlist, Sums
from affinity.operators.product.plan import ProductSide, sparse_product
from affinity.plans.joins import JoinSize, skew_join, tiled_join
from affinity.plans.staging import stage


def build_sets(
    df: DataFrame, entity_col: str, member_col: str, min_size: int = 0
) -> DataFrame:
    """Stage the distinct ``(entity, member, size)`` rows of all sets with at least ``min_size`` members."""
    non_null = df.filter(col(entity_col).isNotNull() & col(member_col).isNotNull())
    return with_set_sizes(
        non_null.select(entity_col, member_col).toDF("entity", "member").distinct(),
        min_size,
    )


def with_set_sizes(members: DataFrame, min_size: int = 0) -> DataFrame:
    """Like :func:`build_sets`, but for ``(entity, member)`` rows that are already deduplicated."""
    sizes = (
        members.groupBy("entity")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    return stage(skew_join(members, sizes, "entity"))


def alias_pair_side(
    entities: DataFrame, side: str, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Rename ``entity`` to ``side`` (``a`` or ``b``) and prefix other columns with it, except for ``join_keys``."""
    aliases = {"entity": side, **{key: key for key in join_keys}}
    return entities.toDF(
        *(aliases.get(column, f"{side}_{column}") for column in entities.columns)
    )


def pair_up(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Join two entity DataFrames as sides ``a`` and ``b``."""
    return tiled_join(
        alias_pair_side(left, "a", join_keys),
        alias_pair_side(right, "b", join_keys),
        join_keys,
    )


def shared_members(
    left: DataFrame,
    right: DataFrame,
    shortlist: Shortlist,
    attribute_cols: Sequence[str] = ("size",),
    sums: Sums | None = None,
    size: JoinSize | None = None,
) -> DataFrame:
    """Compute the ``sparse_product`` of two set tables. ``matches`` counts the members shared by ``a`` and ``b``."""
    a, b = (
        ProductSide(
            alias_pair_side(sets, side, ["member"]),
            side,
            [f"{side}_{column}" for column in attribute_cols],
        )
        for side, sets in (("a", left), ("b", right))
    )
    return sparse_product(a, b, ["member"], shortlist, sums, size)


def jaccard_columns(overlap: Column, size_sum: Column) -> list[Column]:
    """Build the ``i``, ``u`` and ``ji`` columns from the intersection size and the sum of the two set sizes."""
    overlap = overlap.cast("bigint")
    union_size = size_sum - overlap
    return [
        overlap.alias("i"),
        union_size.alias("u"),
        (overlap / union_size).alias("ji"),
    ]


def pair_size_sum() -> Column:
    """Return the sum of a pair's two set sizes."""
    return col("a_size") + col("b_size")


def passes_size_filter(threshold: float) -> Column:
    """Check whether a pair's set sizes are close enough for its Jaccard index to reach the threshold."""
    return least("a_size", "b_size") / greatest("a_size", "b_size") >= threshold
