"""Feature extraction for stays: the first value of each item, and whether every event has a caregiver ID.

Training and prediction share the same extraction. It produces sparse *records* ``(hadm_id, los, cgid_flag,
features)``, where ``features`` lists the stay's items with their first ``valuenum``, as in a score request.
:func:`feature_values` converts a record to a dense vector for a given list of items.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from affinity.charts.windows import (
    WINDOW_HOURS,
    deduplicate_events,
    earliest_reading,
    filter_first_window,
)
from affinity.functions.arrays import constant_array, let
from affinity.functions.numeric import finite
from affinity.functions.times import hours_between
from affinity.plans.joins import skew_join
from affinity.plans.staging import stage

LABEL = "los"
CAREGIVER_FLAG = "cgid_flag"

MAX_FEATURES = 50_000
"""Default limit on the items in a dense record. The item list is part of the model, so it is held in memory."""

ITEMS_PER_PAGE = 1_000


def collect_features(
    features_df: DataFrame, max_features: int = MAX_FEATURES
) -> list[Row]:
    """Collect a table with one row per ``itemid`` in lexicographic order. Raise if it exceeds ``max_features`` items."""
    rows = features_df.orderBy("itemid").limit(max_features + 2).collect()
    if sum(row.itemid is not None for row in rows) > max_features:
        raise ValueError(
            f"the events have over {max_features} items, too many for one record; raise max_features"
        )
    return rows


def build_stay_records(events: DataFrame) -> DataFrame:
    """Build and stage one record per stay, plus one with a null ``hadm_id`` for events outside any stay.

    Events are pre-aggregated by stay and item, so a record holds one entry per item regardless of the length of
    stay. Each entry also carries the sum and count of its finite values, which are used to compute item means.
    """
    value = finite(col("valuenum")).alias("valuenum")
    has_cgid = col("cgid").isNotNull().alias("has_cgid")
    readings = deduplicate_events(
        events, "hadm_id", "itemid", "charttime", value, has_cgid
    )
    stay_item_stats = readings.groupBy("hadm_id", "itemid").agg(
        earliest_reading()["valuenum"].alias("valuenum"),
        F.sum("valuenum").alias("value_sum"),
        count("valuenum").alias("n_values"),
        F.min("charttime").alias("first_time"),
        F.max("charttime").alias("last_time"),
        bool_and("has_cgid").alias("has_cgid"),
    )
    records = stay_item_stats.groupBy("hadm_id").agg(
        hours_between(F.min("first_time"), F.max("last_time")).alias(LABEL),
        bool_and("has_cgid").cast("int").alias(CAREGIVER_FLAG),
        collect_list(struct("itemid", "valuenum", "value_sum", "n_values")).alias(
            "features"
        ),
    )
    return stage(records)


def summarize_features(records: DataFrame) -> DataFrame:
    """Compute the :class:`FeatureSummary` fields per ``itemid``. The null ``itemid`` row is for the caregiver flag."""
    flags = records.select(
        "hadm_id", col(CAREGIVER_FLAG).cast("double").alias("valuenum")
    )
    entries = records.select("hadm_id", inline("features")).unionByName(
        flags, allowMissingColumns=True
    )
    observed_value = when(col("hadm_id").isNotNull(), col("valuenum"))
    return entries.groupBy("itemid").agg(
        try_divide(F.sum("value_sum"), F.sum("n_values")).alias("mean"),
        count(observed_value).alias("n_own"),
        F.min(observed_value).alias("low"),
        F.max(observed_value).alias("high"),
    )


def build_long_matrix(records: DataFrame) -> DataFrame:
    """Build a long-format matrix: one row per stay and item, with its ``feature_value`` and an ``imputed`` flag.

    To support any number of items, they are hashed into pages of bounded size. Each stay is joined to every page
    to find its missing items.
    """
    items = summarize_features(records).filter(col("itemid").isNotNull())
    items = stage(items.select("itemid", coalesce("mean", lit(0.0)).alias("valuenum")))
    n_pages = max(math.ceil(items.count() / ITEMS_PER_PAGE), 1)
    pages = items.groupBy(pmod(F.hash("itemid"), n_pages).alias("page")).agg(
        collect_list("itemid").alias("items")
    )

    observed_features = F.filter(
        "features", lambda entry: entry["valuenum"].isNotNull()
    ).alias("own")
    stay_cols = ["hadm_id", LABEL, CAREGIVER_FLAG]
    stays = records.filter(col("hadm_id").isNotNull()).select(
        *stay_cols, observed_features
    )
    stay_pages = skew_join(
        stays.withColumn("page", explode(sequence(lit(0), lit(n_pages - 1)))),
        pages,
        "page",
    )
    missing = stay_pages.select(
        *stay_cols, explode(array_except("items", "own.itemid")).alias("itemid")
    )
    imputed = skew_join(missing, items, "itemid").withColumn("imputed", lit(True))
    observed = stays.select(*stay_cols, inline("own")).withColumn("imputed", lit(False))
    matrix = (
        observed.select(*imputed.columns)
        .union(imputed)
        .withColumnRenamed("valuenum", "feature_value")
    )
    return matrix.select(
        "hadm_id", "itemid", "feature_value", "imputed", LABEL, CAREGIVER_FLAG
    )


def _first_value_by_item() -> Column:
    """Map each item in a record to the value of its first entry. The array is searched only if it has duplicates."""
    item_ids = col("features.itemid")
    values = col("features.valuenum")

    def build_map(distinct_ids: Column) -> Column:
        first_values = transform(
            distinct_ids,
            lambda item: get(values, (array_position(item_ids, item) - 1).cast("int")),
        )
        return map_from_arrays(
            distinct_ids,
            when(array_size(distinct_ids) == array_size(item_ids), values).otherwise(
                first_values
            ),
        )

    return let(
        array_distinct(array_compact(coalesce(item_ids, constant_array([], "string")))),
        build_map,
    )


def feature_values(fill_values: Mapping[str, float]) -> Column:
    """Build a dense vector: one value per item in ``fill_values``, imputed if missing, then the caregiver flag."""
    fill_map = map_from_arrays(
        constant_array(fill_values.keys(), "string"),
        constant_array(fill_values.values(), "double"),
    )
    # map_zip_with uses a hash table and emits the first map's keys first, preserving their order.
    merged = map_zip_with(
        fill_map,
        _first_value_by_item(),
        lambda _, fill_value, observed: coalesce(finite(observed), fill_value),
    )
    return concat(
        F.slice(map_values(merged), 1, len(fill_values)),
        F.array(col(CAREGIVER_FLAG).cast("double")),
    )


def explode_features(feature_names: list[str], **arrays: str) -> Column:
    """Explode parallel arrays into one row per ``feature``, naming each output column after its keyword argument."""
    columns = (col(array).alias(name) for name, array in arrays.items())
    return inline(
        arrays_zip(constant_array(feature_names, "string").alias("feature"), *columns)
    )


@dataclass(frozen=True)
class FeatureSummary:
    """A feature's mean over all events, and the count and range of its observed per-stay values."""

    mean: float | None
    n_own: int
    low: float | None
    high: float | None

    @property
    def stand_in(self) -> float:
        """The imputation value for stays missing this feature: the mean, or 0.0 if there is none."""
        return 0.0 if self.mean is None else self.mean


@dataclass(frozen=True)
class StayFeatures:
    """Stay records with summary statistics for each item, in lexicographic order, and for the caregiver flag."""

    records: DataFrame
    items: dict[str, FeatureSummary]
    flag: FeatureSummary

    @classmethod
    def summarize(cls, records: DataFrame, max_features: int = MAX_FEATURES) -> Self:
        """Compute imputation and scaling statistics in one pass over the output of :func:`build_stay_records`."""
        rows = collect_features(summarize_features(records), max_features)
        summaries = {itemid: FeatureSummary(*stats) for itemid, *stats in rows}
        flag = summaries.pop(None, FeatureSummary(None, 0, None, None))
        return cls(records.filter(col("hadm_id").isNotNull()), summaries, flag)

    @property
    def n_stays(self) -> int:
        """The number of stay records."""
        return self.flag.n_own

    @property
    def fill(self) -> dict[str, float]:
        """The imputation value for each item."""
        return {item: summary.stand_in for item, summary in self.items.items()}

    def dense(self) -> DataFrame:
        """Return ``(hadm_id, los, values)`` for every stay, where ``values`` is the dense feature vector."""
        return self.records.select(
            "hadm_id", LABEL, feature_values(self.fill).alias("values")
        )

    def wide(self) -> DataFrame:
        """Return one row per stay with an ``item_<itemid>`` column for every item, in lexicographic order."""
        item_cols = (
            col("values")[index].alias(f"item_{item}")
            for index, item in enumerate(self.items)
        )
        dense = self.records.withColumn("values", feature_values(self.fill))
        return dense.select("hadm_id", *item_cols, CAREGIVER_FLAG, LABEL)


def extract_features(
    events: DataFrame,
    window_hours: int = WINDOW_HOURS,
    max_features: int = MAX_FEATURES,
) -> StayFeatures:
    """Extract stay features from each patient's first window. ``los`` is the time span of a stay's events in it.

    A dense record includes every item, so exceeding ``max_features`` raises an error instead of dropping items.
    """
    return StayFeatures.summarize(
        build_stay_records(filter_first_window(events, window_hours)), max_features
    )
