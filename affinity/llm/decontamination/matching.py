"""Detect benchmark contamination by joining on hashed template windows and validating slot consistency."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    greatest,
    initcap,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from affinity.llm.corpus import row_key, to_keyed_structs
from affinity.llm.decontamination.templates import (
    NAME,
    is_slot,
    tokenize_variants,
    build_template,
)
from affinity.plans.joins import sized_join, skew_join
from affinity.plans.staging import release, stage

MAX_SLOT_SHARE = 2 / 3
"""Passages above this slot ratio must match verbatim, since they would otherwise match any list of names or numbers."""


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` tokens or a ``min_coverage`` fraction of
    the item. Items shorter than a window must match in full, and items shorter than ``min_item_tokens`` are skipped as
    too generic. Windows with changed slot values count only if their passage scores at least ``min_consistency``.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_item_tokens: int = 4
    min_consistency: float = 0.9


def find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return a staged DataFrame with one row per distinct document and matching benchmark item ``(item_id, text)``.

    The columns are ``row`` (the document key), ``item_id``, ``matched_tokens``, ``coverage`` (the fraction of the item
    matched) and ``changed_slots`` (how many of the item's numbers, names and units differ in the document).

    Matching ignores case, punctuation and whitespace. Texts with multi-word names or numbers are tokenized both word
    by word and with each compound as a single slot, and the variant with the highest coverage is used. Item windows
    are broadcast when there are few enough, in which case only matches are shuffled. Null and empty texts never match,
    and duplicate items count once.
    """
    if not 1 <= rule.min_item_tokens <= rule.window:
        raise ValueError(
            "the shortest item must have between one token and a window of them"
        )
    item_windows = stage(_build_item_windows(benchmark, rule))
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    ) or [rule.window]
    canonical_df = _canonicalize(docs.select(row_key().alias("row"), "text"))
    doc_windows = _build_token_windows(
        canonical_df.withColumn("width", explode(lit(widths)))
    )
    doc_windows = doc_windows.select(
        "row", "reading", "key", "start", col("values").alias("doc_values")
    )
    lookup_df = item_windows.withColumnsRenamed(
        {"start": "item_start", "reading": "item_reading"}
    )
    hits = sized_join(doc_windows, lookup_df, "key", weight=col("width") / 2)
    matches = stage(
        _select_best_matches(_filter_by_coverage(_merge_hits_into_passages(hits), rule))
    )
    release(item_windows)
    return matches


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match from :func:`find_matches` for each row.

    The best match has the highest coverage, with ties broken by the smallest item ID. Clean rows get a null
    ``item_id`` and zero metrics. Duplicate rows and null IDs are preserved, and each row is evaluated on its own text.
    An empty benchmark flags no rows.
    """
    metric_cols = ["matched_tokens", "coverage", "changed_slots"]
    best_match = min_by(
        struct("item_id", *metric_cols),
        struct(-col("coverage"), "item_id", *metric_cols),
    )
    matches = find_matches(docs, benchmark, rule)
    summary_df = matches.groupBy("row").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    joined_df = skew_join(
        docs.select(row_key().alias("row")), summary_df, "row", "left"
    )
    flagged_df = joined_df.select(
        "row.doc_id", isnotnull("n_items").alias("contaminated"), "n_items", "best.*"
    )
    return flagged_df.fillna(0, ["n_items", *metric_cols])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, preserving all columns."""
    contaminated_keys = find_matches(docs, benchmark, rule).select("row").distinct()
    return sized_join(
        to_keyed_structs(docs), contaminated_keys, "row", "left_anti"
    ).select("document.*")


def _canonicalize(texts: DataFrame) -> DataFrame:
    """Explode ``text`` by tokenization variant, adding a 0-based ``reading``, ``template`` and lowercase ``values``."""
    tokenized_df = texts.select(
        "*", posexplode(tokenize_variants("text")).alias("reading", "tokens")
    ).drop("text")
    lowercased_df = tokenized_df.withColumn(
        "values", transform("tokens", lambda token: lower(token))
    )
    return lowercased_df.withColumn(
        "template", build_template("tokens", "values")
    ).drop("tokens")


def _build_token_windows(canonical_df: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens.

    Each window has a 1-based ``start``, a ``template``, ``values`` and a join ``key``. The key is the hash of the
    template, or of the values if the window contains only slots.
    """
    max_offset = size("template") - col("width")
    starts_df = canonical_df.withColumn(
        "start", explode(when(max_offset >= 0, sequence(lit(1), max_offset + 1)))
    )
    windows_df = starts_df.withColumn("template", F.slice("template", "start", "width"))
    values = F.slice("values", "start", "width")
    join_key = when(is_slot(array_min("template")), xxhash64(values)).otherwise(
        xxhash64("template")
    )
    return windows_df.withColumns({"key": join_key, "values": values})


def _build_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Build windows for each benchmark item and its case variants, since name detection is case-sensitive.

    In title case every word looks like a name, so that variant is flagged as ``titled`` and its names must not change.
    """
    item = struct("item_id", xxhash64("text").alias("text_hash"))
    cased_df = benchmark.select(
        item, lit(False), explode(array("text", lower("text"), upper("text")))
    )
    variants_df = cased_df.union(
        benchmark.select(item, lit(True), initcap("text"))
    ).toDF("item", "titled", "text")
    canonical_df = _canonicalize(variants_df).filter(
        ~col("titled") | (col("reading") == 0)
    )
    items = canonical_df.withColumn("item_tokens", size("template"))
    width = greatest(least("item_tokens", lit(rule.window)), lit(rule.min_item_tokens))
    return _build_token_windows(items.withColumn("width", width)).distinct()


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge windows that align an item at the same document offset. Collected sets are bounded by the item length."""
    tokens = arrays_zip("template", "values", "doc_values")
    has_changed_name = exists(
        tokens,
        lambda token: (token["template"] == NAME)
        & (token["values"] != token["doc_values"]),
    )
    aligned_df = hits.select(
        "row",
        "item",
        struct("reading", "item_reading").alias("readings"),
        "item_tokens",
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        (col("values") == col("doc_values")).alias("is_verbatim"),
        posexplode(when(~(col("titled") & has_changed_name), tokens)).alias(
            "at", "token"
        ),
    )
    position = col("item_start") + col("at")
    kind = col("token.template")
    item_value = col("token.values").alias("was")
    doc_value = col("token.doc_values").alias("is")
    slot = struct(position.alias("position"), kind.alias("kind"), item_value, doc_value)
    return aligned_df.groupBy("row", "item", "readings", "shift").agg(
        F.max("item_tokens").alias("item_tokens"),
        collect_set(position).alias("positions"),
        collect_set(when(col("is_verbatim"), position)).alias("verbatim_positions"),
        collect_set(when(is_slot(kind), slot)).alias("slots"),
    )


def _score_slot_consistency(slots: Column) -> Column:
    """Return 1 minus the conflicts per slot. Conflicts are one-to-many value mappings and many-to-one name mappings."""

    def count_distinct(array_col: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    array_col, lambda slot: concat_ws(" ", *(slot[f] for f in fields))
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    one_to_many = count_distinct(slots, "was", "is") - count_distinct(slots, "was")
    many_to_one = count_distinct(name_slots, "was", "is") - count_distinct(
        name_slots, "is"
    )
    return 1 - (one_to_many + many_to_one) / greatest(size(slots), lit(1))


def _filter_by_coverage(passages: DataFrame, rule: MatchRule) -> DataFrame:
    is_specific = size("slots") <= MAX_SLOT_SHARE * size("positions")
    is_consistent = is_specific & (
        _score_slot_consistency(col("slots")) >= rule.min_consistency
    )
    n_changed_slots = size(F.filter("slots", lambda slot: slot["was"] != slot["is"]))
    validated_df = passages.withColumn("is_consistent", is_consistent).withColumns(
        {
            "positions": when(col("is_consistent"), col("positions")).otherwise(
                col("verbatim_positions")
            ),
            "changed": when(col("is_consistent"), n_changed_slots).otherwise(0),
        }
    )
    coverage_df = (
        validated_df.select(
            "row",
            "item",
            "readings",
            "item_tokens",
            "changed",
            explode("positions").alias("position"),
        )
        .groupBy("row", "item", "readings")
        .agg(
            size(collect_set("position")).alias("matched_tokens"),
            (size(collect_set("position")) / F.max("item_tokens")).alias("coverage"),
            F.max("changed").alias("changed_slots"),
        )
    )
    meets_threshold = (col("matched_tokens") >= rule.min_tokens) | (
        col("coverage") >= rule.min_coverage
    )
    return coverage_df.filter(meets_threshold)


def _select_best_matches(coverage_df: DataFrame) -> DataFrame:
    """Keep the best tokenization variants per document and item: highest coverage, then fewest changed slots."""
    sort_key = struct("coverage", -col("changed_slots"), "matched_tokens")
    best_match = max_by(struct("matched_tokens", "coverage", "changed_slots"), sort_key)
    return (
        coverage_df.groupBy("row", "item")
        .agg(best_match.alias("best"))
        .select("row", "item.item_id", "best.*")
    )
