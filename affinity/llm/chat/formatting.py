"""Aggregate per-turn rows into formatted conversations."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from affinity.llm.batches import list_sums, sanitize_text, slice_by_size
from affinity.llm.chat.flatten import TurnFlattener, MediaCosts
from affinity.llm.chat.parts import make_part, parse_parts
from affinity.llm.chat.template import ChatTemplate
from affinity.llm.tokens import Encoder, read_tokenizer
from affinity.operators.ranking import number_rows
from affinity.plans.joins import sized_join
from affinity.plans.staging import stage

TURNS_PER_PAGE = 128
TURNS_PER_BLOCK = 4_096

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "uri": pa.string(),
        "offset": pa.int64(),
        "tokens": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "page": pa.int64(),
        "sheet": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "n_tokens": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    template: ChatTemplate = ChatTemplate(),
    costs: MediaCosts = MediaCosts(),
    learned_roles: Collection[str] = ("assistant",),
    turns_per_page: int = TURNS_PER_PAGE,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply a chat template to ``(conv_id, turn, role)`` rows, reading content from ``parts`` or the ``text`` column.

    Each output row holds at most ``turns_per_page`` turns, so a huge conversation is never collected into one row.
    ``page`` is ``floor(turn / turns_per_page)``. A page that overflows due to duplicate turn numbers is split further
    by ``sheet``, starting at 0. Most conversations fit in one row, flagged ``is_whole``. To rebuild a longer one,
    concatenate its rows by ``page`` (nulls last) and ``sheet``. Filtering on ``is_whole`` skips work on other rows.

    Each row has ``n_turns``, the formatted ``text``, ``loss_spans`` covering the text of ``learned_roles``, the ordered
    ``attachments`` (``kind``, ``uri``, placeholder ``offset``, expanded ``tokens``), and ``n_tokens``: the sum of
    text tokens, attachment tokens and one token per marker.

    Null roles, texts and part lists are treated as empty. Rows with a null ``turn`` go to the null page, and rows with
    a null ``conv_id`` form one conversation. Duplicate rows are kept as separate turns; ties on ``turn`` are broken by
    role, then content. Other columns are ignored, and empty input returns no rows.
    """
    if turns_per_page < 1:
        raise ValueError(
            f"a page needs room for at least one turn, not {turns_per_page}"
        )
    tokenizer = read_tokenizer(tokenizer_path)

    def flatten(page: list[dict]) -> TurnFlattener:
        flattener = TurnFlattener(template, costs)
        for turn in page:
            flattener.add_turn(
                turn["role"], parse_parts(turn["parts"]), turn["role"] in learned_roles
            )
        return flattener

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for block in slice_by_size(batch["n_turns"].to_numpy(), TURNS_PER_BLOCK):
                yield _build_record_batch(
                    batch[block],
                    [flatten(page) for page in batch["turns"][block].to_pylist()],
                    encoder,
                )

    def format_sheets(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = sort_array(collect_list("turn")).alias("turns")
        sheets = df.groupBy("key", "sheet").agg(
            count("*").alias("n_turns"), sorted_turns
        )
        rows = sheets.select("key.*", "sheet", "n_turns", "turns").mapInArrow(
            render_batches, from_arrow_schema(_PAGE_SCHEMA)
        )
        return rows.withColumn("is_whole", lit(is_whole))

    content = array(make_part("text", text=sanitize_text())) if parts is None else parts
    turn = struct("turn", sanitize_text("role").alias("role"), content.alias("parts"))
    page = floor(col("turn") / turns_per_page).alias("page")
    key = struct(col("conv_id").cast("bigint").alias("conv_id"), page)
    short_df, long_df = _split_by_conversation_length(
        turns.select(key.alias("key"), turn.alias("turn")), turns_per_page
    )
    whole_df = format_sheets(_assign_first_sheet(short_df), is_whole=True)
    return (
        whole_df
        if long_df is None
        else whole_df.union(
            format_sheets(_assign_sheets(long_df, turns_per_page), is_whole=False)
        )
    )


def _split_by_conversation_length(
    turns: DataFrame, turns_per_sheet: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the turns of conversations that fit in one output row, and the remaining turns (None if empty)."""
    df = turns.withColumn("conversation", struct("key.conv_id"))
    page = coalesce("key.page", lit(2**63 - 1))
    is_long = (count("*") > turns_per_sheet) | (F.min(page) < F.max(page))
    long_ids = stage(
        df.groupBy("conversation")
        .agg(is_long.alias("is_long"))
        .where("is_long")
        .drop("is_long")
    )
    if long_ids.isEmpty():
        return turns, None
    return sized_join(df, long_ids, "conversation", "left_anti"), sized_join(
        df, long_ids, "conversation", "left_semi"
    )


def _assign_first_sheet(turns: DataFrame) -> DataFrame:
    return turns.select("key", "turn", lit(0).cast("bigint").alias("sheet"))


def _assign_sheets(turns: DataFrame, turns_per_sheet: int) -> DataFrame:
    """Assign a ``sheet`` index to each turn. Row numbers are computed only for pages that overflow."""
    overflow_keys = stage(
        turns.groupBy("key").count().where(col("count") > turns_per_sheet).select("key")
    )
    first_sheet = _assign_first_sheet(turns)
    if overflow_keys.isEmpty():
        return first_sheet
    numbered = number_rows(
        sized_join(turns, overflow_keys, "key", "left_semi"), ["turn"], per=["key"]
    )
    overflow_turns = numbered.select(
        "key", "turn", floor((col("seq") - 1) / turns_per_sheet).alias("sheet")
    )
    return sized_join(first_sheet, overflow_keys, "key", "left_anti").unionByName(
        overflow_turns
    )


def _build_record_batch(
    pages: pa.RecordBatch, flattened: list[TurnFlattener], encoder: Encoder
) -> pa.RecordBatch:
    _, lengths = encoder.encode(
        pa.array([text for page in flattened for text in page.plain_texts], pa.string())
    )
    text_token_counts = list_sums(
        lengths, np.array([len(page.plain_texts) for page in flattened])
    )
    columns = [
        *(pages[name] for name in ("conv_id", "page", "sheet", "n_turns")),
        [page.text for page in flattened],
        [page.loss_spans for page in flattened],
        [page.attachments for page in flattened],
        text_token_counts + [page.special_tokens for page in flattened],
    ]
    return pa.record_batch(columns, schema=_PAGE_SCHEMA)
