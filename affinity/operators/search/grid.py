"""Top-k search on a grid of tasks, which avoids shuffling matches or candidates.

Both sides are hash-partitioned (``piece``) and serialized once into compressed Parquet blobs (``parcel``). Each task
receives the blobs for a block of queries and a group of target shards (``stack``). It deserializes one shard at a time,
searches it for each query partition and accumulates the top-k results, so queries and results are shuffled once per
shard group. Shard groups are searched in rounds: earlier results give each query a score threshold (``floor``), and
later groups return only results that meet it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from affinity.operators.search.cells import TIE_MARGIN, ShardSearch, IndexShard
from affinity.operators.search.matching import rank_matches
from affinity.plans.joins import JoinSize
from affinity.plans.parallel import group_evenly, register_pickle_by_value
from affinity.plans.staging import stage

ROWS_PER_SHARD = 8_000_000
ROWS_PER_PIECE = 250_000
PIECES_PER_SHARD = 16

ROWS_PER_KEY = 2_000_000
"""Maximum rows for a single query or target in a task. Unlike a shard, a query is deserialized all at once."""

SHARDS_PER_STACK = 4
"""Maximum shards per task. Each stays serialized until it is processed."""

MIN_STACKS = 2
"""A second shard group halves the index replication needed to use all cores, which outweighs its extra result rows."""

LEADERS_PER_PIECE = 1_000_000
"""A query partition that may produce more results than this emits them per shard, for Spark to merge."""

PIECES_PER_BLOCK = 32
"""Maximum query partitions per task. Each stays serialized until it is processed."""

WAVE_GROWTH = 4

_ALL_SHARDS = -1

_QueryPartition = dict[tuple[str, int], bytes]
"""The serialized tables of a query partition, keyed by table name and shard."""

register_pickle_by_value(__name__)


def fits_grid(
    index: DataFrame, queries: DataFrame, size: JoinSize, max_copies: float
) -> bool:
    """Return whether average row replication is at most ``max_copies`` and each query and target fits in a task."""
    num_partitions, num_shards = _pieces_and_shards(size, 1)
    replicated_rows = size.left_rows * _count_shard_groups(
        num_shards
    ) + size.right_rows * math.ceil(num_partitions / PIECES_PER_BLOCK)
    sides = (queries, "query", size.left_rows), (index, "target", size.right_rows)
    max_key_rows = min(ROWS_PER_KEY, ROWS_PER_SHARD)
    return replicated_rows <= max_copies * (size.left_rows + size.right_rows) and all(
        num_rows <= max_key_rows
        or side.groupBy(key).count().filter(col("count") > max_key_rows).isEmpty()
        for side, key, num_rows in sides
    )


def grid_matches(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    excluded: DataFrame | None,
    size: JoinSize,
) -> DataFrame:
    """Return the rows of ``best_matches``, omitting ``excluded`` pairs. Scores and weights must be positive."""
    num_partitions, num_shards = _pieces_and_shards(
        size, index.sparkSession.sparkContext.defaultParallelism
    )
    types = (
        dict(queries.dtypes)
        | dict(index.dtypes)
        | {"weight": "double", "score": "double"}
    )
    schema = ", ".join(f"{name} {types[name]}" for name in ("query", "target", "score"))

    def cast_columns(rows: DataFrame) -> DataFrame:
        return rows.select(*(col(name).cast(types[name]) for name in rows.columns))

    partition = _hash_partition_id("query", num_partitions)
    shard = _hash_partition_id("target", num_shards)
    all_shards = lit(_ALL_SHARDS)
    index, queries = (
        cast_columns(rows).filter(isnotnull("term")) for rows in (index, queries)
    )
    tables = [
        _serialize_partitions(
            "index",
            index,
            _hash_partition_id("term", PIECES_PER_SHARD),
            shard,
            ["term", "score"],
            PIECES_PER_SHARD,
            num_shards,
        ),
        _serialize_partitions(
            "queries", queries, partition, all_shards, ["query", "term"], num_partitions
        ),
    ]
    if excluded is not None:
        tables.append(
            _serialize_partitions(
                "excluded",
                cast_columns(excluded),
                partition,
                shard,
                ["query"],
                num_partitions,
            )
        )
    blobs = stage(reduce(DataFrame.union, tables))

    num_groups = _count_shard_groups(num_shards)
    first_round, *later_rounds = _plan_search_rounds(num_groups)
    ranked = rank_matches(
        _run_search_round(blobs, first_round, num_groups, num_partitions, k, schema), k
    )
    for group_ids in later_rounds:
        previous = stage(ranked)
        thresholds = _serialize_partitions(
            "floors",
            get_score_thresholds(previous, k),
            partition,
            all_shards,
            ["query"],
            num_partitions,
        )
        round_results = _run_search_round(
            blobs.union(thresholds), group_ids, num_groups, num_partitions, k, schema
        )
        ranked = rank_matches(previous.drop("rank").union(round_results), k)
    return ranked


def get_score_thresholds(ranked: DataFrame, k: int) -> DataFrame:
    """Return a threshold just below each query's current ``k``-th best score, omitting queries with fewer targets."""
    return ranked.filter(col("rank") == k).select(
        "query", (col("score") - TIE_MARGIN).alias("floor")
    )


def _pieces_and_shards(size: JoinSize, cores: int) -> tuple[int, int]:
    """Return the query partition count and the shard count, rounded up so that shard groups are equal in size."""
    num_groups = _count_shard_groups(math.ceil(size.right_rows / ROWS_PER_SHARD))
    num_shards = num_groups * math.ceil(size.right_rows / (num_groups * ROWS_PER_SHARD))
    return max(cores, math.ceil(size.left_rows / ROWS_PER_PIECE)), num_shards


def _count_shard_groups(num_shards: int) -> int:
    return max(min(num_shards, MIN_STACKS), math.ceil(num_shards / SHARDS_PER_STACK))


def _hash_partition_id(key: str, num_partitions: int) -> Column:
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def _plan_search_rounds(num_groups: int) -> list[range]:
    """Split the shard groups into rounds, each growing the total searched by a factor of about ``WAVE_GROWTH``."""
    num_prior = math.ceil(num_groups / WAVE_GROWTH)
    return (
        [range(num_groups)]
        if num_groups <= WAVE_GROWTH
        else [*_plan_search_rounds(num_prior), range(num_prior, num_groups)]
    )


def _serialize_partitions(
    name: str,
    rows: DataFrame,
    piece: Column,
    shard: Column,
    order: list[str],
    pieces: int,
    num_shards: int = 1,
) -> DataFrame:
    """Serialize each partition and shard to Parquet in descending ``order``, as ``(name, piece, shard, parcel)``.

    A task serializes one partition at a time: for a single shard if ``num_shards`` is given, otherwise for all shards.
    """
    columns = rows.columns

    def serialize_group(table: pa.Table) -> pa.Table:
        records = []
        for shard_id in pc.unique(table["shard"]).to_pylist():
            shard_rows = table.filter(pc.equal(table["shard"], shard_id)).select(
                columns
            )
            blob = _serialize_table(
                shard_rows.sort_by([(column, "descending") for column in order])
            )
            records.append(
                {"piece": table["piece"][0].as_py(), "shard": shard_id, "parcel": blob}
            )
        return pa.Table.from_pylist(records)

    assigned = rows.withColumns({"piece": piece, "shard": shard})
    grouped = group_evenly(
        assigned,
        pmod("shard", lit(num_shards)) * pieces + col("piece"),
        pieces * num_shards,
    )
    return grouped.applyInArrow(
        serialize_group, "piece bigint, shard bigint, parcel binary"
    ).withColumn("name", lit(name))


def _run_search_round(
    blobs: DataFrame,
    group_ids: range,
    num_groups: int,
    pieces: int,
    k: int,
    schema: str,
) -> DataFrame:
    """Return each query's top-k results within each shard group in ``group_ids``."""
    cores = blobs.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(pieces / PIECES_PER_BLOCK, cores / len(group_ids)))
    is_shared = col("shard") == _ALL_SHARDS
    group_id = col("shard") % num_groups
    dest_blocks = when(col("name") == "index", sequence(lit(0), lit(num_blocks - 1)))
    dest_groups = when(is_shared, sequence(lit(group_ids[0]), lit(group_ids[-1])))
    replicated = (
        blobs.filter(is_shared | group_id.between(group_ids[0], group_ids[-1]))
        .withColumn(
            "block", explode(dest_blocks.otherwise(array(col("piece") % num_blocks)))
        )
        .withColumn("stack", explode(dest_groups.otherwise(array(group_id))))
    )

    def search_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = defaultdict(list)
        query_partitions = defaultdict(dict)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["name"] == "index":
                index[row["shard"]].append(row["parcel"])
            else:
                query_partitions[row["piece"]][row["name"], row["shard"]] = row[
                    "parcel"
                ]
        block = [
            partition
            for partition in query_partitions.values()
            if ("queries", _ALL_SHARDS) in partition
        ]
        buffered: dict[int, bytes] = {}
        for shard_id in sorted(index):
            yield from _search_shard(
                IndexShard(map(_deserialize_table, index.pop(shard_id))),
                shard_id,
                block,
                buffered,
                k,
                is_last=not index,
            )
        for blob in buffered.values():
            yield from _deserialize_table(blob).to_batches()

    cells = group_evenly(
        replicated,
        (col("stack") - group_ids[0]) * num_blocks + col("block"),
        num_blocks * len(group_ids),
    )
    return cells.applyInArrow(search_cell, schema)


def _search_shard(
    shard: IndexShard,
    shard_id: int,
    block: list[_QueryPartition],
    buffered: dict[int, bytes],
    k: int,
    is_last: bool,
) -> Iterator[pa.RecordBatch]:
    """Search a shard for each query partition, merging results into ``buffered`` and raising the score thresholds.

    Yields any results that are not buffered.
    """
    for i, partition in enumerate(block):
        pa.default_memory_pool().release_unused()
        tables = {
            name: _deserialize_table(blob)
            for (name, blob_shard), blob in partition.items()
            if blob_shard in (shard_id, _ALL_SHARDS)
        }
        search = ShardSearch(shard, k, **tables)
        if search.most_leaders > LEADERS_PER_PIECE or (is_last and i not in buffered):
            yield from search.leaders()
        elif results := [batch for batch in search.leaders() if len(batch)]:
            previous = (
                _deserialize_table(buffered[i]).to_batches() if i in buffered else []
            )
            buffered[i] = _serialize_table(
                search.merge(pa.Table.from_batches(previous + results))
            )
        if not is_last:
            partition["floors", _ALL_SHARDS] = _serialize_table(search.floors())


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(rows, sink, compression="zstd")
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
