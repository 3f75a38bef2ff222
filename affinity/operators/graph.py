"""Iterative algorithms on edge tables ``(src, dst)``.

Every loop stages its state to keep query plans short, so losing an executor recomputes a few steps at most.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from affinity.plans.joins import filter_by_keys, measure_join, skew_join, tiled_join
from affinity.plans.parallel import register_pickle_by_value
from affinity.plans.staging import AppendableTable, release, stage

STEPS_PER_STAGE = 5

HOT_DEGREE = 200_000
"""PageRank switches to skew joins if any node's out-degree exceeds this value."""

STEPS_PER_SHORTCUT = 8
DOUBLINGS_PER_SHORTCUT = 3
MIN_SHORTCUT_BUDGET = 5_000_000

_ENDS = ("src", "dst")

register_pickle_by_value(__name__)


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return edges.filter(col("src") != col("dst")).select("src", "dst").distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return PageRank ``(node, score)`` after a fixed number of iterations from a uniform start. Scores sum to 1.

    Teleport and dangling-node mass is distributed uniformly. The result is therefore a weighted sum of plain walks
    that start with mass 1 on every node, with weights derived from each walk's total mass. No step has to wait
    for a global aggregate, and several steps share one job and one shuffle of the edges.
    """
    nodes, links = stage(get_nodes(edges)), simplify_edges(edges)
    degrees = links.groupBy("src").agg(F.count("*").alias("degree"))
    links = stage(skew_join(links, degrees, "src").withColumnRenamed("src", "node"))
    has_hot_node = not links.filter(col("degree") > HOT_DEGREE).isEmpty()

    def propagate_mass(walk: DataFrame) -> DataFrame:
        messages = (
            skew_join(links, walk, "node") if has_hot_node else links.join(walk, "node")
        )
        by_destination = messages.filter(col("dst").isNotNull()).groupBy(
            col("dst").alias("node")
        )
        return by_destination.agg(
            F.sum(damping * col("mass") / col("degree")).alias("mass")
        )

    walks = [nodes.select("node", lit(1.0).alias("mass"), lit(0).alias("step"))]
    for start_step in range(0, iterations, STEPS_PER_STAGE):
        walk, steps = walks[-1].filter(col("step") == start_step).drop("step"), []
        for step in range(
            start_step + 1, min(start_step + STEPS_PER_STAGE, iterations) + 1
        ):
            walk = propagate_mass(walk)
            steps.append(walk.withColumn("step", lit(step)))
        walks.append(stage(reduce(DataFrame.union, steps)))

    all_walks = reduce(DataFrame.union, walks)
    totals = dict(all_walks.groupBy("step").sum("mass").collect())
    weight = lit(_walk_weights(totals, iterations))[col("step")]
    scores = stage(
        all_walks.groupBy("node").agg(F.sum(weight * col("mass")).alias("score"))
    )
    release(nodes, links, *walks)
    return scores


def _walk_weights(totals: dict[int, float], iterations: int) -> list[float]:
    """Return the weight for each walk length ``n``: the uniform mass per node ``n`` iterations before the end.

    In each iteration, any mass not propagated along an edge is split equally among all nodes.
    """
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * totals.get(length, 0.0)
            for length, weight in enumerate(reversed(weights), start=1)
        )
        weights.append((1 - propagated) / totals.get(0, 1.0))
    return weights[::-1]


def shortest_hop_counts(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``(node, hops)``, the shortest distance to any node in ``targets``, for nodes that can reach one.

    Runs a breadth-first search with no depth limit. Every few steps, the outgoing edges of visited nodes are pruned.
    If the remaining graph is sparse (e.g. long chains), it is self-joined to add shortcut edges, so one step covers
    many levels. ``edges`` should be staged.
    """
    visited = AppendableTable(edges.sparkSession)

    def drop_visited(rows: DataFrame, column: str) -> DataFrame:
        return skew_join(
            rows, visited.read().select(col("node").alias(column)), column, "left_anti"
        )

    frontier = visited.add(targets.toDF("node").withColumn("hops", lit(0)))
    paths = edges.withColumn("length", lit(1))
    stride = 1
    depth = 0
    for step in count(1):
        if frontier.isEmpty():
            release(paths)
            return visited.read()
        if step % STEPS_PER_SHORTCUT == 0:
            paths, stride = _add_shortcut_edges(
                _replace(paths, drop_visited(paths, "src")),
                stride,
                budget=edges.count(),
            )
        predecessors = filter_by_keys(paths, "dst", frontier.select("node")).groupBy(
            col("src").alias("node")
        )
        new_nodes = visited.add(
            drop_visited(
                predecessors.agg((depth + F.min("length")).alias("hops")), "node"
            )
        )
        depth += stride
        frontier = new_nodes.filter(col("hops") == depth)


def _add_shortcut_edges(
    paths: DataFrame, stride: int, budget: int
) -> tuple[DataFrame, int]:
    """Extend all shortest paths of up to ``stride`` edges by path doubling, while the self-join fits the budget."""
    for _ in range(DOUBLINGS_PER_SHORTCUT):
        left = paths.select("src", col("dst").alias("via"), col("length").alias("lead"))
        right = paths.withColumnRenamed("src", "via")
        join_size = measure_join(left, right, "via")
        if join_size.pairs > max(budget, MIN_SHORTCUT_BUDGET):
            break
        joined = tiled_join(left, right, "via", join_size).withColumn(
            "length", col("lead") + col("length")
        )
        merged = paths.unionByName(joined.select(*paths.columns))
        paths = _replace(
            paths, merged.groupBy("src", "dst").agg(F.min("length").alias("length"))
        )
        stride = 2 * stride
    return paths, stride


def _replace(state: DataFrame, next_state: DataFrame) -> DataFrame:
    """Stage the next loop state and release the previous one."""
    staged = stage(next_state)
    release(state)
    return staged


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)`` for undirected edges. A component's ID is its smallest node.

    Uses randomised contraction (Boegeholz et al., 2020). Each iteration assigns the nodes a new random order and
    merges every node into the earliest connected node found by any task. That always covers its direct
    neighbours, so even a long chain contracts in a logarithmic number of iterations.
    """
    labels = nodes.toDF("node").withColumn("label", col("node"))
    edges = stage(edges.filter(col("src") != col("dst")))
    node_type = edges.schema["src"].dataType.simpleString()
    for seed in count():
        if edges.isEmpty():
            release(edges)
            break
        hashed = edges.select(
            "src",
            "dst",
            *(xxhash64(lit(seed), end).alias(f"{end}_draw") for end in _ENDS),
        )
        candidates = hashed.mapInArrow(
            _find_local_representatives,
            f"label {node_type}, into {node_type}, draw bigint",
        )
        label_mapping = stage(
            candidates.groupBy("label").agg(min_by("into", "draw").alias("into"))
        )
        labels = _relabel(labels, "label", label_mapping)
        contracted = _relabel(
            _relabel(edges, "src", label_mapping), "dst", label_mapping
        )
        edges = _replace(
            edges,
            simplify_edges(
                contracted.select(least(*_ENDS), greatest(*_ENDS)).toDF(*_ENDS)
            ),
        )

    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labels, components, "label").drop("label")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash (``draw``) in its component within the edge batch."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch[end] for end in _ENDS]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate([batch[f"{end}_draw"] for end in _ENDS])
        hash_order = np.argsort(hashes)
        roots = local_connected_components(
            *np.argsort(hash_order)[codes].reshape(2, -1), len(hashes)
        )
        node_ids = endpoints.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "label": node_ids,
                "into": node_ids.take(roots),
                "draw": hashes[hash_order][roots],
            }
        )


def local_connected_components(
    sources: np.ndarray, destinations: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node in its component, within a single task."""
    parent = np.arange(n_nodes)
    while (parent[sources] != parent[destinations]).any():
        root_pairs = np.sort([parent[sources], parent[destinations]], axis=0)
        np.minimum.at(parent, root_pairs[1], root_pairs[0])
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _relabel(rows: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = skew_join(
        rows, label_mapping.withColumnRenamed("label", column), column, "left"
    )
    return joined.withColumn(column, coalesce("into", column)).drop("into")
