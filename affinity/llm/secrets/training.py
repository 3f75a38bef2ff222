"""Distributed training of the secret classifier on all labelled findings.

Findings are hash-partitioned into shards of bounded size. A warm-up on the first shard gives every task the same
initial weights. Each shard then trains for one epoch and the weights are averaged (parallel SGD, Zinkevich et al.,
2010).
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    explode_outer,
    lit,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from affinity.llm.corpus import SEED
from affinity.llm.learning import Weights
from affinity.llm.secrets.network import (
    BATCH_SIZE,
    LEARNING_RATE,
    CHUNK_CHARS,
    STEPS,
    first_weights,
    train,
)
from affinity.plans.parallel import group_evenly

EXAMPLES_PER_SHARE = 16_000

SHARE_RATE = LEARNING_RATE / 5
"""Per-shard learning rate, kept low so that the shard models stay close enough for weight averaging to work."""


def build_training_examples(findings: DataFrame) -> DataFrame:
    """Explode each finding's value into chunks of at most ``CHUNK_CHARS`` characters."""
    chunks = regexp_extract_all("value", lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)
    return findings.withColumn("value", explode_outer(chunks)).fillna("", ["value"])


def train_network(examples: DataFrame, label_counts: Mapping[int, int]) -> Weights:
    """Train on every row from :func:`build_training_examples`, using ``label_counts`` to balance the class weights."""
    total = sum(label_counts.values())
    num_shards = math.ceil(total / EXAMPLES_PER_SHARE)
    class_weight = when(col("label") == 1, total / 2 / label_counts[1]).otherwise(
        total / 2 / label_counts[0]
    )
    row_hash = xxhash64(*examples.columns)
    sharded_df = examples.withColumns(
        {
            "emphasis": class_weight,
            "draw": row_hash,
            "share": pmod(row_hash, num_shards),
        }
    )
    weights = first_weights(np.random.default_rng(SEED))
    weights = _train_and_average_shards(
        sharded_df.filter(col("share") == 0), 1, weights, STEPS, LEARNING_RATE
    )
    return _train_and_average_shards(sharded_df, num_shards, weights, 0, SHARE_RATE)


def _train_and_average_shards(
    sharded_df: DataFrame,
    num_shards: int,
    start: Weights,
    min_steps: int,
    learning_rate: float,
) -> Weights:
    """Train one model per shard from the ``start`` weights for at least one epoch, and return the averaged weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        snippets = list(
            zip(*(shard[column].to_pylist() for column in ("before", "value", "after")))
        )
        steps = max(min_steps, math.ceil(len(shard) / BATCH_SIZE))
        weights = train(
            start,
            snippets,
            shard["label"].to_numpy(),
            shard["emphasis"].to_numpy(),
            steps,
            learning_rate,
            SEED,
        )
        flat_weights = np.concatenate([weights[name].ravel() for name in start])
        return pa.table({"place": np.arange(len(flat_weights)), "value": flat_weights})

    weights_df = group_evenly(sharded_df, col("share"), num_shards).applyInArrow(
        train_shard, "place bigint, value float"
    )
    means = (
        weights_df.groupBy("place")
        .agg(avg("value").cast("float").alias("mean"))
        .toArrow()
        .sort_by("place")
    )
    layers = np.split(
        means["mean"].to_numpy(), np.cumsum([layer.size for layer in start.values()])
    )
    return {
        name: layer.reshape(start[name].shape) for name, layer in zip(start, layers)
    }
