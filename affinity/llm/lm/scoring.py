"""Train a word n-gram language model on a corpus and score each text."""

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from affinity.llm.batches import list_sums, map_texts, sanitize_text
from affinity.llm.lm.automaton import (
    ROOT,
    START,
    BackoffAutomaton,
    NgramTrie,
    Smoothing,
    TokenStream,
)
from affinity.llm.lm.shards import (
    TALLY,
    Routes,
    ngram_keys,
    decode_replies,
    build_count_replies,
)
from affinity.plans.parallel import group_evenly

ORDER = 3

TEXT_BYTES_PER_BLOCK = 6 * 2**20
BYTES_PER_ROW = 16

SCORES = (
    "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    learn: Column,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Score every row with an unpruned n-gram model trained on the rows where ``learn`` is true.

    Each text is tokenized into ASCII-lowercased words followed by an end token. The output columns are ``doc_id``,
    ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10 probabilities of
    the text: ``base_score`` (unigrams only) and ``score`` (full model).

    The model grows with the corpus, so it stays distributed. Texts are hash-partitioned into blocks. Each block sends
    its partial counts to the shards, receives the global counts for its own n-grams, then builds and traverses the
    reachable subset of the automaton. N-grams are identified by a 60-bit hash.

    Null text is treated as empty and has only the end token. A null ``learn`` is treated as false. Every duplicate row
    is counted and returned, and null IDs are preserved. With no training rows, all tokens are unknown and both scores
    are 0. Empty input returns no rows.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    total_bytes = (
        docs.agg(F.sum(octet_length(sanitize_text()) + BYTES_PER_ROW)).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    routes = Routes.between(
        max(math.ceil(total_bytes / TEXT_BYTES_PER_BLOCK), parallelism)
    )
    compressed_df = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(learn, lit(False)).alias("learned"),
        map_texts(_compress_texts, "text", "binary").alias("deflated"),
        pmod(xxhash64("doc_id", "text"), routes.blocks).alias("block"),
    )

    def count_ngrams(block: pa.Table) -> pa.Table:
        _, trie, keys = _extract_ngrams(block, order)
        sort_indices = np.argsort(keys)
        return routes.tallies(
            block["block"][0].as_py(), 0, keys[sort_indices], trie.counts[sort_indices]
        )

    def compute_scores(block: pa.Table, replies: pa.Table) -> pa.Table:
        return _score_block(block, replies, order, smoothing)

    blocks = group_evenly(compressed_df, col("block"), routes.blocks)
    return blocks.cogroup(
        build_count_replies(blocks.applyInArrow(count_ngrams, TALLY), routes)
    ).applyInArrow(compute_scores, SCORES)


def _compress_texts(texts: pa.Array) -> pa.Array:
    """Compress texts with Zstandard.

    Texts stay in shuffle storage until the counts are aggregated, and the default shuffle codec barely shrinks them.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        map(compressor.compress, texts.cast(pa.binary()).to_pylist()), pa.binary()
    )


def _extract_ngrams(
    block: pa.Table, order: int
) -> tuple[TokenStream, NgramTrie, np.ndarray]:
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["deflated"].to_pylist()),
        pa.string(),
    )
    stream = TokenStream.of(texts)
    trie = NgramTrie.of(stream, block["learned"].to_numpy(), order)
    return stream, trie, ngram_keys(trie.hashes, trie.token_nodes)


def _score_block(
    block: pa.Table, replies: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    stream, trie, keys = _extract_ngrams(block, order)
    counts = np.empty(len(keys), np.int64)
    counts[np.argsort(keys)], vocab_size = decode_replies(replies)
    log_probs = BackoffAutomaton(trie, counts, vocab_size, smoothing).traverse(
        stream.symbols
    )

    is_token = stream.symbols != START
    n_tokens = stream.lengths - 1
    token_counts = counts[1 + stream.symbols[is_token]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "learned": block["learned"],
            "n_tokens": n_tokens,
            "n_known": list_sums(np.minimum(token_counts, 1), n_tokens),
            "train_tokens": np.full(len(block), counts[ROOT]),
            "base_score": list_sums(
                np.log10(smoothing.unigram(token_counts, counts[ROOT], vocab_size)),
                n_tokens,
            ),
            "score": list_sums(log_probs[is_token], n_tokens),
        }
    )
