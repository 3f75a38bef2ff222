"""Tests that packed sequences round-trip to exactly the token IDs produced by the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from affinity.llm import tokens
from affinity.llm.packing import sequences
from affinity.llm.packing.sequences import pack_documents, padded_ids, explode_pieces
from affinity.llm.packing.windows import ID_BYTES, OpenWindows, Piece
from affinity.llm.tokens import Encoder, read_tokenizer
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose

FRAGMENTS = [
    *" \n\t\r'.,<|1aéß×я中😀\0\x1c\x85\xa0\u2003",
    "  ",
    " the",
    "'s",
    "'ll",
    "!!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoder_matches_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, lengths = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 5)
    encoder = Encoder(read_tokenizer())
    texts = pa.array([prose(1, 200)])
    assert encoder.encode(texts)[0].tolist() == encoder.encode(texts)[0].tolist()


def place_all(packer, lengths):
    pieces = (
        Piece(key, length, 0, memoryview(bytes(ID_BYTES * length)))
        for key, length in enumerate(lengths)
    )
    return [window for piece in pieces for window in packer.place(piece)]


def piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = OpenWindows(capacity=10, max_open=2, max_padding=10)
    assert piece_lengths(place_all(packer, [5, 7, 2, 6, 24])) == [
        [7, 2],
        [10],
        [10],
        [6, 4],
    ]
    assert piece_lengths(packer.windows) == [[5]]


def test_emitted_window_is_filled_when_padding_exceeds_limit():
    packer = OpenWindows(capacity=10, max_open=2, max_padding=1)
    assert piece_lengths(place_all(packer, [6, 7, 8])) == [[7, 3]]
    assert piece_lengths(packer.drain()) == [[6, 4], [1]]


@given(
    lengths=st.lists(st.integers(1, 70)),
    max_open=st.integers(1, 5),
    max_padding=st.integers(0, 32),
)
def test_packing_preserves_token_count_and_respects_limits(
    lengths, max_open, max_padding
):
    packer = OpenWindows(32, max_open, max_padding)
    emitted = place_all(packer, lengths)
    assert len(packer.windows) <= max_open
    window_sizes = [
        sum(window) for window in piece_lengths([*emitted, *packer.drain()])
    ]
    assert sum(window_sizes) == sum(lengths) and all(
        0 < size <= 32 for size in window_sizes
    )
    assert all(32 - size <= max_padding for size in window_sizes[:-1])


@pytest.mark.parametrize("partitions_per_merge", [128, 2])
def test_sequences_contain_each_token_exactly_once(
    spark, monkeypatch, partitions_per_merge
):
    monkeypatch.setattr(sequences, "PARTITIONS_PER_MERGE", partitions_per_merge)
    texts = [*((n, prose(n, 7 * n, "cc")) for n in range(120)), *EDGE_CASE_TEXTS]
    packed_df = pack_documents(
        create_documents_df(spark, texts).repartition(5, "doc_id"), open_windows=8
    )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encoded = [
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for key, text in texts
    ]

    actual, seq_lengths = Counter(), defaultdict(int)
    for piece in explode_pieces(packed_df).orderBy("sequence_id", "offset").collect():
        assert (piece.offset, piece.ids_crc32) == (
            seq_lengths[piece.sequence_id],
            zlib.crc32(piece.ids),
        )
        seq_lengths[piece.sequence_id] += piece.length
        indexed_tokens = enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
        )
    assert actual == Counter(
        (key, len(ids), *token) for key, ids in encoded for token in enumerate(ids)
    )
    assert max(seq_lengths.values()) == 1024
    assert sum(
        size < 1024 - sequences.MAX_PADDING for size in seq_lengths.values()
    ) <= -(-5 // partitions_per_merge)


@pytest.mark.parametrize(
    ("text", "expected"),
    [("a a a", [64, 257, 257, 0]), ("a a", [64, 257, 0, *[9] * 13])],
)
def test_sequence_is_padded_unless_length_is_power_of_two(spark, text, expected):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, text)]), sequence_length=16
    )
    assert_same_rows(packed_df.select(padded_ids(pad_id=9)), [(expected,)])


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
