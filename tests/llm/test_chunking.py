"""Test chunk boundaries against a byte-by-byte gear hash reference, and containment scores on edited texts."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from affinity.llm.chunking import (
    LENGTH_MASK,
    Chunker,
    fingerprint_to_hex,
    containment,
    containment_in_corpus,
    fingerprint,
    fingerprint_documents,
    build_gear_table,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose

GEAR = build_gear_table().tolist()


def reference_chunks(text):
    data = (text or "").encode()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + GEAR[byte]) % 2**16
        size = end - start
        if (
            (size >= 16 and rolling_hash < (2**10 if size < 32 else 2**12))
            or size == 128
            or end == len(data)
        ):
            digest = xxh64_intdigest(data[start:end], 42) & ~LENGTH_MASK | size
            yield digest - (digest >> 63 << 64)
            start, rolling_hash = end, 0


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.builds(prose, st.integers(), st.integers(0, 200)), min_size=1
    )
)
def test_batched_texts_are_chunked_independently(texts):
    assert Chunker().chunks(pa.array(texts)).to_pylist() == [
        list(reference_chunks(text)) for text in texts
    ]


def test_fingerprints_edge_case_documents(spark):
    expected = [
        (doc_id, sorted(set(reference_chunks(text))))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        fingerprint_documents(create_documents_df(spark, EDGE_CASE_TEXTS)), expected
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_containment_is_shift_resistant_and_proportional_to_overlap(spark):
    text = prose(1, 2_000, "bb")
    other = prose(2, 2_000, "bb")
    cases = [
        (text, text, 1, 0),
        (text, "x" + text[:5_000] + "inserted" + text[5_000:], 1, 0.03),
        (text[3_001:9_000], text, 1, 0.04),
        (text, text[: len(text) // 4] + other, 0.25, 0.02),
        (text, other, 0, 0),
        (None, "", 1, 0),
        ("", text, 0, 0),
        (text, None, 0, 0),
    ]
    pairs_df = create_df(
        spark, [case[:2] for case in cases], "part string, whole string"
    )
    fingerprints_df = pairs_df.select(
        fingerprint("part").alias("part"), fingerprint("whole").alias("whole")
    )
    rows = fingerprints_df.select(
        containment("part", "whole"), fingerprint_to_hex("part")
    ).collect()
    for row, (part, _, expected, tolerance) in zip(rows, cases, strict=True):
        assert row[0] == pytest.approx(expected, abs=tolerance)
        assert row[1] == "".join(
            f"{chunk % 2**64:016x}" for chunk in sorted(set(reference_chunks(part)))
        )


def test_corpus_containment_aggregates_across_documents(spark):
    first, second, unseen = (prose(n, 1_000, "cc") for n in range(3))
    corpus_df = create_documents_df(
        spark, [(1, first), (2, first), (3, second), (4, None)]
    )
    docs_df = create_documents_df(
        spark,
        [(1, first + second), (1, first + second), (None, second + unseen), (3, None)],
    )
    assert dict(containment_in_corpus(docs_df, corpus_df).collect()) == pytest.approx(
        {1: 1, None: 0.5, 3: 0}, abs=0.03
    )


def test_rejects_invalid_chunk_sizes():
    with pytest.raises(ValueError, match="ascend"):
        Chunker(smallest=64, target=32)
