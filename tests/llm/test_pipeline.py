"""Tests for each pipeline stage on a small corpus with injected cases. The question and credential are synthetic."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from affinity.llm.corpus import SCHEMAS, balanced_sample
from affinity.sources.tables import table_path
from tests.helpers import assert_same_rows, create_df, check_concurrently
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, create_documents_df, prose

QUESTION = "Tom buys 3 apples at the market and gives one of them to Ann. How many apples does Tom still have?"
LANGUAGES = list(SYLLABLES) * 15
CLEAN = [(n, prose(n, 150, language)) for n, language in enumerate(LANGUAGES)]
INJECTED_TEXTS = [
    (100, "Совсем другой язык"),
    (101, CLEAN[0][1].upper()),
    (102, f"{prose(102, 100)} {QUESTION.replace('Tom', 'Eve').replace('3', '8')}"),
    (103, f"{prose(103, 100)} password = hunter22"),
]
TEXTS = CLEAN + INJECTED_TEXTS + EDGE_CASE_TEXTS


def ids(rows):
    return [(key,) for key, *_ in rows]


def texts_excluding(*doc_ids):
    return [row for row in TEXTS if row[0] not in doc_ids]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, TEXTS, LANGUAGES + [None] * (len(TEXTS) - len(CLEAN))
    )


@pytest.fixture(scope="module")
def data_dir(spark, docs, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(table_path(corpus_dir, "documents"))
    create_df(spark, [(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        table_path(corpus_dir, "benchmark")
    )
    return corpus_dir


@pytest.fixture(scope="module")
def results(spark, docs, data_dir):
    """Return each stage's output for the full corpus, including edge-case rows and conflicting column names."""
    stages, outputs = dict(corpus_pipeline.STAGES), {}
    check_concurrently(
        lambda name: outputs.update(
            {name: stages[name](spark, docs, data_dir).collect()}
        ),
        stages,
    )
    return outputs


def test_intermediate_stages_return_document_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tuple(results[name][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_language_id_drops_unknown_languages(results):
    retained_texts = {row.text for row in results["language_id"]}
    assert retained_texts >= {text for _, text in CLEAN + INJECTED_TEXTS[1:]} | {
        prose("no id", 30),
        prose("very long", 60_000),
    }
    assert not retained_texts & {None, "", "12345 !!! 678", INJECTED_TEXTS[0][1]}


def test_simhash_removes_near_duplicates(results):
    retained_edge_case_ids = [
        1001,
        1004,
        1005,
        1006,
        1007,
        None,
        -(2**62),
        2**62 + 1,
        1008,
    ]
    expected = ids(CLEAN) + [(key,) for key in (100, 102, 103, *retained_edge_case_ids)]
    assert_same_rows(ids(results["simhash_near_dedup"]), expected)


def test_decontamination_removes_benchmark_leaks(results):
    assert_same_rows(
        [row[:2] for row in results["benchmark_decontamination"]], texts_excluding(102)
    )


def test_secrets_are_redacted(results):
    redacted = f"{prose(103, 100)} password = [REDACTED]"
    expected = [
        (key, text, len(text) if text else None)
        for key, text in [*texts_excluding(103), (103, redacted)]
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_chars) for row in results["secret_scan"]],
        expected,
    )


def test_every_row_is_packed(results):
    assert_same_rows(
        ids(piece for piece in results["packing"] if piece.start == 0), ids(TEXTS)
    )


def test_all_stages_handle_empty_input(spark, data_dir):
    def assert_empty_output(stage):
        assert stage[1](spark, create_documents_df(spark, []), data_dir).collect() == []

    check_concurrently(assert_empty_output, corpus_pipeline.STAGES)


def test_pipeline_packs_only_documents_passing_all_stages(spark, data_dir):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).filter("start = 0").collect()
    ]
    assert sorted(key for key in packed_ids if key is not None and 0 <= key < 1000) == [
        *range(len(CLEAN)),
        103,
    ]
    assert packed_ids.count(1006) == 1 and 1001 not in packed_ids


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    label = when(col("id") < 300, "rare").when(col("id") < 19_000, "common")
    text = when(col("id").between(5_000, 12_000), "copy").otherwise(
        col("id").cast("string")
    )
    df = spark.range(20_000).select(label.alias("label"), text.alias("text"))
    sample = balanced_sample(df, 200).collect()
    assert len(sample) == len({row.text for row in sample}) == 200
    assert 75 < sum(row.label == "rare" for row in sample) < 125
    assert_same_rows(balanced_sample(df.repartition(7), 200), sample)
