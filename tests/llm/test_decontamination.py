"""Test decontamination on leaked benchmark questions and similar but clean ones. All questions are synthetic."""

import re

import pytest

from affinity.llm import queries
from affinity.llm.corpus import SCHEMAS, read_table
from affinity.llm.decontamination import matching
from affinity.llm.decontamination.matching import drop_contaminated, flag_contamination
from tests.helpers import assert_same_rows, create_df
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, prose

QUESTION_TEMPLATE = "{} walks {} {} to the old market with {}. How far has {} walked when {} turns back after {} {}?"
ITEM = QUESTION_TEMPLATE.format("Tom", 12, "miles", "Ann", "Tom", "Ann", 5, "miles")
SHORT_ITEM = "Name the largest moon of Saturn."
NUMBERS = " ".join(map(str, range(20)))
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "Solo"),
    (4, None),
    (5, ""),
    (None, NUMBERS),
    (6, prose(6, 40)),
]
TRIP_TEMPLATE = "If {} drives {} {} from {} and rests, when does {} get back to {}?"
BENCHMARK += [
    (
        7,
        TRIP_TEMPLATE.format(
            "Ada Lee", "two hundred", "km", "New York", "Ada Lee", "New York"
        ),
    )
]

CONTAMINATED_CASES = {
    "verbatim": (ITEM, 1, 0),
    "in capitals": (ITEM.upper(), 1, 0),
    "in title case": (ITEM.title(), 1, 0),
    "without case and punctuation": (re.sub(r"\W+", "\n ", ITEM.lower()), 1, 0),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "km", "Bo", "Zoë", "Bo", "seven", "km"
        ),
        1,
        8,
    ),
    "longer values": (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "forty-two", "km", "Jo-Ann", "Mary Jane", "Jo-Ann", 5, "km"
        ),
        1,
        7,
    ),
    "shorter values": (TRIP_TEMPLATE.format("Bo", 9, "km", "Rome", "Bo", "Rome"), 7, 5),
    "long values as they stand": (BENCHMARK[-1][1], 7, 0),
    "right after another name": (f"Uncle {ITEM}", 1, 0),
    "one word replaced": (ITEM.replace("How far", "How long"), 1, 0),
    "at the end of a long text": (f"{prose('long', 30_000)} {ITEM}", 1, 0),
    "a short item": (SHORT_ITEM, 2, 0),
    "an item of numbers": (NUMBERS, None, 0),
    "a part of an item": (" ".join(prose(6, 40).split()[10:25]), 6, 0),
}
CLEAN_CASES = {
    "names that do not correspond": QUESTION_TEMPLATE.format(
        "Zoë", 3, "km", "Bo", "Ida", "Max", 2, "km"
    ),
    "long names that do not correspond": QUESTION_TEMPLATE.format(
        "Li Na", 3, "km", "Bo Yu", "Li Wei", "Bo Xi", 2, "km"
    ),
    "names where the item has plain words": "Olaf the Brave King of Norway.",
    "two people made one": QUESTION_TEMPLATE.format(
        "Zoë", 3, "km", "Zoë", "Zoë", "Zoë", 2, "km"
    ),
    "units that do not correspond": QUESTION_TEMPLATE.format(
        "Zoë", 3, "km", "Bo", "Zoë", "Bo", 2, "hours"
    ),
    "slots of another type": QUESTION_TEMPLATE.format(
        1, "Zoë", "km", 2, 1, 2, "Bo", "km"
    ),
    "a short shared phrase": "Tom walks 12 miles to the old market every day.",
    "other numbers": " ".join(map(str, range(100, 140))),
}


@pytest.fixture(scope="module")
def tables(spark):
    passages = [text for text, _, _ in CONTAMINATED_CASES.values()] + list(
        CLEAN_CASES.values()
    )
    texts = [
        (n, f"{prose(n, 20, 'bb')} {passage} {prose(n, 20, 'cc')}")
        for n, passage in enumerate(passages)
    ]
    texts += [(None, ITEM), (1007, ITEM), (1007, ITEM), *EDGE_CASE_TEXTS]
    return (
        texts,
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK, SCHEMAS["benchmark"]),
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_flags_contamination_without_false_positives(
    tables, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("affinity.plans.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    flagged_df = flag_contamination(*tables[1:]).select(
        "doc_id", "contaminated", "n_items", "item_id", "changed_slots"
    )
    contaminated = [
        (n, True, 1, item_id, n_changed)
        for n, (_, item_id, n_changed) in enumerate(CONTAMINATED_CASES.values())
    ]
    contaminated += [(doc_id, True, 1, 1, 0) for doc_id in (None, 1007, 1007)]
    clean_ids = [
        *range(len(CONTAMINATED_CASES), len(CONTAMINATED_CASES) + len(CLEAN_CASES)),
        *(doc_id for doc_id, _ in EDGE_CASE_TEXTS),
    ]
    assert_same_rows(
        flagged_df, contaminated + [(doc_id, False, 0, None, 0) for doc_id in clean_ids]
    )


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(
    tables, monkeypatch
):
    texts, docs_df, benchmark_df = tables
    staged_dfs, original_stage = [], matching.stage
    monkeypatch.setattr(
        matching, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        texts[len(CONTAMINATED_CASES) : len(CONTAMINATED_CASES) + len(CLEAN_CASES)]
        + EDGE_CASE_TEXTS,
    )
    for df in (*staged_dfs, clean_df):
        assert not re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )


def test_empty_tables(spark, tables):
    assert flag_contamination(create_documents_df(spark, []), tables[2]).collect() == []
    flagged_df = flag_contamination(
        create_documents_df(spark, [(1, ITEM)]),
        create_df(spark, [], SCHEMAS["benchmark"]),
    )
    assert_same_rows(flagged_df, [(1, False, 0, None, 0, 0.0, 0)])


def test_contamination_query_matches_substring_search(spark, small_dir):
    items = [
        row.text.upper() for row in read_table(spark, small_dir, "benchmark").collect()
    ]
    docs = read_table(spark, small_dir, "documents").collect()
    expected = [
        (doc.doc_id, any(item in doc.text.upper() for item in items)) for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, small_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
