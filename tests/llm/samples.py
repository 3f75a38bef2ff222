"""Synthetic text in three artificial languages, plus edge-case documents."""

import random

from pyspark.sql.functions import create_map, lit

from affinity.llm.corpus import SCHEMAS
from tests.helpers import create_df

SYLLABLES = {
    "aa": "ta ko mi su ra ne ho ki".split(),
    "bb": "sch ung ber ein ach zü lich end".split(),
    "cc": "ño ría que cio al os dé va".split(),
}

CLASHING_COLUMNS = """
    row document fingerprint component_id label score lang_pred guess key start width tokens values template findings
    original learned block share trusted sums ids sequence_id rank place draw fold cell item_id perplexity keep
""".split()


def prose(seed, n_words, language="aa"):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\v\f"),
    (1004, "12345 !!! 678"),
    (1005, "Solo"),
    (1006, prose("repeated", 40)),
    (1006, prose("repeated", 40)),
    (1007, prose("repeated", 40)),
    (1007, prose("same id", 30)),
    (None, prose("no id", 30)),
    (None, None),
    (-(2**62), "ÉCOLE İstanbul 漢字 🎬\0 tab\tand\u00a0no-break  space <|endoftext|> "),
    (2**62 + 1, prose("very long", 60_000)),
    (1008, "x" * 100_000),
]


def create_documents_df(spark, texts, languages=None):
    """Create a documents DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    languages = languages or [None] * len(texts)
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for (doc_id, text), lang in zip(texts, languages)
    ]
    df = create_df(spark, rows, SCHEMAS["documents"])
    return df.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, create_map(lit("not"), lit("this")))
    )


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return [word.decode() for word in (text or "").encode().lower().split()]
