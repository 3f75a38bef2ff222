"""Generate labelled training findings from an unlabelled corpus.

Two sources are combined. Existing candidates are labelled heuristically where that is safe: high-confidence rule
matches are positives and plain words are negatives. Synthetic credentials and hard negatives are also injected into
corpus passages, so the classifier learns formats that the rules miss in the contexts where it must detect them.
"""

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from affinity.llm.batches import blocks, sanitize_text
from affinity.llm.secrets.candidates import (
    CERTAIN_KINDS,
    CONTEXT_CHARS,
    Candidate,
    find_candidates,
)

NUM_SYNTHETIC_LINES = 12_000

FINDINGS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }
)

# Typical variable names for credentials and for non-sensitive settings.
_SECRET_NAMES = "pwd pass passphrase key auth credential private_key access_key session_key signing_key".split()
_NON_SECRET_NAMES = "name id path version date host title user file type note request_id region mode count".split()
# Templates for assignments, and for credentials in auth headers and connection strings.
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} => '{}'",
    "--{}={}",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {1}",
    "Authorization: Basic {1}",
    "postgres://{0}:{1}@db.example.com/{0}",
)
# Publicly documented access token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "ASIA",
    "npm_",
    "hf_",
    "eyJ",
)
# Vocabulary for generating identifiers and paths.
_CODE_WORDS = """
    get set user name value config server client request handler manager factory default service index content report
    data file test main source build example your here public static list item event change me
""".split()

_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
)


def label_findings(docs: DataFrame, lines: int = NUM_SYNTHETIC_LINES) -> DataFrame:
    """Return labelled ``FINDINGS_SCHEMA`` rows from each text and from synthetic lines injected into it.

    Each text gets one synthetic line, or as many as needed to reach ``lines`` in total. Duplicate texts produce
    identical findings.
    """
    texts = docs.select(sanitize_text().alias("text"))
    lines_per_text = -(
        -lines // max(texts.select(xxhash64("text")).distinct().count(), 1)
    )

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            labelled = [
                *_label_existing_findings(block["text"]),
                *_generate_synthetic_findings(block["text"], lines_per_text),
            ]
            rows = [
                candidate._asdict() | {"label": int(is_secret)}
                for candidate, is_secret in labelled
            ]
            yield pa.RecordBatch.from_pylist(rows, FINDINGS_SCHEMA)

    return texts.mapInArrow(label_partition, from_arrow_schema(FINDINGS_SCHEMA))


def _label_existing_findings(texts: pa.Array) -> Iterator[tuple[Candidate, bool]]:
    for candidates in find_candidates(texts):
        for candidate in candidates:
            value = candidate.value
            if candidate.kind in CERTAIN_KINDS:
                yield candidate, True
            elif (
                candidate.kind == "opaque"
                and value.isalpha()
                and (value.isupper() or value[1:].islower())
            ):
                yield candidate, False


def _generate_synthetic_findings(
    texts: pa.Array, lines_per_text: int
) -> Iterator[tuple[Candidate, bool]]:
    passages, secrets = [], []
    for text in texts.to_pylist():
        rng = random.Random(text)
        words = [
            word
            for word in text.split()
            if word.isalpha() and len(word) <= CONTEXT_CHARS
        ] or _CODE_WORDS
        for _ in range(lines_per_text):
            vocab = rng.choice([words, _CODE_WORDS])
            line, secret = (
                _generate_secret_line(rng, vocab)
                if rng.random() < 0.5
                else (_generate_non_secret_line(rng, vocab), "")
            )
            offset = rng.randint(0, len(text))
            before = rng.choice(
                [text[max(0, offset - CONTEXT_CHARS) : offset] + sep for sep in "  \n"]
                + [""]
            )
            after = rng.choice(
                [
                    sep + text[offset : offset + CONTEXT_CHARS]
                    for sep in (" ", "\n", ", ")
                ]
                + [""]
            )
            passages.append(before + line + after)
            secrets.append(secret)
    for secret, candidates in zip(
        secrets, find_candidates(pa.array(passages, pa.string()))
    ):
        for candidate in candidates:
            is_secret = bool(secret) and (
                candidate.value in secret or secret in candidate.value
            )
            if is_secret or candidate.kind not in CERTAIN_KINDS:
                yield candidate, is_secret


def _generate_secret_line(rng: random.Random, words: list[str]) -> tuple[str, str]:
    """Return ``(line, secret)`` for a random credential. Only long keys may appear without identifying context."""
    prefix = rng.choice(["", rng.choice(_TOKEN_PREFIXES)])
    key = prefix + "".join(
        rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 64))
    )
    random_password = "".join(
        rng.choices(_ALPHANUMERIC + "!#$%&*", k=rng.randint(8, 18))
    )
    word_password = (
        f"{rng.choice(words).title()}{rng.randint(1000, 99999)}{rng.choice('!#$*')}"
    )
    secret = rng.choice([key, key, random_password, word_password])
    lines = [_format_assignment(rng, _SECRET_NAMES, secret)] * 3 + [
        rng.choice(_CREDENTIAL_TEMPLATES).format(rng.choice(words), secret)
    ]
    return rng.choice(lines + [key] * 4 * (secret == key)), secret


def _generate_non_secret_line(rng: random.Random, words: list[str]) -> str:
    """Generate a hard negative: a line with a long string or assigned value that is not a credential."""
    parts = [word.lower() for word in rng.choices(words, k=rng.randint(3, 7))]
    value = rng.choice(
        [
            rng.choice([str.lower, str.upper, str.title])("".join(parts)),
            rng.choice([str.lower, str.upper])(rng.choice("_-/.").join(parts)),
            parts[0]
            + "".join(map(str.title, parts[1:]))
            + rng.choice(["", "2", "V1", "64"]),
            f"https://www.example.com/{'/'.join(parts[:3])}/{rng.randint(1, 99999)}",
            " ".join(parts),
            str(uuid.UUID(int=rng.getrandbits(128), version=4)),
            str(rng.randrange(10 ** rng.randint(6, 20))),
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            f"{rng.randint(1990, 2040)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
            rng.choice("xX*-_0") * rng.randint(8, 23),
        ]
    )
    return rng.choice(
        [value, _format_assignment(rng, rng.choice([_NON_SECRET_NAMES, parts]), value)]
    )


def _format_assignment(rng: random.Random, names: list[str], value: str) -> str:
    name = rng.choice(["", "", rng.choice(_CODE_WORDS) + "_"]) + rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper(), name.title()]), value
    )
