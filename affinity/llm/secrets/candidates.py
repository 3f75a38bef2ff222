"""Extract candidate secret spans from text using regex rules."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 32


class Rule(NamedTuple):
    """A rule that extracts the last group of each leftmost ``pattern`` match, if at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int


CERTAIN_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 20),
    Rule("hex", r"([0-9a-f]{24,})", 24),
)
"""High-confidence rules whose matches are always reported."""

CANDIDATE_RULES = (
    Rule(
        "value",
        r"""(?:[:=]>?\x20*|Bearer\x20|Basic\x20)["']?([^\s"',;:=@<>()]{6,})""",
        6,
    ),
    Rule("opaque", r"([A-Za-z0-9+/_-]{16,}={0,2})", 16),
)
"""Broad rules matching any assigned value or long key-like string. The classifier decides which are secrets."""

RULES = CERTAIN_RULES + CANDIDATE_RULES
KINDS = tuple(rule.kind for rule in RULES)
CERTAIN_KINDS = KINDS[: len(CERTAIN_RULES)]


class Candidate(NamedTuple):
    """A candidate secret with its surrounding context. Offsets are in code points and ``end`` is exclusive.

    ``match_start`` is the start of the rule's full match, which for an assigned value includes the assignment target.
    """

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str
    match_start: int


def find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Scan each text in full and return its candidates, sorted by start offset and then by rule order."""
    results: list[list[Candidate]] = [[] for _ in range(len(texts))]
    for rule in RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        # Prefilter with Arrow's regex engine: it skips non-matching texts much faster but returns no match offsets.
        for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if end - start >= rule.min_length:
                    before = text[max(0, start - CONTEXT_CHARS) : start]
                    after = text[end : end + CONTEXT_CHARS]
                    results[row].append(
                        Candidate(
                            rule.kind,
                            start,
                            end,
                            before,
                            text[start:end],
                            after,
                            match.start(),
                        )
                    )
    return [
        sorted(candidates, key=lambda candidate: candidate.start)
        for candidates in results
    ]
