"""Tokenizers for tags, titles and plain text. Each returns an array, or null for null input."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, lower, split

# Whitespace and punctuation that separate the tokens of a free-text tag.
TAG_SEPARATORS = " \t\n*+&/%-$#')([],.!?;:\""

# Matches a release year in parentheses, or a single space.
TITLE_SEPARATOR_PATTERN = r" \([0-9]{4}\)| "


def split_tag(tag: Column) -> Column:
    """Lowercase a tag and split it on runs of separators. A leading or trailing separator yields an empty token."""
    separators = "".join("\\" + character for character in TAG_SEPARATORS)
    return split(lower(tag), f"[{separators}]+")


def split_title(title: Column) -> Column:
    """Split a title into non-empty words, dropping the release year and preserving case and punctuation."""
    return array_remove(split(title, TITLE_SEPARATOR_PATTERN), "")


def split_words(text: Column) -> Column:
    """Split text on single spaces without normalizing it. Empty tokens are kept."""
    return split(text, " ")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive)."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )
