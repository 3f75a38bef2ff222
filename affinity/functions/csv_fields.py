"""Strict parsing of CSV lines and field values.

Spark's CSV reader repairs malformed quoting and trims numbers, so it cannot identify invalid lines.
These expressions accept only the documented formats and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# An RFC 4180 field: either double-quoted with inner quotes doubled, or unquoted with no quotes or commas.
# Possessive quantifiers prevent a stack overflow on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Accepted formats for ids, numbers and timestamps.
_ID = r"[0-9]{1,18}"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Return a line's unquoted fields, or null if its quoting is malformed. Lines without quotes skip the regex."""
    valid_line = _null_unless_matches(line, f"{_FIELD}(?:,{_FIELD})*+")
    fields = regexp_extract_all(concat(valid_line, lit(",")), lit(f"({_FIELD}),"))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def as_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return when(text != "", text)


def as_code(text: Column) -> Column:
    """Validate a code of 1 to 18 digits, keeping it as a string."""
    return _null_unless_matches(text, _ID)


def as_id(text: Column) -> Column:
    """Parse 1 to 18 digits as a 64-bit integer."""
    return as_code(text).try_cast("bigint")


def as_number(text: Column) -> Column:
    """Parse a decimal number such as ``4``, ``-0.5``, ``.5``, ``3.`` or ``1e2``. ``NaN`` is rejected."""
    return _null_unless_matches(text, _DECIMAL).try_cast("double")


def as_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``, without time zone conversion."""
    return _null_unless_matches(text, _TIME).try_cast("timestamp_ntz")
