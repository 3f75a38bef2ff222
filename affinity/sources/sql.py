"""CSV line parsing in DuckDB SQL, used by the reference statements that queries are tested against."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'


def split_lines_cte(table: str) -> str:
    """Build the ``lines`` CTE, which adds a list ``f`` of unquoted fields (null if the quoting is malformed)."""
    return f"""lines AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
        nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(raw_line || ',', '({_FIELD_PATTERN}),', 1)] END AS f
    FROM {table})"""


def parse_id_sql(expr: str) -> str:
    """Build SQL that parses a field as an ID, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN try_cast({expr} AS BIGINT) END"


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a field as a decimal number, yielding null if it is invalid."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a field as a timestamp, yielding null unless it exactly matches the source format."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )
