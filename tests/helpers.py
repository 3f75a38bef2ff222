"""Helpers for comparing query results with each other and with DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa

from affinity.sources.schemas import SCHEMAS
from affinity.sources.tables import table_path

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def fetch_sql_rows(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    columns = spark.createDataFrame([], schema).columns
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows), strict=True))), schema
    )


def _order(value):
    if isinstance(value, (list, tuple)):
        return 1, [_order(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=_order
        )
        for rows in (actual, expected)
    )
    _assert_same_lists(actual, expected)


def _assert_same_lists(actual, expected):
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if left != right and not _values_match(left, right)
    ]
    assert not mismatches, f"actual and expected rows differ, first in {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame's schema and rows match a DuckDB query over the tables in ``data_dir``."""
    connection = connect_duckdb(data_dir)
    columns = connection.sql(f"DESCRIBE {query}").fetchall()
    assert df.dtypes == [
        (name, DUCKDB_TYPES[dtype]) for name, dtype, *_ in columns
    ], df.dtypes

    connection.register("actual", df.toArrow())
    sort_columns = ", ".join(
        f'"{name}"'
        for name, _ in sorted(df.dtypes, key=lambda column: column[1] == "double")
    )
    results = (
        connection.sql(f"FROM {source} ORDER BY {sort_columns}").fetchall()
        for source in ("actual", f"({query})")
    )
    _assert_same_lists(*results)


def relative_mae(labels_and_predictions):
    """Return the mean absolute error relative to a baseline that always predicts the mean label."""
    pairs = list(labels_and_predictions)
    mean = sum(label for label, _ in pairs) / len(pairs)
    return sum(abs(label - prediction) for label, prediction in pairs) / sum(
        abs(label - mean) for label, _ in pairs
    )


def get_final_plan(df):
    """Run a query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def check_concurrently(check, cases):
    """Run a check on each case in a thread pool. Tiny Spark jobs leave most cores idle when run sequentially."""

    def run_case(case):
        try:
            check(case)
        except Exception as error:
            error.add_note(f"in case {case}")
            raise

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_case, cases))
