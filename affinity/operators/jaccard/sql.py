"""Jaccard similarity in plain DuckDB SQL, for the reference queries used in tests."""


def jaccard_ctes(
    table: str, entity_col: str, member_col: str, min_size: int = 0
) -> str:
    """Return SQL for two CTEs: ``members``, and all overlapping ``pairs`` in both directions."""
    return f"""members AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS size
    FROM (SELECT DISTINCT {entity_col} AS entity, {member_col} AS member FROM {table}) QUALIFY size >= {min_size}),
pairs AS (
    SELECT x.entity AS a, y.entity AS b, count(*) AS i, x.size + y.size - i AS u, i / u AS ji
    FROM members x JOIN members y ON x.member = y.member AND x.entity <> y.entity
    GROUP BY a, b, x.size, y.size)"""
