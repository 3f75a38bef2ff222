"""What the exact stay queries return, stated in DuckDB SQL with no regard for cost. The tests compare the two."""

from affinity.charts.sql import CHART_LOG_INGEST, build_first_window_sql


def _feature_extraction_ctes(events: str) -> str:
    """The common table expressions ``stays``, ``means`` and ``firsts`` of a table of events."""
    return f"""w AS {build_first_window_sql(events)},
stays AS (
    SELECT hadm_id, date_diff('second', min(charttime), max(charttime)) / 3600 AS los,
           (count(cgid) = count(*))::INT AS cgid_flag
    FROM w WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
means AS (SELECT itemid, avg(value) AS mean FROM w GROUP BY itemid),
firsts AS (
    SELECT hadm_id, itemid, value FROM w
    QUALIFY row_number() OVER (PARTITION BY hadm_id, itemid ORDER BY charttime, row_id) = 1)"""


FEATURE_MATRIX = f"""
WITH {_feature_extraction_ctes('chart_events')}
SELECT hadm_id, itemid, coalesce(value, mean, 0) AS feature_value, value IS NULL AS imputed, los, cgid_flag
FROM (SELECT * FROM stays, means) LEFT JOIN firsts USING (hadm_id, itemid)"""

FEATURE_RANGES = f"""
WITH matrix AS ({FEATURE_MATRIX})
SELECT itemid AS feature, min(feature_value) AS min_value, max(feature_value) AS max_value,
       count(*) FILTER (imputed) AS n_imputed, max_value - min_value < 1e-9 AS is_constant
FROM (SELECT itemid, feature_value, imputed FROM matrix UNION ALL SELECT 'cgid_flag', cgid_flag, false FROM matrix)
GROUP BY itemid"""

APPLY_SAVED_SCALING = f"""
WITH ranges AS ({FEATURE_RANGES}),
fitted AS (SELECT itemid, coalesce(avg(value), 0) AS stand_in FROM {build_first_window_sql('chart_events')} GROUP BY itemid),
{_feature_extraction_ctes(f'({CHART_LOG_INGEST})')},
unscaled AS (
    SELECT hadm_id, itemid AS feature, coalesce(value, mean, stand_in) AS feature_value
    FROM (SELECT * FROM stays, fitted) LEFT JOIN means USING (itemid) LEFT JOIN firsts USING (hadm_id, itemid)
    UNION ALL SELECT hadm_id, 'cgid_flag', cgid_flag FROM stays)
SELECT hadm_id, feature, feature_value,
       CASE WHEN is_constant THEN 0.5 ELSE (feature_value - min_value) / (max_value - min_value) END AS scaled
FROM unscaled JOIN ranges USING (feature)"""

COUNT_ITEMS = f"SELECT count(DISTINCT itemid) AS n_items FROM {build_first_window_sql('chart_events')}"

VALIDATE_FEATURES = f"""
WITH requests AS (SELECT DISTINCT * FROM score_requests),
lacking AS (
    (SELECT request_id, itemid FROM requests, (SELECT DISTINCT itemid FROM {build_first_window_sql('chart_events')})
     EXCEPT SELECT request_id, unnest(features).itemid FROM requests)
    UNION ALL SELECT request_id, 'cgid_flag' FROM requests WHERE cgid_flag IS NULL
    UNION ALL SELECT request_id, 'los' FROM requests WHERE los IS NULL)
SELECT request_id, names IS NULL AS is_valid, coalesce(names, []) AS missing
FROM requests
LEFT JOIN (SELECT request_id, list(itemid ORDER BY itemid) AS names FROM lacking GROUP BY ALL) USING (request_id)"""

LOS_BASELINE_METRICS = f"""
WITH {_feature_extraction_ctes('chart_events')}
SELECT count(*) AS n_stays, avg(los) AS mean_los, sqrt(avg((los - p) ^ 2)) AS rmse, avg(abs(los - p)) AS mae,
       1 - sum(los * p) / nullif(sqrt(sum(los ^ 2) * sum(p ^ 2)), 0) AS cosine_distance
FROM (SELECT los, avg(los) OVER () AS p FROM stays)"""
