"""What the chart queries return, stated in DuckDB SQL with no regard for cost. The tests compare the two."""

from affinity.sources.sql import (
    parse_id_sql,
    parse_number_sql,
    split_lines_cte,
    parse_timestamp_sql,
)


def build_first_window_sql(events: str, hours: int = 1440) -> str:
    """A subquery: each event of the first windows once, with its finite number as ``value``."""
    return f"""(
    SELECT * EXCLUDE (m), CASE WHEN isfinite(valuenum) THEN valuenum END AS value
    FROM (SELECT DISTINCT *, min(epoch(charttime)) OVER (PARTITION BY subject_id) / 3600 AS m FROM {events})
    WHERE epoch(charttime) > floor(m) * 3600 AND epoch(charttime) < ceil(m + {hours}) * 3600)"""


def _build_histogram_cte(values: str, position: str) -> str:
    """The common table expression ``histogram`` over a subquery with a group ``g`` and a value ``v``."""
    return f"""vals AS ({values}),
shapes AS (
    SELECT g, low, high,
           CASE WHEN low = high THEN 1 ELSE [k FOR k IN range(1, 500) IF k * k * k >= 8 * s][1] END AS k
    FROM (SELECT g, min(v) AS low, max(v) AS high, count(*) AS s FROM vals GROUP BY g)),
binned AS (
    SELECT g, CASE WHEN k = 1 THEN 0 ELSE least(k - 1, {position}) END::INT AS bin, count(*) AS n
    FROM vals JOIN shapes USING (g) GROUP BY ALL),
histogram AS (
    SELECT g, bin, low, high, k, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(k))::INT AS bin FROM shapes) LEFT JOIN binned USING (g, bin))"""


def _build_stay_histogram_sql(group: str) -> str:
    seconds = f"""
    SELECT {group} AS g, date_diff('second', min(charttime), max(charttime)) AS v
    FROM chart_events WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL GROUP BY g, hadm_id"""
    return f"""
WITH {_build_histogram_cte(seconds, 'k * (v - low) // (high - low)')}
SELECT g AS subject_id, bin, (low + bin * (high - low) / k) / 3600 AS lo,
       (low + (bin + 1) * (high - low) / k) / 3600 AS hi, n AS n_stays
FROM histogram"""


_HOUR_COUNTS = f"[{', '.join(f'count(*) FILTER (hour(charttime) = {hour})' for hour in range(24))}]"

STATUS = "CASE WHEN error_flag = '1' THEN 'Error' WHEN warning_flag = '1' THEN 'Warning' ELSE 'Normal' END"

_CHECKED_LINES = f"""{split_lines_cte('chart_lines')},
typed AS (
    SELECT line_id, file_name, {parse_id_sql('f[1]')} AS row_id, {parse_id_sql('f[2]')} AS subject_id,
           {parse_id_sql('f[3]')} AS hadm_id, {parse_id_sql('f[4]')} AS icustay_id, f[5] AS itemid,
           {parse_timestamp_sql('f[6]')} AS charttime, {parse_timestamp_sql('f[7]')} AS storetime, {parse_id_sql('f[8]')} AS cgid,
           f[9] AS value_text, {parse_number_sql('f[10]')} AS valuenum, f[11] AS valueuom, f[12] AS warning_flag,
           f[13] AS error_flag, f[14] AS resultstatus, f[15] AS stopped,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN len(f) IS DISTINCT FROM 15 THEN 'shape'
                WHEN row_id IS NULL OR subject_id IS NULL OR {parse_id_sql('f[5]')} IS NULL THEN 'id'
                WHEN charttime IS NULL THEN 'time' END AS flaw
    FROM lines),
checked AS (
    SELECT * EXCLUDE (flaw),
           coalesce(flaw, if(line_id = min(line_id) OVER (PARTITION BY row_id, flaw), 'loaded', 'repeat')) AS fate
    FROM typed)"""

LOADED_LINES = f"WITH {_CHECKED_LINES} SELECT * EXCLUDE (file_name, fate) FROM checked WHERE fate = 'loaded'"

CHART_LOG_INGEST = f"SELECT * EXCLUDE (line_id) FROM ({LOADED_LINES})"

CHART_LOG_AUDIT = f"""
WITH {_CHECKED_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (fate = 'header') AS n_header,
       count(*) FILTER (fate = 'shape') AS n_bad_shape, count(*) FILTER (fate = 'id') AS n_bad_id,
       count(*) FILTER (fate = 'time') AS n_bad_time, count(*) FILTER (fate = 'repeat') AS n_repeat,
       count(*) FILTER (fate = 'loaded') AS n_loaded
FROM checked GROUP BY file_name"""

FIRST_WINDOW_EVENTS = f"""
SELECT row_id, subject_id, hadm_id, itemid, charttime, valuenum, cgid IS NOT NULL AS has_cgid
FROM {build_first_window_sql('chart_events')}"""

FIRST_DAY_SUMMARY = f"""
SELECT subject_id, itemid, count(*) AS n_events, count(value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM {build_first_window_sql('chart_events', 24)} GROUP BY ALL"""

ITEM_MEANS = f"""
SELECT itemid, count(value) AS n_values, avg(value) AS mean_value, count(DISTINCT hadm_id) AS n_stays
FROM {build_first_window_sql('chart_events')} GROUP BY ALL"""

FIRST_VALUE_PER_ITEM = f"""
SELECT hadm_id, itemid, row_id, charttime, valuenum FROM {build_first_window_sql('chart_events')} WHERE hadm_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hadm_id, itemid ORDER BY charttime, row_id) = 1"""

STAY_FLAGS = f"""
SELECT hadm_id, count(*) AS n_events, (count(cgid) = count(*))::INT AS cgid_flag,
       (count(nullif(resultstatus, '')) = count(*))::INT AS resultstatus_flag
FROM {build_first_window_sql('chart_events')} WHERE hadm_id IS NOT NULL GROUP BY hadm_id"""

PATIENT_SLICE = """
SELECT * EXCLUDE (row_id, subject_id) FROM chart_events
WHERE subject_id = (SELECT subject_id FROM chart_events GROUP BY 1 ORDER BY count(*) DESC, subject_id LIMIT 1)"""

VALUES_PER_TIME = f"""
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY charttime, row_id) AS seq, row_id,
       epoch(charttime)::BIGINT AS epoch_s, strftime(charttime, '%Y-%m-%d') AS date_label, valuenum,
       {STATUS} AS measurement
FROM chart_events WHERE charttime IS NOT NULL AND isfinite(valuenum)"""

ITEM_HISTOGRAM = (
    "SELECT subject_id, itemid, count(*) AS n_events FROM chart_events GROUP BY ALL"
)

ITEM_COUNT_HISTOGRAM = f"""
WITH {_build_histogram_cte(f'SELECT subject_id AS g, n_events AS v FROM ({ITEM_HISTOGRAM})', 'k * (v - low) // (high - low)')}
SELECT g AS subject_id, bin, low + bin * (high - low) / k AS lo, low + (bin + 1) * (high - low) / k AS hi, n AS n_items
FROM histogram"""

LENGTH_OF_STAY = """
SELECT hadm_id, min(charttime) AS first_time, max(charttime) AS last_time,
       date_diff('second', first_time, last_time) / 3600 AS los
FROM chart_events WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL GROUP BY hadm_id"""

LOS_HISTOGRAM = _build_stay_histogram_sql("subject_id")

COHORT_LOS_HISTOGRAM = (
    f"SELECT * EXCLUDE (subject_id) FROM ({_build_stay_histogram_sql('true')})"
)

ITEM_VALUE_HISTOGRAM = f"""
WITH {_build_histogram_cte('SELECT itemid AS g, valuenum AS v FROM chart_events WHERE isfinite(valuenum)',
                 'floor(((v - low) * k) / (high - low))')}
SELECT g AS itemid, bin, low AS value_min, (high - low) / k AS bin_width, n AS n_values FROM histogram"""

ITEM_HOUR_COUNTS = f"""
SELECT itemid, {_HOUR_COUNTS} AS hour_counts, count(*) AS total
FROM chart_events WHERE charttime IS NOT NULL GROUP BY itemid"""

STACKED_DAILY_ITEMS = f"""
WITH timed AS (SELECT subject_id, itemid, charttime FROM chart_events WHERE charttime IS NOT NULL),
totals AS (SELECT subject_id, itemid, count(*) AS n FROM timed GROUP BY ALL),
cuts AS (SELECT subject_id, coalesce(list(n ORDER BY n DESC)[11], 1) AS t FROM totals GROUP BY ALL),
labelled AS (
    SELECT subject_id, if(n > t, itemid, 'Others') AS item, charttime
    FROM timed JOIN totals USING (subject_id, itemid) JOIN cuts USING (subject_id)
    UNION ALL SELECT subject_id, 'Others', NULL FROM cuts)
SELECT subject_id, item, {_HOUR_COUNTS} AS hour_counts, count(charttime) AS total
FROM labelled GROUP BY subject_id, item"""

CAREGIVER_ITEM_QUANTITY = """
SELECT subject_id, row_id, cgid, itemid, try_cast(step AS BIGINT) AS base,
       try_cast(step * round(valuenum / nullif(step, 0)) AS BIGINT) AS quantity
FROM (SELECT *, round((max(valuenum) OVER patient - min(valuenum) OVER patient) / 6) AS step
      FROM chart_events WHERE isfinite(valuenum) WINDOW patient AS (PARTITION BY subject_id))"""

PATIENT_REPORT = f"""
SELECT subject_id, count(charttime) FILTER (isfinite(valuenum)) AS n_points, count(DISTINCT itemid) AS n_items,
       count(*) AS n_events, count(DISTINCT hadm_id) FILTER (charttime IS NOT NULL) AS n_stays,
       coalesce(max(stacked), 0) AS n_stacked, count(*) FILTER (isfinite(valuenum)) AS n_quantities
FROM chart_events
LEFT JOIN (SELECT subject_id, count(*) AS stacked FROM ({STACKED_DAILY_ITEMS}) GROUP BY ALL) USING (subject_id)
GROUP BY subject_id"""
