"""DuckDB reference SQL for the streaming jobs. Tests compare the results once all input has been processed."""

from affinity.catalog.sql import SIMILAR_MOVIES, TFIDF_TAGS
from affinity.charts.sql import LOADED_LINES, STATUS

STREAM_CHART_INGEST = f"""
SELECT row_id, line_id, subject_id, hadm_id, itemid, charttime, valuenum FROM ({LOADED_LINES})"""

STREAM_LENGTH_OF_STAY = """
SELECT hadm_id, min(charttime) AS first_time, max(charttime) AS last_time,
       date_diff('second', first_time, last_time) / 3600 AS los, count(DISTINCT row_id) AS n_events
FROM chart_events WHERE hadm_id IS NOT NULL AND charttime IS NOT NULL GROUP BY hadm_id"""

STREAM_DAILY_STATUS = f"""
SELECT charttime::DATE AS chart_date, itemid, count(*) FILTER (status = 'Normal') AS n_normal,
       count(*) FILTER (status = 'Warning') AS n_warning, count(*) FILTER (status = 'Error') AS n_error
FROM (SELECT DISTINCT *, {STATUS} AS status FROM chart_events) WHERE charttime IS NOT NULL GROUP BY ALL"""

STREAM_TFIDF_TAGS = f"SELECT token, movie_id, f, f_max, n, tf_idf FROM ({TFIDF_TAGS})"

STREAM_SIMILAR_MOVIES = SIMILAR_MOVIES
