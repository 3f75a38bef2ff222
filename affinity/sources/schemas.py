"""The declared schema of every input table. Nothing is inferred, so reading a table starts no job."""

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_line string"

SCHEMAS = {
    "movies": "movie_id bigint, title string",
    "movie_ratings": "user_id bigint, movie_id bigint, rating double",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "tag_searches": "search_id bigint, terms string",
    "follow_edges": "user_id bigint, follows_id bigint",
    "chart_events": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid string, "
        "charttime timestamp_ntz, storetime timestamp_ntz, cgid bigint, value_text string, "
        "valuenum double, valueuom string, warning_flag string, error_flag string, "
        "resultstatus string, stopped string"
    ),
    "score_requests": (
        "request_id bigint, sent_at timestamp_ntz, cgid_flag int, los double, "
        "features array<struct<itemid: string, valuenum: double>>"
    ),
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "chart_lines": LINES_SCHEMA,
    "catalog_lines": LINES_SCHEMA,
    "follow_lines": LINES_SCHEMA,
}
