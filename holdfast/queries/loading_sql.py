"""DuckDB SQL for the loading and cleaning queries."""

from holdfast.queries.shared_sql import (
    CSV_ROWS,
    FILLED_FIELDS,
    COMPLAINT_FLAG,
    LABEL,
    LOG_FIELDS,
    MEGABYTES,
    MINUTES,
    SUMS,
)

_HEADER = (
    "'user_id,timestamp,call_duration_mins,data_usage_mb,complaint_flag,churn_label'"
)

_BAD_CELL = """(
    (cells[2] <> '' AND event_time IS NULL) OR (cells[3] <> '' AND call_duration_mins IS NULL)
    OR (cells[4] <> '' AND data_usage_mb IS NULL) OR (cells[5] <> '' AND complaint_flag IS NULL)
    OR (cells[6] <> '' AND churn_label IS NULL))"""

USAGE_LOG_TYPED = f"SELECT {LOG_FIELDS} FROM usage_log"

CSV_SCAN = f"SELECT {LOG_FIELDS} FROM {CSV_ROWS}"

LOAD_ROW_COUNT = f"SELECT count(*) AS row_count FROM {CSV_ROWS}"

DROP_NULL_KEYS = f"SELECT {LOG_FIELDS} FROM usage_log WHERE user_id IS NOT NULL"

FILL_MISSING = f"SELECT {FILLED_FIELDS} FROM usage_log"

CLEAN_PREVIEW = f"""
SELECT {FILLED_FIELDS} FROM usage_log WHERE user_id IS NOT NULL ORDER BY ALL NULLS FIRST LIMIT 5"""

CLEAN_LOG_JOB = f"SELECT {FILLED_FIELDS} FROM {CSV_ROWS} WHERE user_id IS NOT NULL"

CSV_TO_TYPED_ARCHIVE = f"SELECT file_name, {LOG_FIELDS} FROM {CSV_ROWS}"

CSV_LOAD_AUDIT = f"""
SELECT h.file_name, h.line_text = {_HEADER} AS header_ok, count(r.line_no) AS row_count,
    count(*) FILTER (len(cells) < 6) AS short_rows, count(*) FILTER (len(cells) > 6) AS long_rows,
    count(*) FILTER (cells[1] = '') AS keyless_rows, count(*) FILTER ({_BAD_CELL}) AS bad_cell_rows
FROM log_lines h LEFT JOIN {CSV_ROWS} r USING (file_name)
WHERE h.line_no = 1 GROUP BY ALL"""

CSV_STRICT_QUARANTINE = f"""
SELECT r.file_name, r.line_no, r.line_text,
    CASE WHEN h.line_text <> {_HEADER} THEN 'bad_header' WHEN len(cells) <> 6 THEN 'field_count'
        WHEN cells[1] = '' THEN 'no_key' WHEN {_BAD_CELL} THEN 'bad_cell' END AS reason
FROM {CSV_ROWS} r JOIN log_lines h ON h.file_name = r.file_name AND h.line_no = 1
WHERE reason IS NOT NULL"""

CSV_EXPORT_ROUNDTRIP = (
    f"SELECT * REPLACE (nullif(user_id, '') AS user_id) FROM ({USAGE_LOG_TYPED})"
)


def _column_report_sql(table: str, column: str) -> str:
    name_columns = f"'{table}' AS table_name, '{column}' AS column_name"
    if (table, column) == ("scoring_log", "churn_label"):
        return f"SELECT {name_columns}, 'missing', count(*), NULL, NULL FROM {table}"
    status = (
        "if(count(user_id) < count(*), 'null_key', 'ok')"
        if column == "user_id"
        else "'ok'"
    )
    is_nan = (
        f"isnan({column})"
        if column in ("call_duration_mins", "data_usage_mb")
        else "false"
    )
    return f"""
SELECT {name_columns}, {status} AS status, count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(*) FILTER ({is_nan}) AS nan_count
FROM {table}"""


SCHEMA_VALIDATION_REPORT = " UNION ALL ".join(
    _column_report_sql(table, column)
    for table in ("usage_log", "scoring_log")
    for column in LOG_FIELDS.split(", ")
)

DAILY_LOG_QUALITY = """
SELECT received_at::DATE AS received_date, count(*) AS row_count, count(*) - count(user_id) AS dropped_rows,
    count(user_id) FILTER (call_duration_mins IS NULL OR isnan(call_duration_mins)) AS filled_minutes,
    count(user_id) FILTER (data_usage_mb IS NULL OR isnan(data_usage_mb)) AS filled_megabytes,
    count(user_id) FILTER (complaint_flag IS NULL) AS filled_flags,
    count(user_id) FILTER (
        call_duration_mins < 0 OR isinf(call_duration_mins) OR data_usage_mb < 0 OR isinf(data_usage_mb)
        OR complaint_flag NOT IN (0, 1) OR churn_label NOT IN (0, 1)) AS impossible_rows,
    count(user_id) FILTER (event_time IS NULL) AS undated_rows,
    count(user_id) FILTER (received_at > event_time + INTERVAL 72 HOUR) AS late_rows,
    count(user_id) FILTER (event_time > received_at) AS future_rows
FROM usage_log GROUP BY 1"""

CLEAN_LOG_DAILY_TABLE = f"""
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'undated') AS event_day, count(*) AS row_count,
    count(DISTINCT user_id) AS users, {SUMS}
FROM usage_log WHERE user_id IS NOT NULL GROUP BY 1"""

RESENT_EVENT_IMPACT = f"""
SELECT user_id, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS distinct_events,
    sum({MINUTES}) FILTER (copy_no > 1) AS surplus_minutes,
    sum({MEGABYTES}) FILTER (copy_no > 1) AS surplus_megabytes,
    (sum({COMPLAINT_FLAG}) FILTER (copy_no > 1))::BIGINT AS surplus_complaints
FROM (SELECT *, row_number() OVER (PARTITION BY {LOG_FIELDS}) AS copy_no FROM usage_log)
WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(copy_no) > 1"""

LABEL_AUDIT = f"""
SELECT user_id, {LABEL}, count(churn_label) AS labelled_events,
    count(*) FILTER (churn_label = 1) AS churn_events,
    min(event_time) FILTER (churn_label = 1) AS first_churn_time,
    CASE WHEN labelled_events = 0 THEN 'unknown'
        WHEN count(*) FILTER (churn_label NOT IN (0, 1)) > 0 THEN 'invalid'
        WHEN churn_events = 0 THEN 'retained'
        WHEN max(event_time) FILTER (churn_label = 0) > max(event_time) FILTER (churn_label = 1)
            THEN 'returned'
        ELSE 'churned' END AS status
FROM usage_log WHERE user_id IS NOT NULL GROUP BY user_id"""

DELIVERY_INTAKE_JOB = f"""
WITH files AS (
    SELECT file_name, line_text = {_HEADER} AS labelled,
        {_HEADER} IN (line_text, line_text || ',churn_label') AS accepted
    FROM log_lines WHERE line_no = 1),
deliveries AS (
    SELECT 'typed' AS kind, unnest(['usage_log', 'scoring_log']) AS delivery, true AS accepted
    UNION ALL SELECT 'csv', file_name, accepted FROM files),
admitted AS (
    SELECT 'typed' AS kind, 'usage_log' AS delivery, user_id, event_time, churn_label FROM usage_log
    UNION ALL SELECT 'typed', 'scoring_log', user_id, event_time, NULL FROM scoring_log
    UNION ALL SELECT 'csv', file_name, user_id, event_time, if(labelled, churn_label, NULL)
        FROM {CSV_ROWS} JOIN files USING (file_name) WHERE accepted)
SELECT kind, delivery, accepted, count(user_id) AS row_count, count(DISTINCT user_id) AS users,
    count(churn_label) AS labelled_rows, min(event_time) AS first_event, max(event_time) AS last_event
FROM deliveries LEFT JOIN (FROM admitted WHERE user_id IS NOT NULL) USING (kind, delivery) GROUP BY 1, 2, 3"""
