"""DuckDB reference queries for the delivery reports, used by the tests to validate the Spark jobs."""

SCHEMA_DRIFT_SQL = """
WITH objects AS (
    SELECT line_id, log_day, json_keys(line) AS keys FROM log_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
),
mapped AS (SELECT DISTINCT split_part(json_path, '.', 2) AS json_key FROM log_paths),
present AS (SELECT DISTINCT line_id, log_day, unnest(keys) AS json_key FROM objects)
SELECT log_day, json_key, 'missing' AS problem, count(*) AS record_count
FROM objects JOIN mapped ON NOT list_contains(keys, json_key) GROUP BY ALL
UNION ALL
SELECT log_day, json_key,
       CASE WHEN lower(json_key) IN (SELECT lower(json_key) FROM mapped) THEN 'wrong_case' ELSE 'unknown' END, count(*)
FROM present ANTI JOIN mapped USING (json_key) GROUP BY log_day, json_key
"""

LATENESS_SQL = """
WITH timed AS (SELECT (log_day - epoch_ms(ts)::DATE)::INT AS days_late FROM staging_events WHERE ts IS NOT NULL)
SELECT *, (SELECT count(*) FILTER (t.days_late BETWEEN 0 AND d.days_late) / count(*) FROM timed t) AS accepted_share
FROM (SELECT days_late, count(*) AS event_count FROM timed GROUP BY ALL) d
"""

DAILY_VOLUMES_SQL = """
WITH files AS (SELECT log_day, count(*) AS events FROM staging_events GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY))::DATE AS log_day FROM files),
compared AS (
    SELECT log_day, coalesce(events, 0) AS event_count,
           (SELECT median(events) FROM files f WHERE days.log_day - f.log_day IN (7, 14, 21, 28)) AS usual_events
    FROM days LEFT JOIN files USING (log_day)
)
SELECT *, CASE
    WHEN event_count = 0 THEN 'missing'
    WHEN 3 * event_count < 2 * usual_events THEN 'low'
    WHEN 2 * event_count > 3 * usual_events THEN 'high'
    ELSE 'normal'
END AS status
FROM compared
"""
