"""DuckDB reference queries used by the tests to verify the final output of the Spark live reports."""

from playmart.analytics.listening_sql import LISTENING

_ON_TIME_EVENTS_CTE = "timely AS (SELECT * FROM staging_events WHERE log_day - epoch_ms(ts)::DATE BETWEEN 0 AND 3)"

HOURLY_PLAYS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS play_count,
       count(DISTINCT userid) AS listeners
FROM (SELECT DISTINCT userid, sessionid, ts, level, artist, song FROM timely WHERE page = 'NextSong')
GROUP BY ALL
"""

ERROR_ALERTS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT epoch_ms((ts // 900000 - quarters_back) * 900000) AS window_start, count(*) AS request_count,
       count(*) FILTER (status >= 400) AS error_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM timely)
GROUP BY ALL HAVING error_count >= 3 AND 10 * error_count >= request_count
"""

VISITS_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE},
paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS after_pause
    FROM timely WHERE userid IS NOT NULL
)
SELECT userid AS user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS play_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM paused)
GROUP BY userid, visit
"""

DAILY_CHART_SQL = f"""
WITH {LISTENING}
SELECT play_date,
       (row_number() OVER (PARTITION BY play_date ORDER BY play_count DESC, artist, song))::INT AS chart_rank,
       artist, song, play_count
FROM (SELECT epoch_ms(ts)::DATE AS play_date, artist, song, count(*) AS play_count FROM plays GROUP BY ALL)
QUALIFY chart_rank <= 10
"""
