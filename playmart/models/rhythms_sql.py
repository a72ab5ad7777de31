"""DuckDB reference queries for listening shares and hourly plays, used by tests to validate the Spark jobs."""

from playmart.analytics.listening_sql import LISTENING

LISTENING_SHARES_SQL = f"""
WITH {LISTENING}
SELECT userid AS user_id, avg((part = 0)::INT) AS night, avg((part = 1)::INT) AS morning,
       avg((part = 2)::INT) AS afternoon, avg((part = 3)::INT) AS evening, avg((weekday > 5)::INT) AS weekend
FROM (SELECT userid, hour(epoch_ms(ts)) // 6 AS part, isodow(epoch_ms(ts)) AS weekday FROM plays)
GROUP BY userid
"""

PLAYS_PER_HOUR_SQL = f"""
WITH {LISTENING}
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS play_count FROM plays GROUP BY ALL
"""
