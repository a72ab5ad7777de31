"""DuckDB reference queries used to test the Spark reports on warehouse tables."""

from playmart.plans.star_sql import STAR_SCHEMA_CTES

PLAYS_PER_SONG_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT song_id, title, count(*) AS play_count, count(DISTINCT user_id) AS listeners
FROM songplays JOIN songs USING (song_id) GROUP BY ALL
"""

HOURLY_ACTIVITY_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT year, month, day, hour, week, weekday, count(DISTINCT start_time) AS active_seconds,
       count(song_id) AS play_count
FROM "time" LEFT JOIN songplays USING (start_time)
WHERE start_time >= TIMESTAMP '2024-12-28' AND start_time < TIMESTAMP '2025-01-04'
GROUP BY ALL
"""
