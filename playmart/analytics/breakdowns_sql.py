"""DuckDB reference queries for the play breakdowns, used in tests to validate the Spark jobs."""

from playmart.plans.star_sql import STAR_SCHEMA_CTES

BY_WEEKDAY_AND_HOUR_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT (slot // 24)::INT AS weekday, (slot % 24)::INT AS hour, count(song_id) AS play_count,
       count(*) FILTER (level = 'free') AS free_plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM range(168) hours(slot) LEFT JOIN songplays ON slot = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY slot
"""

CALENDAR_ROLLUP_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT year, month, day, level, count(*) AS play_count, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs_played
FROM songplays JOIN "time" USING (start_time)
GROUP BY ROLLUP (year, month, day), ROLLUP (level) HAVING count(*) > 0
"""

BY_RELEASE_DECADE_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT level, decade, count(*) AS play_count, count(DISTINCT song_id) AS songs_played,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM songplays
LEFT JOIN (SELECT song_id, max(year) // 10 * 10 AS decade FROM staging_songs WHERE year > 0 GROUP BY song_id)
    USING (song_id)
GROUP BY level, decade
"""

PAID_ARTIST_SHARES_SQL = f"""
WITH {STAR_SCHEMA_CTES},
paid AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS month_plays,
           count(*) OVER (PARTITION BY month_start, user_id) AS own_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS month_listeners
    FROM (SELECT *, date_trunc('month', start_time)::DATE AS month_start FROM songplays WHERE level = 'paid')
)
SELECT month_start, artist_id, count(*) AS play_count, count(*) / month_plays AS pooled_share,
       fsum(1 / own_plays) / month_listeners AS listener_share
FROM paid GROUP BY month_start, artist_id, month_plays, month_listeners
"""

BY_ARTIST_REGION_SQL = f"""
WITH {STAR_SCHEMA_CTES},
positions AS (
    SELECT artist_id, artist_latitude, artist_longitude
    FROM staging_songs WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude) = 1
)
SELECT (floor(artist_latitude / 10) * 10)::INT AS cell_latitude,
       (floor(artist_longitude / 10) * 10)::INT AS cell_longitude,
       count(*) AS play_count, count(DISTINCT artist_id) AS artist_count, count(DISTINCT user_id) AS listeners
FROM songplays LEFT JOIN positions USING (artist_id) GROUP BY ALL
"""

BY_DEVICE_SQL = rf"""
WITH {STAR_SCHEMA_CTES},
agents AS (
    SELECT *, CASE WHEN contains(agent, '/') THEN split_part(agent, '/', 1) END AS before_slash,
           regexp_extract(agent, '(?s)\((.*?)[;)]', 1) AS in_brackets
    FROM (SELECT *, replace(user_agent, '"', '') AS agent FROM songplays)
)
SELECT coalesce(nullif(trim(before_slash, ' '), ''), 'unknown') AS client,
       coalesce(nullif(trim(in_brackets, ' '), ''), 'unknown') AS device,
       count(*) AS play_count, count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM agents GROUP BY ALL
"""
