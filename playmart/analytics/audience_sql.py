"""DuckDB reference queries for the user reports, used in tests to validate the Spark jobs."""

from playmart.analytics.listening_sql import LISTENING
from playmart.plans.star_sql import STAR_SCHEMA_CTES

USERS_PER_LEVEL_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT level, count(*) AS user_count FROM users GROUP BY ALL"

ROLLING_ACTIVE_USERS_SQL = """
WITH active AS (
    SELECT DISTINCT userid, epoch_ms(ts)::DATE AS day FROM staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT userid) FILTER (day > activity_date - 7) AS weekly_users,
       count(DISTINCT userid) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM active)
JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
"""

LISTENING_PROFILES_SQL = f"""
WITH {LISTENING},
totals AS (
    SELECT userid, count(*) AS play_count, count(DISTINCT sessionid) AS session_count,
           count(DISTINCT (artist, song)) AS track_count, count(DISTINCT epoch_ms(ts)::DATE)::INT AS active_days
    FROM plays GROUP BY userid
),
runs AS (
    SELECT userid, day - (row_number() OVER (PARTITION BY userid ORDER BY day))::INT AS run
    FROM (SELECT DISTINCT userid, epoch_ms(ts)::DATE AS day FROM plays)
),
streaks AS (
    SELECT userid, max(days)::INT AS longest_streak
    FROM (SELECT userid, run, count(*) AS days FROM runs GROUP BY ALL) GROUP BY userid
),
favourites AS (
    SELECT userid, artist AS top_artist, count(*) AS top_plays FROM plays GROUP BY userid, artist
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY count(*) DESC, artist) = 1
)
SELECT userid AS user_id, play_count, session_count, track_count, active_days, longest_streak, top_artist,
       top_plays / play_count AS top_artist_share
FROM totals JOIN streaks USING (userid) JOIN favourites USING (userid)
"""

WEEKLY_RETENTION_SQL = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (
        SELECT userid, date_trunc('week', epoch_ms(min(registration)))::DATE AS cohort_week
        FROM staging_events WHERE userid IS NOT NULL AND registration IS NOT NULL GROUP BY userid
    )
)
SELECT cohort_week, ((epoch_ms(ts)::DATE - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT userid) AS active_users, count(DISTINCT userid) / cohort_size AS retention
FROM members JOIN staging_events USING (userid)
WHERE epoch_ms(ts)::DATE >= cohort_week
GROUP BY 1, 2, 3
"""

UPGRADE_FUNNEL_SQL = """
WITH first_plays AS (
    SELECT userid, min(ts) AS played FROM staging_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND page = 'NextSong' AND level = 'free' GROUP BY userid
),
views AS (
    SELECT *, (
        SELECT min(ts) FROM staging_events e WHERE e.userid = f.userid AND page = 'Upgrade' AND ts > played
    ) AS looked
    FROM first_plays f
),
confirmations AS (
    SELECT *, (
        SELECT min(ts) FROM staging_events e WHERE e.userid = v.userid AND page = 'Confirm Upgrade' AND ts > looked
    ) AS confirmed
    FROM views v
)
SELECT date_trunc('week', epoch_ms(played))::DATE AS start_week, count(*) AS listened, count(looked) AS viewed,
       count(confirmed) AS upgraded, median((confirmed - played)::DOUBLE) / 3600000 AS median_hours
FROM confirmations GROUP BY ALL
"""
