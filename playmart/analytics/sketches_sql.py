"""Exact DuckDB reference queries used to test the sketch estimates."""

ARTIST_LISTENERS_SQL = """
SELECT artist, count(DISTINCT userid) AS listeners FROM staging_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND userid IS NOT NULL GROUP BY ALL
"""

ACTIVE_USERS_SQL = """
SELECT grain, date_trunc(grain, epoch_ms(ts))::DATE AS period_start, count(DISTINCT userid) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM staging_events)
WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

SORTED_SESSION_LENGTHS_SQL = """
SELECT level, list(duration_ms ORDER BY duration_ms) AS durations_ms
FROM (
    SELECT CASE WHEN bool_or(level = 'paid') THEN 'paid' ELSE 'free' END AS level, max(ts) - min(ts) AS duration_ms
    FROM staging_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid, sessionid
)
GROUP BY level
"""

TRACK_PLAY_COUNTS_SQL = """
SELECT artist, song, count(*) AS play_count FROM staging_events
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
"""
