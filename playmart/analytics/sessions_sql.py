"""DuckDB reference queries used to test the Spark session reports."""

from playmart.analytics.listening_sql import LISTENING

SESSION_SUMMARIES_SQL = """
SELECT userid AS user_id, sessionid AS session_id, min(ts) AS start_ts, max(ts) - min(ts) AS duration_ms,
       count(*) AS request_count, count(*) FILTER (page = 'NextSong') AS play_count,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[1] AS entry_page,
       list(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST)[-1] AS exit_page
FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, page FROM staging_events)
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
"""

SKIP_RATES_SQL = f"""
WITH {LISTENING}
SELECT artist, song, count(*) AS judged_plays, count(*) FILTER (gap_ms < 30000) AS skips,
       skips / judged_plays AS skip_rate
FROM changes GROUP BY artist, song
"""

TOP_NEXT_TRACKS_SQL = f"""
WITH {LISTENING}
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song))::INT
           AS next_rank,
       next_artist, next_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM changes GROUP BY artist, song, next_artist, next_song
QUALIFY next_rank <= 3
"""

HOURLY_PEAK_CONCURRENCY_SQL = """
WITH spans AS (
    SELECT ts // 1000 AS began, ts // 1000 + ceil(length) AS ended
    FROM (SELECT DISTINCT userid, sessionid, ts, length FROM staging_events WHERE page = 'NextSong')
    WHERE ts IS NOT NULL AND length > 0
),
moments AS (
    SELECT make_timestamp(moment * 1000000) AS moment, started, count(*) AS running
    FROM (SELECT began AS moment, count(*) AS started FROM spans GROUP BY began)
    JOIN spans ON began <= moment AND moment < ended
    GROUP BY ALL
)
SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS plays_started, max(running) AS peak_plays,
       first(moment ORDER BY running DESC, moment) AS peak_time
FROM moments GROUP BY ALL
"""

SHARED_ACCOUNTS_SQL = """
WITH spans AS (
    SELECT userid, sessionid, min(ts) AS began, max(ts) AS ended
    FROM staging_events WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
company AS (
    SELECT a.userid, a.sessionid, count(*) AS touching, count(*) FILTER (b.began <= a.began) AS open_at_start
    FROM spans a JOIN spans b ON a.userid = b.userid AND b.began <= a.ended AND a.began <= b.ended
    GROUP BY ALL
)
SELECT userid AS user_id, count(*) AS session_count, count(*) FILTER (touching > 1) AS overlapping_sessions,
       max(open_at_start) AS peak_sessions
FROM company GROUP BY userid HAVING max(touching) > 1
"""
