"""DuckDB reference query used by the tests to verify the Spark job that matches plays to late-arriving songs."""

SETTLED_PLAYS_SQL = """
WITH plays AS (
    SELECT *, row_number() OVER () AS play FROM staging_events
    WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
)
SELECT log_day, ts, userid, sessionid, song_id,
       (CASE WHEN load_day < log_day THEN 0 ELSE load_day - log_day END)::INT AS wait_days
FROM plays LEFT JOIN staging_songs
  ON title = song AND artist_name = artist AND duration = length AND song_id IS NOT NULL AND load_day <= log_day + 7
QUALIFY row_number() OVER (PARTITION BY play ORDER BY load_day, song_id) = 1
"""
