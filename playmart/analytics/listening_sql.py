"""DuckDB CTEs for plays and track transitions, shared by the reference queries used in tests."""

LISTENING = """
plays AS (
    SELECT * FROM (SELECT DISTINCT userid, sessionid, ts, artist, song FROM staging_events WHERE page = 'NextSong')
    WHERE COLUMNS(*) IS NOT NULL
),
changes AS (
    SELECT artist, song, lead(artist) OVER session AS next_artist, lead(song) OVER session AS next_song,
           lead(ts) OVER session - ts AS gap_ms
    FROM plays
    WINDOW session AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
    QUALIFY next_artist <> artist OR next_song <> song
)
"""
