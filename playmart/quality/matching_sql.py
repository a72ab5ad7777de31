"""DuckDB reference queries for the match audits, used by the tests to verify the Spark jobs."""

_RECORDING_JOIN_CONDITION = (
    "s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length"
)

PLAYS_WITH_BEST_SONG_SQL = f"""
SELECT ts, userid, sessionid, artist, song, length, coalesce(candidates, 0)::INT AS candidates, song_id, artist_id
FROM staging_events e
LEFT JOIN (
    SELECT title, artist_name, duration, count(DISTINCT song_id) AS candidates, min(song_id) AS song_id,
           first(artist_id ORDER BY song_id, artist_id NULLS LAST) AS artist_id
    FROM staging_songs WHERE song_id IS NOT NULL GROUP BY ALL
) s ON {_RECORDING_JOIN_CONDITION}
WHERE page = 'NextSong'
"""

DAILY_MATCH_OUTCOMES_SQL = f"""
WITH counted AS (
    SELECT *, (
        SELECT count(DISTINCT (song_id, artist_id)) FROM staging_songs s
        WHERE {_RECORDING_JOIN_CONDITION} AND song_id IS NOT NULL AND artist_id IS NOT NULL
    ) AS matches
    FROM staging_events e
),
classed AS (
    SELECT log_day, CASE
        WHEN page IS DISTINCT FROM 'NextSong' THEN 'not_play'
        WHEN matches = 0 THEN 'unmatched'
        WHEN ts IS NULL OR userid IS NULL OR level IS NULL OR sessionid IS NULL OR useragent IS NULL THEN 'refused'
        WHEN matches = 1 THEN 'once'
        ELSE 'many'
    END AS outcome
    FROM counted
)
SELECT log_day, count(*) AS event_count, count(*) FILTER (outcome = 'not_play') AS not_plays,
       count(*) FILTER (outcome = 'unmatched') AS unmatched, count(*) FILTER (outcome = 'refused') AS refused,
       count(*) FILTER (outcome = 'once') AS matched_once, count(*) FILTER (outcome = 'many') AS matched_many,
       (matched_once + matched_many) / nullif(event_count - not_plays, 0) AS loaded_share
FROM classed GROUP BY log_day
"""

UNMATCHED_RECORDINGS_SQL = f"""
SELECT artist, song, length,
       CASE
           WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'missing_field'
           WHEN EXISTS (SELECT 1 FROM staging_songs WHERE title = song AND artist_name = artist)
               THEN 'duration_differs'
           WHEN EXISTS (SELECT 1 FROM staging_songs WHERE title = song) THEN 'artist_differs'
           ELSE 'unknown_title'
       END AS reason,
       event_count, listeners
FROM (
    SELECT artist, song, length, count(*) AS event_count, count(DISTINCT userid) AS listeners
    FROM staging_events WHERE page = 'NextSong' GROUP BY ALL
) e
WHERE NOT EXISTS (SELECT 1 FROM staging_songs s WHERE {_RECORDING_JOIN_CONDITION})
"""

# DuckDB computes edit distance on bytes, so the code points of each pair are first mapped to single bytes.
FUZZY_MATCHES_SQL = rf"""
WITH lost AS (
    SELECT artist, song, length, count(*) AS event_count
    FROM staging_events e
    WHERE page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM staging_songs s WHERE {_RECORDING_JOIN_CONDITION})
    GROUP BY ALL
),
pairs AS (
    SELECT lost.*, song_id, abs(duration - length) AS gap,
           regexp_extract_all(trim(regexp_replace(lower(song), '[\s\v]+', ' ', 'g'), ' '), '.') AS played,
           regexp_extract_all(trim(regexp_replace(lower(title), '[\s\v]+', ' ', 'g'), ' '), '.') AS listed
    FROM lost JOIN staging_songs
      ON trim(regexp_replace(lower(artist), '[\s\v]+', ' ', 'g'), ' ')
       = trim(regexp_replace(lower(artist_name), '[\s\v]+', ' ', 'g'), ' ')
    WHERE song_id IS NOT NULL AND song IS NOT NULL AND title IS NOT NULL AND abs(duration - length) <= 1
),
measured AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(letters, letter)) FOR letter IN played], ''),
        array_to_string([chr(list_position(letters, letter)) FOR letter IN listed], '')
    )::INT AS title_edits
    FROM (SELECT *, list_sort(list_distinct(played || listed)) AS letters FROM pairs)
)
SELECT artist, song, length, song_id, title_edits, event_count
FROM measured
WHERE title_edits <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song, length ORDER BY title_edits, gap, song_id) = 1
"""

AMBIGUOUS_RECORDINGS_SQL = f"""
SELECT *, (SELECT count(*) FROM staging_events e WHERE page = 'NextSong' AND {_RECORDING_JOIN_CONDITION}) AS plays_affected
FROM (
    SELECT title, artist_name, duration, list(DISTINCT song_id ORDER BY song_id) AS song_ids
    FROM staging_songs
    WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL AND song_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT song_id) > 1
) s
"""
