"""DuckDB reference queries used in tests to validate the Spark dimension maintenance jobs."""

GOLDEN_ARTIST_RECORDS_SQL = """
WITH names AS (
    SELECT artist_id, artist_name AS name FROM staging_songs WHERE artist_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
),
places AS (
    SELECT artist_id, artist_location AS location FROM staging_songs WHERE artist_location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
),
positions AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs WHERE abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, song_count
FROM (SELECT artist_id, count(DISTINCT song_id) AS song_count FROM staging_songs GROUP BY artist_id)
LEFT JOIN names USING (artist_id) LEFT JOIN places USING (artist_id) LEFT JOIN positions USING (artist_id)
WHERE artist_id IS NOT NULL
"""

LATEST_USER_RECORDS_SQL = """
SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM staging_events
WHERE userid IS NOT NULL AND ts IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL AND level IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, level DESC, firstname DESC, lastname DESC, gender DESC NULLS LAST
) = 1
"""

MERGED_USERS_SQL = f"""
WITH former AS (
    SELECT * FROM prior_users
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY level DESC, first_name DESC, last_name DESC, gender DESC NULLS LAST
    ) = 1
),
logged AS (SELECT * EXCLUDE (last_ts) FROM ({LATEST_USER_RECORDS_SQL}))
SELECT logged.*, CASE
    WHEN former.user_id IS NULL THEN 'inserted'
    WHEN logged.first_name = former.first_name AND logged.last_name = former.last_name
     AND logged.level = former.level AND logged.gender IS NOT DISTINCT FROM former.gender THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM logged LEFT JOIN former ON logged.user_id = former.user_id
UNION ALL BY NAME
SELECT *, 'unchanged' AS action FROM former ANTI JOIN logged USING (user_id)
"""

MERGED_SONGS_SQL = """
WITH ranked AS (
    SELECT song_id, title, artist_id, year, duration, load_day, row_number() OVER (
        PARTITION BY song_id ORDER BY load_day DESC, title DESC, artist_id DESC, duration DESC, year DESC NULLS LAST
    ) AS place
    FROM staging_songs
    WHERE song_id IS NOT NULL AND title IS NOT NULL AND artist_id IS NOT NULL AND duration IS NOT NULL
),
former AS (
    SELECT * FROM ranked WHERE load_day <= DATE '2024-10-14' QUALIFY place = min(place) OVER (PARTITION BY song_id)
)
SELECT ranked.* EXCLUDE (place), CASE
    WHEN former.song_id IS NULL THEN 'inserted'
    WHEN ranked.title = former.title AND ranked.artist_id = former.artist_id
     AND ranked.duration = former.duration AND ranked.year IS NOT DISTINCT FROM former.year THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM ranked LEFT JOIN former ON ranked.song_id = former.song_id
WHERE ranked.place = 1
"""

LEVEL_PERIODS_SQL = """
WITH moments AS (
    SELECT userid AS user_id, ts AS valid_from, max(level) AS level
    FROM staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid') GROUP BY ALL
),
starts AS (
    SELECT * FROM moments QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, (row_number() OVER timeline)::INT AS version, level, valid_from,
       lead(valid_from) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY user_id ORDER BY valid_from)
"""
