"""Brute-force DuckDB reference queries used to test the Spark graph analytics jobs."""

from playmart.analytics.listening_sql import LISTENING

ARTIST_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, trim(regexp_replace(lower(artist_name), '[\s\v]+', ' ', 'g'), ' ') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL
),
reachable(artist_id, other) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reachable.artist_id, there.artist_id
    FROM reachable
    JOIN names here ON here.artist_id = reachable.other AND here.name <> ''
    JOIN names there ON there.name = here.name
)
SELECT artist_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY artist_id
"""

SIMILAR_ARTISTS_SQL = f"""
WITH {LISTENING},
heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS reach FROM (SELECT DISTINCT userid, sessionid, artist FROM plays)
),
pairs AS (
    SELECT a.artist, b.artist AS similar_artist, count(*) AS shared_sessions,
           count(*) / (a.reach + b.reach - count(*)) AS similarity
    FROM heard a JOIN heard b USING (userid, sessionid)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.reach, b.reach HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist))::INT AS similar_rank,
       similar_artist, shared_sessions, similarity
FROM pairs QUALIFY similar_rank <= 5
"""

FREQUENT_ARTIST_SETS_SQL = f"""
WITH {LISTENING},
heard AS (SELECT DISTINCT dense_rank() OVER (ORDER BY userid, sessionid) AS session, artist FROM plays),
bar AS (SELECT max(session) AS sessions, greatest(10, (max(session) + 999) // 1000) AS needed FROM heard),
ones AS (
    SELECT session, artist, [artist] AS artists FROM heard
    QUALIFY count(*) OVER (PARTITION BY artist) >= (SELECT needed FROM bar)
),
twos AS (
    SELECT session, o.artist, s.artists || o.artists AS grown FROM ones s JOIN ones o USING (session)
    WHERE o.artist > s.artist QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM bar)
),
threes AS (
    SELECT session, o.artist, s.grown || o.artists AS longer FROM twos s JOIN ones o USING (session)
    WHERE o.artist > s.artist QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT needed FROM bar)
),
occurrences AS (
    SELECT grown AS artists FROM twos
    UNION ALL SELECT longer FROM threes
    UNION ALL SELECT s.longer || o.artists FROM threes s JOIN ones o USING (session) WHERE o.artist > s.artist
)
SELECT artists, count(*) AS session_count, count(*) / (SELECT sessions FROM bar) AS support
FROM occurrences GROUP BY artists HAVING count(*) >= (SELECT needed FROM bar)
"""

# Nodes and edges from which the tests solve for the expected PageRank directly.
PLAYED_TRACKS_SQL = f"WITH {LISTENING} SELECT DISTINCT artist, song FROM plays"
TRACK_TRANSITIONS_SQL = (
    f"WITH {LISTENING} SELECT artist, song, next_artist, next_song FROM changes"
)
