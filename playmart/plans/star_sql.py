"""DuckDB reference queries for the star schema, used by the tests to validate the Spark jobs."""

# CTEs for each target table's candidate rows (offered_*) and valid rows.
STAR_SCHEMA_CTES = """
play_matches AS (
    SELECT make_timestamp(e.ts // 1000 * 1000000) AS start_time, e.userid AS user_id, e.level, s.song_id,
           s.artist_id, e.sessionid AS session_id, e.location, e.useragent AS user_agent, e.log_day, s.load_day
    FROM staging_events e
    JOIN staging_songs s ON e.artist = s.artist_name AND e.song = s.title AND e.length = s.duration
    WHERE e.page = 'NextSong'
),
offered_songplays AS (SELECT DISTINCT * EXCLUDE (log_day, load_day) FROM play_matches),
songplays AS (SELECT * FROM offered_songplays WHERE COLUMNS(* EXCLUDE (location)) IS NOT NULL),
offered_users_max_ts AS (
    SELECT userid, max(ts) AS mx_ts FROM staging_events GROUP BY userid HAVING userid IS NOT NULL
),
users_max_ts AS (SELECT * FROM offered_users_max_ts WHERE mx_ts IS NOT NULL),
offered_users AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM staging_events
    WHERE userid IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY userid)
),
users AS (SELECT * FROM offered_users WHERE COLUMNS(* EXCLUDE (gender)) IS NOT NULL),
offered_songs AS (SELECT song_id, title, artist_id, year, duration FROM staging_songs),
songs AS (SELECT * FROM offered_songs WHERE COLUMNS(* EXCLUDE (year)) IS NOT NULL),
offered_artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM staging_songs
),
artists AS (SELECT * FROM offered_artists WHERE artist_id IS NOT NULL AND name IS NOT NULL),
offered_time AS (
    SELECT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           weekofyear(start_time)::INT AS week, month(start_time)::INT AS month,
           year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
    FROM (SELECT DISTINCT make_timestamp(ts // 1000 * 1000000) AS start_time FROM staging_events)
),
"time" AS (SELECT * FROM offered_time WHERE start_time IS NOT NULL)
"""


def filter_sql_by_delivery_day(condition: str, query: str) -> str:
    """Wrap ``query`` as a subquery over staging filtered by ``condition``, where ``{day}`` is the delivery date."""
    return f"""(
        WITH staging_events AS (SELECT * FROM main.staging_events WHERE {condition.format(day="log_day")}),
             staging_songs AS (SELECT * FROM main.staging_songs WHERE {condition.format(day="load_day")})
        SELECT * FROM ({query})
    )"""


USERS_MAX_TS_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM users_max_ts"
USERS_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM users"
SONGS_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM songs"
ARTISTS_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM artists"
TIME_SQL = f'WITH {STAR_SCHEMA_CTES} SELECT * FROM "time"'
# Excludes the surrogate key, whose order depends on a hash that only Spark computes.
SONGPLAYS_SQL = f"WITH {STAR_SCHEMA_CTES} SELECT * FROM songplays"
