"""DuckDB reference queries for the constraint checks, used by the tests to validate the Spark jobs."""

from playmart.plans.star_sql import STAR_SCHEMA_CTES

_REQUIRED_COLUMNS = {
    "users_max_ts": "userid mx_ts",
    "users": "user_id first_name last_name level",
    "songs": "song_id title artist_id duration",
    "artists": "artist_id name",
    "time": "start_time hour day week month year weekday",
    "songplays": "start_time user_id level song_id artist_id session_id user_agent",
}
_PRIMARY_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id"}
_TEXT_COLUMNS = {
    "staging_events": "artist auth firstname gender lastname level location method page song useragent",
    "staging_songs": "artist_id artist_location artist_name song_id title",
}
_WIDTH_OVERRIDES = {"gender": 1, "artist_id": 19, "song_id": 19}

NULL_COUNTS_SQL = f"WITH {STAR_SCHEMA_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
           count(*) FILTER ("{column}" IS NULL) AS null_rows
    FROM offered_{table}
    """ for table, columns in _REQUIRED_COLUMNS.items() for column in columns.split())

DUPLICATE_KEYS_SQL = f"WITH {STAR_SCHEMA_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows
    FROM {table} AS whole_row GROUP BY {key} HAVING count(*) > 1
    """ for table, key in _PRIMARY_KEYS.items())

ORPHAN_COUNTS_SQL = f"WITH {STAR_SCHEMA_CTES}" + " UNION ALL ".join(f"""
    SELECT '{key}' AS column_name, '{table}' AS parent_table, (SELECT count(*) FROM songplays) AS rows_checked,
           count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys
    FROM songplays ANTI JOIN "{table}" USING ({key})
    """ for table, key in {"time": "start_time", **_PRIMARY_KEYS}.items())

ORPHAN_PLAYS_SQL = """
SELECT * FROM (
    SELECT songplay_id,
           NOT EXISTS (SELECT 1 FROM prior_users u WHERE u.user_id = p.user_id) AS missing_user,
           NOT EXISTS (SELECT 1 FROM staging_songs s WHERE s.song_id = p.song_id) AS missing_song,
           NOT EXISTS (SELECT 1 FROM staging_songs s WHERE s.artist_id = p.artist_id) AS missing_artist
    FROM prior_songplays p
)
WHERE missing_user OR missing_song OR missing_artist
"""

OVER_LENGTH_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {_WIDTH_OVERRIDES.get(column, 256)} AS limit_bytes,
           count(*) FILTER (strlen("{column}") > {_WIDTH_OVERRIDES.get(column, 256)}) AS rows_over,
           max(strlen("{column}"))::INT AS max_bytes
    FROM {table}
    """ for table, columns in _TEXT_COLUMNS.items() for column in columns.split())
