"""DuckDB reference queries for the expected results of end-to-end loads, used to test the Spark jobs."""

from playmart.plans.staging_sql import PARSING_CTES
from playmart.plans.star_sql import (
    STAR_SCHEMA_CTES,
    USERS_MAX_TS_SQL,
    USERS_SQL,
    filter_sql_by_delivery_day,
)
from playmart.warehouse.tables import TARGET_TABLES

_TARGET_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT {step} AS step, '{table.name}' AS table_name, count(*) AS stored,
           (SELECT count(*) FROM offered_{table.name}) - count(*) AS refused
    FROM "{table.name}"
    """ for step, table in enumerate(TARGET_TABLES, start=1))

RESET_TABLES_SQL = """
SELECT *,
       CASE table_name
           WHEN 'staging_events' THEN (SELECT count(*) FROM staging_events)
           WHEN 'staging_songs' THEN (SELECT count(*) FROM staging_songs)
       END AS rows_before,
       0::BIGINT AS rows_after
FROM (VALUES
    ('staging_events', 18, 0, NULL, 'song', NULL),
    ('staging_songs', 10, 0, NULL, NULL, NULL),
    ('users_max_ts', 2, 2, NULL, NULL, 'userid'),
    ('users', 5, 4, 'user_id', NULL, 'user_id'),
    ('songs', 5, 4, 'song_id', 'song_id', 'song_id'),
    ('artists', 5, 2, 'artist_id', NULL, 'artist_id'),
    ('time', 7, 7, 'start_time', NULL, 'start_time'),
    ('songplays', 9, 7, 'songplay_id', 'song_id', 'song_id')
) t(table_name, column_count, required_columns, primary_key, dist_key, sort_key)
"""

FULL_LOAD_COUNTS_SQL = f"""
WITH {PARSING_CTES},
staging_events AS (SELECT * FROM loaded_events),
staging_songs AS (SELECT *, NULL::DATE AS load_day FROM loaded_songs),
{STAR_SCHEMA_CTES}
SELECT table_name, stored AS rows_written, refused AS rows_rejected FROM ({_TARGET_COUNTS_SQL})
UNION ALL
SELECT 'staging_events', count(*) - count(reason), count(reason) FROM verdicts WHERE source = 'log'
UNION ALL
SELECT 'staging_songs', count(*) - count(reason), count(reason) FROM verdicts WHERE source = 'song'
"""

REFRESH_COUNTS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT 'users_max_ts' AS table_name, count(*) AS row_count, count(DISTINCT userid) AS key_count FROM users_max_ts
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM users
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM songs
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM artists
UNION ALL SELECT 'time', count(*), count(DISTINCT start_time) FROM "time"
UNION ALL SELECT 'songplays', count(*), count(*) FROM songplays
"""

_TWO_DELIVERIES_CTES = f"""
early_events AS (SELECT * FROM staging_events WHERE log_day < DATE '2024-12-01'),
early_songs AS (SELECT * FROM staging_songs WHERE load_day < DATE '2024-12-01'),
first_run AS (
    WITH staging_events AS (SELECT * FROM early_events), staging_songs AS (SELECT * FROM early_songs), {STAR_SCHEMA_CTES}
    {_TARGET_COUNTS_SQL}
),
second_run AS (WITH {STAR_SCHEMA_CTES} {_TARGET_COUNTS_SQL}),
staged_counts AS (
    SELECT 'staging_events', (SELECT count(*) FROM early_events), count(*) FROM staging_events
    UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM early_songs), count(*) FROM staging_songs
)
"""

APPEND_COUNTS_SQL = f"""
WITH {_TWO_DELIVERIES_CTES},
users_at_early_times AS (
    SELECT 1
    FROM staging_events JOIN (SELECT userid, max(ts) AS ts FROM early_events GROUP BY userid) USING (userid, ts)
    WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND level IS NOT NULL
)
SELECT table_name, first_run.stored AS rows_after_first,
       first_run.stored + second_run.stored
           + CASE table_name WHEN 'users' THEN (SELECT count(*) FROM users_at_early_times) ELSE 0 END
           AS rows_after_second
FROM first_run JOIN second_run USING (table_name)
UNION ALL FROM staged_counts
"""

MERGE_COUNTS_SQL = f"""
WITH {_TWO_DELIVERIES_CTES}
SELECT table_name, first_run.stored AS rows_after_first, second_run.stored AS rows_after_second
FROM first_run JOIN second_run USING (table_name)
UNION ALL FROM staged_counts
"""

STRICT_STEPS_SQL = f"""
WITH {STAR_SCHEMA_CTES},
steps AS (SELECT *, coalesce(min(step) FILTER (refused > 0) OVER (), 7) AS failing FROM ({_TARGET_COUNTS_SQL}))
SELECT step, table_name,
       CASE WHEN step < failing THEN 'committed' WHEN step = failing THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN step < failing THEN stored ELSE 0 END AS row_count
FROM steps
"""

RESUMED_STEPS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT table_name, CASE WHEN step <= 3 THEN 1 ELSE 2 END AS finished_in_run, stored AS row_count
FROM ({_TARGET_COUNTS_SQL})
"""

_ALL_COUNTS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT table_name, stored FROM ({_TARGET_COUNTS_SQL})
UNION ALL SELECT 'staging_events', count(*) FROM staging_events
UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
"""
_EXCLUDE_NOVEMBER_FILTER = "{day} NOT BETWEEN '2024-11-01' AND '2024-11-30'"

# Only ``users`` and ``users_max_ts``, which track latest events, can gain rows when a delivery is withdrawn.
WITHDRAWN_COUNTS_SQL = f"""
WITH added AS (
    SELECT 'users' AS table_name FROM (FROM {filter_sql_by_delivery_day(_EXCLUDE_NOVEMBER_FILTER, USERS_SQL)} EXCEPT ALL FROM ({USERS_SQL}))
    UNION ALL
    SELECT 'users_max_ts' FROM (FROM {filter_sql_by_delivery_day(_EXCLUDE_NOVEMBER_FILTER, USERS_MAX_TS_SQL)} EXCEPT ALL FROM ({USERS_MAX_TS_SQL}))
),
counts AS (
    SELECT table_name, b.stored AS rows_before, a.stored AS rows_after,
           (SELECT count(*) FROM added WHERE added.table_name = a.table_name) AS rows_added
    FROM ({_ALL_COUNTS_SQL}) b JOIN {filter_sql_by_delivery_day(_EXCLUDE_NOVEMBER_FILTER, _ALL_COUNTS_SQL)} a USING (table_name)
)
SELECT table_name, rows_before, rows_before + rows_added - rows_after AS rows_removed, rows_added, rows_after
FROM counts
"""

RETAINED_COUNTS_SQL = f"""
WITH loaded AS (
    SELECT 1 AS run, * FROM {filter_sql_by_delivery_day("{day} < '2024-11-01'", _ALL_COUNTS_SQL)}
    UNION ALL SELECT 2, * FROM {filter_sql_by_delivery_day("{day} < '2024-12-01'", _ALL_COUNTS_SQL)}
    UNION ALL SELECT 3, * FROM ({_ALL_COUNTS_SQL})
)
SELECT run, table_name, stored AS live_rows,
       stored + lag(stored, 1, 0) OVER (PARTITION BY table_name ORDER BY run) AS stored_rows
FROM loaded
UNION ALL SELECT 4, table_name, 0, 0 FROM loaded WHERE run = 1
"""
