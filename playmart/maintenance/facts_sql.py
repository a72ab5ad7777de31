"""DuckDB reference queries used in tests to validate the Spark fact table maintenance jobs."""

from playmart.plans.star_sql import STAR_SCHEMA_CTES

DISTINCT_EVENTS_SQL = """
SELECT * EXCLUDE (log_day), min(log_day) AS log_day, count(*) AS copies FROM staging_events GROUP BY ALL
"""

# Excludes the surrogate key, whose ordering depends on a Spark-specific hash.
APPENDED_PLAYS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT * EXCLUDE (songplay_id), false AS is_new FROM prior_songplays
UNION ALL BY NAME
SELECT *, true AS is_new FROM songplays
"""

PLAYS_ADDED_BY_DELIVERY_SQL = f"""
WITH {STAR_SCHEMA_CTES},
first_seen AS (
    SELECT * EXCLUDE (log_day, load_day), min(log_day) AS first_day
    FROM play_matches WHERE COLUMNS(* EXCLUDE (location)) IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', first_day)::DATE AS delivery_month, start_time::DATE AS play_date, count(*) AS rows_added
FROM first_seen GROUP BY ALL
"""

BACKFILLED_PLAYS_SQL = f"""
WITH {STAR_SCHEMA_CTES}
SELECT * EXCLUDE (log_day, load_day), min(log_day) AS logged_day, min(greatest(log_day, load_day)) AS ready_day
FROM play_matches
WHERE COLUMNS(* EXCLUDE (location)) IS NOT NULL
GROUP BY ALL HAVING ready_day > logged_day
"""

REPAIRED_PLAYS_SQL = """
SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) - 1 AS removed
FROM prior_songplays GROUP BY ALL
"""
