"""DuckDB reference queries for the data profiles, used by the tests to verify the Spark jobs."""

from playmart.warehouse.tables import STAGING_TABLES

_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(content) AS null_rows, count(DISTINCT content) AS distinct_values,
           coalesce(max(alike), 0) AS top_value_rows
    FROM (
        SELECT "{field.name}" AS content, count("{field.name}") OVER (PARTITION BY "{field.name}") AS alike
        FROM {table.name}
    )
    """ for table in STAGING_TABLES for field in table.stored_fields)

COLUMN_PROFILE_SQL = f"""
SELECT *, greatest(top_value_rows, null_rows) / nullif(row_count, 0) AS heaviest_share FROM ({_COLUMN_COUNTS})
"""

MISSING_ITEM_RUNS_SQL = """
SELECT sessionid AS session_id, previous + 1 AS first_missing, iteminsession - 1 AS last_missing,
       iteminsession - (previous + 1) AS missing_items
FROM (
    SELECT *, lag(iteminsession, 1, -1) OVER (PARTITION BY sessionid ORDER BY iteminsession) AS previous
    FROM staging_events
    WHERE sessionid IS NOT NULL AND iteminsession >= 0
)
WHERE iteminsession - 1 > previous
"""
