"""DuckDB reference queries for actual churn and upgrade outcomes, used by tests to validate the Spark jobs."""

_CUTOFF_WINDOW_CTE = """
around_cutoff AS (
    SELECT *, epoch_ms(ts) >= DATE '2024-12-16' AS later FROM staging_events
    WHERE userid IS NOT NULL AND epoch_ms(ts)::DATE - DATE '2024-12-16' BETWEEN -28 AND 27
)
"""

CHURNED_USERS_SQL = f"""
WITH {_CUTOFF_WINDOW_CTE}
SELECT userid AS user_id, NOT bool_or(later) AS churned FROM around_cutoff GROUP BY userid HAVING NOT bool_and(later)
"""

UPGRADED_USERS_SQL = f"""
WITH {_CUTOFF_WINDOW_CTE}
SELECT userid AS user_id, count(*) FILTER (later AND page = 'Confirm Upgrade') > 0 AS upgraded
FROM around_cutoff GROUP BY userid
HAVING NOT bool_and(later) AND count(*) FILTER (NOT later AND level = 'paid') = 0
"""
