"""DuckDB reference queries for the growth reports, used in tests to validate the Spark jobs."""

from playmart.maintenance.dimensions_sql import LEVEL_PERIODS_SQL

WEEKLY_USER_GROWTH_SQL = """
WITH active AS (
    SELECT DISTINCT userid, date_trunc('week', epoch_ms(ts))::DATE AS week_start
    FROM staging_events WHERE userid IS NOT NULL AND ts IS NOT NULL
),
histories AS (SELECT list(week_start) AS weeks FROM active GROUP BY userid),
states AS (
    SELECT week_start, list_contains(weeks, week_start) AS present, list_contains(weeks, week_start - 7) AS stayed,
           list_min(weeks) = week_start AS debut
    FROM (SELECT week_start FROM active UNION SELECT week_start + 7 FROM active)
    JOIN histories ON list_min(weeks) <= week_start
    WHERE week_start <= (SELECT max(week_start) FROM active)
)
SELECT week_start, count(*) FILTER (present) AS active_users, count(*) FILTER (debut) AS new_users,
       count(*) FILTER (present AND stayed) AS retained_users,
       count(*) FILTER (present AND NOT stayed AND NOT debut) AS returned_users,
       count(*) FILTER (stayed AND NOT present) AS lost_users
FROM states GROUP BY week_start
"""

MONTHLY_SUBSCRIBER_GROWTH_SQL = f"""
WITH periods AS (
    SELECT *, date_trunc('month', epoch_ms(valid_from))::DATE AS month_start,
           date_trunc('month', epoch_ms(valid_to))::DATE AS last_month
    FROM ({LEVEL_PERIODS_SQL})
),
months AS (
    SELECT month_start, count(*) FILTER (level = 'paid' AND version = 1) AS first_seen_paid,
           count(*) FILTER (level = 'paid' AND version > 1) AS upgrades,
           count(*) FILTER (level = 'free' AND version > 1) AS downgrades
    FROM periods GROUP BY month_start
)
SELECT *, (
    SELECT count(*) FROM periods p
    WHERE level = 'paid' AND p.month_start <= m.month_start AND coalesce(last_month > m.month_start, true)
) AS subscribers
FROM months m WHERE first_seen_paid + upgrades + downgrades > 0
"""
