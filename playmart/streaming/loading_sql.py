"""DuckDB reference queries used by the tests to verify the final output of the Spark streaming loads."""

from playmart.analytics.audience_sql import USERS_PER_LEVEL_SQL
from playmart.analytics.charts_sql import TOP_LOCATIONS_SQL, TOP_TITLES_SQL
from playmart.plans.staging_sql import PARSING_CTES
from playmart.plans.star_sql import filter_sql_by_delivery_day

INGEST_COUNTS_SQL = f"""
WITH {PARSING_CTES}
SELECT log_day, 'loaded' AS outcome, page, count(*) AS record_count FROM loaded_events GROUP BY ALL
UNION ALL
SELECT TRY_CAST(file_name AS DATE), 'rejected', NULL, count(*)
FROM verdicts WHERE source = 'log' AND reason IS NOT NULL GROUP BY file_name
"""

_REPORTS_SQL = f"""
SELECT 'top_songs' AS report, title AS label, play_count AS total FROM ({TOP_TITLES_SQL})
UNION ALL SELECT 'top_locations', * FROM ({TOP_LOCATIONS_SQL})
UNION ALL SELECT 'users_by_level', * FROM ({USERS_PER_LEVEL_SQL})
"""

REPORTS_AFTER_EACH_LOAD_SQL = f"""
SELECT 1 AS stage, * FROM {filter_sql_by_delivery_day("{day} < '2024-12-01'", _REPORTS_SQL)}
UNION ALL SELECT 2, * FROM {filter_sql_by_delivery_day("{day} < '2025-01-01' OR '{day}' = 'load_day'", _REPORTS_SQL)}
UNION ALL SELECT unnest([3, 4]), * FROM ({_REPORTS_SQL})
"""
