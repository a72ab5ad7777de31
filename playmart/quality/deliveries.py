"""Monitor daily log deliveries for schema drift, volume anomalies and late-arriving events.

Each report first aggregates the log to daily counts, so later steps are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    datediff,
    explode,
    expr,
    json_object_keys,
    lit,
    lower,
    nullifzero,
    sort_array,
    weekday,
    when,
)

from playmart.functions.calendar import utc_date
from playmart.operators.ranking import count_by
from playmart.sources.json_records import split_json_path, filter_well_formed

BASELINE_WEEKS = 4


def detect_schema_drift(log_lines: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Count the records that deviate from the mapping, per day and top-level JSON key.

    The load accepts these records silently: a ``missing`` key becomes null, and ``unknown`` or
    ``wrong_case`` keys are ignored. Malformed lines are excluded because the load already reports them.
    """
    expected_keys = sorted({split_json_path(path)[0] for path in mapping.values()})
    records = filter_well_formed(log_lines.selectExpr("log_day", "line AS raw_text"))
    schema_counts = count_by(
        records,
        ["log_day", sort_array(json_object_keys("raw_text")).alias("keys")],
        "records",
    )
    drifted_keys = concat(
        array_except("keys", lit(expected_keys)),
        array_except(lit(expected_keys), "keys"),
    )
    drift_type = (
        when(col("json_key").isin(expected_keys), "missing")
        .when(
            lower("json_key").isin([key.lower() for key in expected_keys]), "wrong_case"
        )
        .otherwise("unknown")
    )
    return (
        schema_counts.withColumn("json_key", explode(drifted_keys))
        .groupBy("log_day", "json_key", drift_type.alias("problem"))
        .agg(expr("sum(records) AS record_count"))
    )


def compute_event_lateness(events: DataFrame) -> DataFrame:
    """Count events by the days from event date to log file date, which are negative if the clock was ahead.

    ``accepted_share`` is the fraction of timestamped events a stream would accept with that many days
    of allowed lateness, which helps in choosing a watermark delay.
    """
    days_late = datediff("log_day", utc_date("ts")).alias("days_late")
    counts = count_by(
        events.select(days_late).filter("days_late IS NOT NULL"),
        ["days_late"],
        "event_count",
    )
    cumulative_accepted_expr = (
        "sum(IF(days_late >= 0, event_count, 0)) OVER (ORDER BY days_late)"
    )
    return counts.selectExpr(
        "*", f"{cumulative_accepted_expr} / sum(event_count) OVER () AS accepted_share"
    )


def check_daily_volumes(events: DataFrame, threshold_ratio: float = 1.5) -> DataFrame:
    """Compare each day's volume, from the first file to the last, with the same weekday in the prior four weeks.

    The baseline, ``usual_events``, is the median over those days that had a file. A day is ``missing`` if it has no
    events, ``low`` or ``high`` if it is off by a factor above ``threshold_ratio``, and ``normal`` otherwise.
    """
    daily_counts = count_by(events, ["log_day"], "events")
    date_spine = daily_counts.selectExpr(
        "*", "lead(log_day, 1, log_day + 1) OVER (ORDER BY log_day) - 1 AS until"
    ).selectExpr(
        "events", "posexplode(sequence(log_day, until)) AS (days_after, log_day)"
    )
    baseline_window = (
        Window.partitionBy(weekday("log_day"))
        .orderBy("log_day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    counts_with_history = date_spine.selectExpr(
        "log_day", "IF(days_after = 0, events, 0) AS event_count"
    ).withColumn(
        "earlier",
        sort_array(collect_list(nullifzero("event_count")).over(baseline_window)),
    )
    median_expr = "(get(earlier, int((size(earlier) - 1) div 2)) + get(earlier, int(size(earlier) div 2))) / 2"
    status_expr = f"""
        CASE WHEN event_count = 0 THEN 'missing'
             WHEN event_count * {threshold_ratio}D < usual_events THEN 'low'
             WHEN event_count > usual_events * {threshold_ratio}D THEN 'high'
             ELSE 'normal' END"""
    return (
        counts_with_history.withColumn("usual_events", expr(median_expr))
        .withColumn("status", expr(status_expr))
        .drop("earlier")
    )
