"""Growth accounting for active users and paid subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playmart.analytics.listening import USER_ACTIVITY_FILTER
from playmart.functions.calendar import month_start, utc_date, week_start


def compute_weekly_user_growth(events: DataFrame) -> DataFrame:
    """Count each week's active users as new, retained from the previous week, or reactivated.

    ``lost_users`` counts churn: users active in the previous week but not this one. A week with no
    active users is included only if it has churn and the log has later activity. The per-user window
    processes one row per week regardless of how many events the user has.
    """
    user_weeks = (
        events.filter(USER_ACTIVITY_FILTER)
        .select("userid", week_start(utc_date("ts")).alias("week_start"))
        .distinct()
    )
    gaps = user_weeks.selectExpr(
        "week_start",
        "datediff(week_start, lag(week_start) OVER (PARTITION BY userid ORDER BY week_start)) AS days",
    )
    counts = gaps.groupBy("week_start").agg(
        expr("count(*) AS active_users"),
        expr("count_if(days IS NULL) AS new_users"),
        expr("count_if(days = 7) AS retained_users"),
        expr("count_if(days > 7) AS returned_users"),
    )
    previous_counts = counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "active_users AS users_before"
    )
    weekly_growth = counts.join(previous_counts, "week_start", "full").fillna(0)
    last_active_week = expr("max(IF(active_users > 0, week_start, NULL)) OVER ()")
    observed_weeks = weekly_growth.withColumn("last_week", last_active_week).filter(
        "week_start <= last_week"
    )
    return observed_weeks.selectExpr(
        *counts.columns, "users_before - retained_users AS lost_users"
    )


def compute_monthly_subscriber_growth(level_periods: DataFrame) -> DataFrame:
    """Count users first seen as paid, upgrades and downgrades for each month with a subscription change.

    ``subscribers`` is the number of users whose last known level at the end of the month is paid.
    """
    monthly_changes = (
        level_periods.filter("level = 'paid' OR version > 1")
        .groupBy(month_start(utc_date("valid_from")).alias("month_start"))
        .agg(
            expr("count_if(version = 1) AS first_seen_paid"),
            expr("count_if(version > 1 AND level = 'paid') AS upgrades"),
            expr("count_if(level = 'free') AS downgrades"),
        )
    )
    return monthly_changes.selectExpr(
        "*",
        "sum(first_seen_paid + upgrades - downgrades) OVER (ORDER BY month_start) AS subscribers",
    )
