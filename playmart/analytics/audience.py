"""User reports: activity, listening behaviour, retention and upgrades.

Per-user windows run over distinct days or weeks, so their partition size is bounded by the date
range regardless of how many events the user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from playmart.analytics.listening import (
    TRACK_KEY,
    USER_ACTIVITY_FILTER,
    get_play_events,
)
from playmart.functions.calendar import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    period_index,
    utc_date,
    week_start,
)
from playmart.operators.joins import splittable_join
from playmart.operators.ranking import count_by, median_per_key
from playmart.operators.unions import merge_copies, union_all
from playmart.plans.star import IS_PLAY
from playmart.storage import materialize


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact daily, trailing 7-day and trailing 28-day active users for each date with activity.

    Each user is counted once per window, by their latest active day in it. A day remains the latest
    until the user's next active day, so only counts per (day, gap) need exploding over later dates.
    """
    user_days = (
        events.filter(USER_ACTIVITY_FILTER)
        .select("userid", period_index("ts", DAY_MS).alias("day"))
        .distinct()
    )
    gaps = user_days.selectExpr(
        "day",
        "least(lead(day) OVER (PARTITION BY userid ORDER BY day) - day, 28) AS gap",
    )
    exploded = count_by(gaps, ["day", "gap"], "users").selectExpr(
        "day", "users", "explode(sequence(0L, gap - 1)) AS age"
    )
    counts = exploded.groupBy(
        expr("date_from_unix_date(try_cast(day + age AS int)) AS activity_date")
    ).agg(
        expr("sum(IF(age = 0, users, 0)) AS daily_users"),
        expr("sum(IF(age < 7, users, 0)) AS weekly_users"),
        expr("sum(users) AS monthly_users"),
    )
    return counts.filter("daily_users > 0").selectExpr(
        "*", "daily_users / monthly_users AS stickiness"
    )


def build_listening_profiles(events: DataFrame) -> DataFrame:
    """Return each listener's totals, top artist and longest daily listening streak."""
    plays = get_play_events(events)
    user_artist_counts = (
        count_by(merge_copies(plays), ["userid", *TRACK_KEY], "plays")
        .groupBy("userid", "artist")
        .agg(expr("sum(plays) AS plays"), expr("count(*) AS tracks"))
    )
    play_stats = user_artist_counts.groupBy("userid").agg(
        expr("sum(plays) AS play_count"),
        expr("sum(tracks) AS track_count"),
        expr("min(struct(-plays, artist)).artist AS top_artist"),
        expr("max(plays) / sum(plays) AS top_artist_share"),
    )
    session_counts = plays.groupBy("userid").agg(
        expr("count(DISTINCT sessionid) AS session_count")
    )

    user_days = plays.select(
        "userid", period_index("ts", DAY_MS).alias("day")
    ).distinct()
    # Gaps and islands: day minus row number is constant within a streak of consecutive days.
    streak_days = user_days.selectExpr(
        "userid", "day - row_number() OVER (PARTITION BY userid ORDER BY day) AS run"
    )
    activity_stats = (
        count_by(streak_days, ["userid", "run"], "days")
        .groupBy("userid")
        .agg(
            expr("int(sum(days)) AS active_days"),
            expr("int(max(days)) AS longest_streak"),
        )
    )
    return (
        play_stats.join(session_counts, "userid")
        .join(activity_stats, "userid")
        .selectExpr(
            "userid AS user_id",
            "play_count",
            "session_count",
            "track_count",
            "active_days",
            "longest_streak",
            "top_artist",
            "top_artist_share",
        )
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly registration cohort that is active in each week from registration on."""
    user_weeks = (
        events.filter("userid IS NOT NULL")
        .groupBy("userid", week_start(utc_date("ts")).alias("week"))
        .agg(expr("min(registration) AS registration"))
    )
    user_window = "PARTITION BY userid ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    # Flag exactly one row per user to count towards the cohort size.
    cohort_members = user_weeks.selectExpr(
        "week",
        f"min(registration) OVER ({user_window}) AS registered",
        "row_number() OVER (PARTITION BY userid ORDER BY week) = 1 AS counts_user",
    ).filter("registered IS NOT NULL")
    cohort_counts = cohort_members.groupBy(
        week_start(utc_date("registered")).alias("cohort_week"), "week"
    ).agg(expr("count(*) AS active_users"), expr("count_if(counts_user) AS users"))
    with_cohort_size = cohort_counts.selectExpr(
        "cohort_week",
        "int(datediff(week, cohort_week) div 7) AS week_offset",
        "sum(users) OVER (PARTITION BY cohort_week) AS cohort_size",
        "active_users",
    )
    return with_cohort_size.filter("week_offset >= 0").selectExpr(
        "*", "active_users / cohort_size AS retention"
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count users who went on to view and then confirm an upgrade, by the week of their first free play."""
    activity = events.filter(USER_ACTIVITY_FILTER)

    def get_first_visit_after(previous_step: DataFrame, page: str) -> DataFrame:
        visits = activity.filter(col("page") == page).select("userid", "ts")
        later_visits = splittable_join(visits, previous_step, ["userid"]).filter(
            "ts > reached"
        )
        return later_visits.groupBy("userid", "began").agg(expr("min(ts) AS reached"))

    free_plays = activity.filter(f"{IS_PLAY} AND level = 'free'")
    listened = materialize(
        free_plays.groupBy("userid").agg(expr("min(ts) AS began")), "funnel"
    )
    listened = listened.selectExpr("*", "began AS reached")
    viewed = get_first_visit_after(listened, "Upgrade")
    upgraded = materialize(get_first_visit_after(viewed, "Confirm Upgrade"), "funnel")

    start_week = week_start(utc_date("began")).alias("start_week")
    steps = {"listened": listened, "viewed": viewed, "upgraded": upgraded}
    completed_steps = union_all(
        users.select(start_week, lit(step).alias("step"))
        for step, users in steps.items()
    )
    counts = completed_steps.groupBy("start_week").agg(
        *(expr(f"count_if(step = '{step}') AS {step}") for step in steps)
    )
    conversion_times = upgraded.select(start_week, expr("reached - began AS wait_ms"))
    medians = median_per_key(
        conversion_times, ["start_week"], "wait_ms", MINUTE_MS, "median_ms"
    )
    return counts.join(medians, "start_week", "left").selectExpr(
        "start_week", *steps, f"median_ms / {HOUR_MS} AS median_hours"
    )
