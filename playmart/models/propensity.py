"""Churn and upgrade propensity models: logistic regression on each user's last four weeks of activity.

Training uses features from the preceding four-week period, with labels that are fully observed by
the cutoff. Events on or after the cutoff are used only to report actual outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from playmart.functions.calendar import DAY_MS, epoch_millis
from playmart.operators.unions import union_all
from playmart.storage import materialize

PERIOD_MS = 28 * DAY_MS
REGULARIZATION = 0.02

# Aggregates over a user's events, where ``age`` is the number of days from an event to the cutoff.
# Page shares are smoothed to avoid extreme values for users with few events.
_FEATURES = [
    "min(age)",
    "max(age)",
    "ln(count(*))",
    *(
        f"log1p(bit_count(bit_or(IF(age <= {days}, shiftleft(1, int(age)), 0))))"
        for days in (7, 14, 28)
    ),
    "avg(int(level <=> 'paid'))",
    "log1p(greatest(max(account_age), max(age)))",
    "log1p(count_if(page = 'Upgrade'))",
    *(
        f"count_if(page = '{page}') / (count(*) + 10)"
        for page in ("NextSong", "Upgrade", "Downgrade", "Error", "Help")
    ),
]


@dataclass(frozen=True)
class Outcome:
    """A binary label: the presence or absence of an event matching the SQL condition ``signal`` in the next period."""

    name: str
    probability_name: str
    signal: str
    when_signalled: bool
    free_users_only: bool = False


CHURN = Outcome("churned", "churn_probability", signal="true", when_signalled=False)
UPGRADE = Outcome(
    "upgraded",
    "upgrade_probability",
    signal="page = 'Confirm Upgrade'",
    when_signalled=True,
    free_users_only=True,
)


def predict(
    events: DataFrame, outcome: Outcome, cutoff: date, training_periods: int = 1
) -> DataFrame:
    """Return the next period's outcome and predicted probability for users active in the period before ``cutoff``.

    The model is trained on the outcomes of the last ``training_periods`` four-week periods.
    """
    events, cutoff_ms = events.filter("userid IS NOT NULL"), epoch_millis(cutoff)
    period_dfs = (
        _build_labeled_features(events, outcome, cutoff_ms - lag * PERIOD_MS)
        for lag in range(1, training_periods + 1)
    )
    training_df = materialize(union_all(period_dfs), "training-cases")
    scoring_df = _build_labeled_features(events, outcome, cutoff_ms)

    total_count, positive_count = training_df.selectExpr(
        "count(*)", "count_if(happened)"
    ).first()
    if 0 < positive_count < total_count:
        labeled_df = training_df.selectExpr("features", "double(happened) AS label")
        model = LogisticRegression(regParam=REGULARIZATION).fit(labeled_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        # Fall back to a Laplace-smoothed base rate if the training set is empty or has only one class.
        probability = lit((positive_count + 1) / (total_count + 2))
    return scoring_df.select(
        expr("userid AS user_id"),
        col("happened").alias(outcome.name),
        probability.alias(outcome.probability_name),
    )


def _build_labeled_features(
    events: DataFrame, outcome: Outcome, cutoff_ms: int
) -> DataFrame:
    """Build per-user ``features`` from the period before the cutoff and the ``happened`` label from the one after."""
    feature_events = events.filter(
        f"ts >= {cutoff_ms - PERIOD_MS} AND ts < {cutoff_ms}"
    ).selectExpr(
        "*",
        f"({cutoff_ms}D - ts) / {DAY_MS} AS age",
        f"({cutoff_ms}D - registration) / {DAY_MS} AS account_age",
    )
    users = feature_events.groupBy("userid").agg(
        expr(f"array({', '.join(_FEATURES)}) AS features"),
        expr("bool_or(level <=> 'paid') AS has_paid"),
    )
    if outcome.free_users_only:
        users = users.filter("NOT has_paid")
    label_events = events.filter(
        f"ts >= {cutoff_ms} AND ts < {cutoff_ms + PERIOD_MS} AND {outcome.signal}"
    )
    return users.join(
        label_events.selectExpr("userid", "true AS signalled").distinct(),
        "userid",
        "left",
    ).select(
        "userid",
        array_to_vector(col("features")).alias("features"),
        (isnotnull("signalled") == outcome.when_signalled).alias("happened"),
    )
