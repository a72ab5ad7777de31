"""Model jobs that read from a data directory. The default dates hold out the final weeks for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.calendar import epoch_millis
from playmart.models import embeddings, propensity, recommendations, rhythms, scenes
from playmart.plans import star
from playmart.sources.inputs import Staged, read_events, read_songs, read_staged

DEFAULT_CUTOFF = date(2024, 12, 16)
DEFAULT_FORECAST_WEEK = date(2025, 1, 6)


def recommend_songs(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed songs per listener, training on plays before ``cutoff``."""
    training_events = read_events(spark, data_dir).filter(
        f"ts < {epoch_millis(cutoff)}"
    )
    return recommendations.recommend(
        star.build_songplay_rows(Staged(training_events, read_songs(spark, data_dir)))
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists with shared listeners, as a proxy for genres."""
    return scenes.detect_artist_communities(read_events(spark, data_dir))


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings on play sequences for similarity search and radio."""
    return embeddings.build_song_embeddings(read_staged(spark, data_dir))


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, periods: int = 1
) -> DataFrame:
    """Predict each active user's probability of churn, defined as no activity in the four weeks from ``cutoff``."""
    return propensity.predict(
        read_events(spark, data_dir), propensity.CHURN, cutoff, periods
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, periods: int = 1
) -> DataFrame:
    """Predict each free user's probability of upgrading in the four weeks from ``cutoff``."""
    return propensity.predict(
        read_events(spark, data_dir), propensity.UPGRADE, cutoff, periods
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments based on when they listen."""
    return rhythms.segment_listeners(read_events(spark, data_dir))


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, first_day: date = DEFAULT_FORECAST_WEEK
) -> DataFrame:
    """Forecast hourly play counts for the week starting on ``first_day``."""
    return rhythms.build_hourly_forecast(read_events(spark, data_dir), first_day)
