"""Evaluate models on held-out weeks and synthetic clusters, and check for temporal data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from playmart.functions.calendar import DAY_MS, epoch_millis
from playmart.models import (
    embeddings,
    jobs,
    propensity,
    recommendations,
    rhythms,
    scenes,
)
from playmart.models.propensity_sql import CHURNED_USERS_SQL, UPGRADED_USERS_SQL
from playmart.models.rhythms_sql import LISTENING_SHARES_SQL, PLAYS_PER_HOUR_SQL
from playmart.plans.star_sql import SONGPLAYS_SQL
from playmart.sources.inputs import Staged, read_events, read_staged
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.rows import (
    make_event,
    events,
    make_df,
    make_epoch_millis,
    song,
    make_staged_data,
)

SHARE_COLUMNS = [*rhythms.DAY_PARTS, "weekend"]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def split_songs_at_cutoff(data_dir):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for play in (
        run_sql(data_dir, SONGPLAYS_SQL)
        .select(["start_time", "user_id", "song_id"])
        .to_pylist()
    ):
        split = (
            train_songs
            if play["start_time"].date() < jobs.DEFAULT_CUTOFF
            else holdout_songs
        )
        split[play["user_id"]].add(play["song_id"])
    return train_songs, holdout_songs


def generate_listener_clusters():
    """Generate events and songs for 60 listeners, each limited to one of three clusters of eight single-song artists."""
    rng = Random(2)
    artist_clusters = [[f"{prefix}{i}" for i in range(8)] for prefix in "abc"]
    event_rows = [
        make_event(
            userid=user, ts=make_epoch_millis(minutes=position), artist=name, song=name
        )
        for user in range(60)
        for position, name in enumerate(rng.sample(artist_clusters[user % 3], 6))
    ]
    catalog = [
        song(song_id=name, title=name, artist_id=name, artist_name=name)
        for cluster in artist_clusters
        for name in cluster
    ]
    return event_rows, catalog


@pytest.mark.parametrize(
    ("job", "min_area", "max_bias"),
    [(jobs.predict_churn, 0.7, 0.1), (jobs.predict_upgrade, 0.62, 0.05)],
)
def test_propensity_models_meet_auc_and_bias_thresholds(
    spark, large_dir, job, min_area, max_bias
):
    user_ids, labels, probabilities = (
        column for _, column in job(spark, large_dir).toPandas().items()
    )

    assert user_ids.is_unique and probabilities.between(0, 1).all()
    assert area_under_curve(labels, probabilities) >= min_area
    assert abs(probabilities.mean() - labels.mean()) <= max_bias


@pytest.mark.parametrize(
    ("outcome", "outcomes"),
    [(propensity.CHURN, CHURNED_USERS_SQL), (propensity.UPGRADE, UPGRADED_USERS_SQL)],
    ids=["churn", "upgrade"],
)
def test_events_after_cutoff_affect_labels_but_not_predictions(
    spark, awkward_dir, outcome, outcomes
):
    events_df = read_events(spark, awkward_dir)
    cutoff_ms = epoch_millis(jobs.DEFAULT_CUTOFF)

    with_holdout_df = propensity.predict(events_df, outcome, jobs.DEFAULT_CUTOFF)
    without_holdout_df = propensity.predict(
        events_df.where(f"ts < {cutoff_ms}"), outcome, jobs.DEFAULT_CUTOFF
    )

    assert_matches_sql(
        with_holdout_df.drop(outcome.probability_name), awkward_dir, outcomes
    )
    assert dict(with_holdout_df.drop(outcome.name).collect()) == pytest.approx(
        dict(without_holdout_df.drop(outcome.name).collect())
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    hourly_plays = pd.Series(
        dict(collect_sorted_rows(run_sql(large_dir, PLAYS_PER_HOUR_SQL)))
    )
    hours = pd.date_range(jobs.DEFAULT_FORECAST_WEEK, periods=168, freq="h")
    actual, baseline = (
        hourly_plays.reindex(hours.shift(-lag), fill_value=0).to_numpy()
        for lag in (0, 168)
    )

    forecast = (
        jobs.forecast_hourly_plays(spark, large_dir)
        .toPandas()
        .sort_values("hour_start")
    )

    assert list(forecast.hour_start) == list(hours) and list(
        forecast.actual_plays
    ) == list(actual)
    assert (
        np.abs(forecast.predicted_plays - actual).mean()
        < np.abs(baseline - actual).mean()
    )


@pytest.mark.parametrize(
    "flooded_day", [date(1970, 1, 1), date(2024, 3, 1), date(2025, 1, 3)]
)
def test_forecast_is_robust_to_single_day_spike_and_outlier_dates(
    spark, large_dir, flooded_day
):
    events_df = read_events(spark, large_dir)
    week = jobs.DEFAULT_FORECAST_WEEK
    spike_df = events_df.where("ts % 2 = 0").withColumn(
        "ts", epoch_millis(flooded_day) + pmod("ts", DAY_MS)
    )
    outliers_df = events(
        spark, *(make_event(ts=make_epoch_millis(-25 - 3 * i)) for i in range(8))
    )
    hourly_plays = pd.Series(
        dict(collect_sorted_rows(run_sql(large_dir, PLAYS_PER_HOUR_SQL)))
    )
    baseline = hourly_plays.reindex(
        pd.date_range(week, periods=168, freq="h").shift(-168), fill_value=0
    ).to_numpy()

    forecast = (
        rhythms.build_hourly_forecast(
            events_df.union(spike_df).union(outliers_df), week
        )
        .toPandas()
        .sort_values("hour_start")
    )

    assert (
        np.abs(forecast.predicted_plays - forecast.actual_plays).mean()
        < np.abs(baseline - forecast.actual_plays).mean()
    )


def test_forecast_trains_on_plays_of_any_age(spark):
    forecast_df = rhythms.build_hourly_forecast(
        events(spark, make_event(ts=make_epoch_millis(-7 * 300))),
        jobs.DEFAULT_FORECAST_WEEK,
    )
    assert forecast_df.agg(F.sum("predicted_plays")).first()[0] == pytest.approx(1)


def test_forecast_has_no_leakage_from_target_week(spark, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    week = jobs.DEFAULT_FORECAST_WEEK
    with_holdout_df, without_holdout_df = (
        rhythms.build_hourly_forecast(df, week)
        for df in (events_df, events_df.where(f"ts < {epoch_millis(week)}"))
    )
    assert_same_rows(
        with_holdout_df.drop("actual_plays"), without_holdout_df.drop("actual_plays")
    )


def test_segments_have_low_inertia_and_assign_listeners_to_nearest_centroid(
    spark, large_dir
):
    listeners = jobs.listener_segments(spark, large_dir).toPandas()
    features = listeners[SHARE_COLUMNS].to_numpy()
    centroids = listeners.groupby("segment")[SHARE_COLUMNS].mean()
    squared_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == listeners.segment).mean() >= 0.97
    assert (
        squared_distances[listeners.index, listeners.segment].sum()
        <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )


def test_listening_shares_match_sql(spark, data_dir):
    assert_matches_sql(
        jobs.listener_segments(spark, data_dir).drop("segment"),
        data_dir,
        LISTENING_SHARES_SQL,
    )


def test_recommendations_exclude_played_songs_and_outperform_popularity_baseline(
    spark, large_dir
):
    train_songs, holdout_songs = split_songs_at_cutoff(large_dir)
    listener_counts = Counter(
        song_id for song_ids in train_songs.values() for song_id in song_ids
    )
    popular_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    baseline_recs = {
        user: set(islice((s for s in popular_songs if s not in song_ids), 10))
        for user, song_ids in train_songs.items()
    }

    model_recs = defaultdict(set)
    for row in jobs.recommend_songs(spark, large_dir).collect():
        model_recs[row.user_id].add(row.song_id)

    assert model_recs.keys() == train_songs.keys()
    assert all(
        len(song_ids) == 10
        and song_ids <= listener_counts.keys()
        and not song_ids & train_songs[user]
        for user, song_ids in model_recs.items()
    )
    model_hits, baseline_hits = (
        sum(len(song_ids & holdout_songs[user]) for user, song_ids in recs.items())
        for recs in (model_recs, baseline_recs)
    )
    assert model_hits >= 1.1 * baseline_hits


@pytest.mark.usefixtures("any_cluster")
def test_top_k_recommendations_match_brute_force_scoring(spark):
    rng = Random(4)
    catalog = {f"SO{i:02}": (i % 3, rng.uniform(1, 9)) for i in range(60)}
    songs_by_user = {
        user: rng.sample(sorted(catalog), size)
        for user, size in enumerate([1, 5, 30, 50, 58, 60])
    }
    cluster_weights = [
        sum(
            weight
            for song_cluster, weight in catalog.values()
            if song_cluster == cluster
        )
        for cluster in range(3)
    ]
    expected = []
    for user, played_songs in songs_by_user.items():
        affinities = (
            recommendations.GLOBAL_PRIOR_WEIGHT
            * np.array(cluster_weights)
            / sum(cluster_weights)
        )
        affinities += math.log(2) * np.bincount(
            [catalog[song_id][0] for song_id in played_songs], minlength=3
        )
        cluster_factors = affinities / affinities.sum() / cluster_weights
        scores = {
            song_id: float(cluster_factors[cluster] * weight)
            for song_id, (cluster, weight) in catalog.items()
        }
        top_songs = sorted(scores.keys() - played_songs, key=scores.get, reverse=True)[
            :3
        ]
        expected += [
            (user, rank, song_id, scores[song_id])
            for rank, song_id in enumerate(top_songs, start=1)
        ]

    actual_df = recommendations.rank_unheard_songs(
        make_df(
            spark,
            "user_id int, song_id string, plays int",
            [
                (u, s, 1)
                for u, played_songs in songs_by_user.items()
                for s in played_songs
            ],
        ),
        make_df(
            spark,
            "song_id string, scene int, weight double",
            [(song_id, *attributes) for song_id, attributes in catalog.items()],
        ),
        scenes=3,
        size=3,
    )

    assert_same_rows(actual_df, expected)


def test_community_detection_recovers_synthetic_clusters(spark):
    event_rows, _ = generate_listener_clusters()
    edge_case_rows = [
        make_event(artist=None),
        make_event(userid=None, artist="a0"),
        event_rows[0],
    ]

    members = scenes.detect_artist_communities(
        events(spark, *event_rows, *edge_case_rows)
    ).collect()

    assert len(members) == 24 and {row.community for row in members} == {0, 1, 2}
    assert all(
        row.artist[0] == row.headliner[0] and row.community_size == 8 for row in members
    )


def test_communities_meet_modularity_threshold(spark, large_dir):
    user_artists_df = (
        read_events(spark, large_dir)
        .where("page = 'NextSong'")
        .select("userid", "artist")
        .dropna()
        .distinct()
    )
    assignments = user_artists_df.join(
        jobs.artist_communities(spark, large_dir), "artist", "left"
    ).toPandas()
    artist_counts = pd.crosstab(assignments.userid, assignments.community).to_numpy()
    artist_counts = artist_counts[artist_counts.sum(axis=1) > 1]

    intra_community_share = (
        artist_counts
        * (artist_counts - 1)
        / (artist_counts.sum(axis=1, keepdims=True) - 1)
    ).sum() / artist_counts.sum()
    null_model_share = ((artist_counts.sum(axis=0) / artist_counts.sum()) ** 2).sum()

    assert assignments.community.notna().all()
    assert intra_community_share - null_model_share >= 0.25


def test_consecutive_songs_in_holdout_have_similar_embeddings(spark, large_dir):
    staged = read_staged(spark, large_dir)
    cutoff = jobs.DEFAULT_CUTOFF
    embeddings_df = embeddings.build_song_embeddings(
        Staged(staged.events.where(f"ts < {epoch_millis(cutoff)}"), staged.songs)
    )
    song_vectors = embeddings_df.toPandas().set_index("song_id").embedding
    plays = (
        run_sql(large_dir, SONGPLAYS_SQL)
        .to_pandas()
        .sort_values(["start_time", "user_id", "song_id"])
    )
    plays = plays[
        (plays.start_time >= str(cutoff)) & plays.song_id.isin(song_vectors.index)
    ]
    pairs = plays.assign(
        next_id=plays.groupby(["user_id", "session_id"]).song_id.shift(-1)
    ).dropna(subset="next_id")
    pairs = pairs[pairs.song_id != pairs.next_id].sample(2000, random_state=0)

    similarities = np.stack(song_vectors[pairs.song_id]) @ np.stack(song_vectors).T
    next_song_similarity = similarities[
        np.arange(len(pairs)), song_vectors.index.get_indexer(pairs.next_id)
    ]
    in_top_percentile = (similarities > next_song_similarity[:, None]).mean(
        axis=1
    ) < 0.01

    assert in_top_percentile.mean() >= 0.15


def test_embeddings_preserve_clusters_and_fall_back_to_artist_for_unplayed_songs(spark):
    event_rows, catalog = generate_listener_clusters()
    edge_case_rows = [
        song(song_id="a-unplayed", artist_id="a0"),
        song(song_id="unknown"),
        song(song_id=None),
        catalog[0],
    ]

    embedding_rows = embeddings.build_song_embeddings(
        make_staged_data(spark, event_rows, catalog + edge_case_rows), dimensions=3
    ).collect()

    vectors = np.array([row.embedding for row in embedding_rows])
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(embedding_rows))).argmax(
        axis=1
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)
    assert [row.song_id[0] for row in embedding_rows] == [
        embedding_rows[i].song_id[0] for i in nearest_indices
    ]
    assert Counter(row.basis for row in embedding_rows) == {"plays": 24, "artist": 1}
