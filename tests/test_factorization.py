"""Test that ALS on tables too large to broadcast matches MLlib without shuffling vectors in every iteration."""

from random import Random

import numpy as np
import pytest

from playmart.models.embeddings import build_song_embeddings
from playmart.operators.factorization import ALSConfig, train_item_vectors
from playmart.operators.numbering import with_temporary_ids
from playmart.session import session_settings
from playmart.sources.inputs import read_staged
from playmart.storage import materialize
from tests.support.costs import measure_shuffle_bytes
from tests.support.rows import (
    make_event,
    make_df,
    make_epoch_millis,
    song,
    write_data_folder,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr("playmart.operators.factorization.MAX_BLOCK_ROWS", 4000)


def assert_same_vectors(actual, expected):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-5
    )


def test_song_vectors_are_not_shuffled_every_iteration(spark, tmp_path):
    # Synthetic sessions of ten plays each, with two plays per timestamp.
    rng, num_songs, num_plays = Random(1), 1000, 8000
    catalog = [
        song(song_id=f"SO{n}", title=f"Title {n}", artist_id=f"AR{n % 50}")
        for n in range(num_songs + 20)
    ]
    events = [
        make_event(
            song=f"Title {rng.randrange(num_songs)}",
            sessionid=n // 10,
            ts=make_epoch_millis(0, seconds=n // 2),
        )
        for n in range(num_plays)
    ]
    staged = read_staged(
        spark, write_data_folder(tmp_path, staging_events=events, staging_songs=catalog)
    )
    actual = {}

    def compute_embeddings():
        return dict(
            build_song_embeddings(staged).select("song_id", "embedding").collect()
        )

    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "12k"}):
        assert (
            measure_shuffle_bytes(spark, lambda: actual.update(compute_embeddings()))
            / num_plays
            < 400
        )
    assert len(actual) == len(catalog)
    assert_same_vectors(actual, compute_embeddings())


@pytest.mark.parametrize("coded", [False, True])
def test_vectors_are_unaffected_by_block_groups_skewed_rows_and_empty_blocks(
    spark, monkeypatch, coded
):
    monkeypatch.setattr("playmart.operators.least_squares.MAX_TASK_CELLS", 2500)
    monkeypatch.setattr("playmart.operators.least_squares.MAX_TEAM_BLOCKS", 2)
    interactions = [
        (f"k{n}", f"k{item}", (n + item) % 5)
        for n in range(5000)
        for item in range(4)
        if n % (item + 1) == 0
    ]
    interactions_df = materialize(
        make_df(spark, "context string, item string, plays int", interactions), "test"
    )
    train_args = ("context", "item", "plays", ALSConfig(3, iterations=2))
    id_mapping_df = None
    expected = dict(train_item_vectors(interactions_df, *train_args).collect())
    if coded:
        id_mapping_df = with_temporary_ids(
            spark.range(5100).selectExpr("concat('k', id) AS item"), "code"
        )
        id_by_key = dict(id_mapping_df.collect())
        interactions = [
            (id_by_key[context], id_by_key[item], plays)
            for context, item, plays in interactions
        ]
        interactions_df = materialize(
            make_df(spark, "context long, item long, plays int", interactions), "test"
        )

    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        assert_same_vectors(
            dict(
                train_item_vectors(
                    interactions_df, *train_args, id_mapping_df
                ).collect()
            ),
            expected,
        )
