"""Tests for the toxicity classifier on held-out texts. The insults are synthetic."""

import random
import zlib

import pytest

from playmart.llm import jobs, toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows

INSULTS = ["zorkwit", "blarghead", "snivvelj", "crudwyx"]


def generate_text(seed, is_toxic, n_words=60):
    words = generate_prose(seed, n_words).split()
    rng = random.Random(seed)
    for _ in range(is_toxic * (2 + n_words // 60)):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    docs = documents(
        spark, make_edge_case_documents(*[generate_text(*row) for row in label_rows])
    )
    return toxicity.train(
        docs,
        labels(
            spark,
            [*label_rows, (0, 0), (1, None), (None, 1), (400, 0), (700, 0), (9999, 1)],
        ),
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    true_labels = dict(read_table_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((1, 1)) >= 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1))
    )


def test_held_out_fold_is_excluded_from_training(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda docs, labels_df: [row.doc_id for row in labels_df.collect()],
    )
    assert {
        zlib.crc32(str(doc_id).encode()) % 5
        for doc_id in jobs.train_toxicity_model(spark, small_dir)
    } == {1, 2, 3, 4}


def test_drop_toxic_handles_unseen_texts_spelling_variants_and_trailing_insults(
    spark, model
):
    clean_texts = [
        generate_text(seed, False, n_words)
        for seed, n_words in enumerate([12, 60, 600, 6000], start=1000)
    ]
    toxic_texts = [
        generate_text(2000, True, 12),
        generate_text(2001, True, 600),
        f"{clean_texts[1]} ZORKWITS! (Blargheaded) crudwyxy",
    ]
    toxic_texts.append(f"{clean_texts[3]} {' '.join(INSULTS * 20)}")
    docs = documents(spark, enumerate(clean_texts + toxic_texts))
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 2, 3]


def test_edge_case_scores_are_unchanged_by_repartitioning_and_model_reload(
    spark, model, tmp_path
):
    rows = make_edge_case_documents()
    path = str(tmp_path / "model.json")
    scores = toxicity.score_documents(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score < 0.5 for row in scores)
    model.save(spark, path)
    loaded_model = toxicity.ToxicityModel.load(spark, path)
    assert_same_rows(
        toxicity.score_documents(documents(spark, rows).repartition(11), loaded_model),
        scores,
    )
    assert toxicity.score_documents(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks, is_toxic",
    [([], False), ([(0, 0), (1, 0)], False), ([(0, 1), (1, 1)], True)],
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, marks, is_toxic):
    docs = documents(
        spark, [(0, generate_prose(0, 20)), (1, generate_prose(1, 20)), (2, None)]
    )
    model = toxicity.train(docs, labels(spark, marks))
    (score,) = {row.score for row in toxicity.score_documents(docs, model).collect()}
    assert (score >= toxicity.THRESHOLD) == is_toxic


def test_training_sample_is_capped_and_excludes_ids_without_text(spark):
    docs = documents(spark, [(seed, generate_prose(seed, 10)) for seed in range(30)])
    assert (
        toxicity._sample_training_examples(
            docs, labels(spark, [(seed, seed % 2) for seed in range(300)]), 20
        ).count()
        == 20
    )
