"""A linear toxicity classifier on character n-grams scaled by their naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (ACL 2012). N-grams are extracted from individual words
padded with a space on each side, so the classifier generalizes to inflected and misspelled forms.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    udf,
    when,
    xxhash64,
)

from playmart.llm.corpus import stored, sanitize_text
from playmart.llm.ragged import Ragged, value_counts
from playmart.llm.tasks import apply_in_slices, aggregate_counts
from playmart.llm.words import HASH_MULTIPLIER, split_words
from playmart.operators.joins import splittable_join
from playmart.operators.sizes import repartition_if_small
from playmart.storage import StoragePath

THRESHOLD = 0.5
MAX_EXAMPLES = 50_000
MAX_FEATURES = 2**12
REGULARIZATION = 10.0

NGRAM_SIZES = range(3, 10)
BUCKET_BITS = 20
# Pseudocount added to each n-gram, split between the classes in proportion to their size.
SMOOTHING = 10
# Length normalization: term frequencies are divided by the text's word count raised to this power.
LENGTH_NORM_EXPONENT = 0.25


@dataclass
class ToxicityModel:
    """Weights for the selected n-gram hash buckets, already scaled by their log-count ratios."""

    buckets: list[int]
    weights: list[float]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(**json.loads(StoragePath(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        StoragePath(spark, path).write_text(json.dumps(asdict(self)))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Empty or null text is scored by the intercept alone."""
        model = SparkSession.active().sparkContext.broadcast(self)
        return apply_in_slices(
            lambda texts: model.value._scores(texts), sanitize_text(text), "double"
        )

    @cached_property
    def _bucket_weights(self) -> np.ndarray:
        return np.bincount(
            np.array(self.buckets, np.int64), self.weights, 2**BUCKET_BITS
        ).astype(np.float32)

    def _scores(self, texts: pa.Array) -> pa.Array:
        vocabulary, words, term_freqs = _build_bags_of_words(texts)
        word_weights = np.zeros(len(vocabulary))
        for word_ids, buckets in _hash_ngrams(vocabulary):
            word_weights += np.bincount(
                word_ids, self._bucket_weights[buckets], len(vocabulary)
            )
        margins = (
            Ragged(word_weights[words.values] * term_freqs, words.offsets).sums()
            + self.intercept
        )
        return pa.array((1 + np.tanh(margins / 2)) / 2)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    regularization: float = REGULARIZATION,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` ids are sampled by hash. An id is toxic if any of its labels is. Null ids
    and labels are ignored, duplicate texts count once, and both classes get equal total weight. If either
    class is missing, the model returns a constant score, which is below the threshold unless there are toxic examples.
    """
    examples = stored(_sample_training_examples(docs, labels, max_examples), "examples")
    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    buckets, ratios = _select_top_buckets(
        _count_ngrams_by_class(examples), max_features
    )
    if not len(buckets):
        return ToxicityModel(
            [], [], float(np.log((num_toxic + 0.5) / (num_examples - num_toxic + 1)))
        )
    num_clean = num_examples - num_toxic
    class_weight = when(col("label") == 1, num_clean / num_toxic).otherwise(1.0)
    lr_model = LogisticRegression(
        regParam=regularization / (2 * num_clean),
        weightCol="weight",
        standardization=False,
        tol=1e-4,
        maxIter=1000,
    ).fit(
        _build_feature_vectors(examples, buckets, ratios).withColumn(
            "weight", class_weight
        )
    )
    return ToxicityModel(
        buckets.tolist(),
        (lr_model.coefficients.toArray() * ratios).tolist(),
        lr_model.intercept,
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``. Scores depend only on the full text, so duplicates score the same."""
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", model.score("text").alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled texts. Sampling shuffles only ids, and the sample is bounded, so it can be broadcast."""
    labels_by_doc = labels.filter("toxic IS NOT NULL").groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    doc_labels = labels_by_doc.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    matched_labels = splittable_join(
        doc_labels, texts.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return texts.join(broadcast(sample), "doc_id").select("text", "toxic").distinct()


def _count_ngrams_by_class(examples: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket for the clean and toxic classes, counting each word once per text."""

    def update_counts(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        vocabulary, words, _ = _build_bags_of_words(batch["text"])
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), words.lengths
        )
        doc_freqs = [
            np.bincount(words.values[mask], minlength=len(vocabulary))
            for mask in (~is_toxic, is_toxic)
        ]
        for word_ids, buckets in _hash_ngrams(vocabulary):
            for counter, doc_freq in zip(counters, doc_freqs):
                np.add.at(counter, buckets, doc_freq[word_ids])

    return aggregate_counts(examples, "text", update_counts, (2, 2**BUCKET_BITS))


def _select_top_buckets(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by absolute log-count ratio, and their ratios. Scaling makes the rest negligible."""
    totals = counts.sum(axis=1, keepdims=True)
    nonzero = np.flatnonzero(counts.any(axis=0) & totals.all())
    clean_freqs, toxic_freqs = counts[:, nonzero] / np.maximum(
        totals, 1
    ) + SMOOTHING / max(totals.sum(), 1)
    ratios = np.log(toxic_freqs / clean_freqs)
    top_indices = np.sort(np.argsort(-np.abs(ratios), kind="stable")[:max_features])
    return nonzero[top_indices], ratios[top_indices]


def _build_feature_vectors(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    dim = len(buckets)

    def vectorize(texts: pa.Array) -> pa.Array:
        vocabulary, words, term_freqs = _build_bags_of_words(texts)
        features = _extract_word_features(vocabulary, buckets).take(words.values)
        keys, inverse = np.unique(
            np.repeat(words.owners, features.lengths) * dim + features.values,
            return_inverse=True,
        )
        indices = Ragged.with_owners(
            (keys % dim).astype(np.int32), keys // dim, len(texts)
        )
        values = (
            np.bincount(inverse, np.repeat(term_freqs, features.lengths), len(keys))
            * ratios[indices.values]
        )
        list_arrays = [indices.to_lists(), Ragged(values, indices.offsets).to_lists()]
        return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])

    sparse = apply_in_slices(
        vectorize, col("text"), "indices array<int>, values array<double>"
    )
    features_df = stored(
        examples.select(
            col("toxic").cast("double").alias("label"), sparse.alias("sparse")
        ),
        "features",
    )
    to_vector = udf(
        lambda indices, values: SparseVector(dim, indices, values),
        VectorUDT(),
        useArrow=False,
    )
    return features_df.select(
        "label", to_vector("sparse.indices", "sparse.values").alias("features")
    )


def _extract_word_features(vocabulary: pa.Array, buckets: np.ndarray) -> Ragged:
    """Return each word's feature ids: the positions of its n-grams in ``buckets``."""
    lookup = np.full(2**BUCKET_BITS, -1, np.int32)
    lookup[buckets] = np.arange(len(buckets))
    word_ids, feature_ids = map(
        np.concatenate,
        zip(*[(ids, lookup[hashes]) for ids, hashes in _hash_ngrams(vocabulary)]),
    )
    word_ids = word_ids[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    order = np.argsort(word_ids, kind="stable")
    return Ragged.with_owners(feature_ids[order], word_ids[order], len(vocabulary))


def _build_bags_of_words(texts: pa.Array) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Return the lowercased batch vocabulary, each text's distinct word ids, and their normalized log term frequencies."""
    vocabulary, tokens = split_words(pc.utf8_lower(texts))
    words, counts = value_counts(tokens)
    return (
        vocabulary,
        words,
        np.log2(1 + counts)
        / np.repeat(tokens.lengths**LENGTH_NORM_EXPONENT, words.lengths),
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the word id and hash bucket of every n-gram."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    code_points = np.frombuffer(
        Ragged.from_binary(padded).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    words = Ragged.with_lengths(code_points, pc.utf8_length(padded).to_numpy())
    word_ids = words.owners
    remaining_chars = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            valid_starts = np.flatnonzero(remaining_chars >= size)
            yield word_ids[valid_starts], (
                hashes[valid_starts] >> np.uint64(64 - BUCKET_BITS)
            ).view(np.int64)
