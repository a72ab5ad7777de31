"""Near-duplicate detection using exact Jaccard similarity over word shingles.

Each document is represented by its distinct ``width``-word shingles, with A-Z lowercased; a shorter text
is a single shingle. Shingles are compared by 64-bit hash. Two documents match if their Jaccard
similarity is at least ``percent``. A text without words has an empty set and never matches.

Exact duplicates are collapsed before the search. A sample of shingles is used to prune texts that
provably have no match, so only a small part of the corpus reaches :class:`SetJoin`. Pruned
rows are filtered out by id, so their text is never shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from playmart.llm.corpus import WORD_CHARACTER, stored, pack_row, sanitize_text
from playmart.llm.ragged import Ragged
from playmart.llm.set_join import MAX_SHARD_LOAD, SetJoin
from playmart.llm.tasks import apply_in_slices
from playmart.llm.words import build_shingle_sets
from playmart.operators.joins import split_by_candidate_keys, splittable_join
from playmart.operators.sizes import repartition_if_small

SHINGLE_WIDTH = 5
MIN_PERCENT = 80

# The sampling rate, as a multiple of the largest fraction of shingles that can be unique to a text that still matches.
_SAMPLE_MARGIN = 1.5


class NearDuplicates:
    """A similarity self-join on the full text of ``docs``.

    Null text is treated as empty, repeated rows are exact duplicates, and the threshold is
    inclusive. Other columns do not affect matching, and empty input gives empty results. ``max_shard_load``
    bounds memory per task and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = MIN_PERCENT,
        width: int = SHINGLE_WIDTH,
        max_shard_load: int = MAX_SHARD_LOAD,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")
        self._docs = docs
        self._profiles = stored(_profiles(docs, percent, width), "profiles")
        self._texts = stored(_deduplicate_texts(self._profiles, percent), "texts")
        self._join = SetJoin(
            stored(_build_shingle_sets(docs, self._texts, width), "sets"),
            percent,
            max_shard_load,
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Rows match on text only, not on a shared id. ``component_id`` is null only if all ids in the component are null.
        """
        texts_with_roots = self._rooted_texts()
        component_ids = texts_with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        return self._per_row(
            splittable_join(texts_with_roots, component_ids, ["root"]), "component_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id in each component."""
        min_sort_key = F.min(struct(isnull("first_id"), "first_id", "digest"))
        canonical_digests = (
            self._rooted_texts()
            .groupBy("root")
            .agg(min_sort_key["digest"].alias("digest"))
        )
        candidate_digests = self._texts.filter("may_link").select("digest")
        candidate_ids = splittable_join(
            self._profiles.select("doc_id", "digest"),
            candidate_digests,
            ["digest"],
            "left_semi",
        )
        candidate_docs, unmatched_docs = _split_by_candidate_ids(
            self._docs, candidate_ids.select("doc_id")
        )
        canonical_docs = (
            _first_rows(candidate_docs)
            .join(canonical_digests, "digest", "left_semi")
            .select("row.*")
        )
        return unmatched_docs.union(canonical_docs).union(
            candidate_docs.filter(~sanitize_text().rlike(WORD_CHARACTER))
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``first_id``, the smallest id with the same non-empty text."""
        return self._per_row(self._texts, "first_id")

    def links(self) -> DataFrame:
        """Return each matching pair of distinct texts once, by ``first_id``, with its ``intersection`` and ``union`` sizes."""
        pairs = self._join.pairs()
        for side in ("one", "other"):
            endpoints = self._texts.selectExpr(
                f"node AS {side}", f"first_id AS {side}_id", f"size AS {side}_size"
            )
            pairs = splittable_join(pairs, endpoints, [side])
        ids = array_sort(array("one_id", "other_id"))
        sizes = [
            col("overlap").alias("intersection"),
            expr("one_size + other_size - overlap").alias("union"),
        ]
        return pairs.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), *sizes)

    def _rooted_texts(self) -> DataFrame:
        texts_with_roots = self._texts.join(self._join.components(), "node", "left")
        return texts_with_roots.withColumn("root", coalesce("root", "node"))

    def _per_row(self, texts: DataFrame, name: str) -> DataFrame:
        """Join the id column ``name`` from distinct texts back to all rows. Rows without words use their own id."""
        rows = self._profiles.select("doc_id", "size", "digest")
        joined = splittable_join(rows, texts.select("digest", name), ["digest"], "left")
        return joined.selectExpr(
            "doc_id", "size AS n_shingles", f"coalesce({name}, doc_id) AS {name}"
        )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _profiles(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Assign each row a ``node`` id, and compute its shingle set ``size`` and a ``sample`` of hashes up to a threshold."""
    hash_threshold = (
        min(int(_SAMPLE_MARGIN * (100 - percent) / 100 * 2**64), 2**64 - 1) - 2**63
    )

    def compute_profiles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, width)
        is_sampled = shingle_sets.values <= hash_threshold
        sample = Ragged.with_lengths(
            shingle_sets.values[is_sampled],
            Ragged(is_sampled, shingle_sets.offsets).sums(),
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, sample.to_lists()], ["size", "sample"]
        )

    profiles = apply_in_slices(
        compute_profiles, sanitize_text(), "size bigint, sample array<bigint>"
    ).alias("profile")
    rows = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", _text_digest(), profiles
    )
    return rows.select(
        "doc_id", "digest", "profile.*", monotonically_increasing_id().alias("node")
    )


def _deduplicate_texts(profiles: DataFrame, percent: int) -> DataFrame:
    """Return one node per distinct text with words, flagging match candidates with ``may_link``.

    All rows use the same hash threshold, so a shingle found in only one sample is in no other set. A text
    with exact duplicates has no such unique shingles, so it is always a candidate.
    """
    sampled_hashes = profiles.select("node", explode("sample").alias("hash"))
    doc_frequencies = sampled_hashes.groupBy("hash").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    min_id_exprs = [F.min("node").alias("node"), F.min("doc_id").alias("first_id")]
    texts = profiles.filter("size > 0").groupBy("digest", "size").agg(*min_id_exprs)
    may_link = expr(f"100 * (size - coalesce(own, 0)) >= {percent} * size")
    return texts.join(unique_counts, "node", "left").select(
        *texts.columns, may_link.alias("may_link")
    )


def _build_shingle_sets(docs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    candidate_texts = texts.filter("may_link")
    candidate_docs, _ = _split_by_candidate_ids(
        docs.select("doc_id", "text"), candidate_texts.selectExpr("first_id AS doc_id")
    )
    distinct_candidates = _first_rows(candidate_docs).join(candidate_texts, "digest")
    shingle_sets = apply_in_slices(
        lambda batch: build_shingle_sets(batch, width).to_lists(),
        sanitize_text("row.text"),
        "array<bigint>",
    )
    return distinct_candidates.select("node", "size", shingle_sets.alias("hashes"))


def _split_by_candidate_ids(docs: DataFrame, ids: DataFrame) -> list[DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` (null-safe) and all other rows."""
    key = xxhash64("doc_id").alias("key")
    return [
        df.select("row.*")
        for df in split_by_candidate_keys(
            docs.select(pack_row(docs), key), ids.select(key)
        )
    ]


def _first_rows(docs: DataFrame) -> DataFrame:
    """Return the ``row`` with the smallest id per ``digest``. Partial aggregation merges duplicates before the shuffle."""
    rows = docs.select(_text_digest(), pack_row(docs))
    return rows.groupBy("digest").agg(
        min_by("row", struct(isnull("row.doc_id"), "row.doc_id")).alias("row")
    )
