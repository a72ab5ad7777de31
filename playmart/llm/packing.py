"""Pack lexically similar documents together into training sequences.

Documents are sharded by their highest-weighted term to co-locate related ones. Each shard builds a BM25
index. A sequence starts with a seed document and is filled with its top-ranked unused neighbours. A document
that overflows is split, and its remainder seeds the next sequence. Only a shard's last sequence can be partial.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from playmart.llm.bm25 import InvertedIndex, TermStatistics
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import Batches, apply_in_slices, map_batches, slice_batches
from playmart.llm.tokenizing import TokenizedCorpus
from playmart.operators.skew import SALT_COLUMN, find_heavy_keys
from playmart.session import get_shuffle_partitions

CONTEXT_LENGTH = 4096
SHARD_TOKENS = 2**21
QUERY_TERMS = 32

# Documents with the same top term are grouped into buckets of at most 1 / _BUCKETS_PER_SHARD of a shard.
_BUCKETS_PER_SHARD = 8
_PAGE_GROWTH_FACTOR = 16
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack(
    tokenized: TokenizedCorpus,
    window: int = CONTEXT_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
    query_terms: int = QUERY_TERMS,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of at most ``window`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within that document of ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` within the sequence, and ``ids`` packed as little-endian 32-bit integers. Sequence
    ids are not contiguous. Ties go to the smaller ``doc_id``, and duplicate rows are each packed. An empty
    document yields only its end token, a long one spans multiple sequences, and empty input yields no pieces.
    """
    spark = tokenized.rows.sparkSession
    dtype = tokenized.dtype
    broadcast_stats = spark.sparkContext.broadcast(TermStatistics.of(tokenized))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        documents = Ragged.from_binary(shard["ids"].combine_chunks(), dtype)
        index = InvertedIndex(documents, broadcast_stats.value)
        order = np.fromiter(
            _retrieval_order(index, documents.lengths, window, query_terms), np.int64
        )
        return _split_at_sequence_boundaries(
            shard["doc_id"].take(order),
            documents.take(order),
            shard["shard"][0].as_py() << 32,
            window,
        )

    sharded_docs = _assign_shards(
        tokenized, broadcast_stats, shard_tokens
    ).repartitionById(get_shuffle_partitions(spark), "shard")
    return sharded_docs.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def build_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble the token ``ids`` of each ``sequence_id``, with its piece ``lengths`` for attention masks.

    A sequence is padded to ``window``, unless its length is a power of two.
    """

    def concat_and_pad(packed_ids: pa.Array) -> pa.Array:
        sequences = [
            np.frombuffer(b"".join(row), "<i4") for row in packed_ids.to_pylist()
        ]
        padded = [
            np.pad(ids, (0, _padding_length(len(ids), window)), constant_values=pad_id)
            for ids in sequences
        ]
        return pa.array(padded, pa.list_(pa.int32()))

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped_pieces = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = apply_in_slices(concat_and_pad, col("pieces.ids"), "array<int>")
    return grouped_pieces.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _padding_length(length: int, window: int) -> int:
    return 0 if length.bit_count() == 1 else window - length


def _assign_shards(
    tokenized: TokenizedCorpus,
    broadcast_stats: Broadcast[TermStatistics],
    shard_tokens: int,
) -> DataFrame:
    """Assign a ``shard`` by top term. The total size of the documents containing a term bounds the buckets it needs."""
    dtype = tokenized.dtype
    bucket_tokens = max(shard_tokens // _BUCKETS_PER_SHARD, 1)

    def add_top_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            terms = broadcast_stats.value.leading_terms(
                Ragged.from_binary(batch["ids"], dtype)
            )
            bucket_counts = (
                broadcast_stats.value.holder_tokens[terms] // bucket_tokens + 1
            )
            yield batch.append_column("term", pa.array(terms)).append_column(
                "lots", pa.array(bucket_counts)
            )

    heavy_keys = find_heavy_keys(tokenized.rows, ["doc_id"])
    salted = (
        heavy_keys.scatter(tokenized.rows)
        if heavy_keys
        else tokenized.rows.withColumn(SALT_COLUMN, lit(0))
    )
    docs = salted.select(
        col("doc_id").cast("bigint"),
        "ids",
        xxhash64("doc_id", "ids", SALT_COLUMN).alias("draw"),
    )
    docs_with_terms = map_batches(
        docs,
        add_top_terms,
        "doc_id bigint, ids binary, draw bigint, term bigint, lots bigint",
    )
    shard = pmod(
        xxhash64("term") % 2**32 + pmod("draw", "lots"),
        broadcast_stats.value.tokens // shard_tokens + 1,
    )
    return docs_with_terms.select("doc_id", "ids", shard.cast("int").alias("shard"))


def _retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int, query_terms: int
) -> Iterator[int]:
    """Yield all document indices in packing order. Documents sharing no term with the seed score 0 and rank last."""
    is_used = np.zeros(len(lengths), bool)
    ranking, sequence_offset = iter([0]), 0
    for _ in range(len(lengths)):
        doc_index = next(ranking)
        yield doc_index
        is_used[doc_index] = True
        is_seed = sequence_offset == 0 or sequence_offset + lengths[doc_index] > window
        sequence_offset = (sequence_offset + lengths[doc_index]) % window
        if is_seed:
            ranking = _iter_ranked_indices(
                np.where(is_used, -1, index.scores(doc_index, query_terms))
            )


def _iter_ranked_indices(scores: np.ndarray) -> Iterator[int]:
    """Yield indices by descending score, breaking ties by lowest index.

    Pages grow geometrically, so a sequence needs only a few passes over its shard, however many documents it holds.
    """
    n_ranked = 0
    while n_ranked < len(scores):
        count = min(max(n_ranked, 1) * _PAGE_GROWTH_FACTOR, len(scores))
        cutoff = np.partition(scores, -count)[-count]
        top_indices = np.append(
            np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)
        )[:count]
        yield from top_indices[np.argsort(-scores[top_indices], kind="stable")][
            n_ranked:
        ].tolist()
        n_ranked = count


def _split_at_sequence_boundaries(
    doc_ids: pa.ChunkedArray, documents: Ragged, first_sequence_id: int, window: int
) -> pa.Table:
    """Split concatenated documents into pieces at every document and sequence boundary."""
    boundaries = np.union1d(
        documents.offsets, np.arange(0, len(documents.values), window)
    )
    pieces = Ragged(documents.values.astype("<u4"), boundaries)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(documents.offsets, starts, side="right") - 1
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - documents.offsets[doc_indices],
            "length": pieces.lengths,
            "doc_tokens": documents.lengths[doc_indices],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "ids": pieces.to_binary(),
        }
    )
