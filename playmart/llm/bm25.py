"""BM25 over token ids, with corpus-wide term statistics and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from playmart.llm.ragged import Ragged, value_counts
from playmart.llm.tasks import aggregate_counts
from playmart.llm.tokenizing import TokenizedCorpus

# Standard BM25 parameters: K1 controls term frequency saturation and B controls document length normalization.
K1, B = 1.2, 0.75


@dataclass
class TermStatistics:
    """Per-term document frequency, total length of the documents containing the term, and collection frequency."""

    documents: int
    holders: np.ndarray
    holder_tokens: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of(cls, tokenized: TokenizedCorpus) -> TermStatistics:
        """Aggregate term statistics over all documents. Each array has one entry per vocabulary term."""
        dtype = tokenized.dtype
        vocab_size = tokenized.vocabulary_size

        def count_terms(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            documents = Ragged.from_binary(batch["ids"], dtype)
            terms, term_freqs = value_counts(documents)
            for counter, weights in zip(
                counters,
                [None, np.repeat(documents.lengths, terms.lengths), term_freqs],
            ):
                counter += np.bincount(terms.values, weights, vocab_size).astype(
                    np.int64
                )

        return cls(
            tokenized.rows.count(),
            *aggregate_counts(
                tokenized.rows.select("ids"), "ids", count_terms, (3, vocab_size)
            ),
        )

    @cached_property
    def tokens(self) -> int:
        return int(self.occurrences.sum())

    def weigh(self, documents: Ragged) -> tuple[Ragged, Ragged]:
        """Return each document's distinct terms and their BM25 weights."""
        terms, term_freqs = value_counts(documents)
        length_norm = np.repeat(
            K1 * (1 - B + B * documents.lengths * self.documents / self.tokens),
            terms.lengths,
        )
        weights = (
            self._rarity[terms.values]
            * (K1 + 1)
            * term_freqs
            / (term_freqs + length_norm)
        )
        return terms, Ragged(weights.astype(np.float32), terms.offsets)

    def leading_terms(self, documents: Ragged) -> np.ndarray:
        """Return the highest-weighted term of each document. Documents must be non-empty."""
        terms, weights = self.weigh(documents)
        return np.array(
            [terms[row][weights[row].argmax()] for row in range(len(terms))], np.int64
        )

    @cached_property
    def _rarity(self) -> np.ndarray:
        return np.log1p((self.documents - self.holders + 0.5) / (self.holders + 0.5))


class InvertedIndex:
    """Posting lists for a shard of documents, weighted using corpus-wide statistics."""

    def __init__(self, documents: Ragged, statistics: TermStatistics) -> None:
        self._terms, self._weights = statistics.weigh(documents)
        term_order = np.argsort(self._terms.values, kind="stable")
        doc_freqs = np.bincount(self._terms.values)
        self._posted_documents = Ragged.with_lengths(
            self._terms.owners.astype(np.int32)[term_order], doc_freqs
        )
        self._posted_weights = self._weights.values[term_order]

    def scores(self, query_doc: int, query_terms: int) -> np.ndarray:
        """Score every document against the ``query_terms`` highest-weighted terms of document ``query_doc``."""
        terms = self._terms[query_doc].astype(np.int64)
        weights = self._weights[query_doc]
        if len(terms) > query_terms:
            terms = terms[np.argsort(-weights, kind="stable")[:query_terms]]
        starts = self._posted_documents.offsets[terms]
        ends = self._posted_documents.offsets[terms + 1]
        sizes = ends - starts
        postings = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
        return np.bincount(
            self._posted_documents.values[postings],
            self._posted_weights[postings],
            len(self._terms),
        )
