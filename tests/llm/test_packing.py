"""Tests that sequence packing places each token once, fills context windows and groups related documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from playmart.llm import jobs, packing
from playmart.llm.bm25 import InvertedIndex, TermStatistics
from playmart.llm.ragged import Ragged
from playmart.llm.tokenizing import tokenize, vocabulary_path
from tests.llm.support import (
    compute_checksum,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows

VOCABULARY = "word_bpe_49k.json"
TOPICS = [
    "cat dog horse sheep",
    "piano violin drum flute",
    "river lake ocean pond",
    "bread rice pasta soup",
]


def ids_of(text):
    return [*encode_with_reference_tokenizer(VOCABULARY, text), 2]


def tokenize_rows(spark, rows):
    return tokenize(documents(spark, rows), vocabulary_path(VOCABULARY), 2)


def get_sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def test_job_packs_each_token_once_and_fills_all_but_one_window(spark, small_dir):
    token_ids_by_doc = {
        doc_id: ids_of(text)
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    pieces = jobs.packed_pieces(spark, small_dir).orderBy("start").collect()
    packed_counts = Counter()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == compute_checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert set(get_sequence_lengths(pieces)[1:]) == {4096}


def test_packs_edge_cases_and_skewed_key_across_shards(spark, large_cluster):
    rows = (
        make_edge_case_documents(*[generate_prose(seed, 80) for seed in range(100)])
        + [(1, generate_prose(7, 100))] * 600
    )
    pieces = packing.pack(
        tokenize_rows(spark, rows), window=512, shard_tokens=30_000
    ).collect()
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id].update(np.frombuffer(piece.ids, "<u4").tolist())
    for doc_id, text in rows:
        expected[doc_id].update(ids_of(text))
    shards = {piece.sequence_id >> 32 for piece in pieces}
    lengths = get_sequence_lengths(pieces)
    assert actual == expected and set(lengths[len(shards) :]) == {512}
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 1}) > 2


def test_related_documents_share_a_window_regardless_of_input_order(spark):
    rows = [
        (n, " ".join([*TOPICS[n % 4].split()[: 2 + n % 3], *["the"] * 5][:7]))
        for n in range(32)
    ]
    pieces_df = packing.pack(tokenize_rows(spark, rows), window=32)
    assert (
        len({(piece.sequence_id, piece.doc_id % 4) for piece in pieces_df.collect()})
        == 8
    )
    assert_same_rows(
        packing.pack(tokenize_rows(spark, rows[::-1]), window=32), pieces_df
    )


def test_each_window_packs_top_scoring_unused_neighbours_of_seed_document(spark):
    texts = [generate_prose(seed % 400, seed % 4) for seed in range(1500)]
    corpus = list(map(ids_of, texts))
    tokens_df = tokenize_rows(spark, enumerate(texts))
    window = 1024
    index = InvertedIndex(
        Ragged.with_lengths(np.concatenate(corpus), list(map(len, corpus))),
        TermStatistics.of(tokens_df),
    )
    expected = []
    remaining = list(range(len(texts)))
    offset = 0
    while remaining:
        expected.append(remaining.pop(0))
        if offset == 0 or offset + len(corpus[expected[-1]]) > window:
            scores = index.scores(expected[-1], packing.QUERY_TERMS)
            remaining.sort(key=lambda doc_id: (-scores[doc_id], doc_id))
        offset = (offset + len(corpus[expected[-1]])) % window
    first_pieces_df = (
        packing.pack(tokens_df, window)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    assert [piece.doc_id for piece in first_pieces_df.collect()] == expected


def test_packs_a_million_empty_documents_in_one_shard(spark):
    pieces_df = jobs.pack_documents(
        spark.range(2**20).selectExpr("id AS doc_id", "'' AS text")
    )
    assert pieces_df.selectExpr(
        "count(*)", "count_if(doc_id = sequence_id * 4096 + offset)"
    ).first() == (2**20, 2**20)


def test_shard_bm25_scores_use_global_corpus_statistics(spark):
    texts = [generate_prose(seed, 5 + seed) for seed in range(30)]
    corpus = list(map(ids_of, texts))
    mean_length = sum(map(len, corpus)) / len(corpus)
    shard = corpus[:10]

    def compute_bm25_weight(term, token_ids):
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = token_ids.count(term)
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * 2.2
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(token_ids) / mean_length))
        )

    statistics = TermStatistics.of(tokenize_rows(spark, enumerate(texts)))
    index = InvertedIndex(
        Ragged.with_lengths(np.concatenate(shard), list(map(len, shard))), statistics
    )
    expected = [
        sum(compute_bm25_weight(term, token_ids) for term in set(shard[3]))
        for token_ids in shard
    ]
    assert index.scores(3, query_terms=1000) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("words, last", [(10, 8), (11, 4)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, words, last):
    token_ids = ids_of("cat " * words)
    result_df = packing.build_sequences(
        packing.pack(tokenize_rows(spark, [(1, "cat " * words)]), window=8), window=8
    )
    assert_same_rows(
        result_df,
        [
            (0, token_ids[:8], [8]),
            (1, (token_ids[8:] + [0] * 8)[:last], [len(token_ids) - 8]),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.pack_documents(documents(spark, [])).collect() == []
