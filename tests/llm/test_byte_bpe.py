"""Test that the SentencePiece model and the chunk cache produce the same token ids as the reference libraries."""

import hashlib
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm import byte_bpe, chunking, jobs, tokenizing
from playmart.llm.tokenizing import vocabulary_path
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text(list("ast'A1.,!<|_-  \n\n\t\r\x00\x1c\x85\xa0 　é́Σ語😀’"), max_size=30),
    max_size=5,
)


@cache
def encoding(name):
    ranks = {
        token: rank
        for rank, token in enumerate(byte_bpe.read_tokens(vocabulary_path(name)))
    }
    return tiktoken.Encoding(
        name, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def chunk_encoder(name):
    return tokenizing._Vocabulary(
        vocabulary_path(name).read_text(encoding="utf-8"), 2**16
    ).encoder


@cache
def model_encoder(name):
    model_proto = byte_bpe.build_sentencepiece_model(
        byte_bpe.read_tokens(vocabulary_path(name))
    )
    return byte_bpe._CachedModel(model_proto, byte_bpe.SPLIT_PATTERN).encoder


def encode_texts(encoder, texts):
    return encoder(pa.array(texts, pa.string())).to_lists().to_pylist()


@pytest.mark.parametrize("name", RANK_FILES)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rows = make_edge_case_documents()
    codec = byte_bpe.ByteBpe(spark, vocabulary_path(name))
    encoded_df = documents(spark, rows).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    expected = [
        (doc_id, encoding(name).encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", codec.decode(col("ids"))), expected
    )
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_round_trip_job_returns_expected_digests(spark, small_dir):
    def build_expected_row(doc_id, text):
        token_ids = encoding(RANK_FILES[0]).encode_ordinary(text)
        return (
            doc_id,
            len(token_ids),
            *[
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, token_ids)), text)
            ],
        )

    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        jobs.byte_bpe_round_trip(spark, small_dir),
        [build_expected_row(*row) for row in rows],
    )


def test_pieces_are_scored_by_negative_rank():
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"ab"]
    processor = SentencePieceProcessor(
        model_proto=byte_bpe.build_sentencepiece_model(tokens)
    )
    assert [processor.get_score(rank) for rank in (1, 256, 257)] == [-1, -256, -257]
    assert processor.encode(byte_bpe._token_to_piece(b"abc")) == [ord("a"), 256]


def test_token_unreachable_by_merges_is_used_on_exact_match():
    tokens = [*(bytes([byte]) for byte in range(256)), b"xyz"]
    encoder = byte_bpe._CachedModel(
        byte_bpe.build_sentencepiece_model(tokens), byte_bpe.SPLIT_PATTERN
    ).encoder
    assert encode_texts(encoder, ["xyz", "xyzx"]) == [[256], list(b"xyzx")]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.read_tokens(tmp_path / "ranks")


@settings(deadline=None, max_examples=400, database=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_chunking_preserves_token_ids(texts):
    assert encode_texts(model_encoder(RANK_FILES[0]), texts) == list(
        map(encoding(RANK_FILES[0]).encode_ordinary, texts)
    )
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert chunk_encoder(name)._may_cut
        assert encode_texts(chunk_encoder(name), texts) == [
            encode_with_reference_tokenizer(name, text) for text in texts
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(tokenizing._LETTERS, min_size=1, max_size=6)).map(" ".join))
def test_plain_words_match_reference_without_pre_tokenizer(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert encode_texts(chunk_encoder(name), [text]) == [
            encode_with_reference_tokenizer(name, text)
        ]


def test_word_fast_path_is_disabled_when_added_token_is_a_word():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
        assert len(tokenizing._build_char_translation(tokenizer)) > 900
        tokenizer.add_tokens(["Zorkwit"])
        assert not tokenizing._build_char_translation(tokenizer)


def test_chunk_cache_evictions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(chunking, "_SLOT_BITS", 3)
    encoder = chunk_encoder.__wrapped__("byte_bpe_50k.json")
    for text in [generate_prose(seed % 2, 40) for seed in range(5)]:
        assert encode_texts(encoder, [text]) == [
            encode_with_reference_tokenizer("byte_bpe_50k.json", text)
        ]


def test_punctuation_matches_reference_tokenizers_across_contexts():
    prefixes = ["", "a", "Z", "é", "1", " ", "\n", "'s", "<|endoftext"]
    suffixes = ["", "s", "ll", " a", "\nÉa", ">.", "\u0338"]
    texts = [
        prefix + mark + suffix
        for prefix in prefixes
        for mark in string.punctuation
        for suffix in suffixes
    ]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        assert chunk_encoder(name)._may_cut
        assert encode_texts(chunk_encoder(name), texts) == [
            encode_with_reference_tokenizer(name, text) for text in texts
        ]
    for name in RANK_FILES:
        assert model_encoder(name)._may_cut
        assert encode_texts(model_encoder(name), texts) == [
            encoding(name).encode_ordinary(text) for text in texts
        ]


def test_skips_chunking_when_tokenizer_crosses_word_boundaries():
    encoder = chunking.ChunkEncoder(
        lambda texts: [[len(text)] for text in texts], np.uint16
    )
    assert encode_texts(encoder, ["two words."]) == [[10]]
