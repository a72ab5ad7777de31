"""Lossless round-trip tests for the rANS entropy coder and token files. File corruption is deliberate."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from playmart.llm import jobs, token_files
from playmart.llm.rans import CorruptDataError, FrequencyTable
from playmart.llm.tokenizing import tokenize, vocabulary_path
from playmart.session import session_settings
from tests.llm.support import (
    compute_checksum,
    documents,
    encode_with_reference_tokenizer,
    make_edge_case_documents,
    pack_token_ids,
    generate_prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows

VOCABULARY = "byte_bpe_50k.json"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
}


def get_expected_token_ids(text):
    return [*encode_with_reference_tokenizer(VOCABULARY, text), 0]


def write_test_token_files(spark, rows, output_dir, **options):
    token_files.write_tokens(
        tokenize(documents(spark, rows), vocabulary_path(VOCABULARY), 0),
        str(output_dir),
        **options,
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def long_block():
    symbols = np.random.default_rng(0).zipf(1.3, 1_200_000) % 70_000
    table = FrequencyTable.from_counts(np.bincount(symbols))
    return symbols, table, table.encode(symbols)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40), min_size=1), st.integers(1, 60))
def test_encode_decode_round_trip(values, repeats):
    symbols = np.repeat(values, repeats)
    table = FrequencyTable.from_counts(np.bincount(symbols))
    assert np.array_equal(table.decode(table.encode(symbols)), symbols)


def test_encoded_size_is_close_to_entropy_bound(long_block):
    symbols, _, block = long_block
    assert (
        8 * len(block)
        < 1.03 * -np.log2(np.bincount(symbols)[symbols] / len(symbols)).sum()
    )


def test_checkpoints_allow_decoding_past_corrupted_bytes(long_block):
    symbols, table, block = long_block
    corrupted_block = block[:100_000] + bytes(8) + block[100_008:]
    assert np.array_equal(
        table.decode(corrupted_block, 600_000, 1_100_000), symbols[600_000:1_100_000]
    )
    with pytest.raises(CorruptDataError):
        table.decode(corrupted_block)


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        FrequencyTable.from_counts(np.array([3, 0])).encode(np.array([1]))


def test_job_returns_offsets_and_checksums(spark, small_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        expected.append(
            (
                doc_id,
                start,
                len(token_ids := get_expected_token_ids(text)),
                compute_checksum(token_ids),
            )
        )
        start += len(token_ids)
    assert_same_rows(jobs.token_file_round_trip(spark, small_dir), expected)


def test_edge_cases_round_trip_across_files_blocks_and_splits(spark, tmp_path):
    rows = make_edge_case_documents(*[generate_prose(seed, 300) for seed in range(200)])
    with session_settings(spark, MANY_PARTITIONS_CONF):
        tokens_dir = write_test_token_files(
            spark, rows[::-1], tmp_path / "tokens", block_tokens=5000
        )
        results = token_files.read_tokens(spark, tokens_dir).orderBy("start").collect()
    assert len(list((tmp_path / "tokens").glob("tokens-*.rans"))) == 8
    assert_same_rows(
        [(row.doc_id, row.ids) for row in results],
        [
            (doc_id, pack_token_ids(get_expected_token_ids(text)))
            for doc_id, text in rows
        ],
    )
    assert [row.doc_id for row in results] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in results] == [
        0,
        *np.cumsum([row.n_tokens for row in results])[:-1],
    ]
    rows_in_range = [row for row in results if row.doc_id in range(17, 41)]
    assert_same_rows(
        token_files.read_tokens(spark, tokens_dir, between=(17, 40)), rows_in_range
    )


def test_read_fails_on_corrupted_or_missing_files(spark, tmp_path):
    tokens_dir = tmp_path / "tokens"
    write_test_token_files(spark, [(1, generate_prose(1, 50))], tokens_dir)
    (file,) = tokens_dir.glob("tokens-*.rans")
    for name, content in [
        ("flipped", file.read_bytes().replace(b"\1", b"\2", 1)),
        ("emptied", b""),
        ("lost", None),
    ]:
        (corrupted_dir := tmp_path / name).mkdir()
        (corrupted_dir / "manifest.json").write_bytes(
            (tokens_dir / "manifest.json").read_bytes()
        )
        if content is not None:
            (corrupted_dir / file.name).write_bytes(content)
        with pytest.raises(
            (CorruptDataError, PythonException), match="checksum|missing or cut"
        ):
            token_files.read_tokens(spark, str(corrupted_dir)).collect()


def test_read_fails_on_file_not_in_manifest(spark, tmp_path):
    tokens_dir = tmp_path / "tokens"
    write_test_token_files(spark, [(1, generate_prose(1, 50))], tokens_dir)
    (tokens_dir / "tokens-stray.rans").write_bytes(
        next(tokens_dir.glob("tokens-*.rans")).read_bytes()
    )
    with pytest.raises(CorruptDataError, match="not in the manifest"):
        token_files.read_tokens(spark, str(tokens_dir))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        token_files.read_tokens(
            spark, write_test_token_files(spark, [], tmp_path / "tokens")
        ).collect()
        == []
    )
