"""Tests for the secret scanner against regex and naive entropy references. All keys and passwords are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playmart.llm import jobs, secret_scan
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    read_table_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.plans import get_query_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HEX = "0123456789abcdef"
BASE64 = string.ascii_letters + string.digits + "+/"


def generate_random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_reference_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def detect_secret_kinds(spark, texts, **options):
    rows = (
        secret_scan.find_secrets(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[span.kind for span in row.spans] for row in rows]


def test_pattern_rules_match_reference_on_edge_cases_and_corpus(
    spark, small_dir, tmp_path
):
    rows = make_edge_case_documents(
        f"😀é PassWord' : \"{generate_random_string(1, HEX, 40)}\" 語 apikey=AKIA{'Z' * 12} AKIA{'Z' * 11} {generate_random_string(2, HEX, 31)}",
        "token:secret :abcdefghijk secret=1234567 toKen=12345678 passwd=passwd=12",
        f"{'a' * 32}pi_key=12345678",
        " é ".join(generate_random_string(seed, HEX, 32) for seed in range(3000)),
        *[text for (text,) in read_table_rows(small_dir, "documents", "text")],
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in SECRET_RULES
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    findings = jobs.secret_findings(spark, str(tmp_path)).collect()
    actual = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in findings
    ]
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])


def test_incremental_entropy_matches_naive_sliding_window(spark):
    def compute_entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    candidates = [
        "a" * 20,
        "a" * 50 + generate_random_string(0, BASE64, 20) + "b" * 50,
        *[generate_random_string(n, HEX, 20 + n) for n in range(20)],
    ]
    results = (
        documents(spark, enumerate(candidates))
        .select(secret_scan.max_window_entropy(col("text")))
        .collect()
    )
    expected = [
        max(
            compute_entropy(text[start : start + 20]) for start in range(len(text) - 19)
        )
        for text in candidates
    ]
    assert [row[0] for row in results] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet", [HEX.upper(), string.ascii_lowercase + string.digits, BASE64]
)
def test_detects_random_keys_for_each_alphabet(spark, alphabet):
    detected_kinds = detect_secret_kinds(
        spark,
        [
            f"use {generate_random_string(seed, alphabet, 36)} here"
            for seed in range(100)
        ],
    )
    assert detected_kinds.count(["entropy"]) >= 96


def test_detects_key_at_any_offset_in_long_low_entropy_candidate(spark):
    texts = [
        "a" * offset + "Q7mZX2pL9tV4kR8WWqMZ" + "a" * suffix_length
        for offset in range(225, 275)
        for suffix_length in (0, 300)
    ]
    assert detect_secret_kinds(spark, texts) == [
        ["hex", "entropy", *["hex"] * (len(text) > 300)] for text in texts
    ]


def test_ignores_ordinary_words_and_allow_listed_strings(spark):
    key = generate_random_string(5, string.ascii_letters + string.digits, 30)
    benign_texts = [
        generate_prose(1, 300),
        "Donaudampfschifffahrtsgesellschaft 31415926535897932384626433 a1a1a1a1a1a1a1a1a1a1a1a1",
        "3f2b8c1d-9e4a-4C7b-a5d6-0f1e2d3c4b5a",
        "org/wiki/2024/Quick_Brown-Fox/JumpsOver9 getHttp2QuickJobFactory",
        f"{key}EXAMPLE iVBORw0KGgo{key}",
    ]
    assert detect_secret_kinds(spark, [*benign_texts, "password=EXAMPLE12345"]) == [
        []
    ] * len(benign_texts) + [["assign"]]
    assert detect_secret_kinds(spark, [f"{key}EXAMPLE"], allow_list=[]) == [["entropy"]]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    key = generate_random_string(1, HEX, 40)
    filler = "😀é " * 900
    expected_by_text = {
        key: "#",
        f'{filler}token = "{key}" {filler}{generate_random_string(2, BASE64, 40)}.': f'{filler}token = "#" {filler}#.',
        f"secret=AKIA{'Z' * 12}.{key}\nAKIA{'Z' * 12}": "secret=#\n#",
    }
    rows = make_edge_case_documents(*expected_by_text)
    masked_df = secret_scan.mask_secrets(documents(spark, rows), mask="#")
    assert masked_df.dtypes == documents(spark, []).dtypes
    assert_same_rows(
        masked_df.select("doc_id", "text", "spans"),
        [(doc_id, expected_by_text.get(text, text), "theirs") for doc_id, text in rows],
    )


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark):
    for transform in (secret_scan.find_secrets, secret_scan.mask_secrets):
        result_df = transform(documents(spark, []))
        assert result_df.collect() == [] and not re.search(
            "Python|Arrow|Pandas|Exchange", get_query_plan(result_df)
        )
