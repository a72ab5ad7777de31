"""Test data and helpers for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playmart.llm.tokenizing import vocabulary_path

Document = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "words",
    "lines",
    "kept",
    "score",
    "spans",
    "ids",
    "digest",
    "size",
    "node",
    "key",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul 日本語のテキスト。 😀👍🏽 é ́",
    "no break wide 　  line \x85 \x1c\x00nul﻿ �",
    "it's  they'll   'd\n\n\n  indented \n trailing  ",
    "<|endoftext|> <unk> <s> ▁ 1234567890 3.14, a.b,c ...",
    "x" * 3000 + " " + "=" * 700,
]


def generate_prose(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (index % 9 == 8 or index == num_words - 1)
        for index, word in enumerate(words)
    )


def make_edge_case_documents(*texts: str) -> list[Document]:
    """Return ``texts`` with ids from 0, plus edge cases: unusual and long texts, duplicate rows and ids, a null id."""
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(900, 180_000)])]
    return [
        *rows,
        *[(700, generate_prose(901, 30))] * 3,
        (700, generate_prose(902, 30)),
        (None, generate_prose(903, 30)),
        (-5, generate_prose(904, 30)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def compute_checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(pack_token_ids(token_ids))


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer
