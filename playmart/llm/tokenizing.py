"""Tokenize documents using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playmart.llm.chunking import ChunkEncoder
from playmart.llm.corpus import stored, sanitize_text
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import apply_in_slices
from playmart.operators.sizes import repartition_if_small

# The Latin, Greek and Cyrillic letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized DataFrame of ``doc_id`` and ``ids``, a binary column of token ids packed as ``dtype``."""

    rows: DataFrame
    vocabulary_size: int

    @property
    def dtype(self) -> np.dtype:
        return smallest_id_dtype(self.vocabulary_size)


def smallest_id_dtype(vocabulary_size: int) -> np.dtype:
    """Return the narrowest little-endian dtype that can hold every token id."""
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame, tokenizer_file: str | Path, end_id: int
) -> TokenizedCorpus:
    """Tokenize each document and append ``end_id``, so empty or null text still yields one token.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    size = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _Vocabulary(tokenizer_json, size)
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encoder(texts)
        return Ragged.with_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        ).to_binary()

    ids = apply_in_slices(encode, sanitize_text(), "binary").alias("ids")
    return TokenizedCorpus(
        stored(
            repartition_if_small(docs.select("doc_id", "text")).select("doc_id", ids),
            "tokens",
        ),
        size,
    )


@dataclass
class _Vocabulary:
    definition: str
    size: int

    @cached_property
    def encoder(self) -> ChunkEncoder:
        """The encoder, built once per worker and cached for as long as its tasks use the broadcast."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        translation = _build_char_translation(tokenizer)
        tokenize_word = tokenizer.model.tokenize
        letters = set(map(chr, translation)) - {" "}

        def encode(text: str) -> list[int]:
            if (word := text.removeprefix(" ")) and letters.issuperset(word):
                return [
                    token.id for token in tokenize_word(text.translate(translation))
                ]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return ChunkEncoder(
            lambda texts: list(map(encode, texts)), smallest_id_dtype(self.size)
        )


def _build_char_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the space and each letter to its pre-tokenized form, or return ``{}`` if words cannot be mapped per character.

    Most uncached chunks are plain words. Passing them straight to the merge step cuts their encoding time by two thirds.
    """

    def pre_tokenize(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else [(normalized,)]
        )
        return pieces[0][0] if len(pieces) == 1 else ""

    prefix = pre_tokenize(" a")
    letters = {
        letter: piece[len(prefix) :]
        for letter in _LETTERS
        if (piece := pre_tokenize(f" a{letter}"))
    }
    translation = str.maketrans({" ": prefix[:-1], **letters})
    samples = [
        " " + "".join(letters),
        " " + "".join(reversed(letters)),
        "".join(letters),
    ]
    has_added_words = any(
        set(token.content) <= set(samples[0])
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    matches_tokenizer = all(
        pre_tokenize(word) == word.translate(translation) != "" for word in samples
    )
    return translation if matches_tokenizer and not has_added_words else {}
