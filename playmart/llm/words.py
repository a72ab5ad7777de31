"""Word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from playmart.llm.ragged import Ragged

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize on ASCII whitespace and return the vocabulary and each text's word indices into it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    lengths = Ragged.with_lengths(
        is_word.to_numpy(zero_copy_only=False), token_lists.value_lengths().to_numpy()
    ).sums()
    return encoded.dictionary, Ragged.with_lengths(encoded.indices.to_numpy(), lengths)


def hash_shingles(vocabulary: pa.Array, word_ids: Ragged, width: int) -> Ragged:
    """Compute a 64-bit hash for every shingle of ``width`` consecutive words in each text.

    A text with fewer than ``width`` words produces one shingle, or none if it is empty.
    """
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that short texts fill a window and no shingle spans two texts.
    padded = np.insert(
        word_hashes[word_ids.values], np.repeat(word_ids.offsets[1:], width), 0
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
    counts = np.where(
        word_ids.lengths > 0, np.maximum(word_ids.lengths - width + 1, 1), 0
    )
    skipped_windows = (
        word_ids.offsets[:-1]
        + width * np.arange(len(word_ids))
        - (np.cumsum(counts) - counts)
    )
    return Ragged.with_lengths(
        hashes[np.arange(counts.sum()) + np.repeat(skipped_windows, counts)].view(
            np.int64
        ),
        counts,
    )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing. See :func:`hash_shingles`."""
    shingles = hash_shingles(*split_words(pc.ascii_lower(texts)), width)
    for row in range(len(shingles)):
        shingles[row].sort()
    hashes = shingles.values
    row_indices = shingles.owners
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return Ragged.with_owners(
        hashes[is_first_occurrence], row_indices[is_first_occurrence], len(texts)
    )
