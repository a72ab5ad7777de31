"""Cached tokenization. Encoding each distinct word once is several times faster than encoding the full text."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from playmart.llm.ragged import Ragged
from playmart.llm.words import HASH_MULTIPLIER

_SLOT_BITS = 21
_KEY_BYTES = 24
_IDS_PER_SLOT = 8
_CHUNKS_PER_CALL = 512
_INVALID_UTF8_BYTE = 0xFF

# ASCII punctuation, except characters that some pre-tokenizers keep in contractions, identifiers and special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'_|")
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))

# Covers every kind of chunk boundary, along with adjacent positions that are not boundaries.
_PROBE_TEXT = "It's 42, Éa.\nb.\n\nc  d \n e\tf,, (g).\r\n7 ' s  h.i ,j 　k\n"


class ChunkEncoder:
    """Wraps ``encode`` with a cache of recently seen chunks, producing the same ids as encoding the full text.

    Texts are split only at boundaries that common byte-level pre-tokenizers also use. If the tokenizer
    merges across those boundaries on a probe text, the encoder falls back to encoding full texts.
    """

    def __init__(
        self, encode: Callable[[list[str]], Sequence[Sequence[int]]], dtype: DTypeLike
    ) -> None:
        self._encode, self._dtype = encode, dtype
        self._keys = np.zeros((2**_SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((2**_SLOT_BITS, _IDS_PER_SLOT), dtype)
        self._counts = np.zeros(2**_SLOT_BITS, np.uint8)
        probe = pa.array(
            [_PROBE_TEXT, "".join(f"a{char}B{char}{char} " for char in _PUNCTUATION)]
        )
        self._may_cut = np.array_equal(
            self._in_chunks(probe).values, self._directly(probe).values
        )

    def __call__(self, texts: pa.Array) -> Ragged:
        return self._in_chunks(texts) if self._may_cut else self._directly(texts)

    def _directly(self, texts: pa.Array) -> Ragged:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(strings), _CHUNKS_PER_CALL)
        id_lists = [
            ids
            for start in batch_starts
            for ids in self._encode(strings[start : start + _CHUNKS_PER_CALL])
        ]
        return Ragged.with_lengths(
            np.fromiter(chain.from_iterable(id_lists), self._dtype),
            list(map(len, id_lists)),
        )

    def _in_chunks(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_binary(texts)
        boundaries = _find_chunk_boundaries(text_bytes)
        chunks = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        ids = self._look_up(Ragged.from_binary(chunks.dictionary))
        return ids.take(chunks.indices.to_numpy()).merged(
            np.searchsorted(boundaries, text_bytes.offsets)
        )

    def _look_up(self, chunks: Ragged) -> Ragged:
        """Return token ids for distinct chunks. The cache is direct-mapped, so a collision evicts the older entry."""
        candidates = np.flatnonzero(chunks.lengths <= _KEY_BYTES)
        keys, slots = _compute_keys_and_slots(chunks.take(candidates))
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1) & (
            self._counts[slots] > 0
        )
        hits, slots = candidates[is_hit], slots[is_hit]
        counts = self._counts[slots]
        cached_ids = self._ids.take(slots, axis=0)[
            np.arange(_IDS_PER_SLOT) < counts[:, None]
        ]

        misses = np.delete(np.arange(len(chunks)), hits)
        encoded = self._learn(chunks.take(misses))
        all_ids = Ragged.with_lengths(
            np.append(cached_ids, encoded.values), np.append(counts, encoded.lengths)
        )
        return all_ids.take(np.argsort(np.append(hits, misses), kind="stable"))

    def _learn(self, chunks: Ragged) -> Ragged:
        ids = self._directly(chunks.to_binary())
        cacheable = np.flatnonzero(
            (chunks.lengths <= _KEY_BYTES) & (ids.lengths <= _IDS_PER_SLOT)
        )
        keys, slots = _compute_keys_and_slots(chunks.take(cacheable))
        slots, first_indices = np.unique(slots, return_index=True)
        ids_to_cache = ids.take(cacheable[first_indices])
        self._keys[slots], self._counts[slots] = (
            keys[first_indices],
            ids_to_cache.lengths,
        )
        self._ids[slots] = ids_to_cache.padded(_IDS_PER_SLOT, 0)
        return ids


def _find_chunk_boundaries(texts: Ragged) -> np.ndarray:
    """Find split offsets: text boundaries, the last space before a word, line starts and punctuation after a letter."""
    prev_bytes = texts.values[:-1]
    next_bytes = texts.values[1:]
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_non_space = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    is_boundary = np.zeros(len(texts.values) + 2, bool)
    starts_line = (prev_bytes == ord("\n")) & is_non_space
    is_boundary[: len(next_bytes)] = (
        prev_bytes == ord(" ")
    ) & is_non_space | starts_line
    is_boundary[texts.offsets - 1] = False
    is_punctuation = np.frombuffer(
        next_bytes.tobytes().translate(_IS_PUNCTUATION), bool
    )
    lower = prev_bytes | 0x20
    is_boundary[1 : len(next_bytes) + 1] |= (
        is_punctuation & (lower >= ord("a")) & (lower <= ord("z")) | starts_line
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _compute_keys_and_slots(chunks: Ragged) -> tuple[np.ndarray, np.ndarray]:
    keys = chunks.padded(_KEY_BYTES, _INVALID_UTF8_BYTE).view(np.uint64)
    hashes = np.zeros(len(keys), np.uint64)
    for part in keys.T:
        hashes = (hashes ^ hashes >> np.uint64(32) ^ part) * HASH_MULTIPLIER
    return keys, (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
