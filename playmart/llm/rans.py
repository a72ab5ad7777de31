"""A static rANS (range asymmetric numeral systems) entropy coder with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Symbol ``i`` of a block belongs to lane ``i % n_lanes``, and all lanes advance in lockstep. A block contains:

* a header with the symbol count and lane count;
* one checkpoint every ``STEPS_PER_CHECKPOINT`` steps, with the word stream offset, the CRC-32
  of the symbols up to the next checkpoint, and the state of each lane;
* the stream of 32-bit words that lanes read to renormalize their state.

Decoding may start at any checkpoint. All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512

# Renormalization keeps each lane's state between 2**31 and 2**63.
_LOWEST_STATE = 2**31
_STATE_BITS = 63
_WORD_BITS = 32
# With at least 64 slots per used symbol, rounding rare symbols up to one slot costs under 0.03 bits per symbol.
_SPARE_BITS = 6
_HEADER = struct.Struct("<QI")


class CorruptDataError(ValueError):
    """Raised when stored token ids are missing or fail checksum validation."""


@dataclass
class FrequencyTable:
    """Symbol frequencies normalized to sum to a power of two. Symbols with zero frequency cannot be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        n_used_symbols = int(np.count_nonzero(counts))
        n_slots = 2 ** (n_used_symbols.bit_length() + _SPARE_BITS)
        frequencies = (
            counts / max(counts.sum(), 1) * (n_slots - n_used_symbols)
        ).astype(np.int64) + (counts > 0)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode a non-empty symbol array as a block that can be decoded with this table alone."""
        if not self.frequencies[symbols].all():
            raise ValueError("A symbol is missing from the frequency table")
        n_lanes = min(-(-len(symbols) // STEPS_PER_CHECKPOINT), MAX_LANES)
        steps = np.pad(
            symbols.astype("<u4"), (0, -len(symbols) % n_lanes), mode="edge"
        ).reshape(-1, n_lanes)
        checkpoints = np.zeros(
            -(-len(steps) // STEPS_PER_CHECKPOINT), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, _LOWEST_STATE)
        words = []
        words_written = 0
        for index in reversed(range(len(checkpoints))):
            segment = steps[
                index * STEPS_PER_CHECKPOINT : (index + 1) * STEPS_PER_CHECKPOINT
            ]
            for frequency, start in zip(
                self.frequencies[segment[::-1]], self._starts[segment[::-1]]
            ):
                (renorm_lanes,) = (
                    states >> (_STATE_BITS - self._bits) >= frequency
                ).nonzero()
                words.append(states[renorm_lanes].astype("<u4"))
                words_written += len(renorm_lanes)
                states[renorm_lanes] >>= _WORD_BITS
                quotient, remainder = np.divmod(states, frequency)
                states = (quotient << self._bits) + remainder + start
            checkpoints[index] = (words_written, zlib.crc32(segment), states)
        checkpoints["position"] = words_written - checkpoints["position"]
        return (
            _HEADER.pack(len(symbols), n_lanes)
            + checkpoints.tobytes()
            + np.concatenate(words[::-1]).tobytes()
        )

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the symbols in ``[start, end)``, beginning at the last checkpoint at or before ``start``."""
        n_symbols, n_lanes = _HEADER.unpack_from(block)
        end, segment_size = (
            n_symbols if end is None else end
        ), n_lanes * STEPS_PER_CHECKPOINT
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(n_lanes),
            -(-n_symbols // segment_size),
            _HEADER.size,
        )
        words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
        segments = [
            self._decode_stretch(
                checkpoints[index],
                words,
                -(-min(n_symbols - index * segment_size, segment_size) // n_lanes),
            )
            for index in range(start // segment_size, -(-end // segment_size))
        ]
        return np.concatenate(segments)[start % segment_size :][: end - start]

    def _decode_stretch(
        self, checkpoint: np.void, words: np.ndarray, n_steps: int
    ) -> np.ndarray:
        states = checkpoint["states"].astype(np.int64)
        position = int(checkpoint["position"])
        segment = np.empty((n_steps, len(states)), "<u4")
        for step in range(n_steps):
            slots = states & (2**self._bits - 1)
            segment[step] = symbols = self._slot_symbols[slots].astype(np.int64)
            states = (
                self.frequencies[symbols] * (states >> self._bits)
                + slots
                - self._starts[symbols]
            )
            (renorm_lanes,) = (states < _LOWEST_STATE).nonzero()
            if position + len(renorm_lanes) > len(words):
                raise CorruptDataError("A block ends before its last symbol")
            states[renorm_lanes] = (
                states[renorm_lanes] << _WORD_BITS
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if zlib.crc32(segment) != checkpoint["checksum"]:
            raise CorruptDataError("Decoded symbols do not match their checksum")
        return segment.ravel()

    @cached_property
    def _bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def _slot_symbols(self) -> np.ndarray:
        alphabet_size = len(self.frequencies)
        return np.repeat(
            np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)),
            self.frequencies,
        )


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<i8"), ("checksum", "<u4"), ("states", "<i8", (n_lanes,))]
    )
