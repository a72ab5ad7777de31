"""Byte-level BPE defined by a rank table and executed as a SentencePiece model.

With each score set to the negative rank, merging the highest-scoring piece is equivalent to merging
the lowest-ranked pair. The model can therefore be built directly from the vocabulary, without training.
Each byte is mapped to one Unicode character, and normalization is disabled.
"""

from __future__ import annotations

import base64
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from playmart.llm.chunking import ChunkEncoder
from playmart.llm.corpus import sanitize_text
from playmart.llm.ragged import Ragged
from playmart.llm.tasks import apply_in_slices
from playmart.llm.tokenizing import smallest_id_dtype

# Pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to code point U+0100 + b. None of these characters is whitespace or special to SentencePiece.
_CODE_POINT_OFFSET = 0x100
_BYTE_TO_CODE_POINT = {byte: _CODE_POINT_OFFSET + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Field numbers and enum values from SentencePiece's ModelProto message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _VOCABULARY_SIZE, _BPE = 3, 4, 2
_RULE_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


class ByteBpe:
    """Column expressions that encode and decode text using the ranks in a ``.tiktoken`` file.

    Each row is processed independently, regardless of its length, other columns or duplicate rows.
    When pairs have equal rank, the leftmost is merged first.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._model = spark.sparkContext.broadcast(
            _CachedModel(build_sentencepiece_model(read_tokens(ranks_file)), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, one pre-token at a time. Null yields an empty array."""
        model = self._model
        return apply_in_slices(
            lambda texts: model.value.encode(texts), sanitize_text(text), "array<int>"
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null yields empty bytes, and an out-of-vocabulary id raises an error."""
        model = self._model
        return apply_in_slices(
            lambda id_lists: model.value.decode(id_lists), ids, "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and their ``decoded`` bytes, using one Python worker per task instead of two."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.value.decode(ids)], ["ids", "decoded"]
            )

        return apply_in_slices(
            encode_and_decode, sanitize_text(text), "ids array<int>, decoded binary"
        )


def read_tokens(ranks_file: str | Path) -> list[bytes]:
    """Read a file of ``base64 rank`` lines and return its tokens in rank order."""
    lines = [
        line.rpartition(b" ")
        for line in Path(ranks_file).read_bytes().splitlines()
        if line
    ]
    by_rank = {int(rank): base64.b64decode(token) for token, _, rank in lines}
    if (
        sorted(by_rank) != list(range(len(lines)))
        or sum(len(token) == 1 for token in set(by_rank.values())) < 256
    ):
        raise ValueError(
            f"{ranks_file} must have each rank from 0 upwards once, and a token for every byte"
        )
    return [by_rank[rank] for rank in range(len(lines))]


def build_sentencepiece_model(tokens: list[bytes]) -> bytes:
    """Build a serialized BPE model whose piece ids equal the ranks. The required unknown piece comes last."""
    # Pieces cannot be empty, so an empty token keeps its id through a placeholder that no input can produce.
    names = [
        _token_to_piece(token) or f"<empty{rank}>" for rank, token in enumerate(tokens)
    ]
    pieces = [
        {_PIECE_TEXT: name.encode(), _PIECE_SCORE: -float(rank)}
        for rank, name in enumerate(names)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _UNKNOWN})
    trainer = {_MODEL_TYPE: _BPE, _VOCABULARY_SIZE: len(pieces)}
    normalizer = {
        _RULE_NAME: b"identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_WHITESPACES: 0,
        _ESCAPE_WHITESPACES: 0,
    }
    specs = _encode_protobuf_message(
        {
            _TRAINER_SPEC: _encode_protobuf_message(trainer),
            _NORMALIZER_SPEC: _encode_protobuf_message(normalizer),
        }
    )
    return (
        b"".join(
            _encode_protobuf_message({_PIECES: _encode_protobuf_message(piece)})
            for piece in pieces
        )
        + specs
    )


@dataclass
class _CachedModel:
    """A model loaded lazily once per worker and cached for as long as its tasks use the broadcast."""

    serialised: bytes
    pattern: str

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self.encoder(texts)
        return Ragged(ids.values.astype(np.int32), ids.offsets).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = Ragged.from_lists(id_lists)
        return self.tokens.take(ids.values).merged(ids.offsets).to_binary()

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialised)

    @cached_property
    def encoder(self) -> ChunkEncoder:
        return ChunkEncoder(
            self._encode, smallest_id_dtype(self.processor.vocab_size())
        )

    @cached_property
    def tokens(self) -> Ragged:
        """The bytes of each token id, recovered by inverting the byte-to-code-point mapping."""
        pieces = ["" if piece.isascii() else piece for piece in self._piece_ids]
        return Ragged.from_binary(
            pa.array(
                [
                    piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                    for piece in pieces
                ]
            )
        )

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return {
            self.processor.id_to_piece(rank): rank
            for rank in range(self.processor.unk_id())
        }

    def _encode(self, texts: list[str]) -> list[list[int]]:
        pattern = regex.compile(self.pattern)
        piece_ids = self._piece_ids
        pre_tokens = [
            (row, _token_to_piece(m[0].encode()))
            for row, text in enumerate(texts)
            for m in pattern.finditer(text)
        ]
        encoded = self.processor.encode(
            [pre_token for _, pre_token in pre_tokens], num_threads=1
        )
        id_lists: list[list[int]] = [[] for _ in texts]
        for (row, pre_token), ids in zip(pre_tokens, encoded):
            # A pre-token found in the vocabulary is emitted as one token, even if no merge sequence produces it.
            id_lists[row] += [piece_ids[pre_token]] if pre_token in piece_ids else ids
        return id_lists


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def _encode_protobuf_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Serialize fields in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
