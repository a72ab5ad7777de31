"""Store token ids in entropy-coded files that support parallel reads and writes.

A directory contains ``tokens-NNNNNNNN.rans`` files in ascending ``doc_id`` order, and ``manifest.json``,
which is written last. The manifest records the frequency table shared by all blocks, the file names
and sizes, and the starting token offset of each partition (the output of one write task).

A file is a sequence of frames. Each ends with a sync marker, from which a reader can start. Frame layout:

* ``RANS``, partition id, token offset within the partition, token count and document count (big-endian);
* for each document, its id, a null flag for the id, and its token count (little-endian);
* the documents' token ids, encoded as one :mod:`playmart.llm.rans` block;
* the CRC-32 of all the above (little-endian).
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, spark_partition_id, substring, xxhash64

from playmart.llm.ragged import Ragged
from playmart.llm.rans import CorruptDataError, FrequencyTable
from playmart.llm.record_files import read_records, write_records
from playmart.llm.tasks import Batches, map_batches, aggregate_counts
from playmart.llm.tokenizing import TokenizedCorpus
from playmart.storage import StoragePath

BLOCK_TOKENS = 10**6
BLOCKS_PER_FILE = 1000

_FILES = "tokens-*.rans"
_MANIFEST = "manifest.json"
_MAGIC = b"RANS"
_MARKER = "\x1e7f3a9c51d2e84b60-frame"
_HEADER = struct.Struct(">4sIQQI")
_CHECKSUM = struct.Struct("<I")
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("length", "<u4")])


def write_tokens(
    corpus: TokenizedCorpus, path: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the corpus to a new directory, filling each block with whole documents until it reaches ``block_tokens``.

    Null ``doc_id`` values sort first. Rows with the same ``doc_id`` are all kept, ordered by a hash of their tokens.
    A very long document produces a larger block with more checkpoints. An empty corpus reads back as empty.
    """
    spark = corpus.rows.sparkSession
    dtype = corpus.dtype
    table = FrequencyTable.from_counts(_count_tokens(corpus))
    broadcast_table = spark.sparkContext.broadcast(table)

    def encode_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for block in _iter_blocks(batches, block_tokens * dtype.itemsize):
            ids = Ragged.from_binary(block["ids"], dtype)
            frame = _encode_frame(
                partition_id, token_offset, block["doc_id"], ids, broadcast_table.value
            )
            token_offset += len(ids.values)
            yield pa.record_batch({"frame": [frame]})

    # The source partition id acts as a salt to spread duplicate rows, whose relative order does not matter.
    keyed = corpus.rows.withColumns(
        {"content": xxhash64("ids"), "source": spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "content", "source"
    ).sortWithinPartitions("doc_id", "content")
    frames = map_batches(
        ordered.select(col("doc_id").cast("bigint"), "ids"),
        encode_partition,
        "frame binary",
    )
    target = StoragePath(spark, path)
    file_names = set(write_records(frames, target, _FILES, _MARKER, BLOCKS_PER_FILE))
    file_sizes = {
        name: size
        for name, size in sorted(target.file_sizes().items())
        if name in file_names
    }
    manifest = {
        "files": file_sizes,
        "part_starts": _read_part_offsets(target),
        "frequencies": table.frequencies.tolist(),
    }
    (target / _MANIFEST).write_text(json.dumps(manifest))


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and packed 32-bit ``ids``.

    If ``between`` is given, only the segments covering that inclusive ``doc_id`` range are
    decoded. Raises :class:`CorruptDataError` for a corrupt frame or a missing or unlisted file.
    """
    source = StoragePath(spark, path)
    manifest = json.loads((source / _MANIFEST).read_text())
    file_sizes = {
        name: size
        for name, size in source.file_sizes().items()
        if fnmatchcase(name, _FILES)
    }
    for name, size in manifest["files"].items():
        if file_sizes.pop(name, None) != size:
            raise CorruptDataError(f"{name} in {path} is missing or cut")
    if file_sizes:
        raise CorruptDataError(f"{min(file_sizes)} in {path} is not in the manifest")
    metadata = spark.sparkContext.broadcast(
        (FrequencyTable(np.array(manifest["frequencies"])), manifest["part_starts"])
    )

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for frame in batch["record"]:
                yield from _decode_frame(frame.as_py(), *metadata.value, between)

    frames = read_records(source, _FILES, _MARKER).select("record")
    return map_batches(
        frames,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _count_tokens(corpus: TokenizedCorpus) -> np.ndarray:
    dtype = corpus.dtype
    vocabulary_size = corpus.vocabulary_size

    def update_counts(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        counters[0] += np.bincount(
            Ragged.from_binary(batch["ids"], dtype).values, minlength=vocabulary_size
        )

    return aggregate_counts(
        corpus.rows.select("ids"), "ids", update_counts, (1, vocabulary_size)
    )[0]


def _iter_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Rebatch rows into blocks, ending each with the document that brings it to at least ``block_bytes``."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            offsets = Ragged.from_binary(batch["ids"]).offsets
            num_rows = min(
                int(np.searchsorted(offsets, remaining_bytes)), batch.num_rows
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - offsets[num_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _encode_frame(
    partition_id: int,
    token_offset: int,
    doc_ids: pa.Array,
    ids: Ragged,
    table: FrequencyTable,
) -> bytes:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        ids.lengths,
    ]
    header = _HEADER.pack(_MAGIC, partition_id, token_offset, len(ids.values), len(ids))
    content = (
        header
        + np.rec.fromarrays(columns, dtype=_INDEX_DTYPE).tobytes()
        + table.encode(ids.values)
    )
    return content + _CHECKSUM.pack(zlib.crc32(content))


def _decode_frame(
    frame: bytes,
    table: FrequencyTable,
    partition_offsets: dict[str, int],
    between: tuple[int, int] | None,
) -> Iterator[pa.RecordBatch]:
    content = frame[: -_CHECKSUM.size]
    if not frame.startswith(_MAGIC) or not frame.endswith(
        _CHECKSUM.pack(zlib.crc32(content))
    ):
        raise CorruptDataError("A frame does not match its checksum")
    _, partition_id, token_offset, _, num_docs = _HEADER.unpack_from(content)
    index = np.frombuffer(content, _INDEX_DTYPE, num_docs, _HEADER.size)
    block = content[_HEADER.size + index.nbytes :]
    ends = np.cumsum(index["length"], dtype=np.int64)
    if between:
        in_range = (
            ~index["is_null"]
            & (index["doc_id"] >= between[0])
            & (index["doc_id"] <= between[1])
        )
        index, ends = index[in_range], ends[in_range]
    if len(index):
        starts = ends - index["length"]
        ids = Ragged.with_lengths(
            table.decode(block, int(starts[0]), int(ends[-1])), index["length"]
        )
        doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
        starts += partition_offsets[str(partition_id)] + token_offset
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": ids.lengths,
                "ids": ids.to_binary(),
            }
        )


def _read_part_offsets(path: StoragePath) -> dict[str, int]:
    """Compute the starting token offset of each partition (one per write task) from the committed frame headers."""

    def parse_header_field(offset: int, width: int) -> Column:
        return conv(F.hex(substring("record", offset + 1, width)), 16, 10).cast(
            "bigint"
        )

    frames = read_records(path, _FILES, _MARKER)
    sizes = sorted(
        frames.groupBy(parse_header_field(4, 4))
        .agg(F.sum(parse_header_field(16, 8)))
        .collect()
    )
    return dict(
        zip(
            [str(partition_id) for partition_id, _ in sizes],
            accumulate([size for _, size in sizes], initial=0),
        )
    )
