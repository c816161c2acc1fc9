"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A record set is a directory with this layout::

    shards/part-<shard>-<attempt>.tfrecord   the records, in ascending ``doc_id`` order
    index/                                   Parquet: the file, offset and size of each record
    manifest/                                Parquet: each shard's file and totals; written last

Records use TFRecord framing, with all numbers little-endian::

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of it

The payload holds the ``doc_id`` (int64), its null flag (uint8), the bytes per token id (uint8:
2 if all ids in the record fit, otherwise 4) and the token ids.

Each task attempt writes its own file, and Spark commits only the index rows of the successful
attempt. Readers go through the manifest or the index, so they never see orphaned files from a
lost executor. Tasks open the files with PyArrow, on a shared mount, HDFS, S3, GCS or Azure.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.checksums import masked_crc32c
from wardlens.llm.columns import documents
from wardlens.llm.encoder import ID_TYPE, Encoder
from wardlens.llm.ragged import sizes_to_offsets
from wardlens.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    slice_by_size,
    chunk_text_batches,
)
from wardlens.plans.frames import get_shuffle_partitions
from wardlens.plans.lookups import Lookup
from wardlens.sources.files import Location

_FRAME_HEADER = struct.Struct("<QI")
_FRAME_FOOTER = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")

_INDEX_SCHEMA = """
    shard int, file string, offset bigint, size bigint, doc_id bigint, start_in_shard bigint,
    n_tokens bigint"""
_MANIFEST_SCHEMA = "shard int, file string, n_records bigint, size bigint, n_tokens bigint, start bigint"
_RECORDS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecord(ValueError):
    """Raised when a record file is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame, path: str, encoder: Encoder, shards: int = 0
) -> DataFrame:
    """Tokenize every document into a new record set and return its manifest.

    Each row becomes one record, including duplicates. Null or empty text encodes to just the EOS
    token, and text is never truncated. Null ids sort first. Rows with the same id are ordered by
    text hash, which also lets them span shards. Empty input produces an empty record set.
    Writes at most ``shards`` files, defaulting to the number of shuffle partitions.
    """
    spark = docs.sparkSession
    root = Location(spark, path)
    if root.names():
        raise FileExistsError(f"{root.uri} isn't empty")
    (root / "shards").make_folder()
    shard_uri = _get_shard_dir(root)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    partitioned = documents(docs).repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    )
    index = map_batches(
        partitioned.sortWithinPartitions(*sort_keys),
        lambda batches: _write_shard(batches, shard_uri, broadcast_encoder.value),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{root.uri}/index")

    shard_totals = (
        read_index(spark, path)
        .groupBy("shard", "file")
        .agg(
            F.count("*").alias("n_records"),
            *(F.sum(c).alias(c) for c in ("size", "n_tokens")),
        )
    )
    # An unpartitioned window is safe here: there is only one row per shard.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shard_totals.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    )
    manifest.write.parquet(f"{root.uri}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: one row per shard, where ``start`` is the shard's global token offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per record, with its frame's ``file``, ``offset`` and ``size``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan the record files and verify their checksums.

    Returns ``doc_id``, ``start`` (the record's global token offset), ``n_tokens`` and ``ids`` (as
    little-endian 32-bit integers). The read fails if a file is truncated or corrupted.
    """
    shard_uri = _get_shard_dir(Location(spark, path))
    manifest = read_manifest(spark, path)

    def scan_shards(batches: Batches) -> Batches:
        fs, shard_dir = FileSystem.from_uri(shard_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = shard["start"]
            with fs.open_input_stream(
                f"{shard_dir}/{shard['file']}", None, CHUNK_BYTES
            ) as stream:
                for frames in _read_frame_chunks(stream, shard["size"]):
                    doc_ids, sizes, token_ids = _parse_frames(frames)
                    yield _to_record_batch(
                        doc_ids,
                        token_offset + sizes_to_offsets(sizes)[:-1],
                        sizes,
                        token_ids,
                    )
                    token_offset += int(sizes.sum())

    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return map_batches(partitioned_manifest, scan_shards, _RECORDS_SCHEMA)


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Return the rows of ``read_records`` in a random order determined by ``seed``.

    Only the index is shuffled; each record is then fetched by its offset.
    """
    shard_uri = _get_shard_dir(Location(spark, path))

    def fetch_records(batches: Batches) -> Batches:
        fs, shard_dir = FileSystem.from_uri(shard_uri)
        for batch in batches:
            for row_slice in slice_by_size(batch["size"].to_numpy(), 8 * CHUNK_BYTES):
                doc_ids, sizes, token_ids = _parse_frames(
                    _read_indexed_frames(fs, shard_dir, batch[row_slice].to_pylist())
                )
                yield _to_record_batch(
                    doc_ids, batch["start"][row_slice], sizes, token_ids
                )

    shard_starts = Lookup(
        read_manifest(spark, path).select("shard", "start"), ["shard"]
    )
    entries = shard_starts.join(read_index(spark, path), "inner").select(
        "file",
        "offset",
        "size",
        (F.col("start") + F.col("start_in_shard")).alias("start"),
    )
    return map_batches(
        entries.orderBy(F.xxhash64(F.lit(seed), "start")),
        fetch_records,
        _RECORDS_SCHEMA,
    )


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in a TFRecord frame with its length and checksums."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return [
        _FRAME_HEADER.pack(len(payload), length_crc)
        + payload
        + _FRAME_FOOTER.pack(payload_crc)
        for payload, length_crc, payload_crc in zip(
            payloads, masked_crc32c(lengths), masked_crc32c(payloads)
        )
    ]


def decode_frames(frames: Sequence[bytes]) -> list[bytes]:
    """Return the payloads, raising ``CorruptRecord`` on any length or checksum mismatch."""
    payloads = [frame[_FRAME_HEADER.size : -_FRAME_FOOTER.size] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecord("a record doesn't match its checksums")
    return payloads


def _get_shard_dir(root: Location) -> str:
    """Return the shard directory as a PyArrow-compatible URI."""
    scheme, _, rest = (root / "shards").escaped_uri().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _write_shard(batches: Batches, shard_uri: str, encoder: Encoder) -> Batches:
    """Stream one task's documents to a shard file and yield their index rows."""
    chunks = chunk_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    task_context = TaskContext.get()
    filename = (
        f"part-{task_context.partitionId():06d}-{task_context.taskAttemptId()}.tfrecord"
    )
    fs, shard_dir = FileSystem.from_uri(shard_uri)
    byte_offset = token_offset = 0
    with fs.open_output_stream(f"{shard_dir}/{filename}", None) as stream:
        for chunk in chain([first_chunk], chunks):
            token_ids = encoder.encode(chunk["text"])
            doc_ids = chunk["doc_id"].to_pylist()
            frames = encode_frames(
                [
                    _encode_payload(doc_id, token_ids[i])
                    for i, doc_id in enumerate(doc_ids)
                ]
            )
            stream.write(b"".join(frames))
            frame_offsets = byte_offset + sizes_to_offsets(list(map(len, frames)))
            yield pa.record_batch(
                {
                    "shard": np.full(len(frames), task_context.partitionId(), np.int32),
                    "file": [filename] * len(frames),
                    "offset": frame_offsets[:-1],
                    "size": np.diff(frame_offsets),
                    "doc_id": chunk["doc_id"],
                    "start_in_shard": token_offset + token_ids.bounds[:-1],
                    "n_tokens": token_ids.sizes,
                }
            )
            byte_offset, token_offset = frame_offsets[-1], token_offset + len(
                token_ids.values
            )


def _encode_payload(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    byte_width = 2 if token_ids.max() < 2**16 else 4
    header = _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is None, byte_width)
    return header + token_ids.astype(f"<u{byte_width}").tobytes()


def _parse_frames(
    frames: Sequence[bytes],
) -> tuple[list[int | None], np.ndarray, list[bytes]]:
    """Parse frames into document ids, token counts and token ids."""
    doc_ids, token_ids = [], []
    for payload in decode_frames(frames):
        doc_id, is_null, byte_width = _PAYLOAD_HEADER.unpack_from(payload)
        doc_ids.append(None if is_null else doc_id)
        stored_ids = np.frombuffer(
            payload, f"<u{byte_width}", offset=_PAYLOAD_HEADER.size
        )
        token_ids.append(stored_ids.astype(ID_TYPE).tobytes())
    return (
        doc_ids,
        np.array([len(ids) // ID_TYPE.itemsize for ids in token_ids], np.int64),
        token_ids,
    )


def _to_record_batch(
    doc_ids: list, starts: Sequence, sizes: np.ndarray, token_ids: list
) -> pa.RecordBatch:
    columns = [
        pa.array(doc_ids, pa.int64()),
        starts,
        sizes,
        pa.array(token_ids, pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _read_frame_chunks(
    stream: pa.NativeFile, remaining_bytes: int
) -> Iterator[list[bytes]]:
    """Yield the frames in the next ``remaining_bytes`` of a stream, one chunk at a time."""
    frames = []
    flush_threshold = remaining_bytes - CHUNK_BYTES
    while remaining_bytes:
        header = stream.read(_FRAME_HEADER.size)
        body_size = int.from_bytes(header[:8], "little") + _FRAME_FOOTER.size
        remaining_bytes -= _FRAME_HEADER.size + body_size
        if len(header) < _FRAME_HEADER.size or remaining_bytes < 0:
            raise CorruptRecord("a record reaches past the end of its file")
        frames.append(header + stream.read(body_size))
        if remaining_bytes <= max(flush_threshold, 0):
            yield frames
            frames = []
            flush_threshold = remaining_bytes - CHUNK_BYTES


def _read_indexed_frames(
    fs: FileSystem, shard_dir: str, entries: list[dict]
) -> list[bytes]:
    """Read the frames referenced by the index entries, opening each file only once."""
    frames, indices_by_file = [b""] * len(entries), {}
    for i, entry in enumerate(entries):
        indices_by_file.setdefault(entry["file"], []).append(i)
    for filename, indices in indices_by_file.items():
        with fs.open_input_file(f"{shard_dir}/{filename}") as shard_file:
            for i in indices:
                frames[i] = shard_file.read_at(entries[i]["size"], entries[i]["offset"])
    return frames
