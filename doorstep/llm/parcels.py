"""Pack many small records into binary blocks to reduce shuffle overhead.

A shuffle costs far more per row than per byte. Each task therefore packs its records into one row
per hash bucket, and Spark co-locates the blocks of each bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.arrays import lengths_to_offsets, find_run_starts, splitmix64

PACKED_BLOCK_SCHEMA = "bucket int, kind tinyint, parcel binary"

# A task buffers its records until they fill blocks of this size or reach the buffer limit.
PACKED_BLOCK_BYTES = 128 << 10
MAX_BUFFER_BYTES = 32 << 20

# Approximate number of bytes to unpack at a time.
BUCKET_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class RecordType:
    """A fixed-width record layout. ``kind`` distinguishes record types that share a shuffle."""

    kind: int
    fields: list[tuple[str, str]]

    def pack(
        self, keys: np.ndarray, num_buckets: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition records by key into one block per non-empty bucket, preserving order."""
        bucket_ids = (splitmix64(keys) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        records = np.rec.fromarrays([column[order] for column in columns], self.fields)
        starts = find_run_starts(bucket_ids[order])
        offsets = np.append(starts, len(order)) * records.itemsize
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "kind": np.full(len(starts), self.kind, np.int8),
                "parcel": _slice_buffer(pa.py_buffer(records.view(np.uint8)), offsets),
            }
        )

    def unpack(self, blocks: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
        """Deserialize blocks of this record type into one array per field."""
        records = np.frombuffer(b"".join(blocks["parcel"].to_pylist()), self.fields)
        return {name: records[name].copy() for name, _ in self.fields}


def coalesce_blocks(
    batches: Iterable[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Buffer and merge blocks for the same bucket, so the row count scales with the data size.

    Without buffering, every small input batch would emit a row for every bucket, and the numbers
    of both batches and buckets grow with the input.
    """
    flush_threshold = min(num_buckets * PACKED_BLOCK_BYTES, MAX_BUFFER_BYTES)
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_threshold:
            yield _merge_blocks(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _merge_blocks(buffer)


def iter_bucket_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches by bucket and kind. A large bucket is yielded in several slices."""
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        kinds = batch["kind"].to_numpy()
        chunk_ids = _get_block_offsets(batch)[:-1] // BUCKET_BATCH_BYTES
        starts = np.union1d(_find_group_starts(batch), find_run_starts(chunk_ids))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield buckets[start], kinds[start], batch.slice(start, length)


def _merge_blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate blocks into one per bucket and kind."""
    blocks = pa.concat_batches(batches).sort_by(
        [("bucket", "ascending"), ("kind", "ascending")]
    )
    starts = _find_group_starts(blocks)
    offsets = _get_block_offsets(blocks)[np.append(starts, len(blocks))]
    merged = _slice_buffer(blocks["parcel"].buffers()[2], offsets)
    return (
        blocks.select(["bucket", "kind"]).take(starts).append_column("parcel", merged)
    )


def _find_group_starts(blocks: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of rows with the same bucket and kind."""
    return np.union1d(
        *(find_run_starts(blocks[name].to_numpy()) for name in ("bucket", "kind"))
    )


def _get_block_offsets(blocks: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(blocks["parcel"]).to_numpy())


def _slice_buffer(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes between consecutive offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
