"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash places a chunk boundary wherever the hash falls below a threshold. Boundaries
depend only on the preceding few characters, so a passage is chunked the same way at any offset,
and an insertion affects only nearby chunks. Only chunk digests and positions are shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from doorstep.llm.arrays import splitmix64
from doorstep.llm.corpus import deduplicate_by_key, select_texts
from doorstep.llm.steps import store, iter_text_slices

# Random values indexed by a code point's low byte. A 16-bit hash has a 16-character window.
GEAR = splitmix64(np.arange(256)).astype(np.uint16)

# Maximum search distance for a word boundary; scripts written without spaces may have none.
_MAX_WORD_CHARS = 30

Span = tuple[int, int]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT_SCHEMA = (
    "doc_id bigint, text string, repeated_chars bigint, removed_chars bigint, "
    "removed array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk lengths in characters. Duplicate spans are accurate to about one chunk at each end."""

    min_chars: int = 12
    mean_chars: int = 28
    max_chars: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.min_chars < self.mean_chars <= self.max_chars:
            raise ValueError(
                "Chunk lengths must satisfy 0 < min_chars < mean_chars <= max_chars."
            )

    def cuts(self, text: str) -> list[int]:
        """Return the chunk boundaries, from 0 to ``len(text)``.

        A span that exceeds ``max_chars``, such as a single repeated word, is split at local hash
        minima. Fixed-length splits would depend on the span's start offset.
        """
        hashes = compute_gear_hashes(text)
        is_candidate = hashes < 2**16 / (self.mean_chars - self.min_chars + 1)
        boundaries = [0]
        last = 0
        end = len(text)
        window_size = min(2 * self.mean_chars, self.max_chars)
        for candidate in [*(np.flatnonzero(is_candidate[:-1]) + 1).tolist(), end]:
            too_long = candidate - last > self.max_chars
            while too_long and candidate - last > window_size:
                window_hashes = hashes[last + self.min_chars - 1 : last + window_size]
                boundaries.append(
                    last := last + self.min_chars + int(window_hashes.argmin())
                )
            if candidate - last >= self.min_chars or last < candidate == end:
                boundaries.append(last := candidate)
        return boundaries


def compute_gear_hashes(text: str) -> np.ndarray:
    """Compute the rolling hash ``hash = 2 * hash + GEAR[character]`` at each character.

    Each step doubles the window size, so four vectorized steps replace a loop over the text.
    """
    hashes = GEAR[np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4]]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def remove_duplicate_passages(
    documents: DataFrame,
    min_chars: int = 140,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Remove passages that also appear in a document with a lower id.

    A passage is a run of shared chunks spanning at least ``min_chars``, since individual chunks
    can match by chance. Returns one row per document with ``doc_id``, the remaining ``text``, the
    ``removed`` spans of the original (code point offsets, end exclusive), their total length
    ``removed_chars``, and ``repeated_chars``, which also counts passages kept as first occurrences.

    Duplicates within a single document are kept. Null text is treated as empty, and long texts are
    not truncated. Ids are handled by ``deduplicate_by_key``, other columns are ignored, and empty
    input gives an empty result.
    """
    texts = deduplicate_by_key(select_texts(documents))
    chunks = store(
        texts.mapInArrow(
            lambda batches: (
                _chunk_documents(batch, chunking) for batch in iter_text_slices(batches)
            ),
            "doc_id bigint, start int, size int, digest bigint",
        )
    )
    doc_id_ranges = chunks.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    shared_digests = store(doc_id_ranges.where("first_doc < last_doc").drop("last_doc"))
    chunk_struct = F.struct("start", "size", F.expr("doc_id > first_doc AS is_copy"))
    duplicate_chunks = (
        chunks.join(shared_digests.hint("merge"), "digest")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(chunk_struct)).alias("chunks"),
            F.sum("size").alias("chars"),
        )
        .where(F.col("chars") >= min_chars)
    )
    return texts.join(
        store(duplicate_chunks.drop("chars")), "doc_id", "left"
    ).mapInArrow(
        lambda batches: (
            _remove_duplicate_spans(batch, min_chars)
            for batch in iter_text_slices(batches)
        ),
        _RESULT_SCHEMA,
    )


def _chunk_documents(
    documents: pa.RecordBatch, chunking: ChunkingConfig
) -> pa.RecordBatch:
    chunk_counts = []
    starts = []
    ends = []
    digests = []
    for text in documents["text"].to_pylist():
        boundaries = chunking.cuts(text)
        chunk_counts.append(len(boundaries) - 1)
        starts += boundaries[:-1]
        ends += boundaries[1:]
        digests += [
            xxh3_64_intdigest(text[start:end]) for start, end in pairwise(boundaries)
        ]
    columns = {
        "doc_id": np.repeat(documents["doc_id"].to_numpy(), chunk_counts),
        "start": np.array(starts, np.int32),
        "size": np.array(ends, np.int32) - np.array(starts, np.int32),
        "digest": np.array(digests, np.uint64).view(np.int64),
    }
    return pa.record_batch(columns)


def _remove_duplicate_spans(
    documents: pa.RecordBatch, min_chars: int
) -> pa.RecordBatch:
    texts, repeated_spans, removed_spans = [], [], []
    for text, chunks in zip(
        documents["text"].to_pylist(), documents["chunks"].to_pylist()
    ):
        duplicates = (chunk for chunk in chunks or () if chunk["is_copy"])
        spans = [
            _trim_to_word_boundaries(text, span)
            for span in _passages(duplicates, min_chars)
        ]
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        texts.append(
            "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        repeated_spans.append(list(_passages(chunks or (), min_chars)))
        removed_spans.append(spans)
    columns = {
        "doc_id": documents["doc_id"],
        "text": pa.array(texts, documents["text"].type),
        "repeated_chars": [
            sum(end - start for start, end in spans) for spans in repeated_spans
        ],
        "removed_chars": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": pa.array(removed_spans, _SPANS_TYPE),
    }
    return pa.record_batch(columns)


def _passages(chunks: Iterable[dict], min_chars: int) -> Iterator[Span]:
    """Merge adjacent chunks into spans, dropping those under ``min_chars`` as chance matches."""
    spans: list[list[int]] = []
    for chunk in chunks:
        if not spans or spans[-1][1] != chunk["start"]:
            spans.append([chunk["start"], chunk["start"]])
        spans[-1][1] += chunk["size"]
    return ((start, end) for start, end in spans if end - start >= min_chars)


def _trim_to_word_boundaries(text: str, span: Span) -> Span:
    """Shrink a span to word boundaries so that removing it leaves no partial words."""

    def is_word_boundary(pos: int) -> bool:
        return pos in (0, len(text)) or text[pos - 1].isspace()

    start, end = span
    offsets = range(min(_MAX_WORD_CHARS, (end - start) // 2))
    return (
        next(
            (start + offset for offset in offsets if is_word_boundary(start + offset)),
            start,
        ),
        next(
            (end - offset for offset in offsets if is_word_boundary(end - offset)), end
        ),
    )
