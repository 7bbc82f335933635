"""Bloom filter for dropping most non-matching rows before a join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doorstep import sizing
from doorstep.llm.steps import shuffle_cleanup

MAX_CELLS = 1 << 20
STRIPE_CELLS = 1 << 14

_STRIPE_SCHEMA = "stripe bigint, cells binary"


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filter that sets two bits in one 64-bit cell per key.

    It has no false negatives, even when saturated.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "KeyFilter":
        """Build a filter from a single-column DataFrame of 64-bit hashes."""
        size = min(MAX_CELLS, 1 << (hashes.count() // 4).bit_length())

        def build_partial_filter(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(size, np.int64)
            for batch in batches:
                np.bitwise_or.at(cells, *_compute_cell_masks(batch[0].to_numpy(), size))
            stripes = [
                stripe.tobytes()
                for stripe in cells.reshape(-1, min(size, STRIPE_CELLS))
            ]
            yield pa.record_batch({"stripe": np.arange(len(stripes)), "cells": stripes})

        # Each core builds a full-size filter from its partition. These are merged by stripe.
        spark = hashes.sparkSession
        partial_filters = hashes.coalesce(sizing.get_parallelism(spark)).mapInArrow(
            build_partial_filter, _STRIPE_SCHEMA
        )
        with shuffle_cleanup(spark):
            merged = (
                partial_filters.groupBy("stripe")
                .applyInArrow(_merge_stripes, _STRIPE_SCHEMA)
                .collect()
            )
        return cls(
            np.frombuffer(b"".join(cells for _, cells in sorted(merged)), np.int64)
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, masks = _compute_cell_masks(keys, len(self.cells))
        return self.cells[cell_indices] & masks == masks


def _compute_cell_masks(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key."""
    return keys >> 12 & size - 1, 1 << (keys & 63) | 1 << (keys >> 6 & 63)


def _merge_stripes(copies: pa.Table) -> pa.Table:
    cells = (np.frombuffer(stripe.as_buffer(), np.int64) for stripe in copies["cells"])
    merged = reduce(np.bitwise_or, cells).tobytes()
    return pa.table({"stripe": copies["stripe"][:1], "cells": [merged]})
