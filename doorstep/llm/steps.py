"""Building blocks for jobs whose intermediate results are as large as the corpus."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.arrays import find_run_starts
from doorstep.operators.skew import Lookup, join_lookups
from doorstep.scratch import interim_tables, materialize
from doorstep.session import session_setting

SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def store(rows: DataFrame, write: Materializer = materialize) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    A multi-step job then only needs disk space for its largest step. Materializing a join input
    also lets adaptive query execution split its skewed keys.
    """
    with shuffle_cleanup(rows.sparkSession):
        return write(rows)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query deletes its shuffle files on completion."""
    return session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def interim_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    with interim_tables(spark) as write:
        yield lambda rows: store(rows, write)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for start, length in slice_bounds(batch["text"]):
            yield batch.slice(start, length)


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return the row offset and length of each slice, sized so that working arrays fit in cache."""
    sizes = pc.binary_length(texts).to_numpy()
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
    return list(zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist()))


def split_into_tiles(
    rows: DataFrame, key: str, id_column: str, limit: int
) -> DataFrame:
    """Split each ``key`` into tiles of up to about ``limit`` indexed and ``limit`` probing rows.

    Each row has the ``indexed`` flag, the ``probing`` flag or both set. Rows are replicated and
    salted with a ``tile`` column so that every indexed/probing pair with the same key occurs in
    exactly one tile. A key within the limit gets a single tile.
    """
    grid_shapes = rows.groupBy(key).agg(
        F.ceil(F.count_if("indexed") / limit).alias("height"),
        F.ceil(F.count_if("probing") / limit).alias("width"),
    )
    skewed_keys = Lookup.of(grid_shapes.where("height > 1 OR width > 1"), [key])
    height, width = (
        F.greatest(dimension, F.lit(1)) for dimension in ("height", "width")
    )
    grid_row = F.pmod(F.hash(id_column), height)
    grid_col = F.pmod(F.xxhash64(id_column), width)
    row_tiles = F.when(
        F.col("indexed"), F.sequence(grid_row * width, (grid_row + 1) * width - 1)
    )
    col_tiles = F.when(
        F.col("probing"), F.sequence(grid_col, height * width - 1, width)
    )
    tiles = F.array_union(
        row_tiles.otherwise(F.array()), col_tiles.otherwise(F.array())
    )
    side_flags = {
        "indexed": F.col("indexed") & (F.floor(F.col("tile") / width) == grid_row),
        "probing": F.col("probing") & (F.col("tile") % width == grid_col),
    }
    tiled = join_lookups(rows, skewed_keys).withColumn("tile", F.explode(tiles))
    return tiled.withColumns(side_flags).drop("height", "width")
