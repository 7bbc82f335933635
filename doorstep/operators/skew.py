"""Hot key detection and skew-tolerant joins.

A promoted listing, a big city or a common property type can each make up a third of a table.
Aggregations tolerate this skew because they partially aggregate before the shuffle. Joins and
windows do not, so they go through this module or ``sequences``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep import sizing
from doorstep.scratch import materialize_with_metrics

# A key with fewer rows than this fits easily in one task, regardless of its share of the table.
MIN_HOT_ROWS = 5_000
MIN_ROWS_PER_PIECE = 500

_BYTES_PER_VALUE = 16
_SALT = "_salt"


class HotKeys(NamedTuple):
    """A predicate matching hot-key rows, and the number of buckets to split those rows into."""

    condition: Column
    pieces: int


def find_hot_keys(rows: DataFrame, keys: list[str]) -> HotKeys | None:
    """Find keys with enough rows to cause straggler tasks, or return None if there are none.

    A hot key exceeds half a core's share of the rows or the per-task row limit. It also exceeds
    half a shuffle partition's share, so fewer than two keys per shuffle partition are collected.
    Keys are compared by hash; a collision only causes an ordinary key to be treated as hot.
    """
    num_cores = sizing.get_parallelism(rows.sparkSession)
    num_partitions = sizing.get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    key_counts = rows.groupBy(key_hash.alias("key_hash")).count()
    half_total = F.sum("count") / 2
    task_limit = F.least(half_total / num_cores, F.lit(sizing.MAX_ROWS_PER_TASK))
    threshold = key_counts.agg(
        F.greatest(task_limit, half_total / num_partitions, F.lit(MIN_HOT_ROWS))
    ).scalar()
    hot_counts = dict(key_counts.where(F.col("count") > threshold).collect())
    if not hot_counts:
        return None
    num_buckets = sizing.clamp_task_count(
        sum(hot_counts.values()), 2 * num_cores, MIN_ROWS_PER_PIECE
    )
    return HotKeys(key_hash.isin(*hot_counts), num_buckets)


def reduce_by_key(
    records: DataFrame, keys: list[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition ``records`` by ``keys`` into bounded-size partitions and apply ``combine``.

    ``combine`` merges rows with the same ``keys`` and must accept its own output. Applied
    directly, it would first sort or hash each task's entire input, which is gigabytes for wide,
    highly compressed records. Here only hot-key rows are pre-aggregated before repartitioning.
    """
    num_partitions = sizing.estimate_record_tasks(records.sparkSession, records.count())
    if hot := find_hot_keys(records, keys):
        records = records.where(~hot.condition).unionByName(
            combine(records.where(hot.condition))
        )
    return combine(records.repartition(num_partitions, *keys))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and an estimated size in bytes."""

    table: DataFrame
    keys: list[str]
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, keys: list[str]) -> "Lookup":
        """Materialize ``rows`` and estimate their size in the same pass."""
        row_size_sql = " + ".join(
            _size_estimate_sql(name, dtype) for name, dtype in rows.dtypes
        )
        table, metrics = materialize_with_metrics(
            rows, size=F.sum(F.expr(row_size_sql))
        )
        return cls(table, keys, metrics["size"] or 0)

    def part(self, table: DataFrame, keys: list[str]) -> "Lookup":
        """Wrap a filtered or renamed version of this lookup, reusing its size as an upper bound."""
        return replace(self, table=table, keys=keys)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= sizing.get_broadcast_threshold(
            self.table.sparkSession
        )


def join_lookups(rows: DataFrame, *lookups: Lookup, how: str = "left") -> DataFrame:
    """Join each lookup to ``rows``, which must not contain duplicates.

    Lookups within the session's broadcast threshold are broadcast. Larger ones use a shuffle
    join, where hot keys are salted to spread their rows across tasks and only the lookup rows
    for those keys are replicated.
    """
    joined = rows
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined = joined.join(F.broadcast(lookup.table), lookup.keys, how)
        else:
            joined = _shuffle_join(
                joined, lookup, find_hot_keys(rows, lookup.keys), how
            )
    return joined


def _shuffle_join(
    rows: DataFrame, lookup: Lookup, hot: HotKeys | None, how: str
) -> DataFrame:
    # Without the merge hint, Spark could still broadcast the table based on its compressed size.
    if hot is None:
        return rows.join(lookup.table.hint("merge"), lookup.keys, how)
    num_buckets = F.when(hot.condition, hot.pieces).otherwise(1)
    # Derive the salt from the row's contents so that it is deterministic across task retries.
    salted = rows.withColumn(_SALT, F.pmod(F.hash(*rows.columns), num_buckets))
    replicated = lookup.table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated.hint("merge"), [*lookup.keys, _SALT], how).drop(_SALT)


def _size_estimate_sql(name: str, dtype: str) -> str:
    """Return SQL that conservatively estimates a column value's in-memory size in bytes."""
    if dtype.startswith(("struct", "array", "map")):
        name = f"to_json({name}, map('ignoreNullFields', 'false'))"
    elif dtype not in ("string", "binary"):
        return f"{_BYTES_PER_VALUE}L"
    return f"{_BYTES_PER_VALUE}L + coalesce(octet_length({name}), 0)"
