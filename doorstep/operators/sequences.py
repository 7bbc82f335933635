"""Skew-tolerant window functions over each key's ordered rows.

A window sends all rows of a key to one task. That is fine for ordinary keys, but hot keys are
first range-partitioned into consecutive slices. Windows run within each slice, and results are
combined across slices using a table with one summary row per slice::

    Sequences.of(captures, ["id"], ["scraped_at"]).look(old_price=NearestNonNull("price")).rows()
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doorstep.operators.skew import Lookup, find_hot_keys, join_lookups
from doorstep.scratch import materialize

SLICE = "_slice"


def get_latest_rows(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the last row per key by ``order_by``. Uses an aggregation, so needs no slicing."""
    value_cols = [name for name in df.columns if name not in keys + order_by]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("last")
    )
    return latest.select(*keys, "last.*").select(df.columns)


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` (a SQL expression) in the preceding or following rows."""

    value: str
    later: bool = False

    def over(self, window: WindowSpec) -> Column:
        """Return the nearest non-null value within the window."""
        return F.expr(
            f"{'lead' if self.later else 'lag'}({self.value}) IGNORE NULLS"
        ).over(window)

    def summary(self, order_by: list[str]) -> Column:
        """Aggregate a slice to its last non-null value, or its first if ``later`` is set."""
        value = F.expr(self.value)
        agg_fn = F.min_by if self.later else F.max_by
        return agg_fn(value, F.when(value.isNotNull(), F.struct(*order_by)))

    def merge(self, within_slice: Column, across_slices: Column) -> Column:
        """Return the value from the row's own slice, falling back to the other slices."""
        return F.coalesce(within_slice, across_slices)


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` (an integer SQL expression) over the preceding or following rows."""

    value: str
    later: bool = False

    def over(self, window: WindowSpec) -> Column:
        """Return the running sum within the window, excluding the current row."""
        value = F.expr(self.value)
        cumsum = F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if not self.later:
            return cumsum - value
        # Subtract from the total, since Spark would recompute a following-rows frame for every row.
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(value).over(full_window) - cumsum

    def summary(self, order_by: list[str]) -> Column:
        """Aggregate a slice to its total, for use by the other slices."""
        return F.sum(F.expr(self.value))

    def merge(self, within_slice: Column, across_slices: Column) -> Column:
        """Add the offset from the other slices to the running sum within the slice."""
        return within_slice + F.coalesce(across_slices, F.lit(0))


WindowAggregate = NearestNonNull | RunningSum


@dataclass(frozen=True)
class Slices:
    """Rows with a ``SLICE`` column that numbers consecutive ranges of each key's sequence.

    If the slice ``count`` is set, the next ``look`` call gives each slice its own partition.
    Otherwise Spark might coalesce them into one task because they are small in bytes.
    """

    rows: DataFrame
    count: int | None = None

    def look(
        self, keys: list[str], order_by: list[str], **aggs: WindowAggregate
    ) -> "Slices":
        """Add one column per named window aggregate, computed across all slices of each key."""
        slice_keys = [*keys, SLICE]
        summaries = self.rows.groupBy(*slice_keys).agg(
            *[agg.summary(order_by).alias(name) for name, agg in aggs.items()]
        )
        summary_aggs = {name: replace(agg, value=name) for name, agg in aggs.items()}
        cross_slice = _apply_window_aggregates(
            summaries, keys, [SLICE], summary_aggs
        ).select(*slice_keys, F.struct(*aggs).alias("_beyond"))
        partitioned = (
            self.rows.repartitionById(self.count, SLICE) if self.count else self.rows
        )
        joined = join_lookups(
            _apply_window_aggregates(partitioned, slice_keys, order_by, aggs),
            Lookup.of(cross_slice, slice_keys),
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col(f"_beyond.{name}"))
            for name, agg in aggs.items()
        }
        return Slices(joined.withColumns(merged_cols).drop("_beyond"))


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and ordered by ``order``, with hot keys split into slices."""

    keys: list[str]
    order: list[str]
    ordinary: DataFrame
    hot: Slices | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: list[str],
        order_by: list[str],
        drop_copies: bool = True,
    ) -> "Sequences":
        """Partition ``df`` by non-null ``keys``. A key's distinct rows must differ in ``order_by``.

        Exact duplicates are dropped; pass ``drop_copies=False`` to skip this if there are none.
        """

        def maybe_deduplicate(subset: DataFrame) -> DataFrame:
            return subset.distinct() if drop_copies else subset

        hot = find_hot_keys(df, keys)
        if hot is None:
            return cls(keys, order_by, maybe_deduplicate(df.repartition(*keys)))
        ordinary = maybe_deduplicate(df.where(~hot.condition).repartition(*keys))
        range_partitioned = maybe_deduplicate(
            df.where(hot.condition)
        ).repartitionByRange(hot.pieces, *keys, *order_by)
        # Range boundaries vary between evaluations, so materialize to keep slice ids stable.
        sliced = materialize(
            range_partitioned.withColumn(SLICE, F.spark_partition_id())
        )
        return cls(keys, order_by, ordinary, Slices(sliced, hot.pieces))

    def look(self, **aggs: WindowAggregate) -> "Sequences":
        """Add one column per named window aggregate. Chained calls need no additional shuffle."""
        ordinary = _apply_window_aggregates(self.ordinary, self.keys, self.order, aggs)
        hot = self.hot and self.hot.look(self.keys, self.order, **aggs)
        return replace(self, ordinary=ordinary, hot=hot)

    def where(self, condition: Column | str) -> "Sequences":
        """Filter rows, so that subsequent window aggregates only see those that match."""
        hot = self.hot and replace(self.hot, rows=self.hot.rows.where(condition))
        return replace(self, ordinary=self.ordinary.where(condition), hot=hot)

    def rows(self) -> DataFrame:
        """Union the ordinary and hot-key rows into a single DataFrame."""
        return (
            self.ordinary.unionByName(self.hot.rows.drop(SLICE))
            if self.hot
            else self.ordinary
        )


def _apply_window_aggregates(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[str],
    aggs: dict[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})
