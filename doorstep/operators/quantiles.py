"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module
counts the occurrences of each value first, then computes cumulative counts with ``sequences``,
which distributes a large group across many tasks.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.operators.sequences import Sequences, RunningSum
from doorstep.scratch import materialize


def get_values_at_positions(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    positions_fn: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Return each group's ``row_count`` and its values at the named positions in sort order.

    ``positions_fn`` maps the group size to zero-based positions. Keys and values must be non-null.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )
    cumulative_counts = (
        Sequences.of(value_counts, keys, [value_col], drop_copies=False)
        .look(below=RunningSum("copies"), above=RunningSum("copies", later=True))
        .rows()
        .withColumn("row_count", F.expr("below + copies + above"))
    )
    start = F.col("below")
    end = F.expr("below + copies - 1")
    matches = {
        name: pos.between(start, end)
        for name, pos in positions_fn(F.col("row_count")).items()
    }
    return (
        cumulative_counts.where(reduce(or_, matches.values()))
        .groupBy(*keys, "row_count")
        .agg(
            *[
                F.max(F.when(is_match, F.col(value_col))).alias(name)
                for name, is_match in matches.items()
            ]
        )
    )


def compute_exact_quantiles(
    df: DataFrame, keys: list[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return each group's ``row_count`` and the named quantiles, using linear interpolation."""

    def get_bounding_positions(row_count: Column) -> dict[str, Column]:
        return {
            f"{name}_{bound}": round_fn((row_count - 1) * quantile)
            for name, quantile in quantiles.items()
            for bound, round_fn in (("low", F.floor), ("high", F.ceil))
        }

    def interpolate(name: str, quantile: float) -> Column:
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        return (low + (high - low) * ((F.col("row_count") - 1) * quantile % 1)).alias(
            name
        )

    return get_values_at_positions(df, keys, value_col, get_bounding_positions).select(
        *keys,
        "row_count",
        *[interpolate(name, quantile) for name, quantile in quantiles.items()],
    )
