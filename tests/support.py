"""Comparing results, running the SQL that states them, and interrupting jobs."""

import datetime
import itertools
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import skew
from doorstep.session import session_setting


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows of a DuckDB statement over the tables of a data folder."""
    with duckdb.connect() as database:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            database.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        result = database.sql(sql)
        return result.columns, result.fetchall()


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """The rows as plain tuples in a fixed order, with timestamps in UTC."""
    return _normalize_and_sort_rows(
        (table.select(*columns) if columns else table).collect()
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Both hold the same rows equally often, up to floating-point noise."""
    left, right = (
        (
            collect_sorted_rows(side)
            if isinstance(side, DataFrame)
            else _normalize_and_sort_rows(side)
        )
        for side in (actual, expected)
    )
    for got, wanted in zip(left, right):
        same = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert same, f"\n{got}\nis not\n{wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """The table has the columns and rows that the statement gives."""
    columns, rows = run_sql(sql, data_dir)
    assert actual.columns == columns, columns
    assert_same_rows(actual, rows)


def collect_ordered_values(table: DataFrame, key: str, value: str) -> list:
    """The values of one column, in the order of another."""
    return [
        row[1]
        for row in sorted(table.select(key, value).collect(), key=lambda row: row[0])
    ]


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Take the paths meant for large data: nothing is broadcast, and any large share is hot."""
    with (
        mock.patch.multiple(skew, MIN_HOT_ROWS=1, MIN_ROWS_PER_PIECE=1),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def non_utc_time_zone(spark: SparkSession) -> AbstractContextManager[None]:
    """A session time zone in which neither days nor ten-minute intervals begin as in UTC."""
    return session_setting(spark, "spark.sql.session.timeZone", "Asia/Kathmandu")


class SimulatedJobFailure(Exception):
    """Stands for a job that is killed."""


@contextmanager
def interrupted(owner: object, step: str, after_call: int = 1) -> Iterator[None]:
    """Expect the block to die right after the given call of the function ``owner.step``."""
    original = getattr(owner, step)
    calls = itertools.count(1)

    def dying(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(calls) == after_call:
            raise SimulatedJobFailure("interrupted by the test")
        return result

    with mock.patch.object(owner, step, dying):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException),
            match="interrupted by the test",
        ):
            yield


def get_data_file_mtimes(folder: str) -> dict[Path, int]:
    """The Parquet files below a folder, other than those of an index, and when each was written."""
    files = (
        file for file in Path(folder).rglob("*.parquet") if "_index" not in file.parts
    )
    return {file: file.stat().st_mtime_ns for file in files}


def get_physical_plan(table: DataFrame) -> str:
    """The plan that Spark would run, as text."""
    return table._jdf.queryExecution().executedPlan().toString()


def _normalize_and_sort_rows(rows: list) -> list[tuple]:
    return sorted((tuple(map(_to_utc, row)) for row in rows), key=_sort_key)


def _to_utc(value):
    return (
        value.astimezone(datetime.UTC)
        if isinstance(value, datetime.datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    """Exact values decide first, so that noise in a computed one cannot change the order."""
    exact = [... if isinstance(value, float) else value for value in row]
    return repr(exact), [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
