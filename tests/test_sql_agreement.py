"""Test that every query with an exact result returns the same rows as its DuckDB SQL equivalent.

On small tables a query leaves most cores idle, so the comparisons for each data folder run
concurrently, and each test reports the result for its own query.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep.plans.catalogue import QUERIES
from doorstep.plans.sql import duckdb_sql, has_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    large_data_paths,
    non_utc_time_zone,
)

parametrize_exact_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_sql(name)]
)


def compare_selected_queries(request, spark, folder: Path) -> dict[str, Future]:
    """Compare Spark and DuckDB results for the selected tests that use the requesting fixture."""

    def compare_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, str(folder)), duckdb_sql(name), str(folder)
        )

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        query_names = [test.callspec.params["name"] for test in selected_tests]
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_ordinary_tables(request, spark, data_root):
    return compare_selected_queries(request, spark, data_root / "sf0.01")


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, data_root):
    if not (data_root / "odd").is_dir():
        pytest.skip("the data folder has no copy with extra nulls and repeats")
    with large_data_paths(spark), non_utc_time_zone(spark):
        return compare_selected_queries(request, spark, data_root / "odd")


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for source in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(source).schema.empty_table(), folder / source.name
        )
    return compare_selected_queries(request, spark, folder)


@pytest.mark.parametrize(
    "other",
    [[], [(1, 2.0), (1, 2.0)], [(1, 2.001)], [(1, None)], [(True, 2.0)], [(1,)]],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
