"""Tests that the approximate queries stay within their error bounds."""

import datetime
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from doorstep.plans.market import approx_price_quantiles
from doorstep.plans.store import approx_distinct_listings
from tests.builders import make_record, records
from tests.support import run_sql


@pytest.fixture(params=["given", "built"])
def data_dir(request, spark, data_root, tmp_path) -> str:
    if request.param == "given":
        return str(data_root / "sf0.1")
    df = records(
        spark,
        make_record(2),
        make_record(6, id=0, price=-1.0),
        make_record(7, id=-5, postal_code="B1"),
        make_record(7, postal_code=None),
        make_record(0, id=None, price=7.0),
        *[make_record(30, record_id=99, price=1e9)] * 20,
    )
    df.write.parquet(str(tmp_path / "raw_listings.parquet"))
    return str(tmp_path)


def test_approx_distinct_listings_within_error_bounds(spark, data_dir):
    _, rows = run_sql(
        "SELECT ingest_date, id FROM raw_listings WHERE id IS NOT NULL", data_dir
    )
    first_date = min(ingest_date for ingest_date, _ in rows)
    ids_by_period = defaultdict(list)
    for ingest_date, listing_id in rows:
        week_start = ingest_date - datetime.timedelta(days=ingest_date.weekday())
        for period in (
            ("night", ingest_date),
            ("week", week_start),
            ("all", first_date),
        ):
            ids_by_period[period].append(listing_id)

    estimates = approx_distinct_listings(spark, data_dir).collect()
    assert sorted((row.span, row.period_start) for row in estimates) == sorted(
        ids_by_period
    )
    for row in estimates:
        ids = ids_by_period[row.span, row.period_start]
        assert row.row_count == len(ids)
        assert row.listings == pytest.approx(len(set(ids)), rel=0.05)


def test_approx_price_quantiles_within_error_bounds(spark, data_dir):
    _, groups = run_sql(
        """SELECT postal_code, list(price ORDER BY price) FROM (SELECT DISTINCT * FROM raw_listings)
           WHERE postal_code IS NOT NULL AND price > 0 GROUP BY postal_code""",
        data_dir,
    )
    estimates = {
        row.postal_code: row
        for row in approx_price_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for postcode, prices in groups:
        row = estimates[postcode]
        assert row.records == len(prices) and row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.01) * len(prices) + 1
            assert bisect_right(prices, estimate) >= (quantile - 0.01) * len(prices) - 1
