"""Tests for listing history and price statistics."""

import re

import pytest

from doorstep import sizing
from doorstep.operators import cleaning, history, identity, market
from tests.builders import crawl_timestamp, crawl_night, make_record, records
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    collect_ordered_values,
)


@pytest.fixture
def repriced(spark):
    """Records whose price drops and reverts within one second; the earliest scrape arrives late."""
    df = records(
        spark,
        make_record(day=1),
        make_record(day=1, price=80.0),
        make_record(day=1),
        make_record(day=2),
        make_record(day=0) | {"ingest_date": crawl_night(3)},
        make_record(id=None, price=5.0),
    )
    return df.union(df.limit(2))


@pytest.mark.usefixtures("at_any_size")
def test_price_changes_follow_scrape_order(spark, repriced):
    unpriced_df = records(
        spark,
        make_record(1, 5, record_id=8, price=0.0),
        make_record(1, 6, record_id=9, price=None),
    )
    changes_df = history.detect_price_changes(repriced.union(unpriced_df))
    assert_same_rows(
        changes_df.drop("id", "scraped_at"),
        [(2, 100.0, 80.0, -0.2), (3, 80.0, 100.0, 0.25)],
    )


@pytest.mark.usefixtures("at_any_size")
def test_reverting_to_earlier_values_creates_new_version(repriced):
    first_ts = crawl_timestamp(0, day=0)
    second_ts = crawl_timestamp(0, day=1)
    versions_df = history.build_version_history(repriced)
    assert collect_sorted_rows(
        versions_df, "version_no", "valid_from", "valid_to", "records", "price"
    ) == [
        (1, first_ts, second_ts, 2, 100.0),
        (2, second_ts, second_ts, 1, 80.0),
        (3, second_ts, None, 2, 100.0),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_version_can_span_multiple_buckets_with_same_timestamp(spark):
    df = records(
        spark,
        *[make_record(garden=False if 100 <= n < 350 else None) for n in range(400)]
    )
    assert collect_ordered_values(
        history.build_version_history(df), "version_no", "records"
    ) == [100, 250, 50]


def test_daily_changes_compare_against_last_date_listing_was_seen(spark):
    df = records(
        spark,
        make_record(0),
        make_record(0, id=2),
        make_record(3, id=2, garden=False),
        make_record(8, at=1),
        make_record(8, at=0, price=1.0),
    )
    assert collect_sorted_rows(history.count_daily_changes(df)) == [
        (crawl_night(0), 2, 2, 0, 0, 0),
        (crawl_night(3), 1, 0, 1, 0, 1),
        (crawl_night(8), 1, 0, 0, 1, 1),
    ]


@pytest.mark.usefixtures("at_any_size")
def test_ids_are_grouped_transitively_by_shared_fingerprints(spark):
    def make_listing(listing_id, income, **fields):
        return make_record(
            id=listing_id, type="HOUSE", cadastral_income=income, **fields
        )

    df = records(
        spark,
        make_listing(3, 1.0),
        make_listing(9, 1.0, price=5.0),
        make_listing(9, 2.0),
        make_listing(1, 2.0),
        make_listing(4, 1.0, frontages=0.0),
        make_listing(5, 1.0, frontages=-0.0),
        make_listing(6, 1.0, plot_surface=0.0),
        make_listing(7, None),
        make_listing(8, None),
        make_listing(None, 1.0),
    )
    groups_df = identity.resolve_property_groups(df)
    assert collect_ordered_values(groups_df, "id", "group_id") == [
        1,
        1,
        4,
        4,
        6,
        7,
        8,
        1,
    ]
    assert collect_ordered_values(groups_df, "id", "group_size") == [
        3,
        3,
        2,
        2,
        1,
        1,
        1,
        3,
    ]


@pytest.mark.usefixtures("far_from_utc")
def test_weekly_trend_uses_utc_and_compares_only_consecutive_weeks(spark):
    df = records(
        spark,
        make_record(day=0, price=1.0),
        make_record(day=6, at=3599),
        make_record(day=6, at=3600, price=150.0),
        make_record(day=21),
    )
    assert_same_rows(
        market.compute_weekly_trend(df),
        [
            (crawl_night(0), "Unknown", 1, 2.0, None),
            (crawl_night(7), "Unknown", 1, 3.0, 1.5),
            (crawl_night(21), "Unknown", 1, 2.0, None),
        ],
    )


def test_outlier_detection_requires_at_least_ten_rows_per_market(spark):
    large_market = [
        make_record(id=n, price=price)
        for n, price in enumerate([-1.0, 1000.0] + [100.0] * 8)
    ]
    small_market = [row | {"type": "HOUSE"} for row in large_market[:9]]
    outliers_df = market.find_price_outliers(
        cleaning.clean(records(spark, *large_market, *small_market), "record_id")
    )
    assert collect_sorted_rows(outliers_df, "record_id", "type", "side") == [
        (1, "Unknown", "low"),
        (2, "Unknown", "high"),
    ]


def test_daily_changes_repartition_to_bounded_size_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(sizing, "RECORDS_PER_TASK", 10)
    rows = [
        make_record(day, id=listing_id) for day in (0, 1) for listing_id in range(100)
    ]
    changes_df = history.count_daily_changes(records(spark, *rows))
    scan_stage = get_physical_plan(changes_df).rpartition("Exchange")[2]
    assert (
        re.match(r" hashpartitioning\(id#\w+, 20\)", scan_stage)
        and "Sort" not in scan_stage
    )
    assert_same_rows(
        changes_df,
        [(crawl_night(0), 100, 100, 0, 0, 0), (crawl_night(1), 100, 0, 0, 100, 100)],
    )
