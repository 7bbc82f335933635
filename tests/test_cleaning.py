"""Tests for the cleaning rules and the record store's profiling reports."""

import pytest
from doorstep.functions.common import record_digest
from doorstep.operators import cleaning, profiling
from doorstep.schema import FIELD_NAMES
from tests.builders import crawl_night, make_record, records
from tests.support import collect_sorted_rows, collect_ordered_values


def get_clean_record_ids(df) -> list[int]:
    return collect_ordered_values(
        cleaning.clean(df, "record_id"), "record_id", "record_id"
    )


def test_deduplication_keeps_lowest_record_id(spark):
    df = records(
        spark,
        make_record(record_id=7),
        make_record(),
        make_record(price=90.0),
        make_record(type="house "),
    )
    assert (
        get_clean_record_ids(df)
        == get_clean_record_ids(df.union(df).repartition(5))
        == [2, 3, 4]
    )


def test_records_equal_only_after_filling_nulls_are_not_deduplicated(spark):
    df = records(
        spark, make_record(), make_record(garden=False), make_record(kitchen="NO_INFO")
    )
    cleaned_rows = collect_sorted_rows(cleaning.clean(df))
    assert len(cleaned_rows) == 3 and len(set(cleaned_rows)) == 1


def test_every_record_is_kept_or_rejected_with_all_reasons(spark):
    df = records(
        spark,
        make_record(price=0.0, area=-1.0, bedrooms=0, id=None),
        make_record(postal_code="Ö1-2"),
        make_record(postal_code=""),
        make_record(postal_code="1000z", area=None),
        make_record(postal_code=None),
        {},
    )
    assert get_clean_record_ids(df) == [1, 2, 3]
    assert collect_sorted_rows(
        cleaning.get_rejected_records(df), "record_id", "reasons"
    ) == [
        (4, "no_area,letter_in_postcode"),
        (5, "no_postcode"),
        (6, "no_price,no_area,no_bedrooms,no_postcode"),
    ]


def test_fills_missing_values(spark):
    row = cleaning.clean(
        records(spark, make_record(garden=True, terrace=False, kitchen=""))
    ).first()
    assert (row.garden, row.terrace, row.fireplace, row.plot_surface) == (1, 0, 0, 0.0)
    assert (row.kitchen, row.state_of_building, row.subtype) == ("", "NO_INFO", None)


def test_record_digest_is_consistent_with_row_equality(spark):
    df = records(
        spark,
        {},
        {"area": 0.0},
        {"area": -0.0},
        {"price": 0.0},
        {"garden": False},
        {"type": ""},
        {"type": "a", "subtype": "b"},
        {"type": 'a","subtype":"b'},
    )
    assert df.select(record_digest()).distinct().count() == 7
    assert cleaning.deduplicate_listings(df).count() == 7


def test_late_arriving_original_is_counted_on_its_own_ingest_date(spark):
    df = records(
        spark,
        make_record(day=5),
        make_record(day=0),
        make_record(day=0, price=None, postal_code=None),
    )
    assert collect_sorted_rows(profiling.compute_cleaning_funnel(df)) == [
        (crawl_night(0), 2, 1, 1, 0, 0),
        (crawl_night(5), 1, 0, 0, 0, 1),
    ]
    compacted_df = cleaning.compact_records(df).drop(*FIELD_NAMES)
    assert collect_sorted_rows(compacted_df) == [
        (1, 2, crawl_night(0), crawl_night(5)),
        (3, 1, crawl_night(0), crawl_night(0)),
    ]


def test_alerts_only_when_fill_rate_is_below_half_of_previous_week(spark):
    df = records(
        spark,
        make_record(0, kitchen=""),
        make_record(7, kitchen="A"),
        make_record(7),
        make_record(8),
        make_record(16),
    )
    kitchen_rates_df = profiling.compute_daily_fill_rates(df.union(df)).where(
        "field_name = 'kitchen'"
    )
    assert collect_ordered_values(kitchen_rates_df, "ingest_date", "records") == [
        1,
        2,
        1,
        1,
    ]
    assert collect_ordered_values(kitchen_rates_df, "ingest_date", "earlier_rate") == [
        None,
        1.0,
        0.5,
        None,
    ]
    assert collect_ordered_values(kitchen_rates_df, "ingest_date", "alert") == [
        False,
        False,
        True,
        False,
    ]
