"""Tests that incremental loads are idempotent and resume correctly after failures."""

import re

import pytest
from pyspark.sql import functions as F
from doorstep.errors import InputError
from doorstep.jobs import ledger
from doorstep.sources import snapshots, stores
from tests.builders import (
    make_fetch,
    listing_pages,
    make_market_records,
    crawl_night,
    page_with_json,
    make_record,
    records,
    search,
    search_pages,
)
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    interrupted,
    collect_sorted_rows,
)

EXPECTED_LEDGER = [
    (crawl_night(0), 3, 0, 2, 2, 2),
    (crawl_night(1), 0, 0, 0, 2, 2),
    (crawl_night(2), 2, 1, 2, 4, 3),
]


@pytest.fixture
def crawled(spark):
    searches_df = search_pages(
        spark,
        search(1, 1, 2),
        search(9, day=1),
        search(1, 3, day=2),
        search(4, day=2, category="apartment"),
    )
    fetches_df = listing_pages(
        spark,
        make_fetch(1),
        make_fetch(2),
        make_fetch(1, day=2),
        make_fetch(3, day=2, html=page_with_json("null")),
        make_fetch(4, day=2, category="apartment"),
    )
    return searches_df, fetches_df


@pytest.fixture
def captures(spark):
    return records(
        spark,
        make_record(1, kitchen="INSTALLED"),
        make_record(2, price=90.0, record_id=2),
        make_record(2, price=90.0, record_id=2),
        make_record(0, price=1.0) | {"ingest_date": crawl_night(3)},
        make_record(3, id=2),
        make_record(3, id=None),
    )


@pytest.mark.parametrize("writes", [1, 2, 5])
def test_load_resumes_when_interrupted_after_any_write(spark, crawled, out, writes):
    with interrupted(stores, "replace_partition", after_call=writes):
        ledger.load_crawl(*crawled, out)
    assert collect_sorted_rows(ledger.load_crawl(*crawled, out)) == EXPECTED_LEDGER
    assert_same_rows(
        spark.read.parquet(f"{out}/store").select("crawl_date", "id"),
        [
            (crawl_night(0), 1),
            (crawl_night(0), 2),
            (crawl_night(2), None),
            (crawl_night(2), 4),
        ],
    )


def test_completed_crawl_dates_are_not_reloaded(crawled, out):
    searches_df, fetches_df = crawled
    ledger.load_crawl(
        searches_df.where(F.col("crawl_date") == crawl_night(0)), fetches_df, out
    )
    first_load_mtimes = get_data_file_mtimes(out)
    ledger.load_crawl(searches_df, fetches_df, out)
    full_load_mtimes = get_data_file_mtimes(out)
    assert (
        collect_sorted_rows(ledger.load_crawl(searches_df, fetches_df, out))
        == EXPECTED_LEDGER
    )
    assert (
        first_load_mtimes.items() < full_load_mtimes.items()
        and get_data_file_mtimes(out) == full_load_mtimes
    )


@pytest.mark.parametrize("writes", [1, 4])
def test_backfill_produces_same_ledger_after_interruption(spark, crawled, out, writes):
    searches_df, fetches_df = crawled
    ledger.load_crawl(
        searches_df.where(F.col("crawl_date") > crawl_night(0)), fetches_df, out
    )
    with interrupted(stores, "replace_partition", after_call=writes):
        ledger.load_crawl(searches_df, fetches_df, out)
    assert (
        collect_sorted_rows(ledger.load_crawl(searches_df, fetches_df, out))
        == EXPECTED_LEDGER
    )
    assert spark.read.parquet(f"{out}/store").count() == 4


def test_backfill_is_rejected_without_pages_for_later_dates(crawled, out):
    searches_df, fetches_df = crawled
    ledger.load_crawl(
        searches_df.where(F.col("crawl_date") == crawl_night(2)), fetches_df, out
    )
    mtimes_before = get_data_file_mtimes(out)
    with pytest.raises(InputError, match=f"give the pages of {crawl_night(2)} as well"):
        ledger.load_crawl(
            searches_df.where(F.col("crawl_date") < crawl_night(2)), fetches_df, out
        )
    assert get_data_file_mtimes(out) == mtimes_before


def test_snapshot_with_truncated_metadata_is_ignored(spark, out):
    for size in (1, 2, 3):
        snapshots.publish_table(spark.range(size), out, size=size)
    latest_snapshot = snapshots.get_current_snapshot(spark, out)
    assert (latest_snapshot.version, latest_snapshot.notes) == (2, {"size": 3})

    # Simulate a partially written metadata file.
    snapshots.filesystem.write_text(
        spark, f"{latest_snapshot.folder}/{snapshots.VERSION_METADATA_FILE}", '{"vers'
    )
    assert snapshots.read_published_table(spark, out, "id bigint").count() == 2
