"""Incrementally load crawls into a deduplicated store, tracking committed dates in a ledger.

A crawl date is committed once its ledger row is written, which happens after its records are.
Records from an uncommitted date are ignored and later overwritten, so a run can safely be
interrupted at any point.
"""

import datetime
import logging
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import InputError
from doorstep.operators.cleaning import is_valid_record
from doorstep.operators.crawl import follow_links, gives_record
from doorstep.schema import CRAWL_CATEGORIES, FIELD_NAMES, LISTING_SCHEMA
from doorstep.scratch import materialize, new_scratch_path
from doorstep.sources import stores
from doorstep.sources.digest_index import unseen
from doorstep.sources.tables import filter_by_crawl_dates

log = logging.getLogger(__name__)

PARTITION_COLUMN = "crawl_date"
STORE_SCHEMA = f"crawl_date date, {LISTING_SCHEMA}"
LEDGER_SCHEMA = (
    "crawl_date date, house_records bigint, apartment_records bigint, "
    "added bigint, store_rows bigint, clean_rows bigint"
)


class LedgerEntry(NamedTuple):
    """Ledger row for one crawl date: records crawled, records added and cumulative store totals."""

    crawl_date: datetime.date
    house_records: int
    apartment_records: int
    added: int
    store_rows: int
    clean_rows: int


def load_crawl(
    search_pages: DataFrame, listing_pages: DataFrame, output: str
) -> DataFrame:
    """Load pending crawl dates in order into ``<output>/store``; return ``<output>/ledger``.

    All pending dates are computed in one batch. Each date is deduplicated against earlier ones, so
    a late-arriving date reprocesses later dates, and raises ``InputError`` without their pages.
    """
    spark = search_pages.sparkSession
    store_path = f"{output}/store"
    ledger_path = f"{output}/ledger"
    entries = {
        row[PARTITION_COLUMN]: LedgerEntry(*row)
        for row in read_ledger(spark, output).collect()
    }
    crawl_dates = stores.collect_distinct_dates(search_pages, PARTITION_COLUMN)
    pending_dates = list(dropwhile(entries.__contains__, crawl_dates))
    if not pending_dates:
        return read_ledger(spark, output)
    committed = [entry for date, entry in entries.items() if date < pending_dates[0]]
    _invalidate_later_dates(
        spark,
        ledger_path,
        [date for date in entries if date > pending_dates[0]],
        pending_dates,
    )

    page_dfs = filter_by_crawl_dates(
        search_pages, pending_dates
    ), filter_by_crawl_dates(listing_pages, pending_dates)
    records_df = materialize(
        follow_links(*page_dfs, CRAWL_CATEGORIES).where(gives_record())
    )
    partition_paths = [
        f"{store_path}/{PARTITION_COLUMN}={entry.crawl_date}" for entry in committed
    ]
    existing_df = stores.read_files(spark, partition_paths, LISTING_SCHEMA)
    first_seen_df = records_df.groupBy(FIELD_NAMES).agg(
        F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN)
    )
    new_df = _stage_by_date(unseen(first_seen_df, existing_df, f"{store_path}/_index"))
    for entry in _build_ledger_entries(pending_dates, records_df, new_df, committed):
        date = entry.crawl_date
        entry_df = stores.create_small_df(spark, [entry], LEDGER_SCHEMA)
        stores.replace_partition(
            new_df.where(F.col(PARTITION_COLUMN) == date),
            store_path,
            PARTITION_COLUMN,
            date,
        )
        stores.replace_partition(entry_df, ledger_path, PARTITION_COLUMN, date)
        log.info("Night of %s loaded: %d new records", date, entry.added)
    return read_ledger(spark, output)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the ledger, which has one row per committed crawl date."""
    return stores.read_store(spark, f"{output}/ledger", LEDGER_SCHEMA)


def _invalidate_later_dates(
    spark: SparkSession,
    ledger_path: str,
    later_dates: list[datetime.date],
    pending_dates: list[datetime.date],
) -> None:
    """Delete ledger entries after the earliest pending date so that they are reprocessed."""
    if missing_dates := sorted(set(later_dates) - set(pending_dates)):
        raise InputError(
            f"The night of {pending_dates[0]} is older than nights that are loaded. "
            f"To load it, give the pages of {', '.join(map(str, missing_dates))} as well."
        )
    for date in later_dates:
        stores.replace_partition(
            stores.create_empty_df(spark, LEDGER_SCHEMA),
            ledger_path,
            PARTITION_COLUMN,
            date,
        )


def _stage_by_date(df: DataFrame) -> DataFrame:
    """Stage records in a date-partitioned scratch table to allow partition pruning."""
    staging_path = new_scratch_path(df.sparkSession, "pending-nights")
    stores.overwrite_date_partitions(df, staging_path, PARTITION_COLUMN)
    return stores.read_store(df.sparkSession, staging_path, STORE_SCHEMA)


def _build_ledger_entries(
    dates: list[datetime.date],
    records_df: DataFrame,
    new_df: DataFrame,
    committed: list[LedgerEntry],
) -> Iterator[LedgerEntry]:
    """Yield a ledger entry per date, continuing the running totals of the committed entries."""
    category_counts = _count_by_date(records_df, F.col("category"))
    validity_counts = _count_by_date(new_df, is_valid_record())
    store_rows = max((entry.store_rows for entry in committed), default=0)
    clean_rows = max((entry.clean_rows for entry in committed), default=0)
    for date in dates:
        added = validity_counts[date, True] + validity_counts[date, False]
        store_rows += added
        clean_rows += validity_counts[date, True]
        house_count = category_counts[date, "house"]
        apartment_count = category_counts[date, "apartment"]
        yield LedgerEntry(
            date, house_count, apartment_count, added, store_rows, clean_rows
        )


def _count_by_date(df: DataFrame, group_col: Column) -> Counter:
    """Count rows by date and group. With two groups, at most two rows per date are collected."""
    rows = df.groupBy(PARTITION_COLUMN, group_col).count().collect()
    return Counter({(date, value): count for date, value, count in rows})
