"""Queries that replay the stored tables through the streaming jobs in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from doorstep import schema
from doorstep.scratch import new_scratch_path
from doorstep.sources.tables import DataFolder, union_labelled
from doorstep.streaming import pages, records
from doorstep.streaming.arrivals import replay_table
from doorstep.streaming.link_fetches import match_fetches


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of record files into a deduplicated store."""
    return records.ingest(
        _replay_records(spark, data_dir), new_scratch_path(spark, "ingest")
    )


def stream_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's first, latest, min and max price, including late-arriving records."""
    return records.track_prices(
        _replay_records(spark, data_dir), new_scratch_path(spark, "prices")
    )


def stream_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the clean table incrementally as lines are appended to the category files."""
    streams = {
        category: _replay_table(
            spark, data_dir, f"{category}_csv", schema.CSV_LINE_SCHEMA
        )
        for category in schema.CRAWL_CATEGORIES
    }
    return records.clean_lines(
        union_labelled("category", **streams), new_scratch_path(spark, "clean")
    )


def stream_extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming listing pages and route them to the record table or the failure log."""
    return pages.extract(
        _replay_listing_pages(spark, data_dir), new_scratch_path(spark, "extract")
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a running crawl in ten-minute windows, flagging failure rates above 25%."""
    return pages.watch_health(
        _replay_listing_pages(spark, data_dir), new_scratch_path(spark, "health")
    )


def stream_link_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each link's discovery-to-fetch latency, and which links were not fetched."""
    search_pages = _replay_table(
        spark, data_dir, "search_pages", schema.SEARCH_PAGE_SCHEMA
    )
    return match_fetches(
        search_pages,
        _replay_listing_pages(spark, data_dir),
        new_scratch_path(spark, "matches"),
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, table_schema: str
) -> DataFrame:
    return replay_table(spark, DataFolder(spark, data_dir).path(table), table_schema)


def _replay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_table(spark, data_dir, "raw_listings", schema.RECORD_SCHEMA)


def _replay_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_table(spark, data_dir, "listing_pages", schema.LISTING_PAGE_SCHEMA)
