"""Queries that join search page links to their fetched listing pages."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs import cleaning, crawling, ledger
from doorstep.operators import crawl
from doorstep.scratch import new_scratch_path
from doorstep.sources.csv_files import read_csv_text
from doorstep.sources.tables import DataFolder


def crawl_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the house store from all crawls: one record per link whose page has valid JSON."""
    return _crawl_category(spark, data_dir, "house")


def crawl_apartments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the apartment store from all crawls: one record per link with property data."""
    return _crawl_category(spark, data_dir, "apartment")


def crawl_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both nightly crawls' failure logs: each link that produced no record, and why."""
    output_path = new_scratch_path(spark, "crawl")
    crawling.crawl(*_read_page_tables(spark, data_dir), output_path)
    house_failures = crawling.read_failure_log(spark, output_path, "house")
    return house_failures.unionByName(
        crawling.read_failure_log(spark, output_path, "apartment")
    )


def standalone_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-off crawl of both categories and return the combined CSV output."""
    return crawling.crawl_to_csv(
        *_read_page_tables(spark, data_dir), new_scratch_path(spark, "crawl-csv")
    )


def standalone_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-off crawl and clean its combined CSV with the standard export cleaning job."""
    output_path = new_scratch_path(spark, "crawl-csv")
    crawling.crawl_to_csv(*_read_page_tables(spark, data_dir), output_path)
    combined = read_csv_text(spark, f"{output_path}/combined", multiline=True)
    return cleaning.clean_text_export(combined, f"{output_path}/cleaned").table


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the linked listings that were new, fetched and extracted on each crawl date."""
    return crawl.coverage(*_read_page_tables(spark, data_dir))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked URLs that the next crawl should retry."""
    return crawl.refetch_queue(*_read_page_tables(spark, data_dir))


def resume_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each crawl date in order into an empty store and return the load ledger."""
    return ledger.load_crawl(
        *_read_page_tables(spark, data_dir), new_scratch_path(spark, "load")
    )


def _read_page_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.search_pages(), data.listing_pages()


def _crawl_category(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    output_path = new_scratch_path(spark, "crawl")
    crawling.crawl(*_read_page_tables(spark, data_dir), output_path, [category])
    return crawling.read_crawl_store(spark, output_path, category)
