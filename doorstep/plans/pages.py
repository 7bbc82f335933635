"""Queries that extract links and records from fetched pages and monitor extraction quality."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.cleaning import clean_pages
from doorstep.operators import extraction, links, page_audit
from doorstep.scratch import new_scratch_path
from doorstep.sources.stores import overwrite_table
from doorstep.sources.tables import DataFolder


def search_page_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List seed URLs by crawl date and category, flagging those not yet fetched successfully."""
    return links.seed_status(DataFolder(spark, data_dir).search_pages())


def page_anchor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all link targets from arbitrary web pages, in document order."""
    return links.anchor_links(
        DataFolder(spark, data_dir).web_pages().select("page_id", "html")
    )


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each search page's links to listings in the category being crawled."""
    return links.listing_links(DataFolder(spark, data_dir).search_pages())


def listing_script_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing page's embedded payload for storage and parsing without the HTML."""
    return extraction.extract_script_payloads(
        DataFolder(spark, data_dir).listing_pages()
    )


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each listing page's extraction outcome: success or the failure reason."""
    parsed = extraction.parse_pages(DataFolder(spark, data_dir).listing_pages())
    outcomes = parsed.select("page_id", "crawl_date", "category", "url", "outcome")
    return overwrite_table(outcomes, new_scratch_path(spark, "outcomes"))


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed record with the 20 listing fields from each valid listing page."""
    return extraction.extract_listings(DataFolder(spark, data_dir).listing_pages())


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed listing pages by crawl date, category and reason."""
    return page_audit.count_outcomes(DataFolder(spark, data_dir).listing_pages())


def pages_to_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table directly from all stored listing pages."""
    pages = DataFolder(spark, data_dir).listing_pages()
    return clean_pages(pages, new_scratch_path(spark, "clean")).table


def data_script_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data script positions per crawl date to detect when the fixed position is outdated."""
    return page_audit.count_data_script_positions(
        DataFolder(spark, data_dir).listing_pages()
    )


def recover_shifted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records that were missed because the data script was not at its expected position."""
    return extraction.recover_shifted_listings(
        DataFolder(spark, data_dir).listing_pages()
    )


def json_field_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why extracted fields are null: missing, null, zero or false, or of the wrong type."""
    return page_audit.count_field_states(DataFolder(spark, data_dir).listing_pages())


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every path and type in the embedded JSON to detect schema drift on the site."""
    return page_audit.profile_json_paths(DataFolder(spark, data_dir).listing_pages())
