"""Queries on listing history: versions, price changes and relistings under a new id."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.loading import merge_current
from doorstep.operators import history, identity
from doorstep.scratch import new_scratch_path
from doorstep.sources.stores import overwrite_table
from doorstep.sources.tables import DataFolder


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the store's nightly records in batches and return each listing's latest state."""
    return merge_current(
        DataFolder(spark, data_dir).records(), new_scratch_path(spark, "current")
    )


def listing_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table: one row per listing version, with its validity interval."""
    versions = history.build_version_history(DataFolder(spark, data_dir).records())
    return overwrite_table(versions, new_scratch_path(spark, "history"))


def nightly_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that were new, changed, unchanged or last seen on each date."""
    return history.count_daily_changes(DataFolder(spark, data_dir).records())


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a listing's asking price."""
    return history.detect_price_changes(DataFolder(spark, data_dir).records())


def property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listing ids that refer to the same property."""
    return identity.resolve_property_groups(DataFolder(spark, data_dir).records())
