"""Queries that clean, compact and profile the record store."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs.cleaning import clean_export, clean_store
from doorstep.jobs.loading import sketch_nights
from doorstep.operators import cleaning, profiling
from doorstep.schema import FIELD_NAMES
from doorstep.scratch import new_scratch_path
from doorstep.sources import catalog
from doorstep.sources.stores import overwrite_table
from doorstep.sources.tables import DataFolder, union_labelled

STORE_NAME = "stored_listings"


def preview_listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the store as a temp view and read its first five records through the catalog."""
    DataFolder(spark, data_dir).records().createOrReplaceTempView(STORE_NAME)
    return catalog.preview(spark, STORE_NAME, key="record_id").select(
        "record_id", *FIELD_NAMES
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table used to train the price model."""
    return clean_store(
        DataFolder(spark, data_dir).records(), new_scratch_path(spark, "clean")
    ).table


def clean_archive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a legacy export that is missing some columns and return the CSV output."""
    return clean_export(
        DataFolder(spark, data_dir).archive(), new_scratch_path(spark, "clean-csv")
    ).table


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of records dropped by cleaning, with all rejection reasons."""
    rejected = cleaning.get_rejected_records(DataFolder(spark, data_dir).records())
    return overwrite_table(rejected, new_scratch_path(spark, "rejected"))


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store, recording how often and when each record was ingested."""
    compacted = cleaning.compact_records(DataFolder(spark, data_dir).records())
    return overwrite_table(compacted, new_scratch_path(spark, "compacted"))


def union_archive_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the store and the legacy export by column name."""
    data = DataFolder(spark, data_dir)
    combined = union_labelled("origin", store=data.records(), archive=data.archive())
    return overwrite_table(
        combined.select("origin", *FIELD_NAMES), new_scratch_path(spark, "combined")
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts per field and the table's dimensions, before and after cleaning."""
    records = DataFolder(spark, data_dir).records()
    raw_profile, clean_profile = map(
        profiling.null_profile, (records, cleaning.clean(records))
    )
    return union_labelled("stage", raw=raw_profile, clean=clean_profile)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ingest date by outcome: duplicate, incomplete, invalid postcode or kept."""
    return profiling.compute_cleaning_funnel(DataFolder(spark, data_dir).records())


def nightly_field_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates per ingest date and field, flagging sudden drops."""
    return profiling.compute_daily_fill_rates(DataFolder(spark, data_dir).records())


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category value's frequency and its first and last ingest dates."""
    return profiling.profile_category_values(DataFolder(spark, data_dir).records())


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per night, per week and overall from stored HLL sketches."""
    sketches = sketch_nights(
        DataFolder(spark, data_dir).records(), new_scratch_path(spark, "sketches")
    )
    return profiling.estimate_distinct_listings_by_period(sketches)
