"""Read the input tables with their declared schemas."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep import schema, sizing
from doorstep.errors import InputError
from doorstep.functions.common import record_digest
from doorstep.session import allow_duplicate_json_keys
from doorstep.sources import csv_files

_NO_FILES_ERROR = "UNABLE_TO_INFER_SCHEMA"


def read_validated_parquet(
    spark: SparkSession, path: str, table_schema: str
) -> DataFrame:
    """Read Parquet with a declared schema, checking one file for the required columns.

    Spark reads missing columns as null, so the wrong table could be mistaken for an empty one.
    Only listing fields are optional, since older files may predate the crawling of a field.
    """
    df = spark.read.schema(table_schema).parquet(path)
    stored_cols = _read_stored_columns(spark, path)
    missing_cols = [
        name for name in df.columns if name not in stored_cols + schema.FIELD_NAMES
    ]
    if stored_cols and missing_cols:
        raise InputError(
            f"The table at {path} lacks the columns {', '.join(missing_cols)}."
        )
    return df


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the record store, which has one row per scrape of a listing."""
    return read_validated_parquet(spark, path, schema.RECORD_SCHEMA)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``record_id`` and the listing fields from any listing table, whichever job wrote it.

    If the table has no ``record_id``, one is derived from each row's content.
    """
    stored_cols = _read_stored_columns(spark, path)
    if stored_cols and not set(stored_cols) & set(schema.FIELD_NAMES):
        raise InputError(f"The table at {path} has none of the listing fields.")
    if "record_id" in stored_cols:
        return spark.read.schema(f"record_id bigint, {schema.LISTING_SCHEMA}").parquet(
            path
        )
    return with_record_id(spark.read.schema(schema.LISTING_SCHEMA).parquet(path))


def with_record_id(listings: DataFrame) -> DataFrame:
    """Add ``record_id`` as a hash of the listing fields, unless the column already exists."""
    if "record_id" in listings.columns:
        return listings
    return listings.withColumn("record_id", F.xxhash64(record_digest()))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with any subset of the listing fields. Missing columns are not added."""
    return spark.read.parquet(path)


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read search result pages, one row per fetch."""
    return read_text_table(spark, path, schema.SEARCH_PAGE_SCHEMA)


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read listing pages, one row per fetch."""
    return read_text_table(spark, path, schema.LISTING_PAGE_SCHEMA)


def read_web_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from any site. They have no crawl metadata, so ``status`` is set to 200."""
    return read_text_table(spark, path, schema.WEB_PAGE_SCHEMA).withColumn(
        "status", F.lit(200)
    )


def read_category_lines(spark: SparkSession, **paths: str) -> DataFrame:
    """Read and union the CSV lines of the given categories, adding a ``category`` column."""
    lines_by_category = {name: read_lines(spark, path) for name, path in paths.items()}
    return union_labelled("category", **lines_by_category)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a category's CSV lines from raw CSV text, its crawl store or a Parquet line table."""
    lines = csv_files.read_csv_lines(spark, path)
    if lines.inputFiles():
        return lines
    if "crawl_date" in _read_stored_columns(spark, path):
        return csv_files.to_csv_lines(read_listings(spark, path), night="crawl_date")
    return read_text_table(spark, path, schema.CSV_LINE_SCHEMA)


def filter_by_crawl_dates(
    pages: DataFrame, crawl_dates: Sequence[datetime.date]
) -> DataFrame:
    """Filter pages to the given crawl dates, or return all pages if no dates are given."""
    return pages.where(F.col("crawl_date").isin(*crawl_dates)) if crawl_dates else pages


def union_labelled(label_col: str, **parts: DataFrame) -> DataFrame:
    """Union the named DataFrames, recording each row's source name in ``label_col``.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in parts.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def read_text_table(spark: SparkSession, path: str, table_schema: str) -> DataFrame:
    """Read pages or lines, repartitioning by the first column if needed to parallelize parsing."""
    df = read_validated_parquet(spark, path, table_schema)
    return spread(df, df.columns[0])


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by ``key`` if its scan would use at most half of the cores.

    Text compresses so well that a table too small to split can still be expensive to parse.
    Larger tables are parsed in their scan tasks, without a shuffle.
    """
    parallelism = sizing.get_parallelism(df.sparkSession)
    return (
        df
        if 2 * sizing.count_scan_tasks(df) > parallelism
        else df.repartition(parallelism, key)
    )


def _read_stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from one of the table's files, or an empty list if it has none."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == _NO_FILES_ERROR:
            return []
        raise


@dataclass(frozen=True)
class DataFolder:
    """A folder that holds each input table as ``<name>.parquet``.

    This is the entry point for named queries, which can run in any session, so creating an
    instance also allows duplicate JSON keys in that session, as page parsing requires.
    """

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        allow_duplicate_json_keys(self.spark)

    def path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}.parquet"

    def records(self) -> DataFrame:
        return read_records(self.spark, self.path("raw_listings"))

    def archive(self) -> DataFrame:
        return read_export(self.spark, self.path("archive_listings"))

    def search_pages(self) -> DataFrame:
        return read_search_pages(self.spark, self.path("search_pages"))

    def listing_pages(self) -> DataFrame:
        return read_listing_pages(self.spark, self.path("listing_pages"))

    def web_pages(self) -> DataFrame:
        return read_web_pages(self.spark, self.path("pages"))

    def category_lines(self) -> DataFrame:
        paths = {name: self.path(f"{name}_csv") for name in schema.CRAWL_CATEGORIES}
        return read_category_lines(self.spark, **paths)
