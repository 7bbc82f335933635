"""Batch jobs for the house and apartment CSV files."""

import datetime
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from doorstep.errors import InputError
from doorstep.operators import csv_records
from doorstep.operators.sequences import SLICE, Slices, RunningSum
from doorstep.schema import CSV_LINE_SCHEMA
from doorstep.sources import catalog, filesystem
from doorstep.sources.csv_files import overwrite_csv
from doorstep.sources.stores import (
    append_rows,
    collect_distinct_dates,
    read_store,
    overwrite_table,
)

log = logging.getLogger(__name__)


def import_file(
    spark: SparkSession, csv_file: str, lines_path: str, ingest_date: datetime.date
) -> None:
    """Load new lines from an append-only CSV file into its line table under ``ingest_date``.

    ``line_id`` is the line number in the file. Each file block is numbered by a separate task.
    """
    if not filesystem.exists(spark, csv_file) or filesystem.is_folder(spark, csv_file):
        raise InputError(f"{csv_file} is not a file; line numbers need a single one.")
    raw_df = spark.read.text(csv_file).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias(SLICE),
        F.monotonically_increasing_id().alias("read_order"),
    )
    with_offsets = Slices(raw_df).look(
        ["file"], ["read_order"], lines_before=RunningSum("1")
    )
    numbered_df = with_offsets.rows.select(
        F.expr("lines_before + 1 AS line_id"),
        F.lit(ingest_date).alias("ingest_date"),
        "line",
    )
    existing_df = read_store(spark, lines_path, CSV_LINE_SCHEMA)
    append_rows(numbered_df.join(existing_df, "line_id", "left_anti"), lines_path)


def combine_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/combined`` with all records as one CSV, then read it back and return it.

    Malformed lines are written to ``<output>/quarantine``.
    """
    overwrite_table(csv_records.malformed_lines(lines_df), f"{output}/quarantine")
    return overwrite_csv(csv_records.text_records(lines_df), f"{output}/combined")


def load_table(lines_df: DataFrame, table_name: str, path: str) -> dict[str, int]:
    """Append lines not yet in the table as typed rows, partitioned by ``ingest_date``.

    The table is created at ``path`` if it does not exist. Returns the number of unparseable
    values per field among the appended rows.
    """
    spark = lines_df.sparkSession
    catalog.ensure_table(
        spark, table_name, path, csv_records.TYPED_SCHEMA, partition_by="ingest_date"
    )
    table_df = catalog.read_table(spark, table_name)
    existing_df = table_df.where(
        F.col("ingest_date").isin(collect_distinct_dates(lines_df, "ingest_date"))
    )
    new_df = csv_records.checked_records(
        lines_df.join(existing_df, csv_records.LINE_KEY, "left_anti")
    )

    observation = Observation()
    checked_fields = new_df.select("unreadable.*").columns
    error_counts = [
        F.count_if(f"unreadable.{field}").alias(field) for field in checked_fields
    ]
    rebalanced_df = new_df.hint("rebalance", "ingest_date").observe(
        observation, *error_counts
    )
    catalog.append_to_table(rebalanced_df, table_name)
    log.info("Unreadable values per field: %s", observation.get)
    return observation.get
