"""Streaming jobs for listing records and CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.jobs.loading import append_unseen
from doorstep.operators import cleaning, csv_records
from doorstep.operators.history import filter_priced_captures
from doorstep.schema import LISTING_SCHEMA
from doorstep.sources.digest_index import with_digest
from doorstep.sources.increments import IncrementalTable
from doorstep.sources.stores import read_store, replace_partition
from doorstep.streaming.arrivals import drain

_CAPTURE_TYPE = "struct<scraped_at: timestamp, record_id: bigint, price: double>"
_PRICE_STATE_SCHEMA = f"id bigint, first {_CAPTURE_TYPE}, last {_CAPTURE_TYPE}, min_price double, max_price double"


def ingest(
    records: DataFrame, output: str, checkpoint_path: str | None = None
) -> DataFrame:
    """Append incoming records to ``<output>/store``, skipping duplicates, and return the store.

    Multiple streams can write to the same store, one at a time, each with its own
    ``checkpoint_path``.
    """
    store_path = f"{output}/store"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_unseen(with_digest(cleaning.deduplicate_listings(batch_df)), store_path)

    drain(records, checkpoint_path or f"{output}/progress", process_batch)
    return read_store(records.sparkSession, store_path, LISTING_SCHEMA)


def clean_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append new, valid records from CSV lines to ``<output>/clean`` and return the table.

    Malformed lines go to ``<output>/quarantine``. The digest is computed before missing values
    are filled, because deduplication compares the original values.
    """
    clean_path = f"{output}/clean"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        malformed_df = csv_records.malformed_lines(batch_df)
        replace_partition(malformed_df, f"{output}/quarantine", "batch", batch_id)
        valid_df = csv_records.typed_records(batch_df).where(cleaning.is_valid_record())
        append_unseen(
            cleaning.fill_missing_values(
                with_digest(cleaning.deduplicate_listings(valid_df))
            ),
            clean_path,
        )

    drain(lines, f"{output}/progress", process_batch)
    return read_store(lines.sparkSession, clean_path, cleaning.CLEAN_SCHEMA)


def track_prices(records: DataFrame, output: str) -> DataFrame:
    """Maintain each listing's first, last, minimum and maximum price in ``<output>/prices``.

    All four are min or max aggregates, so duplicate and out-of-order rows do not affect the result.
    Returns the final state of the table.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _open_price_table(batch_df.sparkSession, output).add(batch_df)

    capture_expr = "struct(scraped_at, record_id, price)"
    states = filter_priced_captures(records).selectExpr(
        "id",
        f"{capture_expr} AS first",
        f"{capture_expr} AS last",
        "price AS min_price",
        "price AS max_price",
    )
    drain(states, f"{output}/progress", process_batch)
    return read_prices(records.sparkSession, output)


def read_prices(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by ``track_prices``, as of its last completed batch."""
    states = _open_price_table(spark, output).read()
    return states.selectExpr(
        "id",
        "first.price AS first_price",
        "first.scraped_at AS first_seen",
        "last.price AS last_price",
        "last.scraped_at AS last_seen",
        "min_price",
        "max_price",
        "last.price < first.price AS reduced",
    )


def _open_price_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output}/prices", _PRICE_STATE_SCHEMA, _merge_prices
    )


def _merge_prices(states: DataFrame) -> DataFrame:
    return states.groupBy("id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
