"""Track listing changes over time from nightly captures.

Records are ordered by capture time, even if they were ingested late.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.sequences import (
    NearestNonNull,
    Sequences,
    RunningSum,
    get_latest_rows,
)
from doorstep.operators.skew import reduce_by_key
from doorstep.schema import FIELD_NAMES, LISTING_SCHEMA

CAPTURE_ORDER = ["scraped_at", "record_id"]

STATE_SCHEMA = (
    "record_id bigint, scraped_at timestamp, first_seen timestamp, records bigint, "
    + LISTING_SCHEMA
)
_STATE_COLUMNS = ["record_id", "scraped_at", "first_seen", "records", *FIELD_NAMES]


def filter_priced_captures(records: DataFrame) -> DataFrame:
    """Return captures with a non-null listing id and a positive asking price."""
    return records.where("id IS NOT NULL AND price > 0").select(
        "id", *CAPTURE_ORDER, "price"
    )


def detect_price_changes(records: DataFrame) -> DataFrame:
    """Return one row per capture whose price differs from the listing's previous price."""
    return (
        Sequences.of(filter_priced_captures(records), ["id"], CAPTURE_ORDER)
        .look(old_price=NearestNonNull("price"))
        .rows()
        .where("price != old_price")
        .selectExpr(
            "record_id",
            "id",
            "scraped_at",
            "old_price",
            "price AS new_price",
            "(price - old_price) / old_price AS change_rate",
        )
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of identical captures of a listing."""
    captures = records.where(F.isnotnull("id")).select(
        "id", *CAPTURE_ORDER, _listing_struct()
    )
    version_starts = (
        Sequences.of(captures, ["id"], CAPTURE_ORDER)
        .look(
            before=NearestNonNull("listing"), captures_left=RunningSum("1", later=True)
        )
        .where("NOT listing <=> before")
        .look(
            earlier_versions=RunningSum("1"),
            successor=NearestNonNull("struct(scraped_at, captures_left)", later=True),
        )
    )
    return version_starts.rows().selectExpr(
        "CAST(earlier_versions + 1 AS INT) AS version_no",
        "scraped_at AS valid_from",
        "successor.scraped_at AS valid_to",
        "captures_left - coalesce(successor.captures_left, -1) AS records",
        "listing.*",
    )


def count_daily_changes(records: DataFrame) -> DataFrame:
    """Count new, changed, unchanged and last-seen listings per ingest date.

    Each listing is first reduced to one row per date, so the number of dates bounds its window.
    """
    daily_keys = ["id", "ingest_date"]
    captures = records.where(F.isnotnull("id")).select(
        *daily_keys, *CAPTURE_ORDER, _listing_struct()
    )
    states = reduce_by_key(
        captures, ["id"], lambda df: get_latest_rows(df, daily_keys, CAPTURE_ORDER)
    )
    listing_window = Window.partitionBy("id").orderBy("ingest_date")
    compared = states.select(
        "ingest_date",
        (F.col("listing") == F.lag("listing").over(listing_window)).alias("same"),
        F.lead("ingest_date").over(listing_window).alias("next_seen"),
    )
    return compared.groupBy("ingest_date").agg(
        F.count("*").alias("listings"),
        F.count_if(F.isnull("same")).alias("n_new"),
        F.count_if(~F.col("same")).alias("n_changed"),
        F.count_if("same").alias("n_unchanged"),
        F.count_if(F.isnull("next_seen")).alias("n_last_seen"),
    )


def to_listing_states(records: DataFrame) -> DataFrame:
    """Convert each record to a single-record listing state. The input must be deduplicated."""
    initial_state = {
        "first_seen": F.col("scraped_at"),
        "records": F.lit(1).cast("bigint"),
    }
    return records.withColumns(initial_state).select(_STATE_COLUMNS)


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states into the latest state per listing. The states must cover disjoint records."""
    return reduce_by_key(states, ["id"], _get_latest_states)


def _get_latest_states(states: DataFrame) -> DataFrame:
    merged = states.groupBy("id").agg(
        F.max(F.struct(*CAPTURE_ORDER, *FIELD_NAMES)).alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.sum("records").alias("records"),
    )
    return merged.select("last.*", "first_seen", "records").select(_STATE_COLUMNS)


def _listing_struct() -> Column:
    """Pack the 20 listing fields into a struct for null-safe comparison."""
    return F.struct(*FIELD_NAMES).alias("listing")
