"""Data quality reports on the record store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.common import or_unknown, week_start
from doorstep.operators import cleaning
from doorstep.schema import CATEGORY_FIELDS, FIELD_NAMES

# Length of the trailing window used as the baseline for each day's fill rate.
FILL_BASELINE_DAYS = 7

# 2^15 HyperLogLog registers: at most 32 KB per daily sketch, with a standard error of 0.6%.
SKETCH_PRECISION = 15


def size_and_null_counts(columns: list[str]) -> list[Column]:
    """Return aggregates for ``row_count`` and each column's null count, aliased to its name."""
    null_counts = [F.expr(f"count(*) - count({name}) AS {name}") for name in columns]
    return [F.count("*").alias("row_count"), *null_counts]


def null_profile(listings: DataFrame) -> DataFrame:
    """Return each listing field's null count, along with the table's row and column counts."""
    fields = [name for name in FIELD_NAMES if name in listings.columns]
    return (
        listings.agg(*size_and_null_counts(fields))
        .unpivot("row_count", fields, "field_name", "null_count")
        .select(
            "field_name",
            "null_count",
            "row_count",
            F.lit(len(fields)).alias("column_count"),
        )
    )


def compute_cleaning_funnel(records: DataFrame) -> DataFrame:
    """Count stored rows by ingest date and cleaning outcome. Outcomes are mutually exclusive."""
    has_required_fields = cleaning.has_values(*cleaning.REQUIRED_FIELDS)
    stored_counts = records.groupBy("ingest_date").agg(
        F.count("*").alias("stored_rows")
    )
    outcome_counts = (
        cleaning.get_first_occurrences(records)
        .groupBy("ingest_date")
        .agg(
            F.count_if(~has_required_fields).alias("missing_required"),
            F.count_if(has_required_fields & ~cleaning.has_domestic_postcode()).alias(
                "bad_postcode"
            ),
            F.count_if(cleaning.is_valid_record()).alias("kept"),
        )
    )
    return (
        stored_counts.join(outcome_counts, "ingest_date", "left")
        .fillna(0)
        .withColumn(
            "repeats", F.expr("stored_rows - missing_required - bad_postcode - kept")
        )
        .select(
            "ingest_date",
            "stored_rows",
            "repeats",
            "missing_required",
            "bad_postcode",
            "kept",
        )
    )


def compute_daily_fill_rates(records: DataFrame) -> DataFrame:
    """Compute daily fill rates per field, flagging any below half the previous week's rate.

    Each record is reduced to a bitmask of its non-null fields before deduplication, which keeps
    rows narrow in the only large shuffle.
    """
    bitmask_sql = " + ".join(
        f"IF({name} IS NULL, 0, {1 << i})" for i, name in enumerate(FIELD_NAMES)
    )
    fill_counts = [
        F.expr(f"sum(getbit(bits, {i})) AS {name}")
        for i, name in enumerate(FIELD_NAMES)
    ]
    daily_counts = (
        records.selectExpr("record_id", "ingest_date", f"{bitmask_sql} AS bits")
        .distinct()
        .groupBy("ingest_date")
        .agg(F.count("*").alias("records"), *fill_counts)
        .unpivot(["ingest_date", "records"], FIELD_NAMES, "field_name", "filled")
    )
    field_window = Window.partitionBy("field_name").orderBy(F.unix_date("ingest_date"))
    prior_week = field_window.rangeBetween(-FILL_BASELINE_DAYS, -1)
    return daily_counts.select(
        "ingest_date",
        "field_name",
        "records",
        "filled",
        F.expr("filled / records AS fill_rate"),
        (F.sum("filled").over(prior_week) / F.sum("records").over(prior_week)).alias(
            "earlier_rate"
        ),
    ).withColumn("alert", F.expr("coalesce(fill_rate < earlier_rate / 2, false)"))


def unpivot_category_fields(listings: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the five category fields to ``field_name``/``field_value``, keeping ``id_cols``."""
    categories = listings.select(*id_cols, *map(or_unknown, CATEGORY_FIELDS))
    return categories.unpivot(
        list(id_cols), CATEGORY_FIELDS, "field_name", "field_value"
    )


def profile_category_values(records: DataFrame) -> DataFrame:
    """Return record and listing counts and first and last ingest dates per category value."""
    group_keys = ["field_name", "field_value"]
    combination_stats = records.groupBy(CATEGORY_FIELDS).agg(
        F.count_distinct("record_id").alias("records"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
    )
    value_stats = (
        unpivot_category_fields(combination_stats, "records", "first_date", "last_date")
        .groupBy(group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    listing_counts = (
        unpivot_category_fields(records.select("id", *CATEGORY_FIELDS).distinct(), "id")
        .groupBy(group_keys)
        .agg(F.count_distinct("id").alias("listings"))
    )
    return value_stats.join(listing_counts, group_keys).select(
        *group_keys, "records", "listings", "first_date", "last_date"
    )


def build_nightly_id_sketches(records: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HyperLogLog sketch of listing ids per ingest date."""
    return (
        records.where(F.isnotnull("id"))
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_listings_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings per night, per week and overall by merging nightly sketches."""
    period_sketches = sketches.withColumns(
        {
            "night": F.col("ingest_date"),
            "week": week_start("ingest_date"),
            "all": F.lit(None).cast("date"),
        }
    ).unpivot(sketches.columns, ["night", "week", "all"], "span", "period")
    return (
        period_sketches.groupBy("span", "period")
        .agg(
            F.coalesce("period", F.min("ingest_date")).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listings"),
        )
        .drop("period")
    )
