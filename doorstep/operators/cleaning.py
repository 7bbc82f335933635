"""Cleaning rules for listing records: deduplication, validation and filling missing values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.schema import FIELD_NAMES, BOOLEAN_FIELDS, LISTING_SCHEMA

CLEAN_SCHEMA = LISTING_SCHEMA.replace("boolean", "int")

# The price model cannot use a listing that is missing any of these.
REQUIRED_FIELDS = ("price", "area", "bedrooms")

# Defaults for missing values. Missing boolean fields also default to 0.
FILL_VALUES = {
    "kitchen": "NO_INFO",
    "frontages": 0.0,
    "garden_surface": 0.0,
    "terrace_surface": 0.0,
    "state_of_building": "NO_INFO",
    "cadastral_income": 0.0,
    "plot_surface": 0.0,
}


def has_values(*columns: str) -> Column:
    """Check that all of the given columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def has_foreign_postcode() -> Column:
    """Check whether the postcode contains an ASCII letter, which domestic postcodes never do."""
    return F.col("postal_code").rlike("[A-Za-z]")


def has_domestic_postcode() -> Column:
    """Check that the postcode is non-null and not foreign."""
    return F.isnotnull("postal_code") & ~has_foreign_postcode()


def is_valid_record(postcode_required: bool = True) -> Column:
    """Check whether a record passes validation. The result is never null."""
    has_valid_postcode = has_domestic_postcode()
    if not postcode_required:
        has_valid_postcode |= F.isnull("postal_code")
    return has_values(*REQUIRED_FIELDS) & has_valid_postcode


def deduplicate_listings(records: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate on the listing fields present, keeping the minimum ``key`` if given."""
    fields = [name for name in FIELD_NAMES if name in records.columns]
    if key is None:
        return records.select(fields).distinct()
    return records.groupBy(fields).agg(F.min(key).alias(key)).select(key, *fields)


def fill_missing_values(listings: DataFrame) -> DataFrame:
    """Convert booleans to 1 or 0 and fill nulls with defaults, skipping absent columns."""
    exprs = {name: F.expr(f"IF({name}, 1, 0)") for name in BOOLEAN_FIELDS}
    exprs |= {
        name: F.coalesce(name, F.lit(value)) for name, value in FILL_VALUES.items()
    }
    columns = set(listings.columns)
    return listings.withColumns(
        {name: expr for name, expr in exprs.items() if name in columns}
    )


def clean(
    records: DataFrame, key: str | None = None, postcode_required: bool = True
) -> DataFrame:
    """Drop invalid records, deduplicate, and fill missing values.

    Deduplication runs before filling, so records that differ only in false versus null are both
    kept. The filter is pushed down to the scan, and partial aggregation precedes the only shuffle.
    """
    return fill_missing_values(
        deduplicate_listings(records.where(is_valid_record(postcode_required)), key)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records, unmodified, with all rejection ``reasons``."""
    checks = {f"no_{name}": F.isnull(name) for name in REQUIRED_FIELDS}
    checks |= {
        "no_postcode": F.isnull("postal_code"),
        "letter_in_postcode": has_foreign_postcode(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(failed, reason) for reason, failed in checks.items()]
    )
    rejected = deduplicate_listings(records.where(~is_valid_record()), "record_id")
    return rejected.select("record_id", reasons.alias("reasons"), *FIELD_NAMES)


def get_unpriced_records(records: DataFrame) -> DataFrame:
    """Return otherwise valid records with no price, deduplicated and filled as in ``clean``."""
    condition = (
        F.isnull("price") & has_values("area", "bedrooms") & has_domestic_postcode()
    )
    return fill_missing_values(
        deduplicate_listings(records.where(condition), "record_id")
    )


def get_first_occurrences(records: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the minimum record_id and its ingest_date."""
    return records.groupBy(FIELD_NAMES).agg(
        F.min("record_id").alias("record_id"),
        F.min_by("ingest_date", "record_id").alias("ingest_date"),
    )


def compact_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, adding the occurrence count and the first and last ingest dates."""
    aggs = {
        "record_id": F.min("record_id"),
        "copies": F.count("*"),
        "first_date": F.min("ingest_date"),
        "last_date": F.max("ingest_date"),
    }
    compacted = records.groupBy(FIELD_NAMES).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return compacted.select(*aggs, *FIELD_NAMES)
