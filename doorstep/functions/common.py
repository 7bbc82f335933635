"""Column expressions shared across operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.schema import FIELDS, UNKNOWN

SECONDS_PER_DAY = 86_400

# Set explicitly so that stored digests stay comparable regardless of the session config.
_SKIP_NULLS = "map('ignoreNullFields', 'true')"


def or_unknown(name: str) -> Column:
    """Replace nulls in a categorical column with the ``UNKNOWN`` category."""
    return F.coalesce(name, F.lit(UNKNOWN)).alias(name)


def record_digest() -> Column:
    """Return the SHA-256 of the 20 listing fields, a 32-byte key that identifies a record.

    The fields are serialized to JSON first because Spark's built-in hashes skip nulls and cannot
    tell which field is missing. Adding zero normalizes -0.0 to 0.0, since they compare equal.
    """
    field_exprs = [
        f"{field.name} + 0 AS {field.name}" if field.dtype == "double" else field.name
        for field in FIELDS
    ]
    return F.expr(
        f"unhex(sha2(to_json(struct({', '.join(field_exprs)}), {_SKIP_NULLS}), 256))"
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))
