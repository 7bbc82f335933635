"""Spark session setup and configuration shared by jobs and tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep the last value of a duplicate JSON key. Spark offers this only as a session setting.
DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    DUPLICATE_JSON_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size and shuffle partitions are left to spark-submit."""
    builder = SparkSession.builder.appName("doorstep").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys so that an externally created session can parse listing pages."""
    spark.conf.set(DUPLICATE_JSON_KEYS_SETTING, "true")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting for which Spark has no per-operation option."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        # An identical previous value may be another thread's override, so do not restore it.
        elif previous_value != str(value):
            spark.conf.set(name, previous_value)
