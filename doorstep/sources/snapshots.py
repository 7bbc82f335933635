"""Atomically replace a table or model so that it stays readable throughout.

Snapshots alternate between two folders. A new snapshot is written to the inactive folder and is
committed by writing its version metadata file last. An interrupted write leaves the previous
snapshot current. Only one writer at a time is supported.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.sources import filesystem
from doorstep.sources.stores import create_empty_df

SLOTS = ("even", "odd")
VERSION_METADATA_FILE = "_version.json"


@dataclass(frozen=True)
class Snapshot:
    """A committed version, with writer-supplied metadata in ``notes``."""

    folder: str
    version: int
    notes: dict[str, Any]


def get_current_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the latest committed snapshot under ``path``, or None if there is none."""
    snapshots = filter(None, (_read_slot(spark, f"{path}/{slot}") for slot in SLOTS))
    return max(snapshots, key=lambda snapshot: snapshot.version, default=None)


def get_current_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the current snapshot's metadata, or an empty dict if there is no snapshot."""
    snapshot = get_current_snapshot(spark, path)
    return snapshot.notes if snapshot else {}


def publish_snapshot(
    spark: SparkSession, path: str, write_fn: Callable[[str], None], **notes: Any
) -> None:
    """Call ``write_fn`` on the inactive folder, then commit it as the current snapshot."""
    previous = get_current_snapshot(spark, path)
    version = previous.version + 1 if previous else 0
    folder = f"{path}/{SLOTS[version % len(SLOTS)]}"
    write_fn(folder)
    metadata_json = json.dumps({"version": version, "notes": notes}, indent=2)
    filesystem.write_text(spark, f"{folder}/{VERSION_METADATA_FILE}", metadata_json)


def publish_metadata(spark: SparkSession, path: str, **notes: Any) -> None:
    """Publish a metadata-only snapshot."""
    publish_snapshot(spark, path, lambda _: None, **notes)


def publish_table(df: DataFrame, path: str, **notes: Any) -> None:
    """Publish ``df`` as the next snapshot. It may be derived from the current one."""
    publish_snapshot(
        df.sparkSession,
        path,
        lambda folder: df.write.parquet(folder, "overwrite"),
        **notes,
    )


def read_published_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table's current snapshot, or return an empty DataFrame if there is none."""
    snapshot = get_current_snapshot(spark, path)
    if snapshot is None:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(snapshot.folder)


def _read_slot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the snapshot in ``folder``, or None if uncommitted (metadata missing or truncated)."""
    metadata_path = f"{folder}/{VERSION_METADATA_FILE}"
    if not filesystem.exists(spark, metadata_path):
        return None
    try:
        return Snapshot(
            folder, **json.loads(filesystem.read_text(spark, metadata_path))
        )
    except json.JSONDecodeError:
        return None
