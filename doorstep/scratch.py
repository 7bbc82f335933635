"""Store intermediate results in the shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from doorstep.errors import UsageError
from doorstep.sources import filesystem
from doorstep.sources.stores import overwrite_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Only this process writes to this folder, so it is safe to delete during cleanup.
_PROCESS_FOLDER_NAME = f"doorstep-{uuid.uuid4().hex}"
_own_folders: set[str] = set()
_own_tables: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise UsageError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doorstep-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this process's subfolder of the shared folder and register it for cleanup."""
    folder = f"{shared_folder(spark)}/{_PROCESS_FOLDER_NAME}"
    _own_folders.add(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_table_name(purpose: str) -> str:
    """Generate a unique name for a scratch catalog table and register it for cleanup."""
    name = f"{purpose}_{uuid.uuid4().hex}"
    _own_tables.add(name)
    return name


def cleanup_scratch(spark: SparkSession) -> None:
    """Remove this process's scratch tables and folders. Call only once no result needs them."""
    while _own_tables:
        spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": _own_tables.pop()}
        )
    while _own_folders:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, _own_folders.pop())
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating lineage and preserving partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike a checkpoint, a table allows column pruning downstream, and gives the optimizer the
    actual size instead of an estimate whose error compounds from step to step.
    """
    return overwrite_table(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function that writes to a temporary folder, deleted on exit."""
    folder = new_scratch_path(spark, "interim")
    try:
        yield lambda rows: overwrite_table(rows, f"{folder}/step-{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get
