"""Read and write Parquet stores. Writes never commit files left over from an interrupted job."""

import datetime
import re
import secrets
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.sources import filesystem


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune downstream operations."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python worker is needed."""
    if not rows:
        return create_empty_df(spark, schema)
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), struct.names), struct
    )


def read_store(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``path`` in ``schema`` column order, or return an empty DataFrame if it is missing."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def get_file_versions(table: DataFrame) -> dict[str, str]:
    """Map each input file of ``table`` to a version built from its size and modification time."""
    paths = [_escape_glob(unquote(uri)) for uri in table.inputFiles()]
    if not paths:
        return {}
    files_df = table.sparkSession.read.format("binaryFile").load(paths)
    version = F.concat_ws(" ", "length", F.unix_millis("modificationTime"))
    return dict(files_df.select("path", version).collect())


def read_files(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet files or folders, or return an empty DataFrame if there are none."""
    escaped_paths = sorted(map(_escape_glob, paths))
    return (
        spark.read.schema(schema).parquet(*escaped_paths)
        if escaped_paths
        else create_empty_df(spark, schema)
    )


def collect_distinct_dates(rows: DataFrame, night: str) -> list[datetime.date]:
    """Return a column's sorted distinct dates. Their low cardinality makes collecting safe."""
    return sorted(row[0] for row in rows.select(night).distinct().collect())


def new_job_attempt_setting() -> tuple[str, int]:
    """Return a Hadoop setting (name, value) that makes an append commit only its own files.

    A killed job leaves the files of its finished tasks in ``_temporary/<attempt>``. The attempt
    id defaults to 0, so the next append would otherwise commit them along with its own.
    """
    return "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)


def append_rows(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``rows`` to the table at ``path``."""
    rows.write.option(*new_job_attempt_setting()).parquet(
        path, mode="append", partitionBy=partition_by
    )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads from it."""
    filesystem.check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partition(
    rows: DataFrame, path: str, partition_col: str, value: datetime.date | int
) -> None:
    """Overwrite a single partition with ``rows``, even if ``rows`` is empty."""
    rows.drop(partition_col).write.parquet(
        f"{path}/{partition_col}={value}", mode="overwrite"
    )


def overwrite_date_partitions(
    rows: DataFrame, path: str, night: str, *subpartition_cols: str
) -> set[datetime.date]:
    """Overwrite only the partitions present in ``rows`` and return their dates.

    The table is partitioned by the date column ``night``, then by ``subpartition_cols``. Rows are
    rebalanced by date so that a small partition yields one file and a large one uses many tasks.
    """
    observation = Observation()
    dates_metric = F.array_join(F.collect_set(F.col(night).cast("string")), " ").alias(
        "nights"
    )
    writer = rows.hint("rebalance", night).observe(observation, dates_metric).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", [night, *subpartition_cols]
    )
    return set(map(datetime.date.fromisoformat, observation.get["nights"].split()))


def overwrite_listed_partitions(
    rows: DataFrame, path: str, night: str, nights: Iterable[datetime.date]
) -> None:
    """Overwrite the date partitions in ``rows`` and truncate any others listed in ``nights``."""
    for empty_date in set(nights) - overwrite_date_partitions(rows, path, night):
        if filesystem.exists(rows.sparkSession, f"{path}/{night}={empty_date}"):
            replace_partition(rows.limit(0), path, night, empty_date)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
