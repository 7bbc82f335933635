"""Helpers for choosing task counts from data volume and cluster configuration."""

import math

from pyspark.sql import DataFrame, SparkSession

# Maximum number of rows that one task should sort or hold in memory.
MAX_ROWS_PER_TASK = 2_000_000

# The equivalent limit for full listing records, which take several hundred bytes each.
RECORDS_PER_TASK = 400_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def count_scan_tasks(table: DataFrame) -> int:
    """Return the number of scan tasks planned for a stored table, without reading its data."""
    return table.rdd.getNumPartitions()


def clamp_task_count(rows: int, target_tasks: int, min_rows_per_task: int) -> int:
    """Return ``target_tasks``, lowered to avoid tiny tasks or raised to avoid oversized ones."""
    capped_tasks = min(target_tasks, math.ceil(rows / min_rows_per_task))
    return max(1, capped_tasks, math.ceil(rows / MAX_ROWS_PER_TASK))


def estimate_record_tasks(spark: SparkSession, records: int) -> int:
    """Return a task count that uses all cores and keeps tasks within ``RECORDS_PER_TASK``."""
    return max(get_parallelism(spark), math.ceil(records / RECORDS_PER_TASK))
