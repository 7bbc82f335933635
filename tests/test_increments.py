"""Tests that incremental tables compact small batches without rewriting large parts."""

from pathlib import Path

from pyspark.sql import functions as F

from doorstep.sources import increments
from doorstep.sources.increments import IncrementalTable
from tests.support import get_data_file_mtimes


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_compacts_small_batches_without_rewriting_large_part(spark, out, monkeypatch):
    monkeypatch.setattr(increments, "MAX_PARTS", 3)
    table = IncrementalTable(spark, out, "id bigint, n bigint", add_up)
    assert table.read().count() == 0
    table.add(spark.range(100).selectExpr("id", "1L AS n"))
    large_part_mtimes = get_data_file_mtimes(out)
    for _ in range(9):
        table.add(spark.range(2).selectExpr("id", "1L AS n"))
    assert dict(table.read().collect()) == dict.fromkeys(range(100), 1) | {0: 10, 1: 10}
    assert large_part_mtimes.items() < get_data_file_mtimes(out).items()
    assert table.batches() == 10 and len(list(Path(out, "parts").iterdir())) <= 5


def test_write_amplification_is_bounded_over_thousands_of_batches():
    parts, rows_written = [], 0
    for _ in range(4_096):
        parts_to_keep, parts_to_compact = increments._split_parts_for_compaction(parts)
        parts = [
            *parts_to_keep,
            {"rows": 1 + sum(part["rows"] for part in parts_to_compact)},
        ]
        rows_written += parts[-1]["rows"]
        assert len(parts) <= increments.MAX_PARTS
    assert rows_written < 12 * 4_096
