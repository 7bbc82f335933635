"""Tests for the Bloom filter built by merging per-task filters."""

import numpy as np

from doorstep.llm import key_filter
from doorstep.llm.key_filter import KeyFilter


def test_merged_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "MAX_CELLS", 4 * key_filter.STRIPE_CELLS)
    hashes = spark.range(600_000, numPartitions=20).selectExpr(
        "id", "xxhash64(id) AS key"
    )
    inserted_keys, absent_keys = hashes.toArrow()["key"].to_numpy().reshape(2, -1)
    bloom_filter = KeyFilter.of(hashes.where("id < 300000").select("key"))
    assert (
        bloom_filter.may_hold(inserted_keys).all()
        and bloom_filter.may_hold(absent_keys).mean() < 0.05
    )
