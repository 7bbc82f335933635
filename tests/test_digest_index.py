"""Batches are deduplicated against a digest index, which stays in sync and is never shuffled."""

import re
from unittest import mock

import pytest
from doorstep.plans import streams
from doorstep.sources import stores
from tests.builders import crawl_night, make_record, records
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query", [streams.stream_ingest_listings, streams.stream_clean_files]
)
def test_anti_join_shuffles_only_batch_side(spark, small_data, query):
    with mock.patch.object(
        stores, "append_rows", wraps=stores.append_rows
    ) as append_spy:
        query(spark, small_data)
    _, join_plan = get_physical_plan(append_spy.call_args.args[0]).split("LeftAnti")
    batch_side, store_side = re.fullmatch(
        r"(?s)(.*?FileScan.*?\n)(.*)", join_plan
    ).groups()
    assert "Exchange" in batch_side and "Exchange" not in store_side
    assert (
        "Bucketed: true" in store_side
        and "ReadSchema: struct<digest:binary>" in store_side
    )
