"""Tests for the physical plan properties that keep the most expensive steps efficient at scale."""

import re

import pytest

from doorstep.operators import cleaning, extraction, history
from doorstep.session import session_setting
from doorstep.sources.tables import DataFolder
from tests.support import get_physical_plan


@pytest.fixture
def data(spark, medium_data):
    """Yield the sample tables, split into many input partitions to mimic large tables."""
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", "100"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "2000"),
    ):
        yield DataFolder(spark, medium_data)


def test_pages_are_parsed_once_without_shuffle_or_python_udf(data):
    valid_df = extraction.extract_listings(data.listing_pages()).where(
        cleaning.is_valid_record()
    )
    plan = get_physical_plan(valid_df)
    assert plan.count("regexp_extract_all") == plan.count("parseJson") == 1
    assert not re.search("Exchange|Python", plan)


def test_cleaning_pushes_down_filters_and_shuffles_once(data):
    plan = get_physical_plan(cleaning.clean(data.records(), "record_id"))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert all(
        f"IsNotNull({name})" in pushed_filters for name in cleaning.REQUIRED_FIELDS
    )
    assert plan.count("Exchange") == 1 and "partial_min" in plan


def test_price_changes_prune_scan_to_four_columns(data):
    plan = get_physical_plan(history.detect_price_changes(data.records()))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "record_id",
        "scraped_at",
        "price",
        "id",
    ]
