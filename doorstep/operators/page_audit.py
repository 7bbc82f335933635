"""Audit reports for detecting fetch failures and changes to the site's page structure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions import json_values
from doorstep.functions.html import script_texts
from doorstep.functions.payload import data_script_index
from doorstep.operators import extraction
from doorstep.schema import FIELDS

HEALTH_WINDOW_DURATION = "10 minutes"
FAILURE_RATE_THRESHOLD = 0.25


def count_outcomes(pages: DataFrame) -> DataFrame:
    """Count fetches and distinct URLs by crawl date, category and outcome, with outcome shares."""
    counts = (
        extraction.parse_pages(pages)
        .groupBy("crawl_date", "category", "outcome")
        .agg(F.count("*").alias("fetches"), F.count_distinct("url").alias("urls"))
    )
    daily_window = Window.partitionBy("crawl_date", "category")
    return counts.withColumn(
        "share", F.col("fetches") / F.sum("fetches").over(daily_window)
    )


def compute_crawl_health(pages: DataFrame) -> DataFrame:
    """Count outcomes per fetch-time window and category, flagging high failure rates.

    Supports both batch and streaming DataFrames.
    """
    outcome = F.col("outcome")
    counts = (
        extraction.parse_pages(pages)
        .groupBy(F.window("fetched_at", HEALTH_WINDOW_DURATION), "category")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(outcome.isin(*extraction.FETCH_FAILURES)).alias("fetch_failed"),
            F.count_if(outcome.isin(*extraction.PARSE_FAILURES)).alias("parse_failed"),
            F.count_if(outcome == extraction.OK).alias("extracted"),
        )
    )
    return counts.selectExpr(
        "window.start AS interval_start",
        "* EXCEPT (window)",
        f"fetches - extracted > fetches * {FAILURE_RATE_THRESHOLD} AS alert",
    )


def count_data_script_positions(pages: DataFrame) -> DataFrame:
    """Count fetches by crawl date and data script index, flagging each date's most common index."""
    script_index = data_script_index(script_texts("html")).alias("script_index")
    counts = (
        pages.where(extraction.is_fetch_successful())
        .groupBy("crawl_date", script_index)
        .agg(F.count("*").alias("fetches"))
    )
    daily_window = Window.partitionBy("crawl_date")
    has_data_script = F.col("script_index") >= 0
    rank_window = daily_window.orderBy(
        has_data_script.desc(), F.desc("fetches"), "script_index"
    )
    return counts.withColumns(
        {
            "share": F.col("fetches") / F.sum("fetches").over(daily_window),
            "usual": has_data_script & (F.row_number().over(rank_window) == 1),
        }
    )


def count_field_states(pages: DataFrame) -> DataFrame:
    """Count absent, null, falsy, invalid and filled values on valid pages by category and field."""
    records = extraction.extract_listing_fields(
        extraction.get_valid_pages(pages), "category", "document"
    )
    state_exprs = [
        f"IF({f.name} IS NULL, to_json({json_values.value_sql(f)}), 'filled') AS {f.name}"
        for f in FIELDS
    ]
    state = F.col("found")
    return (
        records.selectExpr("category", *state_exprs)
        .unpivot("category", None, "field_name", "found")
        .groupBy("category", "field_name")
        .agg(
            F.count_if(state.isNull()).alias("n_absent"),
            F.count_if(state == "null").alias("n_null"),
            F.count_if(state.isin(*json_values.FALSY_JSON)).alias("n_falsy"),
            F.count_if(~state.isin("null", "filled", *json_values.FALSY_JSON)).alias(
                "n_unfit"
            ),
            F.count_if(state == "filled").alias("n_filled"),
        )
    )


def profile_json_paths(pages: DataFrame) -> DataFrame:
    """Count valid pages per JSON path and type, with the first and last crawl dates seen."""
    bracket_count = F.regexp_count("payload", F.lit(r"[\[{]"))
    paths = json_values.json_paths(F.col("document"), max_depth=bracket_count)
    return (
        extraction.get_valid_pages(pages)
        .select("crawl_date", F.explode(paths).alias("label"))
        .groupBy("label")
        .agg(
            F.count("*").alias("fetches"),
            F.min("crawl_date").alias("first_date"),
            F.max("crawl_date").alias("last_date"),
        )
        .withColumn("label", F.split("label", ":", 2))
        .selectExpr(
            "label[1] AS json_path", "label[0] AS json_type", "* EXCEPT (label)"
        )
    )
