"""Queries on market prices."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import cleaning, comparables, market
from doorstep.pricing.factors import fit_price_factors
from doorstep.sources.tables import DataFolder


def postcode_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, area and price per square metre by postcode and property type."""
    return market.compute_postcode_price_stats(
        cleaning.clean(DataFolder(spark, data_dir).records())
    )


def segment_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clean listings by type, subtype and building state, with subtotals and a total."""
    return market.compute_segment_rollup(
        cleaning.clean(DataFolder(spark, data_dir).records())
    )


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly median price per square metre for each property type."""
    return market.compute_weekly_trend(DataFolder(spark, data_dir).records())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean listings whose price per square metre is an outlier for the postcode and type."""
    return market.find_price_outliers(
        cleaning.clean(DataFolder(spark, data_dir).records(), "record_id")
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest priced listings by area, within its type and postcode."""
    return comparables.find_comparable_listings(DataFolder(spark, data_dir).records())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper asking price quantiles per postcode over all captures."""
    return market.estimate_price_quantiles(DataFolder(spark, data_dir).records())


def additive_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effects of postcode, subtype, state and sale type on the price per square metre."""
    return fit_price_factors(cleaning.clean(DataFolder(spark, data_dir).records()))
