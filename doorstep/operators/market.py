"""Price statistics by location, property type and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.common import or_unknown, utc_date, week_start
from doorstep.operators.history import CAPTURE_ORDER
from doorstep.operators.quantiles import compute_exact_quantiles
from doorstep.operators.sequences import get_latest_rows
from doorstep.operators.skew import Lookup, join_lookups
from doorstep.scratch import materialize

LOCAL_MARKET_KEYS = ["postal_code", "type"]
SEGMENT_KEYS = ["type", "subtype", "state_of_building"]

# Tukey's fences, for markets large enough to have meaningful quartiles. The tolerance prevents
# floating-point error from flagging a price that lies exactly on a fence.
IQR_MULTIPLIER = 1.5
OUTLIER_TOLERANCE = 1e-6
MIN_MARKET_ROWS = 10

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Selects listings with a meaningful price per square metre.
VALID_PRICE_AREA_FILTER = "price > 0 AND area > 0"


def compute_postcode_price_stats(clean_listings: DataFrame) -> DataFrame:
    """Compute counts, mean price and exact medians per postcode and property type."""
    listings = materialize(
        clean_listings.where(VALID_PRICE_AREA_FILTER).select(
            "postal_code", or_unknown("type"), "id", "price", "area"
        )
    )
    totals = listings.groupBy(LOCAL_MARKET_KEYS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("listings"),
        F.avg("price").alias("mean_price"),
    )
    measures = ["price", "area", "price_per_m2"]
    unpivoted = listings.select("*", _price_per_m2()).unpivot(
        LOCAL_MARKET_KEYS, measures, "measure", "value"
    )
    medians = compute_exact_quantiles(
        unpivoted, [*LOCAL_MARKET_KEYS, "measure"], "value", median=0.5
    )
    pivoted_medians = medians.groupBy(LOCAL_MARKET_KEYS).agg(
        *[
            F.expr(f"max(IF(measure = '{m}', median, NULL)) AS median_{m}")
            for m in measures
        ]
    )
    return totals.join(pivoted_medians, LOCAL_MARKET_KEYS)


def compute_segment_rollup(clean_listings: DataFrame) -> DataFrame:
    """Roll up prices and amenities by type, subtype and building condition, with all subtotals.

    Pre-aggregates at the finest grain, so the rollup expands only segment totals for each level.
    """
    measures = ["price", "area", "garden", "terrace", "swimmingpool"]
    segments = (
        clean_listings.where(VALID_PRICE_AREA_FILTER)
        .groupBy(*map(or_unknown, SEGMENT_KEYS))
        .agg(
            F.count("*").alias("row_count"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    rollup = segments.rollup(SEGMENT_KEYS).agg(
        (len(SEGMENT_KEYS) - F.bit_count(F.grouping_id())).alias("depth"),
        *[F.sum(name).alias(name) for name in ["row_count", *measures]],
    )
    return rollup.selectExpr(
        "depth",
        *[f"coalesce({name}, 'ALL') AS {name}" for name in SEGMENT_KEYS],
        "row_count",
        "price / row_count AS mean_price",
        "price / area AS price_per_m2",
        "garden / row_count AS garden_share",
        "terrace / row_count AS terrace_share",
        "swimmingpool / row_count AS pool_share",
    )


def compute_weekly_trend(records: DataFrame) -> DataFrame:
    """Compute median price per square metre by week and type, counting a listing once per week."""
    captures = records.where(f"id IS NOT NULL AND {VALID_PRICE_AREA_FILTER}").select(
        "id",
        week_start(utc_date("scraped_at")).alias("week_start"),
        *CAPTURE_ORDER,
        or_unknown("type"),
        _price_per_m2(),
    )
    latest = get_latest_rows(captures, ["id", "week_start"], CAPTURE_ORDER)
    medians = compute_exact_quantiles(
        latest, ["week_start", "type"], "price_per_m2", median=0.5
    )
    prev_week_window = (
        Window.partitionBy("type")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return medians.select(
        "week_start",
        "type",
        F.col("row_count").alias("listings"),
        F.col("median").alias("median_price_per_m2"),
        F.try_divide("median", F.max("median").over(prev_week_window)).alias(
            "week_ratio"
        ),
    )


def find_price_outliers(clean_listings: DataFrame) -> DataFrame:
    """Return listings whose price per square metre is outside their local market's Tukey fences."""
    listings = materialize(
        clean_listings.where("area > 0").select(
            "record_id", "id", "postal_code", or_unknown("type"), _price_per_m2()
        )
    )
    quartiles = compute_exact_quantiles(
        listings, LOCAL_MARKET_KEYS, "price_per_m2", q1=0.25, q3=0.75
    )
    markets = Lookup.of(
        quartiles.where(F.col("row_count") >= MIN_MARKET_ROWS), LOCAL_MARKET_KEYS
    )
    price = F.col("price_per_m2")
    q1 = F.col("q1")
    q3 = F.col("q3")
    threshold = IQR_MULTIPLIER * (q3 - q1) + OUTLIER_TOLERANCE
    side = F.when(q1 - price > threshold, "low").when(price - q3 > threshold, "high")
    return (
        join_lookups(listings, markets, how="inner")
        .select(*listings.columns, q1, q3, side.alias("side"))
        .where(F.isnotnull("side"))
    )


def estimate_price_quantiles(records: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 asking prices per postcode using bounded-size sketches."""
    quantiles = F.percentile_approx("price", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        records.where("postal_code IS NOT NULL AND price > 0")
        .select("record_id", "postal_code", "price")
        .distinct()
        .groupBy("postal_code")
        .agg(F.count("*").alias("records"), quantiles.alias("at"))
        .selectExpr(
            "postal_code", "records", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
        )
    )


def _price_per_m2() -> Column:
    return F.try_divide("price", "area").alias("price_per_m2")
