"""Feature summary statistics and drift detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.common import or_unknown
from doorstep.operators.quantiles import get_values_at_positions
from doorstep.pricing.features import NUMERIC_FEATURES, TARGET
from doorstep.schema import CATEGORY_FIELDS
from doorstep.scratch import materialize
from doorstep.sources.tables import union_labelled

BINNED_FEATURES = ["price", "area", "bedrooms"]
DRIFT_BINS = 10

# Pseudocount added to every bin, so that drift stays finite when a bin is empty in one dataset.
DRIFT_SMOOTHING = 0.5


def summarize_features(features: DataFrame) -> DataFrame:
    """Compute mean, stddev, range and price correlation for the target and numeric features."""
    unpivoted = features.withColumn("target", F.col(TARGET)).unpivot(
        "target", [TARGET, *NUMERIC_FEATURES], "feature", "value"
    )
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("target") < F.max("target")
    )
    stddev_product = F.stddev_samp("value") * F.stddev_samp("target")
    correlation = F.try_divide(F.covar_samp("value", "target"), stddev_product)
    summary = unpivoted.groupBy("feature").agg(
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_dev"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.when(has_variance, correlation).alias("price_corr"),
    )
    feature_names = features.sparkSession.tvf.explode(
        F.lit([TARGET, *NUMERIC_FEATURES])
    ).toDF("feature")
    return feature_names.join(summary, "feature", "left")


def compute_feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two sets of clean listings.

    Categorical features are binned by value and numeric features by baseline decile. PSI is the
    sum over bins of (p - q) ln(p / q), where p and q are the current and baseline proportions.
    Since both sum to one, their denominators cancel out of the logarithm, so a single aggregation
    suffices regardless of the number of bins.
    """
    columns = [*map(or_unknown, CATEGORY_FIELDS)]
    columns += [F.col(name).cast("double") for name in BINNED_FEATURES]
    baseline, current = materialize(baseline.select(columns)), current.select(columns)
    bin_cols = {
        name: _assign_bin(name, edges)
        for name, edges in _compute_decile_boundaries(baseline).items()
    }
    bin_counts = (
        union_labelled("side", old=baseline, new=current)
        .withColumns(bin_cols)
        .unpivot("side", CATEGORY_FIELDS + list(bin_cols), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            *[F.count_if(F.col("side") == side).alias(side) for side in ("old", "new")]
        )
    )
    baseline_count = F.col("old") + DRIFT_SMOOTHING
    current_count = F.col("new") + DRIFT_SMOOTHING
    log_ratio = F.log(current_count / baseline_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        baseline_count * log_ratio
    ) / F.sum(baseline_count)
    return (
        bin_counts.groupBy("feature")
        .agg(
            F.count("*").cast("int").alias("bins"),
            psi.alias("drift"),
            F.expr("sum(old) > 0 AND sum(new) > 0 AS comparable"),
        )
        .where("comparable")
        .drop("comparable")
    )


def _compute_decile_boundaries(listings: DataFrame) -> dict[str, list[float]]:
    """Return nine bin edges for each binned feature: the values at ranks ceil(k * n / 10)."""
    edge_names = [f"cut_{k}" for k in range(1, DRIFT_BINS)]

    def get_decile_positions(row_count: Column) -> dict[str, Column]:
        return {
            name: F.ceil(row_count * k / DRIFT_BINS) - 1
            for k, name in enumerate(edge_names, start=1)
        }

    unpivoted = listings.unpivot([], BINNED_FEATURES, "feature", "value")
    edge_rows = get_values_at_positions(
        unpivoted, ["feature"], "value", get_decile_positions
    ).collect()
    return {row.feature: [row[name] for name in edge_names] for row in edge_rows}


def _assign_bin(feature: str, edges: list[float]) -> Column:
    return sum((F.col(feature) > edge).cast("int") for edge in edges).cast("string")
