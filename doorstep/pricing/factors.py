"""An interpretable price model: one price-per-square-metre multiplier for each field value.

The factors are fitted on the log scale by backfitting. For each field in turn, a value's effect is
set to the mean residual of its listings after subtracting the other fields' effects. That mean can
be derived from pairwise co-occurrence statistics, so the listings are scanned once to compute
them, and the iterations run on the aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.common import or_unknown
from doorstep.operators.market import VALID_PRICE_AREA_FILTER
from doorstep.scratch import materialize, materialize_with_metrics

FACTOR_FIELDS = ("postal_code", "subtype", "state_of_building", "type_of_sale")
BACKFIT_ITERATIONS = 10


def fit_price_factors(
    clean_df: DataFrame,
    fields: Sequence[str] = FACTOR_FIELDS,
    sweeps: int = BACKFIT_ITERATIONS,
) -> DataFrame:
    """Return each field value's listing count and price factor relative to the geometric mean."""
    pair_stats, metrics = materialize_with_metrics(
        _compute_cooccurrence_stats(clean_df, fields),
        mean=F.sum("log_sum") / F.sum("row_count"),
    )
    centred_stats = pair_stats.withColumn(
        "log_sum", F.col("log_sum") - F.col("row_count") * F.lit(metrics["mean"])
    )
    effects = pair_stats.where("value = other").selectExpr(
        "value", "row_count", "0D AS effect"
    )
    for _ in range(sweeps):
        for name in fields:
            effects = _refit_field_effects(effects, centred_stats, name)
        effects = materialize(effects)
    return effects.select("value.*", "row_count", F.exp("effect").alias("factor"))


def _compute_cooccurrence_stats(
    clean_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Count listings and sum their log price per square metre by (``value``, ``other``) pair.

    Rows where ``value`` equals ``other`` hold the totals for that value.
    """
    combinations = (
        clean_df.where(VALID_PRICE_AREA_FILTER)
        .groupBy(*map(or_unknown, fields))
        .agg(
            F.count("*").alias("row_count"),
            F.expr("sum(ln(price) - ln(area)) AS log_sum"),
        )
    )
    values = [
        F.expr(f"struct('{name}' AS field_name, {name} AS field_value)")
        for name in fields
    ]
    return (
        combinations.withColumn("value", F.explode(F.array(values)))
        .withColumn("other", F.explode(F.array(values)))
        .groupBy("value", "other")
        .agg(F.sum("row_count").alias("row_count"), F.sum("log_sum").alias("log_sum"))
    )


def _refit_field_effects(
    effects: DataFrame, pair_stats: DataFrame, field: str
) -> DataFrame:
    """Refit the effects of one field, leaving those of the other fields unchanged."""
    is_refit = F.col("value.field_name") == field
    is_diagonal = F.expr("value = other")
    residual = F.when(is_diagonal, F.col("log_sum")).otherwise(
        -F.col("row_count") * F.col("effect")
    )
    effect = F.when(is_refit, F.sum(residual) / F.max("row_count")).otherwise(
        F.max("effect")
    )
    return (
        pair_stats.where(is_refit | is_diagonal)
        .join(effects.selectExpr("value AS other", "effect"), "other")
        .groupBy("value")
        .agg(F.max("row_count").alias("row_count"), effect.alias("effect"))
    )
