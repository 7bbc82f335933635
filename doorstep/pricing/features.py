"""Model features: five categorical and fourteen numeric per listing, with price as the target."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.common import or_unknown
from doorstep.schema import CATEGORY_FIELDS, FIELD_NAMES

TARGET = "price"
FEATURES = [name for name in FIELD_NAMES if name != TARGET]
NUMERIC_FEATURES = [name for name in FEATURES if name not in CATEGORY_FIELDS]

# The fields that hold a quantity, as opposed to a code or a flag.
QUANTITIES = [
    "price",
    "bedrooms",
    "area",
    "frontages",
    "garden_surface",
    "terrace_surface",
    "cadastral_income",
    "plot_surface",
]

SEED = 42
TEST_FRACTION = 0.2

# A double represents integers of up to 15 digits exactly.
_NUMERIC_POSTCODE = r"^[0-9]{1,15}\z"
_SPLIT_RESOLUTION = 1_000_000

Means = Mapping[str, float | None]


def compute_feature_means(clean_df: DataFrame) -> Means:
    """Return the mean of each numeric feature and the price, with None for all-null columns."""
    mean_exprs = [
        F.avg(_cast_to_double(name)).alias(name) for name in (*NUMERIC_FEATURES, TARGET)
    ]
    return clean_df.agg(*mean_exprs).first().asDict()


def impute_numeric_features(means: Means) -> dict[str, Column]:
    """Return expressions that cast numeric features to double and fill nulls with ``means``.

    The id and postcode are treated as numeric; a non-numeric postcode is treated as missing.
    """
    return {
        name: F.coalesce(_cast_to_double(name), F.lit(means[name]))
        for name in NUMERIC_FEATURES
    }


def build_feature_table(clean_df: DataFrame) -> DataFrame:
    """Impute missing features in stored clean listings: 'Unknown' if categorical, else the mean."""
    category_cols = {name: or_unknown(name) for name in CATEGORY_FIELDS}
    return clean_df.withColumns(
        impute_numeric_features(compute_feature_means(clean_df)) | category_cols
    )


def impute_record_quantities(records: DataFrame) -> DataFrame:
    """Return each record's mean-imputed quantities and the number of values that were missing.

    The means are a subquery over the same distinct records, so both share one scan and shuffle.
    """
    cast_exprs = [f"double({name}) AS {name}" for name in QUANTITIES]
    distinct_df = records.selectExpr("record_id", *cast_exprs).distinct()
    means = distinct_df.agg(
        F.struct(*[F.avg(name).alias(name) for name in QUANTITIES])
    ).scalar()
    return distinct_df.withColumn("means", means).selectExpr(
        "record_id",
        *[f"coalesce({name}, means.{name}) AS {name}" for name in QUANTITIES],
        " + ".join(f"int({name} IS NULL)" for name in QUANTITIES)
        + " AS missing_fields",
    )


def seeded_hash(key: str, salt: str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit hash of the key column, salt and seed.

    Unlike ``rand()``, the result is stable across repartitioning and task retries.
    """
    return F.xxhash64(key, F.lit(salt), F.lit(seed))


def with_split(
    rows: DataFrame,
    key: str = "record_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that deterministically assigns rows to 'train' or 'test' by hash."""
    bucket = F.pmod(seeded_hash(key, "split", seed), _SPLIT_RESOLUTION)
    is_test = bucket < round(test_fraction * _SPLIT_RESOLUTION)
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def _cast_to_double(name: str) -> Column:
    value = F.col(name)
    if name == "postal_code":
        value = F.when(value.rlike(_NUMERIC_POSTCODE), value)
    return value.cast("double")
