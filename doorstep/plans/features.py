"""Queries that build and profile the price model's features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators import cleaning, csv_records
from doorstep.pricing import diagnostics, encoding, features, storage
from doorstep.pricing.evaluation import baseline_errors
from doorstep.schema import CATEGORY_FIELDS
from doorstep.scratch import materialize, new_scratch_path
from doorstep.sources.tables import DataFolder


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5 categorical features, 14 mean-imputed numeric ones and price per clean listing."""
    return features.build_feature_table(
        materialize(_load_clean_listings(spark, data_dir))
    )


def mean_fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric fields of all raw records, imputing missing values with column means."""
    return features.impute_record_quantities(DataFolder(spark, data_dir).records())


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean listings to a reproducible, random 80/20 train/test split."""
    return features.with_split(
        _load_clean_listings(spark, data_dir).select("record_id", "price")
    )


def target_encode_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each category field with its value's smoothed out-of-fold mean price."""
    encoded = encoding.encode_out_of_fold(_load_categories_with_price(spark, data_dir))
    return encoded.select("record_id", "fold", *encoding.ENCODED)


def target_encode_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode category fields with the smoothed mean price of prior rows in random order."""
    return encoding.encode_in_order(_load_categories_with_price(spark, data_dir))


def encode_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encodings on the store, save them, and apply them to the category file records."""
    path = new_scratch_path(spark, "encodings")
    fitted_encodings = encoding.CategoryEncodings.learn(
        _load_clean_listings(spark, data_dir)
    )
    storage.save_encodings(fitted_encodings, path)
    records = csv_records.text_records(DataFolder(spark, data_dir).category_lines())
    new_records = cleaning.fill_missing_values(
        records.select(*csv_records.LINE_KEY, *CATEGORY_FIELDS)
    )
    encoded = storage.load_encodings(spark, path).apply(new_records)
    return encoded.select(*csv_records.LINE_KEY, *encoding.ENCODED, "unseen_fields")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature's distribution and its correlation with price."""
    return diagnostics.summarize_features(feature_table(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in the category files, using the store as the baseline."""
    data = DataFolder(spark, data_dir)
    new_records = csv_records.typed_records(data.category_lines())
    return diagnostics.compute_feature_drift(
        cleaning.clean(data.records()), cleaning.clean(new_records)
    )


def baseline_price_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of three baselines that a model must beat, holding out every fifth record."""
    listings = materialize(
        _load_clean_listings(spark, data_dir).select(
            "record_id", "postal_code", "price", "area"
        )
    )
    is_holdout = F.pmod("record_id", 5) == 0
    return baseline_errors(
        train=listings.where(~is_holdout), test=listings.where(is_holdout)
    )


def _load_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(DataFolder(spark, data_dir).records(), "record_id")


def _load_categories_with_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_clean_listings(spark, data_dir).select(
            "record_id", "price", *CATEGORY_FIELDS
        )
    )
