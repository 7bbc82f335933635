"""Tests for model features, the train/test split and target encoding against a Python reference."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from doorstep.operators import cleaning
from doorstep.plans.features import split_train_test
from doorstep.pricing import diagnostics, features
from doorstep.pricing.factors import fit_price_factors
from doorstep.schema import CATEGORY_FIELDS, UNKNOWN
from tests.builders import make_market_records, make_record, records
from tests.support import assert_same_rows, collect_sorted_rows, collect_ordered_values


@pytest.fixture
def clean(spark):
    return cleaning.fill_missing_values(records(spark, *make_market_records(120)))


def compute_expected_encodings(train_rows: list, row, prior_mean: float) -> list[float]:
    """Compute a row's five smoothed target encodings from ``train_rows``."""

    def encode(column: str) -> float:
        prices = [
            train_row.price
            for train_row in train_rows
            if train_row[column] == row[column]
        ]
        return (sum(prices) + prior_mean) / (len(prices) + 1)

    return [encode(column) for column in CATEGORY_FIELDS]


def test_postcodes_and_ids_are_cast_to_numeric_and_mean_imputed(spark):
    postcodes = ["0795", "1205", "10-00", "１０００", "1000\n", "1" * 16]
    rows = [
        make_record(postal_code=code, id=i or None) for i, code in enumerate(postcodes)
    ]
    features_df = features.build_feature_table(
        cleaning.fill_missing_values(records(spark, *rows))
    )
    assert (
        collect_ordered_values(features_df, "record_id", "postal_code")
        == [795.0, 1205.0] + [1000.0] * 4
    )
    assert collect_ordered_values(features_df, "record_id", "id") == [
        3.0,
        1.0,
        2.0,
        3.0,
        4.0,
        5.0,
    ]
    assert set(collect_sorted_rows(features_df, "type", "kitchen", "garden")) == {
        (UNKNOWN, "NO_INFO", 0.0)
    }


def test_duplicate_records_do_not_bias_imputed_mean(spark):
    duplicates = [make_record(record_id=1, price=10.0)] * 5
    df = records(spark, *duplicates, make_record(price=40.0), make_record(price=None))
    imputed_df = features.impute_record_quantities(df)
    assert collect_sorted_rows(
        imputed_df, "record_id", "price", "frontages", "missing_fields"
    ) == [
        (1, 10.0, None, 5),
        (6, 40.0, None, 5),
        (7, 25.0, None, 6),
    ]


def test_split_holds_out_20_percent_of_each_subgroup(spark, medium_data):
    types_df = spark.read.parquet(f"{medium_data}/raw_listings.parquet").select(
        "record_id", "type"
    )
    split_pdf = (
        split_train_test(spark, medium_data)
        .join(types_df.distinct(), "record_id")
        .toPandas()
    )
    subgroups = [
        split_pdf,
        *(subgroup for _, subgroup in split_pdf.groupby("type", dropna=False)),
    ]
    for sort_column in ("price", "record_id"):
        sorted_pdf = split_pdf.sort_values(sort_column)
        midpoint = len(split_pdf) // 2
        subgroups += [sorted_pdf[:midpoint], sorted_pdf[midpoint:]]
    assert set(split_pdf.split) == {"train", "test"}
    for subgroup in subgroups:
        assert abs(
            (subgroup.split == "test").sum() - len(subgroup) / 5
        ) <= 2 * math.sqrt(len(subgroup))


def test_split_depends_on_seed_but_not_partitioning(clean):
    def get_split_labels(df, **options):
        return collect_ordered_values(
            features.with_split(df, **options), "record_id", "split"
        )

    assert (
        get_split_labels(clean.coalesce(1))
        == get_split_labels(clean.repartition(17))
        != get_split_labels(clean, seed=7)
    )


def test_drift_is_reported_only_for_shifted_feature(clean):
    drift_df = diagnostics.compute_feature_drift(
        clean, clean.withColumn("area", F.col("area") * 2)
    )
    drift_by_feature = dict(collect_sorted_rows(drift_df, "feature", "drift"))
    assert drift_by_feature.pop("area") > 1
    assert list(drift_by_feature.values()) == [0.0] * 7


@pytest.mark.usefixtures("at_any_size")
def test_fit_price_factors_recovers_true_factors(spark):
    postcode_factors = {"1000": 2.0, "2000": 0.5}
    subtype_factors = {"VILLA": 1.25, UNKNOWN: 0.8}
    listings = [
        make_record(
            postal_code=code,
            subtype=subtype,
            area=10.0,
            price=3e4 * postcode_factors[code] * subtype_factors[subtype],
        )
        for code in postcode_factors
        for subtype in subtype_factors
    ]
    df = records(spark, *listings, make_record(price=0.0), make_record(area=-1.0))
    factors_df = fit_price_factors(df, fields=["postal_code", "subtype"], sweeps=2)
    expected = [
        (value, 2, factor)
        for value, factor in (postcode_factors | subtype_factors).items()
    ]
    assert_same_rows(factors_df.drop("field_name"), expected)
