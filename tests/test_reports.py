"""Test reports on a small dataset against manually calculated values."""

import math
import random

import pytest

from doorstep.operators import cleaning
from doorstep.operators.comparables import find_comparable_listings
from doorstep.plans import crawl, features, market, pages, store
from doorstep.pricing.diagnostics import compute_feature_drift
from doorstep.sources.tables import DataFolder
from tests import builders as make
from tests.builders import crawl_night, make_record
from tests.support import assert_same_rows, collect_sorted_rows

VILLA = {"type": "HOUSE", "subtype": "VILLA"}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a query against the sample tables.

    The raw listings contain four clean records, an unchanged re-crawl, an exact duplicate and a
    record with a null price.
    """
    data_folder = DataFolder(spark, str(tmp_path_factory.mktemp("reports")))
    listing_without_location = make.listing_json(2)
    del listing_without_location["property"]["location"]
    tables = {
        "raw_listings": make.records(
            spark,
            make_record(0, id=1, price=100.0, area=10.0, garden=True, **VILLA),
            make_record(1, id=1, price=200.0, area=10.0, garden=True, **VILLA),
            make_record(1, id=2, price=900.0, area=30.0, type="HOUSE"),
            make_record(3, id=1, price=200.0, area=10.0, garden=True, **VILLA),
            make_record(2, id=3, price=800.0, area=50.0, postal_code="2000"),
            make_record(
                2, id=3, price=800.0, area=50.0, postal_code="2000", record_id=5
            ),
            make_record(4, id=None, price=None),
        ),
        "archive_listings": make.records(spark, make_record(price=7.0)).select(
            "price", "id", "area"
        ),
        "search_pages": make.search_pages(spark, make.search(1, 1, 2, 3, 4)),
        "listing_pages": make.listing_pages(
            spark,
            make.make_fetch(1),
            make.make_fetch(2, html=make.page_with_json(listing_without_location)),
            make.make_fetch(3, html=make.page_with_json(make.listing_json(3, price=0))),
            *[make.make_fetch(4, status=503)] * 2,
        ),
    }
    for name, df in tables.items():
        df.write.parquet(data_folder.path(name))
    return lambda query: query(spark, data_folder.root)


def test_category_values(run):
    assert collect_sorted_rows(
        run(store.category_values).where("field_name = 'type'")
    ) == [
        ("type", "HOUSE", 4, 2, crawl_night(0), crawl_night(3)),
        ("type", "Unknown", 2, 1, crawl_night(2), crawl_night(4)),
    ]


def test_archive_union_resolves_columns_by_name(run):
    union_df = run(store.union_archive_by_name)
    assert union_df.where("origin = 'store'").count() == 7
    archive_rows = collect_sorted_rows(
        union_df.where("origin = 'archive'"), "price", "area", "id", "postal_code"
    )
    assert archive_rows == [(7.0, 50.0, 1, None)]


def test_null_profile(run):
    assert collect_sorted_rows(
        run(store.null_profile).where("field_name IN ('garden', 'subtype')")
    ) == [
        ("clean", "garden", 0, 4, 20),
        ("clean", "subtype", 2, 4, 20),
        ("raw", "garden", 4, 7, 20),
        ("raw", "subtype", 4, 7, 20),
    ]


def test_postcode_price_stats(run):
    assert collect_sorted_rows(run(market.postcode_price_stats)) == [
        ("1000", "HOUSE", 3, 2, 400.0, 200.0, 10.0, 20.0),
        ("2000", "Unknown", 1, 1, 800.0, 800.0, 50.0, 16.0),
    ]


def test_segment_price_rollup(run):
    rollup_df = run(market.segment_price_rollup)
    assert rollup_df.count() == 1 + 2 + 3 + 3
    assert_same_rows(
        rollup_df.where("depth < 3 AND type != 'Unknown'").drop(
            "terrace_share", "pool_share"
        ),
        [
            (0, "ALL", "ALL", "ALL", 4, 500.0, 20.0, 0.5),
            (1, "HOUSE", "ALL", "ALL", 3, 400.0, 24.0, 2 / 3),
            (2, "HOUSE", "VILLA", "ALL", 2, 150.0, 15.0, 1.0),
            (2, "HOUSE", "Unknown", "ALL", 1, 900.0, 30.0, 0.0),
        ],
    )


def test_feature_summary(run):
    # Deviations from the mean are -15, -15, 5 and 25 for area, and -400, -300, 400 and 300 for price.
    assert_same_rows(
        run(features.feature_summary).where("feature IN ('area', 'bedrooms')"),
        [
            (
                "area",
                25.0,
                math.sqrt(1_100 / 3),
                10.0,
                50.0,
                20_000 / math.sqrt(1_100 * 500_000),
            ),
            ("bedrooms", 2.0, 0.0, 2.0, 2.0, None),
        ],
    )


def test_baseline_price_mae(run):
    # The fifth record is held out. Its postcode is not in the training set, so the prediction
    # falls back to the overall price per square metre, 1,200 / 50.
    assert collect_sorted_rows(run(features.baseline_price_mae)) == [
        ("mean", 1, 800.0 - 400),
        ("median", 1, 800.0 - 200),
        ("postcode_area", 1, 24.0 * 50 - 800),
    ]


def test_extraction_report(run):
    assert collect_sorted_rows(run(pages.extraction_report)) == [
        (crawl_night(0), "house", "http_error", 2, 1, 0.4),
        (crawl_night(0), "house", "ok", 3, 3, 0.6),
    ]


def test_standalone_clean_keeps_listing_without_postcode(run):
    cleaned_rows = collect_sorted_rows(
        run(crawl.standalone_clean), "id", "postal_code", "garden", "kitchen"
    )
    assert cleaned_rows == [(1, "1000", 0, "NO_INFO"), (2, None, 0, "NO_INFO")]


def test_feature_drift_matches_population_stability_index(spark):
    def make_listings(num_houses: int, num_flats: int):
        rows = [make_record(type="HOUSE", price=1.0)] * num_houses + [
            make_record(type="FLAT")
        ] * num_flats
        return cleaning.fill_missing_values(make.records(spark, *rows))

    # With additive smoothing of 0.5 per bin, the proportions shift from 0.7 and 0.3 to 0.15 and 0.85.
    expected_psi = -0.55 * math.log(0.15 / 0.7) + 0.55 * math.log(0.85 / 0.3)
    drift_df = compute_feature_drift(make_listings(3, 1), make_listings(1, 8))
    assert_same_rows(
        drift_df.where("feature IN ('type', 'price', 'area')"),
        [("type", 2, expected_psi), ("price", 2, expected_psi), ("area", 1, 0.0)],
    )


@pytest.mark.usefixtures("at_any_size")
def test_comparables_match_brute_force_search(spark):
    rng = random.Random(1)
    listings = [
        {
            "id": listing_id,
            "type": rng.choice(["HOUSE"] * 30 + ["house", None]),
            "area": float(rng.choice([50, rng.randrange(200)])),
            "price": rng.choice([None, 0.0, 1.0 + listing_id]),
        }
        for listing_id in range(300)
    ]
    outdated_records = [
        make_record(0, id=listing_id, type="HOUSE") for listing_id in range(300)
    ]
    eligible_listings = [row for row in listings if row["type"] and row["area"]]
    expected = []
    for target in eligible_listings:
        same_type_listings = [
            row for row in eligible_listings if row["type"] == target["type"]
        ]
        peers = [row for row in same_type_listings if row["price"] and row != target]
        nearest = sorted(
            (abs(row["area"] - target["area"]), row["id"], row["price"])
            for row in peers
        )
        expected += [
            (target["id"], rank, *peer, area_diff)
            for rank, (area_diff, *peer) in enumerate(nearest[:5], 1)
        ]
    records_df = make.records(
        spark, *(make_record(1, **row) for row in listings), *outdated_records
    )
    assert_same_rows(find_comparable_listings(records_df), expected)
