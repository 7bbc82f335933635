"""Find the most similar nearby priced listings for each listing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.history import CAPTURE_ORDER
from doorstep.operators.sequences import NearestNonNull, Sequences, get_latest_rows
from doorstep.operators.skew import Lookup, join_lookups
from doorstep.scratch import materialize

PEER_KEYS = ["postal_code", "type", "bedrooms"]
_PEER_AREA_KEYS = [*PEER_KEYS, "area"]


def find_comparable_listings(records: DataFrame, k: int = 5) -> DataFrame:
    """Return each listing's ``k`` nearest priced peers by area, breaking ties by smallest id.

    Uses the latest record per id. Peers share postcode, type and bedrooms. To avoid a pairwise
    self-join, each distinct area keeps a bounded number of candidates and checks a bounded number
    of smaller and larger areas, regardless of how many listings there are.
    """
    captures = records.where(F.isnotnull("id")).select(
        "id", *CAPTURE_ORDER, *_PEER_AREA_KEYS, "price"
    )
    latest = get_latest_rows(captures, ["id"], CAPTURE_ORDER).drop(*CAPTURE_ORDER)
    listings = materialize(latest.dropna(subset=PEER_KEYS).where("area > 0"))
    # Fetch one extra candidate, since a listing can be its own nearest neighbour.
    candidates = Lookup.of(_find_nearest_by_area(listings, k + 1), _PEER_AREA_KEYS)
    comparables = F.filter(
        "shortlist", lambda candidate: candidate["comparable_id"] != F.col("id")
    )
    return (
        join_lookups(listings, candidates)
        .select("id", F.posexplode(F.slice(comparables, 1, k)).alias("place", "offer"))
        .withColumn("place", F.col("place") + 1)
        .select(
            "id",
            "place",
            "offer.comparable_id",
            "offer.comparable_price",
            "offer.area_gap",
        )
    )


def _find_nearest_by_area(listings: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest priced listings for each area in a peer group, closest first."""
    rank = F.row_number().over(Window.partitionBy(_PEER_AREA_KEYS).orderBy("id"))
    offers = (
        listings.where("price > 0")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .groupBy(_PEER_AREA_KEYS)
        .agg(F.collect_list(F.struct("area", "id", "price")).alias("offers"))
    )
    areas = materialize(
        listings.select(_PEER_AREA_KEYS)
        .distinct()
        .join(offers, _PEER_AREA_KEYS, "left")
    )

    # Each step widens the search by reading the previous result of the nearest area with offers.
    sequences = Sequences.of(areas, PEER_KEYS, ["area"], drop_copies=False)
    source_columns = {"below": "offers", "above": "offers"}
    candidate_columns = ["offers"]
    for step in range(k):
        neighbours = {
            f"{side}_{step}": NearestNonNull(
                f"IF(offers IS NULL, NULL, {source})", later=side == "above"
            )
            for side, source in source_columns.items()
        }
        sequences, source_columns = sequences.look(**neighbours), dict(
            zip(source_columns, neighbours)
        )
        candidate_columns += neighbours

    candidates = F.transform(
        F.flatten(F.array_compact(F.array(*candidate_columns))),
        lambda offer: F.struct(
            F.abs(offer["area"] - F.col("area")).alias("area_gap"),
            offer["id"].alias("comparable_id"),
            offer["price"].alias("comparable_price"),
        ),
    )
    return sequences.rows().select(
        *_PEER_AREA_KEYS, F.slice(F.sort_array(candidates), 1, k).alias("shortlist")
    )
