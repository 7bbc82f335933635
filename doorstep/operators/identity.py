"""Entity resolution: group listing ids that refer to the same property."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.cleaning import has_values
from doorstep.operators.components import find_connected_components
from doorstep.operators.skew import Lookup, join_lookups
from doorstep.scratch import materialize

# Attributes that stay the same when a property is relisted. The first five must be non-null.
REQUIRED_FINGERPRINT_FIELDS = [
    "postal_code",
    "type",
    "bedrooms",
    "area",
    "cadastral_income",
]
FINGERPRINT_FIELDS = [
    *REQUIRED_FINGERPRINT_FIELDS,
    "subtype",
    "frontages",
    "plot_surface",
]


def resolve_property_groups(records: DataFrame) -> DataFrame:
    """Map each listing id to the smallest id for the same property and the size of that group.

    Ids are grouped transitively through shared fingerprints. Each id is linked only to the
    smallest id with that fingerprint, so n matching ids produce n edges rather than n squared.
    """
    # Serialize the attributes as JSON to get a single null-safe join key.
    fingerprints = materialize(
        records.where(has_values("id", *REQUIRED_FINGERPRINT_FIELDS))
        .select("id", *FINGERPRINT_FIELDS)
        .distinct()
        .select("id", F.to_json(F.struct(*FINGERPRINT_FIELDS)).alias("fingerprint"))
    )
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("ids"))
        .where("ids > 1")
    )
    edges = join_lookups(
        fingerprints, Lookup.of(shared_fingerprints, ["fingerprint"]), how="inner"
    )
    components = find_connected_components(
        edges.selectExpr("id AS a", "first_id AS b")
    ).table
    non_roots = components.selectExpr("node AS id", "root AS group_id")

    group_sizes = non_roots.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups = Lookup.of(group_sizes, ["group_id"])
    roots = groups.table.withColumn("id", F.col("group_id"))
    members = join_lookups(non_roots, groups).unionByName(roots)
    ids = records.where(F.isnotnull("id")).select("id").distinct()
    return ids.join(members, "id", "left").selectExpr(
        "id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
