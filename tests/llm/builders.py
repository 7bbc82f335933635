"""Builders for small corpus tables. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.sources.stores import create_small_df

SYLLABLES = "ba ce di fo gu ha jé ki lo mu na pö qui ro su ta ve wi xo zy".split()

# Intermediate column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "row node root count size start digest chunks first_doc state token key score fingerprint "
    "component_id cell bucket lines line line_no class removed_lines item_id features draw target "
    "name shard position epoch rank n turns toxic_probability"
).split()


def make_text(seed: int, num_words: int = 60) -> str:
    """Generate one line of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


LONG_TEXT = make_text(99, 200_000)

# Null ID; null, empty and blank text; a duplicate row; an ID with two texts; a very long text.
EDGE_CASE_ROWS = [
    (None, make_text(1)),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, make_text(4)),
    (4, make_text(4)),
    (5, "a loses"),
    (5, "b wins"),
    (6, f"{LONG_TEXT}\n{make_text(4)}"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))


def collect_by_id(df: DataFrame, value_col: str, key_col: str = "doc_id") -> dict:
    """Collect ``value_col`` into a dict keyed by ``key_col``, asserting that keys are unique."""
    rows = df.select(key_col, value_col).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component. ``edges`` are node pairs."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots
