"""Edit distance self-join using Pass-Join (Li, Deng, Wang and Feng 2011).

If a text is split into k + 1 segments, k edits leave at least one unchanged. Each text is therefore
indexed in *buckets* keyed by text length, segment number and segment content. It then probes the
buckets for its own length and the k shorter lengths with the few substrings that could match.

Most texts share no bucket with any other. These are filtered out using only hashes, and the
remaining candidates are fetched and verified.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import splitmix64
from doorstep.llm.edit_distance import is_within_edit_distance
from doorstep.llm.steps import split_into_tiles, store, iter_text_slices
from doorstep.operators.skew import Lookup, join_lookups

# Approximate maximum number of texts on each side of a task's pairwise comparison.
TEXTS_PER_TILE = 1024

_LINKS_PER_BATCH = 10_000


def build_edit_distance_edges(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return edges (``a``, ``b``) between texts within ``max_edits`` edits of each other.

    Redundant edges may be omitted, but the connected components are exact. ``texts`` must have
    non-null ``text`` and ``node`` id columns. Duplicate rows are allowed.
    """
    slots = _find_shared_slots(texts, max_edits)
    candidates = texts.dropDuplicates(["node"]).join(slots.hint("merge"), "node")
    members = candidates.select("node", "text", F.explode("slots").alias("slot"))
    members = members.withColumn(
        "piece", _build_segments_and_probes("text", F.lit(0), max_edits)[F.col("slot")]
    )
    members = store(_to_bucket_members(members, "text", F.col("slot") <= max_edits))

    members = _split_skewed_buckets(members, max_edits).withColumn(
        "probing", F.lit(True)
    )
    tiles = split_into_tiles(members, "bucket", "node", TEXTS_PER_TILE)
    tiles = tiles.select("bucket", "tile", "node", "text", "indexed", "probing")
    partitioned = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return store(
        partitioned.mapInArrow(
            lambda batches: _verify(batches, max_edits), "a bigint, b bigint"
        )
    )


def _build_segments_and_probes(column: str, salt: Column, max_edits: int) -> Column:
    """Build an array of (``bucket``, ``start``, ``size``): index segments first, then other probes.

    A match on segment i allows at most i edits before it and k - i after it, so only a few start
    positions need to be probed.
    """
    num_segments = max_edits + 1
    index_specs = [(0, segment, 0) for segment in range(num_segments)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]

    def build_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = F.length(column) - length_diff
        begin, end = (
            F.floor(length * i / num_segments).cast("int")
            for i in (segment, segment + 1)
        )
        start, size = begin + shift, end - begin
        bucket = F.xxhash64(
            salt, length, F.lit(segment), F.substring(column, start + 1, size)
        )
        return F.struct(
            bucket.alias("bucket"), start.alias("start"), size.alias("size")
        )

    return F.array(*(build_segment(*spec) for spec in index_specs + probe_specs))


def _find_shared_slots(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each candidate ``node`` with the ``slots`` that match another node's bucket.

    A slot is an index into the array from ``_build_segments_and_probes``.
    """
    buckets = _build_segments_and_probes("text", F.lit(0), max_edits)["bucket"].alias(
        "buckets"
    )
    signatures = store(texts.select("node", buckets).distinct())

    def explode_buckets(bucket_ids: Column) -> DataFrame:
        return signatures.select(
            "node", F.posexplode(bucket_ids).alias("slot", "bucket")
        )

    # The bucket hash includes the segment number, so all indexed texts in a bucket share a slot.
    index = explode_buckets(F.slice("buckets", 1, max_edits + 1)).groupBy("bucket")
    owners = store(
        index.agg(F.min("node").alias("owner"), F.min("slot").alias("owner_slot"))
    )
    matches = (
        explode_buckets(F.col("buckets"))
        .join(owners.hint("merge"), "bucket")
        .where("node != owner")
    )
    matched_slots = matches.selectExpr(
        "stack(2, node, slot, owner, owner_slot) AS (node, slot)"
    )
    return store(
        matched_slots.groupBy("node").agg(F.collect_set("slot").alias("slots"))
    )


def _to_bucket_members(
    df: DataFrame, column: str, is_indexed: Column, *extra_cols: str
) -> DataFrame:
    """Key each row by its ``piece`` bucket, with ``rest`` as ``column`` minus that segment."""
    prefix = F.left(F.col(column), F.col("piece.start"))
    suffix = F.substr(F.col(column), F.expr("piece.start + piece.size + 1"))
    remainder = F.concat(prefix, suffix).alias("rest")
    return df.select(
        "piece.bucket",
        "node",
        "text",
        remainder,
        is_indexed.alias("indexed"),
        *extra_cols,
    )


def _split_skewed_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Repeatedly split skewed buckets, unless that significantly increases the candidate pairs.

    Millions of templated lines can share a segment. Two of them can only match if their remainders
    without that segment also match, so the same join is applied to the remainders.
    """
    pair_count = (F.count_if("indexed") * (F.count("*") - 1).cast("double")).alias(
        "pairs"
    )
    finalized = []
    while True:
        bucket_sizes = members.groupBy("bucket").agg(pair_count)
        skewed_buckets = Lookup.of(
            bucket_sizes.where(F.col("pairs") > TEXTS_PER_TILE**2), ["bucket"]
        )
        if not skewed_buckets.size_bytes:
            return reduce(DataFrame.unionByName, finalized, members)
        refined = _refine_buckets(
            join_lookups(members, skewed_buckets, how="left_semi"), max_edits
        )
        child_sizes = store(
            refined.groupBy("parent", "bucket").agg(pair_count).where("pairs > 0")
        )
        parent_totals = child_sizes.groupBy(F.col("parent").alias("bucket")).agg(
            F.sum("pairs").alias("after")
        )
        # Allow 10% more pairs, since an iteration that only shortens texts enables the next split.
        splittable = skewed_buckets.table.join(parent_totals, "bucket", "left").where(
            "nvl(after, 0) <= 1.1 * pairs"
        )
        split_buckets = Lookup.of(splittable.select("bucket"), ["bucket"])
        finalized.append(store(join_lookups(members, split_buckets, how="left_anti")))
        child_buckets = child_sizes.join(
            split_buckets.table.toDF("parent"), "parent"
        ).select("bucket")
        members = store(
            refined.join(store(child_buckets), "bucket", "left_semi").drop("parent")
        )


def _refine_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Re-segment each bucket's remainders after stripping their common prefix and suffix."""
    common_prefix_len = F.udf(lambda low, high: len(commonprefix([low, high])), "int")
    prefix_len, suffix_len = (
        common_prefix_len(F.min(col), F.max(col)) for col in ("rest", F.reverse("rest"))
    )
    affix_lengths = members.groupBy("bucket").agg(
        prefix_len.alias("head"),
        suffix_len.alias("tail"),
        F.min(F.length("rest")).alias("shortest"),
    )
    trim_expr = "substring(rest, head + 1, length(rest) - least(head + tail, shortest))"
    # Use an empty string if the remainders are too short to segment, leaving the bucket unsplit.
    trimmed = join_lookups(members, Lookup.of(affix_lengths, ["bucket"])).withColumn(
        "core", F.expr(f"if(shortest - head - tail > {max_edits}, {trim_expr}, '')")
    )
    segments = F.posexplode(
        _build_segments_and_probes("core", F.col("bucket"), max_edits)
    ).alias("slot", "piece")
    exploded = trimmed.select(
        F.col("bucket").alias("parent"), "node", "text", "core", "indexed", segments
    )
    is_indexed = F.col("indexed") & (F.col("slot") <= max_edits)
    return store(_to_bucket_members(exploded, "core", is_indexed, "parent"))


def _verify(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of verified edges. Input rows must be sorted by bucket and tile."""
    rows = (
        row
        for batch in iter_text_slices(batches)
        for row in zip(*batch.to_pydict().values())
    )
    tiles = (list(zip(*tile))[2:] for _, tile in groupby(rows, lambda row: row[:2]))
    edges = (
        edge for columns in tiles for edge in _verify_tile_pairs(*columns, max_edits)
    )
    for edge_batch in batched(edges, _LINKS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(node_ids, pa.int64()) for node_ids in zip(*edge_batch)],
            ["a", "b"],
        )


def _verify_tile_pairs(
    nodes: tuple[int, ...],
    texts: tuple[str, ...],
    indexed: tuple[bool, ...],
    probing: tuple[bool, ...],
    max_edits: int,
) -> Iterator[tuple[int, int]]:
    """Yield a tile's pairs within ``max_edits``, skipping those already in the same component."""
    sketches = np.array([_bigram_parity_sketch(text) for text in texts])
    components = np.arange(len(nodes))
    is_probing = np.array(probing)
    for i in np.flatnonzero(indexed):
        is_candidate = np.bitwise_count(sketches ^ sketches[i]) <= 4 * max_edits
        for j in np.flatnonzero(
            is_candidate & is_probing & (components != components[i])
        ):
            if components[j] != components[i] and is_within_edit_distance(
                texts[i], texts[j], max_edits
            ):
                components[components == components[j]] = components[i]
                yield nodes[i], nodes[j]


def _bigram_parity_sketch(text: str) -> np.uint64:
    """Compute a 64-bit parity sketch of character bigrams. One edit flips at most four bits."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    bit_positions = (
        splitmix64(code_points[:-1] << 32 | code_points[1:]).view(np.uint64) >> 58
    )
    return np.bitwise_xor.reduce(np.uint64(1) << bit_positions)
