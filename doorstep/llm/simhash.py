"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and ball hashing.

Two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of both. Each
fingerprint therefore emits all variants in that radius, and candidates are matched by variant.

There are 2,081 variants for r = 4. They are partitioned by their low bits, the *cell*. All
variants of a fingerprint in the same cell are shuffled as a single row, which the receiving task
expands. A cell that would expand beyond the per-task limit is split on additional bits.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doorstep import sizing
from doorstep.llm.arrays import distinct, find_run_starts
from doorstep.llm.corpus import deduplicate_by_key, select_texts
from doorstep.llm.steps import store
from doorstep.operators.components import find_connected_components
from doorstep.operators.skew import Lookup, join_lookups

BITS = 64
SHINGLE_SEED = 42
MAX_VARIANTS_PER_CELL = 2_000_000

# Target cells smaller than the limit by this factor, so that only dense clusters exceed it.
_HEADROOM = 2
_BITS_PER_SPLIT = 8


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. No match is missed.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Texts are never truncated. Ids are handled as
    in ``deduplicate_by_key``, other columns are ignored, and empty input gives an empty result.
    """
    return _compute_components(
        deduplicate_by_key(select_texts(documents)), shingle_words, max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns."""
    documents = deduplicate_by_key(documents)
    components = _compute_components(
        select_texts(documents), shingle_words, max_distance
    )
    duplicate_ids = store(components.where("doc_id != component_id").select("doc_id"))
    return documents.join(duplicate_ids, "doc_id", "left_anti")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
        -1, BITS
    )
    return (
        np.packbits(bits.sum(axis=0, dtype=np.int32) > len(bits) / 2)
        .view(np.int64)
        .item()
    )


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table with one ``node`` per distinct ``fingerprint``.
    """
    radius = math.ceil(max_distance / 2)
    num_cells = (
        fingerprints.count()
        * _hamming_ball_size(BITS, radius)
        * _HEADROOM
        / MAX_VARIANTS_PER_CELL
    )
    start_bit, cell_bits = 0, min(BITS, int(num_cells).bit_length())
    pending = fingerprints.withColumn("variant", F.col("fingerprint"))
    edges = None
    while True:
        # Repartition before the explode, as sizing by the stored input would give too few tasks.
        repartitioned = pending.repartition(
            sizing.get_shuffle_partitions(fingerprints.sparkSession), "variant"
        )
        pending = _expand_into_cells(repartitioned, start_bit, cell_bits, radius)
        variant_counts = F.lit(
            [_hamming_ball_size(BITS - cell_bits, flips) for flips in range(radius + 1)]
        )
        cell_sizes = pending.groupBy("cell").agg(
            F.sum(variant_counts[_remaining_flips(radius)]).alias("load")
        )
        is_oversized = (F.col("load") > MAX_VARIANTS_PER_CELL) & F.lit(cell_bits < BITS)
        oversized_cells = Lookup.of(cell_sizes.where(is_oversized), ["cell"])
        flagged = join_lookups(pending, oversized_cells)

        new_edges = _build_edges_by_cell(
            flagged.where("load IS NULL").drop("load"), cell_bits, max_distance
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)
        if not oversized_cells.size_bytes:
            return store(edges)
        pending = store(
            flagged.where("load IS NOT NULL").select("node", "fingerprint", "variant")
        )
        start_bit, cell_bits = cell_bits, min(BITS, cell_bits + _BITS_PER_SPLIT)


def _compute_components(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @F.arrow_udf("bigint")
    def compute_fingerprints(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch], pa.int64()
        )

    encoded = F.col("text").cast("binary")
    fingerprints = store(
        texts.select("doc_id", compute_fingerprints(encoded).alias("fingerprint"))
    )
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node")
    )
    nodes = Lookup.of(representatives, ["fingerprint"])
    roots = find_connected_components(build_hamming_edges(nodes.table, max_distance))
    components = nodes.table.join(roots.table, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    doc_components = join_lookups(fingerprints, nodes.part(components, ["fingerprint"]))
    return doc_components.select("doc_id", "fingerprint", "component_id")


def _expand_into_cells(
    rows: DataFrame, start_bit: int, cell_bits: int, radius: int
) -> DataFrame:
    """Explode rows into all variants within ``radius`` over bits ``[start_bit, cell_bits)``."""
    masks_by_flips = (
        _flip_masks(range(start_bit, cell_bits), flips) for flips in range(radius + 1)
    )
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in masks_by_flips
    )
    exploded = rows.withColumn(
        "mask", F.explode(F.expr(f"array({masks_sql})")[_remaining_flips(radius)])
    )
    variant = F.col("variant").bitwiseXOR(F.col("mask"))
    cell = variant if cell_bits == BITS else variant.bitwiseAND(2**cell_bits - 1)
    return exploded.select(
        "node", "fingerprint", variant.alias("variant"), cell.alias("cell")
    )


def _build_edges_by_cell(
    rows: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    radius = math.ceil(max_distance / 2)
    masks = [
        _flip_masks(range(cell_bits, BITS), radius - used_flips)
        for used_flips in range(radius + 1)
    ]
    return rows.groupBy("cell").applyInArrow(
        lambda cell: _build_cell_edges(cell, masks, max_distance), "a bigint, b bigint"
    )


def _build_cell_edges(
    cell: pa.Table, masks: list[np.ndarray], max_distance: int
) -> pa.Table:
    """Expand a cell's variants and link the fingerprints sharing a variant to the one nearest it.

    Two matching fingerprints both match the one nearest their midpoint, so a star graph can
    replace all pairs. ``masks[n]`` holds the remaining masks for a row with n bits already flipped.
    """
    cell = cell.sort_by("node")
    nodes, fingerprints, partial_variants = (
        cell[name].to_numpy() for name in ("node", "fingerprint", "variant")
    )
    used_flips = _hamming_distance(fingerprints, partial_variants)
    groups = [
        (np.flatnonzero(used_flips == flips), row_masks)
        for flips, row_masks in enumerate(masks)
    ]
    variants = np.concatenate(
        [
            (partial_variants[rows, None] ^ row_masks).ravel()
            for rows, row_masks in groups
        ]
    )
    row_indices = np.concatenate(
        [np.repeat(rows, len(row_masks)) for rows, row_masks in groups]
    )

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    shared = order[np.append(equals_next, False) | np.append(False, equals_next)]
    variants = variants[shared]
    row_indices = row_indices[shared]

    order = np.lexsort(
        (row_indices, _hamming_distance(fingerprints[row_indices], variants), variants)
    )
    row_indices = row_indices[order]
    starts = find_run_starts(variants[order])
    nearest = np.repeat(row_indices[starts], np.diff(starts, append=len(row_indices)))
    src, dst = np.divmod(distinct(row_indices * len(nodes) + nearest), len(nodes))
    is_match = _hamming_distance(fingerprints[src], fingerprints[dst]) <= max_distance

    roots = nodes[_find_component_roots(src[is_match], dst[is_match], len(nodes))]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's component, so that one edge per node suffices."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _remaining_flips(radius: int) -> Column:
    return radius - F.bit_count(F.col("variant").bitwiseXOR(F.col("fingerprint")))


def _flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` of the given bits set."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(num_bits: int, radius: int) -> int:
    return sum(math.comb(num_bits, count) for count in range(radius + 1))
