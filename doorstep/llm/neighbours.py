"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Buckets are grouped into *cells*, and vectors and queries are co-located by shuffling on the cell.
Within a cell, each query is compared only with the vectors in the buckets that it probes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.arrays import distinct, ragged_indices, find_run_starts
from doorstep.llm.corpus import deduplicate_by_key
from doorstep.llm.cross_polytope import CrossPolytopeLSH
from doorstep.llm.steps import split_into_tiles, store

BUCKETS_PER_CELL = 128
VECTORS_PER_TILE = 16_384

_ROWS_PER_BATCH = 256
# Rounding error in a matrix product varies by position; this keeps ties in the candidate set.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the LSH index and for tuning the probe count.

    Buckets hold about ``bucket_size`` vectors. Up to ``tuning_queries`` queries are also answered
    by brute force, and the probe count is tuned to reach ``recall`` on that sample. More tables
    mean fewer comparisons but a larger shuffle, since each table holds every vector.
    """

    tables: int = 8
    bucket_size: int = 64
    recall: float = 0.97
    tuning_queries: int = 128
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find ``count`` neighbours per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The score
    is the cosine similarity in double precision, with ties broken by the smaller id. A query with
    too few candidates falls back to brute force, so it gets fewer rows only if no more exist.

    Vectors that are null, zero, or have a null or non-finite component are dropped, and shorter
    ones are zero-padded. Ids are deduplicated with ``deduplicate_by_key`` and other columns are
    ignored. The result is empty if either input is empty.
    """
    k = count + 1
    # Duplicate vectors tie, so only the first k can be in a result. Duplicate queries run once.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    indexed = store(
        _filter_valid_vectors(vectors)
        .withColumn("n", duplicate_rank)
        .where(F.col("n") <= k)
        .drop("n")
    )
    queries = _filter_valid_vectors(queries)
    unique_queries = store(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    )

    max_dim = (
        indexed.unionByName(unique_queries).agg(F.max(F.size("embedding"))).first()[0]
        or 1
    )
    bits = (indexed.count() // config.bucket_size).bit_length()
    lsh = CrossPolytopeLSH(
        1 << (max_dim - 1).bit_length(), bits, config.tables, config.seed
    )
    single_bucket_lsh = replace(lsh, bits=0, tables=1)

    sample = store(
        unique_queries.orderBy(F.xxhash64("vec_id")).limit(config.tuning_queries)
    )
    ground_truth = _search_buckets(indexed, sample, single_bucket_lsh, 1, k)
    num_probes = _tune_probe_count(
        _collect_ground_truth_pairs(ground_truth, sample, indexed), lsh, config.recall
    )
    matches = _search_buckets(indexed, unique_queries, lsh, num_probes, k)

    complete_ids = matches.where(F.col("rank") == k).select(
        F.col("asker").alias("vec_id")
    )
    incomplete = store(unique_queries.join(complete_ids, "vec_id", "left_anti"))
    if not incomplete.isEmpty():
        complete = matches.join(
            incomplete.select(F.col("vec_id").alias("asker")), "asker", "left_anti"
        )
        matches = complete.unionByName(
            _search_buckets(indexed, incomplete, single_bucket_lsh, 1, k)
        )

    results = (
        queries.toDF("query_id", "embedding")
        .join(unique_queries.toDF("embedding", "asker"), "embedding")
        .join(matches, "asker")
        .where("vec_id != query_id")
    )
    return _select_top_k(results, "query_id", count)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return deduplicate_by_key(df, "vec_id", "embedding").where(is_finite & is_nonzero)


def _select_top_k(scored: DataFrame, query_col: str, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), "vec_id")
    )
    return scored.select(query_col, rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )


def _search_buckets(
    indexed: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopeLSH,
    num_probes: int,
    count: int,
) -> DataFrame:
    """Return the top ``count`` vectors in the probed buckets of each query (``asker``)."""

    def explode_to_cells(df: DataFrame, depth: int | None) -> DataFrame:
        df = df.select("vec_id", "embedding")
        return df.mapInArrow(
            lambda batches: _assign_cells(batches, lsh, depth),
            f"{df.schema.toDDL()}, cell bigint, buckets array<bigint>",
        ).withColumns(
            {"indexed": F.lit(depth is None), "probing": F.lit(depth is not None)}
        )

    combined = explode_to_cells(indexed, None).unionByName(
        explode_to_cells(queries, num_probes)
    )
    tiles = split_into_tiles(combined, "cell", "vec_id", VECTORS_PER_TILE).groupBy(
        "cell", "tile"
    )
    scored = tiles.applyInArrow(
        lambda tile: _rerank(tile, lsh.width, count),
        "asker long, vec_id long, score double",
    )
    deduplicated = scored.groupBy("asker", "vec_id").agg(F.max("score").alias("score"))
    return store(_select_top_k(deduplicated, "asker", count))


def _assign_cells(
    batches: Iterable[pa.RecordBatch], lsh: CrossPolytopeLSH, num_probes: int | None
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per cell that it hashes to or, given ``num_probes``, that it probes."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            vectors = _normalize_and_pad(chunk["embedding"], lsh.width)
            if num_probes is None:
                table_buckets = lsh.buckets(vectors).T[:, :, None]
            else:
                table_buckets = [
                    lsh.probes(vectors, table, num_probes)
                    for table in range(lsh.tables)
                ]
            for table, buckets in enumerate(table_buckets):
                rows = np.indices(buckets.shape)[0].ravel()
                bucket_ids = np.sort(buckets).ravel()
                cells = bucket_ids // BUCKETS_PER_CELL * lsh.tables + table
                starts = find_run_starts(cells * _ROWS_PER_BATCH + rows)
                bucket_lists = pa.ListArray.from_arrays(
                    np.append(starts, len(bucket_ids)), bucket_ids
                )
                repeated = chunk.take(rows[starts]).append_column("cell", cells[starts])
                yield repeated.append_column("buckets", bucket_lists)


def _rerank(tile: pa.Table, dim: int, count: int) -> pa.Table:
    """Return the top ``count`` candidates for each query in a tile, by exact cosine similarity."""
    ids = tile["vec_id"].to_numpy()
    vectors = _normalize_and_pad(tile["embedding"], dim)
    buckets = pc.list_flatten(tile["buckets"]).to_numpy()
    rows, _ = ragged_indices(pc.list_value_length(tile["buckets"]).to_numpy())
    indexed = tile["indexed"].to_numpy()[rows]

    candidate_pairs = [np.empty((2, 0), np.int64)]
    for bucket in distinct(buckets[indexed]):
        members = rows[(buckets == bucket) & indexed]
        queries = rows[(buckets == bucket) & ~indexed]
        kth = max(0, len(members) - count)
        for start in range(0, len(queries), _ROWS_PER_BATCH):
            cosines = (
                vectors[queries[start : start + _ROWS_PER_BATCH]] @ vectors[members].T
            )
            threshold = (
                np.partition(cosines, kth, axis=1)[:, [kth]] - _ROUNDING_TOLERANCE
            )
            query_idx, member_idx = np.nonzero(cosines >= threshold)
            candidate_pairs.append([queries[start + query_idx], members[member_idx]])

    query_idx, member_idx = np.hstack(candidate_pairs)
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), VECTORS_PER_TILE):
        chunk = slice(start, start + VECTORS_PER_TILE)
        scores[chunk] = (vectors[query_idx[chunk]] * vectors[member_idx[chunk]]).sum(
            axis=1
        )
    order = np.lexsort((ids[member_idx], -scores, query_idx))
    top_k = order[ragged_indices(np.bincount(query_idx))[1] < count]
    return pa.table(
        {
            "asker": ids[query_idx[top_k]],
            "vec_id": ids[member_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _collect_ground_truth_pairs(
    matches: DataFrame, sample: DataFrame, indexed: DataFrame
) -> pa.Table:
    """Collect (query, true neighbour) vector pairs to the driver, bounded by the sample size."""
    queries = sample.select(
        F.col("vec_id").alias("asker"), F.col("embedding").alias("query")
    )
    pairs = matches.where("asker != vec_id").join(queries, "asker")
    return (
        indexed.join(F.broadcast(pairs), "vec_id")
        .select("query", "embedding")
        .toArrow()
    )


def _tune_probe_count(pairs: pa.Table, lsh: CrossPolytopeLSH, recall: float) -> int:
    """Return the fewest probes per table for a ``recall`` fraction of pairs to collide in any table."""
    if not len(pairs):
        return 1
    queries, neighbours = (
        _normalize_and_pad(column, lsh.width) for column in pairs.columns
    )
    target_buckets = lsh.buckets(neighbours)
    min_probes = np.full(len(pairs), np.inf)
    depth = 1
    while np.isinf(num_probes := np.quantile(min_probes, recall, method="higher")):
        depth *= 4
        missed = np.flatnonzero(np.isinf(min_probes))
        for chunk in np.array_split(missed, min(len(missed), depth)):
            for table in range(lsh.tables):
                hits = (
                    lsh.probes(queries[chunk], table, depth)
                    == target_buckets[chunk, table, None]
                )
                hit_rank = np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
                min_probes[chunk] = np.minimum(min_probes[chunk], hit_rank)
    return int(num_probes)


def _normalize_and_pad(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows, zero-padded to ``dim`` dimensions."""
    matrix = np.zeros((len(vectors), dim))
    mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
