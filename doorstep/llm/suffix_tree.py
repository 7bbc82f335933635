"""A word-level language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

The root is a unigram model with add-one smoothing. Every other state is a context, whose parent is
the same context without its oldest token. It interpolates its next-token distribution with its
parent's::

    p(token | state) = weight * (count - 1) / mass + (1 - weight) * p(token | parent)

A context is retained if that distribution diverges enough from its parent's. A token is scored
using the longest retained context that precedes it.

Contexts are hashes, and an entry's key is ``state XOR token``. The vocabulary, states and
next-token counts all grow with the corpus, so they stay in distributed tables.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep import sizing
from doorstep.llm.arrays import find_run_starts, splitmix64
from doorstep.llm.corpus import deduplicate_by_key, select_texts
from doorstep.llm.key_filter import KeyFilter
from doorstep.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    RecordType,
    coalesce_blocks,
    iter_bucket_batches,
)
from doorstep.llm.steps import Materializer, interim_store, store, iter_text_slices
from doorstep.llm.words import Words
from doorstep.session import session_setting

ROOT = 0
END = 1
INTERPOLATION_WEIGHTS = (0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.99)

# Entries with at least this relative frequency are sent to every task (at most 1 / COMMON_SHARE
# per depth). They resolve most lookups and remove the hot keys from the join that handles the rest.
COMMON_SHARE = 1e-6

# Bytes of input text per shuffle bucket. Counts are held in memory, whereas lookups are streamed
# through the receiving task, so lookup buckets can be larger.
TEXT_BYTES_PER_BUCKET = 4 << 20
TEXT_BYTES_PER_LOOKUP_BUCKET = 8 << 20

_BUCKETS_PER_TASK = 4

_TERM_COLUMNS = ("n_known", "base_score", "score")
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

_TERM_FIELDS = list(zip(_TERM_COLUMNS, ("<i8", "<f8", "<f8")))
_NEXT_TOKEN_RECORD = RecordType(
    0, [("state", "<i8"), ("token", "<i8"), ("count", "<i8")]
)
# Sorting by kind puts a bucket's terms before its lookups.
_TERM_RECORD = RecordType(1, [("key", "<i8"), *_TERM_FIELDS])
_LOOKUP_RECORD = RecordType(2, [("key", "<i8"), ("doc_id", "<i8")])
_PARTIAL_SUM_RECORD = RecordType(
    3, [("doc_id", "<i8"), ("n_tokens", "<i8"), *_TERM_FIELDS]
)
# Each record holds one key bucket's contribution to one of a document's totals.
_ADDEND_RECORDS = {
    name: RecordType(kind, [("doc_id", "<i8"), (name, dtype)])
    for kind, (name, dtype) in enumerate(_PARTIAL_SUM_RECORD.fields[1:])
}


@dataclass(frozen=True)
class GrowthConfig:
    """Thresholds for evaluating and retaining candidate contexts.

    Every context that precedes at least ``min_count`` tokens is evaluated, regardless of corpus
    size. ``min_divergence`` is in nats.
    """

    max_depth: int = 3
    min_count: int = 8
    min_divergence: float = 0.02


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree that represents a token's log10 probability as a sum of terms.

    Each retained state on the path from the root to the longest context adds its ``escape``, the
    backoff weight log10(1 - weight), plus its ``boost`` for the token if ``entries`` has one.
    ``states`` holds the non-root states, each with the ``key`` of the entry that transitions to it.
    """

    train_tokens: int
    vocabulary: int
    depth: int
    states: DataFrame
    entries: DataFrame

    @property
    def root_escape(self) -> float:
        return -math.log10(self.train_tokens + self.vocabulary + 1)


def fit_suffix_tree(
    documents: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Fit a suffix tree on all documents, with one counting pass per depth.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Tokens
    are identified by 64-bit hashes. Input edge cases are handled as in ``score_documents``. With
    no documents, the unknown token is the only token and has probability 1.
    """
    spark = documents.sparkSession
    with (
        # Use a shuffled hash join to skip the sort when all partitions of one side are this small.
        session_setting(
            spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
        ),
        # Hashes and probabilities repeat too rarely to benefit from dictionary encoding.
        session_setting(spark, "parquet.enable.dictionary", "false"),
        interim_store(spark) as store_interim,
    ):
        return _grow_tree(
            deduplicate_by_key(select_texts(documents)).select("text"),
            config,
            store_interim,
        )


def score_documents(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the log10 probability of the whole text under the tree, ``base_score`` is the same
    under the root alone, and ``n_known`` is the number of tokens that were seen in training.

    A null or empty text has only the end token, and texts are never truncated. Ids are handled as
    in ``deduplicate_by_key``, other columns are ignored, and empty input gives an empty result.
    """
    texts = deduplicate_by_key(select_texts(documents))
    num_buckets = _bucket_count(
        texts, TEXT_BYTES_PER_LOOKUP_BUCKET, tree.entries.count()
    )
    # Run one pass per depth so that only one depth's lookups are on disk at a time. The root's
    # terms are mostly common, so it does not need a separate pass.
    passes = [{0, tree.depth}, *({depth} for depth in range(1, tree.depth))]
    partial_scores = (
        store(_score_depths(texts, tree, depths, num_buckets)) for depths in passes
    )
    total_root_escape = F.max("n_tokens") * tree.root_escape
    return (
        reduce(DataFrame.unionByName, partial_scores)
        .groupBy("doc_id")
        .agg(
            F.max("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("base_score") + total_root_escape).alias("base_score"),
            (F.sum("score") + total_root_escape).alias("score"),
        )
    )


def _grow_tree(
    texts: DataFrame, config: GrowthConfig, store_interim: Materializer
) -> SuffixTree:
    """Build the tree and materialize it so that it outlives the ``store_interim`` tables."""
    num_buckets = _bucket_count(texts, TEXT_BYTES_PER_BUCKET)
    counts = store_interim(_count_next_tokens(texts, 0, num_buckets, min_count=1))
    total_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    level = counts.withColumn(
        "probability", (F.col("count") + 1) / (total_tokens + vocab_size + 1)
    )
    entries = counts.selectExpr(
        "token AS key", "0 AS depth", "count", "log10(count + 1) AS boost"
    )
    states = entries.limit(0).selectExpr(
        "key", "depth", "count AS visits", "0D AS weight"
    )
    depth = 0
    while depth < config.max_depth:
        contexts = store_interim(_extend_contexts(level, depth, config.min_count))
        if contexts.isEmpty():
            break
        depth += 1
        # A token can only repeat after a context if it also repeats after that context's parent.
        repeated_keys = counts.where("count > 1").selectExpr("state ^ token")
        filters = KeyFilter.of(contexts.select("state")), KeyFilter.of(repeated_keys)
        counts = store_interim(
            _count_next_tokens(texts, depth, num_buckets, min_count=2, filters=filters)
        )
        next_tokens = store_interim(
            _get_next_tokens(counts, store_interim(_with_mass(contexts, counts)), level)
        )
        evaluated = store_interim(
            _evaluate_contexts(next_tokens, contexts, config.min_divergence)
        )
        evaluated = evaluated.withColumn("depth", F.lit(depth))
        level = _smooth_probabilities(next_tokens, evaluated)
        entries = entries.unionByName(level.where("weight > 0").select(entries.columns))
        states = states.unionByName(
            evaluated.where("weight > 0").select(states.columns)
        )
    states = states.withColumn("escape", F.log10(1 - F.col("weight")))
    return SuffixTree(total_tokens, vocab_size, depth, store(states), store(entries))


def _bucket_count(texts: DataFrame, bytes_per_bucket: int, terms: int = 0) -> int:
    """Return a bucket count large enough that each bucket's tokens and terms fit in a task."""
    size = texts.agg(F.sum(F.octet_length("text").cast("bigint") + 1)).first()[0] or 0
    lower_bounds = math.ceil(terms / sizing.MAX_ROWS_PER_TASK), math.ceil(
        size / bytes_per_bucket
    )
    return max(
        _BUCKETS_PER_TASK * sizing.get_parallelism(texts.sparkSession), *lower_bounds
    )


def _extend_contexts(level: DataFrame, depth: int, min_count: int) -> DataFrame:
    """Return the candidate contexts for the next depth, one per frequent (state, token) pair.

    As a single-token context, the end token represents the start of a text.
    """

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, parent_key, visits = (column.to_numpy() for column in batch.columns)
            parent = splitmix64(parent_key) if depth else np.full_like(key, ROOT)
            columns = {
                "key": key,
                "state": splitmix64(key),
                "parent": parent,
                "visits": visits,
            }
            yield pa.record_batch(columns)

    frequent = level.where(F.col("count") >= min_count)
    if depth:
        frequent = frequent.where(F.col("token") != END)
    pairs = frequent.selectExpr(
        "state ^ token", "parent ^ token" if depth else "token", "count"
    )
    schema = "key bigint, state bigint, parent bigint, visits bigint"
    return pairs.toDF("key", "shorter", "visits").mapInArrow(extend, schema)


def _with_mass(contexts: DataFrame, counts: DataFrame) -> DataFrame:
    masses = counts.groupBy("state").agg(F.sum(F.col("count") - 1).alias("mass"))
    return masses.join(contexts.drop("key"), "state")


def _get_next_tokens(
    counts: DataFrame, states: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return tokens that follow a context more than once, with their parent-context probability."""
    parent_probs = parents.selectExpr(
        "state AS parent", "token", "probability AS inherited"
    )
    next_tokens = counts.join(states, "state").join(
        parent_probs.hint("merge"), ["parent", "token"]
    )
    return next_tokens.drop("parent")


def _evaluate_contexts(
    next_tokens: DataFrame, contexts: DataFrame, min_divergence: float
) -> DataFrame:
    """Assign each context its best ``weight``, or zero if no weight reaches ``min_divergence``.

    The Kullback-Leibler divergence is a leave-one-out estimate. With raw counts, every sparse
    context would appear to diverge.
    """
    ratio = (
        (F.col("count") - 2)
        / F.greatest(F.col("mass") - 1, F.lit(1))
        / F.col("inherited")
    )
    singleton_count = F.col("visits") - F.sum("count")
    gains = [
        F.sum(F.col("count") * F.log(weight * ratio + 1 - weight))
        + singleton_count * math.log(1 - weight)
        for weight in INTERPOLATION_WEIGHTS
    ]
    divergences = F.array(*(gain / F.col("visits") for gain in gains))
    evaluated = next_tokens.groupBy("state", "visits").agg(
        divergences.alias("divergences")
    )
    max_divergence = F.array_max("divergences")
    best_position = F.array_position("divergences", max_divergence).cast("int")
    best_weight = F.element_at(
        F.array(*map(F.lit, INTERPOLATION_WEIGHTS)), best_position
    )
    weight = F.when(max_divergence >= min_divergence, best_weight).otherwise(0.0)
    return evaluated.select("state", weight.alias("weight")).join(contexts, "state")


def _smooth_probabilities(next_tokens: DataFrame, evaluated: DataFrame) -> DataFrame:
    weighted = next_tokens.join(evaluated.drop("key", "visits"), "state")
    context_prob = F.expr("weight * (count - 1) / mass")
    backoff_prob = F.expr("(1 - weight) * inherited")
    return weighted.withColumns(
        {
            "key": F.expr("state ^ token"),
            "probability": context_prob + backoff_prob,
            "boost": F.log10(1 + context_prob / backoff_prob),
        }
    )


def _count_next_tokens(
    texts: DataFrame,
    depth: int,
    num_buckets: int,
    min_count: int,
    filters: tuple[KeyFilter, KeyFilter] | None = None,
) -> DataFrame:
    """Count how often each ``token`` follows each ``state`` of the given depth across all texts.

    With ``filters``, the state must pass the first filter and the parent entry's key the second.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            tokens, _ = _tokenize(batch["text"])
            *ancestors, contexts = _iter_context_hashes(tokens, depth)
            if filters:
                candidates = np.flatnonzero(filters[0].may_hold(contexts))
                candidates = candidates[
                    filters[1].may_hold(ancestors[-1][candidates] ^ tokens[candidates])
                ]
                contexts = contexts[candidates]
                tokens = tokens[candidates]
            states, next_tokens, counts = _sum_pair_counts(
                contexts, tokens, np.ones_like(tokens)
            )
            yield _NEXT_TOKEN_RECORD.pack(
                states ^ next_tokens, num_buckets, states, next_tokens, counts
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        states, tokens, counts = _sum_pair_counts(
            *_NEXT_TOKEN_RECORD.unpack(bucket).values()
        )
        is_frequent = counts >= min_count
        return pa.table(
            {
                "state": states[is_frequent],
                "token": tokens[is_frequent],
                "count": counts[is_frequent],
            }
        )

    partial_counts = _repartition_round_robin(
        _pack_blocks(texts, count_partition, num_buckets), num_buckets
    ).groupBy("bucket")
    return partial_counts.applyInArrow(
        merge_counts, "state bigint, token bigint, count bigint"
    )


def _pack_blocks(rows: DataFrame, pack: Callable, num_buckets: int) -> DataFrame:
    """Apply ``pack`` to each partition's batches and coalesce the output into full blocks."""
    return rows.mapInArrow(
        lambda batches: coalesce_blocks(pack(batches), num_buckets), PACKED_BLOCK_SCHEMA
    )


def _repartition_round_robin(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Assign buckets to partitions round-robin, as hash partitioning would spread them unevenly."""
    return blocks.repartitionById(math.ceil(num_buckets / _BUCKETS_PER_TASK), "bucket")


def _sum_pair_counts(
    states: np.ndarray, tokens: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct (state, token) pair with the sum of its ``counts``."""
    keys = states ^ tokens
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    first_indices = order[starts]
    return (
        states[first_indices],
        tokens[first_indices],
        np.add.reduceat(counts[order], starts),
    )


def _build_score_terms(tree: SuffixTree, depth: int) -> DataFrame:
    """Return the terms that each occurrence of a ``key`` at this depth adds to a document's totals.

    A key contributes its boost and, on behalf of the next token, the escape of the state it
    transitions to. The end token transitions to the start state, which also occurs once per text.
    """
    boosts = tree.entries.where(F.col("depth") == depth).selectExpr(
        "key", "count", "if(depth = 0, 1L, 0L)", "if(depth = 0, boost, 0D)", "boost"
    )
    next_states = tree.states.where(F.col("depth") == depth + 1)
    escapes = next_states.selectExpr("key", "visits", "0L", "0D", "escape")
    return boosts.union(escapes).toDF("key", "count", *_TERM_COLUMNS)


def _score_depths(
    texts: DataFrame, tree: SuffixTree, depths: set[int], num_buckets: int
) -> DataFrame:
    """Return each document's ``n_tokens`` and the sums of its score terms at the given depths."""
    terms = {depth: _build_score_terms(tree, depth) for depth in depths}
    is_common = F.col("count") >= COMMON_SHARE * tree.train_tokens
    local_terms = {
        depth: (
            _collect_terms_by_key(rows.where(is_common)),
            KeyFilter.of(rows.where(~is_common).select("key")),
        )
        for depth, rows in terms.items()
    }
    rare_terms = (
        reduce(DataFrame.union, terms.values())
        .where(~is_common)
        .select("key", *_TERM_COLUMNS)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield from _score_common_terms(batch, local_terms, num_buckets)

    def pack_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *values = (column.to_numpy() for column in batch.columns)
            yield _TERM_RECORD.pack(keys, num_buckets, keys, *values)

    def resolve_lookups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sums in _score_rare_terms(batches):
            ids = sums.pop("doc_id")
            for name, values in sums.items():
                nonzero = np.flatnonzero(values)
                yield _ADDEND_RECORDS[name].pack(
                    ids[nonzero], num_buckets, ids[nonzero], values[nonzero]
                )

    term_blocks = _pack_blocks(
        rare_terms.coalesce(num_buckets // _BUCKETS_PER_TASK), pack_terms, num_buckets
    )
    copartitioned = _repartition_round_robin(
        _pack_blocks(texts, score_partition, num_buckets).union(term_blocks),
        num_buckets,
    )
    addends = _pack_blocks(
        copartitioned.sortWithinPartitions("bucket", "kind"),
        resolve_lookups,
        num_buckets,
    )
    return (
        _repartition_round_robin(addends, num_buckets)
        .groupBy("bucket")
        .applyInArrow(_sum_addends, _SCORE_SCHEMA)
    )


def _collect_terms_by_key(terms: DataFrame) -> pd.DataFrame:
    summed = terms.groupBy("key").sum(*_TERM_COLUMNS).toDF("key", *_TERM_COLUMNS)
    return summed.toArrow().to_pandas().set_index("key")


def _score_common_terms(
    documents: pa.RecordBatch,
    local_terms: dict[int, tuple[pd.DataFrame, KeyFilter]],
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield lookups for keys that may match a rare term, then each document's common-term sums.

    ``local_terms`` maps each depth being scored to its common terms and a filter of its rare keys.
    """
    ids = documents["doc_id"].to_numpy()
    tokens, counts = _tokenize(documents["text"])
    doc_indices = np.repeat(np.arange(len(ids)), counts)
    partial_sums = []
    for depth, contexts in enumerate(_iter_context_hashes(tokens, max(local_terms))):
        if depth not in local_terms:
            continue
        common_terms, rare_keys = local_terms[depth]
        keys = contexts ^ tokens
        is_match, sums = _sum_terms(common_terms, keys, doc_indices, len(ids))
        partial_sums.append(sums)
        candidates = np.flatnonzero(~is_match)
        candidates = candidates[rare_keys.may_hold(keys[candidates])]
        yield _LOOKUP_RECORD.pack(
            keys[candidates],
            num_buckets,
            keys[candidates],
            ids[doc_indices[candidates]],
        )
    # Partial sums need no term lookup, so they can all be routed through any single bucket.
    yield _PARTIAL_SUM_RECORD.pack(
        np.full_like(ids, ids[0]),
        num_buckets,
        ids,
        counts,
        *map(sum, zip(*partial_sums)),
    )


def _score_rare_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    """Resolve each bucket's lookups against its terms, and pass partial sums through.

    Only the terms are held in memory. Lookups are streamed, however frequent a key is.
    """
    for _, bucket in groupby(iter_bucket_batches(batches), itemgetter(0)):
        terms = None
        for kind, runs in groupby(bucket, itemgetter(1)):
            payloads = map(itemgetter(2), runs)
            if kind == _TERM_RECORD.kind:
                term_rows = pd.concat(
                    pd.DataFrame(_TERM_RECORD.unpack(payload)) for payload in payloads
                )
                terms = term_rows.groupby("key", sort=False).sum()
            elif kind == _PARTIAL_SUM_RECORD.kind:
                yield from map(_PARTIAL_SUM_RECORD.unpack, payloads)
            elif terms is not None:
                yield from (_sum_lookups(terms, payload) for payload in payloads)


def _sum_lookups(terms: pd.DataFrame, lookups: pa.RecordBatch) -> dict[str, np.ndarray]:
    keys, doc_ids = _LOOKUP_RECORD.unpack(lookups).values()
    doc_indices, unique_ids = pd.factorize(doc_ids)
    _, sums = _sum_terms(terms, keys, doc_indices, len(unique_ids))
    return {"doc_id": unique_ids, **dict(zip(_TERM_COLUMNS, sums))}


def _sum_addends(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's addends by document.

    Every document has at least one token, so the ``n_tokens`` addends cover all ids.
    """
    kinds = bucket["kind"].to_numpy()
    addends = {
        name: record_type.unpack(bucket.filter(kinds == record_type.kind))
        for name, record_type in _ADDEND_RECORDS.items()
    }
    ids = pd.Index(addends["n_tokens"]["doc_id"])
    sums = {"doc_id": ids.to_numpy()}
    for name, columns in addends.items():
        doc_indices = ids.get_indexer(columns["doc_id"])
        values = columns[name]
        sums[name] = np.bincount(doc_indices, values, len(ids)).astype(values.dtype)
    return pa.table(sums)


def _sum_terms(
    terms: pd.DataFrame, keys: np.ndarray, doc_indices: np.ndarray, size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a mask of the keys found in ``terms``, and term sums for each of ``size`` documents."""
    term_indices = terms.index.get_indexer(keys)
    is_match = term_indices >= 0
    term_indices, matched_docs = term_indices[is_match], doc_indices[is_match]
    columns = (terms[name].to_numpy() for name in _TERM_COLUMNS)
    return is_match, [
        np.bincount(matched_docs, values[term_indices], size).astype(values.dtype)
        for values in columns
    ]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes, including end tokens, and the token count per text."""
    words = Words.between_spaces(texts)
    return np.insert(words.hashes(), np.cumsum(words.counts), END), words.counts + 1


def _iter_context_hashes(tokens: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n tokens preceding each position, for n from 0 to ``depth``."""
    contexts = np.full_like(tokens, ROOT)
    yield contexts
    for _ in range(depth):
        contexts = splitmix64(np.roll(contexts ^ tokens, 1))
        yield contexts
