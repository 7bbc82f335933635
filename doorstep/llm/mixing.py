"""Mix sources by target weight into shuffled shards.

Each source's documents are put in a seeded random order and repeated over epochs until they reach
its target word count. That stream is split into blocks, a ``ShardTree`` assigns the blocks to
shards, and documents are shuffled within each shard. Documents are never split, and their text is
only joined back in the final step.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep import sizing
from doorstep.errors import InputError
from doorstep.llm.corpus import deduplicate_by_key, sanitize_text
from doorstep.llm.shard_tree import MAX_BLOCKS, ShardTree
from doorstep.llm.steps import store
from doorstep.operators.sequences import Sequences, RunningSum
from doorstep.sources.stores import create_small_df

# Weights come from configuration, so sources are few enough to collect and broadcast.
MAX_SOURCES = 100_000

# A source short of its target by more than this fraction is backfilled with shorter documents.
TOLERANCE = 0.01

PLACEMENT_COLUMNS = ["shard", "position", "epoch"]

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix. Sources without a weight are excluded.

    The mix has ``share`` times the corpus word count and uses each document at most ``max_epochs``
    times. It has at least ``min_shards`` shards, and more if a shard would exceed ``shard_words``.
    """

    weights: Mapping[Source, float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_words: int = 2**24
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class Inventory:
    """Word counts per document (``size``) and per source (in code point order, nulls last)."""

    documents: DataFrame
    source_sizes: dict[Source, int]

    @classmethod
    def of(cls, documents: DataFrame) -> "Inventory":
        """Count the words in each full text, split on ASCII whitespace. Null text counts as zero.

        Null is treated as a regular source. Ids are deduplicated with ``deduplicate_by_key``.
        """
        size = F.regexp_count(sanitize_text("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast(
            "bigint"
        )
        sizes = store(
            deduplicate_by_key(documents).select("doc_id", "source", size.alias("size"))
        )
        totals = sizes.groupBy("source").sum("size").orderBy(F.asc_nulls_last("source"))
        source_sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
        if len(source_sizes) > MAX_SOURCES:
            raise InputError(
                f"There are over {MAX_SOURCES} sources; group them before mixing."
            )
        return cls(sizes, source_sizes)


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, float]:
    """Allocate the word budget by weight, redistributing any source's shortfall by weight too."""
    weights = {source: Fraction(config.weights.get(source, 0)) for source in sizes}
    if min(weights.values(), default=0) < 0:
        raise ValueError("Weights must not be negative.")
    budget = Fraction(config.share) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        filter(weights.get, sizes), key=lambda name: sizes[name] / weights[name]
    ):
        target = min(
            budget * weights[source] / remaining_weight,
            config.max_epochs * sizes[source],
        )
        budget = budget - target
        remaining_weight = remaining_weight - weights[source]
        targets[source] = float(target)
    return targets


def with_targets(inventory: Inventory, config: MixConfig) -> DataFrame:
    """Add ``source_no``, ``source_size`` and ``target`` to the inventory's documents."""
    sizes = inventory.source_sizes
    documents = inventory.documents
    targets = compute_source_targets(sizes, config)
    rows = [
        (source, index, sizes[source], targets[source])
        for index, source in enumerate(sizes)
    ]
    schema = "name string, source_no int, source_size bigint, target double"
    sources = F.broadcast(create_small_df(documents.sparkSession, rows, schema))
    return documents.join(sources, F.expr("source <=> name")).drop("name")


def plan_mix(inventory: Inventory, config: MixConfig) -> DataFrame:
    """Build the mix plan, with one row per occurrence of a document.

    The columns are ``shard``, ``position``, ``epoch``, ``doc_id`` and ``size``. Each source
    deviates from its target by at most ``TOLERANCE`` or half of its shortest unused document, and
    usually by only a few words. Documents without words are skipped, and an empty inventory gives
    an empty plan. The plan is deterministic for given rows and config, regardless of row order or
    partitioning.
    """
    targets = compute_source_targets(inventory.source_sizes, config).values()
    block_words = max(config.block_words, math.ceil(sum(targets) / MAX_BLOCKS))
    num_shards = max(config.min_shards, math.ceil(sum(targets) / config.shard_words))
    tree = ShardTree.of(
        [math.ceil(words / block_words) for words in targets], num_shards, config.seed
    )

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            sources, blocks = tree.blocks(shard)
            columns = [
                np.full(len(blocks), shard, np.int32),
                sources.astype(np.int32),
                blocks,
            ]
            yield pa.record_batch(columns, ["shard", "source_no", "block"])

    shard_ids = inventory.documents.sparkSession.range(num_shards)
    blocks = shard_ids.mapInArrow(
        assign_blocks, "shard int, source_no int, block bigint"
    )
    occurrences = _expand_epochs(with_targets(inventory, config), config.seed)
    assigned = occurrences.withColumn("block", F.expr(f"start DIV {block_words}")).join(
        blocks.hint("merge"), ["source_no", "block"]
    )
    sort_keys = F.xxhash64(F.lit(config.seed), "doc_id", "epoch"), "doc_id", "epoch"
    position = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
    return assigned.withColumn("position", position).select(
        *PLACEMENT_COLUMNS, "doc_id", "size"
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Join documents to the plan, with each shard in a single partition and sorted by position.

    Adds ``shard``, ``position`` and ``epoch``, overwriting any existing columns with those names.
    """
    placements = store(plan.select("doc_id", *PLACEMENT_COLUMNS))
    mixed = (
        deduplicate_by_key(documents)
        .drop(*PLACEMENT_COLUMNS)
        .join(placements, "doc_id")
    )
    num_partitions = sizing.get_shuffle_partitions(documents.sparkSession)
    return mixed.repartitionById(num_partitions, "shard").sortWithinPartitions(
        "shard", "position"
    )


def write_shards(mixed: DataFrame, path: str) -> None:
    """Write the output of ``apply_mix_plan`` to a new path, as one sorted file per shard."""
    mixed.write.partitionBy("shard").parquet(path)


def _expand_epochs(documents: DataFrame, seed: int) -> DataFrame:
    """Return each document occurrence with its ``epoch`` and ``start`` offset in its source."""
    randomized = documents.where("size > 0").withColumns(
        {
            "draw": F.xxhash64(F.lit(seed), "doc_id"),
            "epochs": F.expr("floor(target) DIV source_size"),
            "remainder": F.expr("floor(target) % source_size"),
            "filled": F.lit(0),
        }
    )
    with_offsets = _assign_offsets(randomized, "size")
    num_epochs = F.expr("epochs + CAST(fits AS INT)")
    epoch = F.explode(F.sequence(F.lit(0), num_epochs - 1))
    exploded = with_offsets.where(num_epochs > 0).withColumn("epoch", epoch)
    backfill = _select_backfill_documents(with_offsets).withColumn(
        "epoch", F.col("epochs")
    )
    start = F.expr("epoch * source_size + before AS start")
    columns = "source_no", "doc_id", "size", F.col("epoch").cast("int"), start
    return exploded.select(*columns).unionByName(backfill.select(*columns))


def _assign_offsets(documents: DataFrame, size_expr: str) -> DataFrame:
    """Compute word offsets per source as a running sum of ``size_expr``, starting at ``filled``.

    Adds the offset ``before``, and whether the document ``fits`` in the last epoch's ``remainder``.
    """
    ordered = Sequences.of(
        documents, ["source_no"], ["draw", "doc_id"], drop_copies=False
    )
    with_offsets = ordered.look(before=RunningSum(size_expr)).rows()
    with_offsets = with_offsets.withColumn("before", F.expr("filled + before"))
    return store(with_offsets.withColumn("fits", F.expr("before + size <= remainder")))


def _select_backfill_documents(with_offsets: DataFrame) -> DataFrame:
    """Select unused documents to fill the gap left in each source's last epoch.

    A long document that does not fit can leave a large gap. Selection then continues, skipping
    oversized documents, until the gap is within tolerance or nothing fits. The document closest in
    size to the remaining gap is added last.
    """
    has_large_gap = F.expr("remainder - filled") > TOLERANCE * F.col("target")
    fits_gap = "filled + size <= remainder"
    unused = _get_unused_documents(with_offsets)
    backfills = []
    within_tolerance = []
    while not unused.where(has_large_gap).where(fits_gap).isEmpty():
        within_tolerance.append(unused.where(~has_large_gap))
        with_offsets = _assign_offsets(
            unused.where(has_large_gap), f"if({fits_gap}, size, 0)"
        )
        backfills.append(with_offsets.where("fits").drop("fits"))
        unused = _get_unused_documents(with_offsets)
    closest = _select_closest_to_target(
        reduce(DataFrame.unionByName, within_tolerance, unused)
    )
    return reduce(DataFrame.unionByName, backfills, closest)


def _get_unused_documents(with_offsets: DataFrame) -> DataFrame:
    """Return the documents that did not fit, with their source's updated ``filled`` word count."""
    filled = F.max(F.expr("if(fits, before + size, filled)")).alias("filled")
    # Safe to broadcast: one row per source, so at most MAX_SOURCES rows.
    totals = F.broadcast(with_offsets.groupBy("source_no").agg(filled))
    return (
        with_offsets.where("NOT fits")
        .drop("filled", "before", "fits")
        .join(totals, "source_no")
    )


def _select_closest_to_target(unused: DataFrame) -> DataFrame:
    """Select the document that brings each source closest to its target, if any reduces the error."""
    candidates = unused.where("size < 2 * (remainder - filled)").withColumn(
        "before", F.col("filled")
    )
    abs_error = F.expr("abs(remainder - filled - size)")
    best = F.min_by(
        F.struct(*candidates.columns), F.struct(abs_error, "draw", "doc_id")
    )
    return candidates.groupBy("source_no").agg(best.alias("best")).select("best.*")
