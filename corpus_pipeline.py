"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage is a function of ``(spark, docs, sf_dir)``: ``docs`` is the previous stage's output,
and ``sf_dir`` is the data directory with the labels and the benchmark. All stages handle ids as
``deduplicate_by_key`` does, preserve extra columns, and return empty output for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import mixing, queries
from doorstep.llm.corpus import Corpus, deduplicate_by_key
from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.line_dedup import drop_duplicate_lines
from doorstep.llm.simhash import drop_near_duplicates
from doorstep.llm.steps import store
from doorstep.llm.toxicity import drop_toxic
from doorstep.scratch import cleanup_scratch
from doorstep.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labels and drop toxic documents. Drops none without labels."""
    chain = queries.fit_toxicity_chain(Corpus(spark, sf_dir))
    return drop_toxic(
        deduplicate_by_key(docs), chain, ["toxic"], queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines, drop documents with only such lines, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.load_benchmark_items(Corpus(spark, sf_dir)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with ``shard``, ``position`` and ``epoch``.

    Documents without words are excluded from the mix.
    """
    inventory = mixing.Inventory.of(docs)
    return mixing.apply_mix_plan(
        docs, mixing.plan_mix(inventory, queries.build_mix_config(inventory))
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results to shared storage."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = Corpus(spark, sf_dir).documents()
    for stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training mix for a data directory, with one subdirectory per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="location that does not exist yet"
    )
    options = parser.parse_args(argv)
    spark = build_session()
    try:
        mixing.write_shards(run_pipeline(spark, options.data), options.output)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
