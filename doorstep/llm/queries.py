"""Named queries that run the operators on full tables. Each takes ``(spark, data_dir)``."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import decontamination, mixing, suffix_tree, toxicity
from doorstep.llm.chunk_dedup import remove_duplicate_passages
from doorstep.llm.corpus import Corpus, deduplicate_by_key
from doorstep.llm.line_dedup import dedupe_lines
from doorstep.llm.main_text import extract_main_text
from doorstep.llm.neighbours import find_nearest_neighbours
from doorstep.llm.simhash import find_near_duplicates

TOXICITY_THRESHOLD = 0.5


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return remove_duplicate_passages(Corpus(spark, data_dir).documents())


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    extracted = extract_main_text(Corpus(spark, data_dir).pages())
    return extracted.select("page_id", "url", "text", "n_chars")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a model trained on six sevenths of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    tree = suffix_tree.fit_suffix_tree(documents.where(~_is_held_out()))
    return suffix_tree.score_documents(documents, tree).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    leaks = decontamination.find_leaks(documents, load_benchmark_items(corpus))
    matches = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    all_doc_ids = deduplicate_by_key(documents).select("doc_id")
    return all_doc_ids.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each whose id is divisible by 50."""
    vectors = Corpus(spark, data_dir).embeddings()
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), count=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(Corpus(spark, data_dir).documents())
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a toxicity flag and per-category probabilities for each document."""
    corpus = Corpus(spark, data_dir)
    return toxicity.classify(corpus.documents(), fit_toxicity_chain(corpus)).select(
        "doc_id",
        (F.col("toxic_probability") > TOXICITY_THRESHOLD).alias("toxic"),
        "toxic_probability",
        "junk_probability",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines from each document and report where they first occur."""
    return dedupe_lines(Corpus(spark, data_dir).documents()).select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed"), "removed_lines"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    inventory = mixing.Inventory.of(Corpus(spark, data_dir).documents())
    config = build_mix_config(inventory)
    usage = (
        mixing.plan_mix(inventory, config)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    documents = mixing.with_targets(inventory, config).join(usage, "doc_id", "left")
    return documents.select("doc_id", "size", "source_size", "target", "taken").fillna(
        {"taken": 0}
    )


def load_benchmark_items(corpus: Corpus) -> DataFrame:
    """Load the benchmark passages as completion items, with the continuation as the answer."""
    return decontamination.to_completion_items(corpus.benchmark())


def fit_toxicity_chain(corpus: Corpus) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the two labelled categories: ``junk``, then ``toxic``."""
    labels = corpus.labels().withColumn("junk", 1 - F.col("quality"))
    return toxicity.fit_chain(corpus.documents(), labels, ["junk", "toxic"])


def build_mix_config(inventory: mixing.Inventory) -> mixing.MixConfig:
    """Build the config for a corpus-sized mix with source weights cycling through 1, 2 and 3."""
    return mixing.MixConfig(
        dict(zip(inventory.source_sizes, cycle([1, 2, 3]))), max_epochs=3
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2
