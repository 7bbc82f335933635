"""Toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank 2011).

Each category has a linear model over a text's words and the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so that later models do not rely on them more
than their accuracy on unseen texts warrants.

Binary features indicate whether a word or stem is present in a text, repeated, or frequent
relative to the text's length. Spark counts features on a bounded sample and selects the most
informative ones for each model. Only their occurrences are collected to the driver for fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.arrays import distinct, lengths_to_offsets, find_run_starts
from doorstep.llm.corpus import deduplicate_by_key, sanitize_text, select_texts
from doorstep.llm.logistic import LinearModel, SparseBinaryMatrix, fit_logistic
from doorstep.llm.steps import SLICE_BYTES, slice_bounds, store, iter_text_slices
from doorstep.llm.words import Words
from doorstep.session import session_setting

# Stems also count as terms, to recognise inflections and compounds missing from the sample. Stem
# length varies by word and language, so feature selection chooses among these lengths.
STEM_BYTES = range(3, 9)

# A term is frequent in a text if it occurs at least once per this many words. Long texts contain
# most terms occasionally by chance.
FREQUENT_EVERY = 200

# The low bits of a term's hash are replaced by the feature kind: present, repeated or frequent.
_KIND = 0b11

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class SamplingConfig:
    """Limits on the training sample, and the number of cross-validation folds.

    At most ``max_rows`` labelled rows are sampled by a hash of their id. Each model is fitted on
    the ``max_features`` most informative features for its category.
    """

    max_rows: int = 20_000
    max_features: int = 1_000
    folds: int = 3


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain over the hashed ``features``, with one model per category in order."""

    categories: tuple[str, ...]
    features: pd.Index
    models: tuple[LinearModel, ...]

    def probabilities(self, text: Column) -> Column:
        """Return an array column of per-category probabilities. ``text`` must not be null."""

        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                self._predict(texts.slice(*bounds)) for bounds in slice_bounds(texts)
            ]
            offsets = np.arange(len(texts) + 1) * len(self.models)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(predictions).ravel()
            )

        return predict(text)

    def _predict(self, texts: pa.Array) -> np.ndarray:
        vocabulary = distinct(self.features.to_numpy(np.int64) & ~_KIND)
        rows, hashes = _extract_features(*_extract_terms(texts), vocabulary)
        feature_indices = self.features.get_indexer(hashes)
        is_known = feature_indices >= 0
        feature_matrix = SparseBinaryMatrix(
            rows[is_known], feature_indices[is_known], len(texts), len(self.features)
        )
        chain_probs = np.empty((len(texts), 0))
        for model in self.models:
            chain_probs = np.column_stack(
                [chain_probs, model.probabilities(feature_matrix, chain_probs)]
            )
        return chain_probs


def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: SamplingConfig = SamplingConfig(),
) -> ClassifierChain:
    """Fit a classifier chain on ``labels``, which has a ``doc_id`` and a 0/1 column per category.

    A null label excludes the row for that category only. Duplicate texts count once, and
    conflicting labels for an id or text resolve to 1. A category without labels always scores 0.5.
    """
    examples = _sample_examples(documents, labels, categories, config)
    # All categories but the last are also fitted per fold, to give later models out-of-fold inputs.
    targets = {
        f"fit_{index}": F.col(f"label_{index}") for index in range(len(categories))
    }
    for index, fold in product(range(len(categories) - 1), range(config.folds)):
        targets[f"fit_{index}_{fold}"] = F.when(
            F.col("fold") != fold, F.col(f"label_{index}")
        )
    examples = examples.withColumns(targets).select(
        "draw", "fold", "features", *targets
    )
    feature_scores = _select_chi_squared_features(
        examples, list(targets), config.max_features
    )
    rows, feature_matrix = _collect_examples(examples, feature_scores.index)

    def fit(target: str, inputs: np.ndarray) -> LinearModel:
        return fit_logistic(
            feature_matrix,
            inputs,
            rows[target].to_numpy(),
            feature_scores[target].to_numpy(),
        )

    chain_probs = np.empty((len(rows), 0))
    models = [fit("fit_0", chain_probs)]
    for index in range(1, len(categories)):
        out_of_fold = np.empty(len(rows))
        for fold in range(config.folds):
            held_out = rows["fold"].to_numpy() == fold
            model = fit(f"fit_{index - 1}_{fold}", chain_probs)
            out_of_fold[held_out] = model.probabilities(feature_matrix, chain_probs)[
                held_out
            ]
        chain_probs = np.column_stack([chain_probs, out_of_fold])
        models.append(fit(f"fit_{index}", chain_probs))

    active_features = np.flatnonzero(
        np.any([model.weights for model in models], axis=0)
    )
    pruned_models = tuple(
        replace(model, weights=model.weights[active_features]) for model in models
    )
    return ClassifierChain(
        tuple(categories), feature_scores.index[active_features], pruned_models
    )


def classify(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace a ``<category>_probability`` column for each category.

    Each row is scored on its full ``text`` alone, so duplicate rows and null ids pass through.
    A null text is treated as empty, and empty input gives an empty result.
    """
    scores = chain.probabilities(sanitize_text("text"))
    names = (f"{category}_probability" for category in chain.categories)
    return documents.withColumns(
        {name: scores[index] for index, name in enumerate(names)}
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that score above ``threshold`` in any given category. Other rows are unchanged."""
    scores = chain.probabilities(sanitize_text("text"))
    selected_scores = F.array(
        *(scores[chain.categories.index(category)] for category in categories)
    )
    return documents.where(F.array_max(selected_scores) <= threshold)


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: SamplingConfig,
) -> DataFrame:
    """Return one row per sampled text with ``draw``, ``fold``, ``features`` and ``label_<n>``."""
    label_names = [f"label_{index}" for index in range(len(categories))]
    binary_labels = [
        (F.col(category).cast("double") > 0).cast("double") for category in categories
    ]
    max_labels = [F.max(name).alias(name) for name in label_names]
    labelled = (
        labels.select("doc_id", *binary_labels)
        .toDF("doc_id", *label_names)
        .dropna("all", subset=label_names)
    )
    sampled = (
        labelled.groupBy("doc_id")
        .agg(*max_labels)
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    texts = deduplicate_by_key(select_texts(documents)).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.min("draw").alias("draw"), *max_labels)
    with_folds = deduplicated.withColumn(
        "fold", F.pmod(F.xxhash64("text"), config.folds)
    )
    schema = f"{with_folds.drop('text').schema.toDDL()}, features array<bigint>"
    return store(
        with_folds.mapInArrow(
            lambda rows: map(_with_features, iter_text_slices(rows)), schema
        )
    )


def _select_chi_squared_features(
    examples: DataFrame, targets: list[str], count: int
) -> pd.DataFrame:
    """Return chi-squared scores by feature and target, with 0 outside a target's top ``count``."""
    totals = examples.agg(
        *(
            F.array(F.count(target), F.count_if(F.col(target) == 1))
            for target in targets
        )
    )

    def chi_squared(target: str, num_labelled: int, num_positive: int) -> Column:
        doc_freq = F.count(target)
        positive_rate = (num_positive + 0.5) / (num_labelled + 1)
        variance = (
            doc_freq
            * (1 - doc_freq / (num_labelled + 1))
            * positive_rate
            * (1 - positive_rate)
        )
        return F.when(
            doc_freq > 1, (F.sum(target) - doc_freq * positive_rate) ** 2 / variance
        ).alias(target)

    rank = F.row_number().over(
        Window.partitionBy("fit").orderBy(F.desc("strength"), "feature")
    )
    top_features = (
        examples.withColumn("feature", F.explode("features"))
        .groupBy("feature")
        .agg(
            *(
                chi_squared(target, *counts)
                for target, counts in zip(targets, totals.first())
            )
        )
        .unpivot("feature", targets, "fit", "strength")
        .where("strength > 0")
        .withColumn("rank", rank)
        .where(F.col("rank") <= count)
    )
    scores = (
        top_features.toArrow()
        .to_pandas()
        .pivot(index="feature", columns="fit", values="strength")
    )
    return scores.reindex(columns=targets).fillna(0.0)


def _collect_examples(
    examples: DataFrame, features: pd.Index
) -> tuple[pa.Table, SparseBinaryMatrix]:
    """Collect the examples in deterministic order, along with their binary feature matrix."""

    @F.arrow_udf("array<int>")
    def to_feature_indices(feature_lists: pa.Array) -> pa.Array:
        index_lists = (
            features.get_indexer(hashes.values.to_numpy()).astype(np.int32)
            for hashes in feature_lists
        )
        return pa.array(
            [indices[indices >= 0] for indices in index_lists], pa.list_(pa.int32())
        )

    with session_setting(examples.sparkSession, _BATCH_BYTES_CONF, 4 * SLICE_BYTES):
        rows = (
            examples.withColumn("features", to_feature_indices("features"))
            .toArrow()
            .sort_by("draw")
        )
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows["features"]).to_numpy()
    )
    col_indices = pc.list_flatten(rows["features"]).to_numpy()
    return rows, SparseBinaryMatrix(row_indices, col_indices, len(rows), len(features))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each word or stem occurrence, and each text's word count."""
    words = Words.of_letters(texts)
    word_rows = words.owners()
    stem_word_indices, stems = zip(*words.stems(STEM_BYTES))
    rows = np.concatenate(
        [word_rows, *(word_rows[indices] for indices in stem_word_indices)]
    )
    return rows, np.concatenate([words.hashes(), *stems]) & ~_KIND, words.counts


def _extract_features(
    rows: np.ndarray, terms: np.ndarray, word_counts: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and feature hashes for the terms in ``vocabulary``, ordered by row."""
    term_indices = pd.Index(vocabulary).get_indexer(terms)
    in_vocabulary = np.flatnonzero(term_indices >= 0)
    pair_keys = np.sort(rows[in_vocabulary] << 32 | term_indices[in_vocabulary])
    starts = find_run_starts(pair_keys)
    rows, term_indices = np.divmod(pair_keys[starts], 2**32)
    term_counts = np.diff(starts, append=len(pair_keys))
    indicators = np.column_stack(
        [
            term_counts > 0,
            term_counts > 1,
            term_counts * FREQUENT_EVERY >= word_counts[rows],
        ]
    )
    pair_indices, kinds = np.nonzero(indicators)
    return rows[pair_indices], vocabulary[term_indices[pair_indices]] | kinds


def _with_features(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the ``text`` column with a ``features`` column listing all features of each text."""
    rows, terms, word_counts = _extract_terms(examples["text"])
    rows, features = _extract_features(rows, terms, word_counts, distinct(terms))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(examples)))
    feature_lists = pa.ListArray.from_arrays(offsets, features)
    return examples.drop_columns("text").append_column("features", feature_lists)
