"""Tests for the toxicity classifier chain on held-out texts. All toxic words are synthetic."""

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from doorstep.llm import logistic, toxicity
from doorstep.llm.logistic import SparseBinaryMatrix, fit_logistic
from doorstep.llm.toxicity import SamplingConfig, classify, drop_toxic, fit_chain
from doorstep.sources.stores import create_small_df
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    make_text,
)
from tests.support import assert_same_rows, collect_ordered_values

INSULTS = ["blorf", "snarg", "grulk", "twerb"]
THREATS = ["zonk", "thwap", "krunt"]
CATEGORIES = ["insult", "threat", "severe"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def example(seed: int) -> tuple[str, list[int]]:
    """Generate a text and its labels. A text with both an insult and a threat is severe."""
    rng = random.Random(-seed - 0.5)
    insult = int(rng.random() < 0.3)
    threat = int(rng.random() < 0.3)
    words = make_text(seed, rng.randrange(5, 150)).split()
    words += rng.sample(INSULTS, 2 * insult) + rng.sample(THREATS, threat)
    return " ".join(rng.sample(words, len(words))), [insult, threat, insult & threat]


def train_and_get_flagged_ids(spark, text_factory) -> list[int]:
    """Train on documents 0-99 (every fifth is an insult) and return the flagged IDs in 100-199."""
    docs_df = documents(spark, *map(text_factory, range(200)))
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 5 = 0) AS insult")
    scored_df = classify(
        docs_df.where("doc_id >= 100"), fit_chain(docs_df, labels_df, ["insult"])
    )
    return sorted(
        row.doc_id for row in scored_df.where("insult_probability > 0.5").collect()
    )


@pytest.fixture(scope="module")
def labelled(spark):
    texts, labels = zip(*map(example, range(800)))
    rows = [(doc_id, *doc_labels) for doc_id, doc_labels in enumerate(labels)]
    edge_cases = [
        rows[0],
        (1, None, None, None),
        (2, None, labels[2][1], None),
        (None, 1, 1, 1),
    ]
    return documents(spark, *texts), create_small_df(
        spark, [*rows, *edge_cases, (9_999, 1, 1, 1)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(labelled):
    return fit_chain(*labelled, CATEGORIES)


def test_classifies_held_out_texts_correctly(spark, chain):
    texts, labels = zip(*map(example, range(800, 1_200)))
    scored_pdf = classify(documents(spark, *texts), chain).orderBy("doc_id").toPandas()
    flagged = (
        scored_pdf[[f"{category}_probability" for category in CATEGORIES]].to_numpy()
        > 0.5
    )
    assert ((flagged == labels).mean(axis=0) >= 0.98).all()


@pytest.mark.parametrize("stem", ["grr", "blörfig"])
def test_learns_toxic_prefix_from_few_labels_without_flagging_bare_stem(spark, stem):
    def build_text(seed: int) -> str:
        return f"{make_text(seed, 30)} {stem}{make_text(-seed, 1) if seed % 5 == 0 else ''}"

    assert train_and_get_flagged_ids(spark, build_text) == list(range(100, 200, 5))


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    def build_text(seed: int) -> str:
        return (
            f"snarg {make_text(seed, 30)}{' snarg' * (seed % 5 == 0) * (1 + seed % 3)}"
        )

    assert train_and_get_flagged_ids(spark, build_text) == list(range(100, 200, 5))


def test_flags_standalone_word_that_only_co_occurs_in_training(spark):
    def build_text(seed: int) -> str:
        training_insult = "blorf snarg" if seed % 10 == 0 else "blorf"
        return f"{make_text(seed, 30)} {(training_insult if seed < 100 else 'snarg') * (seed % 5 == 0)}"

    assert train_and_get_flagged_ids(spark, build_text) == list(range(100, 200, 5))


def test_learns_word_that_is_toxic_only_at_high_relative_frequency(spark):
    def build_text(seed: int) -> str:
        return f"snarg {make_text(0, 30)}{f' {make_text(0, 30)}' * 20 * (seed % 5 > 0)} {seed}"

    assert train_and_get_flagged_ids(spark, build_text) == list(range(100, 200, 5))


def test_downstream_models_use_upstream_predictions(chain):
    assert [len(model.input_weights) for model in chain.models] == [0, 1, 2]
    assert (chain.models[2].input_weights > 1).all()


def test_downstream_models_train_on_out_of_fold_probabilities(labelled, monkeypatch):
    docs_df, labels_df = labelled
    noisy_labels_df = labels_df.withColumn("noise", F.pmod(F.hash("doc_id"), 2))
    monkeypatch.setattr(logistic, "NOISE_LEVEL", 1)
    with mock.patch.object(toxicity, "fit_logistic", wraps=fit_logistic) as fit_spy:
        fit_chain(docs_df, noisy_labels_df, ["noise", "insult"])
    first_args, *_, last_args = (call.args for call in fit_spy.call_args_list)
    (presence, empty_inputs, noise, _), (_, out_of_fold_probs, _, _) = (
        first_args,
        last_args,
    )
    in_sample_probs = fit_logistic(*first_args).probabilities(presence, empty_inputs)
    assert np.corrcoef(noise, in_sample_probs)[0, 1] > 0.9
    assert abs(np.corrcoef(noise, out_of_fold_probs[:, 0])[0, 1]) < 0.15


def test_model_without_features_predicts_base_rate_of_known_labels():
    presence = SparseBinaryMatrix(*np.empty((2, 0), int), 1_000, 0)
    empty_inputs = np.empty((1_000, 0))
    model = fit_logistic(
        presence, empty_inputs, np.tile([1, 0, 0, 0, np.nan], 200), np.empty(0)
    )
    assert model.probabilities(presence, empty_inputs) == pytest.approx(0.25, abs=1e-3)


def test_fit_respects_max_rows_and_max_features(labelled):
    with mock.patch.object(toxicity, "fit_logistic", wraps=fit_logistic) as fit_spy:
        fit_chain(*labelled, ["insult"], SamplingConfig(max_rows=50, max_features=7))
    presence = fit_spy.call_args.args[0]
    assert 48 <= presence.height <= 50 and presence.width == 7


def test_edge_case_rows_pass_through_and_long_text_is_not_truncated(spark, chain):
    docs_df = make_edge_case_documents(spark).where("doc_id IS DISTINCT FROM 6")
    non_toxic_df = drop_toxic(docs_df, chain, CATEGORIES)
    assert non_toxic_df.columns == docs_df.columns
    assert_same_rows(non_toxic_df.select("doc_id", "text"), EDGE_CASE_ROWS[:-1])
    scored_df = classify(
        documents(spark, LONG_TEXT, f"{LONG_TEXT} Blorf, SNARG!"), chain
    )
    benign_prob, toxic_prob = collect_ordered_values(
        scored_df, "doc_id", "insult_probability"
    )
    assert toxic_prob > max(benign_prob, 0.5)
    assert (
        drop_toxic(documents(spark, "a zonk"), chain, ["insult", "threat"]).collect()
        == []
    )


def test_handles_empty_inputs(spark, labelled, chain):
    untrained_chain = fit_chain(
        make_edge_case_documents(spark), labelled[1].limit(0), CATEGORIES
    )
    assert (
        drop_toxic(documents(spark, "blorf snarg"), untrained_chain, CATEGORIES).count()
        == 1
    )
    assert classify(documents(spark), chain).collect() == []
