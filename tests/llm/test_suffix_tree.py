"""Tests for suffix tree fitting and scoring, checked against a reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from doorstep import scratch
from doorstep.llm import key_filter, suffix_tree
from doorstep.llm.suffix_tree import (
    INTERPOLATION_WEIGHTS,
    GrowthConfig,
    fit_suffix_tree,
    score_documents,
)
from doorstep.session import session_setting
from tests.llm.builders import collect_by_id, documents, make_edge_case_documents
from tests.support import assert_same_rows

GROWTH = GrowthConfig(max_depth=3, min_count=8, min_divergence=0.02)


def sentence(seed: int) -> str:
    """Generate noise mixed with phrases where the word before "of" determines the word after it."""
    rng = random.Random(seed)
    phrases = [
        "cup of tea",
        "Piece\tof cake",
        f"rare{rng.randrange(400)}",
        *"a b c É é".split(),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(15)))


class ReferenceSuffixTree:
    """Unoptimised reference implementation that represents contexts as tuples of words."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for context, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][token] += 1
        self.weights = {}
        for context in sorted(self.followers, key=len)[1:]:
            if self.followers[context].total() >= GROWTH.min_count:
                weight = max(
                    INTERPOLATION_WEIGHTS,
                    key=lambda weight: self.divergence(context, weight),
                )
                if self.divergence(context, weight) >= GROWTH.min_divergence:
                    self.weights[context] = weight

    @staticmethod
    def steps(text):
        tokens = [None, *text.encode().lower().split(), None]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - GROWTH.max_depth) : i]), tokens[i]

    def divergence(self, context, weight):
        counts, gain = self.followers[context], 0
        for token, count in counts.items():
            leave_one_out_prob = max(count - 2, 0) / max(
                counts.total() - len(counts) - 1, 1
            )
            ratio = leave_one_out_prob / self.probability(context[1:], token)
            gain += count * math.log(weight * ratio + 1 - weight)
        return gain / counts.total()

    def probability(self, context, token):
        counts = self.followers.get(context)
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        backoff_prob = self.probability(context[1:], token)
        if context not in self.weights:
            return backoff_prob
        discounted_prob = max(counts[token] - 1, 0) / (counts.total() - len(counts))
        return (
            self.weights[context] * discounted_prob
            + (1 - self.weights[context]) * backoff_prob
        )

    def row(self, text):
        steps = list(self.steps(text))
        n_known = sum(token in self.followers[()] for _, token in steps)
        base_score = sum(math.log10(self.probability((), token)) for _, token in steps)
        return (
            len(steps),
            n_known,
            base_score,
            sum(math.log10(self.probability(*step)) for step in steps),
        )


TRAINING = list(map(sentence, range(400)))
HELD_OUT = list(map(sentence, range(400, 500)))


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(documents(spark, *TRAINING).repartition(3), GROWTH)


@pytest.fixture(scope="module")
def plain():
    return ReferenceSuffixTree(TRAINING)


@pytest.mark.parametrize(
    "share", [0, 0.01, 2], ids=["all in memory", "mixed", "all by join"]
)
def test_scores_match_reference_tree(spark, tree, plain, share, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", share)
    texts = TRAINING[:20] + HELD_OUT
    expected = [(doc_id, *plain.row(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(score_documents(documents(spark, *texts), tree), expected)


def test_retains_only_contexts_that_diverge_from_parent(tree, plain):
    assert tree.states.count() == len(plain.weights)
    assert {
        (b"cup",),
        (b"of",),
        (b"cup", b"of"),
        (b"piece", b"of"),
    } <= plain.weights.keys()
    assert not {(b"a", b"cup"), (b"a", b"cup", b"of")} & plain.weights.keys()


def test_state_probabilities_sum_to_one(plain):
    tokens = [*plain.followers[()], b"unknown"]
    for context in [(), *plain.weights]:
        assert sum(
            plain.probability(context, token) for token in tokens
        ) == pytest.approx(1)


def test_improves_held_out_scores_and_penalises_wrong_word_order(spark, tree):
    scored_df = score_documents(
        documents(spark, "cup of cake piece of tea", *HELD_OUT), tree
    )
    swapped, *held_out = scored_df.orderBy("doc_id").collect()
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )
    [correct] = score_documents(
        documents(spark, "cup of tea piece of cake"), tree
    ).collect()
    assert (
        correct.base_score == pytest.approx(swapped.base_score)
        and correct.score > swapped.score + 3
    )


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    scored_df = score_documents(
        docs_df, fit_suffix_tree(docs_df, GrowthConfig(max_depth=1))
    )
    counts = collect_by_id(
        scored_df.where("score < 0 AND n_known = n_tokens"), "n_tokens"
    )
    assert counts == {1: 1, 2: 1, 3: 1, 4: 61, 5: 3, 6: 200_061}


def test_empty_tables(spark, tree):
    untrained = fit_suffix_tree(documents(spark))
    assert_same_rows(
        score_documents(documents(spark, "a b"), untrained), [(0, 3, 0, 0.0, 0.0)]
    )
    assert score_documents(documents(spark), tree).collect() == []


def test_prunes_context_whose_next_tokens_never_repeat(spark):
    docs_df = documents(spark, *(f"word{i}" for i in range(20)))
    assert fit_suffix_tree(docs_df).states.count() == 0


@pytest.mark.parametrize("cells", [1, 1024], ids=["full filters", "roomy filters"])
def test_retains_rare_contexts_in_large_corpus(spark, cells, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_CELLS", cells)
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.001)
    phrases = ["pot of jam", "bag of nuts"]
    training = [*phrases * 8, *TRAINING, "filler " * 400_000]
    reference = ReferenceSuffixTree(training)
    tree = fit_suffix_tree(documents(spark, *training))
    assert {(b"pot",), (b"pot", b"of")} <= reference.weights.keys()
    texts = phrases + HELD_OUT
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(score_documents(documents(spark, *texts), tree), expected)


def test_fit_cleans_up_intermediate_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    tree = fit_suffix_tree(documents(spark, *TRAINING), GrowthConfig(max_depth=1))
    model_files = tree.states.inputFiles() + tree.entries.inputFiles()
    remaining_files = {file.name for file in tmp_path.rglob("*.parquet")}
    assert remaining_files == {file.rpartition("/")[2] for file in model_files}


def test_bucket_can_span_multiple_arrow_batches(spark, tree, plain, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 2)
    expected = [(doc_id, *plain.row(text)) for doc_id, text in enumerate(HELD_OUT)]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_same_rows(score_documents(documents(spark, *HELD_OUT), tree), expected)


def test_rows_per_bucket_do_not_grow_with_batch_or_document_count(spark, monkeypatch):
    docs_df = documents(spark, *["a b c d e f g h"] * 2_000).coalesce(1)
    map_in_arrow = type(docs_df).mapInArrow
    row_counts = []

    def spy_map_in_arrow(df, func, schema):
        mapped_df = map_in_arrow(df, func, schema).localCheckpoint()
        row_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 2)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        scored_df = score_documents(
            docs_df, fit_suffix_tree(docs_df, GrowthConfig(max_depth=0))
        )
    assert scored_df.where("n_tokens = 9 AND n_known = 9").count() == 2_000
    assert max(row_counts) < 1_500
