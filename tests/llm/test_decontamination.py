"""Tests for block-max WAND search and benchmark leak detection. All items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from doorstep.llm import bm25, decontamination
from doorstep.llm.corpus import BENCHMARK_SCHEMA
from doorstep.llm.decontamination import (
    to_completion_items,
    drop_contaminated,
    find_leaks,
)
from doorstep.sources.stores import create_small_df
from tests.llm.builders import (
    documents,
    make_edge_case_documents,
    make_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def relative_scores(entries: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    scores = []
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        impacts = {
            term: math.log((len(entries) + 1) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        scores.append(
            sum(impacts[term] for term in query & impacts.keys())
            / sum(impacts.values())
        )
    return scores


@pytest.mark.parametrize("block", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.11, 0.47, 0.93])
def test_search_matches_exhaustive_scoring(block, threshold, monkeypatch):
    monkeypatch.setattr(bm25, "POSTINGS_PER_BLOCK", block)
    rng = np.random.default_rng(block)
    entries = [(rng.zipf(1.3, rng.integers(1, 15)) % 200).tolist() for _ in range(300)]
    queries = [(rng.zipf(1.3, rng.integers(60)) % 250).tolist() for _ in range(40)]

    def flatten(word_lists):
        return np.array(
            [(i, word) for i, words in enumerate(word_lists) for word in words]
        ).T

    index = bm25.BlockMaxIndex.build(*flatten(entries))
    query_ids, words = flatten(queries)
    terms = index.terms.get_indexer(words)
    expected = [
        (query_id, entry_id, float(score))
        for query_id, query in enumerate(queries)
        for entry_id, score in enumerate(relative_scores(entries, set(query)))
        if score >= threshold
    ]
    assert expected
    assert_same_rows(
        index.search(query_ids[terms >= 0], terms[terms >= 0], threshold), expected
    )


@pytest.mark.parametrize(
    "index_bytes", [2_000, 10**6], ids=["several indexes", "one index"]
)
def test_finds_item_at_any_offset(spark, index_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    passages = [
        make_text(-1 - n, num_words)
        for n, num_words in enumerate([5, 14, 40, 64, 65, 500])
    ]
    items = to_completion_items(
        create_small_df(spark, list(enumerate(passages)), BENCHMARK_SCHEMA)
    )
    leaked = [
        f"{make_text(10 + n, n)} {passages[n % 6]} {make_text(900 + n, n % 7)}"
        for n in range(300)
    ]
    clean = [make_text(2_000 + n, 300) for n in range(100)]
    leaks = find_leaks(documents(spark, *leaked, *clean), items)
    assert_same_rows(leaks, [(n, n % 6, 1.0, 1.0, 1.0) for n in range(300)])


def test_retrieved_items_are_verified_by_question_and_answer(spark):
    question = make_text(1, 30)
    answer = make_text(2, 10)
    words = f"{question} {answer}".split()
    texts = [
        ",\n“".join(words).upper(),
        " ".join([*words[:10], "changed", *words[11:]]),
        f"{question} {make_text(3)}",
        " ".join(reversed(words)),
        f"{make_text(3)} {answer}",
        " ".join(words[:12]),
    ]
    leaks = find_leaks(
        documents(spark, *texts),
        create_small_df(spark, [(7, question, answer)], ITEM_SCHEMA),
    )
    assert collect_sorted_rows(
        leaks, "doc_id", "question_overlap", "answer_overlap"
    ) == [
        (0, 1.0, 1.0),
        (1, 29 / 30, 1.0),
        (2, 1.0, 0.0),
    ]


def test_flags_long_excerpt_regardless_of_answer_boundary(spark):
    words = [f"w{i}" for i in range(59)]
    passages = create_small_df(
        spark, [(n, " ".join(words)) for n in (7, 8)], BENCHMARK_SCHEMA
    )
    leaked = [words[9:55], words[40:], words[34:47]]
    clean = [words[:12], words[12:24], [*words[:12], "gap", *words[12:24]]]
    docs_df = documents(spark, *map(" ".join, leaked + clean)).coalesce(1)
    doc_scores = [
        (0, 46 / 59, 31 / 40, 15 / 19),
        (1, 19 / 59, 0.0, 1.0),
        (2, 13 / 59, 6 / 40, 7 / 19),
    ]
    expected = [
        (doc_id, item_id, *scores)
        for doc_id, *scores in doc_scores
        for item_id in (7, 8)
    ]
    assert_same_rows(find_leaks(docs_df, to_completion_items(passages)), expected)


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rows = [(n, make_text(n, 20 + n), make_text(100 + n, 10)) for n in range(6)]
    items = create_small_df(
        spark, [*rows, (6, make_text(6, 150), ""), (7, "", None)], ITEM_SCHEMA
    )
    docs_df = documents(spark, *(question for _, question, _ in rows))
    expected = collect_sorted_rows(find_leaks(docs_df, items))
    assert len(expected) == 6 and all(score < 1 for _, _, score, *_ in expected)
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 250)
    assert_same_rows(find_leaks(docs_df, items), expected)


def test_edge_case_rows(spark):
    rows = [(None, make_text(4), None)] * 2 + [
        (1, None, None),
        (1, "", ""),
        (2, "b", "wins"),
    ]
    items = with_clashing_columns(create_small_df(spark, rows, ITEM_SCHEMA))
    docs_df = make_edge_case_documents(spark)
    items = items.withColumn("item_id", items["item_id"].try_cast("bigint"))
    assert collect_sorted_rows(find_leaks(docs_df, items)) == [
        (n, None, 1.0, 1.0, None) for n in (4, 6)
    ]
    clean_df = drop_contaminated(docs_df, items)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        [(1,), (2,), (3,), (5,)],
    )


def test_empty_tables(spark):
    items = create_small_df(spark, [(1, make_text(1), "")], ITEM_SCHEMA)
    assert find_leaks(documents(spark), items).collect() == []
    assert find_leaks(documents(spark, make_text(1)), items.limit(0)).collect() == []
