"""Check the named queries against reference computations on the test datasets."""

import html
import math
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from doorstep.llm import queries
from tests.llm.builders import find_connected_components

QUERIES = [
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.page_main_texts,
    queries.benchmark_leaks,
    queries.embedding_neighbours,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def folder(data_root):
    """The tables with extra nulls and repeats, where the data folder has them."""
    return data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01")


@pytest.fixture(scope="module")
def result(spark, folder):
    def run_query(query):
        pdf = query(spark, str(folder)).toPandas()
        return pdf.set_index(pdf.columns[0]).sort_index()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def table(folder):
    def read_table(name):
        pdf = pd.read_parquet(folder / f"{name}.parquet")
        return pdf.set_index(pdf.columns[0]).sort_index()

    return read_table


@pytest.fixture(scope="module")
def texts(table):
    return table("documents").text.fillna("")


def test_removes_duplicate_passages_and_lines(result, texts):
    is_duplicate = texts.duplicated() & (texts.str.len() > 200)
    passages = result(queries.deduplicated_passages)
    lines = result(queries.deduplicated_lines)
    assert is_duplicate.any() and (passages.text[is_duplicate] == "").all()
    assert (passages.text.str.len() + passages.removed_chars == texts.str.len()).all()
    line_counts = Counter(
        line for text in lines.text.dropna() for line in text.split("\n")
    )
    assert max(count for line, count in line_counts.items() if line.strip()) == 1
    assert ((lines.text.fillna("") == texts) == (lines.n_removed == 0)).all()


def test_main_text_matches_article_element(result, table):
    def extract_article(page):
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", page))
        blocks = re.split(r"</?(?:p|h1|br)>", inner_html)
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    actual = result(queries.page_main_texts)
    assert actual.text.equals(table("pages").html.fillna("").map(extract_article))
    assert actual.n_chars.equals(actual.text.str.len())


def test_base_score_matches_reference_and_model_outperforms_it(result, texts):
    tokens = texts.map(lambda text: [*text.encode().lower().split(), None])
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts.index]
    )
    counts = Counter(token for doc in tokens[~held_out] for token in doc)
    denominator = counts.total() + len(counts) + 1
    scores = result(queries.language_model_scores)
    expected_base = [
        sum(math.log10((counts[token] + 1) / denominator) for token in doc)
        for doc in tokens
    ]
    assert (scores.held_out == held_out).all() and (
        scores.train_tokens == counts.total()
    ).all()
    assert scores.n_tokens.equals(tokens.map(len)) and np.allclose(
        scores.base_score, expected_base
    )
    assert scores.n_known.equals(
        tokens.map(lambda doc: sum(token in counts for token in doc))
    )
    assert scores.score[held_out].sum() > scores.base_score[held_out].sum()


def test_flags_verbatim_items_with_few_false_positives(result, table, texts):
    items = table("benchmark").text.dropna()
    verbatim = texts.map(lambda text: any(item in text for item in items))
    flagged = result(queries.benchmark_leaks).contaminated
    assert (
        verbatim.any() and flagged[verbatim].all() and flagged[~verbatim].mean() < 0.003
    )


def test_nearest_neighbours_meet_recall_target(result, table):
    vectors = table("embeddings").embedding.dropna()
    actual = result(queries.embedding_neighbours)
    matrix = np.stack(vectors).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = pd.DataFrame(matrix @ matrix.T, vectors.index, vectors.index)
    query_ids = vectors.index[vectors.index % 50 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in similarities[query_id].drop(query_id).nlargest(5).index
    }
    assert len(actual) == len(expected) and len(
        expected & {*actual.vec_id.items()}
    ) >= 0.9 * len(expected)
    assert np.allclose(
        actual.score, [similarities.at[pair] for pair in actual.vec_id.items()], 1e-12
    )


def test_near_duplicate_groups_match_all_pairs_comparison(result, texts):
    groups = result(queries.near_duplicate_groups)
    assert groups.index.equals(texts.index)
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    fingerprints = np.array(
        [int(hex_str, 16) for hex_str in groups.fingerprint], np.uint64
    )
    edges = texts.index.to_numpy()[
        np.argwhere(np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= 4)
    ]
    assert groups.component_id.to_dict() == find_connected_components(
        texts.index, edges
    )


def test_toxicity_predictions_match_labels(result, table, texts):
    scores = result(queries.toxicity_scores)
    labels = table("labels").toxic.dropna()
    assert scores.index.equals(texts.index)
    assert (scores.toxic[labels.index] == labels).mean() > 0.95


def test_source_mix_is_within_tolerance_of_targets(result, table, texts):
    mix = result(queries.source_mix)
    assert mix["size"].equals(texts.map(lambda text: len(text.encode().split())))
    assert (mix.taken <= 3 * mix["size"]).all()
    sources = mix.groupby(table("documents").source, dropna=False)
    assert sources.target.first().sum() == pytest.approx(mix["size"].sum())
    assert sources.source_size.first().equals(sources["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
