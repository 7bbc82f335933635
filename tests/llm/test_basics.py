"""Tests for the tokenization, key deduplication and tiling helpers shared by the operators."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doorstep.llm.corpus import deduplicate_by_key, select_texts
from doorstep.llm.steps import split_into_tiles
from doorstep.llm.words import Words
from tests.llm.builders import collect_by_id, make_edge_case_documents


@pytest.mark.parametrize(
    "split, plainly",
    [
        (Words.between_spaces, lambda text: text.encode().lower().split()),
        (Words.of_letters, lambda text: re.findall(r"[^\W_]+", text.lower())),
    ],
)
def test_word_hashes_match_iff_words_are_equal(split, plainly):
    rng = random.Random(1)
    fragments = [*"aAéÉ1 \t\n\x0b\x00\xa0,—語", "abcdefgh", "hgfedcba"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2_000)]
    words = split(pa.array(["skipped", *texts])[1:])
    expected = list(map(plainly, texts))
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip((word for tokens in expected for word in tokens), words.hashes().tolist())
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_stems_apply_to_longer_words_and_hash_differently_from_whole_words():
    words = Words.of_letters(pa.array(["Haus, Häuser Haustür", "", "hausen ha"]))
    [(word_indices, stems)] = words.stems([4])
    assert word_indices.tolist() == [1, 2, 3]
    assert stems[0] != stems[1] == stems[2] != words.hashes()[0]


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    df = make_edge_case_documents(spark)
    deduplicated_df = deduplicate_by_key(df)
    texts = collect_by_id(deduplicated_df, "text")
    assert deduplicated_df.columns == df.columns
    assert (sorted(texts), texts[1], texts[5]) == ([1, 2, 3, 4, 5, 6], None, "b wins")


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF') AS text")
    )
    assert collect_by_id(select_texts(corrupt_df), "text") == {
        0: "a\N{REPLACEMENT CHARACTER}"
    }


@pytest.mark.usefixtures("at_any_size")
def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    df = spark.range(100).selectExpr(
        "id", "id < 95 AS key", "id % 3 != 0 AS indexed", "id % 3 != 1 AS probing"
    )

    def count_pairs(input_df, *group_cols):
        rows = input_df.select(
            F.struct(*group_cols), "id", "indexed", "probing"
        ).collect()
        return Counter(
            (a.id, b.id)
            for a in rows
            for b in rows
            if a[0] == b[0] and a.indexed and b.probing
        )

    tiled_df = split_into_tiles(df, "key", "id", limit=10)
    assert count_pairs(tiled_df, "key", "tile") == count_pairs(df, "key")
    assert tiled_df.groupBy("key", "tile").count().agg(F.max("count")).first()[0] <= 30
