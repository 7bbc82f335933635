"""Detect training documents contaminated with test set items.

The items are loaded into a BM25 index that is sent to every task and queried with each document
passage. Candidates are then verified by word shingle overlap, separately for the question and the
answer. Long verbatim excerpts use an exact n-gram lookup, since they may cover too little of an
item for BM25 to retrieve it. The corpus is scanned without a shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.arrays import distinct, lengths_to_offsets, ragged_indices, splitmix64
from doorstep.llm.bm25 import BlockMaxIndex, CollectionStats
from doorstep.llm.corpus import deduplicate_by_key, sanitize_text, select_texts
from doorstep.llm.steps import store, iter_text_slices
from doorstep.llm.words import Words

# Larger test sets are split into index shards of about this size, with one corpus scan per shard.
MAX_INDEX_BYTES = 16 << 20

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"
_LEAK_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "item_id")]
    + [(name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")]
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection.

    Items are indexed as entries of at most ``entry_words`` words. Passages are twice that long and
    overlap by half, so any copy of an entry fits within one passage. An item is a candidate if a
    passage reaches ``min_score`` times the BM25 score of an exact copy. It is a leak if matching
    shingles cover ``min_overlap`` of its question or answer, and at least half of all its words.
    An exact match of ``run_words`` consecutive words is a leak regardless of score.
    """

    entry_words: int = 64
    min_score: float = 0.5
    shingle_words: int = 5
    min_overlap: float = 0.8
    run_words: int = 13


def to_completion_items(passages: DataFrame) -> DataFrame:
    """Convert ``item_id`` and ``text`` to items whose answer is the last third of the words."""
    words = F.regexp_extract_all(sanitize_text("text"), F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * 2 / 3).cast("int")
    return passages.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, question_length), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and test item it contains.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. The result has ``doc_id``,
    ``item_id``, the best passage's ``score``, ``question_overlap`` and ``answer_overlap``. Matching
    ignores case, punctuation and whitespace.

    Null text is treated as empty, and an empty question or answer has a null overlap. Items shorter
    than one shingle are insufficient evidence and never match. Duplicate items count once; item ids
    may be null or non-unique. Long texts are not truncated. Document ids are handled by
    ``deduplicate_by_key``, other columns are ignored, and the result is empty if either input is.
    """
    return _scan_for_leaks(deduplicate_by_key(select_texts(documents)), items, matching)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, preserving all columns."""
    documents = deduplicate_by_key(documents)
    return documents.join(
        _scan_for_leaks(select_texts(documents), items, matching), "doc_id", "left_anti"
    )


def _scan_for_leaks(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = store(items.select(F.col("item_id").cast("bigint"), *text_cols).distinct())
    total_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / MAX_INDEX_BYTES)
    shard_id = F.pmod(F.xxhash64(*items.columns), num_shards)
    full_text = F.concat_ws(" ", "question", "answer").alias("text")
    shards = [
        items.where(shard_id == i).select("item_id", "question", full_text)
        for i in range(num_shards)
    ]
    shard_stats = (
        _iter_collection_stats(items.select(full_text), shards, matching)
        if num_shards > 1
        else [None]
    )

    def scan_with_shard(shard: DataFrame, stats: CollectionStats | None) -> DataFrame:
        item_index = _IndexedItems.of(shard.toArrow(), matching, stats)
        return texts.mapInArrow(
            lambda batches: map(item_index.leaks, iter_text_slices(batches)),
            _LEAK_SCHEMA,
        )

    return reduce(
        DataFrame.unionByName, map(store, map(scan_with_shard, shards, shard_stats))
    )


def _iter_collection_stats(
    items: DataFrame, shards: list[DataFrame], matching: MatchConfig
) -> Iterator[CollectionStats]:
    """Yield global BM25 statistics per shard, with document frequencies only for its own terms."""
    word_counts = store(_count_words(items, matching))
    num_entries, num_words = word_counts.agg(F.sum("openings"), F.sum("uses")).first()
    for shard in shards:
        shard_counts = word_counts.join(
            _count_words(shard, matching), "word", "left_semi"
        ).toArrow()
        doc_freqs = pd.Series(
            shard_counts["spread"].to_numpy(), shard_counts["word"].to_numpy()
        )
        yield CollectionStats(num_entries or 0, num_words or 0, doc_freqs)


def _count_words(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compute per-word counts over the index entries.

    ``uses`` is the total number of occurrences, ``spread`` the number of entries containing the
    word (document frequency), and ``openings`` the number of entries starting with it.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = Words.of_letters(batch["text"])
            word_to_entry, _ = _split_into_entries(words.counts, matching.entry_words)
            tokens = pd.DataFrame(
                {"word": words.hashes(), "entry": word_to_entry, "uses": 1}
            )
            tokens = tokens.assign(
                spread=~tokens.duplicated(), openings=~tokens["entry"].duplicated()
            )
            counts = tokens.drop(columns="entry").groupby("word", as_index=False).sum()
            yield pa.RecordBatch.from_pandas(
                counts.astype(np.int64), preserve_index=False
            )

    partial_counts = items.mapInArrow(
        count_partition, "word bigint, uses bigint, spread bigint, openings bigint"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )


def _split_into_entries(
    word_counts: np.ndarray, entry_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word-to-entry and entry-to-item mappings, given each item's word count."""
    entry_counts = -(-word_counts // entry_words)
    item, pos = ragged_indices(word_counts)
    return (
        lengths_to_offsets(entry_counts)[item]
        + pos * entry_counts[item] // word_counts[item],
        ragged_indices(entry_counts)[0],
    )


@dataclass(frozen=True)
class _Excerpts:
    """Inverted index from each n-gram of ``size`` words to the items that contain it."""

    size: int
    runs: pd.Index
    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, word_to_item: np.ndarray, size: int) -> "_Excerpts":
        hashes, items = _hash_shingles_per_text(words, word_to_item, size)
        codes, ngrams = pd.factorize(hashes)
        pairs = distinct(codes << 32 | items)
        ngram_idx, item_idx = np.divmod(pairs, 1 << 32)
        return cls(
            size, pd.Index(ngrams), lengths_to_offsets(np.bincount(ngram_idx)), item_idx
        )

    def quoted(
        self, words: np.ndarray, word_to_doc: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (document, item) index pairs that share an n-gram."""
        hashes, doc_idx = _hash_shingles_per_text(words, word_to_doc, self.size)
        ngram_idx = self.runs.get_indexer(hashes)
        doc_idx, ngram_idx = np.divmod(
            distinct(doc_idx[ngram_idx >= 0] << 32 | ngram_idx[ngram_idx >= 0]), 1 << 32
        )
        match_idx, pos = ragged_indices(
            self.offsets[ngram_idx + 1] - self.offsets[ngram_idx]
        )
        item_idx = self.items[self.offsets[ngram_idx[match_idx]] + pos]
        return set(zip(doc_idx[match_idx].tolist(), item_idx.tolist()))


@dataclass(frozen=True)
class _IndexedItems:
    """Indexed test items. The first ``asked`` word hashes of each item are its question."""

    ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    asked: np.ndarray
    item_of_entry: np.ndarray
    index: BlockMaxIndex
    excerpts: _Excerpts
    matching: MatchConfig

    @classmethod
    def of(
        cls, items: pa.Table, matching: MatchConfig, stats: CollectionStats | None
    ) -> "_IndexedItems":
        questions, texts = (
            items[name].combine_chunks().cast(pa.string())
            for name in ("question", "text")
        )
        words = Words.of_letters(texts)
        word_to_entry, entry_to_item = _split_into_entries(
            words.counts, matching.entry_words
        )
        hashes = words.hashes()
        return cls(
            ids=items["item_id"].to_pylist(),
            words=hashes,
            offsets=lengths_to_offsets(words.counts),
            asked=Words.of_letters(questions).counts,
            item_of_entry=entry_to_item,
            index=BlockMaxIndex.build(word_to_entry, hashes, stats),
            excerpts=_Excerpts.of(hashes, words.owners(), matching.run_words),
            matching=matching,
        )

    def leaks(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of_letters(documents["text"])
        hashes = words.hashes()
        offsets = lengths_to_offsets(words.counts)
        rows = []
        scores = self._retrieve(hashes, words.counts)
        exact_matches = self.excerpts.quoted(hashes, words.owners())
        for doc_idx, item_idx in sorted(scores.keys() | exact_matches):
            doc_words = hashes[offsets[doc_idx] : offsets[doc_idx + 1]]
            overlaps = self._verify(
                item_idx, doc_words, (doc_idx, item_idx) in exact_matches
            )
            if overlaps:
                score = scores.get((doc_idx, item_idx)) or self._score(
                    item_idx, doc_words
                )
                doc_id = documents["doc_id"][doc_idx].as_py()
                rows.append((doc_id, self.ids[item_idx], round(score, 9), *overlaps))
        return pa.RecordBatch.from_struct_array(pa.array(rows, _LEAK_TYPE))

    def _passages(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build a query per passage; return query ids, term ids and a passage-to-document map."""
        stride = self.matching.entry_words
        passage_counts = np.maximum(1, -(-word_counts // stride) - 1)
        terms = self.index.terms.get_indexer(words)
        in_vocab = terms >= 0
        doc_idx, pos = (values[in_vocab] for values in ragged_indices(word_counts))
        first_passage = lengths_to_offsets(passage_counts)[doc_idx]
        left_passage = first_passage + np.maximum(pos // stride - 1, 0)
        right_passage = first_passage + np.minimum(
            pos // stride, passage_counts[doc_idx] - 1
        )

        return (
            np.concatenate([left_passage, right_passage]),
            np.tile(terms[in_vocab], 2),
            ragged_indices(passage_counts)[0],
        )

    def _retrieve(
        self, words: np.ndarray, word_counts: np.ndarray
    ) -> dict[tuple[int, int], float]:
        """Return the best passage score for each (document, item) pair reaching ``min_score``."""
        queries, terms, passage_to_doc = self._passages(words, word_counts)
        best_scores = {}
        for passage, entry, score in self.index.search(
            queries, terms, self.matching.min_score
        ):
            pair = int(passage_to_doc[passage]), int(self.item_of_entry[entry])
            best_scores[pair] = max(score, best_scores.get(pair, 0))
        return best_scores

    def _score(self, item_idx: int, doc_words: np.ndarray) -> float:
        """Return the document's best passage score for an item, ignoring ``min_score``."""
        queries, terms, _ = self._passages(doc_words, np.array([len(doc_words)]))
        entries = range(*np.searchsorted(self.item_of_entry, [item_idx, item_idx + 1]))
        return max(self.index.best_score(queries, terms, entry) for entry in entries)

    def _verify(
        self, item_idx: int, doc_words: np.ndarray, has_exact_match: bool
    ) -> list[float | None] | None:
        """Return the question and answer overlaps if the document leaks the item, else None."""
        words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
        size = min(self.matching.shingle_words, self.matching.run_words)
        if min(len(words), len(doc_words)) < size:
            return None
        shingle_matches = np.isin(
            _hash_shingles(words, size), _hash_shingles(doc_words, size)
        )
        covered = np.convolve(shingle_matches, np.ones(size)) > 0
        parts = np.split(covered, [self.asked[item_idx]])
        overlaps = [part.mean().item() if len(part) else None for part in parts]
        max_overlap = max(overlap or 0 for overlap in overlaps)
        is_leak = max_overlap >= self.matching.min_overlap and covered.mean() >= 0.5
        return overlaps if is_leak or has_exact_match else None


def _hash_shingles_per_text(
    words: np.ndarray, word_to_text: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each ``size``-word shingle contained in a single text."""
    hashes = _hash_shingles(words, size)
    valid_starts = np.flatnonzero(
        word_to_text[: len(hashes)] == word_to_text[size - 1 :]
    )
    return hashes[valid_starts], word_to_text[valid_starts]


def _hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` consecutive words."""
    hashes = words
    for offset in range(1, size):
        hashes = splitmix64(hashes[:-1]) ^ words[offset:]
    return hashes
