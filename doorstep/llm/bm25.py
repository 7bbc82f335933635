"""A BM25 inverted index with block-max WAND search (Ding and Suel 2011).

Scores are normalized: a query containing all terms of an entry scores 1 on it, so one threshold
works for both short and long entries. Short entries have the largest impacts and are ranked first,
so a posting list's remaining upper bound drops quickly as its cursor advances.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from doorstep.llm.arrays import distinct, lengths_to_offsets, ragged_indices

K1 = 1.2
B = 0.75
POSTINGS_PER_BLOCK = 32

_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class CollectionStats:
    """Entry count, word count and per-term document frequency (``spread``) across all indexes."""

    entries: int
    words: int
    spread: pd.Series


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists in one sorted array of ``term << 32 | rank``, where rank indexes ``entries``.

    Each list ends with a zero-impact sentinel past the last rank, where exhausted cursors stop.
    One extra term has only the sentinel and pads queries to equal length. For each posting,
    ``list_max`` is the maximum impact from there to the end of its list, ``block_max`` the maximum
    impact in its block, and ``block_end`` the first rank after its block.
    """

    terms: pd.Index
    entries: np.ndarray
    ranks: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    list_max: np.ndarray
    block_max: np.ndarray
    block_end: np.ndarray

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        words: np.ndarray,
        stats: CollectionStats | None = None,
    ) -> "BlockMaxIndex":
        """Build an index from parallel arrays of entry ids and word hashes.

        Pass the ``stats`` of a larger collection to score as if all of it were indexed.
        """
        term_ids, terms = pd.factorize(words)
        entries_by_length = np.argsort(np.bincount(entries), kind="stable")
        ranks = np.argsort(entries_by_length)
        postings, impacts = _compute_normalized_impacts(
            term_ids, ranks[entries], terms, stats
        )

        sentinels = np.arange(len(terms) + 1) << 32 | len(entries_by_length)
        offsets = np.searchsorted(postings, sentinels)
        postings = np.insert(postings, offsets, sentinels)
        impacts = np.insert(impacts, offsets, 0)
        term, list_position = ragged_indices(np.bincount(postings >> 32))
        postings_pdf = pd.DataFrame(
            {"impact": impacts, "end": (postings & _LOW_32_BITS_MASK) + 1}
        )
        blocks_pdf = postings_pdf.groupby(
            [term, list_position // POSTINGS_PER_BLOCK]
        ).transform("max")
        return cls(
            terms=pd.Index(terms),
            entries=entries_by_length,
            ranks=ranks,
            postings=postings,
            impacts=impacts,
            list_max=postings_pdf["impact"][::-1]
            .groupby(term[::-1])
            .cummax()
            .sort_index()
            .to_numpy(),
            block_max=blocks_pdf["impact"].to_numpy(),
            block_end=blocks_pdf["end"].to_numpy(),
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) scoring at least ``threshold``, which must be > 0.

        ``terms`` are indices into ``self.terms``, and ``query_ids`` gives the query of each.
        All queries advance in lockstep: each is a row of cursors packed as ``rank << 32 | offset``.
        """
        cursors = self._first_cursors(query_ids, terms)
        active_ids, hits = np.arange(len(cursors)), []
        while len(active_ids):
            # The pivot is the first entry whose summed list upper bounds reach the threshold.
            cursors.sort(axis=1)
            reaches_threshold = (
                np.cumsum(self.list_max[cursors & _LOW_32_BITS_MASK], axis=1)
                >= threshold
            )
            pivot = (
                cursors[np.arange(len(cursors)), reaches_threshold.argmax(axis=1)] >> 32
            )
            has_pivot = reaches_threshold[:, -1]
            cursors = cursors[has_pivot]
            active_ids = active_ids[has_pivot]
            pivot = pivot[has_pivot]

            # The maxima of the blocks that could contain the pivot give a tighter upper bound.
            up_to_pivot = cursors < (pivot[:, None] + 1) << 32
            counts = up_to_pivot.argmin(axis=1)
            row = np.repeat(np.arange(len(counts)), counts)
            starts = lengths_to_offsets(counts)[:-1]
            offsets = self._advance(
                cursors[up_to_pivot] & _LOW_32_BITS_MASK, pivot[row]
            )
            is_candidate = np.add.reduceat(self.block_max[offsets], starts) >= threshold

            ranks = self.postings[offsets] & _LOW_32_BITS_MASK
            score_mask = is_candidate[row] & (ranks == pivot[row])
            scores = np.bincount(
                row[score_mask], self.impacts[offsets[score_mask]], len(pivot)
            )
            is_hit = scores >= threshold
            hit_columns = (
                active_ids[is_hit],
                self.entries[pivot[is_hit]],
                scores[is_hit],
            )
            hits += zip(*(column.tolist() for column in hit_columns))

            # A bound below the threshold cannot rise before the next block or list, so skip ahead.
            block_end = np.minimum.reduceat(self.block_end[offsets], starts)
            next_list_rank = cursors[np.arange(len(cursors)), counts] >> 32
            target = np.where(
                is_candidate, pivot + 1, np.minimum(block_end, next_list_rank)
            )[row]
            to_advance = np.flatnonzero(ranks < target)
            offsets[to_advance] = self._advance(offsets[to_advance], target[to_advance])
            cursors[up_to_pivot] = self.postings[offsets] << 32 | offsets
        return hits

    def best_score(self, query_ids: np.ndarray, terms: np.ndarray, entry: int) -> float:
        """Return the highest score of any query on ``entry``. Query format is as in ``search``."""
        pairs = distinct(query_ids << 32 | terms)
        lookup_keys = (pairs & _LOW_32_BITS_MASK) << 32 | self.ranks[entry]
        offsets = np.searchsorted(self.postings, lookup_keys)
        impacts = self.impacts[offsets] * (self.postings[offsets] == lookup_keys)
        return float(np.bincount(pairs >> 32, impacts).max(initial=0))

    def _first_cursors(self, query_ids: np.ndarray, terms: np.ndarray) -> np.ndarray:
        pairs = distinct(query_ids << 32 | terms)
        lengths = np.bincount(pairs >> 32)
        offsets = np.searchsorted(self.postings, np.arange(len(self.terms) + 1) << 32)
        heads = self.postings[offsets] << 32 | offsets
        cursors = np.full((len(lengths), lengths.max(initial=0) + 1), heads[-1])
        cursors[np.arange(cursors.shape[1]) < lengths[:, None]] = heads[
            pairs & _LOW_32_BITS_MASK
        ]
        return cursors

    def _advance(self, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Advance each offset within its list to the first posting at or after the given rank."""
        return np.searchsorted(
            self.postings, self.postings[offsets] & ~_LOW_32_BITS_MASK | ranks
        )


def _compute_normalized_impacts(
    terms: np.ndarray,
    ranks: np.ndarray,
    vocabulary: np.ndarray,
    stats: CollectionStats | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted postings and their impacts, normalized by each entry's maximum BM25 score."""
    lengths = np.bincount(ranks)
    postings, term_freq = np.unique(terms << 32 | ranks, return_counts=True)
    term = postings >> 32
    rank = postings & _LOW_32_BITS_MASK
    if stats is None:
        stats = CollectionStats(
            len(lengths), len(terms), pd.Series(np.bincount(term), vocabulary)
        )
    doc_freq = stats.spread.loc[vocabulary].to_numpy()[term]
    idf = np.log1p((stats.entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * lengths[rank] * stats.entries / max(stats.words, 1))
    impacts = idf * term_freq * (K1 + 1) / (term_freq + length_norm)
    return postings, impacts / np.bincount(rank, impacts)[rank]
