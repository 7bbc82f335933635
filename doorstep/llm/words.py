"""Tokenize a batch of texts into hashed words without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doorstep.llm.arrays import lengths_to_offsets, ragged_indices, splitmix64

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables that lowercase A-Z and map every separator to a space.
_WHITESPACE_TRANSLATION = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TRANSLATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"

_CELL = 8
_CELL_MASKS = np.array([256**size - 1 for size in range(_CELL + 1)], np.uint64).view(
    np.int64
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as ordered spans of ``data``. Text i has ``counts[i]`` words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, lowercasing only A-Z."""
        return cls._split(texts, _WHITESPACE_TRANSLATION)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase runs of Unicode letters and digits."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls._split(normalized, _PUNCTUATION_TRANSLATION)

    @classmethod
    def _split(cls, texts: pa.Array, translation: bytes) -> "Words":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * _CELL]).translate(translation)
        is_space = np.frombuffer(data, np.uint8) == _SPACE
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data, starts, ends - starts, np.diff(np.searchsorted(starts, text_starts))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths, blocks = self.lengths, self._cells()
        hashes = (
            splitmix64(blocks[self.starts] & _CELL_MASKS[np.minimum(lengths, _CELL)])
            + lengths
        )

        long_words = np.flatnonzero(lengths > _CELL)
        extra_blocks = (lengths[long_words] - 1) // _CELL
        parent_idx, block_idx = ragged_indices(extra_blocks)
        word_idx = long_words[parent_idx]
        offsets = _CELL * (block_idx + 1)
        masks = _CELL_MASKS[np.minimum(lengths[word_idx] - offsets, _CELL)]
        block_hashes = splitmix64(
            (blocks[self.starts[word_idx] + offsets] & masks) ^ splitmix64(offsets)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def stems(self, sizes: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size (at most 8 bytes), yield the indices and prefix hashes of longer words."""
        prefixes = self._cells()[self.starts]
        for size in sizes:
            word_idx = np.flatnonzero(self.lengths > size)
            yield word_idx, splitmix64(prefixes[word_idx] & _CELL_MASKS[size]) - size

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def _cells(self) -> np.ndarray:
        """Return a sliding view of ``data`` that reads the 8 bytes at each offset as an int64."""
        return np.ndarray(len(self.data) - _CELL + 1, "<i8", self.data, strides=(1,))
