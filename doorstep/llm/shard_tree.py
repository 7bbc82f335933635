"""Assign exact quotas of blocks to shards using a tree of multivariate hypergeometric draws.

The root holds every source's quota. Each node samples enough blocks, without replacement, to fill
the left half of its shards and assigns the rest to the right half. Shards therefore get the same
distribution as from a global shuffle. A node's draw depends only on its position in the tree, so
each shard computes its blocks independently by traversing down from the root.
"""

import math
from dataclasses import dataclass

import numpy as np

from doorstep.llm.arrays import ragged_indices

# NumPy's hypergeometric sampler requires a population of less than one billion.
MAX_BLOCKS = 900_000_000


@dataclass(frozen=True)
class ShardTree:
    """Assigns the ``quotas[s]`` blocks of each source s to ``shards`` shards, in permuted order."""

    quotas: np.ndarray
    shards: int
    seed: int
    strides: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, quotas: list[int], num_shards: int, seed: int) -> "ShardTree":
        rng = np.random.default_rng(seed)
        sizes = np.maximum(np.array(quotas, np.int64), 1)
        strides = rng.integers(sizes)
        while (not_coprime := np.gcd(strides, sizes) > 1).any():
            strides += not_coprime
        return cls(
            np.array(quotas, np.int64), num_shards, seed, strides, rng.integers(sizes)
        )

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's source and block indices. Shard sizes differ by at most one block."""
        counts = self.quotas
        offsets = np.zeros_like(self.quotas)
        low = 0
        high = self.shards
        total = int(self.quotas.sum())
        while high - low > 1 and counts.any():
            middle = math.ceil((low + high) / 2)
            left_capacity = total * middle // self.shards - total * low // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                counts = counts - left_counts
                offsets = offsets + left_counts
                low = middle
        source, local_index = ragged_indices(counts)
        draws = offsets[source] + local_index
        return (
            source,
            (draws * self.strides[source] + self.shifts[source]) % self.quotas[source],
        )
