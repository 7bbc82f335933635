"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt 2015).

Each unit vector is randomly rotated and hashed to the nearest signed axis (a polytope vertex). A
bucket id concatenates several such hashes. Multi-probe queries also search the buckets with the
next-nearest vertices.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    result, (dim, num_vectors) = vectors.copy(), vectors.shape
    for level in range(dim.bit_length() - 1):
        halves = result.reshape(dim >> level + 1, 2, num_vectors << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result / np.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables of ``2 ** bits`` buckets each.

    ``width`` is the vector dimension and must be a power of two.
    """

    width: int
    bits: int
    tables: int
    seed: int = 0

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        buckets = np.zeros((len(unit_vectors), self.tables), np.int64)
        for table in range(self.tables):
            for scores in self._nearness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * scores.shape[1] + scores.argmax(
                    axis=1
                )
        return buckets

    def probes(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return each vector's ``num_probes`` nearest buckets in a table, nearest first."""
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        total_scores = np.zeros((len(unit_vectors), 1))
        for scores in self._nearness(unit_vectors, table):
            combined = (total_scores[:, :, None] + scores[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_indices = np.argsort(-combined, axis=1, kind="stable")[:, :num_probes]
            prefix_idx, vertex = np.divmod(top_indices, scores.shape[1])
            buckets = (
                np.take_along_axis(buckets, prefix_idx, 1) * scores.shape[1] + vertex
            )
            total_scores = np.take_along_axis(combined, top_indices, 1)
        return buckets

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the inner products between vectors and vertices for each polytope in a table.

        The first polytope uses fewer dimensions if a full one would produce too many buckets.
        """
        rng = np.random.default_rng([self.seed, table])
        num_full_polytopes, remaining_bits = divmod(self.bits, self.width.bit_length())
        for num_axes in filter(
            None, [2**remaining_bits // 2, *[self.width] * num_full_polytopes]
        ):
            rotated = unit_vectors.T
            for signs in rng.choice([-1.0, 1.0], (ROTATION_ROUNDS, self.width, 1)):
                rotated = hadamard_transform(rotated * signs)
            yield np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T
