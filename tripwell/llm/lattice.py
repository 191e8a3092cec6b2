"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

E8 is the densest lattice in eight dimensions, so its cells are far more spherical than cubes and
split fewer close pairs at the same selectivity. See Jegou et al., "Query-adaptive locality
sensitive hashing", 2008, and for the decoder Conway and Sloane, "Fast quantizing and decoding
algorithms for lattice quantizers and codes", 1982.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: offsets to the cells that share a face with the origin's cell.
E8_NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1.0, 0.0, 1.0), repeat=8) if offset.count(0.0) == 6]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point along the last axis.

    The coordinates of an E8 point are all integers or all half-integers, and have an even sum.
    """
    integer_points = _nearest_d8(points)
    half_integer_points = _nearest_d8(points - 0.5) + 0.5
    sq_dist_diff = (
        (points - half_integer_points) ** 2 - (points - integer_points) ** 2
    ).sum(axis=-1, keepdims=True)
    return np.where(sq_dist_diff >= 0, integer_points, half_integer_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Return the nearest D8 lattice point by rounding each coordinate.

    If the sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    error = points - rounded
    max_error_mask = np.arange(8) == np.abs(error).argmax(axis=-1, keepdims=True)
    has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 == 1
    return rounded + (max_error_mask & has_odd_sum) * np.where(error >= 0, 1, -1)


@dataclass(frozen=True)
class LatticeHasher:
    """Multi-probe LSH in which each table quantises a random projection to `blocks` copies of E8.

    A vector hashes to one home cell per table and also probes the `probes` nearest neighbouring
    cells. Two vectors collide if either one's cells include the other's home cell. `spread` is the
    projected distance per coordinate for a pair at the similarity threshold. With the defaults,
    such a pair collides in about half of the tables, and unrelated vectors about once in a billion.
    """

    tables: int = 12
    blocks: int = 4
    probes: int = 3
    spread: float = 0.09
    seed: int = 0

    @property
    def cells_per_table(self) -> int:
        return 1 + self.probes

    def cells(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return 64-bit cell keys of shape (vectors, tables, 1 + probes), home cell first."""
        scale = self.spread / math.sqrt(2 * (1 - threshold))
        keys_per_table = [
            self._table(unit_vectors * scale, table_idx)
            for table_idx in range(self.tables)
        ]
        return np.stack(keys_per_table, axis=1)

    def _table(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_idx])
        projection = rng.standard_normal((vectors.shape[1], self.blocks * 8))
        shift = rng.uniform(0, 2, self.blocks * 8)
        hash_weights = rng.integers(-(1 << 63), 1 << 63, (self.blocks, 8))
        points = (vectors @ projection + shift).reshape(-1, self.blocks, 8)
        lattice_points = nearest_e8(points)
        # Keys are linear in the coordinates, so each neighbour offset adds a fixed delta.
        home_keys = ((2 * lattice_points).astype(np.int64) * hash_weights).sum(
            axis=(1, 2)
        ) + table_idx
        key_deltas = (
            hash_weights @ (2 * E8_NEIGHBOUR_OFFSETS).astype(np.int64).T
        ).ravel()
        residuals = (points - lattice_points).reshape(-1, 8)
        probe_scores = np.matmul(
            residuals, E8_NEIGHBOUR_OFFSETS.T, dtype=np.float32
        ).reshape(len(points), -1)
        cell_keys = [home_keys]
        for _ in range(self.probes):
            nearest_idx = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), nearest_idx] = -np.inf
            cell_keys.append(home_keys + key_deltas[nearest_idx])
        return np.column_stack(cell_keys)
