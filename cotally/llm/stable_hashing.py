"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance; see :mod:`.neighbours`.

Each hash projects a point onto a Gaussian (2-stable) direction and quantizes the result into a slot (Datar,
Immorlica, Indyk and Mirrokni, 2004). A table's bucket key combines several such slots.
"""

import math
from itertools import product
from typing import NamedTuple

import numpy as np

_SLOT_STEPS = np.array([0, -1, 1])
# Combines slots into a single bucket key. Collisions only add extra candidates.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Tuning grid: table counts, hashes per table, and slot widths as multiples of the typical neighbour distance.
_TABLE_COUNTS = (4, 12)
_HASH_COUNTS = (2, 4, 6, 8, 12, 16, 24)
_BUCKET_WIDTHS = (2.0, 4.0)
_MAX_PROBES = 256
# Shuffling one vector costs about as much as this many dot products.
_PRODUCTS_PER_TRANSFER = 300


class HashTables(NamedTuple):
    """LSH projections in slot units: ``directions`` is indexed by (table, hash, dim), ``shifts`` by (table, hash)."""

    directions: np.ndarray
    shifts: np.ndarray

    @classmethod
    def random(
        cls, n_tables: int, n_hashes: int, dims: int, width: float, seed: int
    ) -> "HashTables":
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(n_tables, n_hashes, dims)) / width,
            rng.random((n_tables, n_hashes)),
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        keys = np.tile(np.arange(1, len(self.shifts) + 1), (len(points), 1))
        for projection in self._places(points):
            keys = keys * _HASH_MULTIPLIER + np.floor(projection).astype(np.int64)
        return keys

    def probes(self, points: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each point's probe sequence across all tables, best bucket first (Lv et al., 2007).

        Each slot may be perturbed by one. A bucket's cost is the sum of squared distances to the slot boundaries
        crossed, and costlier buckets are less likely to hold a neighbour. An unperturbed slot adds no cost, so the
        best buckets always extend the best prefixes and beam search is exact.
        """
        table_ids = np.tile(np.arange(len(self.shifts)), (len(points), 1))
        keys = table_ids + 1
        costs = np.zeros(table_ids.shape)
        for projection in self._places(points):
            slot, offset = np.divmod(
                np.take_along_axis(projection, table_ids, axis=1), 1
            )
            next_costs = np.stack(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            ).reshape(len(points), -1)
            beam = np.argsort(next_costs, axis=1)[:, :n_probes]
            parent, step = np.divmod(beam, len(_SLOT_STEPS))
            keys = (
                np.take_along_axis(
                    keys * _HASH_MULTIPLIER + slot.astype(np.int64), parent, axis=1
                )
                + _SLOT_STEPS[step]
            )
            table_ids = np.take_along_axis(table_ids, parent, axis=1)
            costs = np.take_along_axis(next_costs, beam, axis=1)
        return keys

    def _places(self, points: np.ndarray) -> np.ndarray:
        """Return the shifted projections of the points, indexed by (hash, point, table)."""
        return (np.tensordot(points, self.directions, (1, 2)) + self.shifts).transpose(
            2, 0, 1
        )


class TuningResult(NamedTuple):
    """The selected hash tables, the number of probes per query, and the recall they achieve on the sample."""

    tables: HashTables
    n_probes: int
    recall: float


def tune_lsh_params(
    queries: np.ndarray,
    owner: np.ndarray,
    neighbours: np.ndarray,
    others: np.ndarray,
    n_rows: int,
    n_queries: int,
    recall: float,
    seed: int,
) -> TuningResult:
    """Grid-search for the cheapest LSH parameters that achieve ``recall`` on the sample's true neighbours.

    ``owner`` maps each row of ``neighbours`` to its index in ``queries``. ``others`` is a random sample of rows used
    to estimate the candidate count. Falls back to a single bucket for all rows if no setting meets the target.
    """
    dims = queries.shape[1]
    min_hits = math.ceil(recall * len(owner))
    distance = max(
        np.quantile(np.linalg.norm(neighbours - queries[owner], axis=1), 0.9), 1e-6
    )
    best = TuningResult(HashTables.random(1, 0, dims, 1.0, seed), 1, 1.0)
    best_cost = math.inf
    for n_tables, width in product(_TABLE_COUNTS, _BUCKET_WIDTHS):
        for n_hashes in _HASH_COUNTS:
            tables = HashTables.random(n_tables, n_hashes, dims, width * distance, seed)
            probes = tables.probes(queries, _MAX_PROBES)
            is_hit = np.zeros((len(owner), probes.shape[1]), bool)
            for buckets in tables.buckets(neighbours).T:
                is_hit |= probes[owner] == buckets[:, None]
            hit_ranks = np.sort(is_hit.argmax(axis=1)[is_hit.any(axis=1)])
            if len(hit_ranks) < min_hits:
                break
            n_probes = max(int(hit_ranks[min_hits - 1]) + 1, n_tables)
            sample_keys = np.sort(tables.buckets(others).ravel())
            probed_keys = probes[:, :n_probes]
            n_collisions = np.searchsorted(
                sample_keys, probed_keys, "right"
            ) - np.searchsorted(sample_keys, probed_keys)
            n_candidates = n_collisions.sum() / len(queries) / len(others) * n_rows
            cost = n_rows * n_tables + n_queries * (
                n_probes + n_candidates / _PRODUCTS_PER_TRANSFER
            )
            if cost < best_cost:
                best = TuningResult(
                    tables,
                    n_probes,
                    np.count_nonzero(hit_ranks < n_probes) / len(owner),
                )
                best_cost = cost
    return best
