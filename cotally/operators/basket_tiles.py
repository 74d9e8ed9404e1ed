"""Basket similarity search within each bucket of a tile.

Pairs are prefiltered using 128-bit basket fingerprints (Sandes, Teodoro and Melo, 2020). The filter has no false
negatives and prunes nearly all non-matching pairs, so few candidates need an exact item comparison.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

MATCHES_SCHEMA = "user_id bigint, other_user_id bigint, similarity double"

# In buckets with more users than this, a user's search stops early once it has enough matches.
_LARGE_BUCKET_SIZE = 512

# Each query scans its bucket in windows that double in size.
_INITIAL_WINDOW_SIZE = 8
_MAX_WINDOW_SIZE = 1_024

# Batch sizes for fingerprint and item comparisons.
_PAIRS_PER_STEP = 65_536
_ITEMS_PER_STEP = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def search_tile(tile: pa.Table, threshold: float, k: int) -> pa.Table:
    """Find similar baskets in a ``(bucket, user_id, items, searches)`` tile.

    For each row with ``searches`` set, returns either all matches or at least ``k``, as ``MATCHES_SCHEMA`` rows.
    """
    user_hashes = tile["user_id"].to_numpy().view(np.uint64) * _HASH_MULTIPLIER
    tile = tile.take(np.lexsort((user_hashes, tile["bucket"].to_numpy())))
    baskets = _Baskets(tile["items"].combine_chunks(), threshold)
    _, offsets, sizes = np.unique(
        tile["bucket"].to_numpy(), return_index=True, return_counts=True
    )
    bucket_start = np.repeat(offsets, sizes)
    bucket_size = np.repeat(sizes, sizes)

    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    n_matches = np.zeros(len(tile), int)
    active_rows = np.flatnonzero(tile["searches"].to_numpy() & (bucket_size > 1))
    n_scanned = 0
    window = _INITIAL_WINDOW_SIZE
    while len(active_rows):
        for rows in np.array_split(
            active_rows, len(active_rows) * window // _PAIRS_PER_STEP + 1
        ):
            a, b = baskets.candidates(rows, bucket_start[rows] + n_scanned, window)
            in_bucket = (a != b) & (bucket_start[a] == bucket_start[b])
            a, b = a[in_bucket], b[in_bucket]
            for batch in np.array_split(
                np.arange(len(a)), baskets.n_items[a].sum() // _ITEMS_PER_STEP + 1
            ):
                matches.append(baskets.verified(a[batch], b[batch]))
                np.add.at(n_matches, matches[-1][0], 1)
        n_scanned = n_scanned + window
        window = min(2 * window, _MAX_WINDOW_SIZE)
        active_rows = active_rows[
            (bucket_size[active_rows] > n_scanned)
            & (
                (n_matches[active_rows] < k)
                | (bucket_size[active_rows] <= _LARGE_BUCKET_SIZE)
            )
        ]
    a, b, similarity = map(np.concatenate, zip(*matches))
    user_id = tile["user_id"].to_numpy()
    return pa.table(
        {"user_id": user_id[a], "other_user_id": user_id[b], "similarity": similarity}
    )


class _Baskets:
    """Non-empty lists of distinct items, indexed by row number."""

    def __init__(self, items: pa.Array, threshold: float):
        self.n_items = items.value_lengths().to_numpy().astype(np.int64)
        self._threshold = threshold
        self._starts = np.cumsum(self.n_items) - self.n_items
        item_idx = items.flatten().dictionary_encode().indices.to_numpy()
        self._cells = np.sort(
            np.repeat(np.arange(len(items)) << 32, self.n_items) | item_idx
        )

        bit_mask = np.uint64(1) << (item_idx & 63).astype(np.uint64)
        in_high_word = item_idx & 64 > 0
        low, high = (
            np.bitwise_xor.reduceat(bit_mask * in_word, self._starts)
            for in_word in (~in_high_word, in_high_word)
        )
        # The size of a matching pair's symmetric difference is at most the sum of both baskets' slack.
        slack = (self.n_items * ((1 - threshold) / (1 + threshold) + 1e-5)).astype(
            np.float32
        )
        self._windows = [
            sliding_window_view(np.pad(x, (0, _MAX_WINDOW_SIZE)), _MAX_WINDOW_SIZE)
            for x in (low, high, slack)
        ]

    def candidates(
        self, rows: np.ndarray, starts: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query row with the rows in its window that pass the fingerprint filter.

        The Hamming distance between fingerprints is a lower bound on the size of the baskets' symmetric difference.
        """
        low, high, slack = (column[starts, :window] for column in self._windows)
        query_low, query_high, query_slack = (
            column[rows, :1] for column in self._windows
        )
        low ^= query_low
        high ^= query_high
        slack += query_slack
        query_idx, offset = np.divmod(
            np.flatnonzero(np.bitwise_count(low) + np.bitwise_count(high) <= slack),
            window,
        )
        a, b = rows[query_idx], starts[query_idx] + offset
        return a[b < len(self.n_items)], b[b < len(self.n_items)]

    def verified(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that meet the threshold, with their exact Jaccard similarity."""
        counts = self.n_items[a]
        pair_idx = np.repeat(np.arange(len(a)), counts)
        cell_idx = (
            np.arange(len(pair_idx))
            + (self._starts[a] - np.cumsum(counts) + counts)[pair_idx]
        )
        probe_keys = self._cells[cell_idx] + ((b - a) << 32)[pair_idx]
        is_shared = (
            self._cells.take(np.searchsorted(self._cells, probe_keys), mode="clip")
            == probe_keys
        )
        intersection_size = np.bincount(pair_idx[is_shared], minlength=len(a))
        similarity = intersection_size / (counts + self.n_items[b] - intersection_size)
        is_match = similarity >= self._threshold
        return a[is_match], b[is_match], similarity[is_match]
