"""Per-task scoring of one tile of ratings and matrix cells; see :mod:`.scoring`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process each tile in slices of users to keep memory usage low regardless of the number of scores.
_SLICE_USERS = 128
_SLICE_TERMS = 1_000_000

# A slice's first user index, item indices, and user-by-item score matrix with NaN for non-candidates.
Slice = tuple[int, np.ndarray, np.ndarray]
# Parallel arrays of user indices, item indices and scores.
Scores = tuple[np.ndarray, np.ndarray, np.ndarray]


class Tile:
    """NumPy representation of a tile. Users and items are indexed in id order.

    Popular items nearly all co-occur and account for most of the terms, so their cells are stored in a dense
    submatrix (the *core*) and scored by matrix multiplication. The other cells are stored as sparse rows.
    """

    def __init__(self, rows: pa.Table):
        ratings = rows.drop_columns(["other_item_id", "cnt"]).filter(
            rows["user_id"].is_valid()
        )
        matrix = rows.filter(pc.greater(pc.list_value_length(rows["cnt"]), 0))
        self._users, (user,) = _encode_ids(ratings["user_id"])
        other_item_ids = pc.list_flatten(matrix["other_item_id"])
        self._items, (rated, row, column) = _encode_ids(
            ratings["item_id"], matrix["item_id"], other_item_ids
        )

        # Hubs are indexed after the items. The first index past the items is reserved for the null-item row.
        rated_hub = ratings["hub"].to_numpy()
        row_hub = matrix["hub"].fill_null(0).to_numpy()
        rated = np.where(rated_hub > 0, len(self._items) + rated_hub, rated)
        row = np.where(row_hub > 0, len(self._items) + row_hub, row)
        row = np.repeat(row, pc.list_value_length(matrix["cnt"]).to_numpy())
        n_items = max(len(self._items), rated.max(initial=0), row.max(initial=0)) + 1
        cnt = pc.list_flatten(matrix["cnt"]).to_numpy()

        order = np.argsort(user * n_items + rated)
        self._user = user[order]
        self._rated = rated[order]
        self._rating = ratings["rating"].to_numpy()[order]
        self._terms = np.bincount(row, minlength=n_items)[self._rated]
        self._has_cells = np.bincount(column, minlength=n_items) > 0

        core_rows, core_columns = _select_dense_submatrix(row, column, n_items)
        in_core = core_rows[row] & core_columns[column]
        # Row 0 of the core is an all-zero placeholder for items outside the core.
        self._core_row = np.cumsum(core_rows) * core_rows
        self._core_items = np.flatnonzero(core_columns)
        self._core = np.zeros((core_rows.sum() + 1, len(self._core_items)))
        self._core[
            self._core_row[row[in_core]], np.cumsum(core_columns)[column[in_core]] - 1
        ] = cnt[in_core]

        sparse_idx = np.flatnonzero(~in_core)
        sparse_idx = sparse_idx[np.argsort(row[sparse_idx])]
        self._column = column[sparse_idx]
        self._cnt = cnt[sparse_idx]
        self._row_length = np.bincount(row[sparse_idx], minlength=n_items)
        self._row_end = np.cumsum(self._row_length)

    def all_scores(self, with_zeros: bool = False) -> Iterator[Scores]:
        """Yield candidate scores ordered by user and item; ``with_zeros`` adds the tile's other unrated items at 0."""
        for first_user, items, scores in self._slices(with_zeros):
            item_order = np.argsort(items)
            items = items[item_order]
            scores = scores.take(item_order, axis=1)
            has_score = ~np.isnan(scores)
            users = np.repeat(
                first_user + np.arange(len(scores)), has_score.sum(axis=1)
            )
            yield users, np.broadcast_to(items, scores.shape)[has_score], scores[
                has_score
            ]

    def score_values(self) -> Iterator[tuple[np.ndarray]]:
        """Yield candidate scores without their user and item indices."""
        return ((scores[~np.isnan(scores)],) for _, _, scores in self._slices())

    def best_per_user(self, k: int, decimals: int | None = None) -> Iterator[Scores]:
        for first_user, items, scores in self._slices():
            sort_key = (
                scores
                if decimals is None
                else np.rint(scores * 10.0**decimals) - (scores <= 0)
            )
            cutoff = -np.inf
            if len(items) > k:
                cutoff = np.partition(np.fmax(sort_key, cutoff), -k, axis=1)[:, [-k]]
            is_eligible = sort_key >= cutoff
            if np.count_nonzero(is_eligible) > 4 * k * len(scores):
                # Prune ties at the cutoff: only the k smallest item ids can be in the top k.
                item_order = np.argsort(items)
                is_tied = (sort_key == cutoff)[:, item_order]
                is_eligible[:, item_order] &= ~is_tied | (
                    np.cumsum(is_tied, axis=1, dtype=np.int32) <= k
                )
            user, item = np.divmod(np.flatnonzero(is_eligible), len(items))
            top_idx = _top_k_indices(user, sort_key[user, item], items[item], k)
            yield first_user + user[top_idx], items[item[top_idx]], scores[
                user[top_idx], item[top_idx]
            ]

    def best_per_item(self, k: int) -> Iterator[Scores]:
        """Compute the top ``k`` users per item incrementally, skipping scores below the current ``k``-th best."""
        cutoff = np.full(len(self._items), -np.inf)

        def iter_eligible_scores() -> Iterator[Scores]:
            for first_user, items, scores in self._slices():
                user, item = np.divmod(
                    np.flatnonzero(scores >= cutoff[items]), len(items)
                )
                yield first_user + user, items[item], scores[user, item]

        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for batch in coalesce_batches(iter_eligible_scores(), len(cutoff) * k):
            user, item, score = (np.concatenate(arrays) for arrays in zip(top_k, batch))
            top_idx = _top_k_indices(item, score, user, k)
            top_k = user, item, score = user[top_idx], item[top_idx], score[top_idx]
            is_kth = _position_in_group(item) == k - 1
            cutoff[item[is_kth]] = score[is_kth]
        yield top_k

    def with_ids(
        self, batches: Iterator[Scores], ranked: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches with decoded ids. ``ranked`` adds a 1-based rank per user, in input order."""
        for user, item, score in coalesce_batches(batches, 2**16):
            rank = (
                {"rank": _position_in_group(user).astype(np.int32) + 1}
                if ranked
                else {}
            )
            columns = {
                "user_id": self._users.take(user),
                **rank,
                "item_id": self._items.take(item),
                "score": score,
            }
            yield pa.record_batch(columns)

    def _slices(self, with_zeros: bool = False) -> Iterator[Slice]:
        if not len(self._users) or not self._has_cells.any():
            return
        user_start = np.searchsorted(self._user, np.arange(len(self._users)))
        cumulative_terms = np.cumsum(np.add.reduceat(self._terms, user_start))
        slice_ids = (
            np.arange(len(self._users)) // _SLICE_USERS
            + cumulative_terms // _SLICE_TERMS
        )
        boundaries = [
            *user_start[np.flatnonzero(np.diff(slice_ids, prepend=-1))],
            len(self._user),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield self._score(slice(start, stop), with_zeros)

    def _score(self, span: slice, with_zeros: bool) -> Slice:
        first_user = self._user[span.start]
        user = self._user[span] - first_user
        rated = self._rated[span]
        rating = self._rating[span]
        lengths = self._row_length[rated]
        cell_idx = np.repeat(
            self._row_end[rated] - np.cumsum(lengths), lengths
        ) + np.arange(lengths.sum())

        # The core columns come first, followed by any other columns that the slice's sparse cells reference.
        is_extra_column = self._has_cells & with_zeros
        is_extra_column[self._column[cell_idx]] = True
        is_extra_column[self._core_items] = False
        items = np.concatenate([self._core_items, np.flatnonzero(is_extra_column)])
        item_to_column = np.empty(len(is_extra_column), np.int64)
        item_to_column[rated] = -1
        item_to_column[items] = np.arange(len(items))
        scores = np.zeros((user[-1] + 1, len(items)))
        is_candidate = np.full(scores.shape, with_zeros)

        core_rows, row_idx = np.unique(self._core_row[rated], return_inverse=True)
        weights = np.zeros((len(scores), len(core_rows)))
        has_rated = np.zeros((len(scores), len(core_rows)), "f4")
        weights[user, row_idx], has_rated[user, row_idx] = rating, 1
        core = self._core[core_rows]
        scores[:, : core.shape[1]] += weights @ core
        is_candidate[:, : core.shape[1]] |= has_rated @ (core != 0).astype("f4") > 0

        flat_idx = (
            np.repeat(user * len(items), lengths)
            + item_to_column[self._column[cell_idx]]
        )
        np.add.at(
            scores.ravel(), flat_idx, np.repeat(rating, lengths) * self._cnt[cell_idx]
        )
        is_candidate.ravel()[flat_idx] = True

        has_column = item_to_column[rated] >= 0
        is_candidate[user[has_column], item_to_column[rated[has_column]]] = False
        return first_user, items, np.where(is_candidate, scores, np.nan)


def coalesce_batches(
    batches: Iterator[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate small batches into batches of at least ``min_rows`` rows. The last one may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch[0])
        if n_rows >= min_rows:
            yield tuple(np.concatenate(arrays) for arrays in zip(*buffer))
            buffer, n_rows = [], 0
    if n_rows:
        yield tuple(np.concatenate(arrays) for arrays in zip(*buffer))


def _encode_ids(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct ids of all columns and each column's indices into them; null maps to ``len(ids)``."""
    ids = (
        pa.concat_arrays([pc.unique(column) for column in columns])
        .unique()
        .drop_null()
        .sort()
    )
    return ids, [
        pc.index_in(column, ids).fill_null(len(ids)).to_numpy().astype(np.int64)
        for column in columns
    ]


def _select_dense_submatrix(
    row: np.ndarray, column: np.ndarray, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the rows of roughly typical length or more, and the columns in over a quarter of those rows."""
    row_length = np.bincount(row, minlength=n_items)
    is_dense_row = row_length * 4 * len(row) > row_length @ row_length
    return (
        is_dense_row,
        np.bincount(column[is_dense_row[row]], minlength=n_items) * 4
        > is_dense_row.sum(),
    )


def _top_k_indices(
    group: np.ndarray, score: np.ndarray, tiebreaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, ordered by group and then by descending score."""
    order = np.lexsort((tiebreaker, -score, group))
    return order[_position_in_group(group[order]) < k]


def _position_in_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
