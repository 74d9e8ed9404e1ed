"""Task-local linear algebra for the factor model: building and solving the normal equations."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotally.functions.vectors import from_matrix, to_matrix


class Solution(NamedTuple):
    """Posterior estimates, with one row per user or item.

    ``weights`` holds the offset followed by the factors, and ``moments`` their second moments. ``figures`` holds
    additive fit statistics: a count of 1, the expected squared error of the row's ratings, the log-determinant of its
    posterior covariance, and the expected square of each weight.
    """

    weights: np.ndarray
    moments: np.ndarray
    figures: np.ndarray


class Ridge(NamedTuple):
    """Ridge regression of ``excess`` minus the other side's offset on the other side's factors, with an intercept."""

    variances: np.ndarray
    noise: float

    @property
    def n_sums(self) -> int:
        return (len(self.variances) + 1) * (len(self.variances) + 2) // 2

    @property
    def n_figures(self) -> int:
        return len(self.variances) + 3

    def solve(self, sums: np.ndarray) -> Solution:
        """Solve each row returned by :func:`build_normal_equations`."""
        n_weights = len(self.variances)
        upper = np.triu_indices(n_weights)
        yty, xty, gram_upper = np.hsplit(sums, [1, 1 + n_weights])
        gram = np.empty((len(gram_upper), n_weights, n_weights))
        gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = gram_upper
        covariance = np.linalg.inv(gram / self.noise + np.diag(1 / self.variances))
        weights = np.einsum("nij,nj->ni", covariance, xty) / self.noise
        moments = covariance + weights[:, :, None] * weights[:, None, :]
        sq_error = (
            yty[:, 0]
            - 2 * (weights * xty).sum(axis=1)
            + np.einsum("nij,nij->n", moments, gram)
        )
        fit_stats = [
            np.ones(len(sums)),
            sq_error,
            np.linalg.slogdet(covariance)[1],
            np.einsum("nii->ni", moments),
        ]
        return Solution(
            weights, moments[:, upper[0], upper[1]], np.column_stack(fit_stats)
        )


def build_normal_equations(
    key_idx: np.ndarray,
    ratings: np.ndarray,
    other_idx: np.ndarray,
    weights: np.ndarray,
    moments: np.ndarray,
) -> np.ndarray:
    """Sum the normal-equation terms over each key's standardised ratings.

    ``other_idx`` maps each rating to its row in the other side's ``weights`` and ``moments``.
    """
    weights, moments = np.ascontiguousarray(weights.T), np.ascontiguousarray(moments.T)

    def iter_terms() -> Iterator[np.ndarray]:
        # The moments are a packed upper triangle, whose first row holds the products with the offset.
        yield ratings * (ratings - 2 * weights[0][other_idx]) + moments[0][other_idx]
        yield ratings - weights[0][other_idx]
        yield from (
            ratings * weights[i][other_idx] - moments[i][other_idx]
            for i in range(1, len(weights))
        )
        yield np.ones(len(ratings))
        yield from (
            feature[other_idx] for feature in (*weights[1:], *moments[len(weights) :])
        )

    return np.stack([np.bincount(key_idx, term) for term in iter_terms()], axis=1)


def user_weights(baskets: pa.Table, items: pa.Table, *, ridge: Ridge) -> pa.Table:
    """Return ``(user_id, weights)`` for a tile's users, given the rows of the items they rated."""
    user_solution = _solve_users(*_flatten_baskets(baskets, items), items, ridge)
    return pa.table(
        {"user_id": baskets["user_id"], "weights": from_matrix(user_solution.weights)}
    )


def item_sums(baskets: pa.Table, items: pa.Table, *, ridge: Ridge) -> pa.Table:
    """Solve a tile's users and return their contribution to each item's normal equations.

    The output schema is ``(item_id, sums, figures)``. The first row holds the total of the users' ``figures``.
    """
    user_idx, ratings, item_idx = _flatten_baskets(baskets, items)
    user_solution = _solve_users(user_idx, ratings, item_idx, items, ridge)
    sums = build_normal_equations(
        item_idx, ratings, user_idx, user_solution.weights, user_solution.moments
    )
    fit_stats = np.zeros((len(items), ridge.n_figures))
    fit_stats[0] = user_solution.figures.sum(axis=0)
    return pa.table(
        {
            "item_id": items["item_id"],
            "sums": from_matrix(sums),
            "figures": from_matrix(fit_stats),
        }
    )


def _flatten_baskets(
    baskets: pa.Table, items: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    item_lists = baskets["items"].combine_chunks()
    item_idx = (
        pc.index_in(item_lists.flatten(), items["item_id"]).to_numpy().astype(np.intp)
    )
    return (
        pc.list_parent_indices(item_lists).to_numpy(),
        pc.list_flatten(baskets["excess"]).to_numpy(),
        item_idx,
    )


def _solve_users(
    user_idx: np.ndarray,
    ratings: np.ndarray,
    item_idx: np.ndarray,
    items: pa.Table,
    ridge: Ridge,
) -> Solution:
    weights = to_matrix(items["weights"])
    moments = to_matrix(items["moments"])
    return ridge.solve(
        build_normal_equations(user_idx, ratings, item_idx, weights, moments)
    )
