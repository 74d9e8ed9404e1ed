"""Best-fit-decreasing bin packing on a histogram of item sizes; see :mod:`.sharding`.

The best-fit bin for an item remains the best fit for items of that size until it is full. Equal-sized items are
therefore placed in *runs*, so the cost depends on the number of distinct sizes and bins, not on the number of items.
"""

from collections.abc import Sequence
from typing import NamedTuple, Optional

# (size, item count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]

# Relative tolerance of the search for the minimum capacity.
_CAPACITY_TOLERANCE = 1e-4


class Packing(NamedTuple):
    """Bin assignments for items in descending size order: run ``i`` starts at ``starts[i]`` and maps to ``bins[i]``."""

    starts: list[int]
    bins: list[int]
    n_bins: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item to the fullest bin that fits it, lowest ID on ties. Oversized items get their own bins."""
    starts = []
    bins = []
    n_bins = 0
    n_placed = 0
    open_bins = None
    for size, n_items in histogram:
        while n_items:
            best_fit, open_bins = _pop_best_fit(open_bins, size)
            if best_fit is None:
                best_fit = (max(capacity, size), n_bins)
                n_bins = n_bins + 1
            free_space, bin_id = best_fit
            run_length = min(n_items, free_space // size)
            starts.append(n_placed)
            bins.append(bin_id)
            n_placed = n_placed + run_length
            n_items = n_items - run_length
            open_bins = _insert(open_bins, (free_space - run_length * size, bin_id))
    return Packing(starts, bins, n_bins)


def fit_into(histogram: Histogram, n_bins: int) -> Packing:
    """Pack items into at most ``n_bins`` bins of near-minimum capacity (Coffman, Garey and Johnson, 1978).

    Items larger than the average bin load get their own bins and do not raise the capacity of the others.
    """
    total_size = sum(size * n_items for size, n_items in histogram)
    n_shared_bins = n_bins
    for size, n_items in histogram:
        if size * n_shared_bins <= total_size:
            break
        total_size = total_size - size * n_items
        n_shared_bins = n_shared_bins - n_items

    lower_bound = (total_size - 1) // n_shared_bins
    step = tolerance = max(int(lower_bound * _CAPACITY_TOLERANCE), 1)
    while (
        packing := best_fit_decreasing(histogram, lower_bound + step)
    ).n_bins > n_bins:
        lower_bound, step = lower_bound + step, step * 2
    while (step := step // 2) >= tolerance:
        candidate = best_fit_decreasing(histogram, lower_bound + step)
        if candidate.n_bins <= n_bins:
            packing = candidate
        else:
            lower_bound += step
    return packing


class _Node(NamedTuple):
    """A node of the AVL tree of open bins; ``bin`` is ``(free_space, bin_id)``."""

    left: "_Tree"
    bin: tuple[int, int]
    right: "_Tree"
    height: int


_Tree = Optional[_Node]


def _insert(tree: _Tree, entry: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, entry, None)
    if entry < tree.bin:
        return _rebalance(_insert(tree.left, entry), tree.bin, tree.right)
    return _rebalance(tree.left, tree.bin, _insert(tree.right, entry))


def _pop_best_fit(tree: _Tree, size: int) -> tuple[tuple[int, int] | None, _Tree]:
    """Return the best-fit bin for ``size``, or ``None`` if no bin fits, and the tree with that bin removed."""
    if tree is None:
        return None, None
    if tree.bin[0] < size:
        best_fit, right = _pop_best_fit(tree.right, size)
        return best_fit, _rebalance(tree.left, tree.bin, right) if best_fit else tree
    best_fit, left = _pop_best_fit(tree.left, size)
    if best_fit:
        return best_fit, _rebalance(left, tree.bin, tree.right)
    successor, right = _pop_best_fit(tree.right, 0)
    return tree.bin, _rebalance(left, successor, right) if successor else left


def _rebalance(left: _Tree, entry: tuple[int, int], right: _Tree) -> _Node:
    """Build a balanced AVL node, rotating if needed. The subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(inner) <= _height(left.left):
            return _make_node(left.left, left.bin, _make_node(inner, entry, right))
        return _make_node(
            _make_node(left.left, left.bin, inner.left),
            inner.bin,
            _make_node(inner.right, entry, right),
        )
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(inner) <= _height(right.right):
            return _make_node(_make_node(left, entry, inner), right.bin, right.right)
        return _make_node(
            _make_node(left, entry, inner.left),
            inner.bin,
            _make_node(inner.right, right.bin, right.right),
        )
    return _make_node(left, entry, right)


def _make_node(left: _Tree, entry: tuple[int, int], right: _Tree) -> _Node:
    return _Node(left, entry, right, max(_height(left), _height(right)) + 1)


def _height(tree: _Tree) -> int:
    return tree.height if tree else 0
