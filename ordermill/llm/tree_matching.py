"""Simple tree matching (Yang, 1991): the largest top-down, order-preserving alignment."""

from __future__ import annotations

from itertools import takewhile

import numpy as np

from ordermill.llm.dom import Node

NodePairs = list[tuple[Node, Node]]

# Alignment sizes, keyed by the shapes of the two subtrees.
MatchSizeCache = dict[tuple[int, int], int]

# Larger DP tables are split where an optimal alignment crosses the middle row (Hirschberg, 1975).
_MAX_DP_CELLS = 1024


def match_trees(a: Node, b: Node) -> NodePairs:
    """Return the aligned node pairs. A match requires equal labels and matched parents."""
    if a.label != b.label:
        return []
    if a.shape == b.shape:
        return list(zip(a.walk(), b.walk()))
    # A common prefix or suffix of same-shape subtrees is always part of some optimal alignment.
    prefix = _match_same_shape_prefix(a.children, b.children)
    left = a.children[len(prefix) :]
    right = b.children[len(prefix) :]
    suffix = _match_same_shape_prefix(left[::-1], right[::-1])
    left = left[: len(left) - len(suffix)]
    right = right[: len(right) - len(suffix)]

    pairs = [(a, b)]
    for x, y in prefix + suffix:
        pairs += zip(x.walk(), y.walk())
    return pairs + _match_hirschberg(left, right, {})


def _match_same_shape_prefix(left: list[Node], right: list[Node]) -> NodePairs:
    return list(
        takewhile(lambda pair: pair[0].shape == pair[1].shape, zip(left, right))
    )


def _match_hirschberg(
    left: list[Node], right: list[Node], cache: MatchSizeCache
) -> NodePairs:
    if not left or not right:
        return []
    if len(left) == 1 or len(left) * len(right) <= _MAX_DP_CELLS:
        return _match_siblings(left, right)
    upper = left[: len(left) // 2]
    lower = left[len(left) // 2 :]
    totals = (
        _compute_prefix_match_sizes(upper, right, cache)
        + _compute_prefix_match_sizes(lower[::-1], right[::-1], cache)[::-1]
    )
    split = np.flatnonzero(totals == totals.max())[-1]
    return _match_hirschberg(upper, right[:split], cache) + _match_hirschberg(
        lower, right[split:], cache
    )


def _compute_prefix_match_sizes(
    left: list[Node], right: list[Node], cache: MatchSizeCache
) -> np.ndarray:
    """Return the optimal alignment size between `left` and each prefix of `right`.

    Subtree match sizes are cached, so each pair of shapes is compared only once.
    """
    _, indices, inverse = np.unique(
        [y.shape for y in right], return_index=True, return_inverse=True
    )
    unique_nodes = [right[i] for i in indices]
    row, shape = np.zeros(len(right) + 1, np.int64), None
    for x in left:
        if x.shape != shape:
            shape = x.shape
            for y in unique_nodes:
                if (shape, y.shape) not in cache and x.label == y.label:
                    cache[shape, y.shape] = len(match_trees(x, y))
            gains = np.array([cache.get((shape, y.shape), 0) for y in unique_nodes])[
                inverse
            ]
        np.maximum.accumulate(np.maximum(row[1:], row[:-1] + gains), out=row[1:])
    return row


def _match_siblings(left: list[Node], right: list[Node]) -> NodePairs:
    """Align siblings by dynamic programming. Each cell is (best size, last pairs, backpointer)."""
    prev_row = [(0, [], None)] * (len(right) + 1)
    for x in left:
        row = prev_row[:1]
        for column, y in enumerate(right):
            pairs = match_trees(x, y)
            match_cell = (prev_row[column][0] + len(pairs), pairs, prev_row[column])
            row.append(
                max(row[-1], prev_row[column + 1], match_cell, key=lambda cell: cell[0])
            )
        prev_row = row
    alignment, cell = [], prev_row[-1]
    while cell:
        _, pairs, cell = cell
        alignment += pairs
    return alignment
