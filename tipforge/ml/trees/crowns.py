"""Traverse the top levels of many trees with bitsets instead of row by row.

The top levels have few nodes, and most of their splits are shared between trees. Each distinct
split is evaluated once and stored as one bit per row, so descending a level is a set intersection.
"""

from collections.abc import Iterator

import numpy as np

from tipforge.ml.trees.binning import group_indices_by_value
from tipforge.ml.trees.nodes import LinkedTrees

# A row's path through this many levels fits in one byte.
_TOP_LEVELS = 8

# Sized so that the split bitsets of one batch take at most 32 MB.
_TREES_AT_A_TIME, _ROWS_AT_A_TIME = 64, 1 << 14


def leaf_sums(trees: LinkedTrees, values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Sum the ``values`` of the leaves that each row reaches, accumulating in tree order."""
    sums = np.zeros(len(matrix))
    tree_ids = list(trees.roots)
    for row_start in range(0, len(matrix), _ROWS_AT_A_TIME):
        batch = slice(row_start, row_start + _ROWS_AT_A_TIME)
        rows = np.ascontiguousarray(matrix[batch])
        columns = np.ascontiguousarray(matrix[batch].T)
        for tree_start in range(0, len(tree_ids), _TREES_AT_A_TIME):
            group = tree_ids[tree_start : tree_start + _TREES_AT_A_TIME]
            for tree, nodes in zip(
                group, _traverse_top_levels(trees, group, columns), strict=True
            ):
                sums[batch] += values.take(
                    trees.walk(nodes, rows, trees.depths[tree] - _TOP_LEVELS)
                )
    return sums


def _traverse_top_levels(
    trees: LinkedTrees, tree_ids: list[int], columns: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each tree, the index of the node that each row reaches after the top levels."""
    # Bit k of a node's index within its level is set if the path to it goes right at depth k.
    levels = [np.array([[trees.roots[tree]] for tree in tree_ids])]
    for _ in range(np.clip(max(map(trees.depths.get, tree_ids)), 1, _TOP_LEVELS)):
        levels.append(np.hstack([trees.children[levels[-1], side] for side in (0, 1)]))
    frontiers, nodes = levels.pop(), np.hstack(levels)
    goes_right, split_ids = _build_split_bitsets(
        trees.feature[nodes], trees.threshold[nodes], columns
    )
    node_bitsets = np.empty((frontiers.shape[1], goes_right.shape[1]), np.uint8)
    for frontier, tree_splits in zip(frontiers, split_ids, strict=True):
        node_bitsets[0], path_bits = 255, np.zeros(columns.shape[1], np.uint8)
        for width in (1 << depth for depth in range(len(levels))):
            left = node_bitsets[:width]
            right = node_bitsets[width : 2 * width]
            np.bitwise_and(
                left, goes_right[tree_splits[width - 1 : 2 * width - 1]], out=right
            )
            left ^= right
            path_bits += (
                np.unpackbits(np.bitwise_or.reduce(right), count=len(path_bits)) * width
            )
        yield frontier.take(path_bits)


def _build_split_bitsets(
    feature: np.ndarray, threshold: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitset of the rows that go right per distinct split, and each node's split index."""
    thresholds, rank = np.unique(threshold.ravel(), return_inverse=True)
    keys = feature.ravel().astype(np.int64) * len(thresholds) + rank
    unique_keys, split_ids = np.unique(keys, return_inverse=True)
    bitsets = np.empty((len(unique_keys), -(-columns.shape[1] // 8)), np.uint8)
    for feature_no, indices in group_indices_by_value(unique_keys // len(thresholds)):
        for batch in np.array_split(indices, len(indices) // _TREES_AT_A_TIME + 1):
            batch_thresholds = thresholds[unique_keys[batch] % len(thresholds), None]
            bitsets[batch] = np.packbits(columns[feature_no] > batch_thresholds, axis=1)
    return bitsets, split_ids.reshape(feature.shape)
