"""Compute the same exact SHAP values as ``shapley``, optimized for trees with thousands of leaves.

Most nodes of such a tree belong to small subtrees in which a row's relevant state fits in a single
machine word. This bitmask has one bit per feature, set if the row failed a split on that feature on
the path to the subtree, and one bit for the outcome of each subtree split on the other features.
Fewer bits matter at deeper nodes, so more rows share a bitmask, and each node is evaluated only
once per distinct bitmask.
"""

import functools
import operator
from collections.abc import Sequence

import numpy as np

from tipforge.ml.trees.nodes import LinkedTrees
from tipforge.ml.trees.shapley import Path, compute_shap_values

_WORD_BITS = 63


def compute_deep_shap_values(
    trees: LinkedTrees, values: np.ndarray, covers: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return (row, feature) SHAP values summed over the trees. Most efficient on large batches."""
    fallback_roots = {
        n: root for n, root in trees.roots.items() if trees.depths[n] > _WORD_BITS
    }
    is_internal = trees.children[:, 0] != np.arange(len(values))
    split_features = trees.feature[is_internal]
    thresholds = trees.threshold[is_internal]
    edges = [
        np.unique(thresholds[split_features == feature])
        for feature in range(matrix.shape[1])
    ]
    # Code 0 marks a failed split; otherwise it is 1 + the number of thresholds below the value.
    ranks = map(
        np.searchsorted, edges, (np.fmax(column, -np.inf) for column in matrix.T)
    )
    code_dtype = np.min_scalar_type(max(map(len, edges)) + 1)
    codes = np.column_stack([rank.astype(code_dtype) + 1 for rank in ranks])
    row_keys = codes.view(f"V{codes[0].nbytes}").ravel()
    _, unique_indices, inverse = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    codes = np.ascontiguousarray(codes[unique_indices].T)
    contributions = np.zeros(codes.shape)
    for tree_no, root in trees.roots.items():
        if is_internal[root] and tree_no not in fallback_roots:
            _Tree(trees, values, covers, edges, root).add_to(contributions, codes)
    result = contributions.take(inverse, axis=1).T
    if fallback_roots:
        result += compute_shap_values(
            trees._replace(roots=fallback_roots), values, covers, matrix
        )
    return result


class _Tree:
    """A single tree whose splits are stored as (feature, highest code that goes left) pairs."""

    def __init__(
        self,
        trees: LinkedTrees,
        values: np.ndarray,
        covers: np.ndarray,
        edges: Sequence[np.ndarray],
        root: int,
    ):
        self.values = values
        self.covers = covers
        self.root = root
        self.children, self.test, nodes = {}, {}, [root]
        for node in nodes:
            if node not in (children := trees.children[node].tolist()):
                feature = int(trees.feature[node])
                max_left_code = (
                    int(edges[feature].searchsorted(trees.threshold[node])) + 1
                )
                self.children[node], self.test[node] = children, (
                    feature,
                    max_left_code,
                )
                nodes += children
        self.tests_below = dict.fromkeys(nodes, frozenset())
        for node, (left, right) in reversed(self.children.items()):
            descendant_splits = self.tests_below[left] | self.tests_below[right]
            self.tests_below[node] = descendant_splits | {self.test[node]}

    def add_to(self, contributions: np.ndarray, codes: np.ndarray) -> None:
        """Add this tree's SHAP values to ``contributions`` in place.

        Descends until a subtree fits in a bitmask, tracking each split feature's cover fraction.
        """
        stack = [(self.root, {}, list(codes))]
        while stack:
            node, fractions, codes = stack.pop()
            features = sorted(
                {*fractions, *(feature for feature, _ in self.tests_below[node])}
            )
            if len(features) + len(self.tests_below[node]) <= _WORD_BITS:
                subtree = _Subtree(self, node, features)
                path_fractions = np.array(
                    [fractions.get(feature, 1.0) for feature in features]
                )
                masks, inverse = np.unique(subtree.words(codes), return_inverse=True)
                table = np.ascontiguousarray(
                    subtree.effects(node, masks, path_fractions).T
                )
                for feature, shap_values in zip(features, table, strict=True):
                    contributions[feature] += shap_values.take(inverse, mode="clip")
                continue
            feature, max_left_code = self.test[node]
            goes_right = codes[feature] > max_left_code
            for child, on_path in zip(
                self.children[node], (~goes_right, goes_right), strict=True
            ):
                fraction = fractions.get(feature, 1.0) * (
                    self.covers[child] / self.covers[node]
                )
                child_codes = [
                    *codes[:feature],
                    codes[feature] * on_path,
                    *codes[feature + 1 :],
                ]
                stack.append((child, fractions | {feature: fraction}, child_codes))


class _Subtree:
    """Bitmask encoding for a subtree: one bit per entry of ``features``, then one per split."""

    def __init__(self, tree: _Tree, root: int, features: list[int]):
        self.tree, self.features = tree, features
        self.bit_of = {
            split: 1 << n
            for n, split in enumerate(tree.tests_below[root], len(features))
        }
        self.failures = 1 << np.arange(len(features))[:, None]
        self.answers = dict.fromkeys(features, 0)
        for (feature, _), bit in self.bit_of.items():
            self.answers[feature] |= bit

    def words(self, codes: Sequence[np.ndarray]) -> np.ndarray:
        lookup = {}
        for position, feature in enumerate(self.features):
            lookup[feature] = np.zeros(int(codes[feature].max()) + 1, np.int64)
            lookup[feature][0] = 1 << position
        for (feature, max_left_code), bit in self.bit_of.items():
            lookup[feature][max_left_code + 1 :] |= bit
        masks = (
            lookup[feature].take(codes[feature], mode="clip")
            for feature in self.features
        )
        return functools.reduce(operator.ior, masks)

    def effects(
        self, node: int, masks: np.ndarray, fractions: np.ndarray
    ) -> np.ndarray:
        """Return the SHAP values of the leaves under ``node``, indexed by (bitmask, feature)."""
        tree = self.tree
        if node not in tree.children:
            path = Path(self.features, fractions, masks & self.failures == 0)
            return np.multiply(path.effects().T, tree.values[node], order="C")
        feature, _ = split = tree.test[node]
        position = self.features.index(feature)
        tables = []
        goes_right = masks & self.bit_of[split] != 0
        failed_masks = masks & ~self.answers[feature] | 1 << position
        for child, on_path in zip(
            tree.children[node], (~goes_right, goes_right), strict=True
        ):
            child_masks = np.where(on_path, masks, failed_masks)
            child_fractions = fractions.copy()
            child_fractions[position] *= tree.covers[child] / tree.covers[node]
            child_masks &= (
                sum(map(self.bit_of.get, tree.tests_below[child]))
                + (1 << len(fractions))
                - 1
            )
            unique_masks, inverse = np.unique(child_masks, return_inverse=True)
            tables.append(
                self.effects(child, unique_masks, child_fractions).take(inverse, axis=0)
            )
        return np.add(*tables, out=tables[0])
