"""Exact path-dependent TreeSHAP values (Lundberg et al. 2020), vectorised over rows.

If each feature is known with probability t, the probability of reaching a leaf is a product of one
linear factor per feature on its path. A feature's Shapley value is the integral over t of its
marginal contribution (Owen 1972). The integrand is a polynomial of degree less than the number of
path features, so Gauss-Legendre quadrature integrates it exactly with a few points.

Rows with the same split outcomes along a path share a pattern and get the same contributions from
its leaf. The integrals are therefore computed once per pattern and looked up for each row.
"""

import functools
from typing import NamedTuple

import numpy as np

from tipforge.ml.trees.nodes import LinkedTrees

# Up to this many patterns, integrating all of them is cheaper than checking which ones occur.
_PATH_PATTERN_THRESHOLD = 256


class Path(NamedTuple):
    """The split ``features`` on the path from the root to a node.

    For each feature, ``shares`` holds the fraction of training rows that satisfy its conditions,
    and ``passes`` holds whether each pattern satisfies them.
    """

    features: list[int]
    shares: np.ndarray
    passes: np.ndarray

    def step(
        self,
        feature: int,
        cover_fraction: float,
        parent_patterns: np.ndarray,
        takes_branch: np.ndarray,
    ) -> "Path":
        """Extend the path by one split. ``parent_patterns`` maps new patterns to current ones."""
        features = self.features
        shares = self.shares.copy()
        passes = self.passes.take(parent_patterns, 1)
        if feature not in features:
            passes = np.concatenate([passes, takes_branch[None]])
            return Path([*features, feature], np.append(shares, cover_fraction), passes)
        shares[features.index(feature)] *= cover_fraction
        passes[features.index(feature)] &= takes_branch
        return Path(features, shares, passes)

    def effects(self) -> np.ndarray:
        """Return Shapley values per feature and pattern for a leaf of value 1 ending this path."""
        known_probs, weights = _get_quadrature_rule(len(self.features))
        fail_factors = self.shares[:, None] * (1 - known_probs)
        pass_factors = fail_factors + known_probs
        log_ratios = np.log(pass_factors / fail_factors).T @ self.passes.astype(float)
        reach_probs = np.exp(np.log(fail_factors).sum(axis=0)[:, None] + log_ratios)
        pass_effects = (
            weights * (1 - self.shares[:, None]) / pass_factors
        ) @ reach_probs
        return np.where(
            self.passes, pass_effects, (weights / (known_probs - 1)) @ reach_probs
        )


def compute_shap_values(
    trees: LinkedTrees,
    values: np.ndarray,
    covers: np.ndarray,
    feature_matrix: np.ndarray,
) -> np.ndarray:
    """Return each feature's contribution to the summed tree outputs for every row."""
    columns = np.ascontiguousarray(feature_matrix.T)
    contributions = np.zeros_like(columns)
    is_leaf = trees.children[:, 0] == np.arange(len(values))
    initial_state = Path([], np.ones(0), np.ones((0, 1), bool)), np.zeros(
        len(feature_matrix), np.intp
    )
    stack = [
        (root, *initial_state) for root in trees.roots.values() if not is_leaf[root]
    ]
    while stack:
        node, path, pattern_ids = stack.pop()
        feature = int(trees.feature[node])
        goes_right = columns[feature] > trees.threshold[node]
        pattern_ids, parent_patterns, branches = _split_path_patterns(
            pattern_ids, path.passes.shape[1], goes_right
        )
        leaf_effects = []
        for branch, child in enumerate(trees.children[node].tolist()):
            child_path = path.step(
                feature,
                covers[child] / covers[node],
                parent_patterns,
                branches == branch,
            )
            if is_leaf[child]:
                leaf_effects.append(values[child] * child_path.effects())
            else:
                stack.append((child, child_path, pattern_ids))
        if leaf_effects:
            for path_feature, effects in zip(
                child_path.features, sum(leaf_effects), strict=True
            ):
                contributions[path_feature] += effects.take(pattern_ids, mode="clip")
    return contributions.T


def compute_expected_value(
    trees: LinkedTrees, values: np.ndarray, covers: np.ndarray
) -> float:
    """Return the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
    total = 0.0
    for tree_no, root in trees.roots.items():
        nodes = np.array([root])
        for _ in range(trees.depths[tree_no]):
            nodes = np.unique(trees.children[nodes])
        total += np.average(values[nodes], weights=covers[nodes])
    return float(total)


def _split_path_patterns(
    pattern_ids: np.ndarray, num_patterns: int, goes_right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's pattern id after a split, and each new pattern's parent and branch."""
    pattern_ids = 2 * pattern_ids + goes_right
    codes = np.arange(2 * num_patterns)
    if len(codes) > _PATH_PATTERN_THRESHOLD:
        is_observed = np.bincount(pattern_ids) > 0
        pattern_ids = (np.cumsum(is_observed) - 1).take(pattern_ids)
        codes = np.flatnonzero(is_observed)
    return pattern_ids, codes >> 1, codes & 1


@functools.cache
def _get_quadrature_rule(terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for degrees below ``terms``."""
    points, weights = np.polynomial.legendre.leggauss((terms + 1) // 2)
    return (points + 1) / 2, weights / 2
