import numpy as np

from tipforge.ml.trees.binning import Block
from tipforge.ml.trees.bundles import FeatureBundles
from tipforge.ml.trees.residuals import TreeRouter, ResidualPass


def test_residual_pass_over_bundles_builds_per_feature_histograms_for_requested_leaves():
    rng = np.random.default_rng(0)
    bin_counts = np.array([2, 100, 3, 2])
    bins = rng.integers(0, bin_counts, (900, 4)).astype(np.uint8)
    block = Block(np.arange(900), rng.integers(-99, 99, 900) * 1.0, bins)
    router = TreeRouter(np.array([[0, 1, 39, 1]]), np.zeros(3), np.array([2]), -1)
    residual_pass = ResidualPass(
        None, [router, router._replace(wanted=np.arange(0))], 42, None
    )
    chunks = map(block.take, np.split(np.arange(900), 3))
    _, histograms, empty_histograms = residual_pass.of(
        chunks, FeatureBundles(bin_counts, np.arange(4))
    )
    leaf_rows = block.take(np.flatnonzero(bins[:, 1] > 39))
    for actual, weights in zip(histograms[:, 0], (None, leaf_rows.label), strict=True):
        expected = [
            np.bincount(leaf_rows.bins[:, n], weights, bin_counts[n]) for n in range(4)
        ]
        assert np.array_equal(actual, np.concatenate(expected))
    assert empty_histograms.size == 0
