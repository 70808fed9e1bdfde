import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees import forest, growth
from tipforge.ml.trees.binning import BinGrid
from tipforge.ml.trees.bundles import FeatureBundles, BundledRows
from tipforge.ml.trees.draws import _POISSON_CDF, sample_uniform, times_drawn
from tipforge.ml.trees.nodes import create_leaf_nodes
from tipforge.ml.trees.routes import Routes
from tipforge.schema import LABEL

BIN_COUNTS = np.array([256, 2, 128, 1, 7, 3, 2, 2, 12, 2])


def _make_binned_features(num_rows: int) -> np.ndarray:
    return (
        np.random.default_rng(0)
        .integers(0, BIN_COUNTS, (num_rows, len(BIN_COUNTS)))
        .astype(np.uint8)
    )


def test_low_cardinality_features_are_bundled_losslessly():
    bundles = FeatureBundles(BIN_COUNTS, np.arange(len(BIN_COUNTS)))
    bins = _make_binned_features(5_000)
    assert len(bundles) == 4
    assert np.array_equal(bundles.unpacked(bundles.packed(bins)), bins)


def test_poisson_bootstrap_counts_are_determined_by_row_keys():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    expected = np.searchsorted(_POISSON_CDF, sample_uniform(42, 7, keys))
    assert np.array_equal(times_drawn(42, 7, keys, None), expected)


@pytest.mark.parametrize(("tried", "random_cuts"), [(9, False), (3, False), (3, True)])
def test_histogram_subtraction_grows_same_tree_scanning_fewer_rows(
    tried, random_cuts, monkeypatch
):
    bins = _make_binned_features(80_000)
    usable_features = np.arange(9)
    label = np.rint(np.random.default_rng(1).normal(bins @ (1e6 / BIN_COUNTS), 1e5))
    grid = BinGrid(
        np.where(np.arange(256) < BIN_COUNTS[:, None] - 1, np.arange(256), np.inf), 0, 1
    )
    bundles = FeatureBundles(BIN_COUNTS, usable_features)
    rules = growth.GrowthRules(
        grid, 0, usable_features, bundles, tried, 9, 5, 10, True, random_cuts, 42, {}
    )
    sample_counts = rules.times_drawn(0, np.arange(len(label)))
    sampled_rows = np.flatnonzero(sample_counts)
    scan_sizes = []
    histograms = BundledRows.histograms

    def spy_histograms(self, node_rows, *args):
        scan_sizes.append(sum(map(len, node_rows)))
        return histograms(self, node_rows, *args)

    def grow_tree() -> np.ndarray:
        root = create_leaf_nodes([0], 1, 0)
        root["rows"] = len(sampled_rows)
        subtree_roots = growth.Stems.of(
            root, [sampled_rows], bundles.packed(bins), label, sample_counts
        )
        return np.sort(
            np.concatenate(list(rules.grow_subtrees([subtree_roots]))), order="node_id"
        )

    monkeypatch.setattr(BundledRows, "histograms", spy_histograms)
    tree = grow_tree()
    assert len(scan_sizes) > 2 and max(scan_sizes[1:]) <= len(sampled_rows) / 2
    monkeypatch.setattr(growth, "_NODE_VALUES", np.inf)
    assert np.array_equal(tree, grow_tree())


def test_nodes_that_fit_in_one_task_need_no_extra_pass(spark, monkeypatch):
    passes, split_level = [], forest._split_level
    monkeypatch.setattr(
        forest, "_split_level", lambda *args: passes.append(1) or split_level(*args)
    )
    columns = "id AS record_no", "double(id % 64) AS a", f"double(id % 64) AS {LABEL}"
    with TrainingSet(spark.range(160_000).selectExpr(*columns), ["a"]) as training_set:
        model = forest.RandomForest(1, bootstrap=False).fit(training_set)
    assert len(passes) == 1 and model.tree_sizes == {0: 127}


def test_additional_shuffles_need_no_extra_pass(data, monkeypatch):
    passes, split_level = [], forest._split_level
    regressor = forest.RandomForest(6, max_depth=4)
    expected = collect_sorted_rows(regressor.fit(data).nodes)
    rows_per_core = 1_200 // data.spark.sparkContext.defaultParallelism
    monkeypatch.setattr(forest, "_SHUFFLED_ROWS_PER_CORE", rows_per_core)
    monkeypatch.setattr(
        forest, "_split_level", lambda *args: passes.append(1) or split_level(*args)
    )
    model = regressor.fit(data)
    assert len(passes) == 1 and len(model._parts) > 1
    assert collect_sorted_rows(model.nodes) == expected


def _trees_per_task(
    data, num_rows: int, num_trees: int, sample_fraction: float
) -> np.ndarray:
    """Return each task's tree count for ``num_rows`` rows and eight small nodes per tree."""
    nodes = create_leaf_nodes(
        np.arange(num_trees).repeat(8), np.tile(np.arange(8, 16), num_trees), 3
    )
    nodes["rows"] = sample_fraction * num_rows / 8
    binned = data.binned(128)._replace(count=num_rows)
    routes = Routes(None, nodes, None)
    boundaries = forest._compute_task_boundaries(
        binned, routes, forest.RandomForest()._task_rows(binned)
    )
    return np.diff(boundaries, append=len(nodes)) / 8


@pytest.mark.parametrize("drawn_share", [1, 0.001])
def test_trees_share_one_copy_of_dataset_that_fits_in_one_task(data, drawn_share):
    num_trees = 100 * data.spark.sparkContext.defaultParallelism
    tree_counts = _trees_per_task(data, 1_000_000, num_trees, drawn_share)
    assert tree_counts.mean() > 10 and (tree_counts.max() - 1) * 1_000_000 <= 32 << 20


def test_dataset_too_large_for_one_task_stays_partitioned(data):
    assert _trees_per_task(data, 10_000_000, 100, 1).max() < 0.5


def test_histograms_batch_small_nodes_and_chunk_large_nodes():
    bundles = FeatureBundles(BIN_COUNTS, np.arange(len(BIN_COUNTS)))
    bins = _make_binned_features(23_000)
    node_rows = np.split(np.arange(len(bins)), np.arange(0, 3_001, 10))
    chunk_sizes = []

    def get_weights(rows: np.ndarray) -> np.ndarray:
        chunk_sizes.append(len(rows))
        return rows + 1j

    histograms = BundledRows(bundles, bundles.packed(bins)).histograms(
        node_rows, get_weights
    )
    expected = np.zeros_like(histograms)
    for histogram, rows in zip(expected, node_rows, strict=True):
        np.add.at(histogram, bundles.starts + bins[rows], rows[:, None] + 1j)
    assert np.array_equal(histograms, expected)
    assert len(chunk_sizes) == 4
