import dataclasses

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees import levels
from tipforge.ml.trees.binning import blocks
from tipforge.ml.trees.bundles import BundledRows
from tipforge.ml.trees.forest import ExtraTrees, RandomForest
from tipforge.ml.trees.nodes import create_leaf_nodes
from tipforge.ml.trees.routes import Routes, positions
from tipforge.schema import LABEL

DEPTH_TWO_TREE = RandomForest(1, max_depth=2, bootstrap=False, task_rows=1)


@pytest.fixture
def tallied(monkeypatch) -> list[np.ndarray]:
    """Record the nodes whose rows are aggregated into histograms in each pass."""
    nodes_per_pass = []

    class RoutesSpy:
        @staticmethod
        def to(targets, others):
            nodes_per_pass.append(targets)
            return Routes.to(targets, others)

    monkeypatch.setattr(levels, "Routes", RoutesSpy)
    return nodes_per_pass


def test_pass_aggregates_only_smaller_of_two_large_children(data, tallied):
    nodes = collect_sorted_rows(DEPTH_TWO_TREE.fit(data).nodes)
    assert list(map(len, tallied)) == [1, 1] and tallied[1]["rows"][0] <= 450
    assert len(nodes) == 7
    assert nodes == collect_sorted_rows(
        dataclasses.replace(DEPTH_TWO_TREE, task_rows=None).fit(data).nodes
    )


def test_histogram_subtraction_is_skipped_when_outlier_causes_precision_loss(
    spark, tallied
):
    label_expr = f"if(id = 0, 1e12, id % 8) AS {LABEL}"
    df = spark.range(800).selectExpr(
        "id AS record_no", "double(id % 8) AS a", label_expr
    )
    with TrainingSet(df, ["a"]) as training_set:
        DEPTH_TWO_TREE.fit(training_set)
    assert list(map(len, tallied)) == [1, 2]


def test_histogram_subtraction_preserves_splits_with_max_leaf_nodes(data):
    baseline = RandomForest(3, None, max_leaf_nodes=6)
    with_subtraction = dataclasses.replace(baseline, task_rows=50)
    assert collect_sorted_rows(with_subtraction.fit(data).nodes) == collect_sorted_rows(
        baseline.fit(data).nodes
    )


@pytest.mark.parametrize("share", [0, 0.002, 0.5, 1])
def test_positions_returns_indices_of_set_bits(share):
    mask = np.random.default_rng(0).random(5_003) < share
    assert np.array_equal(positions(np.packbits(mask)), np.flatnonzero(mask))


def test_trees_without_bootstrap_share_root_histogram(data, monkeypatch):
    binned = data.binned(128)
    calls = []
    histograms = BundledRows.histograms
    block = next(blocks(binned.frame.toArrow().to_batches(), binned.grid.features))
    [(trees, rules)] = ExtraTrees(9)._waves(binned, np.arange(binned.grid.features))
    monkeypatch.setattr(
        BundledRows, "histograms", lambda *args: calls.append(1) or histograms(*args)
    )
    partials = list(
        levels._compute_partial_histograms(
            block, rules, Routes.to(create_leaf_nodes(trees, 1, 0), [])
        )
    )
    assert len(calls) == 1 and sum(map(len, partials)) == 9
