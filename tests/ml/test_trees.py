import dataclasses

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.comparison import collect_sorted_rows
from tipforge.cluster.scratch import materialize
from tipforge.ml.linear import Ridge
from tipforge.ml.regressors import load_model
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees import forest
from tipforge.ml.trees.boosting import GradientBoosting
from tipforge.ml.trees.ensemble import TreeEnsemble
from tipforge.ml.trees.forest import ExtraTrees, RandomForest
from tipforge.ml.trees.splitting import tally
from tipforge.ml.trees.value_cells import compute_value_cells
from tipforge.schema import LABEL, PREDICTION

REGRESSORS = {
    "forest": RandomForest(12, max_depth=9, min_samples_leaf=3, max_features=0.8),
    "extra": ExtraTrees(12, max_depth=9, min_samples_leaf=3, max_features=0.8),
    "boosting": GradientBoosting(
        20, learning_rate=0.4, max_leaf_nodes=12, min_samples_leaf=5
    ),
}


@pytest.fixture(scope="module", params=REGRESSORS)
def model(request, data) -> TreeEnsemble:
    return REGRESSORS[request.param].fit(data)


def _collect_predictions(model, df) -> np.ndarray:
    return np.array(collect_sorted_rows(model.transform(df), "record_no", PREDICTION))[
        :, 1
    ]


def _greedy_tree_predictions(
    x: np.ndarray, y: np.ndarray, depth: int, min_leaf: int
) -> np.ndarray:
    """Return the training predictions of a greedy tree that evaluates every possible split."""
    splits = (column <= value for column in x.T for value in np.unique(column))
    valid_splits = [
        left for left in splits if min_leaf <= left.sum() <= len(y) - min_leaf
    ]
    predictions = np.full(len(y), y.mean())
    if depth and valid_splits:
        left = min(
            valid_splits, key=lambda m: y[m].var() * m.sum() + y[~m].var() * (~m).sum()
        )
        for mask in (left, ~left):
            predictions[mask] = _greedy_tree_predictions(
                x[mask], y[mask], depth - 1, min_leaf
            )
    return predictions


def _best_first_tree_predictions(
    x: np.ndarray, y: np.ndarray, num_leaves: int, min_split: int = 2
) -> np.ndarray:
    """Return the training predictions of a tree that always splits the leaf with the best gain."""

    def compute_sse(mask: np.ndarray) -> float:
        return y[mask].var() * mask.sum()

    leaf_ids = np.zeros(len(y), int)
    for new_id in range(1, num_leaves):
        splits = [
            (in_leaf & (column <= value), in_leaf & (column > value))
            for in_leaf in (
                leaf_ids == i
                for i in range(new_id)
                if np.sum(leaf_ids == i) >= min_split
            )
            for column in x.T
            for value in np.unique(column[in_leaf])[:-1]
        ]
        _, right = max(
            splits,
            key=lambda s: compute_sse(s[0] | s[1])
            - compute_sse(s[0])
            - compute_sse(s[1]),
        )
        leaf_ids[right] = new_id
    return pd.Series(y).groupby(leaf_ids).transform("mean").to_numpy()


def _make_training_set(spark, label, **features) -> TrainingSet:
    columns = {"record_no": np.arange(len(label)), LABEL: label, **features}
    return TrainingSet(
        materialize(spark.createDataFrame(pa.table(columns))), list(features)
    )


@pytest.mark.parametrize("task_rows", [1, 150, 10_000])
def test_single_tree_matches_exhaustive_search(data, train_rows, task_rows):
    tree = RandomForest(
        1, 5, min_samples_leaf=7, bootstrap=False, task_rows=task_rows
    ).fit(data)
    expected = _greedy_tree_predictions(
        train_rows[data.features].to_numpy(), train_rows[LABEL].to_numpy(), 5, 7
    )
    assert_allclose(_collect_predictions(tree, data.frame), expected, atol=1e-7)


@pytest.mark.parametrize("name", ["forest", "extra"])
def test_forest_is_independent_of_partitioning_and_task_size(data, name):
    nodes = collect_sorted_rows(REGRESSORS[name].fit(data).nodes)
    with TrainingSet(data.frame.repartition(3), data.features) as repartitioned:
        refitted = dataclasses.replace(REGRESSORS[name], task_rows=100).fit(
            repartitioned
        )
    assert collect_sorted_rows(refitted.nodes) == nodes
    assert (
        collect_sorted_rows(
            dataclasses.replace(REGRESSORS[name], random_state=1).fit(data).nodes
        )
        != nodes
    )


def test_forest_is_unchanged_when_trained_in_batches(data, monkeypatch):
    nodes = collect_sorted_rows(REGRESSORS["forest"].fit(data).nodes)
    monkeypatch.setattr(forest, "_UPPER_NODES", 100)
    monkeypatch.setattr(forest, "_CELLS_PER_GROUP", 1)
    assert collect_sorted_rows(REGRESSORS["forest"].fit(data).nodes) == nodes


def test_max_leaf_nodes_keeps_highest_gain_splits(data, train_rows):
    regressor = RandomForest(
        1, None, bootstrap=False, max_leaf_nodes=11, min_samples_split=120
    )
    expected = _best_first_tree_predictions(
        train_rows[data.features].values, train_rows[LABEL].values, 11, 120
    )
    assert_allclose(
        _collect_predictions(regressor.fit(data), data.frame), expected, atol=1e-7
    )


def test_sequential_boosting_matches_reference_implementation(data, train_rows):
    x = train_rows[data.features].to_numpy()
    y = train_rows[LABEL].to_numpy()
    expected = np.full(len(y), y.mean())
    for _ in range(3):
        expected += 0.5 * _best_first_tree_predictions(x, y - expected, 5)
    boosting = GradientBoosting(
        3, 0.5, 5, None, 1, early_stopping=False, trees_at_once=1
    )
    assert_allclose(
        _collect_predictions(boosting.fit(data), data.frame), expected, atol=1e-6
    )


def test_boosted_tree_depth_is_unlimited_unless_max_depth_is_set(spark):
    category = np.arange(1_000) % 20
    one_hot = {f"is_{n}": (category == n) * 1.0 for n in range(20)}
    with _make_training_set(spark, category * 1.5, **one_hot) as train_set:
        model = GradientBoosting(max_iter=1, learning_rate=1).fit(train_set)
        shallow_model = GradientBoosting(max_iter=1, learning_rate=1, max_depth=3).fit(
            train_set
        )
    assert_allclose(
        _collect_predictions(model, train_set.frame), category * 1.5, atol=1e-6
    )
    assert collect_sorted_rows(shallow_model.tree_shapes(), "leaves", "depth") == [
        (4, 3)
    ]


def test_max_depth_none_allows_unlimited_depth(spark):
    category = np.arange(160) % 80
    one_hot = {f"is_{n}": (category == n) * 1.0 for n in range(80)}
    with _make_training_set(spark, category**2.0, **one_hot) as train_set:
        model = RandomForest(1, max_depth=None, bootstrap=False).fit(train_set)
    assert collect_sorted_rows(model.tree_shapes(), "leaves", "depth") == [(80, 79)]
    assert_allclose(
        _collect_predictions(model, train_set.frame), category**2.0, atol=1e-4
    )


def test_outliers_do_not_reduce_precision_of_other_rows(spark):
    """An outlier inflates the standard deviation, so the other scaled values are nearly equal."""
    inliers = np.arange(5_000) % 10 * 1.0
    feature = np.append(inliers, 1e9)
    label = np.append(inliers / 7, 1e9)
    scaled = (feature - feature.mean()) / feature.std()
    with _make_training_set(spark, label, a=scaled) as train_set:
        assert list(train_set.binned(128).grid.widths) == [11]
        model = RandomForest(1, bootstrap=False).fit(train_set)
    assert_allclose(_collect_predictions(model, train_set.frame), label, atol=1e-7)


def test_value_cells_resolve_narrow_cluster_among_scattered_values(spark):
    value_expr = "if(id % 4 = 0, exp(id / 400), 1e9 + id % 997 / 1000) AS value"
    dfs = (spark.range(40_000, numPartitions=n).selectExpr(value_expr) for n in (1, 7))
    (cells,), (partitioned_cells,) = (
        compute_value_cells(df, ["value"], parts=100) for df in dfs
    )
    assert np.array_equal(cells, partitioned_cells)
    assert cells.rows.sum() == 40_000 and cells.rows.max() <= 400
    assert (cells.highs[:-1] < cells.lows[1:]).all()


@pytest.mark.parametrize(("max_samples", "rows"), [(0.5, 450), (1.0, 900), (1, 1)])
def test_max_samples_sets_exact_sample_size_per_tree(data, max_samples, rows):
    model = RandomForest(6, max_depth=3, max_samples=max_samples).fit(data)
    assert collect_sorted_rows(model.tree_shapes(), "root_rows") == [rows] * 6
    assert (
        len(set(collect_sorted_rows(model.nodes.where("node_depth = 0"), "node_value")))
        == 6
    )


def test_absolute_error_loss_predicts_medians(spark):
    group = np.arange(1_203) % 3
    label = group + np.random.default_rng(0).exponential(1 + group)
    boosting = GradientBoosting(12, 0.5, loss="absolute_error", early_stopping=False)
    with _make_training_set(spark, label, group=group * 1.0) as train_set:
        predictions = _collect_predictions(boosting.fit(train_set), train_set.frame)
    assert_allclose(
        predictions, pd.Series(label).groupby(group).transform("median"), atol=0.02
    )


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: GradientBoosting(loss="hinge"),
        lambda: RandomForest(max_leaf_nodes=1),
        lambda: RandomForest(min_samples_split=1),
        lambda: ExtraTrees(max_samples=0.5),
    ],
)
def test_rejects_invalid_hyperparameters(mistake):
    with pytest.raises(ValueError):
        mistake()


@pytest.mark.parametrize(
    ("max_features", "tried"), [("sqrt", 2), ("log2", 2), (1, 1), (0.7, 3), (None, 5)]
)
def test_best_feature_split_frequency_matches_max_features(data, max_features, tried):
    stumps = RandomForest(300, max_depth=1, max_features=max_features).fit(data)
    split_fraction = stumps.nodes.where("feature_no = 0").count() / 300
    assert split_fraction == pytest.approx(tried / 5, abs=0.08)


def test_sparse_and_dense_histograms_match():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 4, (30, 3), np.uint8)
    node_ids = rng.integers(0, 5, 30)
    args = (
        bins,
        node_ids,
        rng.random(30),
        rng.integers(1, 3, 30) * 1.0,
        np.tile([0, 2], (5, 1)),
    )
    assert_allclose(tally(*args, np.full(3, 4)), tally(*args, np.full(3, 256)))


def test_tree_ensembles_outperform_linear_model(model, data, validation, table):
    def compute_rmse(fitted_model) -> float:
        return brute_force.metrics(
            table[LABEL][900:], _collect_predictions(fitted_model, validation)
        )["rmse"]

    assert compute_rmse(model) < 0.8 * compute_rmse(Ridge().fit(data))


def test_trees_respect_size_limits(data):
    extra_nodes = REGRESSORS["extra"].fit(data).nodes.toPandas()
    assert extra_nodes.node_depth.max() == 9 and extra_nodes.n_rows.min() == 3
    assert (extra_nodes.query("node_depth == 0").n_rows == 900).all()
    assert (
        extra_nodes.query("node_depth == 0 and feature_no == 0").threshold.nunique() > 3
    )
    sample_sizes = (
        REGRESSORS["forest"].fit(data).nodes.where("node_depth = 0").toPandas().n_rows
    )
    assert sample_sizes.nunique() > 1 and sample_sizes.mean() == pytest.approx(
        900, rel=0.05
    )
    leaves = REGRESSORS["boosting"].fit(data).nodes.where("feature_no < 0").toPandas()
    assert leaves.groupby("tree_no").size().max() == 12 and leaves.n_rows.min() >= 5
    assert (leaves.groupby("tree_no").n_rows.sum() == 900).all()


def test_boosted_leaf_values_equal_regularized_residual_means(
    data, train_rows, monkeypatch
):
    """Train 40 trees so that the residuals are checkpointed during the fit."""
    monkeypatch.setattr("tipforge.ml.trees.residuals._CARRIES_PER_CHECKPOINT", 3)
    boosting = GradientBoosting(40, 0.2, 4, l2_regularization=3.0, early_stopping=False)
    model = boosting.fit(data)
    x = train_rows[data.features].to_numpy()
    residual = train_rows[LABEL].to_numpy() - train_rows[LABEL].mean()
    assert len(model.tree_sizes) == 40
    for _, tree in model.nodes.toPandas().set_index("node_id").groupby("tree_no"):
        nodes = tree.loc[[1] * len(x)]
        while (nodes.feature_no >= 0).any():
            goes_left = x[np.arange(len(x)), nodes.feature_no] <= nodes.threshold
            nodes = tree.loc[np.where(goes_left, nodes.left_id, nodes.right_id)]
        by_leaf = pd.Series(residual).groupby(nodes.index.to_numpy())
        leaf_values = 0.2 * by_leaf.transform("sum") / (by_leaf.transform("size") + 3.0)
        assert_allclose(nodes.node_value, leaf_values, atol=1e-6)
        residual = residual - leaf_values.to_numpy()


def test_boosting_stops_early_on_uninformative_features(data):
    with TrainingSet(data.frame, ["noise", "constant"]) as train_set:
        assert (
            len(GradientBoosting(200, max_leaf_nodes=4).fit(train_set).tree_sizes) < 20
        )


@pytest.mark.parametrize(
    "regressor", [RandomForest(9), GradientBoosting(2, max_leaf_nodes=2)]
)
@pytest.mark.parametrize("rows", [1, 50])
def test_predicts_constant_label_exactly(spark, regressor, rows):
    df = spark.range(rows).selectExpr(
        "id AS record_no", "double(id) AS a", f"0.5D AS {LABEL}"
    )
    with TrainingSet(df, ["a"]) as train_set:
        model = regressor.fit(train_set)
    assert_allclose(_collect_predictions(model, df), 0.5)
    assert collect_sorted_rows(model.importances(spark)) == [("a", 0.0)]


def test_importances_sum_to_one_and_rank_strongest_feature_first(spark, model):
    importance = dict(model.importances(spark).collect())
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["a"] > 0.7 > importance["b"] > importance["noise"]
    assert importance["constant"] == 0


def test_shap_values_sum_to_prediction(model, validation):
    shap_pdf = model.contributions(model.transform(validation)).toPandas()
    assert_allclose(
        shap_pdf.base_value + shap_pdf.shap_values.map(sum),
        shap_pdf[PREDICTION],
        atol=1e-10,
    )


def test_ensemble_over_broadcast_limit_is_scored_in_batches(model, validation):
    node_limit = sum(model.tree_sizes.values()) // 2
    batched_model = TreeEnsemble(
        model.features,
        [model.nodes],
        model.averaged,
        model.base,
        broadcast_nodes=node_limit,
    )
    assert_allclose(
        _collect_predictions(batched_model, validation),
        _collect_predictions(model, validation),
        atol=1e-12,
    )
    expected, actual = (
        m.contributions(validation).orderBy("record_no").toPandas()
        for m in (model, batched_model)
    )
    assert_allclose(
        np.stack(actual.shap_values), np.stack(expected.shap_values), atol=1e-12
    )
    assert_allclose(actual.base_value, expected.base_value)


def test_tree_over_broadcast_limit_is_scored_in_chunks(data, validation):
    model = RandomForest(1, max_depth=4).fit(data)
    chunked_model = TreeEnsemble(
        model.features, [model.nodes], averaged=True, broadcast_nodes=14
    )
    expected, actual = (
        m.contributions(m.transform(validation)).orderBy("record_no").toPandas()
        for m in (model, chunked_model)
    )
    assert_allclose(
        np.stack(actual.shap_values), np.stack(expected.shap_values), atol=1e-12
    )
    assert_allclose(
        actual[["base_value", PREDICTION]], expected[["base_value", PREDICTION]]
    )


def test_saved_ensemble_loads_after_original_is_discarded(
    spark, data, validation, tmp_path
):
    model = REGRESSORS["forest"].fit(data)
    expected = _collect_predictions(model, validation)
    model.save(spark, str(tmp_path))
    model.discard()
    assert (
        _collect_predictions(load_model(spark, str(tmp_path)), validation) == expected
    ).all()
