"""Fault tolerance tests: results must be unaffected by task retries and cache loss."""

import pytest
from pyspark import TaskContext

from tests.comparison import collect_sorted_rows
from tipforge.ml.training_set import TrainingSet
from tipforge.ml.trees import boosting, residuals
from tipforge.ml.trees.forest import RandomForest
from tipforge.operators.ordering import with_row_numbers
from tipforge.schema import LABEL


@pytest.fixture
def rows(spark):
    return spark.range(600, numPartitions=3).selectExpr(
        "id AS record_no",
        "sin(id) AS a",
        "double(id % 7) AS b",
        f"sin(id) * (id % 7) AS {LABEL}",
    )


@pytest.fixture
def flaky(rows):
    """Wrap ``rows`` so that each task fails its first attempt after emitting its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This failure is made up for the test.")

    return rows.mapInArrow(fail_once, rows.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(workspace, rows, flaky):
    assert collect_sorted_rows(
        workspace.write_table("rows", flaky)
    ) == collect_sorted_rows(rows)
    assert workspace.row_count("rows") == 600
    expected = collect_sorted_rows(with_row_numbers(rows, "n", ["a"]))
    assert collect_sorted_rows(with_row_numbers(flaky, "n", ["a"])) == expected


def test_random_forest_is_deterministic_under_task_retries(rows, flaky):
    def fit_and_collect_nodes(df):
        with TrainingSet(df, ["a", "b"]) as data:
            return collect_sorted_rows(
                RandomForest(3, max_depth=4, max_features=1).fit(data).nodes
            )

    assert fit_and_collect_nodes(flaky) == fit_and_collect_nodes(rows)


def test_boosting_tolerates_cache_loss_before_every_pass(spark, rows, monkeypatch):
    original_reduce_batches = residuals.reduce_batches

    def clear_cache_and_reduce(*args):
        spark.catalog.clearCache()
        return original_reduce_batches(*args)

    def fit_and_collect_nodes():
        with TrainingSet(rows, ["a", "b"]) as data:
            return collect_sorted_rows(
                boosting.GradientBoosting(5, max_leaf_nodes=3).fit(data).nodes
            )

    expected = fit_and_collect_nodes()
    monkeypatch.setattr(residuals, "reduce_batches", clear_cache_and_reduce)
    monkeypatch.setattr(residuals, "_TREES_PER_CARRY", 2)
    monkeypatch.setattr(residuals, "_CARRIES_PER_CHECKPOINT", 2)
    assert fit_and_collect_nodes() == expected
