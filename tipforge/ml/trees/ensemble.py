"""A fitted tree ensemble, stored as a Spark DataFrame of nodes."""

import contextlib
import functools
import math
import pickle
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster import scratch
from tipforge.cluster.bounded import collect_bounded, create_local_df
from tipforge.cluster.tasks import (
    vectors_to_matrix,
    matrix_to_vectors,
    ship_package,
    repartition_across_cores,
)
from tipforge.cluster.threads import ResourceBudget
from tipforge.functions.sql_text import typed_array_sql, literal, literals, quoted
from tipforge.ml.model import RegressionModel
from tipforge.ml.trees.crowns import leaf_sums
from tipforge.ml.trees.deep_shapley import compute_deep_shap_values
from tipforge.ml.trees.nodes import LEAF, NODE_SCHEMA, LinkedTrees
from tipforge.ml.trees.parts import iter_tree_parts
from tipforge.ml.trees.shapley import compute_expected_value, compute_shap_values
from tipforge.operators.columns import require_columns, union_by_name
from tipforge.schema import PREDICTION

# Maximum nodes per broadcast (about 300 MB). Concurrent fits share a budget of the same size.
MAX_BROADCAST_NODES = 1 << 23
_NODE_CACHE_BUDGET = ResourceBudget(MAX_BROADCAST_NODES)

_STRUCTURE_COLUMNS = (
    "tree_no",
    "node_id",
    "node_depth",
    "feature_no",
    "threshold",
    "left_id",
    "right_id",
)
_LOADED_COLUMNS = (*_STRUCTURE_COLUMNS, "node_value", "n_rows")
_SHAP_BATCH_ROWS = 16_384

# Above this average node count per tree, SHAP values are computed in row chunks of about 32 MB.
_DEEP_TREE_NODES = 2_048
_DEEP_SHAP_VALUES = 1 << 22

# Linking needs several times the memory of its output, so above this size it runs on executors.
_LOCALLY_LINKED_NODES = 1 << 18


class _LoadedTrees(NamedTuple):
    linked: LinkedTrees
    values: np.ndarray
    covers: np.ndarray

    @classmethod
    def from_table(cls, nodes) -> "_LoadedTrees":
        *structure, values, covers = (
            nodes[name].to_numpy() for name in _LOADED_COLUMNS
        )
        return cls(LinkedTrees.link(*structure), values, covers)

    @classmethod
    def from_frame(cls, nodes: DataFrame, count: int) -> "_LoadedTrees":
        """Load complete trees with ``count`` nodes in total onto the driver.

        Large inputs are collected in compressed form and unpacked one tree at a time.
        """
        nodes = nodes.select(*_LOADED_COLUMNS)
        if count <= _LOCALLY_LINKED_NODES:
            return cls.from_table(nodes.toArrow())
        schema = "tree_no long, size long, content binary"
        serialized = (
            nodes.groupBy("tree_no").applyInArrow(_serialize_tree, schema).toArrow()
        )
        arrays = (
            np.empty(count, np.int32),
            np.empty(count),
            np.empty((count, 2), np.int32),
        )
        merged, offset = (
            cls(LinkedTrees({}, {}, *arrays), np.empty(count), np.empty(count)),
            0,
        )
        for row in np.argsort(serialized["tree_no"].to_numpy()):
            content = serialized["content"][row].as_buffer()
            size = serialized["size"][row].as_py()
            tree = pickle.loads(pa.decompress(content, size, "zstd"))
            tree_slice = slice(offset, offset + len(tree.values))
            for column, tree_column in zip(merged._columns, tree._columns, strict=True):
                column[tree_slice] = tree_column
            merged.linked.children[tree_slice] += offset
            merged.linked.roots.update(
                {n: offset + root for n, root in tree.linked.roots.items()}
            )
            merged.linked.depths.update(tree.linked.depths)
            offset = tree_slice.stop
        return merged

    @property
    def _columns(self) -> tuple[np.ndarray, ...]:
        linked = self.linked
        return (
            linked.feature,
            linked.threshold,
            linked.children,
            self.values,
            self.covers,
        )

    def leaf_sums(self, matrix: np.ndarray) -> np.ndarray:
        return leaf_sums(self.linked, self.values, matrix)


def _serialize_tree(nodes: pa.Table) -> pa.Table:
    pickled = pickle.dumps(_LoadedTrees.from_table(nodes.sort_by("node_id")))
    content = pa.compress(pickled, "zstd", asbytes=True)
    return pa.table(
        {"tree_no": nodes["tree_no"][:1], "size": [len(pickled)], "content": [content]}
    )


class TreeEnsemble(RegressionModel):
    """Predicts ``base`` plus the mean (if ``averaged``) or the sum of the trees' leaf values.

    Trees are broadcast, so scoring needs no shuffle. An ensemble with more than ``broadcast_nodes``
    nodes is broadcast in groups of trees, or in parts of a single tree, with one pass for each.
    """

    kind = "trees"
    importance_method = "impurity_decrease"
    shap_method = "tree_shap"

    def __init__(
        self,
        features: Sequence[str],
        parts: Sequence[DataFrame],
        averaged: bool,
        base: float = 0.0,
        tree_sizes: Mapping[int, int] | None = None,
        broadcast_nodes: int = MAX_BROADCAST_NODES,
    ):
        super().__init__(features)
        self.nodes = union_by_name(parts)
        self.averaged = averaged
        self.base = base
        self.broadcast_nodes = broadcast_nodes
        self._parts = parts
        self._tree_sizes = tree_sizes
        self._whole: Broadcast | None = None
        self._lock = threading.Lock()

    @functools.cached_property
    def tree_sizes(self) -> dict[int, int]:
        """The number of nodes in each tree."""
        counts_df = self.nodes.groupBy("tree_no").count()
        return dict(self._tree_sizes or collect_bounded(counts_df, "trees"))

    @property
    def tree_weight(self) -> float:
        return 1 / len(self.tree_sizes) if self.averaged else 1.0

    @classmethod
    def from_forest_table(
        cls, forest_df: DataFrame, features: Sequence[str]
    ) -> "TreeEnsemble":
        """Build an averaged ensemble from a forest exported with feature names and impurities.

        Split features that are missing from ``features`` are appended to the feature list.
        """
        summary_df = forest_df.groupBy("tree_no").agg(
            F.expr("count(*) AS size"),
            F.expr("collect_set(if(is_leaf, NULL, feature)) AS tested"),
        )
        trees = collect_bounded(summary_df, "trees")
        if not trees:
            raise ValueError(
                "There is no model to score with: the forest table is empty."
            )
        missing_features = {feature for tree in trees for feature in tree.tested} - set(
            features
        )
        features = [*features, *sorted(missing_features)]
        feature_index_sql = f"array_position(array({literals(features)}), feature) - 1"
        nodes = forest_df.selectExpr(
            "* EXCEPT (feature, is_leaf, left_id, right_id, n_rows)",
            f"int(if(is_leaf, {LEAF}, {feature_index_sql})) AS feature_no",
            "if(is_leaf, node_id, left_id) AS left_id",
            "if(is_leaf, node_id, right_id) AS right_id",
            "double(n_rows) AS n_rows",
        )
        sizes = {tree.tree_no: tree.size for tree in trees}
        return cls(features, [nodes], averaged=True, tree_sizes=sizes)

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        num_features = len(self.features)

        def add_leaf_values(df: DataFrame, trees_bc: Broadcast) -> DataFrame:
            @F.arrow_udf("double")
            def leaf_sum(vectors: pa.Array) -> pa.Array:
                return pa.array(
                    trees_bc.value.leaf_sums(vectors_to_matrix(vectors, num_features))
                )

            return df.withColumn(
                PREDICTION, F.col(PREDICTION) + leaf_sum(self._vector())
            )

        summed_df = self._over_tree_groups(
            encoded_df.withColumn(PREDICTION, F.lit(0.0)), add_leaf_values
        )
        prediction_sql = (
            f"{literal(self.base)} + {literal(self.tree_weight)} * {PREDICTION}"
        )
        return summed_df.withColumn(PREDICTION, F.expr(prediction_sql))

    def contributions(
        self, encoded_df: DataFrame, background: DataFrame | None = None
    ) -> DataFrame:
        """Compute exact SHAP values, using the node row counts instead of ``background``."""
        require_columns(encoded_df, self.columns, "explanation")
        num_features = len(self.features)
        weight = self.tree_weight
        use_deep_shap = sum(self.tree_sizes.values()) > _DEEP_TREE_NODES * len(
            self.tree_sizes
        )

        def add_shap_values(df: DataFrame, trees_bc: Broadcast) -> DataFrame:
            @F.arrow_udf("array<double>")
            def explain(vectors: pa.Array) -> pa.Array:
                matrix = vectors_to_matrix(vectors, num_features)
                batches = np.array_split(matrix, len(matrix) // _SHAP_BATCH_ROWS + 1)
                values = [
                    compute_shap_values(*trees_bc.value, batch) for batch in batches
                ]
                return matrix_to_vectors(weight * np.concatenate(values))

            if use_deep_shap:
                df = self._with_deep_values(df, trees_bc)
            else:
                df = df.withColumn("_more", explain(self._vector()))
            values = F.col("_more")
            if "shap_values" in df.columns:
                values = F.expr("zip_with(shap_values, _more, (a, b) -> a + b)")
            base = F.expr(
                f"base_value + {literal(weight * compute_expected_value(*trees_bc.value))}"
            )
            return df.withColumns({"base_value": base, "shap_values": values}).drop(
                "_more"
            )

        input_df = repartition_across_cores(encoded_df).withColumn(
            "base_value", F.lit(self.base)
        )
        return self._over_tree_groups(input_df, add_shap_values)

    def _with_deep_values(self, df: DataFrame, trees_bc: Broadcast) -> DataFrame:
        """Add the SHAP values of the broadcast trees as the ``_more`` column.

        The cost per row falls as the batch grows, so each task processes a large chunk of rows
        against one shard of the trees. The partial values are then summed per row.
        """
        num_features = len(self.features)
        weight = self.tree_weight
        indexed_df = scratch.materialize(
            df.withColumn("_row", F.monotonically_increasing_id())
        )
        num_chunks = max(
            1, math.ceil(indexed_df.count() * num_features / _DEEP_SHAP_VALUES)
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_shards = min(len(self.tree_sizes), max(1, 2 * num_cores // num_chunks))

        def explain(table: pa.Table) -> pa.Table:
            (linked, *node_stats), shard = (
                trees_bc.value,
                table["task"][0].as_py() % num_shards,
            )
            shard_trees = linked._replace(
                roots=dict(list(linked.roots.items())[shard::num_shards])
            )
            matrix = vectors_to_matrix(table["vector"].combine_chunks(), num_features)
            values = weight * compute_deep_shap_values(shard_trees, *node_stats, matrix)
            return table.drop_columns("vector").append_column(
                "part", matrix_to_vectors(values)
            )

        first_task = f"int(pmod(xxhash64(_row), {num_chunks}) * {num_shards})"
        task_col = F.expr(
            f"explode(sequence({first_task}, {first_task} + {num_shards - 1})) AS task"
        )
        sum_sql = (
            "aggregate(sort_array(collect_list(struct(task, part))).part,"
            f" array_repeat(0D, {num_features}), (sums, own) -> zip_with(sums, own, (a, b) -> a + b))"
        )
        shap_df = (
            indexed_df.select("_row", self._vector().alias("vector"), task_col)
            .repartitionById(num_chunks * num_shards, "task")
            .groupBy("task")
            .applyInArrow(explain, "_row long, task int, part array<double>")
            .groupBy("_row")
            .agg(F.expr(f"{sum_sql} AS _more"))
        )
        return indexed_df.join(shap_df.hint("merge"), "_row").drop("_row")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total split gain (reduction in squared error).

        Averaged trees are weighted equally. Boosted trees are weighted by their gain, since later
        trees mostly fit noise.
        """
        splits_df = self._nodes_with_gain().filter(f"feature_no <> {LEAF}")
        gains_df = splits_df.groupBy("tree_no", "feature_no").agg(
            F.expr("sum(gain) AS gain")
        )
        if self.averaged:
            gains_df = (
                gains_df.selectExpr(
                    "*", "sum(gain) OVER (PARTITION BY tree_no) AS tree_gain"
                )
                .filter("tree_gain > 0")
                .selectExpr("feature_no", "gain / tree_gain AS gain")
            )
        gains = dict(
            collect_bounded(gains_df.groupBy("feature_no").sum("gain"), "features")
        )
        total = math.fsum(gains.values()) or 1.0
        rows = [
            (name, gains.get(i, 0.0) / total) for i, name in enumerate(self.features)
        ]
        return create_local_df(spark, rows, "feature string, importance double")

    def tree_shapes(self) -> DataFrame:
        """Return each tree's leaf count, depth, sample size and smallest split node row count."""
        return self.nodes.groupBy("tree_no").agg(
            F.expr(f"count_if(feature_no = {LEAF}) AS leaves"),
            F.expr("max(node_depth) AS depth"),
            F.expr("bigint(max(n_rows)) AS root_rows"),
            F.expr(
                f"bigint(min(if(feature_no = {LEAF}, NULL, n_rows))) AS smallest_split_rows"
            ),
        )

    @contextlib.contextmanager
    def in_memory(self) -> Iterator[None]:
        with _NODE_CACHE_BUDGET.share(sum(self.tree_sizes.values())):
            try:
                yield
            finally:
                self._unload()

    def discard(self) -> None:
        self._unload()
        for part in self._parts:
            scratch.discard(part)

    def _unload(self) -> None:
        with self._lock:
            if self._whole is not None:
                self._whole.destroy()
                self._whole = None

    def _save_state(self, folder: str) -> dict:
        self._nodes_with_gain().write.parquet(f"{folder}/nodes")
        sizes = sorted(self.tree_sizes.items())
        return {"averaged": self.averaged, "base": self.base, "tree_sizes": sizes}

    @classmethod
    def restore(cls, spark: SparkSession, folder: str, **state) -> "TreeEnsemble":
        return cls(
            parts=[spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes")], **state
        )

    def _vector(self):
        return F.expr(typed_array_sql(map(quoted, self.columns)))

    def _nodes_with_gain(self) -> DataFrame:
        """Return the nodes with ``gain``, derived from impurity decrease for exported forests."""
        if "gain" in self.nodes.columns:
            return self.nodes
        nodes = self.nodes
        for side in ("left", "right"):
            child_cols = f"node_id AS {side}_id", f"n_rows * impurity AS {side}_error"
            nodes = nodes.join(
                self.nodes.selectExpr("tree_no", *child_cols), ["tree_no", f"{side}_id"]
            )
        gain = f"if(feature_no = {LEAF}, 0, n_rows * impurity - left_error - right_error) AS gain"
        return nodes.selectExpr(*_STRUCTURE_COLUMNS, "n_rows", "node_value", gain)

    def _over_tree_groups(
        self, df: DataFrame, accumulate: Callable[[DataFrame, Broadcast], DataFrame]
    ) -> DataFrame:
        """Broadcast each group of trees in turn and apply ``accumulate`` to the DataFrame."""
        ship_package(df.sparkSession)
        if (count := sum(self.tree_sizes.values())) <= self.broadcast_nodes:
            with self._lock:
                if self._whole is None:
                    self._whole = self._broadcast(
                        _LoadedTrees.from_frame(self.nodes, count)
                    )
            return accumulate(df, self._whole)
        if df.isStreaming:
            raise ValueError(
                "Apply an ensemble of this size to each micro-batch of a stream."
            )
        for trees_bc in map(self._broadcast, self._tree_groups()):
            previous_df = df
            df = scratch.materialize(accumulate(df, trees_bc))
            scratch.discard(previous_df)
            trees_bc.destroy()
        return df

    def _tree_groups(self) -> Iterator[_LoadedTrees]:
        """Yield groups of trees that fit in one broadcast, splitting oversized trees into parts."""
        groups, remaining_capacity = [], 0
        for tree, size in sorted(self.tree_sizes.items()):
            if size > remaining_capacity:
                groups.append([])
                remaining_capacity = self.broadcast_nodes
            groups[-1].append(tree)
            remaining_capacity -= size
        for trees in groups:
            nodes = self.nodes.filter(
                f"tree_no >= {trees[0]} AND tree_no <= {trees[-1]}"
            )
            if self.tree_sizes[trees[0]] > self.broadcast_nodes:
                parts = iter_tree_parts(
                    nodes.select(*_LOADED_COLUMNS), self.broadcast_nodes
                )
                yield from map(_LoadedTrees.from_table, parts)
            else:
                yield _LoadedTrees.from_frame(
                    nodes, sum(map(self.tree_sizes.get, trees))
                )

    def _broadcast(self, trees: _LoadedTrees) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(trees)
