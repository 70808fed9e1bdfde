"""Sample a corpus to target mixture weights using hierarchical token budget allocation.

The levels of the hierarchy are columns, such as domain, language and source. Each node splits its
budget among its children by weight. Budget that exceeds a child's capacity is redistributed to its
siblings, and moves up to the parent's siblings only once all of them are full. Each leaf then
samples its documents epoch by epoch, with a separate seeded order per epoch, until its budget is met.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipforge.cluster.bounded import broadcast_if_small, create_local_df
from tipforge.cluster.joins import skew_aware_join
from tipforge.cluster.scratch import materialize
from tipforge.llm.rows import carried, column, unpacked
from tipforge.llm.texts import WORD_PATTERN

# Each leaf's cutoff is found by radix selection. Every pass resolves this many more leading bits of
# the rank, until about 2 ** _SORTED_BITS documents of the largest leaf are left to sort.
_BITS_PER_PASS = 7
_SORTED_BITS = 10


@dataclass(frozen=True)
class Mixture:
    levels: tuple[str, ...] = ("domain", "lang", "source")
    # Relative weights among siblings, keyed by path from the root, e.g. ("web",) or ("web", "en").
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    # Total token budget. Defaults to the token count of the corpus.
    total_tokens: int | None = None
    # Maximum number of passes over a leaf's documents. May be fractional.
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        values = (*self.weights.values(), self.default_weight, self.max_epochs)
        if not all(
            0 <= value < math.inf for value in (*values, self.total_tokens or 0)
        ):
            raise ValueError(
                "Weights, epochs and the budget must be finite and not negative."
            )
        if not all(
            1 <= len(path) <= len(self.levels) for path in (self.levels, *self.weights)
        ):
            raise ValueError(
                "A weight's path must name one level at least and all at most."
            )


def sample_mixture(
    documents: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with ``n_tokens``.

    ``tokens`` is the document length and defaults to the word count. Each leaf takes the shortest
    prefix of whole documents that meets its budget, so it overshoots by less than one document.
    Sampling depends only on the ids, texts and seed. Texts are shuffled only if there are too many
    leaves to broadcast.

    Documents with no tokens, including null texts, are never sampled. A null in a level column is
    treated as a regular branch. Rows in a leaf with the same id and text have the same rank and are
    included or excluded together. A weight of 0 excludes a branch, and weights for missing branches
    are ignored. The budget is capped at the available supply. Input columns named ``epoch`` or
    ``n_tokens`` are overwritten, and empty input returns no rows.
    """
    doc_hash = F.xxhash64(F.col("carried")[id_col], F.col("carried")[text_col])
    keyed_df = _assign_leaf_paths(documents, mixture, text_col, tokens).withColumn(
        "identity", doc_hash
    )
    sizes_df = materialize(keyed_df.drop("carried")).filter("n_tokens > 0")
    rank = F.xxhash64(F.lit(mixture.seed), "last_epoch", "identity")
    cutoffs_df = _find_sampling_cutoffs(
        sizes_df, _allocate_budgets(sizes_df, mixture), rank
    )
    num_epochs = F.col("last_epoch") + (rank <= F.col("last_rank")).cast("int")
    epochs = F.when(
        (num_epochs > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), num_epochs - 1)
    )
    joined_df = skew_aware_join(
        keyed_df, cutoffs_df, "path", weight="documents", spread="identity"
    )
    return unpacked(
        joined_df.withColumn("epoch", F.explode(epochs)), ["epoch", "n_tokens"]
    )


def compute_leaf_budgets(
    documents: DataFrame,
    mixture: Mixture,
    text_col: str = "text",
    tokens: Column | None = None,
) -> DataFrame:
    """Return the token allocation used by ``sample_mixture``.

    Each leaf not excluded by a zero weight has ``path``, ``documents``, ``supply`` and ``budget``.
    """
    return _allocate_budgets(
        _assign_leaf_paths(documents, mixture, text_col, tokens).filter("n_tokens > 0"),
        mixture,
    )


def _assign_leaf_paths(
    documents: DataFrame, mixture: Mixture, text_col: str, tokens: Column | None
) -> DataFrame:
    if tokens is None:
        tokens = F.regexp_count(column(text_col), F.lit(WORD_PATTERN))
    path = F.array(*(column(level).cast("string") for level in mixture.levels))
    return documents.select(
        carried(documents.columns),
        path.alias("path"),
        tokens.cast("long").alias("n_tokens"),
    )


def _allocate_budgets(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    aggregations = F.count("*").alias("documents"), F.sum("n_tokens").alias("supply")
    supply_df = materialize(
        _with_weights(sizes_df.groupBy("path").agg(*aggregations), mixture)
    )
    total_budget = mixture.total_tokens
    if total_budget is None:
        total_budget = supply_df.agg(F.sum("supply")).first()[0] or 0
    leaves_df = supply_df.filter(F.array_min("weights") > 0).withColumns(
        {
            "capacity": F.floor(F.col("supply") * mixture.max_epochs),
            "budget": F.lit(float(total_budget)),
        }
    )
    # At the start of each iteration, a leaf's budget is the uncapped allocation of its ancestor at
    # depth - 1. An allocation above a node's capacity saturates all of its children, so the cap only
    # needs to be applied at the leaves.
    for depth in range(1, len(mixture.levels) + 1):
        leaves_df = leaves_df.withColumns(
            {
                "parent": F.slice("path", 1, depth - 1),
                "weight": F.col("weights")[depth - 1],
            }
        )
        nodes_df = leaves_df.groupBy(
            "parent", F.col("path")[depth - 1], "weight", "budget"
        ).agg(F.sum("capacity").alias("capacity"), F.count("*").alias("leaves"))
        leaves_df = (
            skew_aware_join(
                leaves_df,
                _compute_water_fill_levels(nodes_df),
                "parent",
                weight="leaves",
                spread="path",
            )
            .withColumn("budget", F.col("level") * F.col("weight"))
            .drop("level", "leaves")
        )
    return leaves_df.selectExpr(
        "path",
        "documents",
        "supply",
        "bigint(round(least(capacity, budget))) AS budget",
    )


def _with_weights(supply_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``weights`` array with the weight of each node on the leaf's path."""
    weight_rows = [
        (list(path), float(weight)) for path, weight in mixture.weights.items()
    ]
    weights_df = create_local_df(
        supply_df.sparkSession, weight_rows, "node array<string>, weight double"
    )
    weight = F.coalesce("weight", F.lit(float(mixture.default_weight)))
    leaves_df = supply_df.withColumn("weights", F.array().cast("array<double>"))
    for depth in range(1, len(mixture.levels) + 1):
        leaves_df = (
            leaves_df.withColumn("node", F.slice("path", 1, depth))
            .join(broadcast_if_small(weights_df), "node", "left")
            .withColumn("weights", F.array_append("weights", weight))
            .drop("node", "weight")
        )
    return leaves_df


def _compute_water_fill_levels(nodes_df: DataFrame) -> DataFrame:
    """Compute each ``parent``'s water-filling ``level``. A child gets min(capacity, level * weight).

    Siblings saturate in order of capacity / weight. Assuming that a prefix of them is saturated gives
    a candidate level for the rest, and the highest candidate is the one that uses the whole budget.
    Siblings with equal capacity and weight are grouped into one row to keep the windows small.
    """
    grouped_df = nodes_df.groupBy("parent", "budget", "capacity", "weight").agg(
        F.count("*").alias("count"), F.sum("leaves").alias("leaves")
    )
    asc_window = Window.partitionBy("parent").orderBy(
        F.col("capacity") / F.col("weight"), "weight"
    )
    desc_window = Window.partitionBy("parent").orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("weight")
    )
    capacity, weight = (F.col("count") * F.col(name) for name in ("capacity", "weight"))
    remaining_budget = F.col("budget") - (F.sum(capacity).over(asc_window) - capacity)
    return materialize(
        grouped_df.withColumn(
            "level", remaining_budget / F.sum(weight).over(desc_window)
        )
        .groupBy("parent")
        .agg(F.max("level").alias("level"), F.sum("leaves").alias("leaves"))
    )


def _find_sampling_cutoffs(
    sizes_df: DataFrame, budgets_df: DataFrame, rank: Column
) -> DataFrame:
    """Find the ``last_epoch`` and its inclusive ``last_rank`` for each leaf with a positive budget."""
    leaf_cols = ["path", "documents", "last_epoch"]
    cutoffs_df = materialize(
        budgets_df.filter("budget > 0").selectExpr(
            "path",
            "documents",
            "int((budget - 1) div supply) AS last_epoch",
            "(budget - 1) % supply + 1 AS wanted",
        )
    )
    max_leaf_size = cutoffs_df.agg(F.max("documents")).first()[0] or 0
    prefix_lengths = range(0, max_leaf_size.bit_length() - _SORTED_BITS, _BITS_PER_PASS)
    is_candidate = F.lit(True)
    for shift in [
        *(64 - prefix_length - _BITS_PER_PASS for prefix_length in prefix_lengths),
        0,
    ]:
        buckets_df = (
            skew_aware_join(
                sizes_df, cutoffs_df, "path", weight="documents", spread="identity"
            )
            .filter(is_candidate)
            .groupBy(*leaf_cols, "wanted", F.shiftright(rank, shift).alias("range"))
            .agg(F.sum("n_tokens").alias("tokens"))
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("path").orderBy("range")
        ) - F.col("tokens")
        cutoffs_df = materialize(
            buckets_df.withColumn("wanted", F.col("wanted") - preceding_tokens)
            .filter("wanted BETWEEN 1 AND tokens")
            .select(*leaf_cols, "wanted", F.col("range").alias("last_rank"))
        )
        is_candidate = F.shiftright(rank, shift) == F.col("last_rank")
    return cutoffs_df
