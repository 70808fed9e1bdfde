"""Chronological splits, so that models are evaluated only on trips after their training data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import collect_bounded
from tipforge.functions.sql_text import literal, quoted
from tipforge.functions.timestamps import TimestampLike, timestamp_literal
from tipforge.operators.columns import require_columns, union_tagged
from tipforge.schema import HOLDOUT, MODELING, PICKUP

logger = logging.getLogger(__name__)

TRAIN_PERIOD = "train_period"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


@dataclass(frozen=True)
class SplitDates:
    """Inclusive start times of the validation and test periods."""

    validation_from: TimestampLike = "2025-01-01"
    test_from: TimestampLike = "2025-07-01"

    def conditions(self) -> dict[str, str]:
        """Return the SQL predicate for each split.

        The holdout is determined by source file, and the other splits by pickup time.
        """
        is_modeling = f"dataset = {literal(MODELING)}"
        val_start = timestamp_literal(self.validation_from)
        test_start = timestamp_literal(self.test_from)
        return {
            TRAIN: f"{is_modeling} AND {PICKUP} < {val_start}",
            VALIDATION: f"{is_modeling} AND {PICKUP} >= {val_start} AND {PICKUP} < {test_start}",
            TEST: f"{is_modeling} AND {PICKUP} >= {test_start}",
            HOLDOUT: f"dataset = {literal(HOLDOUT)}",
        }


def with_split(
    trips_df: DataFrame, *splits: str, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Add a ``split`` column, filtering to ``splits`` if any are given."""
    conditions = dates.conditions()
    if splits:
        trips_df = trips_df.filter(" OR ".join(conditions[name] for name in splits))
    cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return trips_df.withColumn("split", F.expr(f"CASE {cases} END"))


def summarise_splits(trips_df: DataFrame, time_col: str = PICKUP) -> DataFrame:
    """Return the row count and time range of each ``split``."""
    return trips_df.groupBy("split").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"min({quoted(time_col)}) AS first_pickup"),
        F.expr(f"max({quoted(time_col)}) AS last_pickup"),
    )


def split_at_time(
    df: DataFrame,
    cutoff: TimestampLike,
    before_name: str,
    after_name: str,
    time_col: str = PICKUP,
) -> dict[str, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows at or after it, keyed by the given names.

    Rows with a null timestamp are dropped. Raises ``ValueError`` if either split is empty, since
    that means the cutoff is outside the data's time range.
    """
    require_columns(df, [time_col], "the split")
    splits = {
        before_name: df.filter(f"{quoted(time_col)} < {timestamp_literal(cutoff)}"),
        after_name: df.filter(f"{quoted(time_col)} >= {timestamp_literal(cutoff)}"),
    }
    summary_df = summarise_splits(union_tagged("split", splits), time_col)
    split_stats = {row["split"]: row for row in collect_bounded(summary_df, "sides")}
    for name in splits:
        if name not in split_stats:
            raise ValueError(f"The cut at {cutoff} leaves no rows for '{name}'.")
        logger.info("%s has %d rows from %s to %s.", *split_stats[name])
    return splits


def separate_label(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return the key, an ``inputs`` struct of all non-key, non-label columns, and the label.

    Keeping inputs and label in the same row avoids a join at training time, while Parquet column
    pruning still allows either to be read on its own.
    """
    require_columns(df, [key, label], "separating the label")
    key, label = quoted(key), quoted(label)
    return df.selectExpr(key, f"struct(* EXCEPT ({key}, {label})) AS inputs", label)
