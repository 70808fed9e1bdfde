"""Queries that clean trips and report on the dropped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tipforge.functions.trip_features import DERIVED_FEATURES, trip_features
from tipforge.operators import cleaning
from tipforge.operators.columns import union_tagged
from tipforge.operators.ingest import add_boroughs
from tipforge.operators.sampling import nested_samples
from tipforge.plans import data_stages
from tipforge.plans.candidates import SEED
from tipforge.plans.settings import Settings
from tipforge.queries.inputs import read_dataset_trips, create_workspace
from tipforge.schema import HOLDOUT, MODELING, RECORD_NO, TRIP_ID
from tipforge.sources.tables import read_table

# SHAP sample size, SHAP background size, and two sizes for quick experiments.
SAMPLE_SIZES = (25, 100, 50_000, 100_000)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both datasets' valid, deduplicated card trips, with features and ``trip_id``."""
    workspace = create_workspace(spark)
    datasets = (MODELING, HOLDOUT)
    trips = add_boroughs(
        read_dataset_trips(spark, data_dir), read_table(spark, data_dir, "zones")
    )
    workspace.write_split(
        trips,
        "dataset",
        {name: data_stages.staged_table_name(name) for name in datasets},
    )
    data_stages.clean_trips(workspace, Settings())
    clean_df = union_tagged(
        "dataset",
        {d: workspace.table(data_stages.clean_table_name(d)) for d in datasets},
    )
    leading_columns = f"{RECORD_NO}, dataset, {TRIP_ID}"
    return clean_df.selectExpr(
        RECORD_NO, "dataset", TRIP_ID, f"* EXCEPT ({leading_columns})"
    )


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips from any year that cleaning would reject, with the first rule each violates."""
    return cleaning.find_rejected_trips(read_table(spark, data_dir, "trips"))


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per dataset after the card filter, after all rules, and after deduplication."""
    return cleaning.compute_retention(
        read_dataset_trips(spark, data_dir), (MODELING, HOLDOUT)
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicate trips. Cleaning keeps one copy in each of the ``file_count`` files."""
    return cleaning.summarise_duplicate_trips(read_table(spark, data_dir, "trips"))


def derive_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive duration, calendar and airport features for all trips, including invalid ones."""
    trips = read_table(spark, data_dir, "trips")
    return trips.withColumns(trip_features()).select(RECORD_NO, *DERIVED_FEATURES)


def sample_exact_rows(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Draw one seeded uniform sample of all trips for each exact size in ``sizes``."""
    records = read_table(spark, data_dir, "trips").select(RECORD_NO)
    return nested_samples(records, sizes, RECORD_NO, seed)
