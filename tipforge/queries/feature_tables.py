"""Queries that publish, upsert and profile versioned feature tables."""

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.bounded import broadcast_if_small
from tipforge.cluster.scratch import materialize, new_scratch_path
from tipforge.cluster.threads import map_concurrently
from tipforge.functions.timestamps import TimestampLike
from tipforge.functions.trip_features import DERIVED_FEATURES
from tipforge.operators import profiling
from tipforge.operators.cleaning import assign_trip_ids
from tipforge.operators.columns import union_by_name
from tipforge.operators.splits import TEST, TRAIN, VALIDATION
from tipforge.operators.upserts import (
    TABLE_KEY_COLUMNS,
    compute_commit_stats,
    get_latest_per_key,
    filter_live_commits,
)
from tipforge.plans import data_stages
from tipforge.plans.settings import Settings
from tipforge.plans.study import write_study_table
from tipforge.queries.inputs import (
    load_clean_trips,
    create_workspace,
    read_trips_for_years,
)
from tipforge.schema import (
    BASE_FIELDS,
    BOROUGHS,
    LINEAGE_COLUMNS,
    MODELING,
    PICKUP,
    RECORD_NO,
    TRIP_ID,
    ZONE_IDS,
)
from tipforge.sources.feature_store import FeatureStore, FeatureTable, TableDefinition
from tipforge.sources.tables import read_table
from tipforge.sources.workspace import Workspace

# Primary key, ordering and feature columns of the rows in the commit log.
LOGGED_TABLE_DEFINITION = TableDefinition(
    [TRIP_ID], PICKUP, tie_breakers=["commit_no", "entry_no"]
)
LOGGED_FEATURES = (
    *ZONE_IDS,
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
)


def publish_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean modelling trips with their profiles, and read the table back."""
    workspace = _create_workspace_with_clean_trips(spark, data_dir)
    settings = Settings().updated(feature_table={"enabled": True})
    data_stages.publish_features(workspace, settings)
    return data_stages.feature_store(workspace, settings).read_all()


def feature_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return write reports for the clean modelling trips with publishing disabled, then enabled."""
    workspace = _create_workspace_with_clean_trips(spark, data_dir)
    reports = []
    for enabled in (False, True):
        settings = Settings().updated(feature_table={"enabled": enabled})
        data_stages.publish_features(workspace, settings)
        reports.append(workspace.table(data_stages.FEATURE_TABLE_REPORT))
    return union_by_name(reports)


def _create_workspace_with_clean_trips(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = create_workspace(spark)
    trips = load_clean_trips(spark, data_dir, TRAIN, VALIDATION, TEST)
    columns = (RECORD_NO, *BASE_FIELDS, *LINEAGE_COLUMNS, *BOROUGHS, *DERIVED_FEATURES)
    trips_with_ids = assign_trip_ids(trips.select(*columns)).select(TRIP_ID, *columns)
    workspace.write_table(data_stages.clean_table_name(MODELING), trips_with_ids)
    return workspace


def prepare_study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration table for the modelling years with descriptions, and read it back."""
    settings = Settings()
    trips = read_trips_for_years(spark, data_dir, {MODELING: settings.years[MODELING]})
    return write_study_table(trips, create_workspace(spark), settings).read()


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged overwrites and upserts, and return the resulting feature tables."""
    return _build_store_from_commits(spark, data_dir).read_all()


def feature_table_as_of(
    spark: SparkSession, data_dir: str, instant: TimestampLike = "2026-03-01"
) -> DataFrame:
    """Read the feature tables as of ``instant``, to reproduce a past training set."""
    return _build_store_from_commits(spark, data_dir).read_all(as_of=instant)


def feature_commit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, inserted, updated and stale keys, and resulting table size per commit."""
    return compute_commit_stats(*_read_commit_log(spark, data_dir), TRIP_ID, PICKUP)


def feature_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics per feature over each table's current rows."""
    features_df = _get_current_features(spark, data_dir)
    return profiling.describe(features_df, LOGGED_FEATURES, TABLE_KEY_COLUMNS).drop(
        "zero_count"
    )


def feature_table_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram per feature over each table's current rows."""
    features_df = materialize(_get_current_features(spark, data_dir))
    return profiling.histograms(
        features_df, LOGGED_FEATURES, data_stages.HISTOGRAM_BINS, TABLE_KEY_COLUMNS
    )


def feature_table_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations for each feature table."""

    def compute_correlations(table: FeatureTable) -> DataFrame:
        return table.with_name(
            profiling.correlation_table(table.read(), LOGGED_FEATURES)
        )

    tables = _build_store_from_commits(spark, data_dir).tables()
    return union_by_name(map_concurrently(spark, compute_correlations, tables))


def _read_commit_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("feature_commits", "feature_rows")
    ]


def _build_store_from_commits(spark: SparkSession, data_dir: str) -> FeatureStore:
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.apply_log(*_read_commit_log(spark, data_dir), LOGGED_TABLE_DEFINITION)
    return store


def _get_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each table's current rows from the log without writing intermediate versions."""
    commits, feature_rows = _read_commit_log(spark, data_dir)
    live_commits = broadcast_if_small(
        filter_live_commits(commits).select("commit_no", *TABLE_KEY_COLUMNS)
    )
    latest_df = get_latest_per_key(
        feature_rows.join(live_commits, "commit_no"),
        [*TABLE_KEY_COLUMNS, TRIP_ID],
        LOGGED_TABLE_DEFINITION.order,
    )
    return latest_df.select(*TABLE_KEY_COLUMNS, *LOGGED_FEATURES)
