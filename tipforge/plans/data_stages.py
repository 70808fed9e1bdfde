"""Pipeline stages that turn raw files into training, validation and test sets.

Like all stages, each reads its inputs from the workspace and overwrites its outputs there.
"""

import logging

from pyspark.sql import DataFrame

from tipforge.cluster.bounded import collect_bounded, create_local_df
from tipforge.cluster.threads import map_concurrently
from tipforge.operators import cleaning, splits
from tipforge.operators.columns import get_numeric_columns
from tipforge.operators.ingest import add_boroughs, add_lineage
from tipforge.operators.profiling import correlation_table, describe, histograms
from tipforge.operators.quality import REPORT_COLUMNS, quality_report
from tipforge.operators.quality_suites import TRIP_CHECKS, run_declared_suite
from tipforge.operators.splits import TEST, TRAIN, TRAIN_PERIOD, VALIDATION
from tipforge.plans.settings import FeatureTableSettings, Settings
from tipforge.schema import BASE_FIELDS, MODELING, RECORD_NO, TRIP_ID
from tipforge.sources.feature_store import FeatureStore, FeatureTable, TableDefinition
from tipforge.sources.monthly_files import (
    files_of_years,
    list_monthly_files,
    read_monthly_files,
)
from tipforge.sources.quality_rules import read_rules
from tipforge.sources.workspace import Workspace
from tipforge.sources.zone_lookup import read_zone_lines

logger = logging.getLogger(__name__)

FEATURE_TABLE_REPORT = "feature_table_report"
HISTOGRAM_BINS = 20


def staged_table_name(dataset: str) -> str:
    return f"staged_{dataset}"


def clean_table_name(dataset: str) -> str:
    return f"clean_{dataset}"


def quality_report_name(dataset: str) -> str:
    return f"quality_report_{dataset}"


def ingest_trips(workspace: Workspace, settings: Settings) -> None:
    """Load each dataset's monthly files into a staging table with lineage and borough columns."""
    spark = workspace.spark
    raw_folder = settings.required("raw_folder")
    source_files = files_of_years(list_monthly_files(spark, raw_folder), settings.years)
    zones = read_zone_lines(spark, settings.required("zone_file"))

    def stage_dataset(dataset: str) -> None:
        dataset_files = files_of_years(source_files, {dataset: settings.years[dataset]})
        raw_df = read_monthly_files(spark, raw_folder, dataset_files)
        workspace.write_table(
            staged_table_name(dataset), add_boroughs(add_lineage(raw_df), zones)
        )

    map_concurrently(spark, stage_dataset, settings.years)


def check_quality(workspace: Workspace, settings: Settings) -> None:
    """Write a quality report per dataset. Failed checks log warnings and never fail the job."""

    def check_dataset(dataset: str) -> None:
        trips = workspace.table(staged_table_name(dataset))
        report = quality_report(trips, BASE_FIELDS, TRIP_CHECKS).select(*REPORT_COLUMNS)
        sort_columns = ("success", "expectation_type", "column_name")
        log_failed_checks(
            workspace.write_report(quality_report_name(dataset), report, *sort_columns),
            dataset,
        )
        if settings.quality_suite_file:
            rules = read_rules(workspace.spark, settings.quality_suite_file)
            suite_results = run_declared_suite(trips, rules)
            workspace.write_report(f"quality_suite_{dataset}", suite_results, "rule_no")

    map_concurrently(workspace.spark, check_dataset, settings.years)


def log_failed_checks(report: DataFrame, source_name: str) -> None:
    for row in collect_bounded(report.filter("NOT success"), "failed checks"):
        details = row.expectation_type, row.column_name, row.unexpected_count
        logger.warning(
            "%s fails %s on '%s' with %s unexpected rows.", source_name, *details
        )


def clean_trips(workspace: Workspace, settings: Settings) -> None:
    """Clean each staged dataset, assign trip IDs and report row retention."""

    def clean_dataset(dataset: str) -> dict:
        clean_df = cleaning.clean_trip_records(
            workspace.table(staged_table_name(dataset)), settings.cleaning
        )
        workspace.write_table(
            clean_table_name(dataset), cleaning.assign_trip_ids(clean_df)
        )
        rows_before = workspace.row_count(staged_table_name(dataset))
        rows_after = workspace.row_count(clean_table_name(dataset))
        percent_kept = 100 * rows_after / rows_before if rows_before else 0.0
        logger.info(
            "Cleaning keeps %d of %d %s rows (%.1f%%).",
            rows_after,
            rows_before,
            dataset,
            percent_kept,
        )
        return {
            "rows_before": rows_before,
            "rows_after": rows_after,
            "percent_kept": percent_kept,
        }

    reports = map_concurrently(workspace.spark, clean_dataset, settings.years)
    workspace.write_json(
        "cleaning_report", dict(zip(settings.years, reports, strict=True))
    )


def feature_store(workspace: Workspace, settings: Settings) -> FeatureStore:
    folder = settings.feature_table.folder or f"{workspace.root}/feature_store"
    return FeatureStore(workspace.spark, folder)


def publish_features(workspace: Workspace, settings: Settings) -> None:
    """Publish the clean modelling trips as a feature table if enabled, and report the status."""
    config = settings.feature_table
    row_count = workspace.row_count(clean_table_name(MODELING))
    status = "skipped"
    message = "Publishing is switched off."
    if config.enabled:
        table = feature_store(workspace, settings).table(config.name, config.version)
        definition = TableDefinition(
            config.key, config.event_time, description=config.description
        )
        trips = workspace.table(clean_table_name(MODELING))
        table.insert(
            trips, definition, config.overwrite, keys_are_unique=TRIP_ID in config.key
        )
        attach_profiles(table, config)
        status = "uploaded"
        message = f"Published {row_count} rows."
    report = create_local_df(
        workspace.spark,
        [(status, row_count, config.name, config.version, message)],
        "status string, rows long, feature_group string, version int, message string",
    )
    workspace.write_report(FEATURE_TABLE_REPORT, report)


def attach_profiles(table: FeatureTable, settings: FeatureTableSettings) -> None:
    """Attach the enabled data profiles. The table is already published, so failures only warn."""
    df = table.read()
    columns = [
        name
        for name in get_numeric_columns(df)
        if name not in (RECORD_NO, *settings.key)
    ]
    profilers = {
        "statistics": lambda: describe(df, columns),
        "histograms": lambda: histograms(df, columns, HISTOGRAM_BINS),
        "correlations": lambda: correlation_table(df, columns),
    }

    def attach_profile(name: str) -> None:
        try:
            table.attachments.write_table(name, profilers[name]())
        except Exception:
            logger.warning(
                "Could not store the %s of '%s'.", name, table.name, exc_info=True
            )

    enabled_profiles = [name for name in profilers if getattr(settings, name)]
    map_concurrently(df.sparkSession, attach_profile, enabled_profiles)


def split_train_test(workspace: Workspace, settings: Settings) -> None:
    """Split the modelling trips by time into the training period and the test set."""
    config = settings.feature_table
    if config.use_for_training:
        trips = (
            feature_store(workspace, settings).table(config.name, config.version).read()
        )
    else:
        trips = workspace.table(clean_table_name(MODELING))
    workspace.write_tables(
        splits.split_at_time(trips, settings.splits.test_from, TRAIN_PERIOD, TEST)
    )


def split_train_validation(workspace: Workspace, settings: Settings) -> None:
    """Split the training period into train and validation sets, separating label from inputs."""
    train_period_df = workspace.table(TRAIN_PERIOD)
    split_dfs = splits.split_at_time(
        train_period_df, settings.splits.validation_from, TRAIN, VALIDATION
    )
    workspace.write_tables(
        {
            name: splits.separate_label(split_dfs[name], RECORD_NO, settings.label)
            for name in split_dfs
        }
    )
