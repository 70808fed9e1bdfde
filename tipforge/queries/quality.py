"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.scratch import materialize
from tipforge.operators.columns import parse_timestamps, union_tagged
from tipforge.operators.quality import (
    COUNT_COLUMNS,
    REPORT_COLUMNS,
    NotNull,
    quality_report,
    run_checks,
)
from tipforge.operators.quality_suites import (
    COMPLETENESS_CHECKS,
    TRIP_CHECKS,
    run_declared_suite,
)
from tipforge.plans.data_stages import quality_report_name, log_failed_checks
from tipforge.plans.gated_load import GATE_REPORT
from tipforge.plans.jobs import run_job
from tipforge.queries.inputs import export_raw_files, create_workspace
from tipforge.schema import BASE_FIELDS, DROPOFF, PICKUP
from tipforge.sources.tables import read_table


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly files and report the standard checks for each dataset."""
    workspace = create_workspace(spark)
    settings = export_raw_files(spark, data_dir)
    run_job(workspace, settings, "data_quality")
    reports = {
        dataset: workspace.table(quality_report_name(dataset))
        for dataset in settings.years
    }
    return union_tagged("dataset", reports).select("dataset", *REPORT_COLUMNS)


def quality_checks_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks per monthly file, to identify which file introduced a problem."""
    results = run_checks(
        read_table(spark, data_dir, "trips"), TRIP_CHECKS, ["file_path"]
    )
    return results.select("file_path", *COUNT_COLUMNS)


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly files with blocking completeness checks and report each file's outcome."""
    blocking_checks = {
        NotNull.expectation_type: [check.column for check in COMPLETENESS_CHECKS]
    }
    workspace = create_workspace(spark)
    settings = export_raw_files(spark, data_dir)
    run_job(
        workspace,
        settings.updated(blocking_checks=blocking_checks),
        "load_through_gates",
    )
    return workspace.table(GATE_REPORT)


def quality_with_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the export's missing columns and run every check that still applies."""
    export_df = parse_timestamps(
        read_table(spark, data_dir, "text_trips"), (PICKUP, DROPOFF)
    )
    report = materialize(quality_report(export_df, BASE_FIELDS, TRIP_CHECKS))
    log_failed_checks(report, "The export")
    return report.select(
        "expectation_type",
        "column_name",
        "success",
        "severity",
        "unexpected_count",
        "unexpected_percent",
        "missing_columns",
    )


def declared_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule in the ``quality_rules`` table against all trips."""
    trips, rules = (
        read_table(spark, data_dir, name) for name in ("trips", "quality_rules")
    )
    return run_declared_suite(trips, rules)
