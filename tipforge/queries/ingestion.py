"""Queries that ingest monthly files, the zone lookup and exports with different schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster.scratch import new_scratch_path
from tipforge.functions.sql_text import literal
from tipforge.operators.columns import conform_to_schema, parse_timestamps, union_tagged
from tipforge.operators.ingest import add_lineage, get_latest_zones
from tipforge.operators.profiling import summarise_source_files
from tipforge.plans.data_stages import staged_table_name
from tipforge.plans.incremental import load_new_files, loaded_trips
from tipforge.plans.jobs import run_job
from tipforge.plans.settings import Settings
from tipforge.queries.inputs import export_raw_files, create_workspace
from tipforge.schema import RAW_TRIP_FIELDS, DROPOFF, LABEL, PICKUP, RECORD_NO
from tipforge.sources.monthly_files import write_monthly_files
from tipforge.sources.tables import read_table
from tipforge.sources.zone_lookup import read_zone_lines, write_zone_lines


def ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both datasets from monthly files, adding lineage and boroughs without cleaning."""
    workspace = create_workspace(spark)
    settings = export_raw_files(spark, data_dir)
    run_job(workspace, settings, "ingest_trips")
    staged_df = union_tagged(
        "dataset", {d: workspace.table(staged_table_name(d)) for d in settings.years}
    )
    return staged_df.selectExpr(
        RECORD_NO, "dataset", f"* EXCEPT ({RECORD_NO}, dataset)"
    )


def partition_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each monthly file's year, row count, pickup range and out-of-year trip count."""
    return summarise_source_files(add_lineage(read_table(spark, data_dir, "trips")))


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the zone lookup through CSV and return the latest record for each zone."""
    path = new_scratch_path(spark, "zones")
    write_zone_lines(read_table(spark, data_dir, "zones"), path)
    return get_latest_zones(read_zone_lines(spark, path))


def coerce_text_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's timestamp strings and count the parse failures for each trip."""
    non_null_count_expr = f"int({PICKUP} IS NOT NULL) + int({DROPOFF} IS NOT NULL)"
    text_trips = read_table(spark, data_dir, "text_trips").withColumn(
        "texts", F.expr(non_null_count_expr)
    )
    return parse_timestamps(text_trips, (PICKUP, DROPOFF)).selectExpr(
        RECORD_NO,
        PICKUP,
        DROPOFF,
        f"texts - ({non_null_count_expr}) AS unreadable_count",
    )


def union_mixed_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips and the export under a common schema, tagging each row's ``origin``."""
    table_names = ("trips", "text_trips")
    tables = {
        name: conform_to_schema(read_table(spark, data_dir, name), RAW_TRIP_FIELDS)
        for name in table_names
    }
    return union_tagged("origin", tables).select("origin", *RAW_TRIP_FIELDS)


def load_new_months(
    spark: SparkSession, data_dir: str, second_delivery_from: str = "2025/trips_2025-07"
) -> DataFrame:
    """Incrementally load two batches, rerun with no new files, and summarise the rows per file."""
    workspace = create_workspace(spark)
    raw_dir = new_scratch_path(spark, "raw")
    settings = Settings(raw_folder=f"{raw_dir}/trips", zone_file=f"{raw_dir}/zones.csv")
    write_zone_lines(read_table(spark, data_dir, "zones"), settings.zone_file)
    trips = read_table(spark, data_dir, "trips")
    for comparison_op in ("<", ">="):
        batch_df = trips.filter(
            f"file_path {comparison_op} {literal(second_delivery_from)}"
        )
        write_monthly_files(batch_df, settings.raw_folder)
        load_new_files(workspace, settings)
    load_new_files(workspace, settings)
    return (
        loaded_trips(workspace)
        .groupBy("source_partition", "load_no")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"min({PICKUP}) AS first_pickup"),
            F.expr(f"max({PICKUP}) AS last_pickup"),
            F.expr(f"sum({LABEL}) AS tip_sum"),
        )
    )
