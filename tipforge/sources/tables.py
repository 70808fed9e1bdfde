"""Schemas and a reader for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tipforge.functions.sql_text import to_ddl
from tipforge.schema import RAW_TRIP_FIELDS, PICKUP
from tipforge.sources.run_log import EVENT_SCHEMA
from tipforge.sources.zone_lookup import ZONE_FIELDS

SCHEMAS = {
    "trips": to_ddl(RAW_TRIP_FIELDS),
    "zones": f"line_no bigint, {to_ddl(ZONE_FIELDS)}",
    "tip_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "feature_commits": "commit_no bigint, feature_group string, group_version int,"
    " committed_at timestamp_ntz, is_overwrite boolean",
    "feature_rows": f"trip_id bigint, commit_no bigint, entry_no bigint, {PICKUP} timestamp_ntz,"
    " pulocationid bigint, dolocationid bigint, passenger_count double, trip_distance double,"
    " fare_amount double, tip_amount double",
    "run_events": EVENT_SCHEMA,
    "quality_rules": "rule_no bigint, expectation_type string, column_name string,"
    " other_column string, min_value double, max_value double, number_set array<double>,"
    " text_set array<string>, mostly double, severity string",
    "saved_encoder": "feature string, input_name string, is_indicator boolean, category string,"
    " fill_value double, center double, spread double",
    "saved_forest": "node_id bigint, tree_no bigint, node_depth int, is_leaf boolean,"
    " feature string, threshold double, left_id bigint, right_id bigint, n_rows bigint,"
    " impurity double, node_value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema if none is declared (e.g. exports)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
