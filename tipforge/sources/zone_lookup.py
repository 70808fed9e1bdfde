"""Read and write the zone lookup, a quoted CSV file with a header and one row per zone."""

from pyspark.sql import DataFrame, SparkSession

from tipforge.functions.sql_text import to_ddl
from tipforge.sources.workspace import CSV_OPTIONS

ZONE_FIELDS = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup by column position and add a ``line_no`` that sorts in file order."""
    zones_df = spark.read.options(**CSV_OPTIONS).schema(to_ddl(ZONE_FIELDS)).csv(path)
    sort_key = "struct(_metadata.file_name, monotonically_increasing_id() AS position)"
    return zones_df.selectExpr(f"{sort_key} AS line_no", *ZONE_FIELDS)


def write_zone_lines(zones_df: DataFrame, path: str) -> None:
    """Write the zone lookup as CSV, sorted by ``line_no``."""
    sorted_df = zones_df.orderBy("line_no").select(*ZONE_FIELDS)
    sorted_df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)
