"""Enrich raw trips with lineage, dataset and boroughs. Supports batch and streaming input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import broadcast_if_small
from tipforge.cluster.scratch import materialize
from tipforge.functions.sql_text import literal, literals
from tipforge.schema import BOROUGHS, HOLDOUT, MODELING, ZONE_IDS

DatasetYears = Mapping[str, Sequence[int]]

DEFAULT_YEARS: DatasetYears = {MODELING: (2024, 2025), HOLDOUT: (2026,)}
YEAR_PATTERN = "20[0-9]{2}"
FILE_SUFFIX = ".parquet"
UNKNOWN_BOROUGH = "Unknown"

# Strings that represent a missing value in the zone lookup.
NULL_PLACEHOLDERS = ("", "N/A")


def add_lineage(trips_df: DataFrame) -> DataFrame:
    """Replace ``file_path`` with ``source_partition`` and ``source_year``.

    The year comes from the file path, not the pickup time: late-arriving trips and trips with a
    reset clock still belong to the file they were delivered in.
    """
    return trips_df.selectExpr(
        "* EXCEPT (file_path)",
        f"substring(file_path, 1, length(file_path) - {len(FILE_SUFFIX)}) AS source_partition",
        f"try_cast(regexp_extract(file_path, '{YEAR_PATTERN}', 0) AS int) AS source_year",
    )


def assign_datasets(
    trips_df: DataFrame, years: DatasetYears = DEFAULT_YEARS
) -> DataFrame:
    """Filter trips to the given source years and add their ``dataset`` column."""
    all_years = [year for dataset_years in years.values() for year in dataset_years]
    if len(set(all_years)) < len(all_years):
        raise ValueError("A year can belong to only one dataset.")
    cases = " ".join(
        f"WHEN source_year IN ({literals(dataset_years)}) THEN {literal(dataset)}"
        for dataset, dataset_years in years.items()
    )
    filtered_df = trips_df.filter(f"source_year IN ({literals(all_years)})")
    return filtered_df.withColumn("dataset", F.expr(f"CASE {cases} END"))


def get_latest_zones(zones_df: DataFrame) -> DataFrame:
    """Deduplicate zones by ``locationid``, keeping the last line. Placeholders become null."""
    text_cols = [
        name for name in zones_df.columns if name not in ("line_no", "locationid")
    ]
    cleaned = ", ".join(
        f"if({c} IN ({literals(NULL_PLACEHOLDERS)}), NULL, {c}) AS {c}"
        for c in text_cols
    )
    return (
        zones_df.filter("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(F.expr(f"max_by(struct({cleaned}), line_no) AS entry"))
        .select("locationid", "entry.*")
    )


def add_boroughs(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Look up the pickup and dropoff boroughs without adding or dropping any trips."""
    lookup_df = get_latest_zones(zones_df.select("line_no", "locationid", "borough"))
    # Materialize the lookup so a stream does not re-read and deduplicate it every micro-batch.
    lookup_df = broadcast_if_small(
        materialize(lookup_df) if trips_df.isStreaming else lookup_df
    )
    for zone_id_col, borough_col in zip(ZONE_IDS, BOROUGHS, strict=True):
        trips_df = trips_df.join(
            lookup_df, F.expr(f"{zone_id_col} = locationid"), "left"
        ).selectExpr(
            "* EXCEPT (locationid, borough)",
            f"coalesce(borough, {literal(UNKNOWN_BOROUGH)}) AS {borough_col}",
        )
    return trips_df


def ingest(
    raw_df: DataFrame, zones_df: DataFrame, years: DatasetYears = DEFAULT_YEARS
) -> DataFrame:
    """Add lineage, dataset and borough columns to raw trips. No cleaning is applied."""
    return add_boroughs(assign_datasets(add_lineage(raw_df), years), zones_df)
