"""Exploratory profiling queries for trips and tips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.functions.trip_features import DERIVED_FEATURES
from tipforge.operators import profiling
from tipforge.operators.columns import get_numeric_columns
from tipforge.operators.ordering import rank_features
from tipforge.operators.splits import TEST, TRAIN, VALIDATION
from tipforge.queries.inputs import load_clean_trips
from tipforge.schema import LABEL, TRIP_FIELDS
from tipforge.sources.tables import read_table

_MEASURE_COLUMNS = ("trip_distance", "fare_amount", "passenger_count")
_FLAG_COLUMNS = ("is_weekend", "is_rush_hour", "is_night", "is_airport")


def borough_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clean trip count, mean duration and mean tip by split, borough and rush hour."""
    grouped = load_clean_trips(spark, data_dir).groupBy(
        "split", "pu_borough", "is_rush_hour"
    )
    return grouped.agg(
        F.expr("count(*) AS trip_count"),
        F.expr("avg(trip_duration_min) AS mean_duration_min"),
        F.expr(f"avg({LABEL}) AS mean_tip"),
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per trip column, omitting columns that have none."""
    return profiling.count_missing_values(read_table(spark, data_dir, "trips"))


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tip distribution in the training and validation sets, with exact quartiles."""
    trips = load_clean_trips(spark, data_dir, TRAIN, VALIDATION)
    return profiling.describe(trips, [LABEL], ["split"]).selectExpr(
        "split",
        "value_count AS row_count",
        *(f"{stat}_value AS {stat}_tip" for stat in ("mean", "std", "min")),
        *profiling.QUARTILES,
        "max_value AS max_tip",
        "zero_count / value_count AS zero_tip_share",
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by ascending correlation with the tip, over the modelling trips."""
    trips = load_clean_trips(spark, data_dir, TRAIN, VALIDATION, TEST)
    correlations = profiling.compute_target_correlations(
        trips, [*DERIVED_FEATURES, *_MEASURE_COLUMNS], LABEL
    )
    return rank_features(correlations, "correlation", ascending=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of duration, measures, flags and tip for modelling trips."""
    trips = load_clean_trips(spark, data_dir, TRAIN, VALIDATION, TEST)
    return profiling.correlation_table(
        trips, ["trip_duration_min", *_MEASURE_COLUMNS, *_FLAG_COLUMNS, LABEL]
    )


def approx_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, approximate distinct count and approximate quartiles per numeric field."""
    trips = read_table(spark, data_dir, "trips").select(*TRIP_FIELDS)
    profile = profiling.describe_approximately(trips, get_numeric_columns(trips))
    return profile.drop("mean_value")
