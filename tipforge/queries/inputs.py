"""Shared helpers that build query inputs from the tables in a data directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.scratch import materialize, new_scratch_path
from tipforge.cluster.threads import run_concurrently
from tipforge.functions.sql_text import literal
from tipforge.ml.encoder import Encoder, Preprocessor
from tipforge.ml.model import RegressionModel
from tipforge.ml.regressors import Candidate
from tipforge.ml.scoring import TipModel
from tipforge.ml.training_set import TrainingSet
from tipforge.operators.cleaning import clean_trip_records
from tipforge.operators.ingest import (
    DEFAULT_YEARS,
    DatasetYears,
    add_boroughs,
    add_lineage,
    assign_datasets,
)
from tipforge.operators.splits import TRAIN, VALIDATION, separate_label, with_split
from tipforge.plans import model_stages
from tipforge.plans.settings import Settings
from tipforge.schema import HOLDOUT, LABEL, MODEL_INPUTS, MODELING, PICKUP, RECORD_NO
from tipforge.sources.monthly_files import write_monthly_files
from tipforge.sources.tables import read_table
from tipforge.sources.workspace import Workspace
from tipforge.sources.zone_lookup import write_zone_lines

MODEL_COLUMNS = (RECORD_NO, PICKUP, LABEL, *MODEL_INPUTS)


def read_trips_for_years(
    spark: SparkSession, data_dir: str, years: DatasetYears
) -> DataFrame:
    """Read the raw trips for the given years.

    File paths start with the year, so a prefix filter lets the scan skip other years.
    """
    predicates = (
        f"file_path LIKE '{year:d}/%'"
        for dataset_years in years.values()
        for year in dataset_years
    )
    return read_table(spark, data_dir, "trips").filter(" OR ".join(predicates))


def read_dataset_trips(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read raw trips for the given datasets (default: both), adding lineage and ``dataset``."""
    years = {name: DEFAULT_YEARS[name] for name in datasets or DEFAULT_YEARS}
    return assign_datasets(
        add_lineage(read_trips_for_years(spark, data_dir, years)), years
    )


def load_clean_trips(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Load clean trips for the given splits (default: all), with a ``split`` column.

    Boroughs depend only on the zone ids, so they are looked up after the shuffle to reduce the
    amount of data shuffled.
    """
    datasets = (HOLDOUT if split == HOLDOUT else MODELING for split in splits)
    trips = with_split(
        clean_trip_records(read_dataset_trips(spark, data_dir, *datasets)), *splits
    )
    return add_boroughs(trips, read_table(spark, data_dir, "zones"))


def materialize_splits(
    spark: SparkSession,
    data_dir: str,
    *splits: str,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> list[DataFrame]:
    """Return one DataFrame per split, cleaned once and materialized for multi-pass queries."""
    trips = load_clean_trips(spark, data_dir, *splits).select("split", *columns)
    materialized_df = materialize(trips, partition_by="split")
    return [
        materialized_df.filter(f"split = {literal(name)}").drop("split")
        for name in splits
    ]


class EncodedSplits(NamedTuple):
    """An encoder fitted on the training set, with the encoded training and validation sets."""

    encoder: Encoder
    train: DataFrame
    validation: DataFrame

    def fit(self, candidate: Candidate) -> RegressionModel:
        with TrainingSet(self.train, self.encoder.feature_names) as training_set:
            return candidate.fit(training_set)


def build_encoded_splits(spark: SparkSession, data_dir: str) -> EncodedSplits:
    split_dfs = materialize_splits(spark, data_dir, TRAIN, VALIDATION)
    encoder = Preprocessor(MODEL_INPUTS).fit(split_dfs[0])
    return EncodedSplits(
        encoder, *(encoder.encode(df, [RECORD_NO, LABEL]) for df in split_dfs)
    )


def load_deployed_model(spark: SparkSession, data_dir: str) -> TipModel:
    tables = (
        read_table(spark, data_dir, name) for name in ("saved_encoder", "saved_forest")
    )
    return TipModel.from_tables(*tables)


def create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_scratch_path(spark, "workspace"))


def write_splits(workspace: Workspace, data_dir: str, *splits: str) -> None:
    """Write the given splits to the workspace in the format the split stages produce."""

    def load_split(split: str) -> DataFrame:
        df = load_clean_trips(workspace.spark, data_dir, split).drop("dataset", "split")
        return (
            separate_label(df, RECORD_NO, LABEL) if split in (TRAIN, VALIDATION) else df
        )

    workspace.write_tables({split: load_split(split) for split in splits})


def create_split_workspace(
    spark: SparkSession, data_dir: str, *splits: str
) -> Workspace:
    workspace = create_workspace(spark)
    write_splits(workspace, data_dir, *splits)
    return workspace


def create_encoded_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace with preprocessed training and validation sets."""
    workspace = create_split_workspace(spark, data_dir, TRAIN, VALIDATION)
    model_stages.preprocess_train(workspace, Settings())
    return workspace


def export_raw_files(spark: SparkSession, data_dir: str) -> Settings:
    """Export trips as monthly files and zones as CSV, and return settings with their paths."""
    raw_dir = new_scratch_path(spark, "raw")
    settings = Settings(raw_folder=f"{raw_dir}/trips", zone_file=f"{raw_dir}/zones.csv")
    run_concurrently(
        spark,
        lambda: write_monthly_files(
            read_table(spark, data_dir, "trips"), settings.raw_folder
        ),
        lambda: write_zone_lines(
            read_table(spark, data_dir, "zones"), settings.zone_file
        ),
    )
    return settings
