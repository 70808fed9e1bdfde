"""Queries that split trips by time and encode them as model features."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tipforge.cluster.bounded import create_local_df
from tipforge.functions.sql_text import literal
from tipforge.functions.timestamps import timestamp_literal
from tipforge.ml.encoder import Encoder, Preprocessor, profile_inputs
from tipforge.operators.columns import union_tagged
from tipforge.operators.splits import (
    TEST,
    TRAIN,
    TRAIN_PERIOD,
    VALIDATION,
    SplitDates,
    summarise_splits,
)
from tipforge.plans import data_stages, model_stages
from tipforge.plans.settings import Settings
from tipforge.queries.inputs import (
    load_clean_trips,
    create_encoded_workspace,
    create_workspace,
    create_split_workspace,
)
from tipforge.schema import (
    BOROUGHS,
    DROPOFF,
    LABEL,
    MODELING,
    NUMERIC_INPUTS,
    PICKUP,
    RECORD_NO,
    TRIP_FIELDS,
)
from tipforge.sources.tables import read_table


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean modelling trip to the training period or test set, tagged in ``side``."""
    workspace = create_workspace(spark)
    trips = load_clean_trips(spark, data_dir, TRAIN, VALIDATION, TEST).drop(
        "dataset", "split"
    )
    workspace.write_table(data_stages.clean_table_name(MODELING), trips)
    data_stages.split_train_test(workspace, Settings())
    splits_df = union_tagged(
        "side", {name: workspace.table(name) for name in (TRAIN_PERIOD, TEST)}
    )
    return splits_df.select(RECORD_NO, "side", PICKUP, "source_partition", LABEL)


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training-period trip with its ``split``, selected inputs and label."""
    workspace = create_workspace(spark)
    trips = load_clean_trips(spark, data_dir, TRAIN, VALIDATION).drop(
        "dataset", "split"
    )
    workspace.write_table(TRAIN_PERIOD, trips)
    data_stages.split_train_validation(workspace, Settings())
    splits_df = union_tagged(
        "split", {name: workspace.table(name) for name in (TRAIN, VALIDATION)}
    )
    input_columns = (
        f"inputs.{name}" for name in (PICKUP, "source_year", "fare_amount")
    )
    return splits_df.select(RECORD_NO, "split", *input_columns, LABEL)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and pickup range of the training, validation, test and holdout rows."""
    return summarise_splits(load_clean_trips(spark, data_dir))


def preprocess_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and validation sets with an encoder fitted on the training set."""
    workspace = create_encoded_workspace(spark, data_dir)
    split_dfs = {
        name: workspace.table(model_stages.encoded_table_name(name))
        for name in (TRAIN, VALIDATION)
    }
    feature_exprs = _get_per_input_exprs(model_stages.load_encoder(workspace))
    return union_tagged("split", split_dfs).selectExpr(
        RECORD_NO, "split", LABEL, *feature_exprs
    )


def preprocess_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set with the saved encoder fitted on the training set."""
    workspace = create_split_workspace(spark, data_dir, TRAIN, TEST)
    model_stages.fit_encoder(workspace, Settings())
    model_stages.preprocess_batch(workspace, Settings())
    feature_exprs = _get_per_input_exprs(model_stages.load_encoder(workspace))
    return workspace.table(model_stages.encoded_table_name(TEST)).selectExpr(
        RECORD_NO, *feature_exprs
    )


def _get_per_input_exprs(encoder: Encoder) -> list[str]:
    """Return one SQL expression per input, so the output schema doesn't depend on the data.

    Boroughs are returned as one-hot arrays.
    """
    numeric_exprs = [
        n if n in encoder.inputs else f"double(NULL) AS {n}" for n in NUMERIC_INPUTS
    ]
    return numeric_exprs + [
        f"{encoder.indicator_array(name)} AS {name}_onehot" for name in BOROUGHS
    ]


def fit_preprocessor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each raw field's role, imputation value and scaling on uncleaned training trips."""
    fields = [name for name in TRIP_FIELDS if name not in (PICKUP, DROPOFF, LABEL)]
    profiles = profile_inputs(
        _filter_before_validation(read_table(spark, data_dir, "trips")), fields
    )
    rows = (
        {
            "column_name": p.name,
            "feature_role": p.role,
            "dropped": p.dropped,
            **asdict(p),
        }
        for p in profiles
    )
    return create_local_df(
        spark,
        rows,
        "column_name string, feature_role string, null_count long, dropped boolean,"
        " fill_number double, center double, spread double, fill_text string",
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, column: str = "store_and_fwd_flag"
) -> DataFrame:
    """Impute and one-hot encode ``column`` for all trips, using the training set's categories."""
    trips = read_table(spark, data_dir, "trips")
    encoder = Preprocessor([column]).fit(_filter_before_validation(trips))
    return encoder.encode(trips, [RECORD_NO, column]).selectExpr(
        RECORD_NO,
        f"coalesce({column}, {literal(encoder.fill_category(column))}) AS category",
        f"{encoder.indicator_array(column)} AS onehot",
    )


def _filter_before_validation(trips: DataFrame) -> DataFrame:
    return trips.filter(f"{PICKUP} < {timestamp_literal(SplitDates().validation_from)}")
