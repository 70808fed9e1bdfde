"""Request scoring and trip streams that use a workspace's trained model and drift baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tipforge.drift.monitor import Inputs
from tipforge.ml.scoring import TipModel
from tipforge.operators.splits import TRAIN
from tipforge.plans.model_stages import INPUTS, MODEL
from tipforge.plans.settings import Settings
from tipforge.schema import HOLDOUT
from tipforge.sources.tables import SCHEMAS
from tipforge.sources.workspace import Workspace
from tipforge.sources.zone_lookup import read_zone_lines
from tipforge.streaming import requests, trips
from tipforge.streaming.endpoints import (
    StreamFolder,
    read_file_stream,
    read_trip_stream,
)

STREAMS = ("answers", "daily_summary", "clean_trips", "quality", "drift_alerts")


def score_logged_requests(workspace: Workspace, path: str) -> DataFrame:
    """Score logged requests with the trained model and write the results to ``answers``."""
    requests_df = workspace.spark.read.schema(SCHEMAS["tip_requests"]).parquet(path)
    return workspace.write_table(
        "answers", _load_trained_model(workspace).answer(requests_df).distinct()
    )


def get_stream_folder(workspace: Workspace, name: str, **options) -> StreamFolder:
    """Return the folder that holds the named stream's checkpoint and output."""
    return StreamFolder(workspace.spark, f"{workspace.root}/streams/{name}", **options)


def start_stream(
    workspace: Workspace,
    settings: Settings,
    name: str,
    input_dir: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Start or resume the named stream on the files in ``input_dir``."""
    state_partitions = settings.streams.state_partitions
    keep_versions = settings.keep_versions
    folder = get_stream_folder(
        workspace,
        name,
        catch_up=catch_up,
        state_partitions=state_partitions,
        keep_versions=keep_versions,
    )
    match name:
        case "answers":
            stream_df = _read_deduplicated_requests(workspace, settings, input_dir)
            return requests.start_answering(
                stream_df, _load_trained_model(workspace), folder
            )
        case "daily_summary":
            stream_df = _read_deduplicated_requests(workspace, settings, input_dir)
            return requests.start_daily_summary(
                stream_df, _load_trained_model(workspace), folder
            )
        case "clean_trips":
            return folder.append_rows(
                _build_clean_trip_stream(workspace, settings, input_dir)
            )
        case "quality":
            stream_df = read_trip_stream(
                workspace.spark, input_dir, settings.streams.max_batch_bytes
            )
            return trips.start_quality_checks(stream_df, folder, settings.years)
        case "drift_alerts":
            return _start_drift_alerts(workspace, settings, input_dir, folder)
    raise ValueError(f"Unknown stream '{name}'; use one of {list(STREAMS)}.")


def _load_trained_model(workspace: Workspace) -> TipModel:
    return TipModel.load(workspace.spark, workspace.path(MODEL))


def _read_deduplicated_requests(
    workspace: Workspace, settings: Settings, input_dir: str
) -> DataFrame:
    config = settings.streams
    schema = SCHEMAS["tip_requests"]
    stream_df = read_file_stream(
        workspace.spark, input_dir, schema, config.max_batch_bytes
    )
    return requests.parse_and_deduplicate_requests(
        stream_df, config.remember_repeats_for
    )


def _build_clean_trip_stream(
    workspace: Workspace, settings: Settings, input_dir: str
) -> DataFrame:
    return trips.clean_stream(
        read_trip_stream(workspace.spark, input_dir, settings.streams.max_batch_bytes),
        read_zone_lines(workspace.spark, settings.required("zone_file")),
        settings.years,
        settings.cleaning,
        settings.streams.remember_repeats_for,
    )


def _start_drift_alerts(
    workspace: Workspace, settings: Settings, input_dir: str, folder: StreamFolder
) -> StreamingQuery:
    """Start the drift alert stream.

    The baseline is fitted only on the first start, because the stream's counts depend on its bins.
    """
    if not trips.DriftBaseline.is_saved(folder):
        train_df = workspace.table(TRAIN).select("inputs.*")
        inputs = Inputs(**workspace.read_json(INPUTS))
        monitored_inputs = inputs.shared_by(
            train_df, ignored=settings.drift.ignored_inputs
        )
        trips.DriftBaseline.learn(train_df, monitored_inputs, settings.drift).save(
            folder
        )
    holdout_settings = settings.updated(years={HOLDOUT: settings.years[HOLDOUT]})
    return trips.start_drift_alerts(
        _build_clean_trip_stream(workspace, holdout_settings, input_dir),
        folder,
        settings.drift,
    )
