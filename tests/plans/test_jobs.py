"""End-to-end tests that run jobs through the CLI on synthetic raw files."""

import datetime
import json
import shutil
from pathlib import Path

import pytest

from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.made_up import parse_datetime
from tipforge.__main__ import main
from tipforge.cluster.bounded import create_local_df
from tipforge.ml.regressors import Candidate
from tipforge.ml.tracking import load_run_model
from tipforge.plans import data_stages, jobs, model_stages, services
from tipforge.plans.inventory import build_stage_inventory
from tipforge.plans.settings import Settings
from tipforge.queries.inputs import export_raw_files
from tipforge.schema import PREDICTION
from tipforge.sources.run_log import Run
from tipforge.sources.tables import SCHEMAS
from tipforge.sources.versions import VersionedFolder
from tipforge.sources.workspace import Workspace

SETTINGS = """
splits: {validation_from: 2025-02-01}
feature_table: {enabled: true, use_for_training: true, histograms: false}
explanation: {sample_size: 25, background_sample_size: 100}
model_selection:
  enabled: true
  search: {enabled: false}
  candidates:
    mean: {type: dummy, eligible: false}
    line: {type: ridge, params: {alpha: 3}}
experiments:
  baselines: {mean: {type: dummy}}
  tuned: {type: ridge, search_space: {alpha: {type: int, low: 1, high: 9}}}
  search: {n_trials: 2}
"""


@pytest.fixture(scope="module")
def options(spark, small_dir, tmp_path_factory) -> dict[str, str]:
    """Run the default job in a new workspace and return the CLI options used."""
    base_dir = tmp_path_factory.mktemp("finished")
    raw_files = export_raw_files(spark, small_dir)
    (base_dir / "settings.yaml").write_text(SETTINGS)
    cli_options = {
        "workspace": base_dir / "run",
        "settings": base_dir / "settings.yaml",
    }
    cli_options |= {
        "raw-folder": raw_files.raw_folder,
        "zone-file": raw_files.zone_file,
    }
    _run_cli(cli_options, "run")
    return cli_options


def _run_cli(options: dict, *args: str) -> None:
    main([*args, *(f"--{name}={value}" for name, value in options.items())])


@pytest.fixture
def settings(options) -> Settings:
    paths = {"raw_folder": options["raw-folder"], "zone_file": options["zone-file"]}
    return Settings.from_file(options["settings"]).updated(**paths)


@pytest.fixture
def finished(spark, options, tmp_path) -> Workspace:
    """Return a copy of the default job's workspace that the test can safely modify."""
    return Workspace(spark, shutil.copytree(options["workspace"], tmp_path / "copy"))


def test_settings_merge_overrides_and_reject_unknown_keys(settings):
    assert settings.splits.validation_from == datetime.date(2025, 2, 1)
    assert settings.splits.test_from == "2025-07-01"
    assert settings.model_selection.candidates["line"] == Candidate(
        "ridge", {"alpha": 3}
    )
    with pytest.raises(ValueError, match=r"Unknown settings \['max_fair'\]"):
        settings.updated(cleaning={"max_fair": 1})


def test_cli_lists_jobs_and_prints_output_paths(options, capsys):
    main(["jobs"])
    assert "prediction: preprocess_batch, predict\n" in capsys.readouterr().out
    _run_cli(options, "where", "drift_report")
    [report_path] = Path(capsys.readouterr().out.strip(), "csv").glob("*.csv")
    assert report_path.read_text().startswith(
        "drift_method,column_name,method,chunk_key"
    )


def test_cli_lists_and_runs_queries(small_dir, workspace, capsys):
    main(["queries"])
    assert "split_summary: Size and pickup range" in capsys.readouterr().out
    _run_cli(
        {"workspace": workspace.root, "data-dir": small_dir}, "query", "split_summary"
    )
    assert workspace.row_count("split_summary") == 4


def test_full_run_reports_are_consistent(finished, settings):
    predictions = finished.table("validation_predictions").toPandas()
    expected = brute_force.metrics(
        predictions.actual_tip_amount, predictions[PREDICTION]
    )
    assert finished.read_json("metrics")["validation_metrics"] == pytest.approx(
        expected
    )
    assert finished.read_json("preprocessing_report")["validation_rows"] == len(
        predictions
    )
    assert finished.read_json("prediction_summary")["rows"] == finished.row_count(
        "test"
    )
    selection = finished.read_json("selection")
    assert (selection["source"], selection["name"]) == ("fixed", "line")
    assert len(selection["candidates"]) == 2
    status = finished.read_json("shap_summary_status")
    assert (status["sample_size"], status["background_sample_size"]) == (25, 100)
    cleaned_count = finished.read_json("cleaning_report")["modeling"]["rows_after"]
    assert collect_sorted_rows(
        finished.table("feature_table_report"), "status", "rows"
    ) == [("uploaded", cleaned_count)]
    profiles = (
        data_stages.feature_store(finished, settings)
        .table("trip_features", 2)
        .attachments
    )
    assert [profiles.has(name) for name in ("statistics", "histograms")] == [
        True,
        False,
    ]


def test_features_exclude_label_and_leakage_columns(finished):
    leakage_columns = {
        "tip_amount",
        "total_amount",
        "payment_type",
        "vendorid",
        "trip_id",
        "record_no",
    }
    assert not leakage_columns & set(finished.read_json("features"))


def test_job_resumes_after_mid_stage_failure_without_loss_or_reprocessing(
    workspace, finished, settings, monkeypatch
):
    settings = settings.updated(feature_table={"use_for_training": False})
    original_publish = VersionedFolder.publish

    def fail_on_test_split(folder, manifest):
        if folder.root.endswith("/test"):
            raise InterruptedError
        return original_publish(folder, manifest)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "publish", fail_on_test_split)
        jobs.run_job(workspace, settings, "preparation")
    cleaned_path = workspace.path("clean_modeling")
    reused = jobs.run_job(workspace, settings, "preparation", resume=True)
    assert [stage for stage in reused if reused[stage]] == [
        "ingest_trips",
        "clean_trips",
    ]
    assert workspace.path("clean_modeling") == cleaned_path
    resumed_df, expected_df = (
        build_stage_inventory(ws, settings, reused) for ws in (workspace, finished)
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("job", "changes", "error", "message"),
    [
        ("coffee", {}, ValueError, "Unknown job"),
        ("training", {}, ValueError, "raw_folder"),
        ("prediction", {}, FileNotFoundError, "has not been written"),
        (
            "split_train_test",
            {"use_for_training": True},
            FileNotFoundError,
            "no feature table",
        ),
    ],
)
def test_raises_on_unknown_job_or_missing_inputs(
    workspace, job, changes, error, message
):
    with pytest.raises(error, match=message):
        jobs.run_job(workspace, Settings().updated(feature_table=changes), job)


def test_model_keeps_original_encoder_after_encoder_refit(finished, settings, caplog):
    jobs.run_job(finished, settings, "predict")
    assert "another encoder" not in caplog.text
    expected = collect_sorted_rows(
        finished.table("predictions"), "record_no", PREDICTION
    )
    earlier_cutoff_settings = settings.updated(splits={"validation_from": "2024-07-01"})
    for job in ("split_train_validation", "preprocess_train", "prediction"):
        jobs.run_job(finished, earlier_cutoff_settings, job)
    assert (
        collect_sorted_rows(finished.table("predictions"), "record_no", PREDICTION)
        == expected
    )


def test_predict_raises_when_batch_lacks_model_features(finished, settings):
    finished.write_table(
        "encoded_test", finished.table("encoded_test").select("record_no")
    )
    with pytest.raises(ValueError, match="None of the columns for the saved model"):
        jobs.run_job(finished, settings, "predict")


def test_preprocess_batch_raises_on_unknown_feature(finished, settings):
    finished.write_json("features", ["fare_amount", "moon_phase"])
    with pytest.raises(ValueError, match="moon_phase"):
        jobs.run_job(finished, settings, "preprocess_batch")


def test_feature_publishing_can_be_disabled_and_tolerates_profiling_errors(
    finished, settings, monkeypatch, tmp_path
):
    disabled_settings = Settings().updated(
        feature_table={"folder": str(tmp_path / "store")}
    )
    data_stages.publish_features(finished, disabled_settings)
    row_count = finished.row_count("clean_modeling")
    assert collect_sorted_rows(
        finished.table("feature_table_report"), "status", "rows"
    ) == [("skipped", row_count)]
    assert not (tmp_path / "store").exists()
    monkeypatch.setattr(data_stages, "correlation_table", None)
    data_stages.publish_features(finished, settings)
    assert data_stages.feature_store(finished, settings).read_all().count() == row_count


def test_model_without_explanations_clears_stale_reports(finished, settings):
    assert finished.row_count("feature_importance") == len(
        finished.read_json("features")
    )
    finished.write_json("selection", {"name": "mean", "features": ["fare_amount"]})
    jobs.run_job(finished, settings, "train_model")
    for report in ("feature_importance", "shap_summary"):
        assert finished.row_count(report) == 0
        assert "constant model" in finished.read_json(f"{report}_status")["skip_reason"]


def test_logged_run_keeps_model_when_name_is_reused(finished, settings):
    run_log = model_stages.get_run_log(finished, settings)
    run_ids = {}
    for strategy in ("mean", "median"):
        overrides = {
            "baselines": {"guess": {"type": "dummy", "params": {"strategy": strategy}}}
        }
        jobs.run_job(
            finished, settings.updated(experiments=overrides), "compare_baselines"
        )
        run_ids[strategy] = finished.table("baseline_comparison").first().run_id
    tips = finished.table("encoded_train").toPandas().tip_amount
    for strategy, run_id in run_ids.items():
        assert load_run_model(run_log, run_id).regressor.value == pytest.approx(
            tips.agg(strategy)
        )
    run_log.record(Run(tags={"stage": "note"}, run_id="bare"))
    for run_id, message in (
        ("bare", "without a model"),
        ("unheard of", "There is no run"),
    ):
        with pytest.raises(LookupError, match=message):
            load_run_model(run_log, run_id)


def test_study_feature_table_includes_column_metadata(finished, settings, small_dir):
    jobs.run_job(finished, settings, "publish_study_features")
    table = data_stages.feature_store(finished, settings).table("trip_features", 1)
    expected = brute_force.run_duckdb_query(small_dir, "prepare_study_features")
    assert collect_sorted_rows(table.read(), "record_no") == list(expected.record_no)
    assert all(field.metadata["comment"] for field in table.read().schema)
    assert table.definition().key == ["trip_id"]
    null_counts = expected.isna().sum()
    assert (
        table.attachments.read_json("null_counts")
        == null_counts[null_counts > 0].to_dict()
    )


def test_batch_and_streaming_responses_match(spark, finished, options, tmp_path):
    input_dir = str(tmp_path / "inbox")
    cli_options = options | {"workspace": finished.root}
    duplicate_requests = [(1, parse_datetime("2026-01-05"), '{"fare_amount": 30}')] * 2
    create_local_df(spark, duplicate_requests, SCHEMAS["tip_requests"]).write.parquet(
        input_dir
    )
    _run_cli(cli_options, "answer", input_dir)
    _run_cli(cli_options, "stream", "answers", "--inbox", input_dir, "--catch-up")
    [response] = collect_sorted_rows(finished.table("answers"))
    assert response[-1] == pytest.approx(6, abs=0.5)
    assert collect_sorted_rows(
        services.get_stream_folder(finished, "answers").rows()
    ) == [response]


def test_streaming_drift_alerts_match_batch_report(finished, options):
    cli_options = options | {"workspace": finished.root}
    _run_cli(
        cli_options,
        "stream",
        "drift_alerts",
        "--inbox",
        options["raw-folder"],
        "--catch-up",
    )
    columns = ("chunk_key", "column_name", "alert")
    batch_df = finished.table("drift_report").where("drift_method = 'univariate'")
    streamed_df = services.get_stream_folder(finished, "drift_alerts").report()
    assert collect_sorted_rows(streamed_df, *columns) == collect_sorted_rows(
        batch_df, *columns
    )


def test_streaming_cleaning_and_quality_match_batch_stages(finished, options):
    cli_options = options | {"workspace": finished.root}
    for name in ("clean_trips", "quality"):
        _run_cli(
            cli_options, "stream", name, "--inbox", options["raw-folder"], "--catch-up"
        )
    batch_df = finished.table("clean_holdout").drop("record_no", "trip_id")
    streamed_df = (
        services.get_stream_folder(finished, "clean_trips")
        .rows()
        .where("dataset = 'holdout'")
    )
    assert collect_sorted_rows(streamed_df, *batch_df.columns) == collect_sorted_rows(
        batch_df
    )
    columns = ("expectation_type", "column_name", "unexpected_count")
    report_df = (
        services.get_stream_folder(finished, "quality")
        .report()
        .where("dataset = 'modeling'")
    )
    expected_df = finished.table("quality_report_modeling").where("column_name <> ''")
    assert collect_sorted_rows(report_df, *columns) == collect_sorted_rows(
        expected_df, *columns
    )
