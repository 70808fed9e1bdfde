"""Row count reconciliation per stage, to verify that a restart lost or duplicated no trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literal
from tipforge.operators.columns import union_by_name
from tipforge.operators.splits import TEST, TRAIN, TRAIN_PERIOD, VALIDATION
from tipforge.plans.data_stages import clean_table_name, staged_table_name
from tipforge.plans.model_stages import encoded_table_name
from tipforge.plans.settings import Settings
from tipforge.schema import RECORD_NO
from tipforge.sources.workspace import Workspace


def build_stage_inventory(
    workspace: Workspace, settings: Settings, reused_by_stage: Mapping[str, bool]
) -> DataFrame:
    """Return row counts and key ranges for each stage of a finished job that writes trip tables.

    Each row aggregates all of a stage's tables. ``reused_by_stage`` is the result of ``run_job``.
    """
    tables_by_stage = {
        "ingest_trips": [staged_table_name(dataset) for dataset in settings.years],
        "clean_trips": [clean_table_name(dataset) for dataset in settings.years],
        "split_train_test": [TRAIN_PERIOD, TEST],
        "split_train_validation": [TRAIN, VALIDATION],
        "preprocess_train": [encoded_table_name(TRAIN), encoded_table_name(VALIDATION)],
        "preprocess_batch": [encoded_table_name(TEST)],
    }
    records = union_by_name(
        workspace.table(table).selectExpr(
            f"{literal(stage)} AS stage", f"{literal(was_reused)} AS reused", RECORD_NO
        )
        for stage, was_reused in reused_by_stage.items()
        for table in tables_by_stage.get(stage, ())
    )
    return records.groupBy("stage", "reused").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {RECORD_NO}) AS distinct_records"),
        F.expr(f"min({RECORD_NO}) AS min_record_no"),
        F.expr(f"max({RECORD_NO}) AS max_record_no"),
    )
