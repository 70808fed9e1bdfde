import csv
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparison import collect_sorted_rows
from tests.made_up import parse_datetime, make_trips_df
from tipforge.cluster.bounded import create_local_df
from tipforge.operators.ingest import get_latest_zones
from tipforge.schema import RAW_TRIP_FIELDS
from tipforge.sources.tables import SCHEMAS
from tipforge.sources.versions import VersionedFolder
from tipforge.sources.workspace import SINGLE_FILE_ROWS, Workspace
from tipforge.sources.zone_lookup import read_zone_lines, write_zone_lines


@pytest.fixture
def raw(tmp_path) -> Path:
    """Return a raw data path that contains a year and characters that need URI escaping."""
    return tmp_path / "backup 2019+é%41" / "raw"


def _write(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_zone_names_with_special_characters_round_trip_through_csv(
    spark, tmp_path, many_partitions
):
    names = [" padded ", "a,b", 'say "hi"', '"', "back\\", '\\"']
    names += ["a\nb", "a\r\nb", "a\rb", "#x", "é", "n/a"]
    lines = [(n, n, "N/A", name, "") for n, name in enumerate(names)]
    lines += [(-1, 0, "replaced", "replaced", "replaced"), (99, None, "x", "x", "x")]
    write_zone_lines(
        create_local_df(spark, lines, SCHEMAS["zones"]), str(tmp_path / "zones")
    )
    zones_df = get_latest_zones(read_zone_lines(spark, str(tmp_path / "zones")))
    assert collect_sorted_rows(zones_df) == [
        (n, None, name, None) for n, name in enumerate(names)
    ]


def test_zone_lookup_handles_crlf_and_different_headers(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b'"ID","Borough","Zone","Service"\r\n1,"A","x","y"\r\n1,"B","x",z\r\n'
    )
    assert collect_sorted_rows(get_latest_zones(read_zone_lines(spark, str(path)))) == [
        (1, "B", "x", "z")
    ]


def test_failed_write_preserves_previous_version(spark, workspace):
    with pytest.raises(FileNotFoundError, match="has not been written"):
        workspace.table("numbers")
    workspace.write_table("numbers", spark.range(5))
    workspace.write_table("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        workspace.write_table(
            "numbers", spark.range(9).filter("assert_true(id < 8) IS NULL")
        )
    assert collect_sorted_rows(workspace.table("numbers")) == [0, 1]
    assert workspace.row_count("numbers") == 2
    unused_paths = workspace.unused_paths("numbers")
    assert len(unused_paths) == 2 and workspace.path("numbers") not in unused_paths


def test_workspace_prunes_only_its_own_superseded_versions(spark, workspace):
    workspace.write_json("note", "of an earlier run")
    previous_run_path = workspace.path("note")
    pruning_workspace = Workspace(spark, workspace.root, 2)
    written_paths = []
    for i in range(4):
        pruning_workspace.write_json("note", i)
        written_paths.append(pruning_workspace.path("note"))
    assert [Path(path).exists() for path in (previous_run_path, *written_paths)] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert workspace.read_json("note") == 3


def test_write_split_creates_one_table_per_value(spark, workspace):
    df = spark.range(10).selectExpr("id", "get(array('a/b', 'c'), int(id % 4)) AS k")
    workspace.write_split(df, "k", {"a/b": "first", "c": "second", "absent": "third"})
    table_names = ("first", "second", "third")
    assert [collect_sorted_rows(workspace.table(name)) for name in table_names] == [
        [0, 4, 8],
        [1, 5, 9],
        [],
    ]
    assert list(map(workspace.row_count, table_names)) == [3, 3, 0]
    assert sorted(path.name for path in Path(workspace.root).iterdir()) == list(
        table_names
    )


def test_publish_increments_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest() is None
    assert [folder.publish({"n": n}) for n in range(1, 12)] == list(range(1, 12))
    assert folder.latest() == folder.history()[-1] == {"n": 11}


def test_empty_table_preserves_schema(spark, workspace):
    workspace.write_table("none", make_trips_df(spark, []))
    assert dict(workspace.table("none").dtypes) == RAW_TRIP_FIELDS
    assert workspace.row_count("none") == 0


def test_small_report_is_written_as_single_sorted_csv(spark, workspace):
    rows = [(2, "a, b", parse_datetime("2026-01-31 23:59:59.999999")), (1, None, None)]
    workspace.write_report(
        "report", create_local_df(spark, rows, "n int, t string, at timestamp_ntz"), "n"
    )
    [path] = Path(workspace.path("report"), "csv").glob("*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["n", "t", "at"],
        ["1", "", ""],
        ["2", "a, b", "2026-01-31 23:59:59.999999"],
    ]


def test_large_report_is_sorted_across_files(spark, workspace, many_partitions):
    workspace.write_report("long", spark.range(SINGLE_FILE_ROWS, -1, -1), "id")
    paths = sorted(Path(workspace.path("long"), "csv").glob("*.csv"))
    ids = [int(line) for path in paths for line in path.read_text().splitlines()[1:]]
    assert len(paths) > 1 and ids == list(range(SINGLE_FILE_ROWS + 1))
