import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests import made_up
from tipforge.cluster import files, joins
from tipforge.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry, to mimic a cluster, and a time zone with DST."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, which contains about 30,000 trips."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    """Create a data directory with a few synthetic trips, edge cases and a small deployed forest."""
    data_dir = tmp_path_factory.mktemp("tables")
    made_up.write_data_folder(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "workspace")


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so that, as with large tables, only hints trigger one."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep all partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(monkeypatch, no_automatic_broadcast, many_partitions):
    """Force lookups to use salted shuffle joins over many partitions, as large tables would."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


@pytest.fixture
def open_files(spark, monkeypatch) -> list[int]:
    """Record the per-task concurrent writer limit of each partitioned write. At 0, Spark sorts."""
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        if any("=" in entry.name for entry in files.list_folder(spark, path)):
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return writer_limits
