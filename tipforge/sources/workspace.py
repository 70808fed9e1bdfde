"""Storage for the named outputs of a run: tables, reports, JSON documents and saved models."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster import files
from tipforge.cluster.threads import map_concurrently
from tipforge.cluster.writes import write_partitioned
from tipforge.functions.sql_text import literals, quoted
from tipforge.sources.versions import (
    VersionedFolder,
    generate_unique_name,
    read_parquet,
)

# RFC 4180 quoting. Preserves leading and trailing whitespace, line breaks and microseconds.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Reports above this row count use a distributed sort and are written as multiple CSV files.
SINGLE_FILE_ROWS = 100_000


class Workspace:
    """A folder of named, versioned outputs. Rewriting an output replaces it for subsequent reads.

    ``keep_versions`` limits how many of the versions written by this instance are retained per
    output. Versions from earlier runs are never deleted; ``unused_paths`` lists the stale ones.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least the current version must be kept.")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.keep_versions = keep_versions
        self._written: dict[str, list[str]] = defaultdict(list)

    def write_table(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Write a DataFrame as Parquet, with ``notes`` as metadata, and return the stored table."""
        with self._new_version(name) as (folder, manifest):
            manifest["notes"] = notes
            return _write_parquet(df, f"{folder}/parquet", manifest)

    def write_split(
        self, df: DataFrame, column: str, table_names: Mapping[Any, str]
    ) -> None:
        """Partition by ``column`` in one pass, writing one table per value in ``table_names``."""
        index_expr = f"array_position(array({literals(table_names)}), {quoted(column)})"
        indexed_df = df.withColumn(column, F.expr(index_expr)).filter(
            F.col(quoted(column)) > 0
        )
        indices = range(1, len(table_names) + 1)
        observation = Observation()
        counts = (F.count_if(F.col(quoted(column)) == n).alias(str(n)) for n in indices)
        staging_dir = f"{self.root}/_{generate_unique_name()}"
        write_partitioned(indexed_df.observe(observation, *counts), staging_dir, column)
        for index, name in zip(indices, table_names.values(), strict=True):
            if row_count := observation.get[str(index)]:
                with self._new_version(name) as (folder, manifest):
                    files.rename(
                        self.spark,
                        f"{staging_dir}/{column}={index}",
                        f"{folder}/parquet",
                    )
                    manifest.update(
                        rows=row_count, schema=df.drop(column).schema.jsonValue()
                    )
            else:
                self.write_table(name, df.drop(column).limit(0))
        files.remove(self.spark, staging_dir)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def write_report(self, name: str, df: DataFrame, *order_by: str) -> DataFrame:
        """Write a DataFrame as a Parquet table and as human-readable CSV sorted by ``order_by``."""
        with self._new_version(name) as (folder, manifest):
            stored_df = _write_parquet(df, f"{folder}/parquet", manifest)
            csv_df = (
                stored_df.coalesce(1)
                if manifest["rows"] <= SINGLE_FILE_ROWS
                else stored_df
            )
            if order_by:
                csv_df = csv_df.orderBy(*order_by)
            csv_df.write.options(**CSV_OPTIONS).csv(f"{folder}/csv")
            return stored_df

    def write_json(self, name: str, document: Any) -> None:
        with self.replacing(name) as folder:
            files.write_json(self.spark, f"{folder}/document.json", document)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a new folder path and publish it as the output ``name`` if the block succeeds."""
        with self._new_version(name) as (folder, _):
            yield folder

    def has(self, name: str) -> bool:
        return self._versions(name).latest_number() > 0

    def path(self, name: str) -> str:
        """Return the path to the current version of an output."""
        return f"{self.root}/{name}/{self._manifest(name)['folder']}"

    def unused_paths(self, name: str) -> list[str]:
        """List the paths of an output's superseded versions and incomplete writes."""
        in_use = ("versions", self._manifest(name)["folder"])
        entries = files.list_folder(self.spark, f"{self.root}/{name}")
        return [
            f"{self.root}/{name}/{entry.name}"
            for entry in entries
            if entry.name not in in_use
        ]

    def table(self, name: str) -> DataFrame:
        manifest = self._manifest(name)
        path = f"{self.root}/{name}/{manifest['folder']}/parquet"
        return read_parquet(self.spark, manifest["schema"], path)

    def row_count(self, name: str) -> int:
        """Return the table's row count as recorded at write time."""
        return self._manifest(name)["rows"]

    def notes(self, name: str) -> dict:
        """The notes that a table was written with; none if it has not been written."""
        return (self._versions(name).latest() or {}).get("notes", {})

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, f"{self.path(name)}/document.json")

    @contextmanager
    def _new_version(self, name: str) -> Iterator[tuple[str, dict]]:
        manifest = {"folder": generate_unique_name()}
        folder = f"{self.root}/{name}/{manifest['folder']}"
        written_paths = self._written[name]
        yield folder, manifest
        self._versions(name).publish(manifest)
        if self.keep_versions is not None:
            written_paths.append(folder)
            while len(written_paths) > self.keep_versions:
                files.remove(self.spark, written_paths.pop(0))

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def _manifest(self, name: str) -> dict:
        manifest = self._versions(name).latest()
        if manifest is None:
            raise FileNotFoundError(
                f"'{name}' has not been written to {self.root} yet."
            )
        return manifest


def _write_parquet(df: DataFrame, path: str, manifest: dict) -> DataFrame:
    observation = Observation()
    df.observe(observation, F.expr("count(*) AS rows")).write.parquet(path)
    manifest.update(rows=observation.get["rows"], schema=df.schema.jsonValue())
    return read_parquet(df.sparkSession, manifest["schema"], path)
