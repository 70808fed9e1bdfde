"""Atomic, versioned output replacement that never deletes data or exposes partial writes."""

import bisect
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tipforge.cluster import files


class VersionedFolder:
    """A folder where each version is written to a new subfolder, then committed by a numbered manifest.

    A job that fails midway leaves an orphaned subfolder, and readers continue to see the previous
    version. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Version numbers are contiguous, so an exponential search avoids listing a long history.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def manifest(self, version: int) -> dict:
        return files.read_json(self.spark, self._manifest_path(version))

    def latest(self) -> dict | None:
        version = self.latest_number()
        return self.manifest(version) if version else None

    def history(self) -> list[dict]:
        return [
            self.manifest(version) for version in range(1, self.latest_number() + 1)
        ]

    def publish(self, manifest: dict) -> int:
        """Commit ``manifest`` as the latest version and return its 1-based version number."""
        version = self.latest_number() + 1
        files.write_json(self.spark, self._manifest_path(version), manifest)
        return version

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.json"


def generate_unique_name() -> str:
    """Generate a unique subfolder name that will not collide with earlier write attempts."""
    return f"data-{uuid.uuid4().hex}"


def read_parquet(spark: SparkSession, schema_json: dict, *paths: str) -> DataFrame:
    """Read Parquet folders with the schema recorded in their manifest."""
    schema = StructType.fromJson(schema_json)
    return spark.read.schema(schema).parquet(*paths)
