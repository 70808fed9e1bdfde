"""Directory listing and small-file I/O through Spark's configured Hadoop file system."""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    name: str
    is_folder: bool


def get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, independent of the working directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_file_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an escaped URI with its scheme, matching how Spark reports file names."""
    return resolve_hadoop_path(spark, qualify_path(spark, path))[1].toUri().toString()


def list_folder(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List entries by name, skipping those Spark treats as hidden. A missing folder has none."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        DirectoryEntry(s.getPath().getName(), s.isDirectory())
        for s in fs.listStatus(hadoop_path)
    )
    return sorted(entry for entry in entries if not entry.name.startswith((".", "_")))


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a fully written file or folder to ``destination``, which must not already exist."""
    fs, destination_path = resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.exists(destination_path.getParent()):
        fs.mkdirs(destination_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"Could not rename {source} to {destination}.")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on uniquely named folders created by this process."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
    write_bytes(spark, path, f"{text}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_parquet_schema(spark: SparkSession, path: str) -> str | None:
    """Read the schema string from the footer of a Parquet file, or of one part file in a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile() and not status.getPath().getName().startswith((".", "_")):
            reader = get_java_class(
                spark, "org.apache.parquet.hadoop.ParquetFileReader"
            )
            footer = reader.readFooter(spark._jsc.hadoopConfiguration(), status)
            return footer.getFileMetaData().getSchema().toString()
    return None
