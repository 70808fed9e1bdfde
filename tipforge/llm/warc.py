"""Read and write WARC files (ISO 28500), with column expressions for record headers.

A record is represented as two binary columns. ``head`` holds the exact bytes before the payload:
the WARC header and any HTTP header. A full record is ``head`` + ``payload`` + ``RECORD_END``.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster.files import list_folder, rename
from tipforge.cluster.tasks import ship_package
from tipforge.llm.texts import configure_workers

RECORD_END = "\r\n\r\n"

_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_GZIP_LEVEL = 6

# Number of bytes a read task buffers before emitting a batch of records.
_BATCH_BYTES = 8 << 20

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:\s*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:\s*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def build_record_header(
    fields: Mapping[str, Column], http_header: Column, payload_bytes: Column
) -> Column:
    """Build the WARC and HTTP headers of an HTTP response record. Null fields are omitted."""
    fields = {
        **fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + payload_bytes.cast("long"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), _escape_line_breaks(value))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(header, F.lit("\r\n\r\n"), http_header).cast("binary")


def extract_header_field(head: Column, name: str) -> Column:
    """Extract the first value of a WARC header field (case-insensitive), or null if missing."""
    header = F.substring_index(F.make_valid_utf8(head.cast("string")), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r]*)", 1), F.lit("")
    )


def write_warc_files(
    records: DataFrame,
    path: str,
    records_per_file: int = 10_000,
    compression: str = "gzip",
) -> None:
    """Write the ``record`` column as WARC files to a new directory on any file system.

    With ``gzip``, files are named ``*.warc.gz`` and each record is a separate gzip member, which
    allows indexed random access. With ``none``, they are named ``*.warc``. Null and empty values
    are skipped, duplicates are preserved, and input without records produces an empty file.
    """
    if compression not in _SUFFIXES:
        raise ValueError(f"compression must be one of {list(_SUFFIXES)}.")
    spark = records.sparkSession
    record_bytes = F.col("record")
    terminator = RECORD_END
    if compression == "gzip":
        configure_workers(spark)
        record_bytes = F.arrow_udf(_compress_records, "binary")(record_bytes)
        terminator = "\0"

    # Spark's text writer passes bytes through unchanged and commits each task's files only once.
    # It always appends a line separator, so strip each record's terminator and use it as lineSep.
    bytes_df = records.filter(F.octet_length("record") > 0).select(
        record_bytes.alias("bytes")
    )
    lines_df = bytes_df.selectExpr(
        f"string(substring(bytes, 1, octet_length(bytes) - {len(terminator)}))"
    )
    writer = lines_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="none", lineSep=terminator)
    for name, _ in list_folder(spark, path):
        stem = name.removesuffix(".txt")
        rename(spark, f"{path}/{name}", f"{path}/{stem}{_SUFFIXES[compression]}")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC records as ``file``, ``position``, ``head`` and ``payload``.

    A task holds a whole raw file in memory and decompresses it one record at a time. Empty files
    yield no records. A truncated or malformed file raises an error that includes its path.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                rows, buffered_bytes = [], 0
                for position, (head, payload) in enumerate(
                    _parse_records(content.as_py(), file_path)
                ):
                    rows.append(
                        dict(
                            file=file_path,
                            position=position,
                            head=head,
                            payload=payload,
                        )
                    )
                    buffered_bytes += len(head) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    ship_package(spark)
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        parse_files, "file string, position long, head binary, payload binary"
    )


def _escape_line_breaks(value: Column) -> Column:
    """Percent-encode line breaks so a value cannot terminate its header field or inject another."""
    text = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
    return F.replace(text, F.lit("\n"), F.lit("%0A"))


def _compress_records(records: pa.Array) -> pa.Array:
    """Gzip each record, ensuring that the result ends in a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. That byte can be
    nonzero for records of 16 MB or more, in which case an empty member is appended.
    """
    members = (
        gzip.compress(record.as_py(), _GZIP_LEVEL, mtime=0) for record in records
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [member + empty_member if member[-1] else member for member in members],
        pa.binary(),
    )


def _parse_records(content: bytes, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version_line := stream.readline():
        lines = [version_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not version_line.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{file_path} has a record without a WARC version or a length."
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{file_path} has a record that does not end where its length says."
            )
        payload_start = (
            _BLANK_LINE_PATTERN.search(block).end()
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else 0
        )
        yield header + block[:payload_start], block[payload_start:]
