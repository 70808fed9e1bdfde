import datetime
import gzip
import hashlib
import uuid
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tipforge.cluster.bounded import create_local_df
from tipforge.llm.archive import Archive
from tipforge.llm.warc import read_warc_files, write_warc_files

SCHEMA = "page_id long, url string, html string"

# The injected WARC header lines are synthetic test data.
PAGES = [
    (7, "http://a/1", "é" * 50),
    (3, "http://a/2\r\nWARC-Type: forged", "é" * 50),
    (None, None, "é" * 50),
    (4, "http://b/1", "x" * 99),
    (5, "http://b/2", "x" * 99),
    (8, "http://c", None),
    (9, "http://c", ""),
    (10, "http://d", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"),
    *[(11, "http://e", generate_text(0, 200_000))] * 2,
    *((n, f"http://hot/{n}", "<p>Not found</p>" * 9) for n in range(100, 400)),
]


def _parse_warc_record(record: bytes) -> tuple[dict, bytes]:
    """Return a record's header fields and payload, validating its version and Content-Length."""
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4].partition(b"\r\n\r\n")[2]


def _record(warc_type: str, block: bytes, *extra_headers: str) -> bytes:
    header = [
        "WARC/1.0",
        f"warc-type: {warc_type}",
        *extra_headers,
        f"CONTENT-LENGTH:  {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_conflicting_columns(create_local_df(spark, PAGES, SCHEMA))
    archive_dir = tmp_path_factory.mktemp("archive") / "pages of 100% it's"
    captured_at = datetime.datetime(2030, 1, 2, 12, tzinfo=datetime.UTC)
    return Archive.of_pages(pages_df, str(archive_dir), captured_at=captured_at)


def test_every_page_is_returned_as_valid_warc_record(archive):
    rows = archive.records().collect()
    assert sorted((row.page_id or 0, row.payload) for row in rows) == sorted(
        (page_id or 0, (html or "").encode()) for page_id, _, html in PAGES
    )
    records_by_id = {
        _parse_warc_record(row.record)[0]["WARC-Record-ID"]: row for row in rows
    }
    assert len(
        {uuid.UUID(record_id.strip("<>")) for record_id in records_by_id}
    ) == len(PAGES)
    revisits = []
    for row in rows:
        fields, payload = _parse_warc_record(row.record)
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha256:{hashlib.sha256(row.payload).hexdigest()}"
        )
        assert fields["WARC-Date"] == "2030-01-02T12:00:00Z"
        assert payload == {"response": row.payload, "revisit": b""}[fields["WARC-Type"]]
        if fields["WARC-Type"] == "revisit":
            revisits.append(
                (row.page_id or 0, records_by_id[fields["WARC-Refers-To"]].page_id)
            )
    assert sorted(revisits) == [
        (0, 3),
        (7, 3),
        (11, 11),
        *((n, 100) for n in range(101, 400)),
    ]


def test_payloads_are_deduplicated_and_read_without_shuffle(
    spark, archive, nothing_is_small
):
    stored_payloads = pq.read_table(f"{archive.path}/payloads")["payload"].to_pylist()
    assert sorted(stored_payloads) == sorted(
        {(html or "").encode() for _, _, html in PAGES}
    )
    records_df = archive.records()
    assert (
        "Bucketed: true" in get_physical_plan(records_df)
        and not spark.catalog.listTables()
    )
    hot_key_df = records_df.selectExpr(
        "page_id", "spark_partition_id() AS task"
    ).filter("page_id >= 100")
    assert len(set(collect_sorted_rows(hot_key_df, "task"))) > 2


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, archive, tmp_path, compression):
    write_warc_files(archive.records(), str(tmp_path / "files"), 50, compression)
    reloaded = Archive.of_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "2")
    )
    assert collect_sorted_rows(
        reloaded.records(), "record", "payload"
    ) == collect_sorted_rows(archive.records(), "record", "payload")


def test_each_record_is_exported_as_separate_gzip_member(spark, tmp_path):
    blocks = [bytes(range(256)), b"", b"long" * (5 << 20), b"twice", b"twice"]
    records = [_record("resource", block) for block in blocks]
    df = create_local_df(spark, zip([None, b"", *records]), "record binary").coalesce(1)
    write_warc_files(df, str(tmp_path / "files"))
    (file,) = (tmp_path / "files").glob("*.warc.gz")
    members, remaining = [], file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert members == [*records[:3], b"", *records[3:]]
    assert read_warc_files(spark, str(file)).count() == len(records)


def test_empty_export_is_readable_and_not_overwritten(spark, tmp_path):
    empty_df = create_local_df(spark, [], "record binary")
    path = str(tmp_path / "files")
    write_warc_files(empty_df, path)
    assert read_warc_files(spark, path).isEmpty()
    with pytest.raises(PySparkException, match="already exists"):
        write_warc_files(empty_df, path)
    with pytest.raises(ValueError, match="compression must be"):
        write_warc_files(empty_df, str(tmp_path / "other"), compression="lz4")


def test_third_party_warc_is_reconstructed_byte_for_byte(spark, tmp_path):
    content_type = "Content-Type: application/http;msgtype=response"
    image = bytes(range(256))
    records = [
        _record("warcinfo", b"software: test\r\n\r\nmore"),
        *[_record("response", b"HTTP/1.0 200 OK\nX: \xff\n\n" + image, content_type)]
        * 2,
        _record("resource", image, "X-Note: folded", " over two lines"),
        _record("revisit", b"", "WARC-Payload-Digest: sha1:ELSEWHERE"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    imported = Archive.of_records(
        read_warc_files(spark, f"{tmp_path}/*.warc*"), str(tmp_path / "a")
    )
    rebuilt = collect_sorted_rows(imported.records(), "position", "record", "payload")
    assert [record for _, record, _ in rebuilt] == records
    assert [payload for _, _, payload in rebuilt[1:]] == [image, image, image, None]


def test_truncated_record_and_corrupt_payload_raise(spark, tmp_path):
    # The files are deliberately corrupted for this test.
    (tmp_path / "cut.warc").write_bytes(_record("resource", b"abcdef")[:-6])
    with pytest.raises(
        PySparkException, match="cut.warc has a record that does not end"
    ):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()
    page_archive = Archive.of_pages(
        create_local_df(spark, PAGES[:1], SCHEMA), str(tmp_path / "archive")
    )
    (part_file,) = (tmp_path / "archive" / "payloads").glob("*.parquet")
    pq.write_table(
        pq.read_table(part_file).set_column(1, "payload", pa.array([b"other"])),
        part_file,
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(PySparkException, match="missing or damaged"):
        page_archive.records().collect()


def test_empty_archive_is_readable_and_not_overwritten(spark, tmp_path):
    assert (
        Archive.of_pages(create_local_df(spark, [], SCHEMA), str(tmp_path))
        .records()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        Archive.of_pages(create_local_df(spark, PAGES[:1], SCHEMA), str(tmp_path))
