"""A content-addressed archive of WARC records.

Payloads are deduplicated and keyed by SHA-256 digest. Record headers are stored verbatim in a
separate table, and joining on the digest reconstructs the original records. Payloads are bucketed
by digest, so they are shuffled once on write and never on read.
"""

import contextlib
import datetime
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster import files
from tipforge.cluster.bounded import create_local_df
from tipforge.cluster.joins import skew_aware_join, get_shuffle_partitions
from tipforge.cluster.scratch import discard, materialize
from tipforge.llm.rows import ensure_row_addresses, carried, column, unpacked
from tipforge.llm.warc import RECORD_END, extract_header_field, build_record_header

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class Archive:
    """A directory with ``heads`` and ``payloads`` tables, plus a manifest that is written last."""

    spark: SparkSession
    path: str

    @classmethod
    def of_records(
        cls, records: DataFrame, path: str, carry: Sequence[str] = ("file", "position")
    ) -> "Archive":
        """Archive records with ``head`` and ``payload`` columns, as read by ``read_warc_files``.

        Null headers and payloads are treated as empty, and duplicate records are preserved. A
        revisit record is linked to the payload it references by hex SHA-256 digest, provided that
        payload is also in the archive.
        """
        df, _ = ensure_row_addresses(records)
        header = _to_binary("head")
        payload = _to_binary("payload")
        ref_digest = F.lower(extract_header_field(header, "WARC-Payload-Digest"))
        ref_digest = F.regexp_extract(
            F.coalesce(ref_digest, F.lit("")), "^sha-?256:([0-9a-f]{64})$", 1
        )
        is_revisit = extract_header_field(header, "WARC-Type").eqNullSafe("revisit")
        is_inline = ~is_revisit | (F.octet_length(payload) > 0)
        headers = df.select(
            carried(carry),
            header.alias("head"),
            F.when(is_inline, F.sha2(payload, 256))
            .otherwise(ref_digest)
            .alias("digest"),
            is_inline.alias("is_inline"),
        )
        return cls(records.sparkSession, path)._write(
            headers, df.select(payload.alias("payload"))
        )

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 100,
        captured_at: datetime.datetime | None = None,
        id: str = "page_id",
        url: str = "url",
        html: str = "html",
    ) -> "Archive":
        """Archive one record per page, with its UTF-8 HTML as payload. ``id`` is passed through.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id gets
        a response record and the rest get revisit records. The ids are stored in the ``Page-ID``
        and ``Refers-To-Page-ID`` header fields. ``captured_at`` defaults to the current time.

        Null HTML is treated as empty, and a null URL becomes ``about:blank``. A null id is omitted
        from the header and sorts last. Duplicate rows each get a record; ties for the response
        record go to the lowest row address. Other columns are ignored, and empty input produces an
        empty archive.
        """
        df, address = ensure_row_addresses(pages)
        payload = _to_binary(html)
        page = F.struct(
            F.isnull(column(id)).alias("no_id"),
            column(id).alias("id"),
            address,
            F.coalesce(column(url), F.lit("about:blank")).alias("url"),
        )
        page_digests = materialize(
            df.select(
                carried([id]),
                page.alias("page"),
                F.sha2(payload, 256).alias("digest"),
                F.octet_length(payload).alias("size"),
            )
        )
        duplicates = materialize(
            page_digests.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page").alias("first"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        joined = skew_aware_join(
            page_digests,
            duplicates,
            "digest",
            weight="copies",
            spread="page",
            how="left",
        )
        joined = joined.withColumn("original", F.nullif("first", "page"))
        capture_time = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
        headers = joined.select(
            "carried",
            _build_record_header(capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")).alias(
                "head"
            ),
            "digest",
            F.isnull("original").alias("is_inline"),
        )
        payloads = df.select(payload.alias("payload"))
        archive = cls(pages.sparkSession, path)._write(headers, payloads)
        discard(page_digests)
        discard(duplicates)
        return archive

    def records(self) -> DataFrame:
        """Return the passthrough columns, ``head``, full ``payload`` and original ``record``.

        A revisit record gets the payload it references, or null if that is not in the archive.
        Reading a payload that is missing or no longer matches its digest raises an error.
        """
        manifest = files.read_json(self.spark, f"{self.path}/manifest.json")
        headers = self.spark.read.parquet(f"{self.path}/heads")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (digest string, payload binary) USING parquet"
                f" CLUSTERED BY (digest) INTO {int(manifest['buckets'])} BUCKETS LOCATION :folder",
                {"folder": self._payload_folder},
            )
            payloads = self.spark.table(name)

        # Join hot digests separately, since all their records would land in one bucket, causing skew.
        is_hot = F.col("digest").isin(list(manifest["hot"]))
        joined = headers.filter(~is_hot).join(
            payloads.filter(~is_hot).hint("merge"), "digest", "left"
        )
        if manifest["hot"]:
            hot_counts = create_local_df(
                self.spark, manifest["hot"].items(), "digest string, uses long"
            )
            hot_payloads = materialize(
                hot_counts.join(payloads.filter(is_hot).hint("merge"), "digest", "left")
            )
            hot_records = skew_aware_join(
                headers.filter(is_hot),
                hot_payloads,
                "digest",
                weight="uses",
                spread="head",
            )
            joined = joined.unionByName(hot_records.drop("uses"))

        is_valid = F.expr(
            "if(payload IS NULL, NOT is_inline, sha2(payload, 256) = digest)"
        )
        error_message = F.concat(
            F.lit("The archive's payload is missing or damaged: "), "digest"
        )
        payload = F.when(is_valid, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        body = F.when(F.col("is_inline"), payload).otherwise(F.lit(b""))
        record = F.concat("head", body, F.lit(RECORD_END.encode()))
        return unpacked(
            joined, {"head": F.col("head"), "payload": payload, "record": record}
        )

    def _write(self, headers: DataFrame, payloads: DataFrame) -> "Archive":
        if files.list_folder(self.spark, self.path):
            raise FileExistsError(self.path)
        num_buckets = get_shuffle_partitions(self.spark)
        # Guard against digest collisions: deduplicate only if a second, independent hash also matches.
        deduplicated = payloads.groupBy(F.sha2("payload", 256).alias("digest")).agg(
            F.first("payload").alias("payload"),
            (F.min(F.xxhash64("payload")) == F.max(F.xxhash64("payload"))).alias(
                "are_equal"
            ),
        )
        collision_error = F.raise_error(
            F.concat(F.lit("Different payloads have the digest "), "digest")
        )
        verified = (
            F.when(F.col("are_equal"), F.col("payload"))
            .otherwise(collision_error)
            .alias("payload")
        )
        with self._table_name() as name:
            deduplicated.select("digest", verified).write.bucketBy(
                num_buckets, "digest"
            ).saveAsTable(
                name, "parquet", compression="zstd", path=self._payload_folder
            )

        headers.write.parquet(f"{self.path}/heads", compression="zstd")
        stored_headers = self.spark.read.schema(headers.schema).parquet(
            f"{self.path}/heads"
        )
        # Fewer than num_buckets digests can exceed the mean bucket size, so the collect is bounded.
        hot_threshold = max(stored_headers.count() / num_buckets, 1)
        hot_counts = dict(
            stored_headers.groupBy("digest")
            .count()
            .filter(F.col("count") > hot_threshold)
            .collect()
        )
        files.write_json(
            self.spark,
            f"{self.path}/manifest.json",
            {"buckets": num_buckets, "hot": hot_counts},
        )
        return self

    @property
    def _payload_folder(self) -> str:
        return files.qualify_path(self.spark, f"{self.path}/payloads")

    @contextlib.contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        """
        name = f"tipforge_payloads_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _to_binary(name: str) -> Column:
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def _build_record_header(date: str) -> Column:
    """Build the header for ``page``: a revisit of ``original``, or a response if that is null."""
    page, original = F.col("page"), F.col("original")
    is_revisit = original.isNotNull()
    archive_id = F.lit(uuid.uuid4().hex)

    def build_record_id(page_struct: Column) -> Column:
        """Build a name-based UUID, so that revisit records and task retries derive the same ID."""
        hex_digest = F.md5(F.concat(archive_id, page_struct["address"].cast("string")))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": page["id"],
        "Refers-To-Page-ID": original["id"],
    }
    inline_size = F.when(is_revisit, 0).otherwise(F.col("size"))
    return build_record_header(
        fields, F.format_string(_HTTP_HEADER, "size"), inline_size
    )
