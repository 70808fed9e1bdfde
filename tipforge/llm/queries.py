"""Queries that apply each corpus operator to a full table. All take ``(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster.scratch import new_scratch_path
from tipforge.llm import recipe
from tipforge.llm.archive import Archive
from tipforge.llm.decontamination import find_contamination
from tipforge.llm.language_id import LanguageClassifier
from tipforge.llm.language_models import score_texts
from tipforge.llm.licenses import find_license_matches
from tipforge.llm.main_text import MainTextExtractor
from tipforge.llm.page_layouts import generate_labelled_pages
from tipforge.llm.quality_rules import QUALITY_METRICS, evaluate_document_quality
from tipforge.llm.sharding import shuffle_into_shards
from tipforge.llm.simhash import find_near_duplicate_groups
from tipforge.llm.warc import extract_header_field
from tipforge.sources.tables import read_table

# DuckDB reference query over ``pages`` that gives the expected output of ``archived_pages``.
PAGE_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *,
        if(strlen(payload) < 100, page_id, min(page_id) OVER (PARTITION BY payload)) AS original
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extractor = MainTextExtractor.fit(generate_labelled_pages(spark))
    pages = extractor.extract(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its position."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    classifier = LanguageClassifier.fit(documents.filter(~is_held_out))
    prediction = classifier.predict(F.col("text")).alias("found")
    return documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction
    ).selectExpr("doc_id", "held_out", "found.language AS lang_pred", "found.score")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document and host filters."""
    quality_df = evaluate_document_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return quality_df.select(
        "doc_id",
        *QUALITY_METRICS,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice or text. Documents with no match get one row of nulls."""
    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", F.inline_outer(find_license_matches(F.col("text")))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    sampled_df = recipe.apply_default_mixture(read_table(spark, data_dir, "documents"))
    return sampled_df.select("doc_id", *recipe.MIXTURE.levels, "epoch", "n_tokens")


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and context tree models.

    A fifth of the documents are held out from training.
    """
    is_held_out = _assign_fold(5) == 1
    return score_texts(read_table(spark, data_dir, "documents"), ~is_held_out).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_log10").alias("base_score"),
        (-F.col("code_bits") * F.log10(F.lit(2))).alias("score"),
        "bits_per_byte",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the records back and return their metadata."""
    pages = read_table(spark, data_dir, "pages")
    records_df = Archive.of_pages(pages, new_scratch_path(spark, "archive")).records()
    header = F.col("head")
    id_type = pages.schema["page_id"].dataType
    return records_df.select(
        extract_header_field(header, "Page-ID").cast(id_type).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        extract_header_field(header, "WARC-Type").alias("record_type"),
        extract_header_field(header, "Refers-To-Page-ID")
        .cast(id_type)
        .alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards of equal row count."""
    documents = read_table(spark, data_dir, "documents")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(documents, recipe.NUM_SHARDS, recipe.SEED).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its id. Null ids go to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
