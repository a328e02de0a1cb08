"""Predefined queries: functions of ``(spark, folder)`` over a directory of Parquet tables.

They read ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` for a subset of the
documents (``doc_id`` and the flags ``quality`` and ``toxic``), ``benchmark`` (``item_id, text``)
and ``pages`` (``page_id, url, html``).
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import recipe
from mansard.llm.backoff import backoff_scores
from mansard.llm.decontamination import contamination_report
from mansard.llm.hilbert import hilbert_shards
from mansard.llm.jaccard import near_duplicates
from mansard.llm.line_rules import RULES, clean_lines
from mansard.llm.repeats import remove_repeats
from mansard.llm.text_statistics import text_statistics
from mansard.llm.warc import read_archives, write_archives
from mansard.queries.inputs import table
from mansard.scratch import new_staging_path

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Pages have no capture timestamp. A fixed value keeps the archives reproducible across runs.
CAPTURE_TIME = datetime(2024, 1, 1, tzinfo=UTC)
ARCHIVE_BYTES = 16 << 20


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean and ``kept`` flag."""
    scored_df = recipe.score_quality(spark, table(spark, folder, "documents"), folder)
    return scored_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, line removal metrics and ``kept`` flag.

    Text that is too short or too repetitive is rejected regardless of the line rules.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    stats_df = clean_lines(docs).withColumn("counts", text_statistics(F.col("text")))
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return stats_df.select(
        "doc_id",
        "counts.*",
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
        *(f"n_{rule}_lines" for rule in RULES),
        "lost_share",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing by row count as recorded in ``law``."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = table(spark, folder, "documents").select(
        "doc_id",
        *recipe.SHARD_DIMENSIONS,
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return hilbert_shards(metadata_df, recipe.SHARD_DIMENSIONS, recipe.SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document counts and a hash of what remains."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives to the shared staging directory and read them back."""
    archive_path = new_staging_path(spark)
    write_archives(
        table(spark, folder, "pages"),
        archive_path,
        CAPTURE_TIME,
        file_bytes=ARCHIVE_BYTES,
    )
    return read_archives(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return near_duplicates(table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    return backoff_scores(table(spark, folder, "documents"))


def flag_contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return contamination_report(docs, benchmark)


def mix_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's domain posteriors, fitted sampling rate and number of copies."""
    rates = recipe.build_mixture(
        spark, table(spark, folder, "documents"), folder
    ).rates()
    posteriors = (
        F.col("posteriors")[index].alias(f"p_{domain}")
        for index, domain in enumerate(recipe.DOMAIN_WEIGHTS)
    )
    return rates.select("doc_id", "tokens", *posteriors, "rate", "copies")
