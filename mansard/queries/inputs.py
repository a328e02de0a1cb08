"""Input table readers for the built-in queries. Each reader calls ``session.configure_session``."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.model import BATCH_COLUMN, LINE_COLUMN
from mansard.operators.normalize import null_missing_markers
from mansard.session import configure_session
from mansard.sources.tables import read_table, read_warehouse
from mansard.warehouse import Warehouse

# The load timestamp and daily report date are fixed so that results are reproducible.
LOAD_TIME = datetime(2024, 7, 29, tzinfo=UTC)
REPORT_DAY = date(2024, 6, 30)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(configure_session(spark), folder, name)


def read_raw_feed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the raw feed, converting missing-value markers to null.

    If ``columns`` is given, select only those columns and ``line_no``.
    """
    raw_df = table(spark, folder, "raw_listings")
    return null_missing_markers(
        raw_df.select(LINE_COLUMN, *columns) if columns else raw_df
    )


def deliveries(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Read the staged batches.

    If ``columns`` is given, select only those columns, ``batch_no`` and ``line_no``.
    """
    staged_df = table(spark, folder, "staged_listings")
    return (
        staged_df.select(BATCH_COLUMN, LINE_COLUMN, *columns) if columns else staged_df
    )


def requests(spark: SparkSession, folder: str, endpoint: str) -> DataFrame:
    """Read the logged ``search`` or ``lookup`` requests. Rows with the same id are duplicates."""
    return table(spark, folder, "api_requests").filter(F.col("endpoint") == endpoint)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return read_warehouse(configure_session(spark), folder)
