"""Queries that exercise the readers and writers. Files go to the session's checkpoint directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.model import BATCH_COLUMN, DELIVERY_COLUMNS, LINE_COLUMN
from mansard.operators import headers
from mansard.plans.cleaning import clean
from mansard.plans.profiling import profile_feed
from mansard.queries.inputs import deliveries, read_raw_feed, warehouse
from mansard.scratch import new_staging_path
from mansard.sources import csv


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the delivery headers and select the columns required for loading."""
    return headers.require_columns(
        deliveries(spark, folder), DELIVERY_COLUMNS, [BATCH_COLUMN, LINE_COLUMN]
    )


def write_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the cleaned feed through CSV and cast it back to its original types."""
    cleaned_df = clean(read_raw_feed(spark, folder)).table
    path = new_staging_path(spark)
    csv.write_clean_csv(cleaned_df, path)
    casts = {name: F.col(name).cast(dtype) for name, dtype in cleaned_df.dtypes}
    return csv.stage_text_csv(spark, path).withColumns(casts)


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw feed's profiling reports as CSV and return their row and column counts."""
    reports = profile_feed(read_raw_feed(spark, folder))
    path = new_staging_path(spark)
    csv.write_reports(reports, path)
    return _get_table_sizes(
        {name: csv.stage_text_csv(spark, f"{path}/{name}") for name in reports}
    )


def warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of each warehouse table."""
    return _get_table_sizes(warehouse(spark, folder).tables)


def _get_table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    size_dfs = (
        df.agg(
            F.lit(name).alias("name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, size_dfs)
