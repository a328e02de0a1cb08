"""Integrity rules, daily metrics and anomaly checks on the stored warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.model import BUSINESS_KEY
from mansard.operators import backfill, checks, metrics, profile
from mansard.operators.search import build_search_view
from mansard.plans import integrity, monitoring
from mansard.queries.inputs import REPORT_DAY, warehouse
from mansard.scratch import stage


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of the ten check constraints on postcodes, years, floors, amounts and counts."""
    return integrity.value_violations(warehouse(spark, folder))


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each unique and not-null constraint."""
    return integrity.key_violations(warehouse(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphaned rows for each of the eight foreign keys."""
    return integrity.foreign_key_violations(warehouse(spark, folder))


def check_single_current(spark: SparkSession, folder: str) -> DataFrame:
    """Count open versions in excess of one per listing."""
    return integrity.check_open_versions(warehouse(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find current listings whose price per square metre is an outlier within their market segment.

    Global quartiles would mix rentals with sales and garages with villas, and detect few outliers.
    """
    segment_columns = ["transaction_type", "item_type", "city"]
    unit_price = F.col("price").cast("double") / F.col("area").cast("double")
    positive_area_df = build_search_view(warehouse(spark, folder)).filter(
        F.col("area") > 0
    )
    prices_df = stage(
        positive_area_df.select(
            BUSINESS_KEY, *segment_columns, unit_price.alias("price_per_m2")
        )
    )
    return profile.group_outliers(prices_df, segment_columns, "price_per_m2")


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count, price and area quantiles, and completeness of the current snapshot."""
    return metrics.daily_metrics(warehouse(spark, folder), REPORT_DAY)


def backfill_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill metrics for every date on which a version starts or ends.

    Descriptions and postcodes are not versioned, so ``desc_nonnull`` is null and postcode coverage
    uses current postcodes.
    """
    return backfill.backfill_metrics(warehouse(spark, folder))


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the current snapshot is not empty."""
    return checks.check_not_empty(warehouse(spark, folder).snapshot())


def check_format_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check that at least 95% of current listings have a five-digit postcode."""
    return checks.check_format_coverage(warehouse(spark, folder))


def check_column_populated(spark: SparkSession, folder: str) -> DataFrame:
    """Check that at least one current listing has a terrace area."""
    return checks.check_column_populated(warehouse(spark, folder).snapshot())


def check_text_present(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any current advert has a description."""
    return checks.check_text_present(warehouse(spark, folder))


def quality_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Run the warehouse quality checks and return the overall pass/fail status with any issues."""
    stored = warehouse(spark, folder)
    volumes_df = stage(
        backfill.daily_volumes(stored, (REPORT_DAY - timedelta(days=1), REPORT_DAY))
    )
    results = monitoring.run_quality_checks(stored, volumes_df, REPORT_DAY)
    return monitoring.summarize_quality_checks(results).withColumn(
        "issues", F.array_join("issues", " ")
    )
