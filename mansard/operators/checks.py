"""Data quality checks that catch bad loads even when no constraint is violated.

Each returns ``(check, value, passed, message)``, with the measured value and, on failure, an alert
message for the on-call engineer. A check passes if its value cannot be computed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.columns import column
from mansard.operators.metrics import (
    non_empty_descriptions,
    postcode_coverage,
    with_postcode_check,
)
from mansard.warehouse import Warehouse

MIN_POSTCODE_COVERAGE = 0.95
MAX_VOLUME_DRIFT = 0.5


def check_not_empty(snapshot: DataFrame) -> DataFrame:
    """Fails if there are no current adverts."""
    return _check_has_rows(snapshot, "not_empty", "There are no current adverts.")


def check_format_coverage(
    warehouse: Warehouse, min_ratio: float = MIN_POSTCODE_COVERAGE
) -> DataFrame:
    """Check that at least ``min_ratio`` of current listings have a five-digit postcode."""
    listings = with_postcode_check(warehouse.snapshot(), warehouse)
    ratio = F.col("value")
    message = F.format_string(
        f"Only %.2f%% of current adverts have a five-digit postcode; {min_ratio * 100:g}%% must.",
        ratio * 100,
    )
    coverage = listings.agg(postcode_coverage().alias("value"))
    return coverage.select(
        *_check_result_columns("postcode_coverage", ratio, ratio < min_ratio, message)
    )


def check_column_populated(
    snapshot: DataFrame, name: str = "terrace_area"
) -> DataFrame:
    """Check that the column is non-null for some current listing, to catch broken parsing."""
    non_null = snapshot.filter(column(name).isNotNull())
    return _check_has_rows(
        non_null, f"{name}_populated", f"No current advert has a {name}."
    )


def check_text_present(warehouse: Warehouse) -> DataFrame:
    """Check that at least one current listing has a non-empty description."""
    listing_ids = non_empty_descriptions(warehouse).select(
        F.col("listing_id").alias("id")
    )
    matched = warehouse.snapshot().join(listing_ids, "id", "left_semi")
    return _check_has_rows(
        matched, "descriptions_present", "No current advert has a description."
    )


def check_volume_drift(
    history: DataFrame, max_drift: float = MAX_VOLUME_DRIFT
) -> DataFrame:
    """Check that the relative day-over-day change in listing count is at most ``max_drift``.

    Each ``metric_date`` is compared only with the previous calendar day, so the first date after a
    gap in the history has no baseline and passes.
    """
    current_total = F.col("total_current")
    previous_total = F.col("total_before")
    previous_day = history.select(
        F.date_add("metric_date", 1).alias("metric_date"),
        current_total.alias("total_before"),
    )
    drift = F.abs(current_total - previous_total) / F.greatest(previous_total, F.lit(1))
    message = F.format_string(
        f"Current adverts went from %d to %d in a day, by more than {max_drift * 100:g}%%.",
        previous_total,
        current_total,
    )
    return history.join(previous_day, "metric_date", "left").select(
        "metric_date",
        *_check_result_columns("volume_drift", drift, drift > max_drift, message),
    )


def _check_has_rows(df: DataFrame, check: str, message: str) -> DataFrame:
    count = F.col("count")
    return (
        df.groupBy()
        .count()
        .select(*_check_result_columns(check, count, count == 0, F.lit(message)))
    )


def _check_result_columns(
    check: str, value: Column, failed: Column, message: Column
) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        value.cast("double").alias("value"),
        F.coalesce(~failed, F.lit(True)).alias("passed"),
        F.when(failed, message).alias("message"),
    ]
