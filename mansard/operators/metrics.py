"""Daily volume, price and completeness metrics for the warehouse."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.model import POSTCODE_PATTERN
from mansard.operators.patch import Patch
from mansard.operators.statistics import column_quantiles
from mansard.scratch import stage
from mansard.warehouse import Warehouse

QUANTILE_COLUMNS = ("price", "area")
QUANTILES = {"p50": 0.5, "p95": 0.95}


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years with fewer than four digits."""
    return F.lit(day.isoformat()).cast("date")


def with_postcode_check(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a ``zip5`` flag for five-digit postcodes, dropping listings without a postcode."""
    postcodes = warehouse.zipcodes.select(
        "zipcode_id", F.col("code").rlike(POSTCODE_PATTERN).alias("zip5")
    )
    joined = listings.join(warehouse.locations, "location_id").join(
        postcodes, "zipcode_id"
    )
    return joined.select(*listings.columns, "zip5")


def postcode_coverage() -> Column:
    """Return the fraction of rows where ``zip5`` is true, or null if there are no rows."""
    return F.try_divide(F.count_if("zip5"), F.count("*"))


def non_empty_descriptions(warehouse: Warehouse) -> DataFrame:
    return warehouse.listing_descriptions.filter(F.col("body") != "")


def daily_metrics(warehouse: Warehouse, metric_date: date) -> DataFrame:
    """Return one ``METRICS_SCHEMA`` row for the current snapshot, dated ``metric_date``.

    Descriptions are counted across all listings, current or not. For an empty snapshot, the total
    is 0 and the other snapshot metrics are null.
    """
    listings = with_postcode_check(warehouse.snapshot(), warehouse)
    listings = stage(listings.select(*QUANTILE_COLUMNS, "terrace_area", "zip5"))
    stats = column_quantiles(listings, QUANTILE_COLUMNS, list(QUANTILES.values()))
    quantiles = [
        F.lit(stats[name][index] if name in stats else None)
        .cast("double")
        .alias(f"{name}_{label}")
        for name in QUANTILE_COLUMNS
        for index, label in enumerate(QUANTILES)
    ]
    metrics = listings.agg(
        date_literal(metric_date).alias("metric_date"),
        F.count("*").alias("total_current"),
        *quantiles,
        postcode_coverage().alias("zip5_coverage"),
        F.sum(F.col("terrace_area").isNotNull().cast("int")).alias(
            "terrace_area_nonnull"
        ),
    )
    description_count = non_empty_descriptions(warehouse).agg(F.count("*"))
    return metrics.withColumn("desc_nonnull", description_count.scalar())


def metrics_patch(updates: DataFrame) -> Patch:
    """Build a patch that upserts ``updates`` by ``metric_date``, keeping one row per date."""
    deduplicated = updates.dropDuplicates(["metric_date"])
    return Patch(deduplicated.select("metric_date"), deduplicated)


def upsert_metrics(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the metrics history by ``metric_date``."""
    return metrics_patch(updates).apply(history)
