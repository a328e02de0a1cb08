"""Monitoring job that runs all data quality checks on the warehouse for a given day."""

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.operators import checks
from mansard.operators.metrics import date_literal
from mansard.scratch import stage
from mansard.warehouse import Warehouse


@dataclass(frozen=True)
class Thresholds:
    min_postcode_coverage: float = checks.MIN_POSTCODE_COVERAGE
    max_volume_drift: float = checks.MAX_VOLUME_DRIFT


def run_quality_checks(
    warehouse: Warehouse,
    metrics_history: DataFrame,
    day: date,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per check. Drift is checked only if ``metrics_history`` includes ``day``."""
    if warehouse.stored_snapshot is None:
        pruned_snapshot = warehouse.snapshot().select(
            "id", "location_id", "terrace_area"
        )
        warehouse = replace(warehouse, stored_snapshot=stage(pruned_snapshot))
    snapshot = warehouse.snapshot()
    drift = checks.check_volume_drift(metrics_history, thresholds.max_volume_drift)
    results = [
        checks.check_not_empty(snapshot),
        checks.check_format_coverage(warehouse, thresholds.min_postcode_coverage),
        checks.check_column_populated(snapshot),
        checks.check_text_present(warehouse),
        drift.filter(F.col("metric_date") == date_literal(day)).drop("metric_date"),
    ]
    return reduce(DataFrame.unionByName, results)


def summarize_quality_checks(results: DataFrame) -> DataFrame:
    """Return one row with the number of checks, whether all ``passed``, and any ``issues``."""
    return results.agg(
        F.count("*").alias("checks"),
        F.bool_and("passed").alias("passed"),
        F.sort_array(F.collect_list("message")).alias("issues"),
    )
