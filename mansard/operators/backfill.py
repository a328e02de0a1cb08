"""Backfill daily metrics from the version history in a single job.

Metrics reflect each day's end-of-day snapshot, but no snapshots are materialized. Instead, dates
are indexed, each version maps to a span of day indexes, and only daily deltas are shuffled.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mansard.operators.metrics import (
    QUANTILE_COLUMNS,
    QUANTILES,
    date_literal,
    with_postcode_check,
)
from mansard.operators.ordering import with_position
from mansard.operators.snapshot import with_item_type, get_latest_versions
from mansard.operators.statistics import (
    exact_quantiles,
    contains_quantile_rank,
    value_bin,
)
from mansard.scratch import stage
from mansard.warehouse import Warehouse

Period = tuple[date, date]


def daily_volumes(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Return ``metric_date`` and ``total_current`` for the same days as ``backfill_metrics``."""
    calendar = _build_calendar(warehouse, period)
    counts = _daily_counts(_version_day_spans(warehouse, calendar, period), calendar)
    return counts.select("metric_date", "total_current")


def backfill_metrics(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Return one ``METRICS_SCHEMA`` row per day in the inclusive ``period``.

    Without a period, return only the days on which a version starts or ends. Metrics are constant
    in between, so this covers the full history, and a mistyped year adds one row rather than
    centuries of rows.

    Only measures are versioned, so current postcodes are used and ``desc_nonnull`` is null.
    """
    calendar = _build_calendar(warehouse, period)
    spans = stage(_version_day_spans(warehouse, calendar, period))
    pivot_exprs = {
        f"{name}_{label}": F.max(
            F.when(F.col("measure") == name, F.col("quantiles")[index])
        )
        for name in QUANTILE_COLUMNS
        for index, label in enumerate(QUANTILES)
    }
    quantiles_by_day = (
        _daily_quantiles(spans)
        .groupBy("day")
        .agg(*(expr.alias(name) for name, expr in pivot_exprs.items()))
    )
    metrics = _daily_counts(spans, calendar).join(quantiles_by_day, "day", "left")
    return metrics.select(
        "metric_date",
        "total_current",
        *pivot_exprs,
        F.try_divide("zip5", "total_current").alias("zip5_coverage"),
        F.when(F.col("total_current") > 0, F.col("terraces")).alias(
            "terrace_area_nonnull"
        ),
        F.lit(None).cast("long").alias("desc_nonnull"),
    )


def _build_calendar(warehouse: Warehouse, period: Period | None) -> DataFrame:
    """Return each ``metric_date`` to report on, with its 1-based ``day`` index."""
    if period is None:
        bounds = F.array(F.to_date("valid_from"), F.to_date("valid_to"))
        dates = warehouse.listing_versions.select(
            F.explode(bounds).alias("metric_date")
        )
        return stage(
            with_position(
                stage(dates.dropna().distinct()), [F.asc("metric_date")], "day"
            )
        )
    start_date, end_date = period
    offsets = warehouse.spark.range(max((end_date - start_date).days + 1, 0))
    dates = date_literal(start_date) + F.col("id").cast("int")
    return offsets.select(dates.alias("metric_date"), (F.col("id") + 1).alias("day"))


def _version_day_spans(
    warehouse: Warehouse, calendar: DataFrame, period: Period | None
) -> DataFrame:
    """Map each version to the span ``[first_day, end_day)`` in which it is valid at end of day."""
    calendar_end = calendar.count() + 1
    spans = warehouse.listing_versions
    for timestamp_col, day_col in (
        ("valid_from", "first_day"),
        ("valid_to", "end_day"),
    ):
        bound = F.to_date(timestamp_col)
        if period is not None:
            bound = F.when(
                bound < date_literal(period[0]), date_literal(period[0])
            ).otherwise(bound)
        indexed = spans.withColumn("metric_date", bound).join(
            calendar, "metric_date", "left"
        )
        spans = indexed.withColumn(
            day_col, F.coalesce("day", F.lit(calendar_end))
        ).drop("day")
    spans = spans.filter(F.col("first_day") < F.col("end_day")).select(
        "listing_id",
        "listing_version_id",
        "valid_from",
        "first_day",
        "end_day",
        *QUANTILE_COLUMNS,
        F.col("terrace_area").isNotNull().alias("has_terrace_area"),
    )
    master = with_item_type(warehouse.listings, warehouse.item_subtypes)
    listings = with_postcode_check(master, warehouse).select(
        F.col("id").alias("listing_id"), "zip5"
    )
    joined = _resolve_overlaps(spans).join(listings, "listing_id")
    return joined.select(
        "first_day", "end_day", *QUANTILE_COLUMNS, "has_terrace_area", "zip5"
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Where a listing's versions overlap, keep the one with the latest start for each day.

    Identical spans are deduplicated first, so the calendar size bounds each listing's window
    partition. Only overlapping spans are then exploded into single days.
    """
    first_day = F.col("first_day")
    end_day = F.col("end_day")
    window = Window.partitionBy("listing_id").orderBy(first_day, end_day)
    max_prev_end = F.max(end_day).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (max_prev_end > first_day) | (F.lead(first_day).over(window) < end_day)
    flagged = get_latest_versions(spans, "first_day", "end_day").withColumn(
        "contested", overlaps
    )

    days = F.when(F.col("contested"), F.sequence(first_day, end_day - 1))
    split_spans = flagged.withColumn("day", F.explode_outer(days)).withColumns(
        {
            "first_day": F.coalesce("day", first_day),
            "end_day": F.coalesce(F.col("day") + 1, end_day),
        }
    )
    return get_latest_versions(split_spans, "first_day")


def _daily_quantiles(spans: DataFrame) -> DataFrame:
    """Compute exact ``quantiles`` per ``day`` and ``measure``.

    Daily counts are tracked per bin rather than per value. For each day, the few bins containing a
    target rank are expanded into their values, and each run of other bins is collapsed into a
    single weighted point.
    """
    probabilities = list(QUANTILES.values())
    group_cols = ["day", "measure"]
    values = spans.unpivot(
        ["first_day", "end_day"], list(QUANTILE_COLUMNS), "measure", "value"
    )
    values = values.dropna().withColumn("bin", value_bin(F.col("value")))
    bin_minimums = values.groupBy("measure", "bin").agg(F.min("value").alias("low"))
    bins = _sum_over_spans(values, ["measure", "bin"], weight=F.lit(1)).filter(
        F.col("weight") > 0
    )
    daily_bins = _explode_days(bins.join(bin_minimums, ["measure", "bin"]))

    window = Window.partitionBy(group_cols).orderBy("low")
    runs = stage(
        daily_bins.withColumn(
            "wanted", contains_quantile_rank(group_cols, probabilities)
        )
        .withColumn("run", F.count_if("wanted").over(window))
        .groupBy(*group_cols, "run", "wanted")
        .agg(F.min("low").alias("value"), F.sum("weight").alias("weight"))
    )
    target_bins = runs.filter("wanted").select(
        *group_cols, value_bin(F.col("value")).alias("bin")
    )
    expanded = (
        values.join(target_bins, ["measure", "bin"])
        .filter(F.col("day").between(F.col("first_day"), F.col("end_day") - 1))
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("weight"))
    )
    points = stage(
        expanded.unionByName(runs.filter(~F.col("wanted")).select(expanded.columns))
    )
    return exact_quantiles(points, group_cols, "value", probabilities, weight="weight")


def _sum_over_spans(
    spans: DataFrame, group_cols: Sequence[str], **amounts: Column
) -> DataFrame:
    """Sum ``amounts`` per group, returning day spans over which the totals are constant.

    Deltas are pre-aggregated by day, so the window processes at most one row per group and day.
    """
    boundaries = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("sign")),
        F.struct(F.col("end_day").alias("day"), F.lit(-1).alias("sign")),
    )
    deltas = (
        spans.select("*", F.inline(boundaries))
        .groupBy(*group_cols, "day")
        .agg(
            *(
                F.sum(F.col("sign") * amount).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("day")
    return deltas.select(
        *group_cols,
        F.col("day").alias("first_day"),
        F.lead("day").over(window).alias("end_day"),
        *(F.sum(name).over(window).alias(name) for name in amounts),
    )


def _explode_days(spans: DataFrame) -> DataFrame:
    days = F.sequence("first_day", F.col("end_day") - 1)
    return spans.withColumn("day", F.explode(days)).drop("first_day", "end_day")


def _daily_counts(spans: DataFrame, calendar: DataFrame) -> DataFrame:
    counts = _sum_over_spans(
        spans,
        [],
        total_current=F.lit(1),
        zip5=F.col("zip5").cast("int"),
        terraces=F.col("has_terrace_area").cast("int"),
    )
    return calendar.join(_explode_days(counts), "day", "left").fillna(
        {"total_current": 0}
    )
