"""Exact multi-column statistics, computed without collecting a whole column into one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mansard.functions.columns import cells, column
from mansard.scratch import checkpoint
from mansard.session import create_local_df

# Initial histogram bins are about 1% wide; the full double range needs fewer than 300,000.
_BINS_PER_DOUBLING = 64
# Sub-bins per split. Bins with at most this many rows split by value, larger ones by equal width.
_BIN_FAN_OUT = 50_000
_MAX_BROADCAST_BINS = 100_000


def melt(df: DataFrame, values: Mapping[str, Column], value_type: str) -> DataFrame:
    """Unpivot to ``(column, value)`` rows so that a single aggregation covers all columns."""
    if not values:
        return create_local_df(
            df.sparkSession, [], f"column string, value {value_type}"
        )
    wide_df = df.select(
        *(value.cast(value_type).alias(name) for name, value in values.items())
    )
    return wide_df.unpivot([], [column(name) for name in values], "column", "value")


def aggregate_per_column(
    df: DataFrame,
    values: Mapping[str, Column],
    value_type: str,
    **metrics: Callable[[Column], Column],
) -> DataFrame:
    """Compute all ``metrics`` in a single scan, returning one row per entry in ``values``."""
    if not values:
        return aggregate_per_column(df, {"": F.lit(None)}, value_type, **metrics).limit(
            0
        )
    typed_df = df.select(
        *(value.cast(value_type).alias(name) for name, value in values.items())
    )
    metric_structs = [
        F.struct(
            F.lit(name).alias("column"),
            *(
                agg_func(column(name)).alias(metric)
                for metric, agg_func in metrics.items()
            ),
        )
        for name in values
    ]
    return typed_df.agg(F.array(*metric_structs).alias("rows")).select(F.inline("rows"))


def count_missing_values(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of null or NaN values in each column."""
    total, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, cells(df, columns).values())
    ).first()
    return total, {
        name: total - count
        for name, count in zip(columns, non_null_counts, strict=True)
    }


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each non-empty column as a string. Ties go to the smallest string."""
    if not columns:
        return {}
    long_df = melt(df, cells(df, columns), "string").filter(F.col("value").isNotNull())
    mode = F.min(F.struct(-F.col("count"), "value"))["value"]
    return dict(
        long_df.groupBy("column", "value").count().groupBy("column").agg(mode).collect()
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact interpolated quantiles of each non-empty numeric column."""
    if not columns:
        return {}
    long_df = melt(df, {name: column(name) for name in columns}, "double")
    return dict(exact_quantiles(long_df, ["column"], "value", probabilities).collect())


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    weight: str | None = None,
    fan_out: int = _BIN_FAN_OUT,
) -> DataFrame:
    """Return ``group_cols`` and a linearly interpolated ``quantiles`` array for each group.

    Nulls and NaN are ignored. ``weight`` names an optional column of row frequencies.

    Spark's exact ``percentile`` holds every distinct value of a group in one task. A quantile
    depends only on the two values around its rank, so this runs it on a histogram instead, after
    splitting the bins around those ranks until each holds a single value. Every split is a scan
    that shuffles only bin counts; two scans usually suffice, and three for billions of rows.
    """
    points = df.select(
        *group_cols,
        column(value_col).cast("double").alias("_value"),
        (column(weight) if weight else F.lit(1)).alias("_weight"),
    ).filter(F.col("_value").isNotNull() & ~F.isnan("_value") & (F.col("_weight") > 0))
    bins = _build_histogram(points, group_cols, value_bin(F.col("_value")))
    needs_split = (F.col("low") < F.col("high")) & contains_quantile_rank(
        group_cols, probabilities
    )

    while True:
        bins = checkpoint(bins.withColumn("split", needs_split))
        bins_to_split = bins.filter("split")
        split_count, max_bin_rows = bins_to_split.agg(
            F.count("*"), F.max("rows")
        ).first()
        if split_count == 0:
            break
        if split_count <= _MAX_BROADCAST_BINS:
            bins_to_split = F.broadcast(bins_to_split)
        unsplit_bins = bins.filter(~F.col("split")).drop("split")
        bins = unsplit_bins.unionByName(
            _split_bins(points, bins_to_split, group_cols, fan_out)
        )
        if max_bin_rows <= fan_out:
            break

    quantiles = F.percentile("low", list(probabilities), F.col("weight"))
    return bins.groupBy(*group_cols).agg(quantiles.alias("quantiles"))


def value_bin(value: Column) -> Column:
    """Map a value to an order-preserving, log-scale bin index."""
    magnitude = F.rint(F.log2(F.abs(value)) * _BINS_PER_DOUBLING)
    # The offset makes every magnitude positive, so negative and positive values never share a bin.
    return F.signum(value) * F.coalesce(
        magnitude + 2000 * _BINS_PER_DOUBLING, F.lit(0.0)
    )


def contains_quantile_rank(
    group_cols: Sequence[str], probabilities: Sequence[float]
) -> Column:
    """Return whether a bin, given by ``low`` and ``weight``, contains a rank a quantile needs."""
    window = Window.partitionBy(*group_cols)
    end_rank = F.sum("weight").over(window.orderBy("low"))
    start_rank = end_rank - F.col("weight")
    ranks = [
        (F.sum("weight").over(window) - 1) * probability
        for probability in probabilities
    ]
    conditions = [
        (start_rank <= F.ceil(rank)) & (F.floor(rank) < end_rank) for rank in ranks
    ]
    return reduce(or_, conditions)


def _build_histogram(
    points: DataFrame, group_cols: Sequence[str], *bin_key: Column
) -> DataFrame:
    bins = points.groupBy(*group_cols, *bin_key).agg(
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        F.sum("_weight").alias("weight"),
        F.count("*").alias("rows"),
    )
    return bins.select(*group_cols, "low", "high", "weight", "rows")


def _split_bins(
    points: DataFrame, bins: DataFrame, group_cols: Sequence[str], fan_out: int
) -> DataFrame:
    """Build a finer histogram of the points within ``bins``. Expects only a few bins per group."""
    value = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    same_group = [
        F.col(f"point.{name}").eqNullSafe(F.col(f"bin.{name}")) for name in group_cols
    ]
    joined_df = points.alias("point").join(
        bins.alias("bin"), [*same_group, value.between(low, high)]
    )
    equal_width_bin = F.rint((value - low) / (high - low) * fan_out)
    rebinned_df = joined_df.select(
        "point.*",
        low.alias("_bin"),
        F.when(F.col("rows") <= fan_out, value)
        .otherwise(equal_width_bin)
        .alias("_part"),
    )
    return _build_histogram(rebinned_df, group_cols, F.col("_bin"), F.col("_part"))
