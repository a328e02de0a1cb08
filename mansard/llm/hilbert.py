"""Sharding along a Hilbert curve, so that a filter on any of several columns can skip most shards.

Sorting by one column and then another clusters only the first. Here each column is quantised into
cells of roughly equal row count, and rows are sorted along a continuous space-filling curve through
the grid. Any contiguous range in that order is then clustered on all columns at once.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.columns import column
from mansard.operators.ordering import with_position, with_exclusive_cumsum
from mansard.scratch import stage
from mansard.session import run_concurrently

ADDED_COLUMNS = ("curve_index", "shard", "slot")
MAX_BITS = 12


def hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    bits: int = 8,
    tiebreakers: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard`` and zero-based ``slot`` in that shard.

    Each dimension is bucketed into ``2 ** bits`` cells by exact quantiles of all rows. Shards are
    contiguous ranges of the curve whose row counts differ by at most one, so a dense cell spans
    several shards. Within a cell, rows are ordered by ``tiebreakers``, and rows that still tie get
    consecutive slots.

    Nulls go to the lowest cell of their dimension. All rows and columns are kept, except that
    existing columns with the output names are replaced. Empty input gives an empty result.
    """
    if (
        num_shards < 1
        or not dimensions
        or not 1 <= bits <= min(MAX_BITS, 63 // len(dimensions))
    ):
        raise ValueError(
            f"need a shard, a dimension, 1 to {MAX_BITS} bits for each and 63 in all"
        )

    @F.arrow_udf("long")
    def curve_index_udf(cells: pa.Array) -> pa.Array:
        return pa.array(
            curve_index(cells.flatten().to_numpy().reshape(-1, len(dimensions)), bits)
        )

    # Nest the input columns in a struct so they cannot collide with intermediate columns.
    rows = df.select(F.struct("*").alias("row"))
    values = [F.col("row")[name] for name in dimensions]
    boundaries = run_concurrently(
        df.sparkSession, [partial(_cell_boundaries, rows, v, bits) for v in values]
    )
    rows = rows.withColumns(
        {f"edges_{axis}": b.scalar() for axis, b in enumerate(boundaries)}
    )
    cells = [
        _find_cell(value, F.col(f"edges_{axis}"), bits)
        for axis, value in enumerate(values)
    ]
    indexed = rows.select("row", curve_index_udf(F.array(*cells)).alias("curve_index"))

    sort_keys = [F.col("curve_index"), *(F.col("row")[name] for name in tiebreakers)]
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ADDED_COLUMNS
    ]
    num_rows = max(df.count(), 1)
    shard_sql = f"((position - 1) * {num_shards} DIV {num_rows})"
    return with_position(indexed, sort_keys, "position").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "curve_index",
        F.expr(shard_sql).cast("int").alias("shard"),
        F.expr(
            f"position - 1 - ({shard_sql} * {num_rows} + {num_shards - 1}) DIV {num_shards}"
        ).alias("slot"),
    )


def write_shards(sharded: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Write the result of ``hilbert_shards`` to a new folder: ``data`` by shard, and ``bounds``."""
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.parquet(f"{folder}/data", partitionBy="shard")
    shard_bounds(sharded, dimensions).write.parquet(f"{folder}/bounds")


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (``rows``) and min/max structs (``least``, ``greatest``)."""
    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.struct(*(F.min(column(name)).alias(name) for name in dimensions)).alias(
            "least"
        ),
        F.struct(*(F.max(column(name)).alias(name) for name in dimensions)).alias(
            "greatest"
        ),
    )


def prune_shards(bounds: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """Filter ``shard_bounds`` rows to the shards that overlap all of the inclusive ranges."""
    overlaps = (
        (F.col("greatest")[name] >= low) & (F.col("least")[name] <= high)
        for name, (low, high) in ranges.items()
    )
    return bounds.filter(reduce(and_, overlaps, F.lit(True)))


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the reflections and swaps of
    each level, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(is_set, lower_bits, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _cell_boundaries(rows: DataFrame, value: Column, bits: int) -> DataFrame:
    """Return one row with a sorted array of the minimum ``value`` of each non-empty ``cell``.

    Values are assigned to cells by midrank, which spreads a low-cardinality column over the whole
    axis. There are at most ``2 ** bits`` entries.
    """
    counts = stage(rows.filter(value.isNotNull()).groupBy(value.alias("value")).count())
    ranked = with_exclusive_cumsum(counts, [F.col("value")], F.col("count"), "before")
    quantile = (F.col("before") + F.col("count") / 2) / counts.agg(
        F.sum("count")
    ).scalar()
    cells = ranked.withColumn("cell", F.floor(quantile * 2**bits)).groupBy("cell")
    boundaries = cells.agg(F.min("value").alias("value"))
    return stage(
        boundaries.agg(
            F.sort_array(F.collect_list(F.struct("value", "cell"))).alias("edges")
        )
    )


def _find_cell(value: Column, boundaries: Column, bits: int) -> Column:
    """Binary-search for the last boundary at or below the value, and return its cell."""

    def search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step)["value"] <= value, index + step
        ).otherwise(index)

    boundary_idx = F.aggregate(
        F.lit([2**level for level in range(bits, -1, -1)]), F.lit(-1), search_step
    )
    return F.coalesce(F.get(boundaries, boundary_idx)["cell"], F.lit(0))
