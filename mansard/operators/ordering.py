"""Order-dependent operations on tables, or single keys, that are too large for one task.

A window sorts each of its partitions in a single task. These operators instead range-partition the
table, compute within each partition, and propagate one summary row per partition.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mansard.scratch import stage

# monotonically_increasing_id stores the row offset in the low 33 bits and the partition ID above.
_SLICE_SHIFT = 33
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_position(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order``."""
    partitioned = _range_partition(df, order)
    with_offsets = _with_carry(partitioned, summary=F.count("*"), combine=F.sum)
    position = F.coalesce("_carry", F.lit(0)) + F.col("_row") % 2**_SLICE_SHIFT + 1
    return with_offsets.withColumn(output_col, position).drop(
        "_slice", "_row", "_carry"
    )


def with_exclusive_cumsum(
    df: DataFrame, order: Sequence[Column], value: Column, output_col: str
) -> DataFrame:
    """Add the global cumulative sum of ``value`` by ``order``, excluding the current row."""
    partitioned = _range_partition(df, order)
    local_window = (
        Window.partitionBy("_slice").orderBy("_row").rowsBetween(*_PRECEDING_ROWS)
    )
    local_sum = F.coalesce(F.sum(value).over(local_window), F.lit(0))
    joined = _with_carry(partitioned, summary=F.sum(value), combine=F.sum)
    total = F.coalesce("_carry", F.lit(0)) + local_sum
    return joined.withColumn(output_col, total).drop("_slice", "_row", "_carry")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous non-null ``value`` within each ``keys`` group, ordered by ``order``.

    Equivalent to ``lag`` for a value that is never null, such as a struct. A hot key spans many
    partitions, and only the last key in a partition can continue into later ones.
    """
    partitioned = _range_partition(df, [*map(F.col, keys), *order]).withColumn(
        "_value", value
    )
    last_non_null = partial(F.last, ignorenulls=True)
    key_struct = F.struct(*keys)
    last_in_partition = F.max_by(
        F.struct(key_struct.alias("key"), "_value"),
        F.when(F.col("_value").isNotNull(), F.col("_row")),
    )
    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_row")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    previous = F.coalesce(
        last_non_null("_value").over(local_window),
        F.when(F.col("_carry.key") == key_struct, F.col("_carry._value")),
    )
    joined = _with_carry(partitioned, summary=last_in_partition, combine=last_non_null)
    return joined.withColumn(output_col, previous).drop(
        "_slice", "_row", "_value", "_carry"
    )


def _range_partition(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort by ``order`` and add increasing partition (``_slice``) and row (``_row``) IDs.

    Partition boundaries are sampled, so the result is staged to keep them stable across reads.
    """
    numbered = df.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())
    return stage(numbered).withColumn("_slice", F.shiftright("_row", _SLICE_SHIFT))


def _with_carry(
    df: DataFrame, summary: Column, combine: Callable[[str], Column]
) -> DataFrame:
    """Add ``_carry`` by aggregating the ``summary`` of all preceding partitions with ``combine``.

    There is one summary per shuffle partition regardless of table size, so the summaries are safe
    to process in an unpartitioned window and broadcast.
    """
    summaries = df.groupBy("_slice").agg(summary.alias("_summary"))
    carry = combine("_summary").over(
        Window.orderBy("_slice").rowsBetween(*_PRECEDING_ROWS)
    )
    return df.join(
        F.broadcast(summaries.select("_slice", carry.alias("_carry"))), "_slice"
    )
