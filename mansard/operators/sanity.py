"""Replace invalid values with null and drop sparse columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.functions import normalize
from mansard.functions.columns import ALL_COLUMNS, FLOATING, column, rewrite
from mansard.operators.statistics import count_missing_values

SPARSE_THRESHOLD = 0.95


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return rewrite(df, ALL_COLUMNS.of(df, *FLOATING), normalize.finite)


def null_negatives(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace negative values with null."""
    return rewrite(df, columns, lambda value: F.when(value >= 0, value))


def null_out_of_range(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Replace values outside their column's inclusive range with null."""
    return df.withColumns(
        {
            name: F.when(column(name).between(low, high), column(name))
            for name, (low, high) in ranges.items()
        }
    )


def drop_sparse_columns(
    df: DataFrame,
    threshold: float = SPARSE_THRESHOLD,
    keep: Sequence[str] = (),
    counts: tuple[int, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Drop columns whose missing value ratio exceeds ``threshold``, except those in ``keep``.

    The ratios determine the output schema, so the table is scanned eagerly unless ``counts``
    provides a precomputed ``count_missing_values`` result.
    """
    names = [name for name in df.columns if name not in keep]
    row_count, missing_counts = counts or count_missing_values(df, names)
    return df.drop(
        *(
            name
            for name in names
            if missing_counts[name] and missing_counts[name] / row_count > threshold
        )
    )
