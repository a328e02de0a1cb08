"""Impute missing values with the column median or mode.

Fill values are computed exactly over the whole table, so these operators scan it eagerly. Only
columns with missing values are processed, and all-null columns stay null.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from mansard.functions.columns import ALL_COLUMNS, cells
from mansard.operators.statistics import (
    column_modes,
    column_quantiles,
    count_missing_values,
)


class Imputation(NamedTuple):
    """A column's fill value and its number of missing values."""

    value: Any
    cells: int


def compute_imputations(
    df: DataFrame,
    medians: Sequence[str] = (),
    modes: Sequence[str] = (),
    fixed: Mapping[str, Any] | None = None,
    missing: Mapping[str, int] | None = None,
) -> dict[str, Imputation]:
    """Compute fill values for numeric ``medians`` columns and boolean or string ``modes`` columns.

    Medians of integer columns are rounded half to even. Mode ties resolve to the smallest string,
    or false. ``fixed`` overrides a column's fill value, so that a median shifting between feeds is
    not mistaken for a change in the listings. Missing-value counts are computed unless ``missing``
    provides them for every column.
    """
    names = [*medians, *modes]
    counts = (
        missing
        if missing and missing.keys() >= set(names)
        else count_missing_values(df, names)[1]
    )
    missing = {name: counts[name] for name in names}
    fill_values = dict(fixed or {})
    to_compute = {
        name for name, count in missing.items() if count and name not in fill_values
    }

    integer_cols = ALL_COLUMNS.of(df, IntegralType)
    median_values = column_quantiles(
        df, [name for name in medians if name in to_compute], [0.5]
    )
    for name, (median,) in median_values.items():
        fill_values[name] = round(median) if name in integer_cols else median

    boolean_cols = ALL_COLUMNS.of(df, BooleanType)
    for name, mode in column_modes(
        df, [name for name in modes if name in to_compute]
    ).items():
        fill_values[name] = mode == "true" if name in boolean_cols else mode

    return {
        name: Imputation(fill_values[name], count)
        for name, count in missing.items()
        if count and name in fill_values
    }


def apply_imputations(
    df: DataFrame, imputations: Mapping[str, Imputation]
) -> DataFrame:
    """Replace missing values with each column's fill value, preserving the column type."""
    return df.withColumns(
        {
            name: F.coalesce(
                col, F.lit(imputations[name].value).cast(df.schema[name].dataType)
            )
            for name, col in cells(df, imputations).items()
        }
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute numeric columns with their median, rounded for integer columns."""
    return apply_imputations(df, compute_imputations(df, medians=columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute boolean and string columns with their most frequent value."""
    return apply_imputations(df, compute_imputations(df, modes=columns))
