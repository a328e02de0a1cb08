"""Normalize raw feed columns to typed, canonical values.

The column expressions are defined in ``mansard.functions.normalize``. These operators are pure
projections: they require no shuffle, and consecutive calls run in a single pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from mansard.functions import normalize
from mansard.functions.columns import (
    ALL_COLUMNS,
    columns_named,
    rewrite,
    transform_as_strings,
)
from mansard.functions.text import MISSING_MARKERS


def null_missing_markers(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace strings that exactly match one of ``markers`` (e.g. ``NA`` or empty) with null."""
    literals = [F.lit(marker) for marker in markers]
    string_columns = ALL_COLUMNS.of(df, StringType)
    return rewrite(df, string_columns, lambda text: F.when(~text.isin(literals), text))


def normalize_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse English and French yes/no values as booleans."""
    return transform_as_strings(df, columns, normalize.flag)


def strip_namespaces(
    df: DataFrame, columns: Sequence[str], unknown: str | None = normalize.UNKNOWN_CODE
) -> DataFrame:
    """Keep the last segment of dot-separated codes and fill missing codes with ``unknown``."""
    return transform_as_strings(
        df, columns, lambda text: normalize.strip_code_prefix(text, unknown)
    )


def normalize_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbers with a dot or comma decimal separator as finite doubles."""
    return _to_doubles(df, columns, normalize.number)


def normalize_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse numbers as longs, rounding half to even."""
    return rewrite(normalize_numbers(df, columns), columns, normalize.whole)


def normalize_areas(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse areas with an optional metric or imperial unit and convert them to square metres."""
    return rewrite(_to_doubles(df, columns, normalize.area), columns, F.abs)


def normalize_postcodes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize postcodes to exactly five digits."""
    return transform_as_strings(df, columns, normalize.postcode)


def coerce_timestamps(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str] = ()
) -> DataFrame:
    """Parse timestamps in ISO 8601 or any of the additional ``formats``."""
    return transform_as_strings(
        df, columns, lambda text: normalize.timestamp(text, formats)
    )


def _to_doubles(
    df: DataFrame, columns: Sequence[str], read: Callable[[Column], Column]
) -> DataFrame:
    """Parse non-numeric columns with ``read`` and cast numeric columns to finite doubles."""
    numeric_columns = columns_named(*columns).of(df, NumericType)
    df = transform_as_strings(
        df, [name for name in columns if name not in numeric_columns], read
    )
    return rewrite(
        df, numeric_columns, lambda value: normalize.finite(value.cast("double"))
    )
