"""Normalize and validate column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mansard.functions.columns import column


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"missing required columns: {', '.join(missing)}")
        self.missing = list(missing)


def trim_headers(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names, preserving case."""
    return df.toDF(*(name.strip() for name in df.columns))


def require_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the ``required`` columns and any ``optional`` ones present, aliased to those names.

    Matching ignores column order, case and surrounding whitespace. Extra columns are dropped. All
    missing columns are reported at once, before any data is read.
    """
    headers = {header.strip().lower(): header for header in reversed(df.columns)}
    missing = [name for name in required if name.lower() not in headers]
    if missing:
        raise MissingColumnsError(missing)
    matched_cols = [name for name in (*optional, *required) if name.lower() in headers]
    return df.select(
        *(column(headers[name.lower()]).alias(name) for name in matched_cols)
    )
