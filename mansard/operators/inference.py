"""Infer data types for string columns from all of their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mansard.functions.columns import ALL_COLUMNS, column
from mansard.functions.normalize import DECIMAL_PATTERN
from mansard.functions.text import padded, strip


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to boolean, long or double if all of its values fit, in one scan.

    Spark's schema inference supports only one null marker, so a single ``NA`` would make it infer
    a numeric column as string. Run this after null markers have been replaced with nulls.

    Integers that overflow a long remain strings, because casting to double would lose precision
    and make distinct IDs collide.
    """
    string_cols = ALL_COLUMNS.of(df, StringType)
    if not string_cols:
        return df
    types = df.agg(*(_narrowest_type(column(name)) for name in string_cols)).first()
    casts = {
        name: dtype for name, dtype in zip(string_cols, types, strict=True) if dtype
    }
    return df.withColumns(
        {name: strip(column(name)).cast(dtype) for name, dtype in casts.items()}
    )


def _narrowest_type(text: Column) -> Column:
    def all_match(pattern: str) -> Column:
        return F.bool_and(text.rlike(padded(pattern)))

    castable_to_long = F.count(strip(text).try_cast("long")) == F.count(text)
    return (
        F.when(all_match("(?i)true|false"), "boolean")
        .when(all_match("[+-]?[0-9]++"), F.when(castable_to_long, "long"))
        .when(all_match(DECIMAL_PATTERN), "double")
    )
