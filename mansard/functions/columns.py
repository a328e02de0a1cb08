"""Helpers to select columns by name or type and to reference names with special characters."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

FLOATING = (DoubleType, FloatType)


@dataclass(frozen=True)
class ColumnSelector:
    """Selects columns by exact name, or by case-insensitive keyword or prefix."""

    names: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()

    def __contains__(self, name: str) -> bool:
        lower_name = name.lower()
        return (
            name in self.names
            or any(keyword.lower() in lower_name for keyword in self.keywords)
            or any(lower_name.startswith(prefix.lower()) for prefix in self.prefixes)
        )

    def of(self, df: DataFrame, *types: type[DataType]) -> list[str]:
        """Return matching column names in schema order, limited to ``types`` if any are given."""
        return [
            field.name
            for field in df.schema
            if field.name in self and isinstance(field.dataType, types or DataType)
        ]


def columns_named(*names: str) -> ColumnSelector:
    return ColumnSelector(names=names)


def columns_containing(*keywords: str) -> ColumnSelector:
    return ColumnSelector(keywords=keywords)


def columns_with_prefix(*prefixes: str) -> ColumnSelector:
    return ColumnSelector(prefixes=prefixes)


ALL_COLUMNS = columns_with_prefix("")
NO_COLUMNS = ColumnSelector()
DATE_COLUMNS = columns_containing("date")
FLAG_COLUMNS = columns_with_prefix("is_", "has_")


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def cells(df: DataFrame, names: Iterable[str]) -> dict[str, Column]:
    """Return the named columns with NaN replaced by null, so missing values are always null."""
    float_columns = ALL_COLUMNS.of(df, *FLOATING)
    return {
        name: (
            F.when(~F.isnan(column(name)), column(name))
            if name in float_columns
            else column(name)
        )
        for name in names
    }


def rewrite(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each named column in a single projection."""
    return df.withColumns({name: transform(column(name)) for name in names})


def transform_as_strings(
    df: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Like ``rewrite``, but cast each column to string before applying ``transform``."""
    return rewrite(df, names, lambda col: transform(col.cast("string")))
