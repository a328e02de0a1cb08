"""Conform delivery columns to the warehouse data types.

Value-level parsing rules are in ``mansard.functions.conform``. Input columns may be strings or
already typed, so a cleaned DataFrame can be loaded without an intermediate file.

A malformed timestamp or numeric overflow indicates an upstream problem and is never silently
dropped: it fails the job or, if ``fault`` names an error column, is recorded there.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.functions import conform
from mansard.functions.columns import column
from mansard.functions.conform import ColumnParser
from mansard.model import FLOOR_RANGE


def conform_columns(
    df: DataFrame, parsers: Mapping[str, ColumnParser], fault: str | None = None
) -> DataFrame:
    """Apply each column's parser. Only a row's first error, in ``parsers`` order, is recorded."""
    extracted = {}
    converted = {}
    outputs = {}
    error_codes = []
    for name, parser in parsers.items():
        text, value = column(name), column(f"_{name}")
        extracted[name] = parser.isolate(text.cast("string"))
        converted[f"_{name}"] = parser.convert(text)
        outputs[name] = value
        if parser.fault:
            parse_failed = value.isNull() & parser.fault.applies_to(text)
            error_codes.append(F.when(parse_failed, parser.fault.name))
            if fault is None:
                error = F.raise_error(
                    F.concat(F.lit(f"{parser.fault.name} in {name}: "), text)
                )
                outputs[name] = F.when(parse_failed, error).otherwise(value)
    if fault is not None:
        outputs[fault] = F.coalesce(*error_codes, F.lit(None).cast("string"))
    return (
        df.withColumns(extracted)
        .withColumns(converted)
        .withColumns(outputs)
        .drop(*converted)
    )


def conform_postcodes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract postcode digits and pad to five. Values with more than five digits become null."""
    return conform_columns(df, dict.fromkeys(columns, conform.POSTCODE))


def conform_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse flag strings as booleans, case-insensitively and without trimming whitespace."""
    return conform_columns(df, dict.fromkeys(columns, conform.FLAG))


def conform_years(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each value's digits as a year. Years outside 1800 to 2100 become null."""
    return conform_columns(df, dict.fromkeys(columns, conform.YEAR))


def conform_amounts(
    df: DataFrame, types: Mapping[str, str], fault: str | None = None
) -> DataFrame:
    """Parse non-negative amounts using each column's decimal type from ``types``."""
    return conform_columns(
        df, {name: conform.amount_parser(dtype) for name, dtype in types.items()}, fault
    )


def conform_counts(
    df: DataFrame, columns: Sequence[str], fault: str | None = None
) -> DataFrame:
    """Parse non-negative counts, rounding to the nearest smallint."""
    return conform_columns(df, dict.fromkeys(columns, conform.COUNT), fault)


def conform_bounded(
    df: DataFrame, columns: Sequence[str], bounds: tuple[int, int] = FLOOR_RANGE
) -> DataFrame:
    """Parse numbers as rounded smallints. Values outside the inclusive ``bounds`` become null."""
    return conform_columns(
        df, dict.fromkeys(columns, conform.bounded_int_parser(*bounds))
    )


def conform_timestamps(
    df: DataFrame, columns: Sequence[str], fault: str | None = None
) -> DataFrame:
    """Parse ISO 8601 timestamps. Only nulls and empty strings are treated as missing."""
    return conform_columns(df, dict.fromkeys(columns, conform.TIME), fault)


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim ASCII spaces, then convert empty strings to null."""
    return conform_columns(df, dict.fromkeys(columns, conform.TEXT))


def with_effective_time(
    df: DataFrame,
    load_time: datetime,
    time_cols: Sequence[str] = ("change_date", "start_date"),
) -> DataFrame:
    """Add ``valid_from`` as the first non-null of ``time_cols``, falling back to ``load_time``."""
    return df.withColumn(
        "valid_from", F.coalesce(*map(column, time_cols), F.lit(load_time))
    )
