"""Data quality rules for a feed, applied to columns selected by name."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mansard.functions.columns import ColumnSelector, cells, columns_containing
from mansard.model import YEAR_RANGE
from mansard.operators.profile import group_cardinality
from mansard.session import create_local_df

MAX_POSTCODES_PER_CITY = 50

_REPORT_SCHEMA = "field string, rule string, violations long"


@dataclass(frozen=True)
class Rule:
    """A predicate that flags suspect values, and the numeric columns it applies to."""

    name: str
    columns: ColumnSelector
    is_suspect: Callable[[Column], Column]


# Built-in rules, each with an issue report label, column name keywords and a predicate.
NEGATIVE_VALUE_RULE = Rule(
    "negative values",
    columns_containing("price", "area", "room", "floor", "count", "year"),
    lambda value: value < 0,
)
FRACTIONAL_COUNT_RULE = Rule(
    "non-integer counts",
    columns_containing("room", "count"),
    lambda value: value % 1 != 0,
)
YEAR_RANGE_RULE = Rule(
    "suspicious years",
    columns_containing("year"),
    lambda value: ~value.between(*YEAR_RANGE),
)
PRICE = Rule(
    "zero/negative or null values",
    columns_containing("price"),
    lambda value: value.isNull() | (value <= 0),
)
NON_POSITIVE_AREA_RULE = Rule(
    "non-positive areas", columns_containing("area"), lambda value: value <= 0
)

DEFAULT_RULES = (
    NEGATIVE_VALUE_RULE,
    FRACTIONAL_COUNT_RULE,
    YEAR_RANGE_RULE,
    PRICE,
    NON_POSITIVE_AREA_RULE,
)


def count_rule_violations(
    df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return a ``(field, rule, violations)`` row per rule and matching column, using one scan."""
    counts = [
        F.struct(
            F.lit(name).alias("field"),
            F.lit(rule.name).alias("rule"),
            F.count_if(rule.is_suspect(value)).alias("violations"),
        )
        for rule in rules
        for name, value in cells(df, rule.columns.of(df, NumericType)).items()
    ]
    if not counts:
        return create_local_df(df.sparkSession, [], _REPORT_SCHEMA)
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def count_cardinality_violations(
    df: DataFrame,
    city_col: str = "city",
    zipcode_col: str = "zipcode",
    threshold: int = MAX_POSTCODES_PER_CITY,
) -> DataFrame:
    """Count cities with more than ``threshold`` postcodes, which are likely catch-all names."""
    postcode_counts = group_cardinality(df, city_col, zipcode_col).toDF(
        "city", "postcodes"
    )
    return postcode_counts.agg(
        F.lit(f"{city_col}/{zipcode_col}").alias("field"),
        F.lit(f"cities with >{threshold} zipcodes").alias("rule"),
        F.count_if(F.col("postcodes") > threshold).alias("violations"),
    )


def issue_report(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return a ``(field, issue)`` row per failed check, including postcode cardinality."""
    counts = count_rule_violations(df, list(dict.fromkeys(rules)))
    if {"city", "zipcode"} <= set(df.columns):
        counts = counts.union(count_cardinality_violations(df))
    failed_checks = counts.filter(F.col("violations") > 0)
    return failed_checks.select(
        "field", F.concat_ws(": ", "rule", "violations").alias("issue")
    )
