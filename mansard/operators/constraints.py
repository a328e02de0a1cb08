"""Validate the integrity constraints that a database would enforce on write.

Each check returns one ``(rule, violations)`` row per rule, including rules with no violations.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.columns import column
from mansard.operators.statistics import aggregate_per_column


def check_constraints(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the rows for which each named predicate is false. Null passes, as in SQL."""
    counts = aggregate_per_column(
        df, rules, "boolean", violations=lambda valid: F.count_if(~valid)
    )
    return counts.withColumnRenamed("column", "rule")


def check_keys(
    df: DataFrame, unique: Sequence[Sequence[str]] = (), required: Sequence[str] = ()
) -> DataFrame:
    """Count nulls in each ``required`` column and duplicate rows for each ``unique`` key."""
    not_null_rules = {
        f"not_null({name})": column(name).isNotNull() for name in required
    }
    duplicates = [
        _count_duplicate_rows(df, key, f"unique({', '.join(key)})") for key in unique
    ]
    return reduce(DataFrame.union, duplicates, check_constraints(df, not_null_rules))


def check_references(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Count ``child`` rows whose non-null ``key`` has no matching ``parent_key`` in ``parent``.

    Child rows are aggregated by key before the join to avoid skew from parents with many children.
    """
    key_counts = child.select(column(key).alias("key")).dropna().groupBy("key").count()
    orphans = key_counts.join(
        parent.select(column(parent_key).alias("key")), "key", "left_anti"
    )
    return _summarize_violations(orphans, f"foreign_key({key})", F.col("count"))


def check_single_current(versions: DataFrame) -> DataFrame:
    """Count open versions in excess of the one allowed per listing."""
    open_versions = versions.filter(F.col("valid_to").isNull())
    return _count_duplicate_rows(
        open_versions, ["listing_id"], "one_open_version(listing_id)"
    )


def _count_duplicate_rows(df: DataFrame, key: Sequence[str], rule: str) -> DataFrame:
    """Count rows beyond the first per key. As in SQL, keys containing null are never duplicates."""
    keys = df.select(
        *(column(name).alias(f"key_{i}") for i, name in enumerate(key))
    ).dropna()
    return _summarize_violations(
        keys.groupBy(*keys.columns).count(), rule, F.col("count") - 1
    )


def _summarize_violations(df: DataFrame, rule: str, violations: Column) -> DataFrame:
    total = F.coalesce(F.sum(violations), F.lit(0))
    return df.agg(F.lit(rule).alias("rule"), total.alias("violations"))
