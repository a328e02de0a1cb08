"""Profiling job that builds all reports on a feed, to help choose a cleaning policy."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mansard.functions.columns import (
    ALL_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    ColumnSelector,
    columns_named,
)
from mansard.model import DATES, LINE_COLUMN, NUMERICS, LOCATION_COLUMNS
from mansard.operators import profile, rules
from mansard.operators.normalize import normalize_numbers
from mansard.scratch import stage_all
from mansard.session import run_concurrently


def profile_feed(
    feed: DataFrame,
    key: str = "listing_id",
    sequence_column: str = LINE_COLUMN,
    numeric_selector: ColumnSelector = columns_named(*NUMERICS),
) -> dict[str, DataFrame]:
    """Return profiling reports by name, skipping those whose required columns are missing.

    ``sequence_column`` orders rows but is not profiled. Numeric reports cover columns with a
    numeric type and those matched by ``numeric_selector``, treating unparseable values as null.

    Only the schema and duplicate reports read every column. Stage a CSV feed with
    ``scratch.stage`` first so that the other reports benefit from column pruning.
    """
    data = feed.drop(sequence_column)
    parsed = normalize_numbers(data, numeric_selector.of(data))
    unused_columns = set(parsed.columns) - {
        *ALL_COLUMNS.of(parsed, NumericType),
        *LOCATION_COLUMNS,
    }
    # Add a placeholder column, since a table with no columns cannot be written.
    numeric_df = parsed.drop(*unused_columns).withColumn("_row", F.lit(True))
    schema_report, numeric_df = stage_all(
        profile.profile_schema(data).coalesce(1), numeric_df
    )
    low_cardinality = schema_report.filter(
        F.col("nunique_non_null") <= profile.MAX_CATEGORIES
    )
    categorical_selector = columns_named(
        *(row.column for row in low_cardinality.collect())
    )

    builders: dict[str, Callable[[], DataFrame]] = {
        "shape": partial(profile.profile_shape, data),
        "preview": partial(profile.profile_preview, feed, sequence_column),
        "duplicates": partial(profile.profile_duplicates, data, key),
        "categories": partial(profile.profile_categories, data, categorical_selector),
        "numerics": partial(profile.profile_numerics, numeric_df),
        "outliers": partial(profile.iqr_outliers, numeric_df),
        "issues": partial(rules.issue_report, numeric_df),
    }
    if key in data.columns:
        builders["repeated_keys"] = partial(
            profile.duplicate_key_rows, feed, key, sequence_column
        )
    if FLAG_COLUMNS.of(data):
        builders["flags"] = partial(profile.profile_flags, data)
    if DATE_COLUMNS.of(data):
        builders["dates"] = partial(profile.profile_dates, data)
    if set(DATES) <= set(data.columns):
        position_columns = columns_named(sequence_column).of(feed)
        builders["date_order"] = partial(
            profile.date_order_violations, feed, *DATES, position_columns
        )
    if set(LOCATION_COLUMNS) <= set(data.columns):
        builders["postcodes_per_city"] = partial(
            profile.group_cardinality, numeric_df, *LOCATION_COLUMNS
        )
        builders["city_spellings"] = partial(
            profile.spelling_variants, numeric_df, "city"
        )

    null_stats = schema_report.select("column", "null_count", "null_pct")
    return {
        "schema": schema_report,
        "missing": null_stats.toDF("column", "missing_count", "missing_pct"),
        **dict(
            zip(
                builders,
                run_concurrently(feed.sparkSession, builders.values()),
                strict=True,
            )
        ),
    }
