"""Profiling reports and data quality rules for the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from mansard.model import DATES, LINE_COLUMN, NUMERICS, LOCATION_COLUMNS
from mansard.operators import profile, rules
from mansard.operators.normalize import normalize_numbers
from mansard.queries.cells import FEED_FLAGS
from mansard.queries.inputs import read_raw_feed
from mansard.scratch import stage


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's row and column counts."""
    return profile.profile_shape(read_raw_feed(spark, folder).drop(LINE_COLUMN))


def profile_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 25 rows of the feed."""
    return profile.profile_preview(read_raw_feed(spark, folder), LINE_COLUMN)


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, distinct count and null count of each feed column."""
    return profile.profile_schema(read_raw_feed(spark, folder).drop(LINE_COLUMN))


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in each feed column."""
    return profile.profile_missing(read_raw_feed(spark, folder).drop(LINE_COLUMN))


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count full-row duplicates and duplicate listing ids, excluding first occurrences."""
    return profile.profile_duplicates(
        read_raw_feed(spark, folder).drop(LINE_COLUMN), "listing_id"
    )


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows whose ``listing_id`` appears more than once."""
    return profile.duplicate_key_rows(
        read_raw_feed(spark, folder), "listing_id", LINE_COLUMN
    )


def profile_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent values of each feed column with at most 1,000 distinct values."""
    return profile.profile_categories(read_raw_feed(spark, folder))


def profile_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distinct text values of each flag column."""
    return profile.profile_flags(read_raw_feed(spark, folder, *FEED_FLAGS))


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Find less frequent spelling variants of city names, which would be loaded as new cities."""
    return profile.spelling_variants(read_raw_feed(spark, folder, "city"), "city")


def profile_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count and range of each date column after parsing."""
    return profile.profile_dates(read_raw_feed(spark, folder, *DATES))


def date_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose ``change_date`` is earlier than their ``start_date``."""
    return profile.date_order_violations(
        read_raw_feed(spark, folder, *DATES), *DATES, keep=[LINE_COLUMN]
    )


def profile_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null, zero and negative counts, min, max and quartiles of each numeric column."""
    return profile.profile_numerics(stage(_read_numeric_columns(spark, folder)))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Count IQR outliers in each numeric column."""
    return profile.iqr_outliers(stage(_read_numeric_columns(spark, folder)))


def rule_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Count negative values in the price, area, floor, count and year columns."""
    return rules.count_rule_violations(
        _read_numeric_columns(spark, folder), [rules.NEGATIVE_VALUE_RULE]
    )


def rule_fractional(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-integer values in the count columns."""
    return rules.count_rule_violations(
        _read_numeric_columns(spark, folder), [rules.FRACTIONAL_COUNT_RULE]
    )


def rule_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count years before 1800 or after 2100."""
    return rules.count_rule_violations(
        _read_numeric_columns(spark, folder), [rules.YEAR_RANGE_RULE]
    )


def rule_price(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, unparseable or non-positive prices."""
    return rules.count_rule_violations(
        _read_numeric_columns(spark, folder), [rules.PRICE]
    )


def rule_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-positive areas."""
    return rules.count_rule_violations(
        _read_numeric_columns(spark, folder), [rules.NON_POSITIVE_AREA_RULE]
    )


def group_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct raw postcodes per city."""
    return profile.group_cardinality(
        read_raw_feed(spark, folder, *LOCATION_COLUMNS), *LOCATION_COLUMNS
    )


def rule_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count cities with more than 50 distinct postcodes."""
    return rules.count_cardinality_violations(
        read_raw_feed(spark, folder, *LOCATION_COLUMNS)
    )


def issue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report every data quality rule that the feed violates."""
    return rules.issue_report(_read_numeric_columns(spark, folder, *LOCATION_COLUMNS))


def _read_numeric_columns(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Read the numeric columns as doubles, skipping cleaning steps that would mask invalid values."""
    return normalize_numbers(
        read_raw_feed(spark, folder, *NUMERICS, *extra_columns), NUMERICS
    ).drop(LINE_COLUMN)
