"""Queries that apply each parsing rule to the relevant columns of the raw feed or deliveries."""

from pyspark.sql import DataFrame, SparkSession

from mansard.model import (
    AMOUNT_TYPES,
    AMOUNTS,
    CODE_COLUMNS,
    COUNTS,
    DATES,
    FLAGS,
    INTEGERS,
)
from mansard.operators import conform, normalize
from mansard.queries.inputs import LOAD_TIME, deliveries, read_raw_feed

NUMERIC_COLUMNS = ("price", "area", "site_area")
FEED_FLAGS = ("has_garden", *FLAGS)
TEXT_COLUMNS = ("listing_id", *CODE_COLUMNS, "city", "description_fr")


def normalize_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed's flags as booleans."""
    return normalize.normalize_flags(
        read_raw_feed(spark, folder, *FEED_FLAGS), FEED_FLAGS
    )


def strip_namespaces(spark: SparkSession, folder: str) -> DataFrame:
    """Strip namespace prefixes from the feed's codes, keeping the last dot-separated segment."""
    return normalize.strip_namespaces(
        read_raw_feed(spark, folder, *CODE_COLUMNS), CODE_COLUMNS
    )


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed's prices and areas as doubles."""
    return normalize.normalize_numbers(
        read_raw_feed(spark, folder, *NUMERIC_COLUMNS), NUMERIC_COLUMNS
    )


def normalize_integers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed's floors, counts and years as longs."""
    return normalize.normalize_integers(
        read_raw_feed(spark, folder, *INTEGERS), INTEGERS
    )


def normalize_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the feed's terrace areas from their source units to square metres."""
    return normalize.normalize_areas(
        read_raw_feed(spark, folder, "terrace_area"), ["terrace_area"]
    )


def normalize_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the feed's postcodes to five digits."""
    return normalize.normalize_postcodes(
        read_raw_feed(spark, folder, "zipcode"), ["zipcode"]
    )


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed's dates as timestamps."""
    return normalize.coerce_timestamps(read_raw_feed(spark, folder, *DATES), DATES)


def conform_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert delivered postcodes to the warehouse format."""
    return conform.conform_postcodes(deliveries(spark, folder, "zipcode"), ["zipcode"])


def conform_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Convert delivered flags to the warehouse format."""
    return conform.conform_flags(deliveries(spark, folder, *FLAGS), FLAGS)


def conform_years(spark: SparkSession, folder: str) -> DataFrame:
    """Convert delivered construction years to the warehouse format."""
    return conform.conform_years(
        deliveries(spark, folder, "build_year"), ["build_year"]
    )


def conform_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cast delivered prices and areas to warehouse decimal types, setting ``fault`` on overflow."""
    return conform.conform_amounts(
        deliveries(spark, folder, *AMOUNTS), AMOUNT_TYPES, "fault"
    )


def conform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered room, balcony and terrace counts, setting ``fault`` on overflow."""
    return conform.conform_counts(deliveries(spark, folder, *COUNTS), COUNTS, "fault")


def conform_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered floor numbers, setting values outside -5 to 300 to null."""
    return conform.conform_bounded(deliveries(spark, folder, "floor"), ["floor"])


def conform_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered dates as timestamps, setting ``fault`` if any is malformed."""
    return conform.conform_timestamps(deliveries(spark, folder, *DATES), DATES, "fault")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Trim delivered keys, codes, cities and descriptions, replacing blanks with null."""
    return conform.blank_to_null(deliveries(spark, folder, *TEXT_COLUMNS), TEXT_COLUMNS)


def effective_time(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the ``valid_from`` timestamp for each delivered row."""
    return conform.with_effective_time(conform_timestamps(spark, folder), LOAD_TIME)
