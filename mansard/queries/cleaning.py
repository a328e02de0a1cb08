"""Queries for individual cleaning steps and the full job, on the raw feed and on ``lineitem``."""

from pyspark.sql import DataFrame, SparkSession

from mansard.functions.columns import columns_named
from mansard.model import AMOUNTS, INTEGERS
from mansard.operators import impute
from mansard.plans import cleaning
from mansard.plans.cleaning import CleaningPolicy, steps
from mansard.queries.cells import FEED_FLAGS
from mansard.queries.inputs import read_raw_feed, table
from mansard.scratch import stage

LINEITEM_POLICY = CleaningPolicy(
    key=("l_orderkey", "l_linenumber"),
    recency=("l_shipdate",),
    sequence=None,
    drop=columns_named("l_tax"),
    non_negative=columns_named("l_quantity", "l_extendedprice"),
    ranges={"l_discount": (0, 0.08)},
    fill=columns_named(
        "l_quantity", "l_extendedprice", "l_discount", "l_returnflag", "l_linestatus"
    ),
)
LINEITEM_STEPS = (
    steps.null_non_finite,
    steps.drop_named_columns,
    steps.latest_per_key,
    steps.null_negatives,
    steps.null_out_of_range,
    steps.impute_medians,
    steps.impute_modes,
)


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact duplicate rows from the feed, keeping the first occurrence."""
    return steps.drop_exact_duplicates(read_raw_feed(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each listing."""
    return steps.latest_per_key(read_raw_feed(spark, folder))


def convert_types(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed's dates, postcodes, flags and codes."""
    return steps.convert_types(read_raw_feed(spark, folder))


def cast_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the feed's numeric columns to doubles and longs."""
    return steps.cast_numerics(read_raw_feed(spark, folder, *AMOUNTS, *INTEGERS))


def null_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Replace negative values in the feed's numeric columns with null."""
    return steps.null_negatives(cast_numerics(spark, folder))


def null_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Replace out-of-range construction years in the feed with null."""
    return steps.null_out_of_range(
        steps.cast_numerics(read_raw_feed(spark, folder, "build_year"))
    )


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop feed columns that are more than 95% null, unless they are protected."""
    return steps.drop_sparse_columns(read_raw_feed(spark, folder))


def impute_int_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing floors, counts and years with the median, rounded to the nearest integer."""
    typed = stage(steps.cast_numerics(read_raw_feed(spark, folder, *INTEGERS)))
    return impute.impute_median(typed, INTEGERS)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing prices and areas with the median."""
    typed = stage(steps.cast_numerics(read_raw_feed(spark, folder, *AMOUNTS)))
    return impute.impute_median(typed, AMOUNTS)


def impute_flag_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing flags with the mode."""
    return impute.impute_mode(
        steps.convert_types(read_raw_feed(spark, folder, *FEED_FLAGS)), FEED_FLAGS
    )


def impute_text_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize postcodes, then impute missing cities and postcodes with the mode."""
    return steps.impute_modes(
        steps.convert_types(read_raw_feed(spark, folder, "city", "zipcode"))
    )


def finalize_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the feed's flags and integers to their output types."""
    return steps.finalize_types(read_raw_feed(spark, folder, *FEED_FLAGS, *INTEGERS))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned feed, with one typed, range-checked and imputed row per listing."""
    return cleaning.clean(read_raw_feed(spark, folder)).table


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed and return the audit metrics for each step."""
    return cleaning.clean(read_raw_feed(spark, folder)).audit()


def clean_with_custom_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines from ``lineitem`` using a custom key, value ranges and step order.

    Keeps the latest shipment for each order line. Negative quantities and prices, and discounts
    above 8%, are replaced with the median. Missing status codes are imputed with the mode.
    """
    return cleaning.clean(
        table(spark, folder, "lineitem"), LINEITEM_POLICY, LINEITEM_STEPS
    ).table
