"""Queries that return the per-table results of loading all staged batches into the warehouse.

Invalid rows are rejected and the remaining rows are loaded.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.model import BATCH_COLUMN, BUSINESS_KEY, LINE_COLUMN
from mansard.operators import conform, dedup, dimensions, keys, scd2, snapshot, upsert
from mansard.operators.search import build_search_view, with_descriptions
from mansard.plans import loading
from mansard.plans.loading import Load
from mansard.queries.inputs import LOAD_TIME, deliveries, warehouse


def extend_code_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction type and item type dimensions after the load."""
    job = _build_load(spark, folder)

    def extend_dimension(name: str) -> DataFrame:
        existing_df = job.stored.tables[f"{name}s"]
        used_ids = job.stored.ids_in_use(f"{name}s")
        dimension_df = dimensions.extend_code_dimension(
            existing_df, job.accepted, name, used_ids
        )
        return dimension_df.select(F.lit(name), "*").toDF(
            "dimension", "id", "code", "description"
        )

    return extend_dimension("transaction_type").union(extend_dimension("item_type"))


def extend_child_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item subtype dimension after the load, with each subtype's parent type."""
    return _build_load(spark, folder).with_lookups.item_subtypes


def extend_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city dimension after the load."""
    job = _build_load(spark, folder)
    used_ids = job.stored.ids_in_use("cities")
    return dimensions.extend_cities(job.stored.cities, job.accepted, used_ids)


def extend_postcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postcode dimension after the load."""
    job = _build_load(spark, folder)
    used_ids = job.stored.ids_in_use("zipcodes")
    return dimensions.extend_postcodes(job.stored.zipcodes, job.accepted, used_ids)


def extend_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location dimension (city and postcode pairs) after the load."""
    return _build_load(spark, folder).with_lookups.locations


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a surrogate key to each staged business key that is not yet in the warehouse."""
    stored = warehouse(spark, folder)
    staged_keys_df = (
        _read_trimmed_deliveries(spark, folder).select(BUSINESS_KEY).dropna().distinct()
    )
    new_keys_df = staged_keys_df.join(stored.listings, BUSINESS_KEY, "left_anti")
    used_ids = [stored.listings.select("id"), *stored.ids_in_use("listings")]
    return keys.assign_keys(new_keys_df, "id", [BUSINESS_KEY], used_ids)


def upsert_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return the master table after upserting the staged listings."""
    return _build_load(spark, folder).listings


def longest_text_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest description for each listing in each batch."""
    descriptions_df = _read_trimmed_deliveries(spark, folder, "description_fr").dropna(
        subset=[BUSINESS_KEY]
    )
    return dedup.longest_text_per_key(
        descriptions_df, [BATCH_COLUMN, BUSINESS_KEY], "description_fr"
    )


def upsert_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the descriptions table after upserting the staged descriptions."""
    return _build_load(spark, folder).descriptions


def incoming_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's typed measures for listings that match the master table."""
    return _build_load(spark, folder).incoming


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incoming rows that are new, changed or late-arriving."""
    return _build_load(spark, folder).delta


def scd2_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return all existing SCD2 versions, closing those that the load supersedes."""
    job = _build_load(spark, folder)
    return scd2.scd2_close(job.stored.listing_versions, job.delta)


def scd2_open(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 versions that the load inserts."""
    job = _build_load(spark, folder)
    return scd2.scd2_open(job.stored.listing_versions, job.delta)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows excluded from the master table, with their rejection reasons."""
    return _build_load(spark, folder).rejects


def load_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts for the load and the resulting warehouse."""
    return _build_load(spark, folder).diagnostics()


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current listings after the load, with their codes, locations and descriptions."""
    updated = _build_load(spark, folder).warehouse
    return with_descriptions(build_search_view(updated), updated.listing_descriptions)


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored listing with its open version."""
    return warehouse(spark, folder).snapshot()


def master_with_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored master table with each listing's item type."""
    stored = warehouse(spark, folder)
    return snapshot.with_item_type(stored.listings, stored.item_subtypes)


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Cascade-delete unsearchable listings and count the remaining rows per listing and table.

    A listing is unsearchable if it has no open version or has a dangling foreign key.
    """
    stored = warehouse(spark, folder)
    unsearchable_df = stored.listings.join(
        build_search_view(stored).select("id"), "id", "left_anti"
    )
    updated = upsert.cascade_delete(stored, unsearchable_df)
    ids_by_table = {
        "listings": updated.listings.select(F.col("id").alias("listing_id")),
        "versions": updated.listing_versions.select("listing_id"),
        "descriptions": updated.listing_descriptions.select("listing_id"),
    }
    tagged_dfs = (
        df.withColumn("table", F.lit(name)) for name, df in ids_by_table.items()
    )
    count_exprs = (
        F.count_if(F.col("table") == name).alias(name) for name in ids_by_table
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy("listing_id").agg(*count_exprs)


def _build_load(spark: SparkSession, folder: str) -> Load:
    stored = warehouse(spark, folder)
    staged_df = deliveries(spark, folder)
    return loading.load(stored, staged_df, LOAD_TIME, on_fault="reject")


def _read_trimmed_deliveries(
    spark: SparkSession, folder: str, *text_columns: str
) -> DataFrame:
    df = deliveries(spark, folder, "listing_id", *text_columns).drop(LINE_COLUMN)
    return conform.blank_to_null(df, ["listing_id", *text_columns]).withColumnRenamed(
        "listing_id", BUSINESS_KEY
    )
