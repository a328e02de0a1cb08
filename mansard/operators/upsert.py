"""Upsert and delete listings and their descriptions.

Parquet cannot be updated in place, so each operator returns the new state of a table.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.model import FOREIGN_KEYS, BUSINESS_KEY, STABLE_ATTRIBUTES
from mansard.operators.keys import assign_keys
from mansard.operators.skew import salted_join
from mansard.scratch import stage
from mansard.warehouse import Warehouse

DESCRIPTION_LANGUAGE = "fr"


def upsert_master(
    listings: DataFrame,
    updates: DataFrame,
    reserved_ids: Sequence[DataFrame] = (),
    update_cols: Sequence[str] = (*FOREIGN_KEYS, *STABLE_ATTRIBUTES),
) -> DataFrame:
    """Upsert ``updates`` (one row per business key, all columns but ``id``) into the master table.

    Matched listings have only ``update_cols`` overwritten, including with nulls. New listings are
    inserted with all columns and a surrogate id greater than any stored id and any of the
    ``reserved_ids`` used by other tables.
    """
    patches = updates.select(BUSINESS_KEY, F.struct(*update_cols).alias("_patch"))
    patch = F.col("_patch")
    updated_df = listings.join(patches, BUSINESS_KEY, "left").withColumns(
        {
            name: F.when(patch.isNull(), F.col(name)).otherwise(patch[name])
            for name in update_cols
        }
    )
    inserted_df = assign_keys(
        updates.join(listings, BUSINESS_KEY, "left_anti"),
        "id",
        [BUSINESS_KEY],
        [listings.select("id"), *reserved_ids],
    )
    return updated_df.select(listings.columns).unionByName(
        inserted_df.select(listings.columns)
    )


def upsert_descriptions(
    descriptions: DataFrame,
    updates: DataFrame,
    language: str = DESCRIPTION_LANGUAGE,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Upsert descriptions from ``updates``, which has one ``(listing_id, body)`` row per listing.

    An update replaces the stored description even if it is shorter. Listings without an update are
    unchanged. If the listing ids in ``updates`` are already staged, pass them as ``owners``.
    """
    incoming_df = updates.select("listing_id", F.lit(language).alias("lang"), "body")
    # Staged ids have a known size, so Spark can broadcast a small set and not shuffle descriptions.
    updated_ids = (owners or stage(updates.select("listing_id"))).select("listing_id")
    return descriptions.join(updated_ids, "listing_id", "left_anti").unionByName(
        incoming_df
    )


def cascade_delete(warehouse: Warehouse, keys: DataFrame) -> Warehouse:
    """Return the warehouse without the listings in ``keys.external_listing_id`` or their child rows."""
    return _filter_by_keys(warehouse, keys, "left_anti")


def select_adverts_by_keys(warehouse: Warehouse, keys: DataFrame) -> Warehouse:
    """Return the rows ``cascade_delete`` would remove, with the lookup tables unfiltered."""
    return _filter_by_keys(warehouse, keys, "left_semi")


def _filter_by_keys(warehouse: Warehouse, keys: DataFrame, join_type: str) -> Warehouse:
    matched_df = warehouse.listings.join(
        keys.select(BUSINESS_KEY).distinct(), BUSINESS_KEY, "left_semi"
    )
    ids = stage(matched_df.select(F.col("id").alias("listing_id")))
    versions = warehouse.listing_versions
    filtered_versions = salted_join(
        versions, ids, ["listing_id"], join_type, spread_by=["listing_version_id"]
    )
    return replace(
        warehouse,
        listings=warehouse.listings.join(ids.toDF("id"), "id", join_type),
        listing_versions=filtered_versions.select(versions.columns),
        listing_descriptions=warehouse.listing_descriptions.join(
            ids, "listing_id", join_type
        ),
        stored_snapshot=None,
    )
