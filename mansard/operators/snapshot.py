"""Point-in-time snapshots that join each listing's master record to its active version."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.model import MEASURES, STABLE_ATTRIBUTES
from mansard.operators.dedup import first_per_key

SNAPSHOT_COLUMNS = (
    "id",
    "external_listing_id",
    "transaction_type_id",
    "item_type_id",
    "item_subtype_id",
    "location_id",
    *STABLE_ATTRIBUTES,
    *MEASURES,
    "valid_from",
)


def get_active_versions(
    versions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each listing's open version, or the version valid at ``as_of`` if given.

    If a corrupt history has overlapping versions, the one with the latest ``valid_from`` is used.
    """
    is_active = F.col("valid_to").isNull()
    if as_of is not None:
        is_active = (F.col("valid_from") <= F.lit(as_of)) & (
            is_active | (F.col("valid_to") > F.lit(as_of))
        )
    return get_latest_versions(versions.filter(is_active))


def get_latest_versions(versions: DataFrame, *group_by: str) -> DataFrame:
    """Return the latest version by ``valid_from`` per listing and ``group_by`` combination."""
    order = [F.desc("valid_from"), F.desc("listing_version_id")]
    return first_per_key(versions, ["listing_id", *group_by], order)


def with_item_type(listings: DataFrame, subtypes: DataFrame) -> DataFrame:
    """Join listings to their subtypes to add ``item_type_id``."""
    type_lookup = subtypes.select("item_subtype_id", "item_type_id")
    return listings.join(type_lookup, "item_subtype_id").select(
        *listings.columns, "item_type_id"
    )


def build_snapshot(
    listings: DataFrame,
    versions: DataFrame,
    subtypes: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per listing with an open version, or a version valid at ``as_of`` if given."""
    active_versions = get_active_versions(versions, as_of).withColumnRenamed(
        "listing_id", "id"
    )
    return (
        with_item_type(listings, subtypes)
        .join(active_versions, "id")
        .select(*SNAPSHOT_COLUMNS)
    )
