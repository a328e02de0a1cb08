"""Immutable point-in-time state of the warehouse tables. Jobs take one state and return the next."""

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mansard.model import TABLE_SCHEMAS
from mansard.operators.snapshot import build_snapshot, with_item_type


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str
    parent_column: str


RELATIONS = (
    ForeignKey("item_subtypes", "item_type_id", "item_types", "item_type_id"),
    ForeignKey("locations", "city_id", "cities", "city_id"),
    ForeignKey("locations", "zipcode_id", "zipcodes", "zipcode_id"),
    ForeignKey(
        "listings", "transaction_type_id", "transaction_types", "transaction_type_id"
    ),
    ForeignKey("listings", "item_subtype_id", "item_subtypes", "item_subtype_id"),
    ForeignKey("listings", "location_id", "locations", "location_id"),
    ForeignKey("listing_versions", "listing_id", "listings", "id"),
    ForeignKey("listing_descriptions", "listing_id", "listings", "id"),
)

# Tables in which every row belongs to a single listing.
LISTING_TABLES = ("listings", "listing_versions", "listing_descriptions")


@dataclass(frozen=True)
class Warehouse:
    """Six lookup tables plus listings, their versions and descriptions; see ``model.TABLE_SCHEMAS``."""

    transaction_types: DataFrame
    item_types: DataFrame
    item_subtypes: DataFrame
    cities: DataFrame
    zipcodes: DataFrame
    locations: DataFrame
    listings: DataFrame
    listing_versions: DataFrame
    listing_descriptions: DataFrame
    stored_snapshot: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.listings.sparkSession

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The nine base tables, keyed by name."""
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}

    def tables_replaced_since(self, previous: "Warehouse") -> list[str]:
        """Return the names of base tables replaced since ``previous``, compared by object identity."""
        return [
            name for name, df in self.tables.items() if df is not previous.tables[name]
        ]

    def snapshot(self, at: datetime | None = None) -> DataFrame:
        """Return listings as of ``at``, or the current ones (from the stored snapshot, if any)."""
        if at is None and self.stored_snapshot is not None:
            return self.stored_snapshot
        return build_snapshot(
            self.listings, self.listing_versions, self.item_subtypes, at
        )

    def ids_in_use(self, parent: str) -> list[DataFrame]:
        """Return a single-column DataFrame for each foreign key that references ``parent``."""
        foreign_keys = [fk for fk in RELATIONS if fk.parent == parent]
        return [self.tables[fk.table].select(fk.column) for fk in foreign_keys]

    def register_views(self) -> None:
        """Make the tables, ``current_listings`` and ``listings_with_type`` available to SQL."""
        views = {
            **self.tables,
            "current_listings": self.snapshot(),
            "listings_with_type": with_item_type(self.listings, self.item_subtypes),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
