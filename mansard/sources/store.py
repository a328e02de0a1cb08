"""Persistent storage for the warehouse and its metrics, each versioned as a series of ``editions``.

Closed versions, which make up most of a long-lived warehouse, are stored separately from open ones.
Loads only append to them, and queries for open versions do not scan them.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.model import (
    METRICS_SCHEMA,
    SNAPSHOT_SCHEMA,
    TABLE_SCHEMAS,
    VIOLATIONS_SCHEMA,
)
from mansard.operators.patch import Patch
from mansard.scratch import stage
from mansard.session import run_concurrently
from mansard.sources.editions import Edition, EditionManager
from mansard.sources.tables import SNAPSHOT_TABLE
from mansard.warehouse import LISTING_TABLES, Warehouse

METRICS_TABLE = "daily_metrics"
VIOLATIONS_TABLE = "violations"
REJECTS_TABLE = "load_rejects"
OPEN_VERSIONS = "open_versions"
CLOSED_VERSIONS = "closed_versions"

_VERSIONS_TABLE = "listing_versions"
# Maps each patchable table to its listing key column.
_PATCH_KEYS = {
    "listings": "id",
    OPEN_VERSIONS: "listing_id",
    CLOSED_VERSIONS: "listing_id",
    "listing_descriptions": "listing_id",
    SNAPSHOT_TABLE: "id",
}


class Store:
    """A warehouse and its daily metrics under one root. Both are empty until first published."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.loads = EditionManager(spark, f"{root}/warehouse")
        self.reports = EditionManager(spark, f"{root}/metrics")

    def warehouse(self, edition: Edition | None = None) -> Warehouse:
        """Read the warehouse from an edition of ``loads``, by default the latest."""
        read = partial(self.loads.read, edition or self.loads.latest())
        tables = {
            name: read(name, ddl)
            for name, ddl in TABLE_SCHEMAS.items()
            if name != _VERSIONS_TABLE
        }
        # Make valid_to non-nullable so that Spark prunes this scan from queries for open versions.
        valid_to = F.coalesce("valid_to", F.timestamp_micros(F.lit(0)))
        closed_df = read(CLOSED_VERSIONS, TABLE_SCHEMAS[_VERSIONS_TABLE]).withColumn(
            "valid_to", valid_to
        )
        tables[_VERSIONS_TABLE] = read(
            OPEN_VERSIONS, TABLE_SCHEMAS[_VERSIONS_TABLE]
        ).union(closed_df)
        return Warehouse(
            **tables, stored_snapshot=read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)
        )

    def violations(self, edition: Edition | None = None) -> DataFrame:
        """Read the integrity report from an edition of ``loads``, by default the latest."""
        return self.loads.read(
            edition or self.loads.latest(), VIOLATIONS_TABLE, VIOLATIONS_SCHEMA
        )

    def metrics(self, edition: Edition | None = None) -> DataFrame:
        """Read the daily metrics from an edition of ``reports``, by default the latest."""
        return self.reports.read(
            edition or self.reports.latest(), METRICS_TABLE, METRICS_SCHEMA
        )

    def write_tables(
        self, draft: Edition, warehouse: Warehouse, table_names: list[str]
    ) -> None:
        """Fully rewrite the given warehouse tables and the snapshot."""
        tables = _to_storage_tables(warehouse, table_names).items()
        run_concurrently(
            self.spark, [partial(self.loads.replace, draft, *entry) for entry in tables]
        )

    def write_load(
        self, draft: Edition, affected: Warehouse, updated: Warehouse
    ) -> None:
        """Write the diff between the ``affected`` warehouse subset and a load's ``updated`` result."""
        table_names = updated.tables_replaced_since(affected)
        old_tables = _to_storage_tables(affected, table_names)
        new_tables = _to_storage_tables(updated, table_names)

        def write_changes(name: str) -> None:
            old_df = old_tables[name]
            new_df = new_tables[name]
            if name == CLOSED_VERSIONS:
                self.loads.append(draft, name, new_df)
            elif name in _PATCH_KEYS:
                self.loads.amend(
                    draft, name, Patch.between(old_df, new_df, _PATCH_KEYS[name])
                )
            else:
                self.loads.replace(draft, name, new_df)

        run_concurrently(
            self.spark, [partial(write_changes, name) for name in new_tables]
        )

    def write_deletion(self, draft: Edition, deleted: Warehouse) -> None:
        """Write tombstones for the ``deleted`` listings as a patch to each table containing them."""
        tables = _to_storage_tables(deleted, LISTING_TABLES)

        def write_tombstones(name: str) -> None:
            keys_df = stage(tables[name].select(_PATCH_KEYS[name]).distinct())
            self.loads.amend(draft, name, Patch(keys_df, tables[name].limit(0)))

        run_concurrently(
            self.spark, [partial(write_tombstones, name) for name in tables]
        )


def _to_storage_tables(
    warehouse: Warehouse, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    tables = {name: warehouse.tables[name] for name in table_names}
    if _VERSIONS_TABLE in tables:
        versions_df = tables.pop(_VERSIONS_TABLE)
        is_open = F.col("valid_to").isNull()
        tables |= {
            OPEN_VERSIONS: versions_df.filter(is_open),
            CLOSED_VERSIONS: versions_df.filter(~is_open),
        }
    return tables | {SNAPSHOT_TABLE: Warehouse(**warehouse.tables).snapshot()}
