"""Load job that merges deliveries into the warehouse.

Multiple batches are loaded in a single pass over the stored tables. The result is the same as
loading them sequentially in ``batch_no`` order.
"""

from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial, reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.model import (
    BATCH_COLUMN,
    FOREIGN_KEYS,
    BUSINESS_KEY,
    LINE_COLUMN,
    MEASURES,
    STABLE_ATTRIBUTES,
)
from mansard.operators import dimensions, scd2
from mansard.operators.dedup import first_per_key
from mansard.operators.intake import conform_deliveries
from mansard.operators.patch import Patch
from mansard.operators.upsert import upsert_descriptions, upsert_master
from mansard.scratch import stage, stage_all
from mansard.session import run_concurrently
from mansard.warehouse import Warehouse

OnFault = Literal["abort", "reject"]

# Rejection reasons for rows that pass row-level validation.
DUPLICATE_KEY = "repeated_key"
MISSING_DIMENSION = "missing_dimension"


class InvalidDeliveryError(ValueError):
    """Raised when deliveries contain rows that cannot be loaded."""

    def __init__(self, counts: dict[str, int]):
        summary = ", ".join(
            f"{reason}: {count}" for reason, count in sorted(counts.items())
        )
        super().__init__(f"nothing was loaded because of faulty rows ({summary})")
        self.counts = counts


class Load:
    """Lazily evaluated steps that merge ``deliveries`` into the ``stored`` warehouse.

    Intermediate results used by several steps are staged in the shared directory. This limits
    recomputation after an executor failure and gives the optimizer accurate size statistics, so
    none of the joins here use a broadcast hint.
    """

    def __init__(self, stored: Warehouse, deliveries: DataFrame, load_time: datetime):
        self.stored = stored
        self.load_time = load_time
        conformed = conform_deliveries(deliveries, load_time)
        self.rows = stage(conformed.withColumn("row", F.monotonically_increasing_id()))
        has_text = F.col("body").isNotNull()
        valid_rows = (
            self.rows.filter("fault IS NULL")
            .withColumn("has_text", has_text)
            .drop("body")
        )

        # Deduplicate to one row per listing and batch, preferring complete rows, then the latest.
        sort_order = [
            F.desc("complete"),
            F.desc("valid_from"),
            F.desc(LINE_COLUMN),
            F.desc("row"),
        ]
        self.entries = stage(
            first_per_key(
                valid_rows.dropna(subset=[BUSINESS_KEY]),
                [BUSINESS_KEY, BATCH_COLUMN],
                sort_order,
            )
        )
        # All other rows are ignored, except those with a null key, which still extend dimensions.
        self.accepted = self.entries.unionByName(
            valid_rows.filter(F.col(BUSINESS_KEY).isNull())
        )

    @cached_property
    def rejects(self) -> DataFrame:
        """Rows excluded from the master table, with their rejection ``reason``.

        A row rejected only for a missing dimension still updates the measures and description of
        an existing listing.
        """
        selected_rows = self.entries.select("row", F.lit(True).alias("chosen"))
        reason = F.coalesce(
            "fault",
            F.when(
                F.col(BUSINESS_KEY).isNotNull() & F.col("chosen").isNull(),
                DUPLICATE_KEY,
            ),
            F.when(~F.col("complete"), MISSING_DIMENSION),
        )
        flagged_rows = self.rows.join(selected_rows, "row", "left")
        return flagged_rows.select(
            BATCH_COLUMN, LINE_COLUMN, BUSINESS_KEY, reason.alias("reason")
        ).dropna(subset=["reason"])

    @cached_property
    def with_lookups(self) -> Warehouse:
        """The stored warehouse with its six dimension tables extended, parent tables first."""
        stored = self.stored
        accepted = self.accepted
        ids_in_use = self.stored.ids_in_use
        with_parents = _with_staged_tables(
            stored,
            transaction_types=dimensions.extend_code_dimension(
                stored.transaction_types,
                accepted,
                "transaction_type",
                ids_in_use("transaction_types"),
            ),
            item_types=dimensions.extend_code_dimension(
                stored.item_types, accepted, "item_type", ids_in_use("item_types")
            ),
            cities=dimensions.extend_cities(
                stored.cities, accepted, ids_in_use("cities")
            ),
            zipcodes=dimensions.extend_postcodes(
                stored.zipcodes, accepted, ids_in_use("zipcodes")
            ),
        )
        return _with_staged_tables(
            with_parents,
            item_subtypes=dimensions.extend_child_dimension(
                stored.item_subtypes,
                with_parents.item_types,
                accepted,
                ids_in_use("item_subtypes"),
            ),
            locations=dimensions.extend_locations(
                stored.locations,
                with_parents.cities,
                with_parents.zipcodes,
                accepted,
                ids_in_use("locations"),
            ),
        )

    @cached_property
    def affected(self) -> Warehouse:
        """The data this load can modify: dimension tables and stored listings with a delivered key.

        The version history is restricted to those listings' open versions.
        """
        stored = self.stored
        affected_ids = stage(
            stored.listings.join(
                self.entries.select(BUSINESS_KEY), BUSINESS_KEY, "left_semi"
            ).select("id")
        )

        def filter_affected(
            table: DataFrame, join_key: str = "listing_id"
        ) -> DataFrame:
            return table.join(
                affected_ids.toDF(join_key), join_key, "left_semi"
            ).select(table.columns)

        return replace(
            stored,
            listings=filter_affected(stored.listings, "id"),
            listing_versions=filter_affected(
                stored.listing_versions.filter(F.col("valid_to").isNull())
            ),
            listing_descriptions=filter_affected(stored.listing_descriptions),
            stored_snapshot=None,
        )

    @cached_property
    def _master(self) -> DataFrame:
        """Upserted master rows for the delivered listings. Only new ones have a ``first_batch``."""
        lookups, affected = run_concurrently(
            self.stored.spark, [lambda: self.with_lookups, lambda: self.affected]
        )
        resolved = dimensions.with_foreign_keys(self.entries, lookups)
        attributes = (*FOREIGN_KEYS, *STABLE_ATTRIBUTES)
        updates = (
            resolved.groupBy(BUSINESS_KEY)
            .agg(
                F.max(F.struct(BATCH_COLUMN, *attributes)).alias("latest"),
                F.min(BATCH_COLUMN).alias("first_batch"),
            )
            .select(
                BUSINESS_KEY,
                "latest.*",
                "first_batch",
                F.lit(self.load_time).alias("created_at"),
            )
        )
        existing = affected.listings.withColumn("first_batch", F.lit(None))
        used_ids = [
            self.stored.listings.select("id"),
            *self.stored.ids_in_use("listings"),
        ]
        return stage(upsert_master(existing, stage(updates), used_ids))

    @property
    def listings(self) -> DataFrame:
        """The master table after the load."""
        patch = Patch(
            self._master.select(BUSINESS_KEY), self._master.drop("first_batch")
        )
        return patch.apply(self.stored.listings)

    @cached_property
    def _text_rows(self) -> DataFrame:
        """The ``row`` id of each listing's description, from the latest batch that has one."""
        rows_with_text = self._of_known(self.entries.filter("has_text"))
        return stage(
            rows_with_text.groupBy("listing_id").agg(
                F.max_by("row", BATCH_COLUMN).alias("row")
            )
        )

    @cached_property
    def descriptions(self) -> DataFrame:
        """The descriptions table after the load."""
        return self._with_new_texts(self.stored)

    @cached_property
    def incoming(self) -> DataFrame:
        """Typed measures per listing and batch, for listings present in the master table."""
        return self._of_known(self.entries).select(
            "listing_id", BATCH_COLUMN, "valid_from", *MEASURES, "source_change_ts"
        )

    @cached_property
    def delta(self) -> DataFrame:
        """Incoming rows that differ from the version that is open as of their batch."""
        return stage(scd2.detect_changes(self.affected.listing_versions, self.incoming))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse after the load."""
        with_listings = replace(
            self.with_lookups, listings=self.listings, stored_snapshot=None
        )
        delta, descriptions = run_concurrently(
            with_listings.spark, [lambda: self.delta, lambda: self.descriptions]
        )
        versions = scd2.apply_changes(self.stored.listing_versions, delta)
        return replace(
            with_listings, listing_versions=versions, listing_descriptions=descriptions
        )

    @cached_property
    def outcome(self) -> Warehouse:
        """The staged replacement for ``affected``. Its size scales with the deliveries.

        Dimension tables with no new rows are returned as the original stored DataFrame objects.
        """
        master = self._master.drop("first_batch")
        affected = self.affected
        extended = self.with_lookups

        def stage_versions() -> DataFrame:
            new_versions = scd2.scd2_open(self.stored.listing_versions, self.delta)
            return stage(
                scd2.scd2_close(affected.listing_versions, self.delta).unionByName(
                    new_versions
                )
            )

        def stage_descriptions() -> DataFrame:
            return stage(self._with_new_texts(affected))

        def select_dimension(name: str) -> DataFrame:
            return max(
                affected.tables[name], extended.tables[name], key=DataFrame.count
            )

        jobs = {
            name: partial(select_dimension, name)
            for name in extended.tables_replaced_since(self.stored)
        }
        jobs |= {
            "listing_versions": stage_versions,
            "listing_descriptions": stage_descriptions,
        }
        return Warehouse(
            listings=master,
            **dict(zip(jobs, run_concurrently(affected.spark, jobs.values()))),
        )

    def diagnostics(self, written: Warehouse | None = None) -> DataFrame:
        """Return row counts for the load and its result as ``(metric, value)`` rows.

        Terrace areas are also counted, because the column is so sparse that a parsing error would
        otherwise go unnoticed. Pass the ``written`` warehouse, if available, to avoid recomputing it.
        """
        result = written or self.warehouse
        terrace_tables = {
            "incoming": self.incoming,
            "version": result.listing_versions,
            "current": result.snapshot(),
        }
        count_only_tables = {
            "staged": self.rows,
            "delta": self.delta,
            "description": result.listing_descriptions,
        }
        counts = [
            _aggregate_metrics(table, name, rows=F.count("*"))
            for name, table in count_only_tables.items()
        ]
        counts += [
            _aggregate_metrics(
                table,
                name,
                rows=F.count("*"),
                rows_with_terrace_area=F.count("terrace_area"),
                rows_without_terrace_area=F.count_if(F.col("terrace_area").isNull()),
            )
            for name, table in terrace_tables.items()
        ]
        return reduce(DataFrame.union, counts)

    def _with_new_texts(self, warehouse: Warehouse) -> DataFrame:
        """Upsert descriptions, selecting them by row id first so text is shuffled at most once."""
        updates = self.rows.join(self._text_rows, "row").select("listing_id", "body")
        return upsert_descriptions(
            warehouse.listing_descriptions, updates, owners=self._text_rows
        )

    def _of_known(self, df: DataFrame) -> DataFrame:
        """Keep rows whose listing is in the master table as of their batch, adding ``listing_id``."""
        listing_keys = self._master.select(
            BUSINESS_KEY, F.col("id").alias("listing_id"), "first_batch"
        )
        exists_as_of_batch = F.col("first_batch").isNull() | (
            F.col("first_batch") <= F.col(BATCH_COLUMN)
        )
        return df.join(listing_keys, BUSINESS_KEY).filter(exists_as_of_batch)


def load(
    stored: Warehouse,
    deliveries: DataFrame,
    load_time: datetime,
    on_fault: OnFault = "abort",
) -> Load:
    """Merge ``deliveries`` without modifying stored data. The result is in ``Load.warehouse``.

    ``load_time`` is the creation time of new listings and the default ``valid_from`` for undated
    rows. A blank or duplicate key, a malformed timestamp or a numeric overflow raises
    ``InvalidDeliveryError``. With ``on_fault="reject"``, such rows are reported in ``Load.rejects``
    and the remaining rows are loaded.
    """
    if on_fault not in get_args(OnFault):
        raise ValueError(
            f"on_fault must be one of {get_args(OnFault)}, not {on_fault!r}"
        )
    job = Load(stored, deliveries, load_time)
    if on_fault == "abort":
        invalid_rows = job.rejects.filter(F.col("reason") != MISSING_DIMENSION)
        if counts := dict(invalid_rows.groupBy("reason").count().collect()):
            raise InvalidDeliveryError(counts)
    return job


def _with_staged_tables(warehouse: Warehouse, **tables: DataFrame) -> Warehouse:
    return replace(
        warehouse, **dict(zip(tables, stage_all(*tables.values()), strict=True))
    )


def _aggregate_metrics(df: DataFrame, prefix: str, **aggregates: Column) -> DataFrame:
    totals = df.agg(
        *(expr.alias(f"{prefix}_{name}") for name, expr in aggregates.items())
    )
    return totals.unpivot([], None, "metric", "value")
