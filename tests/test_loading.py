"""Tests for the load job, using small synthetic deliveries."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mansard.model import BATCH_COLUMN, LINE_COLUMN
from mansard.operators import scd2
from mansard.operators.headers import MissingColumnsError
from mansard.operators.keys import assign_keys
from mansard.operators.search import build_search_view, with_descriptions
from mansard.operators.upsert import cascade_delete
from mansard.plans.loading import InvalidDeliveryError, load
from mansard.scratch import checkpoint
from mansard.sources.tables import create_empty_warehouse
from mansard.warehouse import Warehouse
from tests.building import (
    NOW,
    make_listing_row,
    day,
    make_delivery_row,
    make_deliveries_df,
    make_single_column_df,
    collect_tuples,
    collect_column,
    version,
    make_warehouse,
)
from tests.comparing import assert_same_rows


def load_rows(stored: Warehouse, rows: list[dict]) -> Warehouse:
    loaded = load(
        stored, make_deliveries_df(stored.spark, rows), NOW, "reject"
    ).warehouse
    return Warehouse(**{name: checkpoint(df) for name, df in loaded.tables.items()})


def collect_listings(warehouse: Warehouse) -> dict:
    rows = with_descriptions(
        build_search_view(warehouse), warehouse.listing_descriptions
    ).collect()
    return {row.external_listing_id: row for row in rows}


def collect_history(warehouse: Warehouse) -> list[tuple]:
    listings_df = warehouse.listings.withColumnRenamed("id", "listing_id")
    versions_df = warehouse.listing_versions.join(listings_df, "listing_id")
    ordered_df = versions_df.orderBy("external_listing_id", "listing_version_id")
    return collect_tuples(
        ordered_df, "external_listing_id", "valid_from", "valid_to", "price"
    )


@pytest.fixture(scope="module")
def stored(spark):
    return make_warehouse(
        spark,
        [make_listing_row(n, build_year=1990) for n in (1, 2, 3, 4)]
        + [make_listing_row(5, location_id=70)],
        [*(version(n, price=100) for n in (1, 2, 3, 4)), version(80_000, price=1)],
        texts={1: "a long description", 2: "stays", 90_000: "orphan"},
    )


BATCHES = [
    make_delivery_row(
        " A1 ", 2, price="100", description_fr="short", item_subtype="LOFT"
    ),
    make_delivery_row("A2", 2, price="90", description_fr="  ", city=""),
    make_delivery_row("A3", None, price="80"),
    make_delivery_row(
        "N1", 2, item_type="BOAT", item_subtype="LOFT", city="belrive", zipcode="75"
    ),
    make_delivery_row("N2", 2, price="1", description_fr="too early", zipcode=None),
    make_delivery_row("N2", 3, batch=2, price="2", area="56.7700004577637"),
    make_delivery_row("N3", 2, zipcode="unknown", city="Sanscode"),
]


@pytest.fixture(scope="module")
def after(stored):
    return load_rows(stored, BATCHES)


def test_upsert_overwrites_listing_but_preserves_id_and_created_at(after):
    row = after.listings.filter("external_listing_id = 'A1'").first()
    assert (row.id, row.created_at, row.item_subtype_id, row.build_year) == (
        1,
        day(1),
        2,
        None,
    )


def test_upsert_applies_shorter_description_and_ignores_blank(after):
    listings = collect_listings(after)
    assert (listings["A1"].description_fr, listings["A2"].description_fr) == (
        "short",
        "stays",
    )


def test_incomplete_row_updates_only_measures_of_existing_listing(after):
    listings = collect_listings(after)
    assert (listings["A2"].price, listings["A2"].build_year) == (90, 1990)
    assert "N3" not in listings
    assert listings["N2"].description_fr is None
    assert [row for row in collect_history(after) if row[0] == "N2"] == [
        ("N2", day(3), None, 2)
    ]


def test_valid_from_is_kept_if_unchanged_or_absent_and_defaults_to_load_time(after):
    valid_from = {key: row.valid_from for key, row in collect_listings(after).items()}
    assert (valid_from["A1"], valid_from["A4"], valid_from["A3"]) == (
        day(1),
        day(1),
        NOW.replace(tzinfo=None),
    )


def test_lookup_tables_are_append_only(stored, after):
    def get_inserted_rows(name, *columns):
        assert stored.tables[name].exceptAll(after.tables[name]).isEmpty()
        return sorted(
            collect_tuples(after.tables[name].exceptAll(stored.tables[name]), *columns)
        )

    assert get_inserted_rows("transaction_types") == []
    assert get_inserted_rows("item_types", "code") == [("BOAT",)]
    assert get_inserted_rows("item_subtypes", "code") == [("LOFT",)]
    assert get_inserted_rows("cities", "name", "country_code") == [
        ("Sanscode", "FR"),
        ("belrive", "FR"),
    ]
    assert get_inserted_rows("zipcodes", "code") == [("00075",)]
    assert len(get_inserted_rows("locations")) == 1


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(after):
    new_listing = after.listings.filter("external_listing_id = 'N1'").first()
    assert new_listing.id > 90_000 and new_listing.location_id > 70


def test_load_preserves_table_schemas(stored, after):
    assert [t.dtypes for t in after.tables.values()] == [
        t.dtypes for t in stored.tables.values()
    ]


def test_reloading_last_batch_is_idempotent(after):
    reloaded = load_rows(after, [row for row in BATCHES if row[BATCH_COLUMN] == 2])
    for name, df in after.tables.items():
        assert_same_rows(reloaded.tables[name].collect(), df.collect())


def test_scd2_transitions_for_single_listing(spark):
    updates = [
        (1, "100"),
        (2, "100"),
        (5, "90"),
        (3, "80"),
        (5, "85"),
        (6, None),
        (7, None),
    ]
    rows = [
        make_delivery_row("A", day_num, batch, price=price)
        for batch, (day_num, price) in enumerate(updates, 7)
    ]
    # Batches must sort numerically: as strings, batch 10 would sort before batch 7.
    deliveries_df = make_deliveries_df(spark, rows).withColumn(
        BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string")
    )
    job = load(create_empty_warehouse(spark), deliveries_df, NOW)

    outcomes_df = scd2.classify_changes(
        job.stored.listing_versions, job.incoming
    ).orderBy(BATCH_COLUMN)
    expected = [
        "new",
        "unchanged",
        "changed",
        "late",
        "changed",
        "changed",
        "unchanged",
    ]
    assert collect_column(outcomes_df, "outcome") == expected
    assert collect_history(job.warehouse) == [
        ("A", day(1), day(5), 100),
        ("A", day(5), day(5), 90),
        ("A", day(5), day(6), 85),
        ("A", day(6), None, None),
    ]


def test_multi_batch_load_matches_sequential_loads(spark, stored):
    choice = random.Random(11).choice
    rows = [
        make_delivery_row(
            choice([None, *(f"A{n}" for n in range(40))]),
            choice([1, 2, 3, 4]),
            batch=choice([1, 2, 3]),
            price=choice(["100", "90", None]),
            room_count=choice(["1"] * 9 + ["99999"]),
            city=choice(["Belrive", "Neuville", ""]),
            build_year=choice(["1950", None]),
            description_fr=choice([None, "a", "bb", "cc"]),
        )
        for _ in range(150)
    ]
    sequential = stored
    for batch in (1, 2, 3):
        sequential = load_rows(
            sequential, [row for row in rows if row[BATCH_COLUMN] == batch]
        )

    single_pass = load_rows(stored, rows)

    assert collect_history(single_pass) == collect_history(sequential)
    assert_same_rows(
        *(
            [row[1:] for row in collect_listings(w).values()]
            for w in (single_pass, sequential)
        )
    )


def test_change_closes_all_open_versions_in_corrupt_history(spark):
    versions = [
        version(1, 1, price=50),
        version(1, 4, price=60),
        version(1, 0, 1, price=40),
    ]
    stored_df = make_warehouse(spark, versions=versions).listing_versions
    latest_df = stored_df.filter("price = 60").drop("listing_version_id", "valid_to")
    incoming_df = latest_df.withColumns(
        {BATCH_COLUMN: F.lit(1), "valid_from": F.lit(day(6))}
    )

    assert scd2.detect_changes(stored_df, incoming_df).isEmpty()
    repriced_df = incoming_df.withColumn(
        "price", F.lit(Decimal(50)).cast("decimal(12,2)")
    )
    closed_df = scd2.scd2_close(stored_df, scd2.detect_changes(stored_df, repriced_df))
    assert sorted(collect_tuples(closed_df, "price", "valid_to")) == [
        (40, day(1)),
        (50, day(6)),
        (60, day(6)),
    ]


INVALID_ROWS = [
    make_delivery_row(" "),
    make_delivery_row("B", change_date="yesterday"),
    make_delivery_row("C", price="99999999999"),
    make_delivery_row("D", 3, price="1"),
    make_delivery_row(
        "D ", 2, price="2", city="Refusée", description_fr="from the older row"
    ),
    make_delivery_row("E", item_subtype=" "),
    make_delivery_row(None, city=None),
    make_delivery_row("F", start_date="never used"),
]


def test_invalid_rows_abort_load_by_default(spark, stored):
    with pytest.raises(InvalidDeliveryError) as exc_info:
        load(stored, make_deliveries_df(spark, INVALID_ROWS), NOW)
    reasons = ("blank_key", "malformed_time", "number_too_large", "repeated_key")
    assert exc_info.value.counts == dict.fromkeys(reasons, 1)


def test_reject_mode_routes_invalid_rows_to_rejects(spark):
    job = load(
        create_empty_warehouse(spark),
        make_deliveries_df(spark, INVALID_ROWS),
        NOW,
        "reject",
    )

    assert sorted(collect_tuples(job.rejects, LINE_COLUMN, "reason")) == [
        (1, "blank_key"),
        (2, "malformed_time"),
        (3, "number_too_large"),
        (5, "repeated_key"),
        (6, "missing_dimension"),
        (7, "missing_dimension"),
    ]
    listings = {
        key: (row.price, row.description_fr)
        for key, row in collect_listings(job.warehouse).items()
    }
    assert listings == {"D": (1, None), "F": (None, None)}


def test_rejected_duplicate_key_row_does_not_modify_tables(stored):
    actual = load_rows(stored, INVALID_ROWS)
    expected = load_rows(stored, INVALID_ROWS[:4] + INVALID_ROWS[5:])
    for name, df in actual.tables.items():
        assert_same_rows(df.collect(), expected.tables[name].collect())


def test_diagnostics_report_input_and_output_row_counts(spark, stored):
    rows = [
        make_delivery_row("A1", 2, price="100"),
        make_delivery_row("A2", 2, price="100", terrace_area="5"),
        make_delivery_row("A2", 3, batch=2, price="100", terrace_area="6"),
        make_delivery_row(
            "A3", 0, price="1", terrace_area="7", description_fr="late, but stored"
        ),
        make_delivery_row("N1", 2),
        make_delivery_row("N2", city=None),
    ]
    assert dict(
        load(stored, make_deliveries_df(spark, rows), NOW).diagnostics().collect()
    ) == {
        "staged_rows": 6,
        "incoming_rows": 5,
        "incoming_rows_with_terrace_area": 3,
        "incoming_rows_without_terrace_area": 2,
        "delta_rows": 4,
        "version_rows": 8,
        "version_rows_with_terrace_area": 2,
        "version_rows_without_terrace_area": 6,
        "current_rows": 5,
        "current_rows_with_terrace_area": 1,
        "current_rows_without_terrace_area": 4,
        "description_rows": 4,
    }


def test_identical_rows_raise_duplicate_key_error_with_or_without_line_numbers(
    spark, stored
):
    duplicates_df = make_deliveries_df(
        spark, [make_delivery_row("A", **{LINE_COLUMN: 1})] * 2
    )
    for deliveries_df in (duplicates_df, duplicates_df.drop(BATCH_COLUMN, LINE_COLUMN)):
        with pytest.raises(InvalidDeliveryError, match="repeated_key: 1"):
            load(stored, deliveries_df, NOW)


def test_invalid_arguments_fail_fast(spark, stored):
    deliveries_df = make_deliveries_df(spark, [])
    with pytest.raises(MissingColumnsError, match="city, price"):
        load(stored, deliveries_df.drop("price", "city"), NOW)
    with pytest.raises(ValueError, match="on_fault"):
        load(stored, deliveries_df, NOW, "ignore")


def test_surrogate_keys_are_unique_compact_and_independent_of_partitioning(spark):
    new_keys_df = spark.range(5000).toDF("key")
    used_id_dfs = [make_single_column_df(spark, [7, None, 100], "long")]

    def assign_ids(df):
        return dict(assign_keys(df, "id", ["key"], used_id_dfs, lanes=16).collect())

    ids = assign_ids(new_keys_df)
    assert assign_ids(new_keys_df.repartition(7)) == ids
    assert len(set(ids.values())) == 5000
    assert 100 < min(ids.values()) and max(ids.values()) < 6500


def test_listing_delete_cascades_to_versions_and_descriptions(spark, stored):
    keys_df = make_single_column_df(
        spark, ["A1", "A1", "unknown", None], name="external_listing_id"
    )
    remaining = cascade_delete(stored, keys_df)
    assert sorted(collect_column(remaining.listings, "id")) == [2, 3, 4, 5]
    assert sorted(collect_column(remaining.listing_versions, "listing_id")) == [
        2,
        3,
        4,
        80_000,
    ]
    assert sorted(collect_column(remaining.listing_descriptions, "listing_id")) == [
        2,
        90_000,
    ]


def test_registered_views_are_queryable_with_sql(spark, stored):
    stored.register_views()
    assert spark.sql("SELECT sum(price) FROM current_listings").first()[0] == 400
    assert (
        spark.sql("SELECT count(item_type_id) FROM listings_with_type").first()[0] == 5
    )
