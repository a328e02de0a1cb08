"""Test batch and streaming publishing to the store using synthetic deliveries."""

from dataclasses import replace
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.sql import functions as F

from mansard.model import BATCH_COLUMN, BUSINESS_KEY, METRICS_SCHEMA
from mansard.operators.patch import Patch
from mansard.plans import publishing
from mansard.plans.integrity import check_warehouse_integrity
from mansard.plans.loading import InvalidDeliveryError, load
from mansard.sources.csv import write_clean_csv
from mansard.sources.editions import ConcurrentWriteError, EditionManager
from mansard.sources.store import Store
from mansard.sources.tables import read_warehouse
from mansard.streaming.deliveries import resolve_delivery_path, start_delivery_stream
from tests.building import (
    NOW,
    make_listing_row,
    day,
    make_delivery_row,
    make_deliveries_df,
    make_single_column_df,
    records,
    collect_tuples,
    version,
    make_warehouse,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_missing_tables_read_as_empty_but_missing_directory_raises(
    spark, store, tmp_path
):
    assert store.warehouse().snapshot().isEmpty() and store.metrics().isEmpty()
    assert read_warehouse(spark, str(tmp_path)).listings.isEmpty()
    with pytest.raises(FileNotFoundError):
        read_warehouse(spark, str(tmp_path / "misspelt"))


def test_publishing_stale_draft_raises_concurrent_write_error(spark, tmp_path):
    editions = EditionManager(spark, str(tmp_path))
    first_draft, second_draft = (
        editions.draft(editions.latest(), {"stream": batch_id}) for batch_id in (1, 2)
    )

    editions.publish(first_draft)
    with pytest.raises(ConcurrentWriteError):
        editions.publish(second_draft)

    assert editions.latest() == first_draft


def test_failed_publish_leaves_store_unchanged(spark, store):
    imported_edition = publishing.publish_import(
        store, make_warehouse(spark, [make_listing_row(1)], [version(1)])
    )

    def make_prices_negative(warehouse):
        versions_df = warehouse.listing_versions.withColumn(
            "price", F.lit(-1).cast("decimal(12,2)")
        )
        return replace(warehouse, listing_versions=versions_df)

    with pytest.raises(FileExistsError):
        publishing.publish_import(store, make_warehouse(spark))
    with pytest.raises(InvalidDeliveryError):
        publishing.publish_load(
            store, make_deliveries_df(spark, [make_delivery_row("")]), NOW
        )
    with pytest.raises(publishing.IntegrityError) as exc_info:
        publishing.publish_change(store, make_prices_negative)

    # The imported postcode "2A" is also invalid, but pre-existing violations are excluded.
    assert exc_info.value.violations == {"listing_versions.non_negative(price)": 1}
    assert store.loads.latest() == imported_edition
    assert collect_tuples(store.warehouse().snapshot(), "id", "price") == [(1, None)]


def count_written_rows(edition) -> dict[str, int]:
    """Return the row count of each table in the edition's directory, excluding load reports."""
    table_paths = {path.stem: path for path in Path(edition.path).glob("*.parquet")}
    data_tables = table_paths.keys() - {"violations", "load_rejects"}
    return {
        name: pyarrow.dataset.dataset(table_paths[name]).count_rows()
        for name in data_tables
    }


def test_incremental_load_writes_only_changes(spark, store):
    listing_ids = range(1, 31)
    history = [
        version(n, *interval, price=100)
        for n in listing_ids
        for interval in ((1, 2), (2, None))
    ]
    invalid_version = version(2, 1, price=-1)
    descriptions = dict.fromkeys(listing_ids, "as it was")
    initial_warehouse = make_warehouse(
        spark,
        [make_listing_row(n) for n in listing_ids],
        [*history, invalid_version],
        descriptions,
    )
    publishing.publish_import(store, initial_warehouse)

    def make_patch_counts(row_count: int, *table_names: str) -> dict[str, int]:
        return {
            dataset: row_count
            for name in table_names
            for dataset in (name, f"{name}.keys")
        }

    price_update = make_delivery_row("A1", 5, price="90", description_fr="as it was")
    location_update = make_delivery_row(
        "A2", 5, batch=2, price="80", city="Neuville", description_fr="new"
    )
    new_listings = [make_delivery_row(key, 6, batch=3) for key in ("N1", "N2", "N3")]
    steps = [
        (
            [price_update],
            {"closed_versions": 1}
            | make_patch_counts(1, "open_versions", "current_listings"),
        ),
        ([price_update], {}),
        (
            [location_update],
            {"closed_versions": 2, "cities": 3, "locations": 4}
            | make_patch_counts(1, "listings", "listing_descriptions")
            | make_patch_counts(2, "open_versions", "current_listings"),
        ),
        # The patches would now exceed 10% of these tables, triggering a full rewrite.
        (
            new_listings,
            dict.fromkeys(["listings", "open_versions", "current_listings"], 33),
        ),
    ]
    for rows, expected in steps:
        result = publishing.publish_load(store, make_deliveries_df(spark, rows), NOW)
        assert count_written_rows(result.edition) == expected

    expected_warehouse = load(
        initial_warehouse,
        make_deliveries_df(spark, [price_update, location_update, *new_listings]),
        NOW,
    ).warehouse
    stored_warehouse = store.warehouse()
    for name, stored_df in stored_warehouse.tables.items():
        comparison_dfs = (
            df.drop("listing_version_id")
            for df in (stored_df, expected_warehouse.tables[name])
        )
        assert_same_rows(*(df.collect() for df in comparison_dfs))
    assert_same_rows(
        stored_warehouse.snapshot().collect(), expected_warehouse.snapshot().collect()
    )
    assert_same_rows(
        store.violations().collect(),
        check_warehouse_integrity(stored_warehouse).collect(),
    )


def test_deletion_writes_only_deleted_keys(spark, store):
    listing_ids = range(1, 31)
    history = [
        version(n, *interval, price=100)
        for n in listing_ids
        for interval in ((1, 2), (2, None))
    ]
    invalid_versions = [version(30, 0, 1, price=-1), version(5, 0, 1, price=-1)]
    initial_warehouse = make_warehouse(
        spark,
        [make_listing_row(n) for n in listing_ids],
        history + invalid_versions,
        {5: "text"},
    )
    publishing.publish_import(store, initial_warehouse)

    edition = publishing.publish_deletion(
        store, make_single_column_df(spark, ["A30", "?", None], name=BUSINESS_KEY)
    )

    tables = ["listings", "open_versions", "closed_versions", "current_listings"]
    assert count_written_rows(edition) == dict.fromkeys(tables, 0) | {
        f"{t}.keys": 1 for t in tables
    }
    stored_warehouse = store.warehouse()
    assert sorted(collect_tuples(stored_warehouse.snapshot(), "id")) == [
        (n,) for n in range(1, 30)
    ]
    assert stored_warehouse.listing_versions.count() == 2 * 29 + 1
    assert_same_rows(
        store.violations().collect(),
        check_warehouse_integrity(stored_warehouse).collect(),
    )


def test_delete_patch_does_not_affect_rows_appended_later(spark, tmp_path):
    editions = EditionManager(spark, str(tmp_path))
    schema = "note string, id long"

    def publish_and_read(write_fn, change) -> list[tuple]:
        draft = editions.draft(editions.latest())
        write_fn(draft, "notes", change)
        editions.publish(draft)
        return sorted(
            collect_tuples(
                editions.read(editions.latest(), "notes", schema).filter("id < 2")
            )
        )

    def make_notes_df(note: str, ids):
        return records(spark, [{"note": note, "id": n} for n in ids], schema)

    def make_delete_patch(*ids: int) -> Patch:
        return Patch(
            make_single_column_df(spark, ids, "long", "id"), make_notes_df("", [])
        )

    assert publish_and_read(editions.replace, make_notes_df("old", range(30))) == [
        ("old", 0),
        ("old", 1),
    ]
    assert publish_and_read(editions.amend, make_delete_patch(0)) == [("old", 1)]
    assert publish_and_read(editions.append, make_notes_df("new", [0, 1])) == [
        ("new", 0),
        ("new", 1),
        ("old", 1),
    ]
    assert publish_and_read(editions.amend, make_delete_patch(1)) == [("new", 0)]
    assert publish_and_read(editions.amend, make_delete_patch(7, 8, 9)) == [("new", 0)]
    assert not editions.latest().patches


@pytest.mark.parametrize("rewrite", [False, True])
def test_deletion_resolves_duplicate_version_id_violation(spark, store, rewrite):
    listing_ids = range(1, 21)
    history = [version(n, listing_version_id=max(n, 2)) for n in listing_ids]
    publishing.publish_import(
        store,
        make_warehouse(spark, [make_listing_row(n) for n in listing_ids], history),
    )

    edition = publishing.publish_deletion(
        store, make_single_column_df(spark, ["A1"], name=BUSINESS_KEY), rewrite
    )

    assert count_written_rows(edition)["open_versions"] == (19 if rewrite else 0)
    assert collect_tuples(store.violations().filter("violations > 0"), "rule") == [
        ("five_digits(code)",)
    ]


def test_metrics_upsert_writes_only_updated_day(spark, store):
    def make_metrics_df(totals_by_day: dict[int, int]):
        rows = [
            {"metric_date": day(n).date(), "total_current": totals_by_day[n]}
            for n in totals_by_day
        ]
        return records(spark, rows, METRICS_SCHEMA)

    initial_totals = dict.fromkeys(range(1, 32), 100)
    publishing.publish_metrics(store, make_metrics_df(initial_totals))
    edition = publishing.publish_metrics(store, make_metrics_df({9: 5}))

    assert count_written_rows(edition) == {"daily_metrics": 1, "daily_metrics.keys": 1}
    assert_same_rows(
        store.metrics().collect(), make_metrics_df(initial_totals | {9: 5}).collect()
    )


@pytest.mark.parametrize("announcement", ["\n", "..", "a/../../b", "week*", "one\ntwo"])
def test_resolve_delivery_path_rejects_invalid_names(announcement):
    with pytest.raises(ValueError, match="not the name of a delivery"):
        resolve_delivery_path("inbox", announcement)


def test_stream_loads_each_ready_delivery_exactly_once(spark, store, tmp_path):
    inbox_dir = tmp_path / "in box"
    checkpoint_dir = tmp_path / "progress"

    def write_delivery(name, row, mark_ready=True):
        write_clean_csv(
            make_deliveries_df(spark, [row]).drop(BATCH_COLUMN), str(inbox_dir / name)
        )
        if mark_ready:
            (inbox_dir / f"{name}.ready").write_text(f"{name}\n")

    def run_stream():
        start_delivery_stream(
            store, str(inbox_dir), str(checkpoint_dir), clock=lambda: NOW
        ).awaitTermination()

    write_delivery("1", make_delivery_row("A", 1, price="100"))
    write_delivery("2", make_delivery_row("A", 1, price="90"))
    write_delivery(
        "still uploading", make_delivery_row("A", 9, price="1"), mark_ready=False
    )

    original_publish = store.loads.publish

    def publish_then_crash(draft):
        original_publish(draft)
        raise RuntimeError("lost before the stream could record its progress")

    store.loads.publish = publish_then_crash
    with pytest.raises(Exception, match="lost before"):
        run_stream()
    store.loads.publish = original_publish

    write_delivery("week=3", make_delivery_row("A", 3, price="80"))
    run_stream()

    assert store.loads.latest().number == 2
    versions_df = store.warehouse().listing_versions.orderBy("listing_version_id")
    assert collect_tuples(versions_df, "price", "valid_to") == [
        (100, day(1)),
        (90, day(3)),
        (80, None),
    ]
