"""Tests for integrity rules, metrics and quality checks on valid and corrupt synthetic data."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest

from mansard.model import METRICS_SCHEMA
from mansard.operators import checks
from mansard.operators.backfill import backfill_metrics
from mansard.operators.constraints import check_keys
from mansard.operators.metrics import daily_metrics, upsert_metrics
from mansard.plans.integrity import check_warehouse_integrity
from mansard.plans.monitoring import run_quality_checks, summarize_quality_checks
from mansard.session import create_local_df
from tests.building import (
    make_listing_row,
    day,
    records,
    collect_tuples,
    version,
    make_warehouse,
)
from tests.comparing import assert_same_rows

TODAY = day(10).date()


def make_volume_metrics_df(spark, totals: dict[int, int]):
    rows = [
        {"metric_date": day(n).date(), "total_current": total}
        for n, total in totals.items()
    ]
    return records(spark, rows, METRICS_SCHEMA)


@pytest.fixture(scope="module")
def sound(spark):
    versions = [
        version(1, 1, 2, price=900),
        version(1, 2, price=100, area=10, terrace_area=0, floor=-5),
        version(2, price=200, floor=300),
        version(3, 1, 2),
    ]
    listings = [
        make_listing_row(1, build_year=1800),
        make_listing_row(2, build_year=2100),
        make_listing_row(3),
    ]
    return make_warehouse(
        spark, listings, versions, texts={1: "text", 2: "", 3: "not current"}
    )


def count_violations(warehouse) -> dict[str, int]:
    return {
        f"{table}.{rule}": n
        for table, rule, n in check_warehouse_integrity(warehouse).collect()
        if n
    }


def test_boundary_values_and_nulls_are_not_violations(sound):
    assert count_violations(sound) == {"zipcodes.five_digits(code)": 1}


def test_counts_each_violation_type(spark):
    corrupt_warehouse = make_warehouse(
        spark,
        [
            make_listing_row(1, build_year=1799),
            make_listing_row(1, location_id=9),
            make_listing_row(2, location_id=None),
        ],
        [
            version(1, price=-1),
            version(1, floor=301),
            version(1, room_count=-1),
            version(7),
        ],
        texts={8: "orphan"},
        zipcodes=[{"zipcode_id": 1, "code": "01000\n"}],
    )
    assert count_violations(corrupt_warehouse) == {
        "zipcodes.five_digits(code)": 1,
        "locations.foreign_key(zipcode_id)": 1,
        "listings.in_range(build_year)": 1,
        "listings.unique(id)": 1,
        "listings.unique(external_listing_id)": 1,
        "listings.not_null(location_id)": 1,
        "listings.foreign_key(location_id)": 1,
        "listing_versions.non_negative(price)": 1,
        "listing_versions.non_negative(room_count)": 1,
        "listing_versions.in_range(floor)": 1,
        "listing_versions.foreign_key(listing_id)": 1,
        "listing_versions.one_open_version(listing_id)": 2,
        "listing_descriptions.foreign_key(listing_id)": 1,
    }


def test_unique_constraint_ignores_keys_containing_null(spark):
    df = create_local_df(spark, [(1, None), (1, None), (1, 2), (1, 2)], "a int, b int")
    assert dict(check_keys(df, [["a", "b"]]).collect()) == {"unique(a, b)": 1}


def test_daily_metrics_use_snapshot_but_count_all_descriptions(sound):
    assert_same_rows(
        daily_metrics(sound, TODAY).collect(), [(TODAY, 2, 150, 195, 10, 10, 1, 1, 2)]
    )


def test_metrics_are_null_for_empty_snapshot(spark):
    metrics_df = daily_metrics(make_warehouse(spark), TODAY)
    assert collect_tuples(metrics_df) == [
        (TODAY, 0, None, None, None, None, None, None, 0)
    ]
    assert metrics_df.dtypes == make_volume_metrics_df(spark, {}).dtypes


def test_upsert_replaces_metrics_for_same_date(spark):
    merged_df = upsert_metrics(
        make_volume_metrics_df(spark, {1: 10, 2: 20}),
        make_volume_metrics_df(spark, {2: 5, 3: 30}),
    )
    assert_same_rows(
        merged_df.collect(),
        make_volume_metrics_df(spark, {1: 10, 2: 5, 3: 30}).collect(),
    )


def test_volume_drift_is_measured_against_previous_calendar_day(spark):
    history_df = make_volume_metrics_df(
        spark, {1: 100, 2: 150, 4: 100, 5: 151, 6: 0, 7: 1}
    )
    passed_by_date = dict(
        collect_tuples(checks.check_volume_drift(history_df), "metric_date", "passed")
    )
    assert sorted(date.day for date in passed_by_date if not passed_by_date[date]) == [
        5,
        6,
        7,
    ]


@pytest.mark.parametrize("malformed, passed", [(1, True), (2, False)])
def test_postcode_coverage_must_reach_the_threshold(spark, malformed, passed):
    listings = [
        make_listing_row(n, location_id=2 if n < malformed else 1) for n in range(20)
    ]
    warehouse = make_warehouse(spark, listings, [version(n) for n in range(20)])
    assert checks.check_format_coverage(warehouse).first().passed is passed


def test_valid_warehouse_passes_quality_checks(spark, sound):
    results_df = run_quality_checks(
        sound, make_volume_metrics_df(spark, {8: 99, 9: 2, 10: 2}), TODAY
    )
    assert collect_tuples(summarize_quality_checks(results_df)) == [(5, True, [])]


def test_empty_snapshot_fails_all_checks_except_coverage(spark, sound):
    warehouse = replace(
        sound, listing_versions=sound.listing_versions.dropna(subset=["valid_to"])
    )
    summary = summarize_quality_checks(
        run_quality_checks(
            warehouse, make_volume_metrics_df(spark, {9: 2, 10: 0}), TODAY
        )
    ).first()
    assert not summary.passed
    assert summary.issues == [
        "Current adverts went from 2 to 0 in a day, by more than 50%.",
        "No current advert has a description.",
        "No current advert has a terrace_area.",
        "There are no current adverts.",
    ]


def reference_metrics(listings, versions, date) -> tuple:
    day_end = day(date.day) + timedelta(days=1)
    has_valid_zip = {
        row["id"]: row["location_id"] != 2
        for row in listings
        if row["location_id"] != 9
    }
    active_versions = [
        v for v in versions if v["valid_from"] < day_end <= (v["valid_to"] or day_end)
    ]
    latest_by_id = {
        v["listing_id"]: v
        for v in sorted(active_versions, key=lambda v: v["valid_from"])
    }
    rows = [
        row for listing_id, row in latest_by_id.items() if listing_id in has_valid_zip
    ]
    if not rows:
        return (date, 0, *[None] * 7)
    quantiles = [
        np.quantile(
            [row[column] for row in rows if row[column] is not None], probability
        )
        for column in ("price", "area")
        for probability in (0.5, 0.95)
    ]
    coverage = np.mean([has_valid_zip[row["listing_id"]] for row in rows])
    terrace_count = sum(row["terrace_area"] is not None for row in rows)
    return (date, len(rows), *quantiles, coverage, terrace_count, None)


def test_backfill_matches_daily_snapshots_with_overlapping_versions(spark):
    choice = random.Random(8).choice
    listings = [
        make_listing_row(n, location_id=choice([1, 1, 1, 2, 9])) for n in range(30)
    ]
    times = [3 + step / 2 for step in range(24)]
    versions = [
        version(
            choice([0] * 15 + list(range(32))),
            choice(times),
            choice([None, *times]),
            price=choice([None, *range(100, 140)]),
            area=choice(range(10, 20)),
            terrace_area=choice([None, 5]),
        )
        for _ in range(400)
    ]
    dates = [day(day_num).date() for day_num in range(1, 13)]

    metrics_df = backfill_metrics(
        make_warehouse(spark, listings, versions), (dates[0], dates[-1])
    )

    assert_same_rows(
        metrics_df.collect(), [reference_metrics(listings, versions, d) for d in dates]
    )


def test_backfill_is_empty_without_history(spark):
    assert backfill_metrics(make_warehouse(spark)).isEmpty()


def test_mistyped_year_adds_only_one_backfill_date(spark):
    start_times = [datetime(year, 1, 1) for year in (224, 1024, 2024, 2099)]
    versions = [
        version(n, price=10 * n) | {"valid_from": start}
        for n, start in enumerate(start_times)
    ]
    warehouse = make_warehouse(spark, [make_listing_row(n) for n in range(4)], versions)

    history_df = backfill_metrics(warehouse)

    expected = [(start.date(), n + 1, 5 * n) for n, start in enumerate(start_times)]
    assert (
        sorted(collect_tuples(history_df, "metric_date", "total_current", "price_p50"))
        == expected
    )
    earliest_date = start_times[0].date()
    assert daily_metrics(warehouse, earliest_date).first().metric_date == earliest_date
    assert run_quality_checks(warehouse, history_df, earliest_date).count() == 5
