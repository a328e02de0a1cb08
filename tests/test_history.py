"""Tests for ordering and version history operators, including histories that span partitions."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from mansard.operators.ordering import with_position, with_previous
from mansard.operators.timeline import find_history_defects, build_version_history
from mansard.session import create_local_df
from tests.building import (
    make_listing_row,
    day,
    collect_tuples,
    version,
    make_warehouse,
)


def test_positions_are_consecutive_across_partitions(spark, as_on_a_cluster):
    numbered_df = with_position(
        spark.range(1000).repartition(5), [F.desc("id")], "position"
    )
    assert sorted(collect_tuples(numbered_df)) == [(n, 1000 - n) for n in range(1000)]


def test_previous_values_carry_across_hot_key_partitions(spark, as_on_a_cluster):
    choice = random.Random(4).choice
    rows = [
        (choice(["hot"] * 9 + ["a", "z", None]), n, choice([None, n]))
        for n in range(900)
    ]
    # Include a run of nulls that is longer than one partition.
    rows = [(key, n, None if 200 < n < 700 else value) for key, n, value in rows]
    df = create_local_df(spark, rows, "key string, n int, x int").repartition(4)

    result_df = with_previous(df, ["key"], [F.asc("n")], F.col("x"), "previous")

    last_by_key, expected = {}, []
    for key, n, value in rows:
        expected.append((n, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    assert sorted(collect_tuples(result_df, "n", "previous")) == expected


def test_builds_version_history_in_event_time_order(spark):
    observations = [
        ("A", 1, day(1), 100),
        ("A", 2, day(5), None),
        ("A", 3, day(2), 100),
        ("A", 4, day(3), 90),
        ("A", 5, day(5), 100),
        ("B", 6, day(1), None),
        ("B", 7, None, 1),
        (None, 8, day(1), 1),
    ]
    schema = "listing_id string, line_no int, valid_from timestamp, x int"
    df = create_local_df(spark, observations, schema)
    assert sorted(collect_tuples(build_version_history(df, tracked=["x"]))) == [
        ("A", 1, day(1), day(3), 100),
        ("A", 2, day(5), day(5), None),
        ("A", 4, day(3), day(5), 90),
        ("A", 5, day(5), None, 100),
        ("B", 6, day(1), None, None),
    ]


def test_detects_each_history_defect_type(spark):
    versions = [
        version(1, 1, 2, price=1),
        version(1, 2, 3, price=3),
        version(1, 2, 2, price=2),
        version(1, 4, 6, price=4),
        version(1, 5, 7, price=5),
        version(1, 7, None, price=5),
        version(1, 9, 8, price=6),
        version(2, 20, None),
    ]
    defects_df = find_history_defects(
        make_warehouse(spark, versions=versions).listing_versions
    )
    assert sorted(collect_tuples(defects_df.drop("listing_id"))) == [
        (4, 2, "gap"),
        (5, 4, "overlap"),
        (6, 5, "redundant"),
        (7, 6, "ends_before_start"),
        (7, 6, "overlap"),
    ]


def test_point_in_time_snapshot_selects_effective_version(spark):
    versions = [
        version(1, 1, 3, price=1),
        version(1, 3, None, price=2),
        version(1, 5, 6, price=3),
    ]
    warehouse = make_warehouse(spark, [make_listing_row(1)], versions)

    def get_prices(as_of):
        return [
            price for (price,) in collect_tuples(warehouse.snapshot(as_of), "price")
        ]

    timestamps = [
        day(0),
        day(3) - timedelta(microseconds=1),
        day(3),
        day(5),
        day(6),
        None,
    ]
    assert [get_prices(as_of) for as_of in timestamps] == [[], [1], [2], [3], [2], [2]]
