"""Tests for profiling reports and plausibility rules, using small synthetic DataFrames."""

from math import nan

import pytest

from mansard.operators import profile, rules
from mansard.operators.inference import infer_types
from mansard.plans.cleaning import steps
from mansard.plans.profiling import profile_feed
from mansard.session import create_local_df
from tests.building import day, make_single_column_df, collect_tuples, collect_column


def test_schema_report_distinguishes_long_strings_with_common_prefix(spark):
    prefix = "é" * 30_000
    rows = [(prefix + "a", nan), (prefix + "b", None), (prefix + "b", 1.0)]
    df = create_local_df(spark, rows, "`free.text` string, x double")
    assert collect_tuples(profile.profile_schema(df)) == [
        ("x", "double", 1, 2, 66.67),
        ("free.text", "string", 2, 0, 0),
    ]
    assert collect_tuples(profile.profile_missing(df)) == [
        ("x", 2, 66.67),
        ("free.text", 0, 0),
    ]


def test_duplicate_detection_treats_nulls_as_equal(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), (None, None), (None, None), ("b", 1)]
    df = create_local_df(spark, rows, "key string, x int")
    assert collect_tuples(profile.profile_duplicates(df, "key")) == [(2, 3)]
    assert collect_tuples(profile.profile_duplicates(df, "absent")) == [(2, None)]
    assert (
        collect_column(profile.duplicate_key_rows(df, "key"), "key")
        == ["a"] * 3 + [None] * 2
    )


def test_duplicate_key_count_matches_rows_removed_by_deduplication(spark):
    keys = ["7", " 7", "7\t", "8", "8\xa0", "9", None]
    feed_df = create_local_df(spark, enumerate(keys), "line_no long, listing_id string")

    removed_count = feed_df.count() - steps.latest_per_key(feed_df).count()

    assert collect_tuples(
        profile.profile_duplicates(feed_df.drop("line_no"), "listing_id")
    ) == [(0, 3)]
    assert removed_count == 3
    duplicates_df = profile.duplicate_key_rows(feed_df, "listing_id", "line_no")
    assert collect_column(duplicates_df, "listing_id") == keys[:5]


def test_type_inference_preserves_precision_of_large_ids(spark):
    rows = [(str(2**63 - offset), str(2**64 + offset)) for offset in (1, 2, 3)]
    typed_df = infer_types(
        create_local_df(spark, rows, "fits string, overflows string")
    )

    assert typed_df.dtypes == [("fits", "bigint"), ("overflows", "string")]
    assert collect_tuples(typed_df) == [
        (int(fits), overflows) for fits, overflows in rows
    ]
    assert collect_tuples(profile.profile_duplicates(typed_df, "fits")) == [(0, 0)]


def test_preview_returns_first_rows_by_line_number_after_shuffle(spark):
    feed_df = (
        spark.range(100).selectExpr("(id * 37 % 100) * 3 AS line_no").repartition(4)
    )
    assert collect_column(
        profile.profile_preview(feed_df, "line_no"), "line_no"
    ) == list(range(0, 75, 3))


def test_category_report_counts_distinct_raw_values_but_lists_trimmed_values(spark):
    rows = [
        (kind, str(n), n) for n, kind in enumerate(["b", " b", "a", "c", None, "b\t"])
    ]
    df = create_local_df(spark, rows, "kind string, many string, number int")
    report_df = profile.profile_categories(df, max_distinct=5, top=3)
    assert collect_tuples(report_df) == [("kind", 5, "b:3; a:1; c:1")]


def test_flag_report_ignores_case_and_padding(spark):
    rows = [("Oui", True), (" oui", True), (None, False)]
    df = create_local_df(spark, rows, "Has_lift string, is_new boolean")
    assert sorted(collect_tuples(profile.profile_flags(df))) == [
        ("Has_lift", 2, "oui:2; nan:1"),
        ("is_new", 2, "true:2; false:1"),
    ]


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    names = [
        "Hautpré",
        "Hautpré",
        "HAUTPRE",
        "Hautpre\u0301",
        " Hautpré\t",
        "Haut-Pré",
        None,
    ]
    variants_df = profile.spelling_variants(make_single_column_df(spark, names), "x")
    assert sorted(collect_tuples(variants_df)) == sorted(
        ("Hautpré", name, 1) for name in names[2:5]
    )


def test_date_reports_parse_strings_before_comparing(spark):
    rows = [
        ("2024-01-03", " 2024-01-02"),
        ("2024-01-01T00:00:00", "2024-01-01"),
        ("later", None),
    ]
    df = create_local_df(spark, rows, "start_date string, change_date string")
    assert collect_tuples(profile.profile_dates(df)) == [
        ("start_date", 1, day(1), day(3)),
        ("change_date", 1, day(1), day(2)),
    ]
    assert collect_tuples(profile.date_order_violations(df, *df.columns)) == [
        (day(3), day(2))
    ]


def test_numeric_report_interpolates_quartiles(spark):
    rows = [(value, None) for value in (-2.0, 0.0, 1.0, 5.0, nan, None)]
    df = create_local_df(spark, rows, "x double, empty int")
    assert sorted(collect_tuples(profile.profile_numerics(df))) == [
        ("empty", 6, 0, 0, None, None, None, None, None),
        ("x", 2, 1, 1, -2, -0.5, 0.5, 2, 5),
    ]


@pytest.mark.parametrize(
    "values, outliers",
    [
        ([1, 2, 3, 4, 100, nan], 1),
        ([-1, 2, 3, 4, 7], 0),
        ([5, 5, 5, 5, 100], 0),
        ([None], 0),
    ],
    ids=["far value", "on the fences", "no spread", "no values"],
)
def test_counts_iqr_outliers(spark, values, outliers):
    assert collect_tuples(
        profile.iqr_outliers(make_single_column_df(spark, values, "double"))
    ) == [("x", outliers)]


def test_detects_outliers_per_group(spark):
    groups = {
        None: [1, 2, 3, 4, 100, nan],
        "dear": [98, 99, 100, 101, 1],
        "flat": [5, 5, 5, 5, 9],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    outliers_df = profile.group_outliers(
        create_local_df(spark, rows, "g string, x double"), ["g"], "x"
    )
    assert set(collect_tuples(outliers_df)) == {(None, 100, 2, 4), ("dear", 1, 98, 100)}


def test_issue_report_lists_only_violated_rules(spark):
    rows = [(None, 0.0, 2.5, 1799), (0.0, None, None, 2100), (-1.0, 5.0, 3.0, None)]
    df = create_local_df(
        spark, rows, "price double, area double, room_count double, year int"
    )
    assert sorted(collect_tuples(rules.issue_report(df))) == [
        ("area", "non-positive areas: 1"),
        ("price", "negative values: 1"),
        ("price", "zero/negative or null values: 3"),
        ("room_count", "non-integer counts: 1"),
        ("year", "suspicious years: 1"),
    ]


def test_cities_are_flagged_only_above_postcode_cardinality_threshold(spark):
    rows = [("a", "1"), ("a", "1"), ("a", None), (None, "1"), (None, "2"), ("b", None)]
    df = create_local_df(spark, rows, "city string, zipcode string")
    cardinality_df = profile.group_cardinality(df, "city", "zipcode")
    assert collect_tuples(cardinality_df) == [(None, 2), ("a", 1), ("b", 0)]
    assert collect_column(
        rules.count_cardinality_violations(df, threshold=1), "violations"
    ) == [1]


def test_type_inference_uses_all_values(spark):
    rows = [(" 1", "1", "TRUE", "1", None), (None, "2.5e1", "false", "12d", None)]
    df = create_local_df(
        spark, rows, "a string, b string, c string, d string, e string"
    )
    typed_df = infer_types(df)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
    ]
    assert collect_tuples(typed_df) == [
        (1, 1.0, True, "1", None),
        (None, 25.0, False, "12d", None),
    ]


@pytest.mark.parametrize("values", [[], ["a"]], ids=["no rows", "one row"])
def test_profile_feed_omits_inapplicable_reports(spark, values):
    reports = profile_feed(make_single_column_df(spark, values))
    row_counts = {name: report_df.count() for name, report_df in reports.items()}
    assert row_counts == {
        **dict.fromkeys(["shape", "schema", "missing", "duplicates"], 1),
        **dict.fromkeys(["preview", "categories"], len(values)),
        **dict.fromkeys(["numerics", "outliers", "issues"], 0),
    }
