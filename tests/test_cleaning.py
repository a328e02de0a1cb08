"""Tests for the cleaning operators and the policy-driven cleaning job."""

import logging
import random
from collections import Counter
from datetime import datetime
from math import inf, isfinite, nan
from statistics import median

import pytest
from pyspark.sql import functions as F

from mansard.functions.columns import columns_containing, columns_named
from mansard.operators import dedup, headers, impute, sanity
from mansard.plans.cleaning import CleaningPolicy, Effect, Step, clean, steps
from mansard.plans.cleaning.settings import parse_settings
from mansard.queries.cleaning import clean_with_custom_policy
from mansard.session import create_local_df
from tests.building import day, make_single_column_df, collect_tuples, collect_column
from tests.comparing import assert_same_rows

OBSERVATION_SCHEMA = "line_no long, listing_id string, start_date string, change_date string, price string"
RECENCY_COLUMNS = ["change_date", "start_date"]


@pytest.fixture
def feed(spark):
    # Synthetic listings with deliberate data quality issues.
    rows = [
        (
            1,
            "7",
            "2024-01-01",
            "T.SELL",
            "100,5",
            "2.0",
            "1990",
            "oui",
            None,
            "1000.0",
            "old",
        ),
        (
            2,
            "7 ",
            "2024-01-05",
            "T.SELL",
            "120",
            "3.0",
            "1700",
            "oui",
            None,
            "1000.0",
            "new",
        ),
        (3, "8", "2024-01-02", None, "-1", "-2", "2001", "?", None, "75", None),
        (4, "8", "2024-01-02", None, "-1", "-2", "2001", "?", None, "75", None),
        (
            5,
            None,
            "soon",
            "T.RENT",
            "80",
            "4.0",
            "2002",
            "oui",
            None,
            "F-75001",
            "keyless",
        ),
    ]
    names = "listing_id change_date transaction_type price floor build_year has_cellar has_garden"
    string_columns = [*names.split(), "` zipcode `", "description_fr"]
    return create_local_df(
        spark,
        rows,
        ", ".join(["line_no long", *(f"{n} string" for n in string_columns)]),
    )


def test_default_steps_produce_one_typed_and_imputed_row_per_listing(feed):
    cleaned_df = clean(feed).table

    assert "has_garden" not in cleaned_df.columns
    assert (
        dict(cleaned_df.dtypes).items()
        >= {"floor": "bigint", "has_cellar": "boolean"}.items()
    )
    assert sorted(collect_tuples(cleaned_df)) == [
        (2, "7", day(5), "SELL", 120, 3, 2002, True, "01000", "new"),
        (3, "8", day(2), "nan", 100, 4, 2001, True, "01000", None),
        (5, None, None, "RENT", 80, 4, 2002, True, "75001", "keyless"),
    ]


def test_audit_and_log_report_per_step_metrics(feed, caplog):
    with caplog.at_level(logging.INFO, "mansard"):
        audit_df = clean(feed).audit()

    assert set(collect_tuples(audit_df.drop("position"))) >= {
        ("drop_exact_duplicates", None, "rows_removed", "1"),
        ("latest_per_key", None, "rows_after", "3"),
        ("null_negatives", "price", "values_nulled", "1"),
        ("null_out_of_range", "build_year", "values_nulled", "1"),
        ("drop_sparse_columns", "has_garden", "dropped", "true"),
        ("impute_medians", "price", "fill_value", "100.0"),
        ("impute_modes", "zipcode", "values_filled", "1"),
    }
    timed_steps = [
        message.split(" s: ")[1]
        for message in caplog.messages
        if message.startswith("took")
    ]
    assert " + ".join(timed_steps).split(" + ") == [
        step.name for step in steps.DEFAULT_STEPS
    ]
    assert len(caplog.messages) == len(steps.DEFAULT_STEPS) + len(timed_steps)
    assert "latest_per_key: rows 4 -> 3, columns 11 -> 11" in caplog.messages
    assert "convert_types: rows 3 -> 3, columns 11 -> 11" in caplog.messages
    assert "drop_sparse_columns: rows 3 -> 3, columns 11 -> 10" in caplog.messages


def test_empty_feed_keeps_all_columns(feed):
    result = clean(feed.limit(0))
    assert (result.table.count(), len(result.table.columns)) == (0, len(feed.columns))
    assert set(collect_column(result.audit(), "value")) == {"0", "11"}


def test_supports_custom_steps(feed):
    @steps.step(Effect.ROWS)
    def only_described(df, policy, notes):
        return df.filter(F.col("description_fr").isNotNull())

    result = clean(feed, steps=[only_described, steps.finalize_types])

    assert str(result.reports[0]) == "only_described: rows 5 -> 3, columns 11 -> 11"
    assert sorted(collect_tuples(result.table, "floor", "has_cellar")) == [
        (2, True),
        (3, True),
        (4, True),
    ]


def test_failing_step_aborts_run_and_is_named_in_error(feed):
    calls = []
    downstream_step = Step("later", lambda df, policy, notes: calls.append(True) or df)

    with pytest.raises(ZeroDivisionError, match="in cleaning step broken"):
        clean(
            feed,
            steps=[Step("broken", lambda df, policy, notes: 1 / 0), downstream_step],
        )
    with pytest.raises(TypeError, match="forgetful did not return"):
        clean(
            feed,
            steps=[Step("forgetful", lambda df, policy, notes: None), downstream_step],
        )
    assert not calls


def test_protected_columns_are_not_dropped(feed):
    policy = CleaningPolicy(
        drop=columns_named("price", "listing_id", "description_fr", "absent")
    )
    assert set(feed.columns) - set(steps.drop_named_columns(feed, policy).columns) == {
        "price"
    }


def test_fixed_fill_values_override_median(spark):
    df = make_single_column_df(spark, [1.0, 2.0, None], "double", "price")
    imputed_df = steps.impute_medians(df, CleaningPolicy(fill_values={"price": 9}))
    assert collect_column(imputed_df, "price") == [1, 2, 9]


def test_parses_policy_and_steps_from_toml():
    policy, selected_steps = parse_settings("""
        key = ["order_id"]
        steps = ["null_non_finite", "latest_per_key"]
        fill = ["discount"]
        non_negative = { keywords = ["price"] }
        sparse_threshold = 0.5
        """)
    assert selected_steps == (steps.null_non_finite, steps.latest_per_key)
    assert policy == CleaningPolicy(
        key=("order_id",),
        fill=columns_named("discount"),
        non_negative=columns_containing("price"),
        sparse_threshold=0.5,
    )
    assert parse_settings("") == (CleaningPolicy(), steps.DEFAULT_STEPS)


@pytest.mark.parametrize(
    "toml", ['kye = ["id"]', 'steps = ["polish"]', 'key = "id"', 'fill = "x"']
)
def test_rejects_invalid_settings(toml):
    with pytest.raises(ValueError, match="unknown cleaning|expected a list"):
        parse_settings(toml)


def test_header_matching_ignores_order_padding_and_case(spark):
    df = create_local_df(spark, [(1, 2, 3)], "` Price ` int, extra int, `a.b` int")
    selected_df = headers.require_columns(df, ["a.b", "price"])
    assert selected_df.first().asDict() == {"a.b": 3, "price": 1}
    with pytest.raises(headers.MissingColumnsError) as exc_info:
        headers.require_columns(df, ["city", "price", "area"])
    assert exc_info.value.missing == ["city", "area"]


def test_drop_exact_duplicates_keeps_first_row(spark):
    df = create_local_df(
        spark, [(3, None), (1, None), (2, "a")], "line_no long, x string"
    )
    assert sorted(collect_tuples(dedup.drop_exact_duplicates(df, "line_no"))) == [
        (1, None),
        (2, "a"),
    ]
    assert dedup.drop_exact_duplicates(df.drop("line_no"), "line_no").count() == 2


@pytest.mark.parametrize(
    "dates, winner",
    [
        ([(None, "2024-01-01"), (None, " 2024-01-10"), (None, "2024-01-05")], 1),
        ([(None, "2024-01-10"), (None, "unreadable"), (None, "2024-01-11")], 1),
        ([("2024-01-02", "2024-01-05"), ("2024-01-01", "2024-01-05T00:00:00")], 0),
        ([(None, "2024-01-05"), (None, "2024-01-05")], 1),
    ],
    ids=[
        "latest change",
        "unreadable is latest",
        "then latest start",
        "then last line",
    ],
)
def test_keeps_latest_record_per_key(spark, dates, winner):
    df = create_local_df(
        spark,
        [(n, "7", *pair, None) for n, pair in enumerate(dates)],
        OBSERVATION_SCHEMA,
    )
    latest_df = dedup.latest_per_key(
        df.repartition(2), ["listing_id"], RECENCY_COLUMNS, "line_no"
    )
    assert collect_column(latest_df, "line_no") == [winner]


def test_skips_deduplication_when_key_column_is_missing(spark):
    df = make_single_column_df(spark, ["a", "a"])
    assert dedup.latest_per_key(df, ["listing_id"], RECENCY_COLUMNS).count() == 2
    assert dedup.latest_per_key(df, ["x"], RECENCY_COLUMNS).count() == 1


def test_drops_sparse_columns_only_above_threshold(spark):
    rows = [(1.0 if n < 5 else None, 1.0 if n < 4 else nan, None) for n in range(100)]
    df = create_local_df(spark, rows, "at double, `just.above` double, kept double")
    assert sanity.drop_sparse_columns(df, keep=["kept"]).columns == ["at", "kept"]


@pytest.mark.parametrize(
    "operator, kind, present, fill",
    [
        (impute.impute_median, "long", [2, 3], 2),
        (impute.impute_median, "smallint", [3, 4], 4),
        (impute.impute_median, "double", [2, 3], 2.5),
        (impute.impute_median, "double", [], None),
        (impute.impute_mode, "boolean", [True, False], False),
        (impute.impute_mode, "boolean", [True, False, True], True),
        (impute.impute_mode, "string", ["b", "a"], "a"),
        (impute.impute_mode, "string", [], None),
    ],
)
def test_imputation_fills_nulls_and_preserves_types(
    spark, operator, kind, present, fill
):
    df = make_single_column_df(spark, [*present, None], kind)
    imputed_df = operator(df, ["x"])
    assert (collect_column(imputed_df), imputed_df.dtypes) == (
        [*present, fill],
        df.dtypes,
    )


ORDER_LINES_SCHEMA = (
    "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
    "l_linestatus string, l_shipdate timestamp_ntz"
)


def reference_clean(order_lines):
    def sort_key(row):
        *tie_breakers, ship_date = row
        recency = -inf if ship_date is None else -ship_date.timestamp()
        return recency, [(value is None, value or 0) for value in tie_breakers]

    versions_by_key = {}
    for line in order_lines:
        row = [
            None if isinstance(value, float) and not isfinite(value) else value
            for value in line
        ]
        del row[7]
        versions_by_key.setdefault((row[0], row[3]), []).append(row)
    rows = [min(versions, key=sort_key) for versions in versions_by_key.values()]

    for index, upper_bound in ((4, inf), (5, inf), (6, 0.08)):
        valid_values = [
            row[index]
            for row in rows
            if row[index] is not None and 0 <= row[index] <= upper_bound
        ]
        for row in rows:
            row[index] = (
                row[index] if row[index] in valid_values else median(valid_values)
            )
    for index in (7, 8):
        counts = Counter(row[index] for row in rows if row[index] is not None)
        for row in rows:
            if row[index] is None and counts:
                row[index] = max(sorted(counts), key=counts.get)
    return rows


def test_cleans_order_lines_with_custom_policy(spark, tmp_path):
    choice = random.Random(5).choice
    amounts = [None, nan, inf, -inf, -1.0, 0.0, 0.05, 0.08, 0.081, 3.0, 7.5]
    order_lines = [
        (
            choice(range(40)),
            *(choice([None, 1, 2]) for _ in range(3)),
            *(choice(amounts) for _ in range(4)),
            choice([None, "A", "a", " A"]),
            None,
            choice(
                [None, datetime(1995, 1, 1), datetime(1995, 1, 2), datetime(1995, 1, 2)]
            ),
        )
        for _ in range(600)
    ]
    source_df = create_local_df(
        spark, order_lines + order_lines[:200], ORDER_LINES_SCHEMA
    ).repartition(4)
    source_df.write.parquet(str(tmp_path / "lineitem.parquet"))

    cleaned_df = clean_with_custom_policy(spark, str(tmp_path))

    assert cleaned_df.dtypes == source_df.drop("l_tax").dtypes
    assert_same_rows(cleaned_df.collect(), reference_clean(order_lines))
