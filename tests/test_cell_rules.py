"""Tests for value-level parsing and normalization rules. The malformed values are synthetic."""

import random
from contextlib import suppress
from datetime import datetime
from decimal import Decimal
from functools import partial
from math import inf, isfinite, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mansard.functions.text import MISSING_MARKERS
from mansard.model import DELIVERY_COLUMNS
from mansard.operators import conform, normalize
from mansard.operators.intake import conform_deliveries
from mansard.plans.cleaning import steps
from mansard.session import create_local_df
from tests.building import (
    NOW,
    day,
    make_single_column_df,
    collect_tuples,
    collect_column,
)


def prices(df, columns, fault=None):
    return conform.conform_amounts(df, dict.fromkeys(columns, "decimal(12,2)"), fault)


def unreadable(*values):
    return dict.fromkeys((*values, "", None))


CASES = {
    "raw flags": (
        normalize.normalize_flags,
        {
            " OUI ": True,
            "vrai": True,
            "1": True,
            "Y": True,
            "Faux": False,
            "\xa0non\t": False,
        }
        | unreadable("1.0", "maybe", "yes no", "no\nno"),
    ),
    "codes": (
        normalize.strip_namespaces,
        {
            "A.HOUSE.VILLA": "VILLA",
            " SELL\t": "SELL",
            "A. b ": "b",
            "A.": "",
            None: "nan",
        },
    ),
    "codes without a placeholder": (
        partial(normalize.strip_namespaces, unknown=None),
        {"A.B": "B", None: None},
    ),
    "numbers": (
        normalize.normalize_numbers,
        {
            "1,234.5": 1234.5,
            "12,5": 12.5,
            "1.234,56": 1.23456,
            "1e3": 1000,
            ".5": 0.5,
            "5.": 5,
        }
        | {" -7 ": -7, "+1.5E-2": 0.015, "1e308": 1e308}
        | unreadable("1 200", "1,234,567", "12d", "1_000", "0x1p3", "١٢", ".")
        | unreadable("inf", "NaN", "1e999"),
    ),
    "integers": (
        normalize.normalize_integers,
        {"2.5": 2, "3,5": 4, "-0.5": 0, "-1.5": -2, "2004.0": 2004}
        | unreadable("inf", "1e30", "1+"),
    ),
    "areas": (
        normalize.normalize_areas,
        {
            "12,5 m²": 12.5,
            "12 m2": 12,
            "environ 8 M2": 8,
            "-5": 5,
            "minimum 20": 20,
            "loft 25": 25,
        }
        | dict.fromkeys(
            ["100 sqft", "100 ft2", "100ft^2", "100.0 Sq. Ft", "100 sq. ft."], 9.2903
        )
        | unreadable("grande", "m2", "1.2.3"),
    ),
    "raw postcodes": (
        normalize.normalize_postcodes,
        dict.fromkeys(
            ["75001.0", "F-75001", "75 001", " 75 001.0 ", "75001 CEDEX 2"], "75001"
        )
        | {"7501": "07501", "7501.0": "07501", "123456": "12345"}
        | unreadable("75", "750.0", "12 34 56"),
    ),
    "raw times": (
        normalize.coerce_timestamps,
        dict.fromkeys(
            ["2024-01-02", " 2024-01-02 00:00:00\t", "2024-01-02T01:00:00+01:00"],
            day(2),
        )
        | {"2024-02-29T12:30:05.25": datetime(2024, 2, 29, 12, 30, 5, 250_000)}
        | unreadable(
            "2023-02-29", "2024-13-01", "0000-01-01", "2024", "01/02/2024", "today"
        ),
    ),
    "raw times in a further format": (
        partial(normalize.coerce_timestamps, formats=["dd/MM/yyyy"]),
        {"02/01/2024": day(2), "2024-01-03": day(3)}
        | unreadable("32/01/2024", "02/01/2024 soir"),
    ),
    "stored postcodes": (
        conform.conform_postcodes,
        {"75": "00075", "75 001": "75001"}
        | unreadable("123456", "75001.0", " ", "inconnu"),
    ),
    "stored flags": (
        conform.conform_flags,
        {"OUI": True, "True": True, "non": False}
        | unreadable("vrai", " true ", "true\n"),
    ),
    "years": (
        conform.conform_years,
        {"1800": 1800, "2100": 2100, "c.1990": 1990, "001990": 1990}
        | unreadable("1799", "2101", "2004.0", "9" * 50, "XIXe"),
    ),
    "amounts": (
        prices,
        {"€ 1 200.50": Decimal("1200.5"), "12,5": 125, "1.2E7": 12_000_000, "-0": 0}
        | {"0.005": Decimal("0.01"), "0.00499999999999999999999": 0}
        | {"5.e3": 5000, "1e0003": 1000, "1.2E7\t": 12_000_000, "+.5e1": 5}
        | {"1e-999999999": 0, "0e999999999": 0}
        | unreadable("-1", "-0.001", "-1e-999", "-1E30", ".5", "1.2.3", "sur demande"),
    ),
    "counts": (
        conform.conform_counts,
        {"2.5": 3, "-0.4": 0, "1 env": 1, "32767": 32767}
        | unreadable("-1", "-0.5", "-40000", "2-3"),
    ),
    "floors": (
        conform.conform_bounded,
        {"-5": -5, "300.4": 300, "2e": 2, "5.e1": 50}
        | unreadable("-5.5", "300.5", "9" * 50, "1e1000", "RDC"),
    ),
    "stored times": (conform.conform_timestamps, {"2024-01-02": day(2)} | unreadable()),
    "texts": (conform.blank_to_null, {" a ": "a", "\ta\n": "\ta\n"} | unreadable("  ")),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_values_are_parsed_as_documented(spark, settings, case, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    operator, expected = CASES[case]
    df = make_single_column_df(spark, expected).coalesce(1)
    assert (
        dict(zip(expected, collect_column(operator(df, ["x"])), strict=True))
        == expected
    )


def generate_random_cells(count: int) -> list[str]:
    tokens = [
        *"0019.,-+eE :T\t\xa0",
        "2024-02-",
        "99999",
        "e308",
        "m2",
        "ft",
        "é",
        "🏠",
    ]
    rng = random.Random(count)
    return ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)]


def test_number_parsing_matches_python_on_fuzzed_input(spark):
    def parse_float(text):
        with suppress(ValueError):
            value = float(text.replace(",", "" if "." in text else "."))
            return value if isfinite(value) else None

    raw_values = generate_random_cells(20_000)
    parsed_df = normalize.normalize_numbers(
        make_single_column_df(spark, raw_values), ["x"]
    )
    assert collect_column(parsed_df) == [parse_float(text) for text in raw_values]


def test_feed_and_delivery_parsing_tolerates_malformed_values(spark):
    values_df = make_single_column_df(
        spark, [*generate_random_cells(5000), "9" * 5000, "1e-999", " " * 5000 + "x"]
    )
    raw_df = values_df.repartition(4).select(
        *(F.col("x").alias(name) for name in DELIVERY_COLUMNS)
    )
    for parsed_df in (
        conform_deliveries(raw_df, NOW),
        steps.cast_numerics(steps.convert_types(raw_df)),
    ):
        assert len(parsed_df.collect()) == 5003


INVALID_VALUE_CASES = [
    (prices, "9999999999.995", "number_too_large"),
    (prices, "1e400", "number_too_large"),
    (prices, "1e1000", "number_too_large"),
    (conform.conform_counts, "1e2147483647", "number_too_large"),
    (conform.conform_counts, "32767.5", "number_too_large"),
    (conform.conform_timestamps, "2024-07-32", "malformed_time"),
    (conform.conform_timestamps, " ", "malformed_time"),
]


@pytest.mark.parametrize("operator, cell, fault", INVALID_VALUE_CASES)
def test_invalid_value_raises_unless_error_column_is_given(
    spark, operator, cell, fault
):
    df = make_single_column_df(spark, [cell, None])
    with pytest.raises(PySparkException, match=f"{fault} in x: {cell}"):
        operator(df, ["x"]).collect()
    assert collect_tuples(operator(df, ["x"], "fault")) == [(None, fault), (None, None)]


def test_only_exact_missing_markers_become_null(spark):
    non_markers = [" NA", "na", "none", " ", "0"]
    df = make_single_column_df(spark, [*MISSING_MARKERS, *non_markers])
    assert collect_column(normalize.null_missing_markers(df).dropna()) == non_markers


def test_numeric_columns_are_converted_without_casting_to_string(spark):
    df = make_single_column_df(spark, [1.2e7, -2.5, nan, inf, None], "double")
    assert collect_column(normalize.normalize_areas(df, ["x"])) == [
        1.2e7,
        2.5,
        None,
        None,
        None,
    ]
    assert collect_column(normalize.normalize_integers(df, ["x"])) == [
        1.2e7,
        -2,
        None,
        None,
        None,
    ]
    assert collect_column(prices(df, ["x"])) == [12_000_000, None, None, None, None]


def test_effective_time_falls_back_to_start_date_then_current_time(spark):
    rows = [(day(1), day(2)), (day(1), None), (None, None)]
    df = create_local_df(spark, rows, "start_date timestamp, change_date timestamp")
    valid_from = collect_column(conform.with_effective_time(df, NOW), "valid_from")
    assert valid_from == [day(2), day(1), NOW.replace(tzinfo=None)]
