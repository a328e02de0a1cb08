"""Test distributed quantiles and modes against brute-force reference values."""

from math import inf, nan

import numpy as np
import pytest

from mansard.operators.statistics import column_modes, column_quantiles, exact_quantiles
from mansard.session import create_local_df
from tests.building import make_single_column_df

PROBABILITIES = [0, 0.25, 0.5, 0.95, 1]


def distributions() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(7)
    return {
        "spread": rng.lognormal(10, 3, 900),
        "both signs": rng.normal(0, 1, 901).round(1),
        "hot value": np.concatenate([np.full(400, 5.0), rng.uniform(4.99, 5.01, 600)]),
        "one narrow bin": 1e9 + rng.uniform(0, 1e-3, 800),
        "neighbouring doubles": 1 + np.arange(100) * np.finfo(float).eps,
        "extremes": np.array([-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.69e308, 1.7e308]),
        None: np.array([42.0]),
    }


@pytest.mark.parametrize("fan_out", [8, 50_000])
def test_exact_quantiles_match_numpy(spark, fan_out):
    groups = distributions()
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, nan]
    ]
    df = create_local_df(
        spark, [*rows, ("empty", None)], "name string, x double"
    ).repartition(5)

    actual = dict(
        exact_quantiles(df, ["name"], "x", PROBABILITIES, fan_out=fan_out).collect()
    )

    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, PROBABILITIES), rtol=1e-15
        )


def test_quantiles_treat_weights_as_frequencies(spark):
    rng = np.random.default_rng(3)
    values = rng.uniform(100, 101, 300)
    weights = rng.integers(0, 9, 300)
    df = create_local_df(
        spark, zip([1] * 300, values, weights), "g int, x double, w long"
    )

    (actual,) = exact_quantiles(df, ["g"], "x", PROBABILITIES, "w", fan_out=4).collect()

    expected = np.quantile(np.repeat(values, weights), PROBABILITIES)
    np.testing.assert_allclose(actual.quantiles, expected, rtol=1e-15)


def test_quantiles_include_infinities_as_min_and_max(spark):
    df = make_single_column_df(spark, [inf, 1.0, -inf, 3.0, inf, -inf], "double")
    assert column_quantiles(df, ["x"], [0, 0.5, 1]) == {"x": [-inf, 2, inf]}


def test_statistics_omit_columns_without_values(spark):
    for df in (
        make_single_column_df(spark, [], "double"),
        make_single_column_df(spark, [None, nan], "double"),
    ):
        assert column_quantiles(df, ["x"], [0.5]) == {}
        assert column_modes(df, ["x"]) == {}


def test_mode_breaks_ties_by_lowest_code_point(spark):
    df = make_single_column_df(
        spark, ["é", "é", "z", "z", "Z", "Z", "A", None, None, None]
    )
    assert column_modes(df.repartition(3), ["x"]) == {"x": "Z"}
