"""Tests that compare each predefined query with its DuckDB reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan

QUERY_MODULES = (
    "cells cleaning profiling loading searching quality history storage".split()
)
QUERIES = {
    name: query
    for module in (
        import_module(f"mansard.queries.{module_name}") for module_name in QUERY_MODULES
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folder(data_dir):
    """Return the path of the dataset with extra nulls and duplicates, or the smallest if absent."""
    return data_dir / ("odd" if (data_dir / "odd").is_dir() else "sf0.001")


def compare(spark, folder, name):
    query = QUERIES[name]
    result_df = query(spark, str(folder))

    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(result_df, sql, folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since a single small query underutilizes Spark."""
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(compare, spark, folder, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_new_keys_get_unique_unused_ids(spark, folder):
    def read_distinct(table, column):
        rows = (
            spark.read.parquet(f"{folder}/{table}.parquet")
            .select(column)
            .dropna()
            .collect()
        )
        return {value for (value,) in rows}

    ids_by_key = dict(QUERIES["assign_keys"](spark, str(folder)).collect())

    staged_keys = {
        key.strip(" ") for key in read_distinct("staged_listings", "listing_id")
    } - {""}
    assert set(ids_by_key) == staged_keys - read_distinct(
        "listings", "external_listing_id"
    )
    assert len(set(ids_by_key.values())) == len(ids_by_key)
    used_ids = read_distinct("listings", "id") | read_distinct(
        "listing_descriptions", "listing_id"
    )
    assert min(ids_by_key.values()) > max(
        used_ids | read_distinct("listing_versions", "listing_id")
    )
