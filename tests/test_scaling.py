"""Tests for cluster scalability: scratch storage, shuffles, data skew and scan pruning."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.sql import functions as F

from mansard import scratch
from mansard.operators import scd2
from mansard.operators.dedup import drop_exact_duplicates, latest_per_key
from mansard.operators.ordering import with_previous, with_exclusive_cumsum
from mansard.operators.requests import SearchRequest
from mansard.operators.skew import salted_join
from mansard.operators.upsert import upsert_descriptions
from mansard.plans.publishing import publish_import
from mansard.plans.searching import lookup, search
from mansard.session import run_concurrently, configure_session
from mansard.sources.store import CLOSED_VERSIONS, OPEN_VERSIONS, Store
from mansard.sources.tables import read_warehouse
from tests.building import collect_column
from tests.comparing import assert_same_rows, get_physical_plan


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(make_mock_session("yarn", None))

    configured_session = make_mock_session("yarn", "hdfs:///shared")
    scratch.ensure_checkpoint_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_staging_scope_removes_only_its_own_tables(spark):
    def create_staged_file() -> Path:
        return Path(urlparse(scratch.stage(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_staged_file()
    with scratch.staging_scope():
        scoped_files = [
            create_staged_file(),
            *run_concurrently(spark, [create_staged_file]),
        ]
        assert all(file.exists() for file in scoped_files)

    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_stage_result_removes_intermediate_files(spark):
    intermediate_files = []

    def run_job():
        intermediate_df = scratch.stage(spark.range(3))
        intermediate_files.extend(
            Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()
        )
        return intermediate_df.filter("id > 0")

    assert scratch.stage_result(run_job).count() == 2
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_replace_staged_removes_previous_files(spark):
    old_df = scratch.stage(spark.range(3))
    old_file = Path(urlparse(old_df.inputFiles()[0]).path)

    new_df = scratch.replace_staged(old_df.select((F.col("id") + 1).alias("x")), old_df)

    assert sorted(collect_column(new_df)) == [1, 2, 3] and not old_file.exists()
    assert (
        scratch.get_staged_size_bytes(new_df) > 0
        and scratch.get_staged_size_bytes(spark.range(3)) is None
    )


def test_configure_session_preserves_user_tuning_but_forces_utc(spark, settings):
    settings(
        {
            "spark.sql.codegen.hugeMethodLimit": "9000",
            "spark.sql.session.timeZone": "CET",
        }
    )
    configure_session(spark)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    plan = get_physical_plan(latest_per_key(df, ["key"], ["id"]))
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


def test_chained_deduplication_shuffles_full_rows_once(spark, as_on_a_cluster):
    df = spark.range(12).selectExpr(
        "id AS line", "id % 2 AS key", "string(id % 4) AS text"
    )
    latest_df = latest_per_key(drop_exact_duplicates(df, "line"), ["key"], [], "line")

    plan = get_physical_plan(latest_df)
    assert plan[: plan.index("Range")].count("Exchange") == 1
    assert sorted(collect_column(latest_df, "line")) == [2, 3]
    unnumbered_df = df.withColumn("line", F.when(F.col("line") < 3, 0))
    assert drop_exact_duplicates(unnumbered_df, "line").count() == 4


def test_cumulative_sum_carries_across_partitions(spark, as_on_a_cluster):
    totals_df = with_exclusive_cumsum(
        spark.range(500), [F.asc("id")], F.col("id"), "before"
    )
    assert dict(totals_df.collect()) == {n: sum(range(n)) for n in range(500)}


def test_with_previous_distributes_hot_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    lagged_df = with_previous(df, ["key"], [F.asc("id")], F.col("id"), "previous")
    partition_sizes = Counter(
        collect_column(lagged_df.select("previous", F.spark_partition_id().alias("x")))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() * 0.5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, as_on_a_cluster, how
):
    # Join keys are split evenly between one hot key that has matches, nulls and unique keys.
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(60_000).selectExpr(key_expr, "id")
    right_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS partner")

    joined_df = salted_join(skewed_df, right_df, ["key"], how, spread_by=["id"])

    assert_same_rows(
        joined_df.collect(), skewed_df.join(right_df, "key", how).collect()
    )
    partition_sizes = Counter(
        collect_column(joined_df.select(F.spark_partition_id().alias("x")))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() * 0.3


def test_salted_join_broadcasts_small_side(spark):
    large_df = spark.range(10**7).withColumn("key", F.col("id") % 2)
    small_df = spark.range(2).toDF("key")
    plan = get_physical_plan(
        salted_join(large_df, scratch.stage(small_df), ["key"], spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    bigint_df = spark.range(1)
    with pytest.raises(ValueError, match="full join"):
        salted_join(bigint_df, bigint_df, ["id"], "full", spread_by=["id"])
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            bigint_df, bigint_df.selectExpr("int(id) AS id"), ["id"], spread_by=["id"]
        )


@pytest.fixture(scope="module")
def written(spark, data_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("written")))
    publish_import(store, read_warehouse(spark, str(data_dir / "sf0.001")))
    return store.warehouse()


def test_snapshot_is_built_without_reading_closed_versions(written):
    input_files = "".join(
        replace(written, stored_snapshot=None).snapshot().inputFiles()
    )
    assert OPEN_VERSIONS in input_files and CLOSED_VERSIONS not in input_files


def test_search_without_stored_snapshot_materializes_matches_once(written):
    result_df = search(
        replace(written, stored_snapshot=None), SearchRequest()
    ).with_total()
    assert "listing_version_id" not in get_physical_plan(result_df)


def test_snapshot_files_are_sorted_and_have_right_sized_bloom_filter(written):
    for uri in written.snapshot().inputFiles():
        path = unquote(urlparse(uri).path)
        location_ids = duckdb.sql(f"SELECT location_id FROM '{path}'").fetchall()
        assert location_ids == sorted(location_ids)
        bloom_size_sql = f"SELECT path_in_schema, bloom_filter_length FROM parquet_metadata('{path}')"
        assert (
            0
            < dict(duckdb.sql(bloom_size_sql).fetchall())["external_listing_id"]
            < 10_000
        )


def test_search_uses_predicate_pushdown_partition_pruning_and_top_k(written, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    request = SearchRequest(item_type="HOUSE", min_price=1000.001, build_year_max=1990)
    plan = get_physical_plan(search(written, request).items)

    assert "GreaterThanOrEqual(price,1000.01)" in plan
    assert "LessThanOrEqual(build_year,1990)" in plan
    assert "dynamicpruningexpression(item_type_id" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_pushes_filter_down_to_descriptions_scan(written):
    listing = written.snapshot().first()
    plan = get_physical_plan(lookup(written, listing.external_listing_id))
    assert f"EqualTo(listing_id,{listing.id})" in plan


def test_lookup_tables_are_broadcast_only_when_small(written, as_on_a_cluster):
    assert "Broadcast" not in get_physical_plan(search(written, SearchRequest()).items)


def test_small_upsert_does_not_shuffle_stored_descriptions(written):
    updates_df = written.snapshot().select(
        F.col("id").alias("listing_id"), F.lit("new").alias("body")
    )
    plan = get_physical_plan(
        upsert_descriptions(written.listing_descriptions, updates_df)
    )
    stored_branch = plan[: plan.index("FileScan")]
    assert "BroadcastHashJoin" in stored_branch and "Exchange" not in stored_branch


def test_scd2_close_does_not_shuffle_closed_versions(spark, data_dir, as_on_a_cluster):
    versions_df = read_warehouse(spark, str(data_dir / "sf0.001")).listing_versions
    plan = get_physical_plan(
        scd2.scd2_close(
            versions_df, versions_df.withColumn("outcome", F.lit("changed"))
        )
    )
    closed_branch = plan[: plan.index("FileScan")]
    assert "isnotnull(valid_to" in closed_branch and "Exchange" not in closed_branch
