"""Tests for Hilbert curve indexing and sharding."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from mansard.llm.hilbert import curve_index, hilbert_shards, prune_shards, write_shards
from tests.llm.corpora import documents, make_documents_df, make_edge_case_texts


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    indices = curve_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def assert_balanced_contiguous_shards(rows, num_shards: int):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indices == sorted(indices)


def test_filter_on_either_dimension_prunes_most_shards(
    spark, tmp_path, as_on_a_cluster
):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "exp(id % 32) AS skewed",
        "format_string('s%02d', id DIV 32) AS source",
    )
    dimensions = ["skewed", "source"]
    write_shards(hilbert_shards(grid_df, dimensions, 16), dimensions, str(tmp_path))

    rows = spark.read.parquet(f"{tmp_path}/data").collect()
    assert_balanced_contiguous_shards(rows, 16)
    bounds_df = spark.read.parquet(f"{tmp_path}/bounds")
    for name, (low, high) in {"skewed": (1, 100), "source": ("s09", "s12")}.items():
        selected_shards = {
            row.shard for row in prune_shards(bounds_df, {name: (low, high)}).collect()
        }
        assert len(selected_shards) == 4
        assert selected_shards == {
            row.shard for row in rows if low <= row[name] <= high
        }


def test_skewed_cell_is_split_across_shards_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    df = spark.range(1000).selectExpr("id AS doc_id", "IF(id % 3 = 0, id, -1) AS x")
    first_rows, second_rows = (
        hilbert_shards(df.repartition(n), ["x"], 7, bits=4).collect() for n in (1, 5)
    )
    assert_balanced_contiguous_shards(first_rows, 7)
    assert sorted(first_rows) == sorted(second_rows)


@pytest.mark.parametrize("shards", [3, 40])
def test_preserves_columns_of_edge_case_and_duplicate_rows(spark, shards):
    docs = make_documents_df(
        spark, [(None, text) for text in make_edge_case_texts()] * 2
    )
    docs = docs.withColumns({"a.b": F.lit(float("nan")), "shard": F.lit("old")})

    rows = hilbert_shards(docs, ["text", "doc_id", "a.b"], shards).collect()

    assert_balanced_contiguous_shards(rows, shards)
    assert Counter(row.text for row in rows) == Counter(make_edge_case_texts() * 2)
    assert {(row.row, row.position, row["_slice"]) for row in rows} == {("extra",) * 3}


def test_handles_empty_input_and_rejects_too_many_bits(spark):
    assert hilbert_shards(documents(spark, []), ["text"], 4).isEmpty()
    with pytest.raises(ValueError, match="63"):
        hilbert_shards(documents(spark, []), ["text"] * 8, 4)
