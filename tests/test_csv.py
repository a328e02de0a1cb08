"""Tests for CSV reading and writing, using synthetic edge-case values."""

import random
from csv import writer as csv_writer
from datetime import datetime

import pytest

from mansard.model import BATCH_COLUMN, DELIVERY_COLUMNS
from mansard.operators.conform import conform_amounts, conform_timestamps
from mansard.operators.headers import MissingColumnsError
from mansard.session import create_local_df
from mansard.sources import csv
from tests.building import collect_tuples, collect_column
from tests.comparing import get_physical_plan

EDGE_CASE_VALUES = [
    "a, b",
    'said "oui"',
    '"',
    '""',
    "two\nlines",
    "two\r\nlines",
    "\n",
    "back\\slash\\",
    '\\"',
    "  padded\t",
    "été 🏠",
    "# no comment",
    "NA",
    "",
    None,
    "long " * 20_000,
]


@pytest.fixture(params=[False, True], ids=["whole files", "split files"])
def split_files(request, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "701",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    return request.param


def test_edge_case_values_round_trip(spark, tmp_path, split_files):
    df = create_local_df(
        spark, enumerate(EDGE_CASE_VALUES), "line_no long, `free. text` string"
    )
    csv.write_clean_csv(df.repartition(3), str(tmp_path / "out"))
    staged_df = csv.stage_text_csv(spark, str(tmp_path / "out"), "line_no", split_files)
    assert sorted(collect_tuples(staged_df)) == list(enumerate(EDGE_CASE_VALUES))


@pytest.mark.parametrize("split_bytes", [53, 997])
def test_reads_records_across_split_boundaries(spark, tmp_path, settings, split_bytes):
    rng = random.Random(split_bytes)

    def make_random_field():
        tokens = ["a", "é", ",", '"', "\n", "\n", "\r\n", "1,2"]
        return "x" + "".join(rng.choices(tokens, k=rng.choice([0, 2, 5, 5, 150])))

    rows = [(make_random_field(), make_random_field()) for _ in range(80)]
    with open(tmp_path / "feed.csv", "w", newline="", encoding="utf-8") as file:
        csv_writer(file, lineterminator="\n").writerows([("a", "b"), *rows, ()])

    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    staged_df = csv.stage_text_csv(
        spark, str(tmp_path / "feed.csv"), "line_no", split_files=True
    )
    assert [row[1:] for row in sorted(collect_tuples(staged_df))] == rows


FILE_CASES = {
    "windows": ('a,b\r\n1,"x\r\ny"\r\n\r\n2,"x\ny"', [("1", "x\ny"), ("2", "x\ny")]),
    "unix": ('a,b\n1,"x\r\ny"\n\n2,\n', [("1", "x\r\ny"), ("2", None)]),
    "stray quotes": (
        "a,b\n" + 'ecran 55" neuf,"x\ny"\n2,a"b"c"\n' * 99,
        [('ecran 55" neuf', "x\ny"), ("2", 'a"b"c"')] * 99,
    ),
    "byte order mark": ('\ufeff"a",b\r\n1,2\r\n', [("1", "2")]),
    "short row": ("a,b\r\n1\r\n", [("1", None)]),
    "long row": ('a,b\r\n1,2",3\r\n', None),
}


@pytest.mark.parametrize("content, rows", FILE_CASES.values(), ids=FILE_CASES)
def test_whole_file_and_split_readers_match(
    spark, tmp_path, split_files, content, rows
):
    (tmp_path / "feed.csv").write_bytes(content.encode())
    feed_df = csv.read_raw_csv(spark, str(tmp_path), split_files=split_files).orderBy(
        "line_no"
    )
    if rows is None:
        with pytest.raises(Exception, match="cells do not match the header"):
            feed_df.collect()
    else:
        assert collect_tuples(feed_df, "a", "b") == rows


def test_splits_only_large_files_by_default(spark, tmp_path, settings):
    (tmp_path / "feed.csv").write_text("x\n" + "cell\n" * 999)
    assert "Exchange" not in get_physical_plan(csv.stage_text_csv(spark, str(tmp_path)))

    settings({"spark.sql.files.maxPartitionBytes": "500"})
    df = csv.stage_text_csv(spark, str(tmp_path))
    assert (
        "FileScan text" in get_physical_plan(df)
        and collect_column(df) == ["cell"] * 999
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path, split_files):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header d"):
        csv.stage_text_csv(spark, str(tmp_path), split_files=split_files).collect()


def test_amounts_and_timestamps_round_trip(spark, tmp_path):
    row = (12_000_000.0, datetime(2024, 1, 2, 3, 4, 5, 678))
    df = create_local_df(spark, [row], "price double, change_date timestamp")
    csv.write_clean_csv(df, str(tmp_path / "out"))
    parsed_df = conform_timestamps(
        csv.stage_text_csv(spark, str(tmp_path / "out")), ["change_date"]
    )
    assert collect_tuples(conform_amounts(parsed_df, {"price": "decimal(12,2)"})) == [
        row
    ]


def test_rows_are_numbered_by_file_name_and_position(spark, tmp_path, split_files):
    for name, values in (
        ("b é.csv", range(3, 900)),
        ("a.csv", range(3)),
        ("c.csv", [900]),
    ):
        (tmp_path / name).write_text("x\n" + "".join(f"{value}\n" for value in values))
    feed_df = csv.read_raw_csv(
        spark, str(tmp_path), infer=True, split_files=split_files
    )
    assert collect_column(feed_df.dropna().orderBy("line_no")) == list(range(901))


def test_read_raw_csv_handles_null_markers_bom_and_crlf(spark, tmp_path):
    (tmp_path / "feed.csv").write_bytes(
        '\ufeffa,b\r\n1,NA\r\nnull,"x\r\ny"\r\n3\r\n'.encode()
    )
    feed_df = csv.read_raw_csv(
        spark, str(tmp_path / "feed.csv"), infer=True, sequence=None
    )
    assert feed_df.dtypes == [("a", "bigint"), ("b", "string")]
    assert collect_tuples(feed_df) == [(1, None), (None, "x\ny"), (3, None)]


def test_read_deliveries_normalizes_and_validates_headers_per_file(spark, tmp_path):
    def write_delivery(name, headers):
        values = [header.strip().lower() for header in headers]
        (tmp_path / name).write_text(f"{','.join(headers)}\n{','.join(values)}\n")
        return str(tmp_path / name)

    canonical_path = write_delivery("plain.csv", DELIVERY_COLUMNS)
    uppercase_headers = [f" {header.upper()}" for header in reversed(DELIVERY_COLUMNS)]
    uppercase_path = write_delivery("shouted.csv", ["extra", *uppercase_headers])

    batches_df = csv.read_deliveries(spark, [uppercase_path, canonical_path])
    assert collect_tuples(batches_df, BATCH_COLUMN, *DELIVERY_COLUMNS) == [
        (n, *DELIVERY_COLUMNS) for n in (1, 2)
    ]
    with pytest.raises(MissingColumnsError, match="listing_id"):
        csv.read_deliveries(spark, [write_delivery("short.csv", DELIVERY_COLUMNS[1:])])


def test_strips_bom_from_header(spark, tmp_path, split_files):
    (tmp_path / "feed.csv").write_text("a\n1\n", encoding="utf-8-sig")
    assert collect_column(
        csv.stage_text_csv(spark, str(tmp_path), None, split_files), "a"
    ) == ["1"]


@pytest.mark.parametrize(
    "read, row",
    [
        (csv.stage_text_csv, "1"),
        (csv.stage_text_csv, "1,2,3"),
        (csv.read_raw_csv, "1,2,3"),
    ],
)
def test_rejects_row_with_wrong_field_count(spark, tmp_path, split_files, read, row):
    (tmp_path / "ragged.csv").write_text(f"a,b\n1,2\n{row}\n")
    with pytest.raises(Exception, match="cells do not match the header"):
        read(spark, str(tmp_path / "ragged.csv"), split_files=split_files).count()


def test_existing_output_is_never_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        csv.write_clean_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"
