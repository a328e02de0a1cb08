"""Tests for writing and reading WARC archives, using synthetic pages and URLs."""

import gzip
import re
from datetime import UTC, datetime
from hashlib import sha256
from random import Random

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from mansard.llm.warc import to_arrow_uri, read_archives, write_archives
from mansard.session import create_local_df
from tests.llm.corpora import collect_by_id, generate_words, make_edge_case_texts

CAPTURED_AT = datetime(2020, 5, 17, 12, tzinfo=UTC)
EMPTY_PAYLOAD_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def pages(spark, rows):
    df = create_local_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: F.lit(0) for name in ("payload", "content", "original")}
    )


def site_pages(spark):
    rng = Random(18)
    texts = [" ".join(generate_words(rng, 60)) for _ in range(100)]
    urls = [f"http://example.com/{n * 7 % 120:03}" for n in range(120)]
    return pages(spark, zip(range(120), urls, texts * 2))


def archives_in(folder) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_page_id(
    spark, tmp_path
):
    texts = [*make_edge_case_texts(), "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
    urls = [
        None,
        "http://example.com/é x\r\nWARC-Type: forged",
        "http://example.com/",
    ] * 4
    write_archives(
        pages(spark, zip(range(12), urls, texts)), str(tmp_path / "a b"), CAPTURED_AT
    )

    rows_by_id = collect_by_id(read_archives(spark, str(tmp_path / "a b")), "page_id")

    revisits = {
        n: row.refers_to
        for n, row in rows_by_id.items()
        if row.record_type == "revisit"
    }
    assert revisits == {0: 10, 1: 10, 8: 9}
    for page_id, text in enumerate(texts):
        payload = (text or "").encode()
        assert rows_by_id[revisits.get(page_id, page_id)].payload == payload
        assert rows_by_id[page_id].payload_bytes == len(payload)
    assert (rows_by_id[0].url, rows_by_id[0].payload_digest) == (
        "about:blank",
        EMPTY_PAYLOAD_DIGEST,
    )
    assert rows_by_id[1].url == "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20forged"


def test_files_roll_by_size_and_do_not_depend_on_partitioning(
    spark, tmp_path, settings
):
    manifest_df = write_archives(
        site_pages(spark), str(tmp_path / "one"), CAPTURED_AT, file_bytes=8000
    )
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    )
    write_archives(
        site_pages(spark).repartition(7),
        str(tmp_path / "two"),
        CAPTURED_AT,
        file_bytes=8000,
    )

    files = archives_in(tmp_path / "one")
    assert files == archives_in(tmp_path / "two") and not list(tmp_path.rglob("*.open"))
    assert len(files) > 5 and all(
        7000 < len(data) < 9500 for data in list(files.values())[:-1]
    )
    entries = {
        entry.file: (entry.bytes, entry.sha256) for entry in manifest_df.collect()
    }
    assert entries == {
        name: (len(data), sha256(data).hexdigest()) for name, data in files.items()
    }

    text = gzip.decompress(b"".join(files.values())).decode()
    headers = ("Target-URI", "Record-ID", "Refers-To")
    urls, ids, referenced_ids = (
        re.findall(f"\nWARC-{name}: (.*)\r", text) for name in headers
    )
    assert len(urls) == 120 and urls == sorted(urls)
    assert (
        len(set(ids)) == 120 + len(files)
        and len(referenced_ids) == 20
        and set(referenced_ids) < set(ids)
    )


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (None, "u", "abc"),
        (3, "u", "abc"),
        (3, "u", "abc"),
    ]
    write_archives(pages(spark, rows), str(tmp_path), CAPTURED_AT, min_revisit_bytes=3)
    actual = (
        read_archives(spark, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert actual == [(None, 3), (1, None), (2, None), (3, None), (3, None)]


def test_reads_only_committed_and_intact_files(spark, tmp_path):
    write_archives(pages(spark, [(1, "u", "hello")]), str(tmp_path), CAPTURED_AT)
    ((name, content),) = archives_in(tmp_path).items()
    (tmp_path / "00000001.warc.gz").write_bytes(content)
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(site_pages(spark), str(tmp_path), CAPTURED_AT)

    # Deliberately corrupt the payload so the integrity check fails.
    corrupted = gzip.decompress(content).replace(b"hello", b"jello")
    (tmp_path / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="damaged block"):
        read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_archives(spark, str(tmp_path / "uncommitted"))


def test_rejects_valid_file_from_another_archive(spark, tmp_path):
    for name in ("own", "other 100%é"):
        write_archives(
            pages(spark, [(1, "u", name)]), str(tmp_path / name), CAPTURED_AT
        )
    ((name, content),) = archives_in(tmp_path / "other 100%é").items()
    (tmp_path / "own" / name).write_bytes(content)

    with pytest.raises(PythonException, match="not the file that the manifest lists"):
        read_archives(spark, str(tmp_path / "own")).collect()


def test_converts_hadoop_paths_to_pyarrow_uris():
    assert to_arrow_uri("s3a://bucket/week 1#2") == "s3://bucket/week%201%232"
    assert to_arrow_uri("hdfs://node:8020/crawl") == "hdfs://node:8020/crawl"


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path), CAPTURED_AT).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
