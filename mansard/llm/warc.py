"""Write pages as sharded WARC archives that are byte-for-byte deterministic.

Records are range-sorted by URL and compressed individually. Each record is assigned to a file by its
global compressed byte offset, so the output is independent of input partitioning and executor
count. Each file is written under a temporary name and then renamed. The manifest is committed last
in the same way, and readers open only the files it lists, so a failed job or a retried task never
exposes a partial archive.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mansard.llm.arrays import CHUNK_BYTES, sizes_to_offsets
from mansard.llm.warc_records import (
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from mansard.operators.skew import salted_join
from mansard.scratch import stage, staging_scope
from mansard.session import get_shuffle_partitions
from mansard.sources.files import Location

# File size recommended by the WARC standard.
FILE_BYTES = 10**9

MANIFEST = "manifest"
_MEMBERS_PER_BATCH = 256
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
    compression_level: int = 6,
) -> DataFrame:
    """Write a record for each row of ``page_id, url, html`` to a new folder; return the manifest.

    A new file starts with the first record at or after each multiple of ``file_bytes``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as the response, and those with a different id or URL as revisits of it.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and a null id ranks
    lowest and is read back as null. Duplicate rows produce duplicate records. Pages are never split
    or truncated. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    location = Location(spark, folder)
    if location.children():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    compress = partial(_compress_pages, date=date, level=compression_level)
    write = partial(_write_files, folder=location.uri(), date=date)
    temp_path = f"{folder}/{_temp_file_name(MANIFEST)}"
    with staging_scope():
        sorted_pages = _sort_with_revisit_markers(pages, min_revisit_bytes)
        members = sorted_pages.mapInArrow(
            compress, "member binary, offset long, size long"
        )
        entries = _partition_by_file(members, file_bytes).mapInArrow(
            write, _MANIFEST_SCHEMA
        )
        stage(entries).orderBy("file").write.json(temp_path)
    if not Location(spark, temp_path).rename_to(
        Location(spark, f"{folder}/{MANIFEST}")
    ):
        raise FileExistsError(f"another writer has committed to {folder}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's committed files, each with its page record count, size and SHA-256."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per response or revisit in the committed files. Revisits have a null ``payload``.

    Files are streamed. A digest or manifest mismatch fails the job.
    """
    files = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    read = partial(_read_files, folder=Location(spark, folder).uri())
    return files.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def _sort_with_revisit_markers(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Sort the pages, preceding each revisit with a null-payload marker row for its ``original``.

    Sorting the markers with the pages avoids a join that would shuffle the payloads a second time.
    Duplicate payloads are detected with SHA-256 because SHA-1 has known collisions.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    eligible_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    digests = stage(
        eligible_pages.select("page_id", "url", F.sha2("payload", 256).alias("content"))
    )

    page_key = F.struct("page_id", "url")
    groups = digests.groupBy("content").agg(
        F.max(page_key).alias("original"), F.count("*").alias("n")
    )
    originals = stage(groups.where(F.col("n") > 1).drop("n"))
    markers = salted_join(digests, originals, ["content"], spread_by=["page_id"])
    combined = pages.unionByName(
        markers.where(F.col("original") != page_key), allowMissingColumns=True
    )
    partitioned = combined.repartitionByRange("url", "page_id")
    return partitioned.sortWithinPartitions(
        "url", "page_id", F.asc_nulls_first("payload")
    )


def _build_records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[bytes]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for page_key, page_rows in groupby(rows, key=itemgetter("page_id", "url")):
        originals = {}
        for row in page_rows:
            if row["payload"] is None:
                originals[row["content"]] = row["original"]
            else:
                content_hash = (
                    hashlib.sha256(row["payload"]).hexdigest() if originals else None
                )
                yield build_page_record(
                    *page_key, row["payload"], date, originals.get(content_hash)
                )


def _compress_pages(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Compress each page into a gzip member and record its byte offset within the partition."""
    next_offset = 0
    compressed = (
        gzip.compress(record, level, mtime=0)
        for record in _build_records(batches, date)
    )
    for members in batched(compressed, _MEMBERS_PER_BATCH):
        offsets = next_offset + sizes_to_offsets([len(member) for member in members])
        next_offset = offsets[-1]
        yield pa.record_batch(
            {
                "member": pa.array(members, pa.binary()),
                "offset": offsets[:-1],
                "size": offsets[1:] - offsets[:-1],
            }
        )


def _partition_by_file(members: DataFrame, file_bytes: int) -> DataFrame:
    """Assign each gzip member a file ``number``, then partition by file and sort in write order."""
    members = stage(members.withColumn("slice", F.spark_partition_id()))
    # One row per shuffle partition is small enough for a single-task window and a broadcast.
    partition_sizes = members.groupBy("slice").agg(F.sum("size").alias("bytes"))
    base_offset = F.sum("bytes").over(Window.orderBy("slice")) - F.col("bytes")
    assigned = members.join(
        F.broadcast(partition_sizes.select("slice", base_offset.alias("base"))), "slice"
    ).select(
        F.expr(f"(base + offset) DIV {file_bytes}").alias("number"),
        "slice",
        "offset",
        "member",
    )
    # Unlike hash partitioning, round-robin assignment balances the files evenly across tasks.
    num_partitions = get_shuffle_partitions(members.sparkSession)
    partitioned = assigned.repartitionById(
        num_partitions, (F.col("number") % num_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("number", "slice", "offset")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["number"].to_pylist(), batch["member"])
    )
    for file_number, file_rows in groupby(rows, key=itemgetter(0)):
        members = (member.as_buffer() for _, member in file_rows)
        entry = _write_file(folder, f"{file_number:08d}.warc.gz", date, members)
        yield pa.RecordBatch.from_pylist([entry])


def _write_file(
    folder: str, name: str, date: str, members: Iterable[pa.Buffer]
) -> dict:
    """Write one WARC file and return its manifest entry.

    The write is idempotent: every attempt produces the same bytes, so rename order does not matter.
    """
    fs, path = FileSystem.from_uri(to_arrow_uri(folder))
    temp_path = f"{path}/{_temp_file_name(name)}"
    checksum = hashlib.sha256()
    warcinfo = gzip.compress(build_warcinfo_record(name, date), mtime=0)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for record_count, member in enumerate(chain([warcinfo], members)):
            stream.write(member)
            checksum.update(member)
        size = stream.tell()
    fs.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "records": record_count,
        "bytes": size,
        "sha256": checksum.hexdigest(),
    }


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(to_arrow_uri(folder))
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        record_count = 0
        with fs.open_input_stream(
            f"{path}/{entry['file']}", compression=None
        ) as compressed:
            reader = _ChecksummedReader(compressed)
            stream = gzip.open(reader)
            for _, pages in groupby(
                read_pages(stream), lambda _: stream.tell() // CHUNK_BYTES
            ):
                rows = [page | {"file": entry["file"]} for page in pages]
                record_count += len(rows)
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
        if record_count != entry["records"]:
            raise CorruptArchiveError(
                f"{entry['file']} has {record_count} of {entry['records']} records"
            )
        if reader.checksum.hexdigest() != entry["sha256"]:
            raise CorruptArchiveError(
                f"{entry['file']} is not the file that the manifest lists"
            )


class _ChecksummedReader:
    """Stream wrapper that computes a running SHA-256 of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def _temp_file_name(name: str) -> str:
    return f"{name}.{uuid.uuid4().hex}.open"


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for PyArrow, which expects an escaped path and ``s3`` for ``s3a``."""
    scheme, _, path = hadoop_uri.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
