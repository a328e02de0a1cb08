"""Read and write CSV feeds, deliveries and reports: UTF-8 with a header and RFC 4180 quoting.

Descriptions contain line breaks, so Spark's built-in reader processes each file in a single task.
That works well for the multi-file directories written by this module. Large files are read in
splits instead, at the cost of a second scan and a shuffle; ``split_files`` overrides that choice.

Both read modes return the same values. A quote that does not start a field is treated as a literal.
If a file's first line ends in CRLF, every CRLF in it is normalized to LF; otherwise line endings
are preserved.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mansard.functions.columns import column
from mansard.model import BATCH_COLUMN, DELIVERY_COLUMNS, LINE_COLUMN
from mansard.operators.headers import require_columns
from mansard.operators.inference import infer_types
from mansard.operators.normalize import null_missing_markers
from mansard.session import get_conf_bytes, run_concurrently, create_local_df
from mansard.sources.records import read_csv_records

_DIALECT = {"escape": '"', "encoding": "UTF-8"}
_READ_OPTIONS = {
    **_DIALECT,
    # A sentinel that never occurs in the data, so quoted empty strings stay distinct from nulls.
    "nullValue": "\0",
    "columnNameOfCorruptRecord": "_ragged",
}
# With enforceSchema off, a file with a different header fails instead of being matched by position.
_WHOLE_FILE_OPTIONS = {
    **_READ_OPTIONS,
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# A file counts as large if it spans more splits than this. Compressed files cannot be split.
_LARGE_FILE_SPLIT_THRESHOLD = 8
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def stage_text_csv(
    spark: SparkSession,
    path: str,
    sequence: str | None = None,
    split_files: bool | None = None,
    pad_short_rows: bool = False,
) -> DataFrame:
    """Read CSV files as string columns in header order. Only unquoted empty fields are null.

    A row with more or fewer fields than the header fails the job, except that short rows are
    allowed if ``pad_short_rows`` is set. ``sequence`` names a column to add if the files lack it: a
    sequence number ordered by file name, then by row position within the file.
    """
    source_df = spark.read.options(**_WHOLE_FILE_OPTIONS).csv(path)
    schema = StructType([*source_df.schema, StructField("_ragged", StringType())])
    if split_files is None:
        split_files = _has_large_splittable_file(spark, path)
    df = (_read_in_splits if split_files else _read_whole_files)(spark, path, schema)

    columns = {name: column(name) for name in source_df.columns}
    first_col = columns[source_df.columns[0]]
    last_col = columns[source_df.columns[-1]]
    is_valid_row = F.col("_ragged").isNull() | (last_col.isNull() & pad_short_rows)
    error_message = F.format_string(
        "cells do not match the header in the row that starts %s", first_col
    )
    df = df.filter(F.assert_true(is_valid_row, error_message).isNull())

    if sequence in columns:
        columns[sequence] = columns[sequence].cast("long")
    elif sequence is not None:
        file_names = sorted(source_df.inputFiles())
        file_offsets = [
            (name, 2**62 // len(file_names) * rank + 1)
            for rank, name in enumerate(file_names)
        ]
        df = df.join(
            create_local_df(spark, file_offsets, "_file string, _start long"),
            "_file",
            "left",
        )
        columns = {sequence: F.col("_start") + F.col("_position"), **columns}
    return df.select(*(col.alias(name) for name, col in columns.items()))


def read_raw_csv(
    spark: SparkSession,
    path: str,
    infer: bool = False,
    sequence: str | None = LINE_COLUMN,
    split_files: bool | None = None,
) -> DataFrame:
    """Read a raw feed, converting markers such as ``NA`` to null and padding short rows.

    With ``infer``, columns containing only integers, numbers or booleans are cast to that type.
    """
    text_df = stage_text_csv(spark, path, sequence, split_files, pad_short_rows=True)
    feed_df = null_missing_markers(text_df)
    return infer_types(feed_df) if infer else feed_df


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], split_files: bool | None = None
) -> DataFrame:
    """Read and union deliveries, one batch per path. Column order may differ between batches."""

    def read_batch(batch_no: int, path: str) -> DataFrame:
        df = stage_text_csv(spark, path, LINE_COLUMN, split_files).withColumn(
            BATCH_COLUMN, F.lit(batch_no)
        )
        return require_columns(df, [BATCH_COLUMN, LINE_COLUMN, *DELIVERY_COLUMNS])

    return reduce(
        DataFrame.union, (read_batch(*batch) for batch in enumerate(paths, start=1))
    )


def write_clean_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV to a new directory, preserving whitespace and line breaks."""
    df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def write_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Write each report as CSV to a new subdirectory named after it."""
    jobs = [
        partial(write_clean_csv, df, f"{folder}/{name}") for name, df in reports.items()
    ]
    run_concurrently(SparkSession.active(), jobs)


def _has_large_splittable_file(spark: SparkSession, path: str) -> bool:
    max_bytes = _LARGE_FILE_SPLIT_THRESHOLD * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    files_df = spark.read.format("binaryFile").load(path)
    return not files_df.filter(
        (F.col("length") > max_bytes) & ~F.col("path").rlike(_COMPRESSED_FILE_PATTERN)
    ).isEmpty()


def _read_whole_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.options(**_WHOLE_FILE_OPTIONS).csv(path, schema)
    position = F.monotonically_increasing_id() % _ROWS_PER_TASK
    return df.withColumns({"_file": F.input_file_name(), "_position": position})


def _read_in_splits(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = read_csv_records(spark, path).select(
        F.inline(F.array(F.from_csv("record", schema.toDDL(), _READ_OPTIONS))),
        F.col("file").alias("_file"),
        F.col("position").alias("_position"),
    )
    header = schema.names[:-1]
    header_matches = F.concat_ws(",", *map(column, header)) == ",".join(header)
    header_error = F.raise_error(F.concat(F.lit("the header differs in "), "_file"))
    is_data_row = (
        F.when(F.col("_position") > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    return df.filter(is_data_row)
