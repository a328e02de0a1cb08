"""Parallel record splitting for CSV files with multiline quoted fields.

Spark reads such a file in one task, because a task that starts mid-file cannot tell whether it is
inside a quoted field. It can, however, compute its final quote state for both initial states. The
first scan does that for each split, and the second assigns continuation lines to the split where
their record began. See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics"
(SIGMOD 2019), for this two-pass approach.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from mansard.scratch import stage

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# Only a quote at the start of a field opens it, and an escaped (doubled) quote does not close it.
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'^﻿?+(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty records at ``path`` as ``(file, position, record)``.

    Positions start at 0 and increase monotonically within each file. If a file's first line ends in
    CRLF, all its line endings are normalized to LF. This costs a second scan and one shuffle.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN).cast("int").alias("from_outside"),
        F.concat(F.lit('"'), "value")
        .rlike(_ENDS_IN_QUOTES_PATTERN)
        .cast("int")
        .alias("from_inside"),
        "value",
    )
    owning_split = F.when(F.col("line") >= F.col("first_own_line"), F.col("split"))
    normalized_line = F.when(
        F.col("crlf"), F.regexp_replace("value", r"\r\z", "")
    ).otherwise(F.col("value"))
    chunked_df = lines_df.join(
        stage(_resolve_split_boundaries(lines_df)), ["file", "split"]
    ).withColumns(
        {"chunk": F.coalesce(owning_split, "earlier_owner"), "value": normalized_line}
    )

    chunk_window = Window.partitionBy("file", "chunk").orderBy("split", "line")
    record_index = F.count_if(~F.col("ends_inside")).over(
        chunk_window.rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    indexed_df = _with_quote_state(chunked_df, chunk_window).withColumn(
        "index", record_index
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "value")))[
        "value"
    ]
    record_text = F.array_join(sorted_lines, "\n")
    records_df = indexed_df.groupBy("file", "chunk", "index").agg(
        record_text.alias("record")
    )
    # Positions are unique because a chunk's ID is its byte offset and it has fewer records than bytes.
    position = (F.col("chunk") + F.col("index")).alias("position")
    return records_df.filter(F.col("record") != "").select("file", position, "record")


def _resolve_split_boundaries(lines_df: DataFrame) -> DataFrame:
    """Find the first record boundary in each split.

    ``first_own_line`` is the first line that starts a record, if any. ``earlier_owner`` is the
    split that the continuation lines before it belong to.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    reset_line = F.when(from_outside == from_inside, F.col("line"))
    splits_df = lines_df.groupBy("file", "split").agg(
        F.coalesce(F.max(reset_line), F.lit(-1)).alias("settled_at"),
        F.max_by(from_outside, reset_line).alias("settled"),
        F.collect_list(F.when(from_outside > from_inside, F.col("line"))).alias(
            "flips"
        ),
        F.min("line").alias("first_line"),
        F.min(F.when(from_inside == 0, F.col("line"))).alias("first_close"),
        F.min_by(F.col("value").endswith("\r"), "line").alias("crlf"),
    )
    flip_count = F.size(F.filter("flips", lambda line: line > F.col("settled_at")))
    splits_df = splits_df.withColumns(
        {
            "from_outside": (F.coalesce("settled", F.lit(0)) + flip_count) % 2,
            "from_inside": (F.coalesce("settled", F.lit(1)) + flip_count) % 2,
        }
    )

    file_window = Window.partitionBy("file").orderBy("split")
    starts_in_quotes = F.lag("ends_inside").over(file_window)
    first_own_line = F.when(starts_in_quotes, F.col("first_close") + 1).otherwise(
        F.col("first_line")
    )
    owning_split = F.when(F.col("first_own_line").isNotNull(), F.col("split"))
    return (
        _with_quote_state(splits_df, file_window)
        .withColumns(
            {
                "first_own_line": first_own_line,
                "crlf": F.first("crlf").over(file_window),
            }
        )
        .withColumn(
            "earlier_owner",
            F.max(owning_split).over(file_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )
        .select("file", "split", "crlf", "first_own_line", "earlier_owner")
    )


def _with_quote_state(segments_df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add an ``ends_inside`` flag to each text segment, assuming the first starts outside quotes.

    ``from_outside`` and ``from_inside`` are 1 if a segment starting in that state ends inside
    quotes. Each segment therefore resets the state to a fixed value, flips it, or preserves it.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flips_df = segments_df.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(running_window)
    )
    reset_offset = F.last(
        F.when(from_outside == from_inside, from_outside + F.col("flips")), True
    ).over(running_window)
    quote_state = (F.coalesce(reset_offset, F.lit(0)) + F.col("flips")) % 2
    return flips_df.withColumn("ends_inside", quote_state == 1)
