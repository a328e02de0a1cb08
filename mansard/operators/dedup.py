"""Deduplicate rows by exact match or by key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from mansard.functions import normalize
from mansard.functions.columns import ALL_COLUMNS, column, rewrite
from mansard.functions.text import fingerprint, strip
from mansard.scratch import stage
from mansard.session import run_concurrently


def record_key(df: DataFrame, name: str) -> Column:
    """Return the column as a record key, trimming whitespace if it is a string."""
    return (
        strip(column(name)) if name in ALL_COLUMNS.of(df, StringType) else column(name)
    )


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Replace strings with fingerprints to shrink rows while preserving row equality."""
    return rewrite(df, ALL_COLUMNS.of(df, StringType), fingerprint)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to ``order``. Null keys are treated as equal.

    Spark plans a rank-one filter as a group limit on both sides of the shuffle, so each input
    partition emits one row per key and a hot key cannot overload a single task.
    """
    window = Window.partitionBy(*map(column, key)).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def drop_exact_duplicates(df: DataFrame, sequence: str | None = None) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal.

    ``sequence`` names a row position column. It is excluded from the comparison, and the first
    occurrence is kept.
    """
    if sequence not in df.columns:
        return df.distinct()
    data_cols = [column(name) for name in df.columns if name != sequence]
    earliest = F.min(column(sequence)).alias(sequence)
    fetched = _fetch_rows_by_position(
        df, with_fingerprints(df).groupBy(*data_cols).agg(earliest), sequence
    )
    return fetched or df.groupBy(*data_cols).agg(earliest).select(
        *map(column, df.columns)
    )


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    recency_cols: Sequence[str],
    sequence: str | None = None,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, or ``df`` unchanged if the key is empty or not in ``df``.

    Rows are ordered by the ``recency_cols`` present in ``df``, with strings parsed as timestamps.
    Null or unparseable values rank as the latest. Ties are broken by the highest ``sequence`` or,
    without one, by the non-key columns ascending in schema order, so the result is deterministic
    regardless of partitioning.
    """
    if not key or not set(key) <= set(df.columns):
        return df
    string_cols = ALL_COLUMNS.of(df, StringType)
    available_cols = [name for name in recency_cols if name in df.columns]
    timestamps = [
        (
            normalize.timestamp(column(name), formats)
            if name in string_cols
            else column(name)
        )
        for name in available_cols
    ]
    if sequence in df.columns:
        tiebreakers = [column(sequence).desc()]
    else:
        tiebreaker_cols = [name for name in df.columns if name not in key] or key
        tiebreakers = [column(name).asc_nulls_last() for name in tiebreaker_cols]
    latest = first_per_key(
        df, key, [*(ts.desc_nulls_first() for ts in timestamps), *tiebreakers]
    )
    fetched = _fetch_rows_by_position(df, latest, sequence)
    # Repartition to parallelize downstream parsing. Rows already shuffled by the fetch do not move.
    return fetched.repartition(column(sequence)) if fetched else latest


def longest_text_per_key(df: DataFrame, key: Sequence[str], text_col: str) -> DataFrame:
    """Return the row with the longest non-empty text per key, breaking ties lexicographically."""
    text = column(text_col)
    return first_per_key(
        df.filter(text != ""), key, [F.length(text).desc(), text.asc()]
    )


def _fetch_rows_by_position(
    df: DataFrame, selected: DataFrame, sequence: str | None
) -> DataFrame | None:
    """Return rows at the selected positions, or None unless positions are unique non-null integers.

    This lets deduplication read and shuffle only the columns it compares. Even when several such
    steps are chained, the full rows are shuffled at most once, by position.
    """
    if sequence not in ALL_COLUMNS.of(df, IntegralType):
        return None
    position = column(sequence).alias("_position")
    invalid_positions = (
        df.groupBy(position).count().filter("_position IS NULL OR count > 1")
    )
    jobs = [partial(stage, selected.select(position)), invalid_positions.isEmpty]
    positions, is_unique_key = run_concurrently(df.sparkSession, jobs)
    if not is_unique_key:
        return None
    return df.join(positions, column(sequence) == positions["_position"], "left_semi")
