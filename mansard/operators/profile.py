"""Data profiling reports for arbitrary DataFrames.

Each report covers all of its columns in one scan, or in two or three if it needs quartiles.
Counts and quantiles are exact, and NaN is treated as missing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from mansard.functions import normalize
from mansard.functions.columns import (
    ALL_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    ColumnSelector,
    cells,
    column,
)
from mansard.functions.text import fingerprint, strip
from mansard.operators.dedup import record_key, with_fingerprints
from mansard.operators.normalize import coerce_timestamps
from mansard.operators.skew import salted_join
from mansard.operators.statistics import (
    column_quantiles,
    exact_quantiles,
    melt,
    aggregate_per_column,
)
from mansard.scratch import stage
from mansard.session import create_local_df

# Label for missing values in top-value lists.
NULL_LABEL = "nan"
# Maximum cardinality for a string column to be considered categorical.
MAX_CATEGORIES = 1000
# Values more than this many interquartile ranges (IQRs) below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5


def profile_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def profile_preview(
    df: DataFrame, sequence: str | None = None, rows: int = 25
) -> DataFrame:
    """Return the first ``rows`` rows by ``sequence``, or arbitrary rows without that column."""
    if sequence not in df.columns:
        return df.limit(rows)
    # Computing the cutoff first lets the scan skip the other columns for all later rows.
    position = column(sequence)
    (cutoff,) = (
        df.select(position).orderBy(position).limit(rows).agg(F.max(position)).first()
    )
    return df.filter(position <= F.lit(cutoff)).orderBy(position).limit(rows)


def profile_schema(df: DataFrame) -> DataFrame:
    """Report each column's type, distinct count and nulls, sorted by descending null count."""
    fingerprints = {
        name: fingerprint(col.cast("string"))
        for name, col in cells(df, df.columns).items()
    }
    counts = (
        melt(df, fingerprints, "string")
        .groupBy("column", "value")
        .count()
        .groupBy("column")
        .agg(
            F.count("value").alias("nunique_non_null"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.sum("count").alias("rows"),
        )
    )
    dtypes = create_local_df(df.sparkSession, df.dtypes, "column string, dtype string")
    return (
        dtypes.join(counts, "column", "left")
        .fillna(0)
        .withColumn("null_pct", _percentage(F.col("null_count"), F.col("rows")))
        .drop("rows")
        .orderBy(F.desc("null_count"), "column")
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Report each column's missing value count and percentage, sorted by descending count."""
    report = aggregate_per_column(
        df,
        {name: col.isNull() for name, col in cells(df, df.columns).items()},
        "boolean",
        missing_count=F.count_if,
        missing_pct=lambda is_missing: _percentage(
            F.count_if(is_missing), F.count("*")
        ),
    )
    return report.sortWithinPartitions(F.desc("missing_count"), "column")


def profile_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows and duplicate ``key`` values, excluding first occurrences.

    Nulls compare equal, and keys are trimmed before comparison, as they are during cleaning. The
    duplicate key count is null if the ``key`` column does not exist.
    """
    key_expr = record_key(df, key) if key in df.columns else F.lit(None)
    fingerprinted = with_fingerprints(df.withColumn("_key", key_expr))
    row_counts = fingerprinted.groupBy(*map(column, fingerprinted.columns)).agg(
        F.count("*").alias("_copies")
    )
    key_counts = row_counts.groupBy("_key").agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_variants")
    )

    def count_duplicates(distinct_count: Column) -> Column:
        return F.coalesce(F.sum(F.col("_rows") - distinct_count), F.lit(0))

    key_duplicates = (
        count_duplicates(F.lit(1)) if key in df.columns else F.lit(None).cast("long")
    )
    return key_counts.agg(
        count_duplicates(F.col("_variants")).alias("full_row_duplicates"),
        key_duplicates.alias(f"{key}_duplicates"),
    )


def duplicate_key_rows(
    df: DataFrame, key: str, sequence: str | None = None
) -> DataFrame:
    """Return all rows with a duplicate trimmed ``key``, sorted by key. Nulls compare equal.

    Keys are counted by aggregation and joined back, since a window would send a hot key to one
    task. Hot keys are salted by ``sequence``, or by all columns if it is absent.
    """
    salt_columns = [sequence] if sequence in df.columns else df.columns
    # Wrap the key in a struct to make the join null-safe.
    keyed = df.withColumn("_key", F.struct(record_key(df, key).alias("key")))
    duplicate_keys = stage(
        keyed.groupBy("_key").count().filter(F.col("count") > 1).select("_key")
    )
    duplicates = salted_join(
        keyed, duplicate_keys, ["_key"], "left_semi", spread_by=salt_columns
    ).drop("_key")
    return duplicates.orderBy(
        record_key(df, key).asc_nulls_last(), *map(column, salt_columns)
    )


def profile_categories(
    df: DataFrame,
    columns: ColumnSelector = ALL_COLUMNS,
    max_distinct: int = MAX_CATEGORIES,
    top: int = 10,
) -> DataFrame:
    """Report the top trimmed values of string columns with cardinality up to ``max_distinct``."""
    names = _find_categorical_candidates(df, columns.of(df, StringType), max_distinct)
    report = _top_values(df, names, strip, top).filter(
        F.col("spellings") <= max_distinct
    )
    return report.select(
        "column",
        F.col("spellings").alias("nunique"),
        F.col("top").alias(f"top{top}_values"),
    ).orderBy("nunique", "column")


def profile_flags(
    df: DataFrame, columns: ColumnSelector = FLAG_COLUMNS, top: int = 10
) -> DataFrame:
    """Report each flag column's distinct count and top values after trimming and lowercasing."""
    report = _top_values(df, columns.of(df), lambda text: F.lower(strip(text)), top)
    return report.select(
        "column",
        F.col("labels").alias("distinct_count"),
        F.col("top").alias("top_values"),
    )


def spelling_variants(df: DataFrame, name: str) -> DataFrame:
    """Find variants of a value that differ only in case, accents, Unicode form or padding.

    ``usual`` is the most frequent form. A load treats each variant ``spelling`` as a separate city.
    """
    spellings = (
        df.groupBy(column(name).alias("spelling"))
        .agg(F.count("*").alias("rows"))
        .dropna()
    )
    collation_key = F.collate(strip(F.col("spelling")), "UNICODE_CI_AI")
    collated = stage(spellings).withColumn("folded", collation_key)
    most_frequent = F.min(F.struct(-F.col("rows"), "spelling"))["spelling"]
    canonical = collated.groupBy("folded").agg(most_frequent.alias("usual"))
    variants = collated.join(canonical, "folded").filter(
        F.col("spelling") != F.col("usual")
    )
    return variants.select("usual", "spelling", "rows")


def profile_dates(
    df: DataFrame, columns: ColumnSelector = DATE_COLUMNS, formats: Sequence[str] = ()
) -> DataFrame:
    """Report each date column's min, max and count of missing or unparseable values."""
    timestamps = {
        n: normalize.timestamp(column(n).cast("string"), formats)
        for n in columns.of(df)
    }
    return aggregate_per_column(
        df,
        timestamps,
        "timestamp",
        nulls_after_parse=_count_nulls,
        min=F.min,
        max=F.max,
    )


def date_order_violations(
    df: DataFrame,
    start: str,
    end: str,
    keep: Sequence[str] = (),
    formats: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns and both timestamps for rows where ``start`` is after ``end``."""
    parsed = coerce_timestamps(
        df.select(*map(column, (*keep, start, end))), [start, end], formats
    )
    return parsed.filter(column(start) > column(end))


def profile_numerics(df: DataFrame, columns: ColumnSelector = ALL_COLUMNS) -> DataFrame:
    """Report nulls, zeros, negatives, min, max and interpolated quartiles per numeric column."""
    names = columns.of(df, NumericType)
    summary = aggregate_per_column(
        df,
        cells(df, names),
        "double",
        nulls=_count_nulls,
        zeros=lambda value: F.count_if(value == 0),
        negatives=lambda value: F.count_if(value < 0),
        min=F.min,
        max=F.max,
    )
    quartiles_by_column = column_quantiles(df, names, [0.25, 0.5, 0.75])
    quartiles = create_local_df(
        df.sparkSession,
        [(name, *values) for name, values in quartiles_by_column.items()],
        "column string, q1 double, median double, q3 double",
    )
    return summary.join(quartiles, "column", "left").select(
        "column", "nulls", "zeros", "negatives", "min", "q1", "median", "q3", "max"
    )


def iqr_outliers(
    df: DataFrame, columns: ColumnSelector = ALL_COLUMNS, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count values more than ``reach`` IQRs below Q1 or above Q3 in each numeric column.

    A column with zero IQR reports no outliers, since any deviation would otherwise be flagged.
    """
    values = cells(df, columns.of(df, NumericType))
    outlier_flags = dict.fromkeys(values, F.lit(False))
    for name, (q1, q3) in column_quantiles(df, list(values), [0.25, 0.75]).items():
        if q3 > q1:
            margin = reach * (q3 - q1)
            outlier_flags[name] = ~values[name].between(q1 - margin, q3 + margin)
    report = aggregate_per_column(
        df, outlier_flags, "boolean", outlier_count=F.count_if
    )
    return report.sortWithinPartitions(F.desc("outlier_count"), "column")


def group_outliers(
    df: DataFrame, group_by: Sequence[str], name: str, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's outlier rows with its quartiles, using the ``iqr_outliers`` rule."""
    grouped = df.withColumn("_group", F.struct(*map(column, group_by)))
    quartiles = exact_quantiles(grouped, ["_group"], name, [0.25, 0.75]).select(
        "_group", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3")
    )
    nonzero_iqr_groups = stage(quartiles.filter(F.col("q3") > F.col("q1")))
    joined = salted_join(grouped, nonzero_iqr_groups, ["_group"], spread_by=df.columns)
    margin = reach * (F.col("q3") - F.col("q1"))
    in_bounds = cells(df, [name])[name].between(
        F.col("q1") - margin, F.col("q3") + margin
    )
    return joined.filter(~in_bounds).drop("_group")


def group_cardinality(df: DataFrame, group: str, member: str) -> DataFrame:
    """Count distinct ``member`` values per ``group``, including the null group."""
    output_col = f"{member}_cardinality_by_{group}"
    counts = df.groupBy(column(group)).agg(
        F.count_distinct(column(member)).alias(output_col)
    )
    return counts.orderBy(column(output_col).desc(), column(group))


def _count_nulls(value: Column) -> Column:
    return F.count_if(value.isNull())


def _percentage(count: Column, total: Column) -> Column:
    """Return the percentage rounded half to even to two decimals, or null if ``total`` is zero."""
    return F.rint(F.try_divide(count, total) * 100 * 100) / 100


def _find_categorical_candidates(
    df: DataFrame, names: Sequence[str], max_distinct: int
) -> list[str]:
    """Exclude high-cardinality columns, such as IDs and free text, to avoid shuffling them.

    The approximate distinct count has about 5% error, so a column is excluded only if its estimate
    is several times ``max_distinct``.
    """
    if not names:
        return []
    estimates = df.agg(
        *(F.approx_count_distinct(column(name)) for name in names)
    ).first()
    limit = 4 * max_distinct + 100
    return [
        name
        for name, estimate in zip(names, estimates, strict=True)
        if estimate <= limit
    ]


def _top_values(
    df: DataFrame, names: Sequence[str], label_fn: Callable[[Column], Column], top: int
) -> DataFrame:
    """Report each column's distinct raw value and label counts, and its ``top`` labels.

    Raw values are aggregated before labelling, so ``label_fn`` runs once per distinct value.
    """
    value_counts = (
        melt(df, cells(df, names), "string").groupBy("column", "value").count()
    )
    label = F.coalesce(label_fn(F.col("value")), F.lit(NULL_LABEL)).alias("label")
    aggregations = [F.sum("count").alias("count"), F.count("value").alias("spellings")]
    label_counts = stage(value_counts.groupBy("column", label).agg(*aggregations))
    totals = label_counts.groupBy("column").agg(
        F.sum("spellings").alias("spellings"), F.count("*").alias("labels")
    )
    rank = F.row_number().over(
        Window.partitionBy("column").orderBy(F.desc("count"), "label")
    )
    entry = F.struct("rank", F.concat_ws(":", "label", "count").alias("text"))
    top_labels = (
        label_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .groupBy("column")
        .agg(
            F.array_join(F.sort_array(F.collect_list(entry))["text"], "; ").alias("top")
        )
    )
    return totals.join(top_labels, "column")
