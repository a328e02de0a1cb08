"""Generate surrogate keys without a database sequence."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Enough buckets to keep each under 2 million rows for a load of 100 billion rows.
DEFAULT_BUCKETS = 2**16


def assign_keys(
    new_rows: DataFrame,
    id_column: str,
    natural_key: Sequence[str],
    existing_ids: Sequence[DataFrame] = (),
    order: Sequence[str] = (),
    lanes: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Assign each row a unique ID above all IDs in the single-column ``existing_ids`` DataFrames.

    Rows are hashed on ``natural_key`` into ``lanes`` buckets and numbered within each bucket.
    Bucket ``i`` (1-based) assigns ``i``, ``i + lanes``, ``i + 2 * lanes`` and so on. This needs one
    shuffle and no global sort, and is deterministic across task retries. As with a database
    sequence, IDs have gaps. Rows sharing a natural key get increasing IDs according to ``order``.
    """
    window = Window.partitionBy("_lane").orderBy(*natural_key, *order)
    row_index = F.row_number().over(window).cast("long") - 1
    return (
        new_rows.withColumn("_lane", _portable_hash(natural_key) % lanes)
        .withColumn(id_column, row_index * lanes + F.col("_lane") + 1)
        .withColumn(id_column, F.col(id_column) + _max_id(existing_ids))
        .drop("_lane")
    )


def _portable_hash(columns: Sequence[str]) -> Column:
    """Return the first 32 bits of an MD5 hash, so any database can verify or reproduce the IDs."""
    text = F.concat_ws("|", *(F.col(name).cast("string") for name in columns))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _max_id(existing_ids: Sequence[DataFrame]) -> Column:
    if not existing_ids:
        return F.lit(0)
    ids = reduce(DataFrame.union, existing_ids).toDF("id")
    return ids.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
