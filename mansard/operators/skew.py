"""A salted equi-join that distributes hot keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
detects skew by input bytes. It therefore misses joins to an aggregate, and keys with few input rows
but high fan-out.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.columns import column
from mansard.scratch import get_staged_size_bytes
from mansard.session import get_conf_bytes, create_local_df, get_shuffle_partitions

# A key outside the 1,000 most frequent has at most 0.1% of the rows, so it is not salted.
MAX_HOT_KEYS = 1000
MIN_ROWS_PER_SALT = 1000


def salted_join(
    many: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    at_most: DataFrame | None = None,
) -> DataFrame:
    """Compute ``many.join(other, on, how)`` with salting, for an inner, left, semi or anti join.

    Salting is skipped if ``other`` is a staged table small enough to broadcast. If given,
    ``at_most`` is checked instead, as an upper bound on the size of ``other``.

    Otherwise the keys of ``many`` are counted eagerly, rows with hot keys are salted by a hash of
    the ``spread_by`` columns, and only the matching rows in ``other`` are replicated for each salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if any(dict(many.dtypes)[name] != dict(other.dtypes)[name] for name in on):
        raise TypeError(
            f"the keys {on} need the same types on both sides to hash alike"
        )

    key_hash = F.xxhash64(*map(column, on))
    salt_counts = (
        {}
        if _is_broadcast_by_size(at_most or other)
        else _compute_salt_counts(many, key_hash)
    )
    if not salt_counts:
        return many.join(other, list(on), how)
    hot_keys = F.broadcast(
        create_local_df(
            many.sparkSession, salt_counts.items(), "_hot_key long, _salts int"
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hot_key", key_hash).join(hot_keys, "_hot_key", "left")
        return (
            joined.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hot_key", "_salts")
        )

    salted = add_salt(many, F.pmod(F.hash(*map(column, spread_by)), "_salts"))
    replicated = add_salt(other, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _is_broadcast_by_size(df: DataFrame) -> bool:
    size_bytes = get_staged_size_bytes(df)
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return size_bytes is not None and size_bytes <= threshold


def _compute_salt_counts(df: DataFrame, key: Column) -> dict[int, int]:
    """Return the number of salt buckets per hot key, totalling a few per shuffle partition."""
    counts = df.groupBy(key).count().filter(F.col("count") > MIN_ROWS_PER_SALT)
    top_counts = dict(counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS))
    target_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(MIN_ROWS_PER_SALT, sum(top_counts.values()) / target_buckets)
    return {
        hot_key: ceil(count / rows_per_salt)
        for hot_key, count in top_counts.items()
        if count > rows_per_salt
    }
