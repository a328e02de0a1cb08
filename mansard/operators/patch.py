"""A change set stored separately from its base table, so storage scales with the change size."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.operators.dedup import with_fingerprints
from mansard.scratch import stage


class Patch(NamedTuple):
    """A change set that deletes rows matching ``keys`` (a single column) and inserts ``rows``."""

    keys: DataFrame
    rows: DataFrame

    @classmethod
    def between(cls, before: DataFrame, after: DataFrame, key: str) -> "Patch":
        """Compute the minimal patch that transforms ``before`` into ``after``."""
        signed = before.withColumn("_sign", F.lit(-1)).union(
            after.withColumn("_sign", F.lit(1))
        )
        net_counts = with_fingerprints(signed).groupBy(before.columns).sum("_sign")
        changed_keys = stage(
            net_counts.filter(F.col("sum(_sign)") != 0).select(key).distinct()
        )
        return cls(
            changed_keys,
            after.join(changed_keys, key, "left_semi").select(after.columns),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        unchanged = df.join(self.keys, self.keys.columns, "left_anti")
        return unchanged.select(df.columns).unionByName(self.rows)

    def then(self, next_patch: "Patch") -> "Patch":
        """Return a single patch equivalent to applying this patch, then ``next_patch``."""
        return Patch(
            self.keys.union(next_patch.keys).distinct(), next_patch.apply(self.rows)
        )
