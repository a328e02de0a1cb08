"""Build and validate SCD Type 2 listing histories of any length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.model import LINE_COLUMN, MEASURES
from mansard.operators.ordering import with_previous
from mansard.scratch import stage


def build_version_history(
    observations: DataFrame,
    key_col: str = "listing_id",
    tracked: Sequence[str] = MEASURES,
    sequence_col: str = LINE_COLUMN,
) -> DataFrame:
    """Build SCD Type 2 versions from all observations in a feed (cleaning keeps only the latest).

    Observations are ordered by ``valid_from`` and then ``sequence_col``, which handles
    late-arriving data. Consecutive rows with equal ``tracked`` values collapse into one version.
    Rows with a null key or timestamp cannot be assigned to a history and are dropped.
    """
    # Stage first: sorting reads its input twice (once to sample), and parsing a feed is expensive.
    staged_df = stage(
        observations.select(key_col, sequence_col, "valid_from", *tracked)
    )
    asc_order = [F.asc("valid_from"), F.asc(sequence_col)]
    desc_order = [F.desc("valid_from"), F.desc(sequence_col)]
    tracked_values = F.struct(*tracked)

    valid_df = staged_df.dropna(subset=[key_col, "valid_from"])
    lagged_df = with_previous(valid_df, [key_col], asc_order, tracked_values, "before")
    changes = lagged_df.filter(~tracked_values.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = with_previous(
        changes, [key_col], desc_order, F.col("valid_from"), "valid_to"
    )
    return versions.select(key_col, sequence_col, "valid_from", "valid_to", *tracked)


def find_history_defects(
    versions: DataFrame, tracked: Sequence[str] = MEASURES
) -> DataFrame:
    """Validate each version against the previous one and return one row per defect.

    ``gap`` and ``overlap`` mean it does not start where the previous version ends, ``redundant``
    that it does but no tracked value changed, and ``ends_before_start`` that its own interval is
    inverted.
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    tracked_values = F.struct(*tracked)
    sort_order = [start.asc(), end.asc_nulls_last(), F.asc("listing_version_id")]
    version_struct = F.struct("listing_version_id", end, tracked_values.alias("values"))
    projected_df = versions.select(
        "listing_id", "listing_version_id", start, end, *tracked
    )
    lagged_df = with_previous(
        projected_df, ["listing_id"], sort_order, version_struct, "before"
    )

    previous = F.col("before")
    checks = {
        "ends_before_start": end < start,
        "gap": previous["valid_to"] < start,
        "overlap": previous.isNotNull()
        & F.coalesce(previous["valid_to"] > start, F.lit(True)),
        "redundant": (previous["valid_to"] == start)
        & previous["values"].eqNullSafe(tracked_values),
    }
    defects = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return lagged_df.select(
        "listing_id",
        "listing_version_id",
        previous["listing_version_id"].alias("previous_version_id"),
        F.explode(defects).alias("defect"),
    )
