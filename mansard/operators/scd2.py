"""SCD Type 2 history: each change to a listing's measures closes one version and opens the next.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and is open while
``valid_to`` is null. Each incoming row is compared with the version open when it is processed:

=========  ===============================================  ===============================
outcome    condition                                        effect
=========  ===============================================  ===============================
new        no version is open                               opens a version
unchanged  all measures are equal (null-safe)               none
changed    measures differ, and the row is not older        closes it, opens a new version
late       measures differ, and the row is older            none
=========  ===============================================  ===============================
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mansard.model import BATCH_COLUMN, MEASURES
from mansard.operators.keys import assign_keys
from mansard.operators.skew import salted_join
from mansard.operators.snapshot import get_active_versions

NEW = "new"
UNCHANGED = "unchanged"
CHANGED = "changed"
LATE = "late"


def classify_changes(
    versions: DataFrame, incoming: DataFrame, tracked_columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Add an ``outcome`` to each ``incoming`` row. Expects at most one row per listing and batch.

    The outcomes match loading the batches sequentially, but the history is read and shuffled only
    once. Each listing's rows are collected into an array and folded in batch order. The array size
    is bounded by the number of batches, regardless of how many versions the listing has.
    """
    compare_columns = ["valid_from", *tracked_columns]
    payload_columns = [
        BATCH_COLUMN,
        *(
            name
            for name in incoming.columns
            if name not in ("listing_id", BATCH_COLUMN)
        ),
    ]
    rows_by_listing = incoming.groupBy("listing_id").agg(
        F.sort_array(F.collect_list(F.struct(*payload_columns))).alias("rows")
    )
    active_versions = get_active_versions(versions).select(
        "listing_id", F.struct(*compare_columns).alias("open")
    )

    def update_state(state: Column, row: Column) -> Column:
        outcome = _classify_change(state["open"], row, tracked_columns)
        open_version = F.when(
            outcome.isin(NEW, CHANGED), _select_struct_fields(row, compare_columns)
        ).otherwise(state["open"])
        outcomes = F.array_append(state["outcomes"], outcome)
        return F.struct(open_version.alias("open"), outcomes.alias("outcomes"))

    initial_state = F.struct("open", F.array().cast("array<string>").alias("outcomes"))
    return (
        rows_by_listing.join(active_versions, "listing_id", "left")
        .withColumn(
            "outcome", F.aggregate("rows", initial_state, update_state)["outcomes"]
        )
        .select("listing_id", F.inline(F.arrays_zip("rows", "outcome")))
        .select("listing_id", "rows.*", "outcome")
        .select(*incoming.columns, "outcome")
    )


def detect_changes(
    versions: DataFrame, incoming: DataFrame, tracked_columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the delta: the ``incoming`` rows whose ``outcome`` is new, changed or late."""
    return classify_changes(versions, incoming, tracked_columns).filter(
        F.col("outcome") != UNCHANGED
    )


def scd2_close(versions: DataFrame, delta: DataFrame) -> DataFrame:
    """Close the open versions of changed listings at the time of their first change.

    Already closed versions, the bulk of a long history, pass through without a shuffle.
    """
    end_times = (
        delta.filter(F.col("outcome") == CHANGED)
        .groupBy("listing_id")
        .agg(F.min("valid_from").alias("valid_to"))
    )
    is_open = F.col("valid_to").isNull()
    open_versions = versions.filter(is_open).drop("valid_to")
    updated_versions = salted_join(
        open_versions,
        end_times,
        ["listing_id"],
        "left",
        spread_by=["listing_version_id"],
        at_most=delta,
    )
    return versions.filter(~is_open).unionByName(updated_versions)


def scd2_open(versions: DataFrame, delta: DataFrame) -> DataFrame:
    """Build the versions to insert. Each ends when the listing's next version starts, if any."""
    listing_window = Window.partitionBy("listing_id").orderBy(BATCH_COLUMN)
    new_versions = delta.filter(F.col("outcome").isin(NEW, CHANGED)).withColumn(
        "valid_to", F.lead("valid_from").over(listing_window)
    )
    existing_keys = [versions.select("listing_version_id")]
    keyed = assign_keys(
        new_versions,
        "listing_version_id",
        ["listing_id"],
        existing_keys,
        order=[BATCH_COLUMN],
    )
    return keyed.select(versions.columns)


def apply_changes(versions: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge the delta into the version history and return the result."""
    return scd2_close(versions, delta).unionByName(scd2_open(versions, delta))


def _classify_change(
    current: Column, row: Column, tracked_columns: Sequence[str]
) -> Column:
    return (
        F.when(current.isNull(), NEW)
        .when(
            _select_struct_fields(current, tracked_columns).eqNullSafe(
                _select_struct_fields(row, tracked_columns)
            ),
            UNCHANGED,
        )
        .when(current["valid_from"] <= row["valid_from"], CHANGED)
        .otherwise(LATE)
    )


def _select_struct_fields(struct: Column, names: Sequence[str]) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))
