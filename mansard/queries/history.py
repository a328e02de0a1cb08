"""History queries: point-in-time snapshots, SCD2 validation and version history from the raw feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.text import strip
from mansard.model import DATES, MEASURES
from mansard.operators import timeline
from mansard.plans.cleaning import steps
from mansard.queries.inputs import read_raw_feed, warehouse

QUARTER_START = datetime(2024, 4, 1, tzinfo=UTC)


def snapshot_as_of(
    spark: SparkSession, folder: str, as_of: datetime = QUARTER_START
) -> DataFrame:
    """Return each listing with the version that was valid at ``as_of``."""
    return warehouse(spark, folder).snapshot(as_of)


def history_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored versions with gaps, overlaps, unchanged measures or inverted validity intervals."""
    return timeline.find_history_defects(warehouse(spark, folder).listing_versions)


def history_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full version history of each listing from the raw feed."""
    raw_df = read_raw_feed(spark, folder, "listing_id", *DATES, *MEASURES)
    typed_df = steps.null_negatives(steps.cast_numerics(steps.convert_types(raw_df)))
    observations_df = typed_df.withColumns(
        {
            "listing_id": F.nullif(strip(F.col("listing_id")), F.lit("")),
            "valid_from": F.coalesce("change_date", "start_date"),
        }
    )
    return timeline.build_version_history(observations_df)
