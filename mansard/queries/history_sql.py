"""DuckDB SQL for the queries in ``history``, using a single window partition per listing."""

from mansard.queries.cells_sql import COERCE_TIMESTAMPS, FEED, strip_whitespace
from mansard.queries.cleaning_sql import NULL_NEGATIVES
from mansard.queries.history import QUARTER_START
from mansard.queries.inputs_sql import MEASURES_SQL, VERSIONS, build_snapshot_sql

_AS_OF_TIMESTAMP = f"TIMESTAMP '{QUARTER_START:%Y-%m-%d %H:%M:%S}'"

SNAPSHOT_AS_OF = build_snapshot_sql(
    f"(FROM {VERSIONS} WHERE valid_from <= {_AS_OF_TIMESTAMP} AND coalesce(valid_to, 'infinity') > {_AS_OF_TIMESTAMP})"
)

HISTORY_DEFECTS = f"""
    WITH paired AS (
        SELECT listing_id, listing_version_id, valid_from, valid_to,
            lag(listing_version_id) OVER timeline AS previous_version_id,
            lag(coalesce(valid_to, 'infinity')) OVER timeline AS previous_end,
            lag([{MEASURES_SQL}]::VARCHAR) OVER timeline = [{MEASURES_SQL}]::VARCHAR AS same
        FROM {VERSIONS}
        WINDOW timeline AS (
            PARTITION BY listing_id ORDER BY valid_from, valid_to NULLS LAST, listing_version_id)),
    tested AS (
        SELECT listing_id, listing_version_id, previous_version_id,
            valid_to < valid_from AS ends_before_start, previous_end < valid_from AS gap,
            previous_end > valid_from AS overlap, previous_end = valid_from AND same AS redundant
        FROM paired)
    SELECT * EXCLUDE found
    FROM tested UNPIVOT (found FOR defect IN (ends_before_start, gap, overlap, redundant))
    WHERE found"""

HISTORY_FROM_FEED = f"""
    WITH observations AS (
        SELECT {strip_whitespace("f.listing_id")} AS listing_id, n.*,
            coalesce(t.change_date, t.start_date) AS valid_from
        FROM {FEED} f
        JOIN ({COERCE_TIMESTAMPS}) t USING (line_no) JOIN ({NULL_NEGATIVES}) n USING (line_no)),
    changes AS (
        FROM observations WHERE listing_id <> '' AND valid_from IS NOT NULL
        QUALIFY [{MEASURES_SQL}] IS DISTINCT FROM
            lag([{MEASURES_SQL}]) OVER (PARTITION BY listing_id ORDER BY valid_from, line_no))
    SELECT listing_id, line_no, valid_from,
        lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from, line_no) AS valid_to,
        {MEASURES_SQL}
    FROM changes"""
