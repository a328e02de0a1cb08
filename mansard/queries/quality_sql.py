"""DuckDB SQL for the queries in ``quality``. Historical metrics use a full snapshot per date."""

from mansard.model import AMOUNTS, COUNTS
from mansard.plans.integrity import REQUIRED_COLUMNS, UNIQUE_KEYS
from mansard.queries.inputs import REPORT_DAY
from mansard.queries.inputs_sql import SNAPSHOT, VERSIONS
from mansard.queries.searching_sql import SEARCH_VIEW
from mansard.warehouse import RELATIONS


def _count_violations_sql(
    table: str, rule: str, condition: str, count_expr: str = "count(*)"
) -> str:
    return f"""
        SELECT '{table}' AS "table", '{rule}' AS rule, {count_expr} AS violations
        FROM {table} WHERE {condition}"""


def _count_duplicates_sql(
    table: str, rule: str, key: str, condition: str = "true"
) -> str:
    return _count_violations_sql(
        table, f"{rule}({key})", condition, f"count(*) - count(DISTINCT ({key}))"
    )


def _check_not_empty_sql(check_name: str, source_sql: str, message: str) -> str:
    return f"""
        SELECT '{check_name}' AS "check", count(*)::DOUBLE AS value, count(*) > 0 AS passed,
            if(count(*) = 0, '{message}', NULL) AS message
        FROM {source_sql}"""


CHECK_CONSTRAINTS = " UNION ALL ".join(
    [
        _count_violations_sql(
            "zipcodes", "five_digits(code)", "NOT regexp_full_match(code, '[0-9]{5}')"
        ),
        _count_violations_sql(
            "listings", "in_range(build_year)", "build_year < 1800 OR build_year > 2100"
        ),
        _count_violations_sql(
            "listing_versions", "in_range(floor)", "floor < -5 OR floor > 300"
        ),
        *(
            _count_violations_sql(
                "listing_versions", f"non_negative({column})", f"{column} < 0"
            )
            for column in (*AMOUNTS, *COUNTS)
        ),
    ]
)
CHECK_KEYS = " UNION ALL ".join(
    [
        *(
            _count_duplicates_sql(table, "unique", ", ".join(key))
            for table, keys in UNIQUE_KEYS.items()
            for key in keys
        ),
        *(
            _count_violations_sql(table, f"not_null({column})", f"{column} IS NULL")
            for table, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ),
    ]
)
CHECK_REFERENCES = " UNION ALL ".join(
    _count_violations_sql(
        table,
        f"foreign_key({key})",
        f"{key} NOT IN (SELECT p.{parent_key} FROM {parent} p)",
    )
    for table, key, parent, parent_key in RELATIONS
)
CHECK_SINGLE_CURRENT = _count_duplicates_sql(
    "listing_versions", "one_open_version", "listing_id", "valid_to IS NULL"
)

PRICE_OUTLIERS = f"""
    WITH prices AS (
        SELECT external_listing_id, transaction_type, item_type, city,
            price::DOUBLE / area::DOUBLE AS price_per_m2
        FROM ({SEARCH_VIEW}) WHERE area > 0)
    SELECT *, quantile_cont(price_per_m2, 0.25) OVER market AS q1,
        quantile_cont(price_per_m2, 0.75) OVER market AS q3
    FROM prices WINDOW market AS (PARTITION BY transaction_type, item_type, city)
    QUALIFY q3 > q1 AND price_per_m2 NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""

_POSTCODES = """(
    SELECT location_id, regexp_full_match(code, '[0-9]{5}')::INT AS zip5
    FROM locations JOIN zipcodes USING (zipcode_id))"""
_METRIC_AGGREGATES = """count(id) AS total_current,
    median(price::DOUBLE) AS price_p50, quantile_cont(price::DOUBLE, 0.95) AS price_p95,
    median(area::DOUBLE) AS area_p50, quantile_cont(area::DOUBLE, 0.95) AS area_p95,
    avg(zip5) AS zip5_coverage,
    if(count(id) > 0, count(terrace_area), NULL) AS terrace_area_nonnull"""
_REPORT_DATE = f"DATE '{REPORT_DAY}'"


def _daily_metrics_sql(dates_sql: str) -> str:
    return f"""
        WITH days (metric_date) AS ({dates_sql}),
        snapshots AS (
            SELECT DISTINCT ON (metric_date, id) metric_date, id, price, area, terrace_area, zip5
            FROM days
            JOIN {VERSIONS} ON valid_from < metric_date + 1
                AND coalesce(valid_to, 'infinity') >= metric_date + 1
            JOIN listings ON id = listing_id
            JOIN item_subtypes USING (item_subtype_id)
            JOIN {_POSTCODES} USING (location_id)
            ORDER BY valid_from DESC, listing_version_id DESC)
        SELECT metric_date, {_METRIC_AGGREGATES}, NULL::BIGINT AS desc_nonnull
        FROM days LEFT JOIN snapshots USING (metric_date) GROUP BY metric_date"""


def build_volume_drift_sql(history_sql: str) -> str:
    return f"""
        WITH history AS ({history_sql})
        SELECT t.metric_date, 'volume_drift' AS "check",
            abs(t.total_current - y.total_current) / greatest(y.total_current, 1) AS value,
            coalesce(value <= 0.5, true) AS passed,
            if(passed, NULL, printf(
                'Current adverts went from %d to %d in a day, by more than 50%%.',
                y.total_current, t.total_current)) AS message
        FROM history t LEFT JOIN history y ON y.metric_date + 1 = t.metric_date"""


DAILY_METRICS = f"""
    SELECT {_REPORT_DATE} AS metric_date, {_METRIC_AGGREGATES},
        (SELECT count(nullif(body, '')) FROM listing_descriptions) AS desc_nonnull
    FROM ({SNAPSHOT}) JOIN {_POSTCODES} USING (location_id)"""
BACKFILL_DAILY_METRICS = _daily_metrics_sql(f"""SELECT valid_from::DATE FROM {VERSIONS}
    UNION SELECT valid_to::DATE FROM {VERSIONS} WHERE valid_to IS NOT NULL""")

CHECK_NOT_EMPTY = _check_not_empty_sql(
    "not_empty", f"({SNAPSHOT})", "There are no current adverts."
)
CHECK_FORMAT_COVERAGE = f"""
    SELECT 'postcode_coverage' AS "check", zip5_coverage AS value,
        coalesce(value >= 0.95, true) AS passed,
        if(passed, NULL, printf(
            'Only %.2f%% of current adverts have a five-digit postcode; 95%% must.', value * 100)
        ) AS message
    FROM ({DAILY_METRICS})"""
CHECK_COLUMN_POPULATED = _check_not_empty_sql(
    "terrace_area_populated",
    f"({SNAPSHOT}) WHERE terrace_area IS NOT NULL",
    "No current advert has a terrace_area.",
)
CHECK_TEXT_PRESENT = _check_not_empty_sql(
    "descriptions_present",
    f"({SNAPSHOT}) WHERE id IN (SELECT listing_id FROM listing_descriptions WHERE body <> '')",
    "No current advert has a description.",
)
_DRIFT = build_volume_drift_sql(
    _daily_metrics_sql(f"VALUES ({_REPORT_DATE} - 1), ({_REPORT_DATE})")
)
QUALITY_VERDICT = f"""
    SELECT count(*) AS checks, bool_and(passed) AS passed,
        coalesce(string_agg(message, ' ' ORDER BY message), '') AS issues
    FROM (
        {CHECK_NOT_EMPTY} UNION ALL {CHECK_FORMAT_COVERAGE} UNION ALL {CHECK_COLUMN_POPULATED}
        UNION ALL {CHECK_TEXT_PRESENT} UNION ALL
        SELECT * EXCLUDE metric_date FROM ({_DRIFT}) WHERE metric_date = {_REPORT_DATE})"""
