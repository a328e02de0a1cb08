"""DuckDB SQL for the queries in ``profiling``."""

from mansard.model import NUMERICS
from mansard.queries.cells_sql import (
    COERCE_TIMESTAMPS,
    FEED,
    map_columns,
    raw_number,
    strip_whitespace,
)


def _unpivot(table: str) -> str:
    return f"""(
        FROM {table} UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(* EXCLUDE line_no))))"""


def _top_ten_values(label_expr: str) -> str:
    return f"""(
        SELECT "column", count(*) AS labels,
            array_to_string(list(label || ':' || n ORDER BY n DESC, label)[:10], '; ') AS top
        FROM (
            SELECT "column", coalesce({label_expr}, 'nan') AS label, count(*) AS n
            FROM {_unpivot(FEED)} GROUP BY ALL)
        GROUP BY ALL)"""


def _rule_violations_sql(rule: str, column_pattern: str, condition: str) -> str:
    return f"""
        SELECT "column" AS field, '{rule}' AS rule, count(*) FILTER ({condition}) AS violations
        FROM {_NUMERIC_VALUES} WHERE regexp_matches("column", '{column_pattern}') GROUP BY field"""


_NUMERIC_VALUES = _unpivot(
    f"(SELECT line_no, {map_columns(raw_number, NUMERICS)} FROM {FEED})"
)
_NULL_COUNT = "count(*) FILTER (value IS NULL)"
_NULL_PCT = f"round_even({_NULL_COUNT} / count(*) * 100 * 100, 0) / 100"

PROFILE_SHAPE = "SELECT count(*) AS row_count, 23 AS column_count FROM raw_listings"
PROFILE_PREVIEW = f"SELECT * FROM {FEED} ORDER BY line_no LIMIT 25"
PROFILE_SCHEMA = f"""
    SELECT "column", 'string' AS dtype, count(DISTINCT value) AS nunique_non_null,
        {_NULL_COUNT} AS null_count, {_NULL_PCT} AS null_pct
    FROM {_unpivot(FEED)} GROUP BY "column" """
PROFILE_MISSING = f"""
    SELECT "column", {_NULL_COUNT} AS missing_count, {_NULL_PCT} AS missing_pct
    FROM {_unpivot(FEED)} GROUP BY "column" """
PROFILE_DUPLICATES = f"""
    SELECT
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE line_no FROM {FEED}))
            AS full_row_duplicates,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {strip_whitespace("listing_id")} FROM {FEED}))
            AS listing_id_duplicates
    FROM raw_listings"""
DUPLICATE_KEY_ROWS = f"""
    SELECT * FROM {FEED} QUALIFY count(*) OVER (PARTITION BY {strip_whitespace("listing_id")}) > 1"""
PROFILE_CATEGORIES = f"""
    SELECT "column", nunique_non_null AS nunique, top AS top10_values
    FROM ({PROFILE_SCHEMA}) JOIN {_top_ten_values(strip_whitespace("value"))} USING ("column")
    WHERE nunique_non_null <= 1000"""
PROFILE_FLAGS = f"""
    SELECT "column", labels AS distinct_count, top AS top_values
    FROM {_top_ten_values(strip_whitespace("lower(value)"))} WHERE regexp_matches("column", '^(is|has)_')"""
CITY_SPELLINGS = f"""
    WITH spellings AS (SELECT city AS spelling, count(*) AS "rows" FROM {FEED} GROUP BY city)
    SELECT first(spelling) OVER alike AS usual, * FROM spellings
    WINDOW alike AS (
        PARTITION BY strip_accents(lower({strip_whitespace("spelling")})) ORDER BY "rows" DESC, spelling)
    QUALIFY spelling <> usual"""
PROFILE_DATES = f"""
    SELECT "column", {_NULL_COUNT} AS nulls_after_parse, min(value) AS min, max(value) AS max
    FROM {_unpivot(f"({COERCE_TIMESTAMPS})")} GROUP BY "column" """
DATE_ORDER_VIOLATIONS = (
    f"SELECT * FROM ({COERCE_TIMESTAMPS}) WHERE start_date > change_date"
)
PROFILE_NUMERICS = f"""
    SELECT "column", {_NULL_COUNT} AS nulls, count(*) FILTER (value = 0) AS zeros,
        count(*) FILTER (value < 0) AS negatives, min(value) AS min,
        quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max
    FROM {_NUMERIC_VALUES} GROUP BY "column" """
IQR_OUTLIERS = f"""
    SELECT "column", count(*) FILTER (
        q3 > q1 AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))) AS outlier_count
    FROM {_NUMERIC_VALUES} JOIN ({PROFILE_NUMERICS}) USING ("column") GROUP BY "column" """

RULE_NEGATIVE = _rule_violations_sql(
    "negative values", "price|area|room|floor|count|year", "value < 0"
)
RULE_FRACTIONAL = _rule_violations_sql(
    "non-integer counts", "room|count", "value <> floor(value)"
)
RULE_YEAR = _rule_violations_sql(
    "suspicious years", "year", "value < 1800 OR value > 2100"
)
RULE_PRICE = _rule_violations_sql(
    "zero/negative or null values", "price", "coalesce(value, 0) <= 0"
)
RULE_AREA = _rule_violations_sql("non-positive areas", "area", "value <= 0")
GROUP_CARDINALITY = f"""
    SELECT city, count(DISTINCT zipcode) AS zipcode_cardinality_by_city FROM {FEED} GROUP BY city"""
RULE_CARDINALITY = f"""
    SELECT 'city/zipcode' AS field, 'cities with >50 zipcodes' AS rule, count(*) AS violations
    FROM ({GROUP_CARDINALITY}) WHERE zipcode_cardinality_by_city > 50"""

_RULES = (
    RULE_NEGATIVE,
    RULE_FRACTIONAL,
    RULE_YEAR,
    RULE_PRICE,
    RULE_AREA,
    RULE_CARDINALITY,
)
ISSUE_REPORT = f"""
    SELECT field, rule || ': ' || violations AS issue
    FROM ({" UNION ALL ".join(_RULES)}) WHERE violations > 0"""
