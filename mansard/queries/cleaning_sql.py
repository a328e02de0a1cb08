"""DuckDB equivalents of the queries in ``cleaning``.

SQL cannot select columns based on their data, so ``has_garden`` is hard-coded as the only sparse one.
"""

from mansard.model import (
    AMOUNTS,
    CODE_COLUMNS,
    DATES,
    FLAGS,
    INTEGERS,
    LOCATION_COLUMNS,
)
from mansard.queries.cells import FEED_FLAGS, NUMERIC_COLUMNS
from mansard.queries.cells_sql import (
    FEED,
    NORMALIZE_FLAGS,
    NORMALIZE_INTEGERS,
    map_columns,
    raw_area,
    raw_code,
    raw_flag,
    raw_integer,
    raw_number,
    raw_postcode,
    strip_whitespace,
    time,
)


def _median(name: str) -> str:
    return f"(SELECT median({name}) FROM unfilled)"


def _integer_median(name: str) -> str:
    return f"round_even({_median(name)}, 0)::BIGINT"


def _mode(name: str) -> str:
    return f"""(SELECT {name} FROM unfilled WHERE {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)"""


def _fill_nulls(fill_exprs: dict[str, str]) -> str:
    return ", ".join(
        f"coalesce({name}, {fill_expr}) AS {name}"
        for name, fill_expr in fill_exprs.items()
    )


def _non_negative(name: str) -> str:
    return f"CASE WHEN {name} >= 0 THEN {name} END"


_PARSED_TEXT_COLUMNS = f"""{map_columns(time, DATES)}, {map_columns(raw_postcode, ["zipcode"])},
    {map_columns(raw_flag, FEED_FLAGS)}, {map_columns(raw_code, CODE_COLUMNS)}"""
_PARSED_NUMERIC_COLUMNS = f"""{map_columns(raw_number, NUMERIC_COLUMNS)}, {map_columns(raw_area, ["terrace_area"])},
    {map_columns(raw_integer, INTEGERS)}"""
_NON_NEGATIVE = map_columns(_non_negative, (*AMOUNTS, *INTEGERS))
_PLAUSIBLE_YEAR = (
    "CASE WHEN build_year BETWEEN 1800 AND 2100 THEN build_year END AS build_year"
)
_LATEST_RECORDS = f"""
    SELECT * REPLACE ({strip_whitespace("o.listing_id")} AS listing_id) FROM observations o
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {strip_whitespace("o.listing_id")}
        ORDER BY {time("change_date")} DESC NULLS FIRST, {time("start_date")} DESC NULLS FIRST,
            line_no DESC)"""

_INTEGER_FILLS = {name: _integer_median(name) for name in INTEGERS}
_DOUBLE_FILLS = {name: _median(name) for name in AMOUNTS}
_MODE_FILLS = {name: _mode(name) for name in (*FLAGS, *LOCATION_COLUMNS)}

DROP_EXACT_DUPLICATES = f"""
    SELECT min(line_no) AS line_no, * EXCLUDE line_no FROM {FEED} GROUP BY ALL"""
LATEST_PER_KEY = f"WITH observations AS {FEED} {_LATEST_RECORDS}"
CONVERT_TYPES = f"SELECT * REPLACE ({_PARSED_TEXT_COLUMNS}) FROM {FEED}"
CAST_NUMERICS = f"SELECT line_no, {_PARSED_NUMERIC_COLUMNS} FROM {FEED}"
NULL_NEGATIVES = f"SELECT line_no, {_NON_NEGATIVE} FROM ({CAST_NUMERICS})"
NULL_OUT_OF_RANGE = f"SELECT line_no, {_PLAUSIBLE_YEAR} FROM ({CAST_NUMERICS})"
DROP_SPARSE_COLUMNS = f"SELECT * EXCLUDE has_garden FROM {FEED}"
IMPUTE_INT_MEDIAN = f"""
    WITH unfilled AS ({NORMALIZE_INTEGERS})
    SELECT line_no, {_fill_nulls(_INTEGER_FILLS)} FROM unfilled"""
IMPUTE_MEDIAN = f"""
    WITH unfilled AS ({CAST_NUMERICS}) SELECT line_no, {_fill_nulls(_DOUBLE_FILLS)} FROM unfilled"""
IMPUTE_FLAG_MODE = f"""
    WITH unfilled AS ({NORMALIZE_FLAGS})
    SELECT line_no, {_fill_nulls({name: _mode(name) for name in FEED_FLAGS})} FROM unfilled"""
IMPUTE_TEXT_MODE = f"""
    WITH unfilled AS ({CONVERT_TYPES})
    SELECT line_no, {_fill_nulls({name: _mode(name) for name in LOCATION_COLUMNS})} FROM unfilled"""
FINALIZE_TYPES = f"""
    SELECT line_no, {map_columns(raw_flag, FEED_FLAGS)}, {map_columns(raw_integer, INTEGERS)} FROM {FEED}"""

_STAGES = f"""
    observations AS ({DROP_EXACT_DUPLICATES}),
    latest AS ({_LATEST_RECORDS}),
    typed AS (SELECT * REPLACE ({_PARSED_TEXT_COLUMNS}, {_PARSED_NUMERIC_COLUMNS}) FROM latest),
    unsigned AS (SELECT * REPLACE ({_NON_NEGATIVE}) FROM typed),
    unfilled AS (SELECT * EXCLUDE has_garden REPLACE ({_PLAUSIBLE_YEAR}) FROM unsigned)"""

CLEAN = f"""
    WITH {_STAGES}
    SELECT * REPLACE ({_fill_nulls(_INTEGER_FILLS | _DOUBLE_FILLS | _MODE_FILLS)}) FROM unfilled"""

_NEGATIVES = " UNION ALL ".join(
    f"SELECT 6, '{name}', count(*) FROM typed WHERE {name} < 0"
    for name in (*AMOUNTS, *INTEGERS)
)
_FILLS = " UNION ALL ".join(
    f"SELECT {position}, '{name}', {fill_expr}::VARCHAR, count(*) FROM unfilled WHERE {name} IS NULL"
    for position, fill_exprs in (
        (10, _INTEGER_FILLS | _DOUBLE_FILLS),
        (11, _MODE_FILLS),
    )
    for name, fill_expr in fill_exprs.items()
)
CLEANING_AUDIT = f"""
    WITH {_STAGES},
    steps AS (
        SELECT unnest(range(1, 13)) AS position, unnest([
            'trim_headers', 'drop_exact_duplicates', 'latest_per_key', 'convert_types',
            'cast_numerics', 'null_negatives', 'null_out_of_range', 'drop_named_columns',
            'drop_sparse_columns', 'impute_medians', 'impute_modes', 'finalize_types']) AS step),
    shapes AS (
        SELECT position, if(position < 9, 24, 23) AS width, CASE
            WHEN position < 2 THEN (SELECT count(*) FROM raw_listings)
            WHEN position < 3 THEN (SELECT count(*) FROM observations)
            ELSE (SELECT count(*) FROM latest) END AS height
        FROM range(13) AS r(position)),
    sizes AS (
        UNPIVOT (
            SELECT a.position, b.height AS rows_before, a.height AS rows_after,
                b.width AS columns_before, a.width AS columns_after,
                nullif(b.height - a.height, 0) AS rows_removed
            FROM shapes a JOIN shapes b ON b.position = a.position - 1)
        ON COLUMNS(* EXCLUDE position) INTO NAME metric VALUE value),
    nulled(position, name, cells) AS (
        {_NEGATIVES} UNION ALL
        SELECT 7, 'build_year', count(*) FROM unsigned WHERE build_year NOT BETWEEN 1800 AND 2100),
    fills(position, name, fill, cells) AS ({_FILLS}),
    facts(position, "column", metric, value) AS (
        SELECT position, NULL, metric, value::VARCHAR FROM sizes UNION ALL
        SELECT position, name, 'values_nulled', cells::VARCHAR FROM nulled WHERE cells > 0 UNION ALL
        SELECT 9, 'has_garden', 'dropped', 'true' UNION ALL
        SELECT position, name, unnest(['fill_value', 'values_filled']),
            unnest([fill, cells::VARCHAR])
        FROM fills WHERE cells > 0 AND fill IS NOT NULL)
    SELECT position::INT AS position, step, "column", metric, value
    FROM facts JOIN steps USING (position)"""

_LINEITEM_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount")
_LINEITEM_FILLS = {
    **{name: _median(name) for name in _LINEITEM_AMOUNTS},
    **{name: _mode(name) for name in ("l_returnflag", "l_linestatus")},
}
CLEAN_WITH_CUSTOM_POLICY = f"""
    WITH finite AS (
        SELECT * EXCLUDE l_tax
            REPLACE ({map_columns(lambda name: f"if(isfinite({name}), {name}, NULL)", _LINEITEM_AMOUNTS)})
        FROM lineitem),
    latest AS (
        SELECT DISTINCT ON (l_orderkey, l_linenumber) * FROM finite
        ORDER BY l_shipdate DESC NULLS FIRST, l_partkey, l_suppkey, l_quantity, l_extendedprice,
            l_discount, l_returnflag, l_linestatus),
    unfilled AS (
        SELECT * REPLACE (
            {map_columns(_non_negative, ["l_quantity", "l_extendedprice"])},
            if(l_discount BETWEEN 0 AND 0.08::DOUBLE, l_discount, NULL) AS l_discount)
        FROM latest)
    SELECT * REPLACE ({_fill_nulls(_LINEITEM_FILLS)}) FROM unfilled"""
