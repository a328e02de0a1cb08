"""DuckDB equivalents of the queries in ``cells``, and parsing expressions shared by other queries."""

from collections.abc import Callable, Iterable

from mansard.functions.text import MISSING_MARKERS
from mansard.model import (
    AMOUNTS,
    CODE_COLUMNS,
    COUNTS,
    DATES,
    FLAGS,
    INTEGERS,
    MEASURE_TYPES,
)
from mansard.queries.cells import FEED_FLAGS, NUMERIC_COLUMNS, TEXT_COLUMNS
from mansard.queries.inputs import LOAD_TIME


def map_columns(transform: Callable[[str], str], columns: Iterable[str]) -> str:
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def strip_whitespace(cell: str) -> str:
    return rf"regexp_replace({cell}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def raw_flag(cell: str) -> str:
    return f"""CASE
        WHEN regexp_full_match({strip_whitespace(cell)}, '(?i)true|t|yes|y|1|vrai|oui') THEN true
        WHEN regexp_full_match({strip_whitespace(cell)}, '(?i)false|f|no|n|0|faux|non') THEN false END"""


def raw_code(cell: str) -> str:
    last_segment = f"string_split({cell}, '.')[-1]"
    return f"coalesce({strip_whitespace(last_segment)}, 'nan')"


def raw_number(cell: str) -> str:
    normalized = (
        f"replace({strip_whitespace(cell)}, ',', if(contains({cell}, '.'), '', '.'))"
    )
    return rf"""CASE WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({normalized} AS DOUBLE)) THEN try_cast({normalized} AS DOUBLE) END"""


def raw_integer(cell: str) -> str:
    return f"try_cast(round_even({raw_number(cell)}, 0) AS BIGINT)"


def raw_area(cell: str) -> str:
    normalized = f"replace(lower({cell}), ' ', '')"
    sqft_pattern = r"sqft|sq\.ft|ft2|ft\^2"
    area = raw_number(
        f"regexp_replace({normalized}, '{sqft_pattern}|m2|[^0-9.,]', '', 'g')"
    )
    return f"if(regexp_matches({normalized}, '{sqft_pattern}'), round({area} * 0.092903, 6), {area})"


def raw_postcode(cell: str) -> str:
    digits = rf"regexp_replace(regexp_replace({strip_whitespace(cell)}, '\.0$', ''), '\D', '', 'g')"
    return rf"""CASE WHEN regexp_matches({cell}, '\d{{5}}') THEN regexp_extract({cell}, '\d{{5}}')
        WHEN length({digits}) IN (4, 5) THEN lpad({digits}, 5, '0') END"""


def time(cell: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({strip_whitespace(cell)}, '{timestamp_pattern}')
        THEN try_cast({strip_whitespace(cell)} AS TIMESTAMP) END"""


def trimmed(cell: str) -> str:
    return f"nullif(trim({cell}, ' '), '')"


def stored_postcode(cell: str) -> str:
    digits = rf"regexp_replace({cell}, '\D', '', 'g')"
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 5 THEN lpad({digits}, 5, '0') END"


def stored_flag(cell: str) -> str:
    return f"""CASE WHEN regexp_full_match({cell}, '(?i)true|t|1|yes|y|oui') THEN true
        WHEN regexp_full_match({cell}, '(?i)false|f|0|no|n|non') THEN false END"""


def stored_year(cell: str) -> str:
    return _smallint_within(
        rf"try_cast(regexp_replace({cell}, '\D', '', 'g') AS INT)", 1800, 2100
    )


def parse_delivery_number(cell: str) -> str:
    numeric_text = f"regexp_replace({cell}, '[^0-9.-]', '', 'g')"
    return rf"""try_cast(CASE
        WHEN regexp_full_match({strip_whitespace(cell)}, '[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+')
        THEN {strip_whitespace(cell)}
        WHEN regexp_full_match({numeric_text}, '-?\d+(\.\d+)?') THEN {numeric_text} END AS DECIMAL(38, 18))"""


def stored_amount(cell: str) -> str:
    number = parse_delivery_number(cell)
    return f"CASE WHEN {number} >= 0 THEN try_cast(round({number}, 2) AS {MEASURE_TYPES[cell]}) END"


def stored_count(cell: str) -> str:
    return _smallint_within(f"round({parse_delivery_number(cell)})", 0, 32767)


def stored_floor(cell: str) -> str:
    return _smallint_within(f"round({parse_delivery_number(cell)})", -5, 300)


def any_overflow(columns: Iterable[str]) -> str:
    return " OR ".join(
        f"({parse_delivery_number(name)} > 0"
        f" AND try_cast({parse_delivery_number(name)} AS {MEASURE_TYPES[name]}) IS NULL)"
        for name in columns
    )


def _fault_column(reason: str, condition: str) -> str:
    return f"if({condition}, '{reason}', NULL) AS fault"


def _smallint_within(value: str, low: int, high: int) -> str:
    return f"CASE WHEN {value} BETWEEN {low} AND {high} THEN try_cast({value} AS SMALLINT) END"


FEED = f"""(
    SELECT line_no, CASE WHEN COLUMNS(* EXCLUDE line_no) NOT IN {MISSING_MARKERS}
        THEN COLUMNS(* EXCLUDE line_no) END
    FROM raw_listings)"""
LOAD_TIMESTAMP = f"TIMESTAMP '{LOAD_TIME:%Y-%m-%d %H:%M:%S}'"

NORMALIZE_FLAGS = f"SELECT line_no, {map_columns(raw_flag, FEED_FLAGS)} FROM {FEED}"
STRIP_NAMESPACES = f"SELECT line_no, {map_columns(raw_code, CODE_COLUMNS)} FROM {FEED}"
NORMALIZE_NUMBERS = (
    f"SELECT line_no, {map_columns(raw_number, NUMERIC_COLUMNS)} FROM {FEED}"
)
NORMALIZE_INTEGERS = f"SELECT line_no, {map_columns(raw_integer, INTEGERS)} FROM {FEED}"
NORMALIZE_AREAS = (
    f"SELECT line_no, {map_columns(raw_area, ['terrace_area'])} FROM {FEED}"
)
NORMALIZE_POSTCODES = (
    f"SELECT line_no, {map_columns(raw_postcode, ['zipcode'])} FROM {FEED}"
)
COERCE_TIMESTAMPS = f"SELECT line_no, {map_columns(time, DATES)} FROM {FEED}"

_SELECT_DELIVERIES = "FROM staged_listings SELECT batch_no, line_no"
_HAS_MALFORMED_TIMESTAMP = " OR ".join(
    f"({name} <> '' AND {time(name)} IS NULL)" for name in DATES
)

CONFORM_POSTCODES = f"{_SELECT_DELIVERIES}, {map_columns(stored_postcode, ['zipcode'])}"
CONFORM_FLAGS = f"{_SELECT_DELIVERIES}, {map_columns(stored_flag, FLAGS)}"
CONFORM_YEARS = f"{_SELECT_DELIVERIES}, {map_columns(stored_year, ['build_year'])}"
CONFORM_AMOUNTS = f"""{_SELECT_DELIVERIES}, {map_columns(stored_amount, AMOUNTS)},
    {_fault_column("number_too_large", any_overflow(AMOUNTS))}"""
CONFORM_COUNTS = f"""{_SELECT_DELIVERIES}, {map_columns(stored_count, COUNTS)},
    {_fault_column("number_too_large", any_overflow(COUNTS))}"""
CONFORM_BOUNDED = f"{_SELECT_DELIVERIES}, {map_columns(stored_floor, ['floor'])}"
CONFORM_TIMESTAMPS = f"{_SELECT_DELIVERIES}, {map_columns(time, DATES)}, {_fault_column('malformed_time', _HAS_MALFORMED_TIMESTAMP)}"
BLANK_TO_NULL = f"{_SELECT_DELIVERIES}, {map_columns(trimmed, TEXT_COLUMNS)}"
EFFECTIVE_TIME = f"""
    SELECT *, coalesce(change_date, start_date, {LOAD_TIMESTAMP}) AS valid_from
    FROM ({CONFORM_TIMESTAMPS})"""
