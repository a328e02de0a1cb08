"""DuckDB SQL equivalents of the queries in ``searching``. Bulk searches use a brute-force join."""

from mansard.model import AMOUNTS, CODE_COLUMNS, COUNTS, MEASURE_TYPES
from mansard.queries.cells_sql import LOAD_TIMESTAMP, map_columns, trimmed
from mansard.queries.cleaning_sql import CLEAN
from mansard.queries.inputs_sql import (
    ATTRIBUTES_SQL,
    IS_COMPLETE,
    MEASURES_SQL,
    SNAPSHOT,
    build_search_view_sql,
)


def _round_to_stored_precision(name: str) -> str:
    return f"{name}::VARCHAR::{MEASURE_TYPES[name]}::DOUBLE"


SEARCH_VIEW = build_search_view_sql(f"({SNAPSHOT})")

_RESULT_VIEW = f"(SELECT * REPLACE ({map_columns('{}::DOUBLE'.format, AMOUNTS)}) FROM ({SEARCH_VIEW}))"
_HOUSES_FILTER = "transaction_type = 'SELL' AND item_type = 'HOUSE' AND price BETWEEN 200000 AND 500000"
_TOP_TEN_BY_AREA = "ORDER BY area DESC NULLS FIRST, external_listing_id LIMIT 10"

FILTER_RANGES = f"""
    FROM ({SEARCH_VIEW}) WHERE price BETWEEN 0 AND 400000 AND area BETWEEN 40 AND 150
        AND build_year BETWEEN 1950 AND 2020"""
FILTER_FLAGS = (
    f"FROM ({SEARCH_VIEW}) WHERE has_passenger_lift AND NOT is_new_construction"
)
FILTER_DIMENSIONS = f"""
    FROM ({SEARCH_VIEW}) WHERE transaction_type = 'RENT' AND item_type = 'APARTMENT'"""
SORT_RESULTS = (
    f"FROM ({SEARCH_VIEW}) ORDER BY price DESC NULLS FIRST, external_listing_id"
)
PAGINATE = f"FROM ({SEARCH_VIEW}) ORDER BY valid_from DESC, external_listing_id LIMIT 20 OFFSET 40"
COUNT_MATCHES = f"SELECT count(*) AS total FROM ({SEARCH_VIEW}) WHERE {_HOUSES_FILTER}"
SEARCH = f"SELECT *, count(*) OVER () AS total FROM {_RESULT_VIEW} WHERE {_HOUSES_FILTER} {_TOP_TEN_BY_AREA}"

SEARCH_CLEANED_FEED = f"""
    WITH storable AS (
        SELECT * REPLACE (
            {map_columns(trimmed, ["listing_id", *CODE_COLUMNS, "city"])}, {map_columns(_round_to_stored_precision, AMOUNTS)},
            if(floor <= 300, floor, NULL) AS floor)
        FROM ({CLEAN})
        WHERE price < 1e10 AND greatest(area, site_area, terrace_area) < 1e7
            AND greatest({", ".join(COUNTS)}) <= 32767)
    SELECT listing_id AS external_listing_id, transaction_type, item_type, item_subtype, city,
        zipcode, {ATTRIBUTES_SQL}, {MEASURES_SQL},
        coalesce(change_date, start_date, {LOAD_TIMESTAMP}) AS valid_from, count(*) OVER () AS total
    FROM storable WHERE listing_id IS NOT NULL AND {IS_COMPLETE} AND {_HOUSES_FILTER} {_TOP_TEN_BY_AREA}"""

LOOKUP = f"""
    SELECT request_id, external_listing_id, id IS NOT NULL AS found,
        a.* EXCLUDE external_listing_id, body AS description_fr
    FROM (SELECT DISTINCT request_id, external_listing_id FROM api_requests
        WHERE endpoint = 'lookup')
    LEFT JOIN {_RESULT_VIEW} a USING (external_listing_id)
    LEFT JOIN listing_descriptions ON listing_id = id"""

_VALIDATED_REQUESTS = """(
    WITH faults AS (
        SELECT DISTINCT *, concat_ws(',',
            if(min_price < 0 OR isnan(min_price), 'min_price', NULL),
            if(max_price < 0 OR isnan(max_price), 'max_price', NULL),
            if(min_area < 0 OR isnan(min_area), 'min_area', NULL),
            if(max_area < 0 OR isnan(max_area), 'max_area', NULL),
            if(build_year_min NOT BETWEEN 1800 AND 2100, 'build_year_min', NULL),
            if(build_year_max NOT BETWEEN 1800 AND 2100, 'build_year_max', NULL),
            if(page < 1, 'page', NULL),
            if(page_size NOT BETWEEN 1 AND 200, 'page_size', NULL),
            if(sort_dir NOT IN ('asc', 'desc'), 'sort_dir', NULL)) AS errors
        FROM api_requests WHERE endpoint = 'search')
    SELECT errors = '' AS valid, * REPLACE (
        if(errors = '', coalesce(page, 1), NULL) AS page,
        if(errors = '', coalesce(page_size, 20), NULL) AS page_size,
        if(errors = '', if(sort_by IN ('price', 'area', 'build_year'), sort_by, 'valid_from'), NULL)
            AS sort_by,
        if(errors = '', coalesce(sort_dir, 'desc'), NULL) AS sort_dir)
    FROM faults)"""

VALIDATE_SEARCH_REQUESTS = f"""
    SELECT request_id, valid, errors, page, page_size, sort_by, sort_dir FROM {_VALIDATED_REQUESTS}"""

_MATCHES = f"""(
    SELECT request_id, page, page_size, sort_dir, id, a.external_listing_id, CASE sort_by
        WHEN 'price' THEN price WHEN 'area' THEN area WHEN 'build_year' THEN build_year
        ELSE epoch(valid_from) END AS sort_value
    FROM {_VALIDATED_REQUESTS} r JOIN {_RESULT_VIEW} a ON valid
        AND coalesce(r.transaction_type, '') IN ('', a.transaction_type)
        AND coalesce(r.item_type, '') IN ('', a.item_type)
        AND coalesce(r.item_subtype, '') IN ('', a.item_subtype)
        AND coalesce(r.city, '') IN ('', a.city)
        AND coalesce(r.zipcode, '') IN ('', a.zipcode)
        AND (r.has_passenger_lift IS NULL OR r.has_passenger_lift = a.has_passenger_lift)
        AND (r.is_furnished IS NULL OR r.is_furnished = a.is_furnished)
        AND (r.is_new_construction IS NULL OR r.is_new_construction = a.is_new_construction)
        AND (min_price IS NULL OR price >= min_price) AND (max_price IS NULL OR price <= max_price)
        AND (min_area IS NULL OR area >= min_area) AND (max_area IS NULL OR area <= max_area)
        AND (build_year_min IS NULL OR build_year >= build_year_min)
        AND (build_year_max IS NULL OR build_year <= build_year_max))"""

COUNT_SEARCH_REQUESTS = f"""
    SELECT request_id, count(id) AS total
    FROM {_VALIDATED_REQUESTS} LEFT JOIN {_MATCHES} USING (request_id) WHERE valid GROUP BY request_id"""

ANSWER_SEARCH_REQUESTS = f"""
    WITH pages AS (
        SELECT request_id, count(*) OVER (PARTITION BY request_id) AS total,
            row_number() OVER (
                PARTITION BY request_id
                ORDER BY if(sort_dir = 'asc', sort_value, 0) ASC NULLS LAST,
                    sort_value DESC NULLS FIRST, external_listing_id) AS position, id
        FROM {_MATCHES} QUALIFY (position - 1) // page_size + 1 = page)
    FROM pages JOIN {_RESULT_VIEW} USING (id)"""
