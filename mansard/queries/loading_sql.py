"""DuckDB SQL for the queries in ``loading``. Batches are processed sequentially."""

from mansard.model import AMOUNTS, CODE_COLUMNS, COUNTS, FLAGS
from mansard.operators.dimensions import LOOKUP_BUCKETS
from mansard.operators.keys import DEFAULT_BUCKETS
from mansard.queries.cells_sql import (
    LOAD_TIMESTAMP,
    any_overflow,
    map_columns,
    stored_amount,
    stored_count,
    stored_flag,
    stored_floor,
    stored_postcode,
    stored_year,
    time,
    trimmed,
)
from mansard.queries.inputs_sql import (
    ATTRIBUTES_SQL,
    IS_COMPLETE,
    LISTINGS,
    MEASURES_SQL,
    SNAPSHOT,
    VERSIONS,
    build_search_view_sql,
    build_snapshot_sql,
)
from mansard.queries.searching_sql import SEARCH_VIEW


def _surrogate_key_sql(
    key: str,
    id_columns: list[str],
    num_buckets: int = DEFAULT_BUCKETS,
    order: str = "1",
) -> str:
    """Build SQL for a surrogate key greater than all values in ``id_columns`` (``table.column`` names)."""
    max_ids = ", ".join(
        f"(SELECT max({name}) FROM {name.split('.')[0]})" for name in id_columns
    )
    bucket = f"('0x' || md5(concat_ws('|', {key}))[:8])::BIGINT % {num_buckets}"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {key}, {order})"
    return f"greatest(0, {max_ids}) + 1 + {bucket} + {num_buckets} * ({row_number} - 1)"


def _extend_dimension_sql(
    table: str, id_column: str, child_table: str, key: str, source_sql: str
) -> str:
    """Build a ``next_<table>`` CTE that extends ``table`` with new natural keys from ``source_sql``."""
    new_id = _surrogate_key_sql(
        key, [f"{table}.{id_column}", f"{child_table}.{id_column}"], LOOKUP_BUCKETS
    )
    return f"""next_{table} AS (
        FROM {table} UNION ALL BY NAME
        SELECT {new_id} AS {id_column}, *
        FROM (SELECT DISTINCT * FROM ({source_sql}) WHERE COLUMNS(*) IS NOT NULL)
        ANTI JOIN {table} USING ({key}))"""


_DIMENSION_CTES = ", ".join(
    [
        *(
            _extend_dimension_sql(
                f"{name}s",
                f"{name}_id",
                child_table,
                "code",
                f"SELECT {name} AS code FROM sound",
            )
            for name, child_table in (
                ("transaction_type", "listings"),
                ("item_type", "item_subtypes"),
                ("zipcode", "locations"),
            )
        ),
        _extend_dimension_sql(
            "cities",
            "city_id",
            "locations",
            "name",
            "SELECT city AS name, 'FR' AS country_code FROM sound",
        ),
        _extend_dimension_sql(
            "item_subtypes",
            "item_subtype_id",
            "listings",
            "item_type_id, code",
            """SELECT item_type_id, item_subtype AS code
            FROM sound JOIN next_item_types t ON t.code = item_type""",
        ),
        _extend_dimension_sql(
            "locations",
            "location_id",
            "listings",
            "city_id, zipcode_id",
            """SELECT city_id, zipcode_id
            FROM sound JOIN next_cities ON name = city JOIN next_zipcodes ON code = zipcode""",
        ),
    ]
)
_ADVERT_ID = _surrogate_key_sql(
    "external_listing_id",
    ["listings.id", "listing_versions.listing_id", "listing_descriptions.listing_id"],
)
_VERSION_ID = _surrogate_key_sql(
    "listing_id", ["listing_versions.listing_version_id"], order="batch_no"
)
_EFFECTIVE_DATE = "coalesce(nullif(change_date, ''), nullif(start_date, ''))"
_NEXT_SNAPSHOT = build_snapshot_sql(
    "(FROM next_versions WHERE valid_to IS NULL)", "next_listings", "next_item_subtypes"
)

_LOAD_CTES = f"""
    WITH RECURSIVE typed AS (
        SELECT batch_no, line_no, {trimmed("listing_id")} AS external_listing_id,
            {map_columns(trimmed, [*CODE_COLUMNS, "city"])}, {map_columns(stored_postcode, ["zipcode"])},
            {map_columns(stored_year, ["build_year"])}, {map_columns(stored_flag, FLAGS)},
            {map_columns(stored_amount, AMOUNTS)}, {map_columns(stored_count, COUNTS)},
            {map_columns(stored_floor, ["floor"])}, {trimmed("description_fr")} AS body,
            coalesce({time(_EFFECTIVE_DATE)}, {LOAD_TIMESTAMP}) AS valid_from,
            {time("change_date")} AS source_change_ts,
            {_EFFECTIVE_DATE} IS NOT NULL AND {time(_EFFECTIVE_DATE)} IS NULL AS malformed,
            {any_overflow([*AMOUNTS, *COUNTS])} AS overflows
        FROM staged_listings),
    judged AS (
        SELECT *, {IS_COMPLETE} AS complete, CASE
            WHEN external_listing_id IS NULL AND {IS_COMPLETE} THEN 'blank_key'
            WHEN malformed THEN 'malformed_time'
            WHEN overflows THEN 'number_too_large' END AS fault
        FROM typed),
    faultless AS (
        SELECT *, external_listing_id IS NOT NULL AND 1 < row_number() OVER (
            PARTITION BY batch_no, external_listing_id
            ORDER BY complete DESC, valid_from DESC, line_no DESC) AS repeated
        FROM judged WHERE fault IS NULL),
    sound AS (FROM faultless WHERE NOT repeated),
    {_DIMENSION_CTES},
    kinds AS (
        SELECT item_subtype_id, t.code AS item_type, s.code AS item_subtype
        FROM next_item_subtypes s JOIN next_item_types t USING (item_type_id)),
    places AS (
        SELECT location_id, name AS city, code AS zipcode
        FROM next_locations JOIN next_cities USING (city_id) JOIN next_zipcodes USING (zipcode_id)),
    updates AS (
        SELECT DISTINCT ON (external_listing_id)
            external_listing_id, transaction_type_id, item_subtype_id, location_id, {ATTRIBUTES_SQL}
        FROM sound NATURAL JOIN kinds NATURAL JOIN places
        JOIN next_transaction_types ON code = transaction_type
        ORDER BY batch_no DESC),
    next_listings AS (
        FROM {LISTINGS} ANTI JOIN updates USING (external_listing_id)
        UNION ALL
        SELECT id, updates.*, created_at FROM updates JOIN {LISTINGS} USING (external_listing_id)
        UNION ALL
        SELECT {_ADVERT_ID}, *, {LOAD_TIMESTAMP}
        FROM updates ANTI JOIN listings USING (external_listing_id)),
    known AS (
        SELECT id AS listing_id, r.* FROM sound r JOIN next_listings USING (external_listing_id)
        WHERE id IN (SELECT id FROM listings) OR EXISTS (
            FROM sound s WHERE s.complete AND s.batch_no <= r.batch_no
                AND s.external_listing_id = r.external_listing_id)),
    fresh_texts AS (
        SELECT DISTINCT ON (listing_id) listing_id, 'fr' AS lang, body
        FROM known WHERE body IS NOT NULL ORDER BY batch_no DESC, length(body) DESC, body),
    next_descriptions AS (
        FROM fresh_texts UNION ALL
        FROM listing_descriptions ANTI JOIN fresh_texts USING (listing_id)),
    incoming AS (
        SELECT listing_id, batch_no, valid_from, {MEASURES_SQL}, source_change_ts,
            row_number() OVER (PARTITION BY listing_id ORDER BY batch_no) AS turn
        FROM known),
    open_before AS (
        SELECT DISTINCT ON (listing_id) * FROM {VERSIONS} WHERE valid_to IS NULL
        ORDER BY valid_from DESC, listing_version_id DESC),
    walk(listing_id, turn, outcome, since, state) AS (
        SELECT listing_id, 0::BIGINT, '', valid_from, [{MEASURES_SQL}]::VARCHAR
        FROM (SELECT DISTINCT listing_id FROM incoming) LEFT JOIN open_before USING (listing_id)
        UNION ALL
        SELECT listing_id, i.turn,
            CASE WHEN since IS NULL THEN 'new'
                WHEN state = [{MEASURES_SQL}]::VARCHAR THEN 'unchanged'
                WHEN valid_from < since THEN 'late' ELSE 'changed' END AS verdict,
            if(verdict IN ('new', 'changed'), valid_from, since),
            if(verdict IN ('new', 'changed'), [{MEASURES_SQL}]::VARCHAR, state)
        FROM walk w JOIN incoming i USING (listing_id) WHERE i.turn = w.turn + 1),
    delta AS (
        SELECT incoming.* EXCLUDE turn, outcome
        FROM incoming JOIN walk USING (listing_id, turn) WHERE outcome <> 'unchanged'),
    closed AS (
        SELECT v.* REPLACE (coalesce(v.valid_to, (
            SELECT arg_min(d.valid_from, batch_no) FROM delta d
            WHERE d.listing_id = v.listing_id AND outcome = 'changed')) AS valid_to)
        FROM {VERSIONS} v),
    opened AS (
        SELECT {_VERSION_ID} AS listing_version_id, listing_id, valid_from,
            lead(valid_from) OVER (PARTITION BY listing_id ORDER BY batch_no) AS valid_to,
            {MEASURES_SQL}, source_change_ts
        FROM delta WHERE outcome <> 'late'),
    next_versions AS (FROM closed UNION ALL FROM opened),
    next_snapshot AS ({_NEXT_SNAPSHOT})"""

EXTEND_CODE_DIMENSION = f"""{_LOAD_CTES}
    SELECT 'transaction_type' AS dimension, * FROM next_transaction_types t(id)
    UNION ALL SELECT 'item_type', * FROM next_item_types"""
EXTEND_CHILD_DIMENSION = f"{_LOAD_CTES} FROM next_item_subtypes"
EXTEND_CITIES = f"{_LOAD_CTES} FROM next_cities"
EXTEND_POSTCODES = f"{_LOAD_CTES} FROM next_zipcodes"
EXTEND_LOCATIONS = f"{_LOAD_CTES} FROM next_locations"
ASSIGN_KEYS = f"""{_LOAD_CTES}
    SELECT *, {_ADVERT_ID} AS id
    FROM (SELECT external_listing_id FROM typed EXCEPT SELECT external_listing_id FROM listings)
    WHERE external_listing_id IS NOT NULL"""
UPSERT_MASTER = f"{_LOAD_CTES} FROM next_listings"
LONGEST_TEXT_PER_KEY = f"""{_LOAD_CTES}
    SELECT DISTINCT ON (batch_no, external_listing_id)
        batch_no, external_listing_id, body AS description_fr
    FROM typed WHERE external_listing_id || body IS NOT NULL ORDER BY length(body) DESC, body"""
UPSERT_DESCRIPTIONS = f"{_LOAD_CTES} FROM next_descriptions"
INCOMING_FACTS = f"{_LOAD_CTES} SELECT * EXCLUDE turn FROM incoming"
DETECT_CHANGES = f"{_LOAD_CTES} FROM delta"
SCD2_CLOSE = f"{_LOAD_CTES} FROM closed"
SCD2_OPEN = f"{_LOAD_CTES} FROM opened"
LOAD_REJECTS = f"""{_LOAD_CTES}
    SELECT batch_no, line_no, external_listing_id, fault AS reason
    FROM judged WHERE fault IS NOT NULL
    UNION ALL
    SELECT batch_no, line_no, external_listing_id, if(repeated, 'repeated_key', 'missing_dimension')
    FROM faultless WHERE repeated OR NOT complete"""
LOAD_DIAGNOSTICS = f"""{_LOAD_CTES},
    terraces(name, total, filled) AS (
        SELECT 'incoming', count(*), count(terrace_area) FROM incoming
        UNION ALL SELECT 'version', count(*), count(terrace_area) FROM next_versions
        UNION ALL SELECT 'current', count(*), count(terrace_area) FROM next_snapshot)
    SELECT 'staged_rows' AS metric, count(*) AS value FROM staged_listings
    UNION ALL SELECT 'delta_rows', count(*) FROM delta
    UNION ALL SELECT 'description_rows', count(*) FROM next_descriptions
    UNION ALL SELECT
        name || unnest(['_rows', '_rows_with_terrace_area', '_rows_without_terrace_area']),
        unnest([total, filled, total - filled])
    FROM terraces"""
LOAD = f"""{_LOAD_CTES}
    SELECT a.*, body AS description_fr
    FROM ({build_search_view_sql("next_snapshot", "next_")}) a
    LEFT JOIN next_descriptions ON listing_id = id"""

CURRENT_SNAPSHOT = SNAPSHOT
MASTER_WITH_TYPE = f"""
    SELECT m.*, item_type_id FROM {LISTINGS} m JOIN item_subtypes USING (item_subtype_id)"""
CASCADE_DELETE = f"""
    SELECT listing_id, count(*) FILTER (source = 1) AS listings,
        count(*) FILTER (source = 2) AS versions, count(*) FILTER (source = 3) AS descriptions
    FROM (
        SELECT id AS listing_id, 1 AS source FROM listings
        UNION ALL SELECT listing_id, 2 FROM listing_versions
        UNION ALL SELECT listing_id, 3 FROM listing_descriptions)
    WHERE listing_id NOT IN (SELECT id FROM listings EXCEPT SELECT id FROM ({SEARCH_VIEW}))
    GROUP BY listing_id"""
