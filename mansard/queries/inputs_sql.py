"""DuckDB SQL fragments for the warehouse tables, with times converted to naive UTC timestamps."""

from mansard.model import MEASURES, STABLE_ATTRIBUTES
from mansard.queries.cells_sql import map_columns


def _to_utc(name: str) -> str:
    return f"make_timestamp(epoch_us({name}))"


def build_snapshot_sql(
    versions: str, listings: str = "listings", subtypes: str = "item_subtypes"
) -> str:
    """Build SQL that joins each listing to its latest row in ``versions`` by ``valid_from``."""
    return f"""
        SELECT DISTINCT ON (id) id, external_listing_id, transaction_type_id, item_type_id,
            item_subtype_id, location_id, {ATTRIBUTES_SQL}, {MEASURES_SQL}, valid_from
        FROM {listings} JOIN {versions} ON listing_id = id JOIN {subtypes} USING (item_subtype_id)
        ORDER BY valid_from DESC, listing_version_id DESC"""


def build_search_view_sql(snapshot: str, prefix: str = "") -> str:
    """Build SQL that adds labels to a snapshot from the dimension tables prefixed with ``prefix``."""
    return f"""
        SELECT id, external_listing_id, t.code AS transaction_type, i.code AS item_type,
            s.code AS item_subtype, c.name AS city, z.code AS zipcode, {ATTRIBUTES_SQL}, {MEASURES_SQL},
            valid_from
        FROM {snapshot}
        JOIN {prefix}transaction_types t USING (transaction_type_id)
        JOIN {prefix}item_types i USING (item_type_id)
        JOIN {prefix}item_subtypes s USING (item_subtype_id)
        JOIN {prefix}locations USING (location_id)
        JOIN {prefix}cities c USING (city_id)
        JOIN {prefix}zipcodes z USING (zipcode_id)"""


ATTRIBUTES_SQL = ", ".join(STABLE_ATTRIBUTES)
MEASURES_SQL = ", ".join(MEASURES)
IS_COMPLETE = (
    "(transaction_type || item_type || item_subtype || city || zipcode IS NOT NULL)"
)

LISTINGS = f"(SELECT * REPLACE ({map_columns(_to_utc, ['created_at'])}) FROM listings)"
VERSIONS = f"""(
    SELECT * REPLACE ({map_columns(_to_utc, ["valid_from", "valid_to", "source_change_ts"])})
    FROM listing_versions)"""
SNAPSHOT = build_snapshot_sql(f"(FROM {VERSIONS} WHERE valid_to IS NULL)")
