"""DuckDB SQL equivalents of the queries in ``storage``."""

from mansard.model import DELIVERY_COLUMNS, TABLE_SCHEMAS
from mansard.queries import profiling_sql
from mansard.queries.cleaning_sql import CLEAN


def _table_sizes_sql(queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS name, (SELECT count(*) FROM ({query})) AS row_count,
            (SELECT count(*) FROM (DESCRIBE {query}))::INT AS column_count"""
        for name, query in queries.items()
    )


REQUIRE_COLUMNS = (
    f"SELECT batch_no, line_no, {', '.join(DELIVERY_COLUMNS)} FROM staged_listings"
)
WRITE_CLEAN_CSV = CLEAN
WRITE_REPORTS = _table_sizes_sql(
    {
        "shape": profiling_sql.PROFILE_SHAPE,
        "preview": profiling_sql.PROFILE_PREVIEW,
        "schema": profiling_sql.PROFILE_SCHEMA,
        "missing": profiling_sql.PROFILE_MISSING,
        "duplicates": profiling_sql.PROFILE_DUPLICATES,
        "categories": profiling_sql.PROFILE_CATEGORIES,
        "numerics": profiling_sql.PROFILE_NUMERICS,
        "outliers": profiling_sql.IQR_OUTLIERS,
        "issues": profiling_sql.ISSUE_REPORT,
        "repeated_keys": profiling_sql.DUPLICATE_KEY_ROWS,
        "flags": profiling_sql.PROFILE_FLAGS,
        "dates": profiling_sql.PROFILE_DATES,
        "date_order": profiling_sql.DATE_ORDER_VIOLATIONS,
        "postcodes_per_city": profiling_sql.GROUP_CARDINALITY,
        "city_spellings": profiling_sql.CITY_SPELLINGS,
    }
)
WAREHOUSE_TABLES = _table_sizes_sql(
    {name: f"SELECT * FROM {name}" for name in TABLE_SCHEMAS}
)
