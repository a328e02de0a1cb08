"""Builders for small test tables. All listings, places and texts are synthetic."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from mansard.model import (
    BATCH_COLUMN,
    DELIVERY_COLUMNS,
    BUSINESS_KEY,
    LINE_COLUMN,
    TABLE_SCHEMAS,
)
from mansard.session import create_local_df
from mansard.warehouse import Warehouse

NOW = datetime(2024, 3, 1, tzinfo=UTC)

LOOKUPS = {
    "transaction_types": [
        {"transaction_type_id": 1, "code": "SELL"},
        {"transaction_type_id": 2, "code": "RENT"},
    ],
    "item_types": [
        {"item_type_id": 1, "code": "HOUSE"},
        {"item_type_id": 2, "code": "APARTMENT"},
    ],
    "item_subtypes": [
        {"item_subtype_id": 1, "item_type_id": 1, "code": "VILLA"},
        {"item_subtype_id": 2, "item_type_id": 1, "code": "LOFT"},
        {"item_subtype_id": 3, "item_type_id": 2, "code": "LOFT"},
    ],
    "cities": [{"city_id": 1, "name": "Belrive"}, {"city_id": 2, "name": "Hautpré"}],
    "zipcodes": [{"zipcode_id": 1, "code": "01000"}, {"zipcode_id": 2, "code": "2A"}],
    "locations": [
        {"location_id": 1, "city_id": 1, "zipcode_id": 1},
        {"location_id": 2, "city_id": 2, "zipcode_id": 2},
        {"location_id": 3, "city_id": 2, "zipcode_id": 1},
    ],
}


def day(day_of_month: float) -> datetime:
    """Return the given day of January 2024 as a naive datetime, matching what Spark returns."""
    return datetime(2023, 12, 31) + timedelta(days=day_of_month)


def records(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing fields with null."""

    def get_field_value(row, field):
        value = row.get(field.name)
        is_decimal = isinstance(field.dataType, DecimalType) and value is not None
        return Decimal(str(value)) if is_decimal else value

    fields = StructType.fromDDL(schema)
    return create_local_df(
        spark,
        [[get_field_value(row, field) for field in fields] for row in rows],
        schema,
    )


def make_single_column_df(
    spark: SparkSession, values, data_type: str = "string", name: str = "x"
) -> DataFrame:
    return create_local_df(spark, [(value,) for value in values], f"{name} {data_type}")


def collect_column(df: DataFrame, name: str = "x") -> list:
    return [row[name] for row in df.collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def make_listing_row(row_id: int, **overrides) -> dict:
    foreign_keys = {"transaction_type_id": 1, "item_subtype_id": 1, "location_id": 1}
    return {
        "id": row_id,
        BUSINESS_KEY: f"A{row_id}",
        "created_at": day(1),
        **foreign_keys,
        **overrides,
    }


def version(
    listing_id: int, start: float = 1, end: float | None = None, **measures
) -> dict:
    validity = {"valid_from": day(start), "valid_to": None if end is None else day(end)}
    return {"listing_id": listing_id, **validity, **measures}


def make_warehouse(
    spark: SparkSession, listings=(), versions=(), texts=None, **lookups
) -> Warehouse:
    """Build a warehouse with ``LOOKUPS``, sequential version ids and ``texts`` keyed by listing id."""
    rows_by_table = {
        **LOOKUPS,
        **lookups,
        "listings": listings,
        "listing_versions": [
            {"listing_version_id": version_id, **row}
            for version_id, row in enumerate(versions, start=1)
        ],
        "listing_descriptions": [
            {"listing_id": listing_id, "lang": "fr", "body": body}
            for listing_id, body in (texts or {}).items()
        ],
    }
    tables = {
        name: records(spark, rows_by_table[name], schema)
        for name, schema in TABLE_SCHEMAS.items()
    }
    return Warehouse(**tables)


def make_delivery_row(
    key: str | None, change_day: float | None = 1, batch: int = 1, **overrides
) -> dict:
    """Build a delivery row with valid defaults, then apply ``overrides``."""
    return {
        BATCH_COLUMN: batch,
        "listing_id": key,
        "transaction_type": "SELL",
        "item_type": "HOUSE",
        "item_subtype": "VILLA",
        "city": "Belrive",
        "zipcode": "01000",
        "change_date": None if change_day is None else str(day(change_day)),
        **overrides,
    }


def make_deliveries_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    columns_ddl = ", ".join(f"{name} string" for name in DELIVERY_COLUMNS)
    schema = f"{BATCH_COLUMN} int, {LINE_COLUMN} long, {columns_ddl}"
    return records(
        spark,
        [{LINE_COLUMN: line, **row} for line, row in enumerate(rows, start=1)],
        schema,
    )
