"""Read and write directories of Parquet tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from mansard.model import BUSINESS_KEY, SNAPSHOT_SCHEMA, TABLE_SCHEMAS
from mansard.session import create_local_df
from mansard.sources.files import Location
from mansard.warehouse import Warehouse

SNAPSHOT_TABLE = "current_listings"

_SNAPSHOT_PARTITION_COLUMNS = ("transaction_type_id", "item_type_id")
_SNAPSHOT_SORT_COLUMNS = (*_SNAPSHOT_PARTITION_COLUMNS, "location_id", "price", "id")

# Bloom filters let point lookups skip row groups that do not contain the key. Adaptive sizing picks
# the smallest suitable candidate; the largest fits the millions of keys in a full row group.
_BLOOM_FILTER_OPTIONS = {
    table: {
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": 2**23,
        f"parquet.bloom.filter.candidates.number#{key}": 12,
    }
    for table, key in (
        (SNAPSHOT_TABLE, BUSINESS_KEY),
        ("listing_descriptions", "listing_id"),
    )
}


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(get_table_path(folder, name))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in which every table is empty."""
    return Warehouse(
        **{name: create_local_df(spark, [], ddl) for name, ddl in TABLE_SCHEMAS.items()}
    )


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the warehouse in ``folder`` with explicit schemas. Missing tables are read as empty."""
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"no warehouse at {folder}")
    existing_tables = {name.removesuffix(".parquet") for name in location.children()}

    def read_or_empty(name: str, schema: str) -> DataFrame:
        if name not in existing_tables:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(get_table_path(folder, name))

    tables = {
        name: read_or_empty(name, schema) for name, schema in TABLE_SCHEMAS.items()
    }
    snapshot_df = (
        read_or_empty(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)
        if SNAPSHOT_TABLE in existing_tables
        else None
    )
    return Warehouse(**tables, stored_snapshot=snapshot_df)


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write a new table with a layout optimised for its access pattern.

    To minimise the data scanned by searches, the snapshot is partitioned by transaction and item
    type (partition pruning) and sorted by location and price (row group skipping). Using the id as
    the last sort key lets a skewed location be split across several tasks.
    """
    writer = df.write
    if name == SNAPSHOT_TABLE:
        writer = df.orderBy(*_SNAPSHOT_SORT_COLUMNS).write.partitionBy(
            *_SNAPSHOT_PARTITION_COLUMNS
        )
    writer.options(**_BLOOM_FILTER_OPTIONS.get(name, {})).parquet(
        get_table_path(folder, name)
    )
