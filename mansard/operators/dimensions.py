"""Insert new dimension values from a conformed batch, and map between surrogate keys and labels.

Lookup tables are append-only. IDs referenced by other tables are passed as ``in_use`` and never
reassigned, so an orphaned foreign key cannot end up pointing to an unrelated new row.

Batches are reduced to distinct values before any join, so the cost after the scan depends on
dimension cardinality, not on the number of listings or on skew toward one city.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.operators.keys import assign_keys
from mansard.warehouse import Warehouse

DEFAULT_COUNTRY = "FR"
# Lookup tables get few new rows, and fewer buckets keep their IDs small.
LOOKUP_BUCKETS = 64


def extend_lookup(
    existing: DataFrame,
    incoming: DataFrame,
    id_column: str,
    in_use: Sequence[DataFrame] = (),
    **defaults: str,
) -> DataFrame:
    """Insert each new natural key (the columns of ``incoming``), skipping keys containing null."""
    key = incoming.columns
    new_rows = incoming.distinct().dropna().join(existing, key, "left_anti")
    keyed_rows = assign_keys(
        new_rows,
        id_column,
        key,
        [existing.select(id_column), *in_use],
        lanes=LOOKUP_BUCKETS,
    )
    inserts = keyed_rows.withColumns(
        {name: F.lit(value) for name, value in defaults.items()}
    )
    return existing.unionByName(inserts, allowMissingColumns=True)


def extend_code_dimension(
    existing: DataFrame, batch: DataFrame, name: str, in_use: Sequence[DataFrame] = ()
) -> DataFrame:
    """Insert new codes from column ``name``, such as ``transaction_type`` or ``item_type``."""
    return extend_lookup(
        existing, batch.select(F.col(name).alias("code")), f"{name}_id", in_use
    )


def extend_child_dimension(
    subtypes: DataFrame,
    types: DataFrame,
    batch: DataFrame,
    in_use: Sequence[DataFrame] = (),
) -> DataFrame:
    """Insert new subtypes under their parent types. A code may belong to multiple types."""
    pairs = batch.select("item_type", F.col("item_subtype").alias("code")).distinct()
    incoming = pairs.join(select_lookup_labels(types, "item_type"), "item_type").select(
        "item_type_id", "code"
    )
    return extend_lookup(subtypes, incoming, "item_subtype_id", in_use)


def extend_cities(
    cities: DataFrame, batch: DataFrame, in_use: Sequence[DataFrame] = ()
) -> DataFrame:
    """Insert new city names. Matching is case- and accent-sensitive."""
    incoming = batch.select(F.col("city").alias("name"))
    return extend_lookup(
        cities, incoming, "city_id", in_use, country_code=DEFAULT_COUNTRY
    )


def extend_postcodes(
    zipcodes: DataFrame, batch: DataFrame, in_use: Sequence[DataFrame] = ()
) -> DataFrame:
    """Insert new postcodes."""
    return extend_code_dimension(zipcodes, batch, "zipcode", in_use)


def extend_locations(
    locations: DataFrame,
    cities: DataFrame,
    zipcodes: DataFrame,
    batch: DataFrame,
    in_use: Sequence[DataFrame] = (),
) -> DataFrame:
    """Insert new (city, postcode) pairs."""
    incoming = (
        batch.select("city", "zipcode")
        .distinct()
        .join(select_lookup_labels(cities, "city"), "city")
        .join(select_lookup_labels(zipcodes, "zipcode"), "zipcode")
        .select("city_id", "zipcode_id")
    )
    return extend_lookup(locations, incoming, "location_id", in_use)


def with_labels(
    listings: DataFrame, warehouse: Warehouse, how: str = "inner"
) -> DataFrame:
    """Enrich master or snapshot rows with the codes, city and postcode for their foreign keys.

    Each lookup table is joined directly, here and in ``with_foreign_keys``, so Spark sees its
    stored size and broadcasts it only while it is small enough.
    """
    lookups = [
        select_lookup_labels(warehouse.transaction_types, "transaction_type"),
        select_lookup_labels(warehouse.item_subtypes, "item_subtype"),
        select_lookup_labels(warehouse.item_types, "item_type"),
        warehouse.locations,
        select_lookup_labels(warehouse.cities, "city"),
        select_lookup_labels(warehouse.zipcodes, "zipcode"),
    ]
    return _join_on_shared_columns(listings, lookups, how)


def with_foreign_keys(batch: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Look up the foreign keys for each row's codes and location, dropping unmatched rows."""
    lookups = [
        select_lookup_labels(warehouse.transaction_types, "transaction_type"),
        select_lookup_labels(warehouse.item_types, "item_type"),
        select_lookup_labels(warehouse.item_subtypes, "item_subtype"),
        select_lookup_labels(warehouse.cities, "city"),
        select_lookup_labels(warehouse.zipcodes, "zipcode"),
        warehouse.locations,
    ]
    return _join_on_shared_columns(batch, lookups, "inner")


def select_lookup_labels(lookup: DataFrame, name: str) -> DataFrame:
    """Select a lookup table's IDs, plus its code or name aliased to the feed column ``name``."""
    label_col = "code" if "code" in lookup.columns else "name"
    id_cols = [col_name for col_name in lookup.columns if col_name.endswith("_id")]
    return lookup.select(*id_cols, F.col(label_col).alias(name))


def _join_on_shared_columns(
    df: DataFrame, lookups: Sequence[DataFrame], how: str
) -> DataFrame:
    for lookup in lookups:
        df = df.join(
            lookup, [name for name in lookup.columns if name in df.columns], how
        )
    return df
