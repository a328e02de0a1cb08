"""Warehouse integrity checks, reported as ``(table, rule, violations)`` rows."""

from collections.abc import Container, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.model import (
    AMOUNTS,
    COUNTS,
    FLOOR_RANGE,
    FOREIGN_KEYS,
    POSTCODE_PATTERN,
    TABLE_SCHEMAS,
    YEAR_RANGE,
)
from mansard.operators import constraints
from mansard.warehouse import LISTING_TABLES, RELATIONS, Warehouse

# Each table's primary key, followed by its other unique keys.
UNIQUE_KEYS = {
    "transaction_types": [["transaction_type_id"], ["code"]],
    "item_types": [["item_type_id"], ["code"]],
    "item_subtypes": [["item_subtype_id"], ["item_type_id", "code"]],
    "cities": [["city_id"]],
    "zipcodes": [["zipcode_id"], ["code"]],
    "locations": [["location_id"], ["city_id", "zipcode_id"]],
    "listings": [["id"], ["external_listing_id"]],
    "listing_versions": [["listing_version_id"]],
    "listing_descriptions": [["listing_id"]],
}

REQUIRED_COLUMNS = {
    "transaction_types": ["transaction_type_id", "code"],
    "item_types": ["item_type_id", "code"],
    "item_subtypes": ["item_subtype_id", "item_type_id", "code"],
    "cities": ["city_id", "name"],
    "zipcodes": ["zipcode_id", "code"],
    "locations": ["location_id", "city_id", "zipcode_id"],
    "listings": ["id", "external_listing_id", *FOREIGN_KEYS, "created_at"],
    "listing_versions": ["listing_version_id", "listing_id", "valid_from"],
    "listing_descriptions": ["listing_id", "lang"],
}


def get_check_constraints() -> dict[str, dict[str, Column]]:
    """Return the named row-level check constraints for each table."""
    return {
        "zipcodes": {"five_digits(code)": F.col("code").rlike(POSTCODE_PATTERN)},
        "listings": {"in_range(build_year)": F.col("build_year").between(*YEAR_RANGE)},
        "listing_versions": {
            "in_range(floor)": F.col("floor").between(*FLOOR_RANGE),
            **{
                f"non_negative({name})": F.col(name) >= 0
                for name in (*AMOUNTS, *COUNTS)
            },
        },
    }


def value_violations(
    warehouse: Warehouse, tables: Container[str] = TABLE_SCHEMAS
) -> DataFrame:
    """Count malformed postcodes and out-of-range years, floors, amounts and counts."""
    return _union_table_reports(
        (table, constraints.check_constraints(warehouse.tables[table], rules))
        for table, rules in get_check_constraints().items()
        if table in tables
    )


def key_violations(
    warehouse: Warehouse, tables: Container[str] = TABLE_SCHEMAS
) -> DataFrame:
    """Count duplicate keys and missing values in required columns."""
    return _union_table_reports(
        (table, constraints.check_keys(df, UNIQUE_KEYS[table], REQUIRED_COLUMNS[table]))
        for table, df in warehouse.tables.items()
        if table in tables
    )


def foreign_key_violations(
    warehouse: Warehouse, tables: Container[str] = TABLE_SCHEMAS
) -> DataFrame:
    """Count orphaned rows, whose foreign key has no match in the parent table."""
    dfs = warehouse.tables
    return _union_table_reports(
        (
            table,
            constraints.check_references(
                dfs[table], foreign_key, dfs[parent], parent_key
            ),
        )
        for table, foreign_key, parent, parent_key in RELATIONS
        if table in tables
    )


def check_open_versions(warehouse: Warehouse) -> DataFrame:
    """Count listings with more than one open version."""
    report = constraints.check_single_current(warehouse.listing_versions)
    return _union_table_reports([("listing_versions", report)])


def check_warehouse_integrity(warehouse: Warehouse) -> DataFrame:
    """Run all integrity checks on the warehouse."""
    return _check_tables(warehouse, TABLE_SCHEMAS)


def find_new_violations(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rules with more violations in ``current`` than in ``baseline``, and the increase.

    Pre-existing violations are ignored, as they would otherwise block every later load.
    """
    return _subtract_violations(current, baseline).filter(F.col("violations") > 0)


def update_violations_after_load(
    report: DataFrame, before_load: Warehouse, after_load: Warehouse
) -> DataFrame:
    """Update the warehouse-wide ``report`` after a load by checking only the affected subset.

    This is sufficient because every rule except version id uniqueness involves only one listing and
    the lookup tables, and new version ids start above all existing ones.
    """
    changed_tables = after_load.tables_replaced_since(before_load)
    return _subtract_violations(
        report.union(_check_tables(after_load, changed_tables)),
        _check_tables(before_load, changed_tables),
    )


def update_violations_after_delete(
    report: DataFrame, deleted: Warehouse, remaining: Warehouse
) -> DataFrame:
    """Update the warehouse-wide ``report`` after a cascading delete.

    Checking the ``deleted`` listings is sufficient unless the report has duplicate keys. A deleted
    listing may then share a key with a retained one, so ``remaining`` is checked in full.
    """
    is_uniqueness_rule = F.col("table").isin(*LISTING_TABLES) & F.col(
        "rule"
    ).startswith("unique(")
    if report.filter(is_uniqueness_rule & (F.col("violations") > 0)).isEmpty():
        return _subtract_violations(report, _check_tables(deleted, LISTING_TABLES))
    return check_warehouse_integrity(remaining)


def _check_tables(warehouse: Warehouse, tables: Container[str]) -> DataFrame:
    checks = (value_violations, key_violations, foreign_key_violations)
    reports = (check(warehouse, tables) for check in checks)
    return reduce(DataFrame.union, reports).union(check_open_versions(warehouse))


def _subtract_violations(report: DataFrame, other: DataFrame) -> DataFrame:
    signed_counts = report.unionByName(
        other.withColumn("violations", -F.col("violations"))
    )
    return signed_counts.groupBy("table", "rule").agg(
        F.sum("violations").alias("violations")
    )


def _union_table_reports(reports: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labelled = (
        report.select(F.lit(table).alias("table"), "*") for table, report in reports
    )
    return reduce(DataFrame.union, labelled)
