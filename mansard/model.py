"""The listing data model: column groups, valid ranges and table schemas."""

# The business key, named listing_id in source feeds. In the warehouse, listing_id is the
# surrogate key.
BUSINESS_KEY = "external_listing_id"

CODE_COLUMNS = ("transaction_type", "item_type", "item_subtype")
LOCATION_COLUMNS = ("city", "zipcode")
DATES = ("start_date", "change_date")
DIMENSIONS = (*CODE_COLUMNS, *LOCATION_COLUMNS)
FLAGS = ("is_new_construction", "has_passenger_lift", "has_cellar", "is_furnished")

# SCD Type 1 attributes: overwritten in place on load.
STABLE_ATTRIBUTES = ("build_year", *FLAGS)
FOREIGN_KEYS = ("transaction_type_id", "item_subtype_id", "location_id")

# SCD Type 2 attributes and their storage types: any change creates a new version.
MEASURE_TYPES = {
    "price": "decimal(12,2)",
    "area": "decimal(9,2)",
    "site_area": "decimal(9,2)",
    "floor": "smallint",
    "room_count": "smallint",
    "balcony_count": "smallint",
    "terrace_count": "smallint",
    "terrace_area": "decimal(9,2)",
}
MEASURES = tuple(MEASURE_TYPES)
AMOUNTS = ("price", "area", "site_area", "terrace_area")
AMOUNT_TYPES = {name: MEASURE_TYPES[name] for name in AMOUNTS}
COUNTS = ("room_count", "balcony_count", "terrace_count")
INTEGERS = ("floor", *COUNTS, "build_year")
NUMERICS = (*MEASURES, "build_year")

# Plausible values. Range bounds are inclusive.
YEAR_RANGE = (1800, 2100)
FLOOR_RANGE = (-5, 300)
POSTCODE_PATTERN = r"^[0-9]{5}\z"

# Columns required to load a delivery.
DELIVERY_COLUMNS = (
    "listing_id",
    *DIMENSIONS,
    *DATES,
    *MEASURES,
    *STABLE_ATTRIBUTES,
    "description_fr",
)

# Ingestion metadata: the row number within a feed and the batch number within a load.
LINE_COLUMN = "line_no"
BATCH_COLUMN = "batch_no"

_FLAG_FIELDS = ", ".join(f"{name} boolean" for name in FLAGS)
_MEASURE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in MEASURE_TYPES.items())

TABLE_SCHEMAS = {
    "transaction_types": "transaction_type_id bigint, code string, description string",
    "item_types": "item_type_id bigint, code string, description string",
    "item_subtypes": "item_subtype_id bigint, item_type_id bigint, code string, description string",
    "cities": "city_id bigint, name string, region string, country_code string",
    "zipcodes": "zipcode_id bigint, code string",
    "locations": "location_id bigint, city_id bigint, zipcode_id bigint",
    "listings": (
        "id bigint, external_listing_id string, transaction_type_id bigint, "
        f"item_subtype_id bigint, location_id bigint, build_year smallint, {_FLAG_FIELDS}, "
        "created_at timestamp"
    ),
    "listing_versions": (
        "listing_version_id bigint, listing_id bigint, valid_from timestamp, valid_to timestamp, "
        f"{_MEASURE_FIELDS}, source_change_ts timestamp"
    ),
    "listing_descriptions": "listing_id bigint, lang string, body string",
}

SNAPSHOT_SCHEMA = (
    "id bigint, external_listing_id string, transaction_type_id bigint, item_type_id bigint, "
    f"item_subtype_id bigint, location_id bigint, build_year smallint, {_FLAG_FIELDS}, "
    f"{_MEASURE_FIELDS}, valid_from timestamp"
)

VIOLATIONS_SCHEMA = "table string, rule string, violations bigint"

METRICS_SCHEMA = (
    "metric_date date, total_current bigint, price_p50 double, price_p95 double, "
    "area_p50 double, area_p95 double, zip5_coverage double, terrace_area_nonnull bigint, "
    "desc_nonnull bigint"
)
