"""Filter, sort and paginate current listings for a single search request."""

from collections.abc import Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from mansard.functions.columns import rewrite
from mansard.model import AMOUNTS, DIMENSIONS, BUSINESS_KEY, MEASURES, STABLE_ATTRIBUTES
from mansard.operators.dimensions import with_labels
from mansard.operators.ordering import with_position
from mansard.operators.requests import (
    DEFAULT_PAGE_SIZE,
    DEFAULT_SORT,
    FLAG_FILTERS,
    RANGE_FILTERS,
    SORT_COLUMNS,
    SearchRequest,
)
from mansard.warehouse import Warehouse

RESULT_COLUMNS = (
    "id",
    BUSINESS_KEY,
    *DIMENSIONS,
    *STABLE_ATTRIBUTES,
    *MEASURES,
    "valid_from",
)

# Maximum rows per task that top-k pagination may merge into a single task.
MAX_TOP_K_ROWS = 10_000


def build_search_view(warehouse: Warehouse) -> DataFrame:
    """Return current listings with foreign keys resolved to dimension codes and names.

    Listings with orphaned foreign keys are excluded.
    """
    return with_labels(warehouse.snapshot(), warehouse).select(*RESULT_COLUMNS)


def with_descriptions(listings: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add ``description_fr`` to search view rows. It is null for listings with no description."""
    renamed = descriptions.withColumnsRenamed(
        {"listing_id": "id", "body": "description_fr"}
    )
    return listings.join(renamed, "id", "left").select(
        *RESULT_COLUMNS, "description_fr"
    )


def cast_decimals_to_double(listings: DataFrame) -> DataFrame:
    """Cast decimal amount columns to double for client-facing output."""
    return rewrite(listings, AMOUNTS, lambda amount: amount.cast("double"))


def filter_ranges(df: DataFrame, request: SearchRequest) -> DataFrame:
    """Apply the price, area and year bounds, including bounds of 0. Nulls never match a bound."""
    for name, min_param, max_param in RANGE_FILTERS:
        dtype = df.schema[name].dataType
        if (bound := getattr(request, min_param)) is not None:
            df = df.filter(F.col(name) >= _cast_bound(bound, dtype, ROUND_CEILING))
        if (bound := getattr(request, max_param)) is not None:
            df = df.filter(F.col(name) <= _cast_bound(bound, dtype, ROUND_FLOOR))
    return df


def filter_flags(df: DataFrame, request: SearchRequest) -> DataFrame:
    """Apply the flag filters. A null flag matches neither true nor false."""
    return _filter_equal(df, request, FLAG_FILTERS)


def filter_dimensions(df: DataFrame, request: SearchRequest) -> DataFrame:
    """Apply the code, city and postcode filters, which must match exactly."""
    return _filter_equal(df, request, DIMENSIONS)


def apply_filters(df: DataFrame, request: SearchRequest) -> DataFrame:
    """Apply all filters in the request."""
    return filter_dimensions(filter_flags(filter_ranges(df, request), request), request)


def build_sort_order(request: SearchRequest) -> list[Column]:
    """Build the sort expressions for the request.

    Nulls sort as the highest value. The business key breaks ties so that pages do not overlap.
    """
    sort_col = F.col(
        request.sort_by if request.sort_by in SORT_COLUMNS else DEFAULT_SORT
    )
    sort_expr = (
        sort_col.asc_nulls_last()
        if request.sort_dir == "asc"
        else sort_col.desc_nulls_first()
    )
    return [sort_expr, F.asc(BUSINESS_KEY)]


def sort_results(df: DataFrame, request: SearchRequest) -> DataFrame:
    """Sort all rows in the requested order."""
    return df.orderBy(*build_sort_order(request))


def paginate(
    df: DataFrame,
    order: Sequence[Column],
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    max_top_k_rows: int = MAX_TOP_K_ROWS,
) -> DataFrame:
    """Return one page of rows sorted by ``order``.

    Early pages use a top-k query to avoid a full sort. For deep pages, that would collect all
    preceding rows in one task, so a distributed sort and row numbering are used instead.
    """
    offset = (page - 1) * page_size
    if offset + page_size <= max_top_k_rows:
        return df.orderBy(*order).offset(offset).limit(page_size)
    position = F.col("_position")
    numbered = with_position(df, order, "_position")
    page_rows = numbered.filter(position.between(offset + 1, offset + page_size))
    return page_rows.orderBy(position).limit(page_size).drop("_position")


def count_matches(df: DataFrame) -> DataFrame:
    """Return the row count before pagination as a single row with a ``total`` column."""
    return df.agg(F.count("*").alias("total"))


def _filter_equal(
    df: DataFrame, request: SearchRequest, names: Sequence[str]
) -> DataFrame:
    for name in names:
        if (filter_value := getattr(request, name)) not in (None, ""):
            df = df.filter(F.col(name) == filter_value)
    return df


def _cast_bound(bound: float, dtype: DataType, rounding: str) -> Column:
    """Cast a bound to the column's decimal type, as a double blocks Parquet predicate pushdown."""
    if (
        isinstance(dtype, DecimalType)
        and bound < 10 ** (dtype.precision - dtype.scale) - 1
    ):
        step = Decimal(1).scaleb(-dtype.scale)
        return F.lit(Decimal(str(bound)).quantize(step, rounding)).cast(dtype)
    return F.lit(float(bound) if isinstance(dtype, DecimalType) else bound)
