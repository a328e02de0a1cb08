"""Search and lookup queries on the stored warehouse, for sample requests and the full request log."""

from pyspark.sql import DataFrame, SparkSession

from mansard.functions.columns import columns_named
from mansard.model import DELIVERY_COLUMNS
from mansard.operators import search as steps
from mansard.operators.requests import SearchRequest, validate_requests
from mansard.plans import searching
from mansard.plans.bulk_search import BulkSearch
from mansard.plans.cleaning import CleaningPolicy, clean
from mansard.plans.loading import load
from mansard.queries.inputs import LOAD_TIME, read_raw_feed, requests, warehouse
from mansard.sources.tables import create_empty_warehouse

# The ten largest houses for sale priced from 200,000 to 500,000 euros.
HOUSES_FOR_SALE = SearchRequest(
    transaction_type="SELL",
    item_type="HOUSE",
    min_price=200_000,
    max_price=500_000,
    sort_by="area",
    page_size=10,
)


def search_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current listings with their type codes, city and postcode."""
    return steps.build_search_view(warehouse(spark, folder))


def filter_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings of 40 to 150 square metres, built 1950 to 2020, priced up to 400,000 euros."""
    request = SearchRequest(
        min_price=0,
        max_price=400_000,
        min_area=40,
        max_area=150,
        build_year_min=1950,
        build_year_max=2020,
    )
    return steps.filter_ranges(search_view(spark, folder), request)


def filter_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return listings that have a lift and are explicitly flagged as not new construction."""
    request = SearchRequest(has_passenger_lift=True, is_new_construction=False)
    return steps.filter_flags(search_view(spark, folder), request)


def filter_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return apartments for rent in any location."""
    request = SearchRequest(transaction_type="RENT", item_type="APARTMENT")
    return steps.filter_dimensions(search_view(spark, folder), request)


def sort_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current listings sorted by price, descending."""
    return steps.sort_results(
        search_view(spark, folder), SearchRequest(sort_by="price")
    )


def paginate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the third page of current listings, most recently updated first."""
    return steps.paginate(
        search_view(spark, folder), steps.build_sort_order(SearchRequest()), page=3
    )


def count_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Count the houses for sale priced from 200,000 to 500,000 euros."""
    return steps.count_matches(
        steps.apply_filters(search_view(spark, folder), HOUSES_FOR_SALE)
    )


def search(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ``HOUSES_FOR_SALE`` search and include the total match count."""
    return searching.search(warehouse(spark, folder), HOUSES_FOR_SALE).with_total()


def search_cleaned_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw feed, load it into an empty warehouse and run the ``HOUSES_FOR_SALE`` search."""
    policy = CleaningPolicy(never_drop=columns_named(*DELIVERY_COLUMNS))
    cleaned_df = clean(read_raw_feed(spark, folder), policy).table
    loaded_warehouse = load(
        create_empty_warehouse(spark), cleaned_df, LOAD_TIME, on_fault="reject"
    ).warehouse
    return searching.search(loaded_warehouse, HOUSES_FOR_SALE).with_total().drop("id")


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current listing and its description, if found, for each logged lookup."""
    return searching.run_lookups(
        warehouse(spark, folder), requests(spark, folder, "lookup")
    )


def validate_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct logged search's invalid parameters, or its effective paging and sorting."""
    validated_df = validate_requests(requests(spark, folder, "search"))
    output_columns = (
        "request_id",
        "valid",
        "errors",
        "page",
        "page_size",
        "sort_by",
        "sort_dir",
    )
    return validated_df.select(*output_columns).distinct()


def count_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current listings that match each valid logged search."""
    return BulkSearch(
        warehouse(spark, folder), requests(spark, folder, "search")
    ).totals()


def answer_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested page of current listings for each valid logged search."""
    return BulkSearch(
        warehouse(spark, folder), requests(spark, folder, "search")
    ).pages()
