"""Search and lookup jobs that query the warehouse's current snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.model import BUSINESS_KEY
from mansard.operators.requests import SearchRequest
from mansard.operators.search import (
    cast_decimals_to_double,
    count_matches,
    apply_filters,
    paginate,
    build_sort_order,
    build_search_view,
    with_descriptions,
)
from mansard.operators.skew import salted_join
from mansard.scratch import stage
from mansard.warehouse import Warehouse


@dataclass(frozen=True)
class SearchResult:
    """A sorted page of listings and a single-value DataFrame with the total match count."""

    request: SearchRequest
    items: DataFrame
    total: DataFrame

    def with_total(self) -> DataFrame:
        """Return the page with the total match count added to each row."""
        return self.items.withColumn("total", self.total.scalar())

    def response(self) -> DataFrame:
        """Return one row of ``total``, ``page``, ``page_size`` and a possibly empty ``items`` array."""
        ranked = self.items.select(
            F.struct(
                F.monotonically_increasing_id(), F.struct("*").alias("item")
            ).alias("ranked")
        )
        page = ranked.agg(F.sort_array(F.collect_list("ranked"))["item"].alias("items"))
        return page.select(
            self.total.scalar().alias("total"),
            F.lit(self.request.page).alias("page"),
            F.lit(self.request.page_size).alias("page_size"),
            "items",
        )


def search(warehouse: Warehouse, request: SearchRequest) -> SearchResult:
    """Run a search request. Without a stored snapshot, matches are computed once and staged."""
    matches = apply_filters(build_search_view(warehouse), request)
    if warehouse.stored_snapshot is None:
        matches = stage(matches)
    page = paginate(matches, build_sort_order(request), request.page, request.page_size)
    return SearchResult(request, cast_decimals_to_double(page), count_matches(matches))


def lookup(warehouse: Warehouse, *keys: str) -> DataFrame:
    """Return current listings and their descriptions by business key, ignoring unknown keys.

    Listing ids are collected first so that both tables are filtered on literals, letting Parquet
    predicate pushdown skip most of the data. For a DataFrame of keys, use ``run_lookups``.
    """
    key_filter = F.col(BUSINESS_KEY).isin(*keys)
    ids = [
        row.id for row in warehouse.snapshot().filter(key_filter).select("id").collect()
    ]
    matches = build_search_view(warehouse).filter(key_filter & F.col("id").isin(ids))
    return cast_decimals_to_double(
        with_descriptions(matches, warehouse.listing_descriptions)
    )


def run_lookups(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return one row per lookup request, with a ``found`` flag and the matching listing, if any."""
    distinct_requests = requests.select("request_id", BUSINESS_KEY).distinct()
    matches = stage(
        build_search_view(warehouse).join(
            requests.select(BUSINESS_KEY).distinct(), BUSINESS_KEY, "left_semi"
        )
    )
    # When few listings are requested, the semi join drops other descriptions before the shuffle.
    ids = matches.select(F.col("id").alias("listing_id"))
    descriptions = warehouse.listing_descriptions.join(ids, "listing_id", "left_semi")
    listings = stage(cast_decimals_to_double(with_descriptions(matches, descriptions)))
    detail_columns = [name for name in listings.columns if name != BUSINESS_KEY]
    joined = salted_join(
        distinct_requests, listings, [BUSINESS_KEY], "left", spread_by=["request_id"]
    )
    return joined.select(
        "request_id",
        BUSINESS_KEY,
        F.col("id").isNotNull().alias("found"),
        *detail_columns
    )
