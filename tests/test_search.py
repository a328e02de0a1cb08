"""Test single and bulk searches against a brute-force reference search over synthetic listings."""

import random
from dataclasses import asdict
from math import inf, nan

import pytest

from mansard.model import DIMENSIONS
from mansard.operators.requests import (
    FLAG_FILTERS,
    RANGE_FILTERS,
    InvalidRequestError,
    SearchRequest,
    validate_requests,
)
from mansard.operators.search import (
    paginate,
    build_sort_order,
    build_search_view,
    sort_results,
)
from mansard.plans.bulk_search import BulkSearch
from mansard.plans.searching import run_lookups, cast_decimals_to_double, lookup, search
from mansard.session import create_local_df
from tests.building import (
    make_listing_row,
    records,
    collect_tuples,
    collect_column,
    version,
    make_warehouse,
)

REQUEST_SCHEMA = (
    "request_id long, transaction_type string, item_type string, item_subtype string, city string, "
    "zipcode string, min_price double, max_price double, min_area double, max_area double, "
    "build_year_min int, build_year_max int, has_passenger_lift boolean, is_furnished boolean, "
    "is_new_construction boolean, page int, page_size int, sort_by string, sort_dir string"
)


@pytest.fixture(scope="module")
def warehouse(spark):
    choice = random.Random(2).choice
    listings = [
        make_listing_row(
            listing_id,
            transaction_type_id=choice([1, 1, 1, 2]),
            item_subtype_id=choice([1, 1, 2, 3]),
            location_id=choice([1, 1, 1, 2, 3]),
            build_year=choice([None, None, 1900, 1950, 2000]),
            is_furnished=choice([None, None, True, False]),
            has_passenger_lift=choice([None] * 9 + [True]),
        )
        for listing_id in range(1, 901)
    ]
    prices = [None, 0, 100, 100, 100.01, *range(50, 400, 7)]
    versions = [
        version(
            listing_id,
            choice(range(1, 20)),
            price=choice(prices),
            area=choice([None, 10, 30, 30.5, 80]),
        )
        for listing_id in range(1, 900)
    ]
    return make_warehouse(
        spark, listings, [*versions, version(900, 1, 2)], texts={1: "described"}
    )


@pytest.fixture(scope="module")
def adverts(warehouse):
    return cast_decimals_to_double(build_search_view(warehouse)).collect()


def generate_requests(count: int) -> list[SearchRequest]:
    rng = random.Random(count)

    def choose_or_none(*choices):
        return rng.choice(choices) if rng.random() < 0.22 else None

    return [
        SearchRequest(
            transaction_type=choose_or_none("SELL", "RENT", "", "sell"),
            item_type=choose_or_none("HOUSE", "APARTMENT"),
            item_subtype=choose_or_none("LOFT", "VILLA", ""),
            city=choose_or_none("Belrive", "Hautpré", "", "Belrive "),
            zipcode=choose_or_none("01000", "2A"),
            min_price=choose_or_none(0, 100, 100.005, rng.uniform(0, 200)),
            max_price=choose_or_none(0, 100, 100.005, 1e30, inf, rng.uniform(100, 400)),
            min_area=choose_or_none(10, 30.25),
            max_area=choose_or_none(30, 30.5, 90),
            build_year_min=choose_or_none(1800, 1950),
            build_year_max=choose_or_none(1950, 2100),
            is_furnished=choose_or_none(True, False),
            page=rng.choice([1, 1, 1, 2, 3, 9, 2**31 - 1]),
            page_size=rng.choice([1, 3, 20, 200]),
            sort_by=rng.choice(["price", "area", "build_year", "valid_from", "rooms"]),
            sort_dir=rng.choice(["asc", "desc"]),
        )
        for _ in range(count)
    ]


def reference_search(listings, request: SearchRequest) -> tuple[int, list[str]]:
    params = {
        name: value
        for name, value in asdict(request).items()
        if value not in (None, "")
    }
    matches = sorted(listings, key=lambda row: row.external_listing_id)
    for name in params.keys() & {*DIMENSIONS, *FLAG_FILTERS}:
        matches = [row for row in matches if row[name] == params[name]]
    for name, min_param, max_param in RANGE_FILTERS:
        if min_param in params or max_param in params:
            lower, upper = params.get(min_param, -inf), params.get(max_param, inf)
            matches = [
                row
                for row in matches
                if row[name] is not None and lower <= row[name] <= upper
            ]
    sort_col = request.sort_by.replace("rooms", "valid_from")
    descending = request.sort_dir == "desc"
    matches.sort(
        key=lambda row: (row[sort_col] is None, row[sort_col] or 0), reverse=descending
    )
    page = matches[(request.page - 1) * request.page_size :][: request.page_size]
    return len(matches), [row.external_listing_id for row in page]


def make_request_log_df(spark, requests: list[dict]):
    return records(
        spark, [{"request_id": n, **r} for n, r in enumerate(requests)], REQUEST_SCHEMA
    )


@pytest.mark.parametrize("wanted", generate_requests(12))
def test_search_returns_sorted_page_and_total_count(warehouse, adverts, wanted):
    response = search(warehouse, wanted).response().first()

    keys = [item.external_listing_id for item in response["items"]]
    assert (response.total, keys) == reference_search(adverts, wanted)
    assert (response.page, response.page_size) == (wanted.page, wanted.page_size)


@pytest.mark.parametrize("direction, expected", [("asc", "41325"), ("desc", "25134")])
def test_sort_ranks_nulls_highest_and_breaks_ties_by_business_key(
    spark, direction, expected
):
    rows = [("5", None), ("3", 20), ("4", 10), ("2", None), ("1", 20)]
    df = create_local_df(
        spark, rows, "external_listing_id string, price int"
    ).repartition(3)
    sorted_df = sort_results(df, SearchRequest(sort_by="price", sort_dir=direction))
    assert collect_column(sorted_df, "external_listing_id") == list(expected)


def test_pagination_beyond_top_k_limit_matches_reference(
    warehouse, adverts, as_on_a_cluster
):
    request = SearchRequest(sort_by="area", page=3, page_size=150)
    page_df = paginate(
        build_search_view(warehouse),
        build_sort_order(request),
        3,
        150,
        max_top_k_rows=10,
    )
    assert (
        collect_column(page_df, "external_listing_id")
        == reference_search(adverts, request)[1]
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_lane_searches": 60, "max_part_rows": 10}],
    ids=["whole", "dealt out"],
)
def test_bulk_search_matches_reference(spark, warehouse, adverts, limits):
    requests = generate_requests(400)
    requests_df = make_request_log_df(spark, [*map(asdict, requests), {"page": 0}])
    bulk_search = BulkSearch(warehouse, requests_df.union(requests_df), **limits)

    pages = {request_id: [] for request_id in range(len(requests))}
    for row in sorted(bulk_search.pages().collect(), key=lambda row: row.position):
        pages[row.request_id].append(row.external_listing_id)

    expected = [reference_search(adverts, request) for request in requests]
    assert sorted(collect_tuples(bulk_search.totals())) == [
        (n, total) for n, (total, _) in enumerate(expected)
    ]
    assert list(pages.values()) == [page for _, page in expected]


def test_bulk_search_returns_no_rows_for_empty_request_log(spark, warehouse):
    assert BulkSearch(warehouse, make_request_log_df(spark, [])).pages().isEmpty()


PARAMETERS = [
    ({}, ""),
    ({"min_price": 9.0, "max_price": 0.0, "max_area": inf, "min_area": -0.0}, ""),
    ({"build_year_min": 1800, "build_year_max": 2100, "page": 1, "page_size": 200}, ""),
    (
        {"min_price": -0.01, "max_area": nan, "min_area": -inf},
        "min_price,min_area,max_area",
    ),
    ({"build_year_min": 1799, "build_year_max": 2101}, "build_year_min,build_year_max"),
    ({"sort_dir": "DESC", "page_size": 201, "page": 0}, "page,page_size,sort_dir"),
    ({"sort_dir": "", "page_size": 0}, "page_size,sort_dir"),
]


def test_bulk_validation_matches_single_request_validation(spark):
    validated_df = validate_requests(
        make_request_log_df(spark, [params for params, _ in PARAMETERS])
    )
    assert collect_tuples(validated_df, "valid", "errors") == [
        (not errors, errors) for _, errors in PARAMETERS
    ]

    for params, errors in PARAMETERS:
        if errors:
            with pytest.raises(InvalidRequestError) as exc_info:
                SearchRequest(**params)
            assert exc_info.value.parameters == errors.split(",")
        else:
            SearchRequest(**params)


def test_defaults_are_resolved_for_valid_requests_only(spark):
    requests = [
        {},
        {"sort_by": "PRICE", "page": 4},
        {"sort_by": "area", "sort_dir": "asc", "page_size": 5},
        {"sort_by": "area", "page": -1},
    ]
    validated_df = validate_requests(make_request_log_df(spark, requests))
    assert collect_tuples(validated_df, "page", "page_size", "sort_by", "sort_dir") == [
        (1, 20, "valid_from", "desc"),
        (4, 20, "valid_from", "desc"),
        (1, 5, "area", "asc"),
        (None, None, None, None),
    ]


def test_lookup_finds_current_listings_by_exact_key(warehouse):
    result_df = lookup(warehouse, "A1", "A1", "A2", " A3", "A900", "unknown")
    expected = [("A1", "described"), ("A2", None)]
    assert (
        sorted(collect_tuples(result_df, "external_listing_id", "description_fr"))
        == expected
    )
    assert lookup(warehouse, "A12").count() == 1


def test_run_lookups_returns_one_row_per_distinct_request(spark, warehouse):
    requests = [(1, "A1"), (1, "A1"), (2, "A1"), (3, "A900"), (4, None)]
    requests_df = create_local_df(
        spark, requests, "request_id long, external_listing_id string"
    )
    results = sorted(
        collect_tuples(run_lookups(warehouse, requests_df), "request_id", "found")
    )
    assert results == [(1, True), (2, True), (3, False), (4, False)]
