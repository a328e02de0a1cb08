"""Search parameters and their validation, for a single request or a DataFrame of requests."""

from dataclasses import dataclass
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.model import YEAR_RANGE


class RangeFilter(NamedTuple):
    column: str
    low: str
    high: str


RANGE_FILTERS = (
    RangeFilter("price", "min_price", "max_price"),
    RangeFilter("area", "min_area", "max_area"),
    RangeFilter("build_year", "build_year_min", "build_year_max"),
)
FLAG_FILTERS = ("has_passenger_lift", "is_furnished", "is_new_construction")

SORT_COLUMNS = ("price", "area", "build_year", "valid_from")
SORT_DIRECTIONS = ("asc", "desc")
DEFAULT_SORT = "valid_from"
DEFAULT_DIRECTION = "desc"
DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE = 20, 200

# Inclusive (min, max) bounds for each numeric parameter.
PARAMETER_LIMITS = {
    "min_price": (0, inf),
    "max_price": (0, inf),
    "min_area": (0, inf),
    "max_area": (0, inf),
    "build_year_min": YEAR_RANGE,
    "build_year_max": YEAR_RANGE,
    "page": (1, inf),
    "page_size": (1, MAX_PAGE_SIZE),
}


class InvalidRequestError(ValueError):
    """Raised when a search request has invalid parameters."""

    def __init__(self, parameters: list[str]):
        super().__init__(f"invalid search parameters: {', '.join(parameters)}")
        self.parameters = parameters


@dataclass(frozen=True)
class SearchRequest:
    """A search request. Filters are combined with AND; ``None`` or empty filters are ignored.

    Bounds are inclusive, and a minimum greater than its maximum matches no rows. An unknown
    ``sort_by`` falls back to ``valid_from``.
    """

    transaction_type: str | None = None
    item_type: str | None = None
    item_subtype: str | None = None
    city: str | None = None
    zipcode: str | None = None
    min_price: float | None = None
    max_price: float | None = None
    min_area: float | None = None
    max_area: float | None = None
    build_year_min: int | None = None
    build_year_max: int | None = None
    has_passenger_lift: bool | None = None
    is_furnished: bool | None = None
    is_new_construction: bool | None = None
    page: int = 1
    page_size: int = DEFAULT_PAGE_SIZE
    sort_by: str = DEFAULT_SORT
    sort_dir: str = DEFAULT_DIRECTION

    def __post_init__(self) -> None:
        provided = {
            name: value for name, value in vars(self).items() if value is not None
        }
        invalid_params = [
            name
            for name, (low, high) in PARAMETER_LIMITS.items()
            if name in provided and not low <= provided[name] <= high
        ]
        if self.sort_dir not in SORT_DIRECTIONS:
            invalid_params.append("sort_dir")
        if invalid_params:
            raise InvalidRequestError(invalid_params)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate a DataFrame with one column per ``SearchRequest`` field, where null means omitted.

    Adds ``errors`` (comma-separated invalid parameter names) and ``valid``. The pagination and sort
    columns are replaced with their effective values, or with null if the request is invalid.
    """
    # Spark sorts NaN above infinity, so it falls outside every range.
    checks = {
        name: F.col(name).between(*limits) for name, limits in PARAMETER_LIMITS.items()
    }
    checks["sort_dir"] = F.col("sort_dir").isin(*SORT_DIRECTIONS)
    errors = F.concat_ws(
        ",", *(F.when(~is_valid, name) for name, is_valid in checks.items())
    )

    def resolve_param(value: Column, default: int | str) -> Column:
        return F.when(F.col("valid"), F.coalesce(value, F.lit(default)))

    supported_sort = F.when(F.col("sort_by").isin(*SORT_COLUMNS), F.col("sort_by"))
    validated = requests.withColumn("errors", errors).withColumn(
        "valid", F.col("errors") == ""
    )
    return validated.withColumns(
        {
            "page": resolve_param(F.col("page"), 1),
            "page_size": resolve_param(F.col("page_size"), DEFAULT_PAGE_SIZE),
            "sort_by": resolve_param(supported_sort, DEFAULT_SORT),
            "sort_dir": resolve_param(F.col("sort_dir"), DEFAULT_DIRECTION),
        }
    )
