"""Answering a whole table of searches at once, such as a request log or all saved searches.

Joining searches to the adverts they match would pair everything in a big city with every search
for it. Here the two are only brought side by side:

- A *scope* is a city, a postcode, both, or everywhere. A search has one, and an advert is in four.
- A scope's adverts are dealt into *parts* and its searches into *lanes*, both of bounded size, and
  a task takes one part and one lane. For all but the largest scopes there is one of each.
- The task answers each search from bitmaps of the part's columns, with one count and no more rows
  than the search's pages need.

So the rows that are shuffled depend neither on the bounds that are used nor on how much matches.
"""

import sys
from collections.abc import Iterator
from functools import cache, cached_property, reduce
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from mansard.model import CODE_COLUMNS, DIMENSIONS, BUSINESS_KEY, LOCATION_COLUMNS
from mansard.operators import bitmaps
from mansard.operators.bitmaps import RankedColumn, full_bitmap, count
from mansard.operators.ordering import with_position
from mansard.operators.requests import (
    FLAG_FILTERS,
    RANGE_FILTERS,
    SORT_COLUMNS,
    validate_requests,
)
from mansard.operators.search import (
    RESULT_COLUMNS,
    cast_decimals_to_double,
    build_search_view,
)
from mansard.operators.skew import salted_join
from mansard.scratch import stage, stage_all
from mansard.warehouse import Warehouse

# The code of the tasks travels with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(bitmaps)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PARTITION_ROWS = 500_000
MAX_SEARCHES_PER_BUCKET = 50_000

_EQUALITY_FILTERS = (*CODE_COLUMNS, *FLAG_FILTERS)
# Each filtered column, with the parameters that hold its lowest and its highest value.
_FILTERS = (
    *map(tuple, RANGE_FILTERS),
    *((name, name, name) for name in _EQUALITY_FILTERS),
)
_BOUND_PARAMETERS = tuple(name for _, *ends in RANGE_FILTERS for name in ends)


class BulkSearch:
    """The answers to ``requests``, which has a ``request_id`` and the search parameters.

    Results equal those of ``searching.search`` for each request. Invalid requests get none, and
    one that was logged twice is answered once.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        requests: DataFrame,
        max_part_rows: int = MAX_PARTITION_ROWS,
        max_lane_searches: int = MAX_SEARCHES_PER_BUCKET,
    ):
        self._max_part_rows = max_part_rows
        self._max_lane_searches = max_lane_searches
        valid = validate_requests(requests).where("valid").fillna("", DIMENSIONS)
        self._requests = valid.select(
            "request_id",
            F.struct(
                *DIMENSIONS, *FLAG_FILTERS, *_BOUND_PARAMETERS, "sort_by", "sort_dir"
            ).alias("terms"),
            ((F.col("page").cast("long") - 1) * F.col("page_size")).alias("skipped"),
            "page_size",
        )
        # Requests that differ only in their page are one search.
        searches = self._requests.groupBy("terms").agg(
            F.min("request_id").alias("search")
        )
        self._searches, self._adverts = stage_all(
            searches, cast_decimals_to_double(build_search_view(warehouse))
        )

    def totals(self) -> DataFrame:
        """Each request's number of matches before paging."""
        return self._counted.select("request_id", "total")

    def pages(self) -> DataFrame:
        """One row per advert on each request's page, with its ``position`` among all matches."""
        depth = F.least(F.col("skipped") + F.col("page_size"), "total")
        wanted = self._counted.where(F.col("skipped") < F.col("total")).withColumn(
            "depth", depth
        )
        depths = wanted.groupBy("search").agg(F.max("depth").alias("depth"))
        tasks = self._side_by_side(stage(self._searches.join(depths, "search")))
        leaders = tasks.applyInArrow(
            _top_k_matches, f"search long, value double, {BUSINESS_KEY} string, id long"
        )

        order = [F.asc("search"), F.asc("value"), F.asc(BUSINESS_KEY)]
        lined_up = with_position(stage(leaders), order, "place")
        starts = stage(lined_up.groupBy("search").agg(F.min("place").alias("start")))
        slots = (
            salted_join(wanted, starts, ["search"], spread_by=["request_id"])
            .withColumn(
                "position", F.explode(F.sequence(F.col("skipped") + 1, "depth"))
            )
            .withColumn("place", F.col("start") + F.col("position") - 1)
        )
        answers = slots.join(lined_up.select("place", "id"), "place").join(
            self._adverts, "id"
        )
        return answers.select("request_id", "total", "position", *RESULT_COLUMNS)

    @cached_property
    def _counted(self) -> DataFrame:
        """The requests with their totals."""
        counts = self._side_by_side(self._searches).applyInArrow(
            _count_matches_per_search, "search long, found long"
        )
        totals = counts.groupBy("search").agg(F.sum("found").alias("total"))
        searches = stage(
            self._searches.join(totals, "search", "left").fillna({"total": 0})
        )
        once = self._requests.distinct()
        return stage(
            salted_join(once, searches, ["terms"], spread_by=["request_id"]).drop(
                "terms"
            )
        )

    def _side_by_side(self, searches: DataFrame) -> PandasCogroupedOps:
        """Each part of a scope's adverts beside each lane of its searches."""
        searches = searches.select("*", "terms.*").withColumn(
            "scope", F.struct(*LOCATION_COLUMNS)
        )
        numbers = (F.col(name).cast("double") for name in SORT_COLUMNS)
        adverts = _explode_scopes(self._adverts).select(
            "scope", "id", BUSINESS_KEY, *_EQUALITY_FILTERS, *numbers
        )

        def shares(rows: DataFrame, limit: int, name: str) -> DataFrame:
            return rows.groupBy("scope").agg(F.ceil(F.count("*") / limit).alias(name))

        parts = shares(adverts, self._max_part_rows, "part")
        scopes = stage(
            parts.join(shares(searches, self._max_lane_searches, "lane"), "scope")
        )

        def dealt(rows: DataFrame, by: str, one: str, every: str) -> DataFrame:
            sized = salted_join(rows, scopes, ["scope"], spread_by=[by])
            placed = sized.withColumn(one, F.pmod(F.xxhash64(by), one) + 1)
            copied = placed.withColumn(every, F.explode(F.sequence(F.lit(1), every)))
            task = F.struct("scope", "part", "lane").alias("task")
            return copied.select(task, *rows.drop("scope", "terms").columns)

        in_parts = dealt(adverts, "id", one="part", every="lane")
        in_lanes = dealt(searches, "search", one="lane", every="part")
        return in_parts.groupBy("task").cogroup(in_lanes.groupBy("task"))


def _explode_scopes(rows: DataFrame) -> DataFrame:
    """Each row once for each ``scope`` that it is in. The empty text means anywhere."""
    scopes = [
        F.struct(city.alias("city"), zipcode.alias("zipcode"))
        for city in (F.col("city"), F.lit(""))
        for zipcode in (F.col("zipcode"), F.lit(""))
    ]
    return rows.withColumn("scope", F.explode(F.array_distinct(F.array(*scopes))))


def _matches(
    adverts: pa.Table, searches: pa.Table
) -> Iterator[tuple[dict, np.ndarray]]:
    """Each search, with the bitmap of the adverts that pass its filters."""
    ranked = cache(lambda name: RankedColumn(adverts[name]))
    everything = full_bitmap(len(adverts))
    for search in searches.to_pylist():
        passing = (
            ranked(name).between(search[low], search[high])
            for name, low, high in _FILTERS
            if not {search[low], search[high]} <= {None, ""}
        )
        yield search, reduce(np.bitwise_and, passing, everything)


def _count_matches_per_search(adverts: pa.Table, searches: pa.Table) -> pa.Table:
    found = [count(bitmap) for _, bitmap in _matches(adverts, searches)]
    return pa.table(
        {"search": searches["search"], "found": pa.array(found, pa.int64())}
    )


def _top_k_matches(adverts: pa.Table, searches: pa.Table) -> pa.Table:
    """Each search's first ``depth`` matches, with a ``value`` that rises in its order."""
    adverts = adverts.sort_by(BUSINESS_KEY, null_placement="at_start")

    @cache
    def ordering(by: str, direction: str) -> tuple[np.ndarray, RankedColumn]:
        values = adverts[by].fill_null(inf).to_numpy() * (
            1 if direction == "asc" else -1
        )
        return values, RankedColumn(pa.array(values))

    found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    for search, bitmap in _matches(adverts, searches):
        values, ranked = ordering(search["sort_by"], search["sort_dir"])
        rows = ranked.leading(bitmap, search["depth"])
        rows = rows[np.argsort(values[rows], kind="stable")[: search["depth"]]]
        found.append((np.full(len(rows), search["search"]), values[rows], rows))
    owners, values, rows = map(np.concatenate, zip(*found))
    identities = {name: adverts[name].take(rows) for name in (BUSINESS_KEY, "id")}
    return pa.table({"search": owners, "value": values, **identities})
