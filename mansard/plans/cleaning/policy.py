"""Column selections and thresholds for the cleaning steps."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from mansard.functions.columns import (
    ALL_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    NO_COLUMNS,
    ColumnSelector,
    columns_containing,
    columns_named,
)
from mansard.functions.normalize import UNKNOWN_CODE
from mansard.model import CODE_COLUMNS, INTEGERS, LINE_COLUMN, YEAR_RANGE
from mansard.operators.sanity import SPARSE_THRESHOLD


@dataclass(frozen=True)
class CleaningPolicy:
    """Configuration for the cleaning steps. The defaults target the listing feed.

    Columns absent from a table are skipped, so one policy works for feeds with different schemas.
    """

    # Deduplication: the record key, and the ordering that determines the latest observation.
    key: tuple[str, ...] = ("listing_id",)
    recency: tuple[str, ...] = ("change_date", "start_date")
    sequence: str | None = LINE_COLUMN

    # String parsing and type conversion.
    dates: ColumnSelector = DATE_COLUMNS
    date_formats: tuple[str, ...] = ()
    postcodes: ColumnSelector = columns_named("zipcode")
    flags: ColumnSelector = FLAG_COLUMNS
    codes: ColumnSelector = columns_named(*CODE_COLUMNS)
    unknown_code: str | None = UNKNOWN_CODE
    numbers: ColumnSelector = columns_named("price", "area", "site_area")
    areas: ColumnSelector = columns_named("terrace_area")
    integers: ColumnSelector = columns_named(*INTEGERS)

    # Range validation.
    non_negative: ColumnSelector = columns_containing(
        "price", "area", "count", "room", "floor", "year", "terrace"
    )
    ranges: Mapping[str, tuple[float, float]] = field(
        default_factory=lambda: {"build_year": YEAR_RANGE}
    )

    # Columns to drop.
    drop: ColumnSelector = NO_COLUMNS
    sparse_threshold: float = SPARSE_THRESHOLD
    never_drop: ColumnSelector = columns_named("terrace_area", "description_fr")

    # Imputation: columns to fill, and constants to use instead of the median or mode.
    fill: ColumnSelector = ALL_COLUMNS
    never_fill: ColumnSelector = columns_named("description_fr")
    fill_values: Mapping[str, Any] = field(default_factory=dict)

    def may_drop(self, name: str) -> bool:
        return not self._identifies(name) and name not in self.never_drop

    def may_fill(self, name: str) -> bool:
        return (
            not self._identifies(name)
            and name in self.fill
            and name not in self.never_fill
        )

    def _identifies(self, name: str) -> bool:
        return name in self.key or name == self.sequence
