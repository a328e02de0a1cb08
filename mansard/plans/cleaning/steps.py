"""Built-in cleaning steps and the decorator for defining custom ones.

A step is a function that takes a DataFrame, the policy and the step's audit metrics::

    @step(Effect.CELLS)
    def upper_case_cities(df, policy, notes):
        return df.withColumn("city", F.upper("city"))
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from mansard.functions.columns import column, columns_named, rewrite
from mansard.operators import dedup, headers, normalize, sanity
from mansard.operators.impute import apply_imputations, compute_imputations
from mansard.operators.statistics import count_missing_values
from mansard.plans.cleaning.audit import Notes
from mansard.plans.cleaning.policy import CleaningPolicy

StepFunction = Callable[[DataFrame, CleaningPolicy, Notes], DataFrame]


class Effect(Enum):
    """How a step affects a table, which determines where intermediate results are materialized."""

    # Transforms each row independently.
    CELLS = auto()
    # Keeps every row, but first scans the table for statistics.
    STATISTICS = auto()
    # Removes rows, and is cheap to recompute for a subset of columns.
    FILTER = auto()
    # May add or remove rows.
    ROWS = auto()


@dataclass(frozen=True)
class Step:
    name: str
    function: StepFunction
    effect: Effect = Effect.ROWS

    def __call__(
        self,
        df: DataFrame,
        policy: CleaningPolicy | None = None,
        notes: Notes | None = None,
    ) -> DataFrame:
        """Run the step, annotating any exception with the step name."""
        notes = notes or Notes()
        try:
            result = self.function(df, policy or CleaningPolicy(), notes)
        except Exception as error:
            error.add_note(f"in cleaning step {self.name}")
            raise
        if not isinstance(result, DataFrame):
            raise TypeError(f"cleaning step {self.name} did not return a DataFrame")
        return result


def step(effect: Effect) -> Callable[[StepFunction], Step]:
    """Create a ``Step`` named after the decorated function."""
    return lambda function: Step(function.__name__, function, effect)


@step(Effect.CELLS)
def trim_headers(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Strip whitespace from column names."""
    return headers.trim_headers(df)


@step(Effect.CELLS)
def null_non_finite(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Replace NaN and infinite values with null. Only needed for input that is already typed."""
    return sanity.null_non_finite(df)


@step(Effect.FILTER)
def drop_exact_duplicates(
    df: DataFrame, policy: CleaningPolicy, notes: Notes
) -> DataFrame:
    """Drop exact duplicate rows, keeping the first occurrence."""
    return dedup.drop_exact_duplicates(df, policy.sequence)


@step(Effect.ROWS)
def latest_per_key(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Trim the key columns and keep the latest record for each key."""
    keys = {
        name: dedup.record_key(df, name) for name in columns_named(*policy.key).of(df)
    }
    return dedup.latest_per_key(
        df.withColumns(keys),
        policy.key,
        policy.recency,
        policy.sequence,
        policy.date_formats,
    )


@step(Effect.CELLS)
def convert_types(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Parse dates and normalize postcodes, flags and codes."""
    df = normalize.coerce_timestamps(
        df, policy.dates.of(df, StringType), policy.date_formats
    )
    df = normalize.normalize_postcodes(df, policy.postcodes.of(df))
    df = normalize.normalize_flags(df, policy.flags.of(df))
    return normalize.strip_namespaces(df, policy.codes.of(df), policy.unknown_code)


@step(Effect.CELLS)
def cast_numerics(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Parse numbers, areas with units and integers."""
    df = normalize.normalize_numbers(df, policy.numbers.of(df))
    df = normalize.normalize_areas(df, policy.areas.of(df))
    return normalize.normalize_integers(df, policy.integers.of(df))


@step(Effect.CELLS)
def null_negatives(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Replace negative values with null in columns that must be non-negative."""
    columns = policy.non_negative.of(df, NumericType)
    notes.tally(df, "values_nulled", {name: column(name) < 0 for name in columns})
    return sanity.null_negatives(df, columns)


@step(Effect.CELLS)
def null_out_of_range(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Replace values outside the policy's ranges with null."""
    ranges = {
        name: bounds for name, bounds in policy.ranges.items() if name in df.columns
    }
    out_of_range = {
        name: ~column(name).between(*bounds) for name, bounds in ranges.items()
    }
    notes.tally(df, "values_nulled", out_of_range)
    return sanity.null_out_of_range(df, ranges)


@step(Effect.CELLS)
def drop_named_columns(
    df: DataFrame, policy: CleaningPolicy, notes: Notes
) -> DataFrame:
    """Drop the columns selected by ``policy.drop``, unless they are protected."""
    return _record_dropped_columns(
        df, df.drop(*filter(policy.may_drop, policy.drop.of(df))), notes
    )


@step(Effect.STATISTICS)
def drop_sparse_columns(
    df: DataFrame, policy: CleaningPolicy, notes: Notes
) -> DataFrame:
    """Drop unprotected columns with too many missing values, per ``policy.sparse_threshold``."""
    protected_cols = [name for name in df.columns if not policy.may_drop(name)]
    profiled_cols = [
        name
        for name in df.columns
        if name not in protected_cols or policy.may_fill(name)
    ]
    _, notes.missing_after = counts = count_missing_values(df, profiled_cols)
    pruned_df = sanity.drop_sparse_columns(
        df, policy.sparse_threshold, protected_cols, counts
    )
    return _record_dropped_columns(df, pruned_df, notes)


@step(Effect.STATISTICS)
def impute_medians(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Impute missing numeric values with the column median."""
    return _impute(df, policy, notes, NumericType)


@step(Effect.STATISTICS)
def impute_modes(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Impute missing boolean and string values with the column mode."""
    return _impute(df, policy, notes, BooleanType, StringType)


@step(Effect.CELLS)
def finalize_types(df: DataFrame, policy: CleaningPolicy, notes: Notes) -> DataFrame:
    """Cast flags to boolean and integers to long, regardless of which steps ran before."""
    boolean_cols = policy.flags.of(df, BooleanType)
    integral_cols = policy.integers.of(df, IntegralType)
    raw_flag_cols = [name for name in policy.flags.of(df) if name not in boolean_cols]
    raw_int_cols = [
        name for name in policy.integers.of(df) if name not in integral_cols
    ]
    df = normalize.normalize_integers(
        normalize.normalize_flags(df, raw_flag_cols), raw_int_cols
    )
    return rewrite(df, integral_cols, lambda value: value.cast("long"))


def _record_dropped_columns(
    input_df: DataFrame, output_df: DataFrame, notes: Notes
) -> DataFrame:
    for name in input_df.columns:
        if name not in output_df.columns:
            notes.add(name, "dropped", True)
    return output_df


def _impute(
    df: DataFrame, policy: CleaningPolicy, notes: Notes, *data_types: type[DataType]
) -> DataFrame:
    selector = columns_named(*filter(policy.may_fill, policy.fill.of(df, *data_types)))
    imputations = compute_imputations(
        df,
        medians=selector.of(df, NumericType),
        modes=selector.of(df, BooleanType, StringType),
        fixed=policy.fill_values,
        missing=notes.missing_before,
    )
    notes.missing_after = {**notes.missing_before, **dict.fromkeys(imputations, 0)}
    for name, imputation in imputations.items():
        notes.add(name, "fill_value", imputation.value)
        notes.add(name, "values_filled", imputation.cells)
    return apply_imputations(df, imputations)


# Order matters: deduplicate on raw strings, measure sparsity after invalid values are nulled,
# and compute medians and modes over one row per key.
DEFAULT_STEPS = (
    trim_headers,
    drop_exact_duplicates,
    latest_per_key,
    convert_types,
    cast_numerics,
    null_negatives,
    null_out_of_range,
    drop_named_columns,
    drop_sparse_columns,
    impute_medians,
    impute_modes,
    finalize_types,
)

BUILT_IN_STEPS = {
    built_in.name: built_in for built_in in (*DEFAULT_STEPS, null_non_finite)
}
