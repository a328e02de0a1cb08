"""Audit metrics and reports for the cleaning steps."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.operators.statistics import aggregate_per_column
from mansard.session import create_local_df

AUDIT_SCHEMA = "position int, step string, column string, metric string, value string"


class TableShape(NamedTuple):
    rows: int
    columns: int


@dataclass
class Notes:
    """Column-level metrics reported by a step.

    A step that knows its output's missing-value counts may set ``missing_after``. The next step
    receives them as ``missing_before`` and does not need to recompute them.
    """

    missing_before: Mapping[str, int] = field(default_factory=dict)
    missing_after: Mapping[str, int] = field(default_factory=dict)
    facts: list[tuple[str, str, Any]] = field(default_factory=list)
    tallies: list[tuple[DataFrame, str, Mapping[str, Column]]] = field(
        default_factory=list
    )

    def add(self, column: str, metric: str, value: Any) -> None:
        """Record an already computed metric value."""
        self.facts.append((column, metric, value))

    def tally(
        self, df: DataFrame, metric: str, conditions: Mapping[str, Column]
    ) -> None:
        """Register a deferred count of the rows in ``df`` that match each column's condition.

        The count is a separate query that runs only if the audit is read. Accumulators would be
        cheaper, but double-count when tasks are recomputed after an executor is lost.
        """
        self.tallies.append((df, metric, conditions))


@dataclass(frozen=True)
class StepReport:
    name: str
    before: TableShape
    after: TableShape
    notes: Notes

    def __str__(self) -> str:
        return (
            f"{self.name}: rows {self.before.rows} -> {self.after.rows}, "
            f"columns {self.before.columns} -> {self.after.columns}"
        )


def build_audit_table(spark: SparkSession, reports: Sequence[StepReport]) -> DataFrame:
    """Convert the reports to ``AUDIT_SCHEMA`` rows. Table-level metrics have a null ``column``."""
    metric_rows, count_dfs = [], []
    for position, report in enumerate(reports, start=1):
        metric_rows += [
            (position, report.name, column, metric, _format_value(value))
            for column, metric, value in (
                *_get_shape_metrics(report),
                *report.notes.facts,
            )
        ]
        count_dfs += [
            aggregate_per_column(df, conditions, "boolean", value=F.count_if)
            .filter(F.col("value") > 0)
            .select(
                F.lit(position),
                F.lit(report.name),
                "column",
                F.lit(metric),
                F.col("value").cast("string"),
            )
            for df, metric, conditions in report.notes.tallies
        ]
    audit_df = reduce(
        DataFrame.union, count_dfs, create_local_df(spark, metric_rows, AUDIT_SCHEMA)
    )
    return audit_df.orderBy("position", "column", "metric")


def _get_shape_metrics(report: StepReport) -> list[tuple[None, str, int]]:
    metrics = {
        "rows_before": report.before.rows,
        "rows_after": report.after.rows,
        "columns_before": report.before.columns,
        "columns_after": report.after.columns,
    }
    if report.after.rows < report.before.rows:
        metrics["rows_removed"] = report.before.rows - report.after.rows
    return [(None, metric, value) for metric, value in metrics.items()]


def _format_value(value: Any) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)
