"""Run a sequence of cleaning steps."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame

from mansard.plans.cleaning.audit import (
    Notes,
    TableShape,
    StepReport,
    build_audit_table,
)
from mansard.plans.cleaning.policy import CleaningPolicy
from mansard.plans.cleaning.steps import DEFAULT_STEPS, Effect, Step
from mansard.scratch import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    table: DataFrame
    reports: tuple[StepReport, ...]

    def audit(self) -> DataFrame:
        """Return each step's input and output shape and what it removed, nulled, dropped or filled."""
        return build_audit_table(self.table.sparkSession, self.reports)


def clean(
    df: DataFrame,
    policy: CleaningPolicy | None = None,
    steps: Sequence[Step] = DEFAULT_STEPS,
) -> CleaningResult:
    """Run ``steps`` in order, logging timings and the row and column counts before and after each.

    A step that adds or removes rows is materialized together with the row-wise transformations that
    follow it, so the shuffle and parsing run only once despite later counts and statistics scans.
    A filter is not materialized separately if the next group starts with an ``Effect.ROWS`` step.
    Fused steps are timed as one group. The run fails on the first error.
    """
    reports, metrics = [], Notes()
    row_count = df.count()
    groups = _fuse_steps(steps)
    for group, next_group in zip_longest(groups, groups[1:]):
        completed_steps = []
        start_time = time.perf_counter()
        for step in group:
            metrics = Notes(missing_before=metrics.missing_after)
            col_count = len(df.columns)
            df = step(df, policy, metrics)
            completed_steps.append((step.name, col_count, len(df.columns), metrics))

        rows_before = row_count
        if group[0].effect in (Effect.ROWS, Effect.FILTER):
            next_is_staged = (
                next_group is not None and next_group[0].effect is Effect.ROWS
            )
            if not (group[0].effect is Effect.FILTER and next_is_staged):
                df = stage(df)
            row_count = df.count()

        for name, cols_before, col_count, metrics in completed_steps:
            report = StepReport(
                name,
                TableShape(rows_before, cols_before),
                TableShape(row_count, col_count),
                metrics,
            )
            log.info("%s", report)
            reports.append(report)
            rows_before = row_count
        step_names = " + ".join(step.name for step in group)
        log.info("took %.2f s: %s", time.perf_counter() - start_time, step_names)
    return CleaningResult(df, tuple(reports))


def _fuse_steps(steps: Sequence[Step]) -> list[list[Step]]:
    """Group each step with the row-wise (``Effect.CELLS``) steps that directly follow it."""
    groups: list[list[Step]] = []
    for step in steps:
        if groups and step.effect is Effect.CELLS:
            groups[-1].append(step)
        else:
            groups.append([step])
    return groups
