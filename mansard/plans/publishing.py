"""Jobs that update the store atomically: each publishes its full result or nothing."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from mansard.operators.metrics import metrics_patch
from mansard.operators.upsert import cascade_delete, select_adverts_by_keys
from mansard.plans.integrity import (
    find_new_violations,
    check_warehouse_integrity,
    update_violations_after_delete,
    update_violations_after_load,
)
from mansard.plans.loading import OnFault, load
from mansard.scratch import stage, stage_all, staging_scope
from mansard.session import run_concurrently
from mansard.sources.editions import Edition
from mansard.sources.store import METRICS_TABLE, REJECTS_TABLE, VIOLATIONS_TABLE, Store
from mansard.sources.tables import read_table, write_table
from mansard.warehouse import LISTING_TABLES, Warehouse


class IntegrityError(RuntimeError):
    """Raised when a change would introduce new integrity violations."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            f"nothing was published because of new violations: {violations}"
        )
        self.violations = violations


@dataclass(frozen=True)
class LoadResult:
    edition: Edition
    diagnostics: dict[str, int]
    rejects: DataFrame


def publish_load(
    store: Store,
    deliveries: DataFrame,
    load_time: datetime,
    on_fault: OnFault = "abort",
    progress: Mapping[str, int] | None = None,
) -> LoadResult:
    """Load ``deliveries`` and publish the result along with the rejected rows.

    The load is incremental: only changes are written, and only delivered listings are validated.
    """
    base = store.loads.latest()
    draft = store.loads.draft(base, progress)
    with staging_scope():
        job = load(store.warehouse(base), deliveries, load_time, on_fault)
        outcome, affected = job.outcome, job.affected
        report = update_violations_after_load(store.violations(base), affected, outcome)
        run_concurrently(
            store.spark,
            [
                lambda: store.write_load(draft, affected, outcome),
                lambda: write_table(job.rejects, draft.path, REJECTS_TABLE),
                lambda: _record_violations(store, draft, report),
            ],
        )
        diagnostics = dict(job.diagnostics(store.warehouse(draft)).collect())
    _publish_if_valid(store, base, draft)
    rejects = read_table(store.spark, draft.path, REJECTS_TABLE)
    return LoadResult(draft, {**diagnostics, "rejected_rows": rejects.count()}, rejects)


def publish_change(
    store: Store, transform: Callable[[Warehouse], Warehouse]
) -> Edition:
    """Apply ``transform`` to the latest warehouse and publish it if there are no new violations.

    Replaced tables are rewritten in full, and the whole warehouse is validated.
    """
    base = store.loads.latest()
    draft = store.loads.draft(base)
    with staging_scope():
        before = store.warehouse(base)
        after = transform(before)
        store.write_tables(draft, after, after.tables_replaced_since(before))
    _record_violations(store, draft, check_warehouse_integrity(store.warehouse(draft)))
    _publish_if_valid(store, base, draft)
    return draft


def publish_deletion(store: Store, keys: DataFrame, rewrite: bool = False) -> Edition:
    """Delete the listings in ``keys`` and publish the result. Earlier editions still contain them.

    By default this is a soft delete: only the deleted ids are written, and the rows stay on disk,
    hidden from reads, until their table is next rewritten. With ``rewrite``, the tables are
    rewritten immediately, so no file in the new edition contains the deleted rows.
    """
    if rewrite:
        return publish_change(store, lambda warehouse: cascade_delete(warehouse, keys))
    base = store.loads.latest()
    draft = store.loads.draft(base)
    with staging_scope():
        matched = select_adverts_by_keys(store.warehouse(base), keys)
        staged = stage_all(*(matched.tables[name] for name in LISTING_TABLES))
        deleted = replace(matched, **dict(zip(LISTING_TABLES, staged)))
        store.write_deletion(draft, deleted)
        report = update_violations_after_delete(
            store.violations(base), deleted, store.warehouse(draft)
        )
        _record_violations(store, draft, report)
    _publish_if_valid(store, base, draft)
    return draft


def publish_import(store: Store, warehouse: Warehouse) -> Edition:
    """Initialize an empty store from existing tables, recording but allowing any violations."""
    base = store.loads.latest()
    if base.number:
        raise FileExistsError(f"the store already holds a warehouse: {base.path}")
    draft = store.loads.draft(base)
    store.write_tables(draft, warehouse, list(warehouse.tables))
    _record_violations(store, draft, check_warehouse_integrity(store.warehouse(draft)))
    store.loads.publish(draft)
    return draft


def publish_metrics(store: Store, new_metrics: DataFrame) -> Edition:
    """Upsert daily metrics by date and publish the result."""
    draft = store.reports.draft(store.reports.latest())
    with staging_scope():
        store.reports.amend(draft, METRICS_TABLE, metrics_patch(stage(new_metrics)))
    store.reports.publish(draft)
    return draft


def _record_violations(store: Store, draft: Edition, report: DataFrame) -> None:
    store.loads.replace(draft, VIOLATIONS_TABLE, report.repartition(1))


def _publish_if_valid(store: Store, base: Edition, draft: Edition) -> None:
    new_violations = find_new_violations(
        store.violations(base), store.violations(draft)
    ).collect()
    if new_violations:
        raise IntegrityError(
            {f"{table}.{rule}": count for table, rule, count in new_violations}
        )
    store.loads.publish(draft)
