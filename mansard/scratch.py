"""Materialize intermediate results on shared storage so that they survive executor loss.

Results are written under ``spark.checkpoint.dir``. The setting is required except in local mode,
which falls back to a temporary directory.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from mansard.session import run_concurrently
from mansard.sources.files import Location


class _StagedTable(Location):
    """A randomly named staging directory created by this run. The library deletes nothing else."""

    def __init__(self, spark: SparkSession):
        self.path = new_staging_path(spark)
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


_active_staged_tables: ContextVar[list[_StagedTable]] = ContextVar("staged_tables")
_staged_table_by_df: WeakKeyDictionary[DataFrame, _StagedTable] = WeakKeyDictionary()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, and set it on the SparkContext if that has none yet."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="mansard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application ID."""
    return f"{ensure_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a small result and truncate its lineage. Use ``stage`` if it can grow large."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it as Parquet and reading it back.

    Unlike a checkpoint, this allows column pruning in later scans and gives the optimizer accurate
    size statistics for choosing broadcast joins.
    """
    table = _StagedTable(df.sparkSession)
    _active_staged_tables.get([]).append(table)
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(table.path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(table.path)
    _staged_table_by_df[staged_df] = table
    return staged_df


def replace_staged(df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    """Stage the result of an iteration, then delete the staged files of ``previous_df``."""
    staged_df = stage(df)
    drop_staged(previous_df)
    return staged_df


def drop_staged(staged_df: DataFrame | None) -> None:
    """Delete the files of a DataFrame returned by ``stage``. It must not be read afterwards."""
    if staged_df is not None:
        _staged_table_by_df.pop(staged_df).remove()


def get_staged_size_bytes(df: DataFrame) -> int | None:
    """Return the size on disk of ``df``, or None if it was not returned by ``stage``."""
    return _staged_table_by_df[df].size() if df in _staged_table_by_df else None


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete all tables staged inside the block on exit.

    DataFrames derived from them must not be used afterwards.
    """
    staged_tables: list[_StagedTable] = []
    token = _active_staged_tables.set(staged_tables)
    try:
        yield
    finally:
        _active_staged_tables.reset(token)
        for table in staged_tables:
            table.remove()


def stage_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Stage a job's result and delete its intermediate staged tables."""
    outer_scope_tables = _active_staged_tables.get([])
    with staging_scope():
        result_df = stage(job())
        outer_scope_tables.append(_active_staged_tables.get().pop())
    return result_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
