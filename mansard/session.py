"""Spark session configuration and job submission helpers."""

import re
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Feed timestamps have no offset, and daily metrics roll over at midnight UTC.
TIME_ZONE_CONF = {"spark.sql.session.timeZone": "UTC"}

TUNING_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which makes parsing three times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Static configs, which must be set before the session starts.
STARTUP_CONF = {
    # Recording each expression's Python call site makes wide plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "mansard") -> SparkSession.Builder:
    """Return a session builder with the time zone, tuning and startup configs the jobs expect."""
    return SparkSession.builder.appName(app_name).config(
        map=TIME_ZONE_CONF | TUNING_CONF | STARTUP_CONF
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Set a running session's time zone to UTC and apply any tuning configs not already set."""
    missing_conf = {
        key: value
        for key, value in TUNING_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (TIME_ZONE_CONF | missing_conf).items():
        spark.conf.set(key, value)
    return spark


def get_cli_session(app_name: str = "mansard") -> SparkSession:
    """Get or create the CLI session. ``spark-submit --conf`` overrides ``TUNING_CONF``."""
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONF).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config such as ``10m`` or ``134217728b`` in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows.

    Going through Arrow embeds the rows in the plan, so the optimizer knows their size and no
    Python worker is started to read them.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
