"""Exactly-once streaming ingestion of CSV deliveries from an inbox directory.

A delivery is a file or a directory of files. The sender signals that it is complete by moving a
one-line ``*.ready`` marker file containing the delivery's name into the inbox.
"""

import logging
import re
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mansard.plans.loading import OnFault
from mansard.plans.publishing import publish_load
from mansard.sources.csv import read_deliveries
from mansard.sources.files import Location
from mansard.sources.store import Store

log = logging.getLogger(__name__)


def resolve_delivery_path(inbox: str, marker_text: str) -> str:
    """Return the delivery path named in a marker file, rejecting paths outside the inbox."""
    name = marker_text.strip()
    if not re.fullmatch(r"\w[\w .=-]*", name):
        raise ValueError(f"not the name of a delivery: {name!r}")
    return f"{inbox}/{name}"


def start_delivery_stream(
    store: Store,
    inbox: str,
    checkpoint_location: str,
    on_fault: OnFault = "reject",
    deliveries_per_load: int = 32,
    interval: str | None = None,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> StreamingQuery:
    """Start a query that loads each delivery in ``inbox`` as one batch, in marker file order.

    The query triggers every ``interval``, such as ``"1 hour"``. Without an interval, it loads the
    available deliveries and stops. A restarted query resumes from ``checkpoint_location``.

    Only marker files are streamed, because each delivery has its own header. Each edition records
    the stream's last micro-batch id, so a micro-batch replayed after a crash is skipped. An
    unreadable delivery fails the query and is retried on restart.
    """

    def process_batch(markers_df: DataFrame, batch_id: int) -> None:
        query_id = markers_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        paths = [
            resolve_delivery_path(inbox, text)
            for *_, text in sorted(markers_df.collect())
        ]
        if not paths or store.loads.latest().progress.get(query_id, -1) >= batch_id:
            return
        deliveries = read_deliveries(store.spark, paths)
        result = publish_load(
            store, deliveries, clock(), on_fault, progress={query_id: batch_id}
        )
        log.info("published edition %d: %s", result.edition.number, result.diagnostics)

    if not Location(store.spark, inbox).exists():
        raise FileNotFoundError(f"no inbox at {inbox}")
    # Use a glob: given the directory itself, Spark would treat a delivery like week=27 as a partition.
    markers_df = (
        store.spark.readStream.option("maxFilesPerTrigger", deliveries_per_load)
        .text(f"{inbox}/*.ready", wholetext=True)
        .select("_metadata.file_modification_time", "_metadata.file_name", "value")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = markers_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint_location).start()
