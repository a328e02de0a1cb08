"""Build suffix indexes over many collections of short strings and use them to find repeats.

Each row holds one collection: the string columns still to be inserted, and the partial index of
those already inserted. A pass reads these rows sequentially, inserts some columns and rewrites the
rows, so a task holds few collections in memory and losing an executor costs only part of one pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mansard.llm.arrays import element_indices, run_starts
from mansard.llm.bwt import PartialIndex
from mansard.llm.words import concat_text_bytes
from mansard.scratch import replace_staged
from mansard.session import get_shuffle_partitions

# Small enough for a collection's arrays to fit in the CPU cache.
STRINGS_PER_COLLECTION = 2048

_ARRAYS = ("doc_ids", "starts", "lengths", "columns", "bwt", "lcp", "newest")
_COLLECTION = ", ".join(f"{name} binary" for name in _ARRAYS)


def first_occurrences(
    strings: DataFrame, window: int, steps_per_pass: int
) -> DataFrame:
    """Return the start offsets of first-occurrence windows as ``doc_id, start, stop`` ranges.

    ``strings`` has ``doc_id, start, anchor, string``. Each string is between 1 and 1.5 windows
    long. Equal windows must have the same anchor, and each anchor must have few strings.
    """
    if steps_per_pass < 1:
        raise ValueError("a pass needs at least one step")
    width = 2 * window - window // 2
    partitioned_df = strings.repartition(
        get_shuffle_partitions(strings.sparkSession), "anchor"
    )
    df = (
        _flag_unique_anchors(partitioned_df)
        .filter(~F.col("alone"))
        .sortWithinPartitions("anchor")
    )
    read = partial(_build_collections, width=width)
    staged_df = None

    for _ in range((width - 1) // steps_per_pass):
        run_pass = partial(
            _run_pass, read=read, steps=steps_per_pass, write=_Collection.to_row
        )
        df = staged_df = replace_staged(df.mapInArrow(run_pass, _COLLECTION), staged_df)
        read = partial(_deserialize_collections, width=width)

    extract_ranges = partial(_Collection.first_occurrences, window=window)
    run_final_pass = partial(
        _run_pass, read=read, steps=steps_per_pass, write=extract_ranges
    )
    indexed_df = df.mapInArrow(run_final_pass, "doc_id long, start long, stop long")

    ranges = strings.withColumn(
        "stop", F.col("start") + F.length("string") - window + 1
    )
    return indexed_df.union(
        _flag_unique_anchors(ranges).filter("alone").select(indexed_df.columns)
    )


def _flag_unique_anchors(strings: DataFrame) -> DataFrame:
    """Flag strings with a unique anchor, whose windows cannot match any other window."""
    return strings.withColumn(
        "alone", F.count("*").over(Window.partitionBy("anchor")) == 1
    )


@dataclass
class _Collection:
    """Strings in corpus order, left-padded to a fixed width. ``columns`` is in reverse order."""

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    columns: np.ndarray
    index: PartialIndex

    @classmethod
    def of(cls, strings: pa.Table, width: int) -> "_Collection":
        strings = strings.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = concat_text_bytes(strings["string"].combine_chunks())
        lengths = np.diff(offsets)
        padded = np.zeros((len(strings), width), np.uint8)
        padded[np.arange(width, 0, -1) <= lengths[:, None]] = np.frombuffer(
            data, "u1", offsets[-1]
        )
        locations = strings["doc_id"].to_numpy(), strings["start"].to_numpy(), lengths
        index = PartialIndex.of_empty_suffixes(len(strings), width)
        return cls(*locations, padded.T[::-1].copy(), index)

    @classmethod
    def from_row(cls, row: dict[str, bytes], width: int) -> "_Collection":
        dtypes = dict.fromkeys(_ARRAYS, np.int64)
        dtypes |= {
            "columns": np.uint8,
            "bwt": np.uint8,
            "lcp": np.min_scalar_type(width),
        }
        arrays = (np.frombuffer(row[name], dtypes[name]) for name in _ARRAYS)
        *locations, columns, bwt, lcp, newest = arrays
        return cls(
            *locations, columns.reshape(-1, len(newest)), PartialIndex(bwt, lcp, newest)
        )

    def to_row(self) -> pa.RecordBatch:
        arrays = vars(self) | vars(self.index)
        return pa.record_batch({name: [arrays[name].tobytes()] for name in _ARRAYS})

    def advance(self, steps: int) -> None:
        for column in self.columns[:steps]:
            self.index = self.index.insert(column)
        self.columns = self.columns[steps:]

    def first_occurrences(self, window: int) -> pa.RecordBatch:
        run_id_by_rank = np.cumsum(self.index.lcp < window)
        string_idx, offset = element_indices(self.lengths - window + 1)
        ranks = self.index.suffix_ranks()[string_idx, offset - self.lengths[string_idx]]
        # Windows are listed in corpus order, so the first of each run is the earliest.
        first_indices = np.sort(np.unique(run_id_by_rank[ranks], return_index=True)[1])

        boundaries = run_starts(
            string_idx[first_indices], first_indices - np.arange(len(first_indices))
        )
        starts = (self.starts[string_idx] + offset)[first_indices[boundaries]]
        stops = starts + np.diff(boundaries, append=len(first_indices))
        doc_ids = self.doc_ids[string_idx[first_indices[boundaries]]]
        return pa.record_batch({"doc_id": doc_ids, "start": starts, "stop": stops})


def _run_pass(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[_Collection]],
    steps: int,
    write: Callable[[_Collection], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for collection in read(batches):
        collection.advance(steps)
        yield write(collection)


def _build_collections(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[_Collection]:
    """Group strings sorted by anchor into collections, never splitting an anchor across two."""
    pending = None
    for batch in batches:
        incoming = pa.table(batch)
        pending = incoming if pending is None else pa.concat_tables([pending, incoming])
        offset = 0
        for boundary in run_starts(pending["anchor"].to_numpy()).tolist():
            if boundary - offset >= STRINGS_PER_COLLECTION:
                yield _Collection.of(pending[offset:boundary], width)
                offset = boundary
        pending = pending[offset:]
    if pending:
        yield _Collection.of(pending, width)


def _deserialize_collections(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[_Collection]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield _Collection.from_row(row.as_py(), width)
