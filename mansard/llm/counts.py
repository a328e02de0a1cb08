"""Hash-partitioned count tables of 64-bit keys, and their join to the keys of each block.

A corpus has about as many n-grams as words, and one Spark row per n-gram costs several times more
than the key itself. Each row here is therefore a *run*: all distinct keys of one block in one hash
partition, packed into a column. Even a hot key that makes up a third of the corpus takes only one
entry per block. As the corpus grows, so does the number of partitions, and runs shrink until a row
holds a single key; there is no per-run work, so the cost per key stays that of a plain relational
plan.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mansard.llm.arrays import to_binary_array, sizes_to_offsets, run_starts
from mansard.llm.blocks import Blocks
from mansard.llm.words import concat_text_bytes
from mansard.scratch import stage

KeyExtractor = Callable[[pa.Array], np.ndarray]

# A run holds ``size`` sorted keys, delta-encoded as ``first`` and ``gaps``, and their ``counts``,
# which sum to ``total``.
_RUN_SCHEMA = "part int, size int, total long, first long, gaps binary, counts binary"
_POWERS_OF_256 = np.array([256**power for power in range(8)], np.uint64)


@dataclass(frozen=True)
class BlockCounts:
    """The sorted keys of one block that appear in the count table, and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, keys: np.ndarray, joined_counts: pa.Table) -> "BlockCounts":
        """Build from all keys of a block and its rows of the ``join_counts`` output."""
        keys = np.sort(keys)
        counts = decode_joined_counts(joined_counts)
        return cls(keys[run_starts(keys)[counts > 0]], counts[counts > 0])

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or 0 if it is missing."""
        return _lookup_counts(keys, self.keys, self.counts)


def build_key_runs(blocks: Blocks, extract_keys: KeyExtractor, parts: int) -> DataFrame:
    """Explode texts into keys, and count them within each ``block``."""

    def count_block_keys(docs: pa.RecordBatch) -> pa.Table:
        keys, counts = np.unique(extract_keys(docs["text"]), return_counts=True)
        return _encode_runs((keys >> 32) * parts >> 32, keys, counts)

    return blocks.map(count_block_keys, _RUN_SCHEMA)


def build_count_table(runs: DataFrame, min_count: int = 1) -> DataFrame:
    """Aggregate to one run per partition, keeping keys that occur at least ``min_count`` times."""

    def sum_counts(group_key: tuple[pa.Scalar], partition_runs: pa.Table) -> pa.Table:
        keys = _decode_keys(partition_runs)
        counts = _unpack(partition_runs, "counts")
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        keys = keys[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
        is_frequent = counts >= min_count
        return _encode_runs(
            np.full(is_frequent.sum(), group_key[0].as_py()),
            keys[is_frequent],
            counts[is_frequent],
        )

    return runs.groupBy("part").applyInArrow(sum_counts, _RUN_SCHEMA)


def join_counts(runs: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join runs to a count table on partition and key, returning the table's ``counts``.

    Counts follow the order of the run's keys, so the keys need not be shuffled back to their block.
    """

    def join_partition(left: pa.Table, right: pa.Table) -> pa.Table:
        counts = _lookup_counts(
            _decode_keys(left), _decode_keys(right), _unpack(right, "counts")
        )
        run_metadata = left.select(["block", "part", "size", "total"])
        return run_metadata.append_column(
            "counts", _pack(counts, left["size"].to_numpy())
        )

    cogrouped = runs.groupBy("part").cogroup(count_table.groupBy("part"))
    return cogrouped.applyInArrow(
        join_partition, "block int, part int, size int, total long, counts binary"
    )


def repeated_key_counts(blocks: Blocks, extract_keys: KeyExtractor) -> DataFrame:
    """Join a corpus to the counts of its own keys that occur at least twice, and stage the result.

    Both sides of ``join_counts`` read the same shuffle.
    """
    runs = build_key_runs(blocks, extract_keys, blocks.count)
    return stage(join_counts(runs, build_count_table(runs, min_count=2)))


def decode_joined_counts(joined_counts: pa.Table) -> np.ndarray:
    """Decode a block's ``join_counts`` rows into one count per distinct key, in key order."""
    return _unpack(joined_counts.sort_by("part"), "counts")


def _lookup_counts(
    query_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(query_keys), np.int64)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, counts[indices], 0)


def _encode_runs(parts: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    starts = run_starts(parts)
    sizes = np.diff(starts, append=len(keys))
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[starts] = 0
    return pa.table(
        {
            "part": parts[starts].astype(np.int32),
            "size": sizes.astype(np.int32),
            "total": np.add.reduceat(counts, starts),
            "first": keys[starts].view(np.int64),
            "gaps": _pack(deltas, sizes),
            "counts": _pack(counts, sizes),
        }
    )


def _decode_keys(runs: pa.Table) -> np.ndarray:
    sizes = runs["size"].to_numpy()
    prefix_sums = _unpack(runs, "gaps").cumsum()
    run_bases = runs["first"].to_numpy() - prefix_sums[sizes_to_offsets(sizes)[:-1]]
    return (prefix_sums + np.repeat(run_bases, sizes)).view(np.uint64)


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each run's values using the smallest byte width that fits its maximum."""
    max_values = np.maximum.reduceat(
        values.view(np.uint64), sizes_to_offsets(sizes)[:-1]
    )
    widths = np.searchsorted(_POWERS_OF_256, max_values, side="right")
    return to_binary_array(
        values.view(np.uint8)[_used_bytes_mask(widths, sizes)], widths * sizes
    )


def _unpack(runs: pa.Table, column: str) -> np.ndarray:
    data, offsets = concat_text_bytes(runs[column].combine_chunks())
    sizes = runs["size"].to_numpy()
    padded = np.zeros(8 * sizes.sum(), np.uint8)
    padded[_used_bytes_mask(np.diff(offsets) // sizes, sizes)] = np.frombuffer(
        data, "u1", offsets[-1]
    )
    return padded.view(np.int64)


def _used_bytes_mask(widths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    masks = (np.arange(8) < widths[:, None]).view(np.uint64)
    return np.repeat(masks, sizes).view(bool)
