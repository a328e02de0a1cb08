"""Exact substring deduplication: keep only the first occurrence of each passage in a corpus.

Suffixes that start with the same ``min_length`` bytes are adjacent in a suffix array, so a run of
large values in the LCP array is a set of equal windows. That index is built column by column (see
``bwt``), which takes one step per symbol of the longest string and is only practical for short
strings:

1. Split texts into short overlapping strings around anchors (see ``anchors``). A string whose
   anchor occurs once in the corpus cannot contain a repeat, and is not indexed.
2. Deduplicate the strings, keeping the earliest, and partition those that still share an anchor
   into bounded-size collections by anchor. Equal windows thus always land in the same collection.
3. Extend each collection's BWT and LCP array by one symbol per string at each step. Between
   multi-step passes they are staged in the shared directory, written and read sequentially.
4. Keep the earliest window in each run of equal windows and remove the rest.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.llm.anchors import MAX_WINDOW, RANKED_BYTES, AnchoredSegments, cut
from mansard.llm.arrays import to_binary_array, to_list_array, run_starts, true_runs
from mansard.llm.blocks import Blocks
from mansard.llm.counts import BlockCounts, repeated_key_counts
from mansard.llm.suffix_index import first_occurrences
from mansard.llm.words import concat_text_bytes
from mansard.operators.skew import salted_join
from mansard.scratch import stage, stage_result

# Anchors above this limit are skewed. Their strings are resegmented with longer, more selective
# anchors.
MAX_STRINGS_PER_ANCHOR = 2048

_STRINGS_SCHEMA = "doc_id long, start long, anchor long, string binary"
_RESEGMENT_BATCH_ROWS = 2048


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    *,
    steps_per_pass: int = 50,
    max_strings_per_anchor: int = MAX_STRINGS_PER_ANCHOR,
) -> DataFrame:
    """Remove each byte covered by a window of ``min_length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document.
    Windows may overlap, never span documents, and are matched against the original input rather
    than the remaining text. The result is exact and does not depend on the two tuning arguments.

    Returns, per document, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``stop``) and the ``kept`` bytes. A span boundary can split a multibyte character; use
    ``make_valid_utf8`` to convert ``kept`` to text.

    Null text is treated as empty, and long texts are searched in full. Rows with a null ID are
    dropped and rows with the same ID count once, as in ``Blocks``. Other columns are ignored, and
    empty input gives an empty result.
    """
    if not 2 * RANKED_BYTES <= min_length <= MAX_WINDOW:
        raise ValueError(
            f"min_length must lie between {2 * RANKED_BYTES} and {MAX_WINDOW}"
        )
    blocks = Blocks.of(docs)
    mark = partial(
        _mark_repeat_ranges, blocks, min_length, steps_per_pass, max_strings_per_anchor
    )
    return blocks.map_with(
        blocks.addressed(stage_result(mark)),
        partial(_remove_marked_windows, window=min_length),
        "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary",
    )


def _mark_repeat_ranges(
    blocks: Blocks, window: int, steps_per_pass: int, limit: int
) -> DataFrame:
    """Return window start ranges (``doc_id, start, stop``) whose ``sign`` sums to 1 at repeats.

    A window is a repeat if it is in a duplicate document or an indexed string and is not a first
    occurrence.
    """
    duplicate_ids = stage(_find_duplicate_doc_ids(blocks.docs))
    candidates = stage(
        _find_shared_anchor_strings(blocks.without(duplicate_ids), window)
    )

    is_string = F.col("string").isNotNull()
    strings = _split_skewed_anchors(candidates.filter(is_string), window, limit)
    first_ranges = first_occurrences(strings, window, steps_per_pass).withColumn(
        "sign", F.lit(-1)
    )

    indexed_ranges = candidates.filter(~is_string).select("doc_id", "start", "stop")
    full_doc_ranges = duplicate_ids.select(
        "doc_id", F.lit(0).alias("start"), F.lit(2**31).alias("stop")
    )
    return (
        indexed_ranges.union(full_doc_ranges)
        .withColumn("sign", F.lit(1))
        .unionByName(first_ranges)
    )


def _find_duplicate_doc_ids(docs: DataFrame) -> DataFrame:
    """Return the IDs of documents that exactly duplicate a document with a smaller ID."""
    digests = docs.select("doc_id", F.sha2("text", 256).alias("digest")).groupBy(
        "doc_id"
    )
    digests = digests.agg(
        F.min("digest").alias("digest"), F.max("digest").alias("other")
    )
    # IDs with multiple distinct texts are handled by the suffix index instead.
    digests = stage(digests.filter(F.col("digest") == F.col("other")).drop("other"))
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    joined_df = salted_join(digests, originals, ["digest"], spread_by=["doc_id"])
    return joined_df.filter(F.col("doc_id") > F.col("original")).select("doc_id")


def _find_shared_anchor_strings(blocks: Blocks, window: int) -> DataFrame:
    """Return the strings whose anchor occurs more than once.

    Rows with a ``stop`` instead of a ``string`` hold the window start ranges those strings cover.
    """
    segment_texts = partial(cut, window=window, anchor_length=window // 2)

    def select_candidates(docs: pa.RecordBatch, counts: pa.Table) -> pa.Table:
        segments = segment_texts(docs["text"])
        selected = np.flatnonzero(
            BlockCounts.read(segments.anchor, counts).of(segments.anchor)
        )
        doc_ids = docs["doc_id"].to_numpy()

        runs = run_starts(selected - np.arange(len(selected)), segments.text[selected])
        starts = segments.start_in_text[selected[runs]]
        stops = starts + np.add.reduceat(segments.windows[selected], runs)
        run_doc_ids = doc_ids[segments.text[selected[runs]]]
        ranges = pa.table({"doc_id": run_doc_ids, "start": starts, "stop": stops})
        distinct = _distinct_strings(
            segments, selected, doc_ids, np.zeros_like(doc_ids), window
        )
        return pa.concat_tables([distinct, ranges], promote_options="default")

    anchor_counts = repeated_key_counts(
        blocks, lambda texts: segment_texts(texts).anchor
    )
    return blocks.map_with(
        anchor_counts, select_candidates, f"{_STRINGS_SCHEMA}, stop long"
    )


def _split_skewed_anchors(strings: DataFrame, window: int, limit: int) -> DataFrame:
    """Deduplicate strings, keeping the earliest, and split anchors with over ``limit`` strings.

    The longest anchor is the window itself, which only equal strings share.
    """
    unskewed_dfs = []
    for anchor_length in (window * 3 // 4, window):
        strings = stage(_deduplicate_strings(strings))
        skewed_anchors = stage(
            strings.groupBy("anchor").count().filter(F.col("count") > limit)
        )
        if skewed_anchors.isEmpty():
            break
        join_skewed = partial(
            salted_join,
            strings,
            skewed_anchors,
            ["anchor"],
            spread_by=["doc_id", "start"],
        )
        unskewed_dfs.append(join_skewed("left_anti"))
        resegment = partial(_resegment, window=window, anchor_length=anchor_length)
        strings = join_skewed("left_semi").mapInArrow(resegment, _STRINGS_SCHEMA)
    else:
        strings = _deduplicate_strings(strings)
    return reduce(DataFrame.unionByName, unskewed_dfs, strings)


def _deduplicate_strings(strings: DataFrame) -> DataFrame:
    earliest = F.min(F.struct("doc_id", "start")).alias("place")
    return (
        strings.groupBy("anchor", "string")
        .agg(earliest)
        .select("place.*", "anchor", "string")
    )


def _resegment(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        for offset in range(0, len(batch), _RESEGMENT_BATCH_ROWS):
            rows = batch.slice(offset, _RESEGMENT_BATCH_ROWS)
            segments = cut(rows["string"], window, anchor_length)
            doc_ids = rows["doc_id"].to_numpy()
            starts = rows["start"].to_numpy()
            indices = np.arange(len(segments.anchor))
            yield from _distinct_strings(
                segments, indices, doc_ids, starts, window
            ).to_batches()


def _distinct_strings(
    segments: AnchoredSegments,
    selected: np.ndarray,
    doc_ids: np.ndarray,
    text_starts: np.ndarray,
    window: int,
) -> pa.Table:
    """Return the first occurrence of each selected string, with its document ID and offset."""
    starts = segments.start_in_data[selected]
    stops = starts + segments.windows[selected] + window - 1
    first_index_by_string: dict[bytes, int] = {}
    for index, start, stop in zip(selected, starts, stops):
        first_index_by_string.setdefault(segments.data[start:stop], index)
    first_indices = np.fromiter(first_index_by_string.values(), np.int64)
    text_indices = segments.text[first_indices]
    return pa.table(
        {
            "doc_id": doc_ids[text_indices],
            "start": text_starts[text_indices] + segments.start_in_text[first_indices],
            "anchor": segments.anchor[first_indices].view(np.int64),
            "string": pa.array(first_index_by_string.keys(), pa.binary()),
        }
    )


def _remove_marked_windows(
    docs: pa.RecordBatch, marks: pa.Table, window: int
) -> pa.Table:
    """Remove each window whose start is covered by marked ranges with signs summing to 1."""
    data, offsets = concat_text_bytes(docs["text"])
    size, lengths = offsets[-1], np.diff(offsets)
    doc_idx = pc.index_in(marks["doc_id"], docs["doc_id"]).to_numpy()
    stops = np.minimum(
        marks["stop"].to_numpy(), np.maximum(lengths[doc_idx] - window + 1, 0)
    )
    starts = offsets[doc_idx] + marks["start"].to_numpy()
    is_repeat = _coverage_mask(
        size, starts, offsets[doc_idx] + stops, marks["sign"].to_numpy()
    )
    starts, stops = true_runs(is_repeat)

    # Merge overlapping or adjacent windows into spans, without crossing document boundaries.
    stops = stops + window - 1
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > stops[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    doc_idx = doc_idx[is_span_start]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]

    spans = pa.record_batch(
        {"start": starts - offsets[doc_idx], "stop": stops - offsets[doc_idx]}
    )
    kept_lengths = lengths - np.bincount(doc_idx, stops - starts, len(docs)).astype(
        np.int64
    )
    kept_bytes = np.frombuffer(data, np.uint8, size)[
        ~_coverage_mask(size, starts, stops)
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": lengths,
            "spans": to_list_array(
                spans.to_struct_array(), np.bincount(doc_idx, minlength=len(docs))
            ),
            "kept": to_binary_array(kept_bytes, kept_lengths),
        }
    )


def _coverage_mask(
    size: int, starts: np.ndarray, stops: np.ndarray, signs: np.ndarray | int = 1
) -> np.ndarray:
    """Return a mask of the positions where the signs of the covering ranges sum to more than 0."""
    deltas = np.zeros(size + 1, np.int8)
    np.add.at(deltas, starts, np.int8(signs))
    np.subtract.at(deltas, stops, np.int8(signs))
    return np.cumsum(deltas[:size], dtype=np.int8) > 0
