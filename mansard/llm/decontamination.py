"""Benchmark decontamination: fuzzy matching of test items against training documents.

An item that allows k errors is split into k + 1 segments. No edit affects two segments, so any match
within k errors contains at least one segment exactly. These candidates are found by hash lookup,
and only the text around them is verified, with the bit-parallel edit distance of Myers, "A fast
bit-vector algorithm for approximate string matching based on dynamic programming" (1999).

Edit distance is measured in words, ignoring letter case, punctuation and line breaks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.llm.arrays import (
    element_indices,
    chunk_batches,
    sizes_to_offsets,
    run_starts,
)
from mansard.llm.features import hash_to_column
from mansard.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words
from mansard.scratch import stage

# Executors hold the segment index for about this many bytes of the benchmark at a time.
BENCHMARK_BYTES_PER_PASS = 32 << 20

_FILTER_BITS = 22
_MAX_HITS_PER_BATCH = 1 << 20


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_percent: int = 20,
    min_words: int = 5,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return every match between a document and an item of ``benchmark`` (``item_id, text``).

    An item matches if its word-level edit distance to some passage of the document is at most
    ``error_percent`` of the item's word count. The result has ``doc_id``, ``item_id``, the minimum
    edit distance as ``errors``, and ``item_words``. Han and kana characters each count as a word.

    Items with fewer than ``min_words`` words, including null ones, are skipped because they would
    match by chance. A document that is null or has no words matches nothing, and long documents are
    not truncated. Rows that share an id produce one result, and other columns are ignored. The
    documents are never shuffled: they are scanned once per ``bytes_per_pass`` of the benchmark.
    """
    if not 0 <= error_percent < 100 or min_words < 1:
        raise ValueError(
            "errors must lie between 0 and 99 percent, and an item needs a word"
        )
    items = stage(benchmark.select(F.col("item_id").cast("long"), "text").distinct())
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_passes = max(ceil(total_bytes / bytes_per_pass), 1)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def run_pass(pass_idx: int) -> DataFrame:
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        )
        index = _SegmentIndex(
            pass_items.dropna(subset="text").toArrow(), error_percent, min_words
        )
        schema = "doc_id long, item_id long, errors long, item_words long"
        return stage(texts.mapInArrow(index.search, schema))

    matches = reduce(DataFrame.union, map(run_pass, range(num_passes))).groupBy(
        "doc_id", "item_id"
    )
    best_match = F.min(F.struct("errors", "item_words")).alias("best")
    return matches.agg(best_match).select("doc_id", "item_id", "best.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the ``closest_item`` with its ``errors`` per row.

    Rows with the same id, including a null id, are evaluated as one group.
    """
    matches = find_benchmark_matches(docs, benchmark, **options).groupBy(
        F.col("doc_id").alias("id")
    )
    matches = matches.agg(
        F.count("*").alias("n"), F.min(F.struct("errors", "item_id")).alias("best")
    )
    return (
        docs.select("doc_id")
        .join(matches, F.col("doc_id").eqNullSafe(F.col("id")), "left")
        .select(
            "doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            F.col("best.item_id").alias("closest_item"),
            "best.errors",
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that match a benchmark item.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    contaminated = stage(
        find_benchmark_matches(docs, benchmark, **options).select("doc_id").distinct()
    )
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def substring_edit_distance(pattern: Sequence, text: Iterable) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    Two bit vectors encode a column of the distance matrix: its positive and negative vertical deltas.
    """
    symbol_masks: dict[object, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1

    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words, stripping punctuation in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return Words.of(normalized, WHITE_SPACE_AND_PUNCTUATION)


class _SegmentIndex:
    """An index from segment hash to the segment's benchmark item and end position."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = _tokenize(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes
        self.lengths = words.counts
        self.offsets = sizes_to_offsets(self.lengths)
        self.budgets = self.lengths * error_percent // 100

        segment_counts = np.where(self.lengths >= min_words, self.budgets + 1, 0)
        item_idx, segment_idx = element_indices(segment_counts)
        starts, stops = (
            (segment_idx + step) * self.lengths[item_idx] // segment_counts[item_idx]
            for step in (0, 1)
        )
        self.piece_sizes = np.unique(stops - starts).tolist()
        hashes = np.empty(len(item_idx), np.uint64)
        for size in self.piece_sizes:
            mask = stops - starts == size
            hashes[mask] = words.ngrams(size)[
                self.offsets[item_idx[mask]] + stops[mask] - 1
            ]

        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = item_idx[order]
        self.stops = stops[order]
        self.occupied = np.zeros(1 << _FILTER_BITS, bool)
        self.occupied[hash_to_column(hashes, _FILTER_BITS)] = True

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in chunk_batches(batches):
            matches = np.array(list(self._matches(docs["text"])), np.int64)
            text_idx, item_idx, errors = matches.reshape(-1, 3).T
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(text_idx),
                    "item_id": self.item_ids.take(item_idx),
                    "errors": errors,
                    "item_words": self.lengths[item_idx],
                }
            )

    def _matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and edit distance of each verified match."""
        words = _tokenize(texts)
        offsets = sizes_to_offsets(words.counts)
        for ends, segment_idx in self._hits(words):
            text_idx = np.searchsorted(offsets, ends) - 1
            item_idx = self.items[segment_idx]
            item_starts = ends - self.stops[segment_idx]
            starts = np.maximum(item_starts - self.budgets[item_idx], offsets[text_idx])
            stops = np.minimum(
                item_starts + self.lengths[item_idx] + self.budgets[item_idx],
                offsets[text_idx + 1],
            )
            for text_idx, item_idx, start, stop in _merge_overlapping_ranges(
                text_idx, item_idx, starts, stops
            ):
                pattern = self.words[
                    self.offsets[item_idx] : self.offsets[item_idx + 1]
                ]
                errors = substring_edit_distance(
                    pattern.tolist(), words.hashes[start:stop].tolist()
                )
                if errors <= self.budgets[item_idx]:
                    yield text_idx, item_idx, errors

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end word positions and segment indices of hash hits, in bounded batches."""
        for size in self.piece_sizes:
            ngrams = words.ngrams(size)
            candidates = np.flatnonzero(
                self.occupied[hash_to_column(ngrams, _FILTER_BITS)]
            )
            first_segment = np.searchsorted(self.hashes, ngrams[candidates])
            counts = (
                np.searchsorted(self.hashes, ngrams[candidates], side="right")
                - first_segment
            )
            split_points = run_starts(
                sizes_to_offsets(counts)[:-1] // _MAX_HITS_PER_BATCH
            )[1:]
            for batch in np.split(np.arange(len(candidates)), split_points):
                hit_idx, segment_offset = element_indices(counts[batch])
                yield candidates[batch][hit_idx] + 1, first_segment[batch][
                    hit_idx
                ] + segment_offset


def _merge_overlapping_ranges(*columns: np.ndarray) -> list[list[int]]:
    """Merge overlapping ranges per text and item into ``[text_idx, item_idx, start, stop]`` rows."""
    merged: list[list[int]] = []
    for text_idx, item_idx, start, stop in np.unique(
        np.stack(columns, axis=1), axis=0
    ).tolist():
        if merged and merged[-1][:2] == [text_idx, item_idx] and start <= merged[-1][3]:
            merged[-1][3] = stop
        else:
            merged.append([text_idx, item_idx, start, stop])
    return merged
