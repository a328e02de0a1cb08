"""Hashed bag-of-words features, as a sparse matrix with a row per text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mansard.llm.arrays import element_indices
from mansard.llm.words import Words, hash_ranges, mix_bits

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS

_STEM_BYTES = 5
_SUFFIX_BYTES = 2
_SHAPE_VALUE = 0.3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], width)


def hash_to_column(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` columns."""
    return (hashes >> (64 - bits)).view(np.int64)


def count_hashes(
    rows: np.ndarray, hashes: np.ndarray, num_rows: int, bits: int
) -> SparseMatrix:
    """Count each row's hashes in each of ``2 ** bits`` columns."""
    flat_indices, counts = np.unique(
        (rows << bits) | hash_to_column(hashes, bits), return_counts=True
    )
    return SparseMatrix(
        num_rows, flat_indices >> bits, flat_indices & (2**bits - 1), counts
    )


def extract_text_features(texts: pa.Array) -> SparseMatrix:
    """Extract words, stems and suffixes, weighted by the square root of their relative frequency.

    Stems group the inflections of a word, and suffixes capture trailing punctuation. Two more
    features encode the distinct word count and the type-token ratio, since no single word
    indicates that a text is very short or repetitive. A text without words has no features.
    """
    words = Words.of(texts)
    text_idx = element_indices(words.counts)[0]
    has_stem = words.lengths > _STEM_BYTES
    suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    stems = hash_ranges(
        words.data, words.starts[has_stem], np.full(has_stem.sum(), _STEM_BYTES)
    )
    suffixes = hash_ranges(
        words.data, words.starts + words.lengths - suffix_lengths, suffix_lengths
    )
    terms = count_hashes(
        np.concatenate([text_idx, text_idx[has_stem], text_idx]),
        np.concatenate([words.hashes, mix_bits(stems, 1), mix_bits(suffixes, 2)]),
        len(texts),
        FEATURE_BITS,
    )
    term_weights = np.sqrt(terms.values / words.counts[terms.rows])

    nonempty_rows = np.flatnonzero(words.counts)
    distinct_word_rows = count_hashes(
        text_idx, words.hashes, len(texts), FEATURE_BITS
    ).rows
    distinct_counts = np.bincount(distinct_word_rows, minlength=len(texts))[
        nonempty_rows
    ]
    ratio_buckets = 10 * distinct_counts // words.counts[nonempty_rows]
    shape_hashes = np.concatenate(
        [mix_bits(np.log2(distinct_counts), 3), mix_bits(ratio_buckets, 4)]
    )
    return SparseMatrix(
        len(texts),
        np.concatenate([terms.rows, nonempty_rows, nonempty_rows]),
        np.concatenate([terms.columns, hash_to_column(shape_hashes, FEATURE_BITS)]),
        np.concatenate(
            [term_weights, np.full(len(shape_hashes), _SHAPE_VALUE)], dtype=np.float32
        ),
    )
