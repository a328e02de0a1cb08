"""Vectorised word tokenisation and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mansard.llm.arrays import element_indices, sizes_to_offsets, true_runs

WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + punctuation
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_bits(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + np.atleast_1d(seed).astype(np.uint64) * _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, zero-padded for ``hash_ranges``, and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    text_list = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    return (
        pc.binary_join(text_list, pa.scalar(b"", texts.type))[0].as_py()
        + bytes(_LANE_BYTES),
        offsets,
    )


def sliding_int_view(data: bytes, size: int) -> np.ndarray:
    """Return a zero-copy view of the ``size``-byte unsigned integer at every byte offset."""
    return np.ndarray(len(data) - size + 1, f"<u{size}", data, strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range in full, reading eight bytes at a time."""
    lanes = sliding_int_view(data, _LANE_BYTES)
    hashes = mix_bits(
        lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _LANE_BYTES)], lengths
    )

    long_idx = np.flatnonzero(lengths > _LANE_BYTES)
    tail_lane_counts = (lengths[long_idx] - 1) // _LANE_BYTES
    row_idx, lane_idx = element_indices(tail_lane_counts)
    range_idx = long_idx[row_idx]
    offsets = _LANE_BYTES * (lane_idx + 1)
    tail_lanes = (
        lanes[starts[range_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, _LANE_BYTES)]
    )
    tail_hashes = np.add.reduceat(
        mix_bits(tail_lanes, -offsets), sizes_to_offsets(tail_lane_counts)[:-1]
    )
    hashes[long_idx] = mix_bits(hashes[long_idx] + tail_hashes)
    return hashes


@dataclass
class Words:
    """The words of a batch of texts, in order. ``counts`` holds the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITE_SPACE) -> "Words":
        """Lowercase ASCII letters and split on the ASCII ``separators``. Null text has no words."""
        empty, space = pa.array(["", " "], texts.type)
        data, offsets = concat_text_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        is_word_byte = bytes(chr(code) not in separators for code in range(256))
        starts, stops = true_runs(
            np.frombuffer(data.translate(is_word_byte), bool, offsets[-1])
        )
        return cls(
            data.lower(),
            starts,
            stops - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-word n-gram ending at each word.

        N-grams near the start of a text are truncated to the words available.
        """
        first_word_idx = sizes_to_offsets(self.counts)[:-1][self.counts > 0]
        ngram_hashes = self.hashes
        for _ in range(size - 1):
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[first_word_idx] = 0
            ngram_hashes = (prefix_hashes ^ prefix_hashes >> 32) * _GOLDEN + self.hashes
        return ngram_hashes
