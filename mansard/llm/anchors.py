"""Split texts into short overlapping segments so that identical windows can be grouped.

The *anchor* of a window is its minimizer: the fixed-length substring with the lowest hash
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
Identical windows have identical anchors. Adjacent windows usually share the same anchor position,
in which case they form one segment.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from mansard.llm.arrays import run_starts
from mansard.llm.words import hash_ranges, concat_text_bytes, sliding_int_view

RANKED_BYTES = 4

# Rank and position are packed into 32 bits, so windows are processed in chunks with 16-bit positions.
MAX_WINDOW = 1 << 14
_CHUNK_SIZE = (1 << 16) - MAX_WINDOW
_POSITION_MASK = np.uint32(0xFFFF)
_KNUTH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class AnchoredSegments:
    """Segments that together contain each window of the input texts exactly once, in input order."""

    data: bytes
    text: np.ndarray
    start_in_data: np.ndarray
    start_in_text: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def cut(texts: pa.Array, window: int, anchor_length: int) -> AnchoredSegments:
    """Split the texts wherever the anchor position of the next ``window`` bytes changes."""
    data, offsets = concat_text_bytes(texts)
    lengths = np.diff(offsets)
    windows_per_text = np.maximum(lengths - window + 1, 0)
    run_lengths = np.stack(
        [windows_per_text, lengths - windows_per_text], axis=1
    ).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(lengths)), run_lengths)

    anchor_positions = _minimizer_positions(data, offsets[-1], window, anchor_length)
    anchor_positions[~is_window_start] = -1
    boundaries = run_starts(anchor_positions)
    is_segment = is_window_start[boundaries]
    starts = boundaries[is_segment]
    window_counts = np.diff(boundaries, append=len(anchor_positions))[is_segment]

    anchor_hashes = [
        hash_ranges(data, positions, np.full(len(positions), anchor_length))
        for positions in np.array_split(
            anchor_positions[starts], len(starts) // _CHUNK_SIZE + 1
        )
    ]
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    return AnchoredSegments(
        data,
        text_idx,
        starts,
        starts - offsets[text_idx],
        window_counts,
        np.concatenate(anchor_hashes),
    )


def _minimizer_positions(
    data: bytes, size: int, window: int, anchor_length: int
) -> np.ndarray:
    """Return the anchor's start offset for the window at each position. Ties go to the leftmost."""
    num_candidates = window - anchor_length + 1
    prefixes = sliding_int_view(data, RANKED_BYTES)
    positions = np.zeros(size, np.int32)
    for start in range(0, size - window + 1, _CHUNK_SIZE):
        num_windows = min(_CHUNK_SIZE, size - window + 1 - start)
        ranks = (
            prefixes[start : start + num_windows + num_candidates - 1]
            * _KNUTH_MULTIPLIER
        )
        sliding_min = ranks & ~_POSITION_MASK | np.arange(len(ranks), dtype=np.uint32)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            span += step
        positions[start : start + num_windows] = start + (sliding_min & _POSITION_MASK)
    return positions
