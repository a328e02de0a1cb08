"""Bitmap indexes for evaluating many range filters on a bounded batch, with 64 rows per word.

Implements the range-encoded bitmaps of Chan and Ioannidis, "Bitmap index design and evaluation"
(1998). The cost of a filter is independent of its bounds and selectivity.
"""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BINS = 128


def count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def full_bitmap(size: int) -> np.ndarray:
    bits = np.arange(-size % 64 + size) < size
    return np.packbits(bits, bitorder="little").view("<u8")


class RankedColumn:
    """A bitmap index on a column, sorted ascending with ties in row order. Nulls are excluded."""

    def __init__(self, values: pa.Array | pa.ChunkedArray):
        self._order = pc.sort_indices(values)[
            : len(values) - values.null_count
        ].to_numpy()
        self._sorted = values.take(self._order).to_numpy(zero_copy_only=False)
        self._bin_size = len(self._order) // _BINS + 64

        # Prefix bitmap i contains the rows of the first i bins.
        bins = np.arange(len(self._order)) // self._bin_size
        shape = len(self._order) // self._bin_size + 2, len(full_bitmap(len(values)))
        self._prefixes = np.zeros(shape, "<u8")
        np.add.at(self._prefixes, (bins + 1, self._order // 64), 1 << self._order % 64)
        np.bitwise_or.accumulate(self._prefixes, out=self._prefixes)

    def between(self, low: object, high: object) -> np.ndarray:
        """Return a bitmap of the rows with values in ``[low, high]``. None means unbounded."""
        start = 0 if low is None else bisect_left(self._sorted, low)
        stop = len(self._sorted) if high is None else bisect_right(self._sorted, high)
        return self._first(stop) & ~self._first(start)

    def leading(self, bitmap: np.ndarray, limit: int) -> np.ndarray:
        """Return indices of the bitmap's ``limit`` lowest-valued rows, plus up to one extra bin."""
        num_bins = bisect_left(
            self._prefixes[:-1], limit, key=lambda mask: count(mask & bitmap)
        )
        matches = bitmap & self._prefixes[num_bins]
        words = np.flatnonzero(matches)
        bits = np.flatnonzero(
            np.unpackbits(matches[words].view(np.uint8), bitorder="little")
        )
        return words[bits // 64] * 64 + bits % 64

    def _first(self, num_rows: int) -> np.ndarray:
        bins = num_rows // self._bin_size
        bitmap = self._prefixes[bins].copy()
        rest = self._order[bins * self._bin_size : num_rows]
        np.add.at(bitmap, rest // 64, 1 << rest % 64)
        return bitmap
