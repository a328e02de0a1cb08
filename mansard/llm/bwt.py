"""Build the Burrows-Wheeler transform and LCP array of a string collection, column by column.

Uses the construction of Bauer, Cox and Rosone ("Lightweight algorithms for constructing and
inverting the BWT of string collections", 2013) with the LCP computation of Cox, Garofalo, Rosone
and Sciortino ("Lightweight LCP construction for very large collections of strings", 2016). Strings
are right-aligned. Each step inserts the next longer suffix of every string in one sequential merge,
at ranks derived from symbol counts. Suffixes are never compared directly.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PartialIndex:
    """An index of all suffixes up to some length, sorted with ties broken by string index.

    ``bwt`` holds the symbol before each suffix, and ``lcp`` the length of its longest common prefix
    with the previous suffix. ``newest`` holds the rank of each string's longest suffix so far,
    whose ``bwt`` entry is filled in when the next column is inserted.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    newest: np.ndarray

    @classmethod
    def of_empty_suffixes(cls, num_strings: int, width: int) -> "PartialIndex":
        """Create the initial index for ``num_strings`` strings of ``width`` bytes."""
        lcp = np.zeros(num_strings, np.min_scalar_type(width))
        return cls(np.zeros(num_strings, np.uint8), lcp, np.arange(num_strings))

    def insert(self, column: np.ndarray) -> "PartialIndex":
        """Return a new index with one symbol from ``column`` prepended to each string."""
        num_strings = len(self.newest)
        num_suffixes = len(self.bwt)
        bwt = self.bwt.copy()
        bwt[self.newest] = column

        # Suffixes with the same first symbol are ordered by their tails, so a counting sort of the
        # BWT gives each suffix's new rank and the tail ranks of its predecessor and successor.
        tail_ranks = np.argsort(bwt, kind="stable")
        ranks = _invert_permutation(tail_ranks)[self.newest]
        prev_tails = tail_ranks[np.maximum(ranks - 1, 0)]
        next_tails = tail_ranks[np.minimum(ranks + 1, num_suffixes - 1)]
        prev_lcp, next_lcp = self._common_prefixes(
            np.where(bwt[prev_tails] == column, prev_tails, self.newest),
            np.where(bwt[next_tails] == column, next_tails, self.newest),
        )

        new_ranks = ranks.astype(np.int64) + num_strings
        is_existing = np.ones(num_suffixes + num_strings, bool)
        is_existing[new_ranks] = False
        merged_bwt = np.zeros(len(is_existing), np.uint8)
        merged_lcp = np.zeros(len(is_existing) + 1, self.lcp.dtype)
        merged_bwt[is_existing] = bwt
        merged_lcp[:-1][is_existing] = self.lcp
        merged_lcp[new_ranks + 1] = next_lcp
        merged_lcp[new_ranks] = prev_lcp
        return PartialIndex(merged_bwt, merged_lcp[:-1], new_ranks)

    def suffix_ranks(self) -> np.ndarray:
        """Return the rank of the suffix at each (string, position) by following the LF mapping."""
        num_strings = len(self.newest)
        symbols = self.bwt.astype(np.uint16)
        symbols[self.newest] = 256
        lf_mapping = (
            _invert_permutation(np.argsort(symbols, kind="stable")) + num_strings
        )
        ranks = [np.arange(num_strings)]
        for _ in range(len(self.bwt) // num_strings - 1):
            ranks.append(lf_mapping[ranks[-1]])
        return np.stack(ranks[:0:-1], axis=1)

    def _common_prefixes(
        self, prev_tails: np.ndarray, next_tails: np.ndarray
    ) -> np.ndarray:
        """Return each new suffix's LCP with its predecessor and successor, given their tail ranks.

        The LCP is 1 for the first symbol plus the minimum LCP between the tails. For a neighbour
        with a different first symbol, pass the suffix's own tail rank, which gives an LCP of 0.
        """
        # Descending order keeps reduceat from scanning the gaps between consecutive suffixes' ranges.
        descending_order = np.argsort(self.newest)[::-1]
        bounds = (
            np.stack([prev_tails, self.newest, next_tails], axis=1)[descending_order]
            + 1
        )
        min_lcp = np.empty((len(descending_order), 3), self.lcp.dtype)
        padded_lcp = np.append(self.lcp, self.lcp[:1])
        min_lcp[descending_order] = np.minimum.reduceat(
            padded_lcp, bounds.ravel()
        ).reshape(-1, 3)
        return (min_lcp.T[:2] + 1) * [
            prev_tails != self.newest,
            next_tails != self.newest,
        ]


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation), dtype=np.int32)
    return inverse
