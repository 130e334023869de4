"""Suffix arrays, and longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT).

The LCP construction follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013), but stops early at a maximum prefix length.
"""

import numpy as np

from lotwise.llm.arrays import concat_ranges, sort_with_indices

_SYMBOL_BITS = 9
_INITIAL_DEPTH = 5


def burrows_wheeler(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and BWT of a byte array. Symbols are byte values plus one, ending in a zero sentinel."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = _build_suffix_array(symbols)
    return suffix_array, symbols[suffix_array - 1]


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in sorted order, capped at `limit`.

    Suffixes with the same prefix form an interval of rows. Extending the intervals for all prefixes of one length
    backwards by a symbol gives the intervals for the next length. If no shorter prefix has already set it, the LCP of
    the row just past an extended interval is exactly the previous length. Only those intervals are extended again, so
    LCP values are produced in increasing order and the search can stop at `limit`.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_same_symbol = bwt[symbol_order[1:]] == bwt[symbol_order[:-1]]
    prev_occurrence = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    ).astype(np.int32)[lf_mapping]
    next_occurrence = np.append(
        np.where(is_same_symbol, symbol_order[1:], size), size
    ).astype(np.int32)[lf_mapping]

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(limit):
        # LF-mapping a symbol's first and last occurrence in an interval gives the bounds of the extended interval.
        widths = high - low
        rows = concat_ranges(low, widths)
        first_rows = rows.compress(prev_occurrence.take(rows) < np.repeat(low, widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= np.repeat(high, widths))
        low = np.sort(lf_mapping.take(first_rows))
        high = np.sort(lf_mapping.take(last_rows)) + 1
        is_new = lcp.take(high) == limit
        low = low.compress(is_new)
        high = high.compress(is_new)
        lcp[high] = length
    return lcp[:-1]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_INITIAL_DEPTH, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    slots = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(tied):
        keys, order = sort_with_indices(keys)
        suffix_array[slots] = tied = tied.take(order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = np.maximum.accumulate(slots * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied.take(still_tied)
        slots = slots.take(still_tied)
        keys = rank.take(tied) * size + rank.take(tied + depth)
        depth *= 2
    return suffix_array
