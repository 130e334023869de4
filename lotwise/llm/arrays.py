"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def iter_batch_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield slices that batch consecutive items by offset. Each batch exceeds `batch_size` by less than one item."""
    starts = run_starts(offsets[:-1] // batch_size)
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting plain values is several times faster than argsort, so pack the index into the unused bits.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def group_minima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each item's group. Group IDs must be small non-negative integers."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string column. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Gather byte ranges, which may overlap, into an Arrow binary array."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    gathered = np.empty(offsets[-1], np.uint8)
    for batch in iter_batch_slices(offsets, 1 << 15):
        gathered[offsets[batch.start] : offsets[batch.stop]] = data[
            concat_ranges(starts[batch], lengths[batch])
        ]
    return binary_array(gathered, offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to uint64 values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range."""
    lanes = sliding_uint64_view(data)
    hashes = np.empty(len(starts), np.uint64)
    counts = (ends - starts + 7) // 8
    for batch in iter_batch_slices(lengths_to_offsets(counts), 1 << 15):
        lane_indices = concat_ranges(0, counts[batch])
        offsets = lengths_to_offsets(counts[batch])
        values = lanes[np.repeat(starts[batch], counts[batch]) + 8 * lane_indices]
        values[offsets[1:] - 1] <<= (8 * ((starts[batch] - ends[batch]) % 8)).astype(
            np.uint64
        )
        hashes[batch] = np.add.reduceat(
            mix64(mix64(values) + lane_indices.view(np.uint64)), offsets[:-1]
        )
    return mix64(hashes)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
