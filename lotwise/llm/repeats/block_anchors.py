"""Deduplication of word sequences using fixed-block anchors.

Each document is indexed as non-overlapping blocks of half a window, so every window contains a complete block. Every
rolling n-gram of the block size probes the index. Each hit is extended word by word to the left and right, and
extensions that reach the window length are merged into maximal exact repeats.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    flatten,
    lit,
    regexp_extract_all,
    size,
    when,
)

from lotwise.llm import arrays
from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.llm.repeats.matcher import MAX_WINDOWS, Anchors, TextBatch
from lotwise.llm.repeats.search import (
    BLOCK_BYTES,
    COMMON_ANCHOR_THRESHOLD,
    transform_span_gaps,
    with_repeated_spans,
)
from lotwise.llm.text import WORD_PATTERN, let

_SPACE = 0x20
_WORD_WITH_SPACING = rf"{WORD_PATTERN}[\x20\x09-\x0D]*"


def remove_repeated_words(
    docs: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    common_anchor: int = COMMON_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Adds `kept_text`, `removed_spans` (half-open, zero-based word offsets) and `n_removed`. Words are split on ASCII
    whitespace, and matching ignores the type and amount of whitespace. Remaining words keep their trailing whitespace.
    Text without repeats is unchanged, including text that is null, empty or shorter than a window. Texts are searched
    without truncation, and windows are matched against the original input, not the deduplicated output.

    A row is never matched against itself or other rows with the same id. Rows with a null id are left unchanged and
    cause no removals elsewhere. `block_bytes` and `common_anchor` only limit memory usage per task.
    Empty input returns no rows. Added columns overwrite input columns of the same name; all others pass through.
    """
    if window < 2:
        raise ValueError("A window has at least two words")
    df = to_working_frame(docs, doc_id=col(id_column).cast("long"), text=text_column)
    spans_df = with_repeated_spans(df, BlockAnchors(window), block_bytes, common_anchor)

    def remove_spans(words: Column) -> Column:
        segments = transform_span_gaps(
            col("spans"),
            size(words),
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return array_join(flatten(segments), "")

    deduplicated_text = let(
        regexp_extract_all("text", lit(_WORD_WITH_SPACING), 0), remove_spans
    )
    kept_text = when(size("spans") > 0, deduplicated_text).otherwise(col("text"))
    return restore_columns(
        spans_df, docs, "n_removed", removed_spans=col("spans"), kept_text=kept_text
    )


@dataclass(frozen=True)
class BlockAnchors:
    """Seed-and-extend matcher for word windows that probes fixed blocks with a rolling hash."""

    window: int
    batch_bytes: int = 1 << 20

    @property
    def block(self) -> int:
        """Block size in words, small enough that every window contains a complete block regardless of alignment."""
        return min((self.window + 1) // 2, MAX_WINDOWS)

    def texts(self, column: arrays.ArrowColumn) -> TextBatch:
        """Tokenize texts into words, normalizing whitespace to exactly one space after each word."""
        data, offsets = arrays.get_bytes_and_offsets(column)
        data = np.insert(data, offsets[1:], _SPACE)
        in_word = ~arrays.is_space(data)
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        data[word_ends], in_word[word_ends] = _SPACE, True
        data = data[in_word]
        word_offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return TextBatch(
            data,
            np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
            word_offsets,
        )

    def anchors(self, texts: TextBatch) -> Anchors:
        """Build an anchor at every word position and mark every `block`-th one as indexed.

        Each anchor covers the windows in which it could be the first complete block.
        """
        lengths = np.diff(texts.offsets)
        probe_counts = np.where(lengths >= self.window, lengths - self.block + 1, 0)
        positions = arrays.concat_ranges(0, probe_counts)
        leads = np.minimum(positions, self.block - 1).astype(np.int8)
        out_of_bounds_counts = np.maximum(
            positions - np.repeat(lengths - self.window, probe_counts), 0
        )
        starts = positions + np.repeat(texts.offsets[:-1], probe_counts)
        window_counts = np.maximum(leads + 1 - out_of_bounds_counts, 0).astype(np.int8)
        anchors = Anchors(
            self._rolling_hashes(texts)[starts],
            starts - leads,
            window_counts,
            leads,
            positions % self.block == 0,
        )
        return anchors.where(window_counts > 0)

    def repeated(
        self, excerpts: TextBatch, leads: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Flag repeated windows. Two hits share a window if they match far enough left and right of their block."""
        word_ids = arrays.factorize(
            arrays.binary_array(excerpts.data, excerpts.unit_offsets)
        ).astype(np.int32)
        starts = (excerpts.offsets[:-1] + leads)[:, None]
        right_extension = _Extension(
            word_ids.take(starts + np.arange(self.window), mode="clip")
        )
        left_extension = _Extension(
            word_ids.take(starts - np.arange(self.block), mode="clip")
        )

        window_counts = np.diff(excerpts.offsets) - self.window + 1
        offsets = arrays.lengths_to_offsets(window_counts)
        is_repeated = np.zeros(offsets[-1], bool)
        for shift in range(self.block):
            hits = np.flatnonzero((leads >= shift) & (leads - shift < window_counts))
            match_keys = (
                left_extension.groups(shift + 1)[hits] * len(leads)
                + right_extension.groups(self.window - shift)[hits]
            )
            min_doc_ids = arrays.group_minima(
                arrays.factorize(match_keys), doc_ids[hits]
            )
            is_repeated[offsets[hits] + leads[hits] - shift] = (
                min_doc_ids < doc_ids[hits]
            )
        return is_repeated

    def _rolling_hashes(self, texts: TextBatch) -> np.ndarray:
        """Compute a polynomial rolling hash of the `block` words starting at each position."""
        word_hashes = arrays.hash_slices(
            texts.data, texts.unit_offsets[:-1], texts.unit_offsets[1:]
        )
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), arrays.GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        block_sums = prefix_sums[self.block :] - prefix_sums[: -self.block]
        inverse = np.uint64(pow(int(arrays.GOLDEN_RATIO_64), -1, 1 << 64))
        return arrays.mix64(block_sums * np.cumprod(np.full(len(block_sums), inverse)))


class _Extension:
    """Longest common extensions of hits in one direction, given one row of words per hit.

    In sorted order, the common prefix length of two rows is the minimum over the adjacent pairs between them. Comparing
    each hit with its neighbour is therefore enough, which avoids an all-pairs comparison.
    """

    def __init__(self, word_ids: np.ndarray):
        self._order = np.argsort(
            word_ids.view(f"V{word_ids.itemsize * word_ids.shape[1]}").ravel()
        )
        word_ids = word_ids[self._order]
        self._reach = np.logical_and.accumulate(
            word_ids[1:] == word_ids[:-1], axis=1
        ).sum(axis=1)

    def groups(self, length: int) -> np.ndarray:
        """Return a group id for each hit, shared by hits whose first `length` words match."""
        group_ids = np.zeros(len(self._order), np.int64)
        group_ids[self._order[1:]] = np.cumsum(self._reach < length)
        return group_ids
