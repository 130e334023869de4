"""Substring deduplication using suffix array intervals.

A suffix array over the whole corpus does not fit on one machine. Identical strings share a minimizer (the half-length
substring with the smallest hash), so the text can be sharded by minimizer without missing matches. Each shard builds
Burrows-Wheeler transforms of its excerpts and expands their intervals up to the minimum length. Suffixes that remain
in the same interval share a prefix of that length.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnotnull,
    length,
    substring,
    when,
)

from lotwise.llm import arrays
from lotwise.llm.frames import to_working_frame, restore_columns
from lotwise.llm.repeats.burrows_wheeler import burrows_wheeler, build_lcp_array
from lotwise.llm.repeats.matcher import MAX_WINDOWS, Anchors, TextBatch
from lotwise.llm.repeats.search import (
    BLOCK_BYTES,
    COMMON_ANCHOR_THRESHOLD,
    transform_span_gaps,
    with_repeated_spans,
)
from lotwise.llm.text import let, utf8

# Hash in chunks of this size so the arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    common_anchor: int = COMMON_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds `kept_bytes`, `removed_spans` (half-open, zero-based byte ranges), `n_removed` and `kept_text`, which also
    drops partially removed characters. Texts without duplicates, including null, empty and short texts, are unchanged;
    a null text has no bytes. Texts are never truncated, and matches are found in the original input, before removal.

    Duplicates within a text or between rows with the same id are ignored. Rows with a null id are left unchanged and
    do not affect other rows. `block_bytes` and `common_anchor` only limit per-task memory.
    Empty input returns no rows. Output columns overwrite input columns of the same name; all others are preserved.
    """
    if min_length < 2:
        raise ValueError("A repeat has at least two bytes")
    working_df = to_working_frame(
        docs, doc_id=col(id_column).cast("long"), text=text_column
    )
    spans_df = with_repeated_spans(
        working_df, SuffixIntervals(min_length), block_bytes, common_anchor
    )

    def remove_spans(data: Column, whole_characters: bool) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _find_char_boundary(data, start, step=1)
                end = _find_char_boundary(data, end, step=-1)
            return substring(data, start + 1, end - start).cast("string")

        return array_join(
            transform_span_gaps(col("spans"), length(data), extract_segment), ""
        )

    kept_bytes = let(
        utf8("text"), lambda data: remove_spans(data, whole_characters=False)
    ).cast("binary")
    kept_text = when(
        isnotnull("text"),
        let(utf8("text"), lambda data: remove_spans(data, whole_characters=True)),
    )
    return restore_columns(
        spans_df,
        docs,
        "n_removed",
        removed_spans=col("spans"),
        kept_bytes=kept_bytes,
        kept_text=kept_text,
    )


def _find_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest offset in the direction of `step` that is not a UTF-8 continuation byte."""
    candidates = [offset + step * distance for distance in range(4)]
    return coalesce(
        *(
            when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ),
        offset
    )


@dataclass(frozen=True)
class SuffixIntervals:
    """Matches byte windows using the intervals of a Burrows-Wheeler transform."""

    window: int
    batch_bytes: int = 1 << 16

    def texts(self, column: arrays.ArrowColumn) -> TextBatch:
        """Convert an Arrow text column to a batch of bytes."""
        return TextBatch(*arrays.get_bytes_and_offsets(column))

    def anchors(self, texts: TextBatch) -> Anchors:
        """Return one anchor per run of windows that are in the same text and share a minimizer."""
        run_starts, hashes = self._minimizers(texts.data)
        window_ends = np.maximum(
            texts.offsets[1:] - self.window + 1, texts.offsets[:-1]
        )
        bounds = np.sort(np.concatenate([run_starts, texts.offsets, window_ends]))
        starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        ends = bounds[1:][bounds[:-1] < bounds[1:]]
        is_within_text = starts < window_ends[texts.text_at(starts)]
        starts = starts[is_within_text]
        ends = ends[is_within_text]

        anchor_counts = -(-(ends - starts) // MAX_WINDOWS)
        anchor_starts = np.repeat(
            starts, anchor_counts
        ) + MAX_WINDOWS * arrays.concat_ranges(0, anchor_counts)
        window_counts = np.minimum(
            np.repeat(ends, anchor_counts) - anchor_starts, MAX_WINDOWS
        ).astype(np.int8)
        hashes = hashes[np.searchsorted(run_starts, anchor_starts, side="right") - 1]
        return Anchors(
            arrays.mix64(hashes),
            anchor_starts,
            window_counts,
            np.zeros_like(window_counts),
            np.ones(len(anchor_starts), bool),
        )

    def repeated(
        self, excerpts: TextBatch, leads: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Flag windows that also occur under a smaller document id, grouping suffixes by LCP of at least `window`."""
        suffix_array, bwt = burrows_wheeler(excerpts.data)
        interval_ids = np.empty(len(suffix_array), np.int64)
        interval_ids[suffix_array] = np.cumsum(
            build_lcp_array(bwt, self.window) < self.window
        )
        window_counts = np.diff(excerpts.offsets) - self.window + 1
        window_doc_ids = np.repeat(doc_ids, window_counts)
        return (
            arrays.group_minima(
                interval_ids[
                    arrays.concat_ranges(excerpts.offsets[:-1], window_counts)
                ],
                window_doc_ids,
            )
            < window_doc_ids
        )

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the minimizer changes and the new minimizer hash at each."""
        positions = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.window + 1, _CHUNK_BYTES):
            min_hashes = self._smallest_hashes(
                data[start : start + _CHUNK_BYTES + self.window - 1]
            )
            run_starts = arrays.run_starts(min_hashes)
            positions.append(run_starts + start)
            hashes.append(min_hashes[run_starts])
        positions = np.concatenate(positions)
        hashes = np.concatenate(hashes)
        run_starts = arrays.run_starts(hashes)
        return positions[run_starts], hashes[run_starts]

    def _smallest_hashes(self, data: np.ndarray) -> np.ndarray:
        minimizer_length = (self.window + 1) // 2
        num_hashes = len(data) - minimizer_length + 1
        lanes = arrays.mix64(
            arrays.sliding_uint64_view(data)
            << np.uint64(8 * max(8 - minimizer_length, 0))
        )
        hashes = np.zeros(num_hashes, np.uint64)
        for offset in [
            *range(0, minimizer_length - 8, 8),
            max(minimizer_length - 8, 0),
        ]:
            hashes += lanes[offset : offset + num_hashes]
            hashes *= arrays.GOLDEN_RATIO_64
        width = 1
        target_width = self.window - minimizer_length + 1
        while width < target_width:
            step = min(width, target_width - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        return hashes
