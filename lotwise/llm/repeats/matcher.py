"""The interface that matching algorithms implement for the distributed repeat search.

A text is a sequence of units (bytes or words), and a window is a fixed number of consecutive units.
"""

from typing import NamedTuple, Protocol

import numpy as np

from lotwise.llm.arrays import ArrowColumn

# Match results for an excerpt are encoded as a signed 64-bit bitmask, with one bit per window.
MAX_WINDOWS = 63


class TextBatch(NamedTuple):
    """Concatenated texts. `offsets` holds text boundaries in units, and `unit_offsets` unit boundaries in bytes."""

    data: np.ndarray
    offsets: np.ndarray
    unit_offsets: np.ndarray | None = None

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert unit positions to byte offsets in `data`."""
        return positions if self.unit_offsets is None else self.unit_offsets[positions]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each unit position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


class Anchors(NamedTuple):
    """Short substrings identified by `hash`, each covering `windows` consecutive windows starting at unit `first`.

    The text spanned by those windows is the anchor's excerpt, and `lead` is the anchor's offset within it, in units.
    """

    hash: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    indexed: np.ndarray

    def where(self, indexer: np.ndarray) -> "Anchors":
        """Select anchors by boolean mask or index array."""
        return self._make(column[indexer] for column in self)


class Matcher(Protocol):
    """An algorithm for finding windows of `window` units that occur in multiple documents."""

    window: int
    batch_bytes: int

    def texts(self, column: ArrowColumn) -> TextBatch:
        """Tokenize texts into units. Tokenizing an excerpt of the result must produce the same units."""

    def anchors(self, texts: TextBatch) -> Anchors:
        """Return anchors in text order. Any two equal windows must have equal anchors, one of them `indexed`."""

    def repeated(
        self, excerpts: TextBatch, leads: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each window of each excerpt has an exact match in an excerpt with a smaller document id."""
