"""Exact substring deduplication: find and remove passages that already occur in an earlier document."""

from lotwise.llm.repeats.block_anchors import remove_repeated_words
from lotwise.llm.repeats.suffix_intervals import remove_repeated_bytes

__all__ = ["remove_repeated_bytes", "remove_repeated_words"]
