"""Generic DataFrame operators with no parcel-specific logic. Most accept `by` to process all groups in one pass."""
