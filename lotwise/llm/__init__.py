"""Prepare text corpora for language model training: extraction, filtering, deduplication, mixing and packing.

Operators that add columns follow the same contract. Each input row produces one output row, including duplicates.
An added column replaces an input column of the same name, and all other input columns pass through regardless of
name. Empty input produces empty output. Results do not depend on input order or partitioning, except for where
packing and sharding place rows from very large groups of identical rows.

Nothing else in the library imports this package.
"""
