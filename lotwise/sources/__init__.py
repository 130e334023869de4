"""I/O for Parquet, CSV, SQL databases, stored outputs and scratch space."""
