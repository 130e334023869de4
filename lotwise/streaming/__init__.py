"""Incremental jobs built on Structured Streaming.

Each job processes the new files in its input table, updates its output tables, and returns.
Rerunning a job with the same `output_dir` resumes from its checkpoint, even if it was interrupted mid-batch.
"""
