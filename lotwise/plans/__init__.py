"""Batch jobs.

Each job is a function that takes `(spark, data_dir, ...)` and returns a DataFrame. `data_dir` contains the input
tables as `<name>.parquet`. Two optional arguments are common:

- `output_dir` is where the job writes its output tables. It defaults to scratch space.
- `stage_dir` persists the acquired and cleaned tables between jobs, so jobs that share it run cleaning only once.
"""
