"""Test that streaming results are unaffected by row order, micro-batch boundaries and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotwise.sources.store import MAX_LIVE_WRITES, OutputFolder
from lotwise.streaming.extracts import stream_snapshot_ingest
from lotwise.streaming.sales import (
    stream_latest_sales,
    stream_monthly_county_error,
    stream_value_scoring,
)
from tests.support.compare import assert_same_table
from tests.support.faults import simulate_uncommitted_batch, simulate_incomplete_write


@pytest.fixture
def run_with_stops(spark, awkward, tmp_path):
    """Return a runner that streams shuffled rows in four files, simulating a crash after a write and one mid-write."""

    def run(job, source_table, sink_table):
        input_dir = tmp_path / "in"
        output_dir = tmp_path / "out"
        (input_dir / f"{source_table}.parquet").mkdir(parents=True)
        for static_table in ("properties_2017", "home_values"):
            (input_dir / f"{static_table}.parquet").symlink_to(
                f"{awkward.folder}/{static_table}.parquet"
            )
        rows = pq.read_table(f"{awkward.folder}/{source_table}.parquet")
        indices_by_part = np.array_split(
            np.random.default_rng(0).permutation(rows.num_rows), 4
        )

        def write_parts_and_run(*part_ids):
            for part_id in part_ids:
                path = input_dir / f"{source_table}.parquet" / f"part-{part_id}.parquet"
                pq.write_table(rows.take(indices_by_part[part_id]), path)
                # Set each file's modification time to a year before that of the previous file.
                os.utime(path, (0, 1.5e9 - 3.2e7 * part_id))
            return job(spark, str(input_dir), str(output_dir), files_per_batch=1)

        write_parts_and_run(0, 1)
        simulate_uncommitted_batch(output_dir)
        write_parts_and_run(2)
        simulate_uncommitted_batch(output_dir)
        simulate_incomplete_write(output_dir / sink_table)
        return write_parts_and_run(3), OutputFolder(spark, output_dir)

    return run


def test_latest_sales_recovers_after_restarts(awkward, run_with_stops):
    result_df, outputs = run_with_stops(
        stream_latest_sales, "predictions_2017", "latest_sales"
    )
    assert (
        outputs.table("latest_sales").read().select("parcelid").distinct().count()
        == result_df.count()
    )
    assert_same_table(result_df, awkward.defined("stream_latest_sales"))


def test_monthly_county_error_recovers_after_restarts(awkward, run_with_stops):
    result_df, _ = run_with_stops(
        stream_monthly_county_error, "predictions_2017", "monthly_errors"
    )
    assert_same_table(result_df, awkward.defined("stream_monthly_county_error"))


def test_value_scoring_recovers_after_restarts(awkward, run_with_stops):
    result_df, outputs = run_with_stops(
        stream_value_scoring, "predictions_2017", "scored_sales"
    )
    assert_same_table(result_df, awkward.run(stream_value_scoring).toArrow())
    assert outputs.table("simple_value_models").obsolete_paths() == []


@pytest.mark.parametrize(
    "job, stored",
    [(stream_latest_sales, "latest_sales"), (stream_value_scoring, "scored_sales")],
)
def test_small_batches_do_not_trigger_full_table_rewrite(
    spark, typical, tmp_path, job, stored
):
    input_dir = tmp_path / "predictions_2017.parquet"
    sales = pq.read_table(f"{typical.folder}/predictions_2017.parquet")
    input_dir.mkdir()
    for static_table in ("properties_2017", "home_values"):
        (tmp_path / f"{static_table}.parquet").symlink_to(
            f"{typical.folder}/{static_table}.parquet"
        )
    shuffled_indices = np.random.default_rng(0).permutation(len(sales))
    for part_id, row_indices in enumerate(
        np.split(shuffled_indices, range(len(sales) - 29 * 5, len(sales), 5))
    ):
        pq.write_table(sales.take(row_indices), input_dir / f"part-{part_id}.parquet")
        os.utime(input_dir / f"part-{part_id}.parquet", (0, 1.5e9 + part_id))

    assert_same_table(
        job(spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1),
        typical.run(job).toArrow(),
    )
    writes = OutputFolder(spark, tmp_path / "out").table(stored).current_writes()
    assert len(writes) <= MAX_LIVE_WRITES and (writes[0].batch, writes[-1].batch) == (
        0,
        29,
    )


def test_stream_accepts_empty_source_dir_but_rejects_missing_dir(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_latest_sales(spark, str(tmp_path))
    (tmp_path / "predictions_2017.parquet").mkdir()
    assert stream_latest_sales(spark, str(tmp_path)).collect() == []


def test_stream_rejects_existing_sink_without_checkpoint(spark, small, tmp_path):
    OutputFolder(spark, tmp_path).table("latest_sales").append(spark.range(1), batch=0)
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        small.run(stream_latest_sales, output_dir=tmp_path)
