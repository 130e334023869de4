"""Streaming ingestion of CSV extract lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from lotwise.operators.missing import null_count
from lotwise.plans.extracts import loaded_rows, parse_extract_lines, rejected_lines
from lotwise.sources.csv_lines import LOADED, REJECTED, SKIPPED
from lotwise.sources.schemas import ACQUIRED_SCHEMA, EXTRACT_LINES
from lotwise.sources.scratch import materialized
from lotwise.sources.store import OutputFolder
from lotwise.streaming.runner import FILES_PER_BATCH, Summary, run_stream, read_stream

_LOAD_REPORT_SCHEMA = "file_name string, n_lines long, n_skipped long, n_rejected long, n_loaded long, n_null_values long"


def stream_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append valid lines to a typed table, quarantine rejected lines, and maintain a load report per extract file."""
    outputs = OutputFolder(spark, output_dir)
    report = Summary.of_totals(
        outputs.table("ingest_report", StructType.fromDDL(_LOAD_REPORT_SCHEMA)),
        ["file_name"],
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(parse_extract_lines(batch_df)) as parsed_df:
            outputs.table("ingested_rows").append(loaded_rows(parsed_df), batch_id)
            outputs.table("ingest_quarantine").append(
                rejected_lines(parsed_df), batch_id
            )
            report.add(_aggregate_by_file(parsed_df), batch_id)

    run_stream(
        read_stream(spark, data_dir, EXTRACT_LINES, files_per_batch),
        outputs,
        "ingest_report",
        ingest_batch,
    )
    return report.read()


def _aggregate_by_file(parsed_df: DataFrame) -> DataFrame:
    loaded_null_count = when(
        col("status") == LOADED, null_count(ACQUIRED_SCHEMA.names)
    ).otherwise(0)
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *[
            count_if(col("status") == status).alias(f"n_{status}")
            for status in (SKIPPED, REJECTED, LOADED)
        ],
        F.sum(loaded_null_count).alias("n_null_values"),
    )
