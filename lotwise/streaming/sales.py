"""Incrementally updated sales tables that handle late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    trunc,
    try_divide,
)
from pyspark.sql.types import StructType

from lotwise.functions.numeric import finite_or_null, is_finite
from lotwise.operators.missing import all_not_null
from lotwise.plans.domain import (
    ERROR,
    MAX_ABS_LOG_ERROR,
    PARCEL_ID,
    SALE_DATE,
    county_name,
)
from lotwise.plans.value_models import SIMPLE, split_homes
from lotwise.sources.schemas import PROPERTIES, SALES
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table
from lotwise.streaming.runner import FILES_PER_BATCH, Summary, run_stream, read_stream

_LATEST_SALES_SCHEMA = "parcelid long, transactiondate date, n_sales long, n_latest long, n_errors long, error_sum double"
_MONTHLY_TOTALS_SCHEMA = "county_name string, month date, n long, error_sum double, size_sum double, n_extreme long"
_SCORED_SALES_SCHEMA = (
    "parcelid long, transactiondate date, model string, predicted_value double"
)


def stream_latest_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each parcel's total sale count and latest sale date, with the count and mean log error on that date."""
    outputs = OutputFolder(spark, output_dir)
    summary = Summary(
        outputs.table("latest_sales", StructType.fromDDL(_LATEST_SALES_SCHEMA)),
        _merge_parcel_summaries,
    )
    finite_error = finite_or_null(ERROR)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_totals_df = batch_df.groupBy(PARCEL_ID, SALE_DATE).agg(
            count("*").alias("n_sales"),
            count("*").alias("n_latest"),
            count(finite_error).alias("n_errors"),
            F.sum(finite_error).alias("error_sum"),
        )
        summary.add(daily_totals_df, batch_id)

    run_stream(
        _read_valid_sales(spark, data_dir, files_per_batch),
        outputs,
        "latest_sales",
        upsert_batch,
    )
    mean_error = try_divide("error_sum", "n_errors").alias("mean_logerror")
    return summary.read().select(
        PARCEL_ID, SALE_DATE, "n_sales", "n_latest", mean_error
    )


def stream_monthly_county_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the mean log error, mean absolute log error and outlier count per county and sale month."""
    outputs = OutputFolder(spark, output_dir)
    key_cols = ["county_name", "month"]
    summary = Summary.of_totals(
        outputs.table("monthly_errors", StructType.fromDDL(_MONTHLY_TOTALS_SCHEMA)),
        key_cols,
    )
    counties_df = (
        read_table(spark, data_dir, PROPERTIES)
        .select(PARCEL_ID, county_name())
        .where(isnotnull("county_name"))
    )
    agg_exprs = {
        "n": count("*"),
        "error_sum": F.sum(ERROR),
        "size_sum": F.sum(F.abs(ERROR)),
        "n_extreme": count_if(F.abs(ERROR) >= MAX_ABS_LOG_ERROR),
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(PARCEL_ID, trunc(SALE_DATE, "month").alias("month"))
        totals_df = grouped.agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        ).join(counties_df, PARCEL_ID)
        summary.add(totals_df, batch_id)

    run_stream(
        _read_valid_sales(spark, data_dir, files_per_batch).where(is_finite(ERROR)),
        outputs,
        "monthly_errors",
        upsert_batch,
    )
    return summary.read().selectExpr(
        *key_cols,
        "n",
        "error_sum / n AS mean_logerror",
        "size_sum / n AS mean_abs_logerror",
        "n_extreme",
    )


def stream_value_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Store the county model's predicted value for each sale, deduplicated by parcel and sale date.

    The models are trained on the first run and loaded on later runs, so all stored predictions use the same models.
    """
    outputs = OutputFolder(spark, output_dir)
    model_table = outputs.table(SIMPLE.table_name)
    models = (
        model_table.read()
        if model_table.exists()
        else SIMPLE.train_and_save(split_homes(spark, data_dir), outputs)
    )
    predictions_df = SIMPLE.estimate_parcels(
        read_table(spark, data_dir, PROPERTIES), models
    )
    table = outputs.table("scored_sales", StructType.fromDDL(_SCORED_SALES_SCHEMA))

    def score_new_sales(batch_df: DataFrame, batch_id: int) -> None:
        keys_df = batch_df.distinct()
        if table.exists():
            # Stored rows are sorted by date, so the scan skips Parquet pages for other dates.
            # The collected list stays small because it has at most one entry per calendar day.
            dates = [
                row[SALE_DATE]
                for row in batch_df.select(SALE_DATE).distinct().collect()
            ]
            keys_df = keys_df.join(
                table.read().where(col(SALE_DATE).isin(dates)),
                keys_df.columns,
                "left_anti",
            )
        table.append(
            keys_df.join(predictions_df, PARCEL_ID)
            .select(table.schema.names)
            .sortWithinPartitions(SALE_DATE),
            batch_id,
        )
        table.compact(lambda writes: table.read(writes).orderBy(SALE_DATE, PARCEL_ID))

    sales_df = _read_valid_sales(spark, data_dir, files_per_batch).select(
        PARCEL_ID, SALE_DATE
    )
    run_stream(sales_df, outputs, "scored_sales", score_new_sales)
    return table.read()


def _read_valid_sales(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return read_stream(spark, data_dir, SALES, files_per_batch).where(
        all_not_null([PARCEL_ID, SALE_DATE])
    )


def _merge_parcel_summaries(summaries: DataFrame) -> DataFrame:
    """Merge to one row per parcel, summing `n_sales` over all dates and the other totals over the latest date only."""
    daily_cols = ["n_latest", "n_errors", "error_sum"]
    daily_df = summaries.groupBy(PARCEL_ID, SALE_DATE).agg(
        *[F.sum(name).alias(name) for name in ("n_sales", *daily_cols)]
    )
    return daily_df.groupBy(PARCEL_ID).agg(
        F.max(SALE_DATE).alias(SALE_DATE),
        F.sum("n_sales").alias("n_sales"),
        *[max_by(name, SALE_DATE).alias(name) for name in daily_cols],
    )
