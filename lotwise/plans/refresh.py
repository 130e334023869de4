"""Incremental updates to the stored acquired table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lotwise.functions.labels import first_matching_label
from lotwise.operators.missing import all_not_null
from lotwise.plans.acquisition import LAST_DAY, SOURCE_TABLES, build_acquired_table
from lotwise.plans.domain import ERROR, PARCEL_ID, SALE_DATE, STUDY_YEAR
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.schemas import ACQUIRED_SCHEMA, SALES
from lotwise.sources.scratch import materialize, releasing_scratch
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_tables

MID_YEAR = date(STUDY_YEAR, 7, 1)


def refresh_acquired_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_start: date = MID_YEAR,
) -> DataFrame:
    """Upsert sales dated on or after `batch_start` into the stored acquired table and report the changes per parcel.

    If the table does not exist, it is first initialized from the earlier sales. The batch contains all sales in its date
    range and replaces the stored rows for that range, so overlapping or repeated runs are safe. For sales that are
    delivered only once, see `merge_sales`.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    is_before_batch = col(SALE_DATE) < batch_start
    stored = KeyedTable(
        OutputFolder(spark, output_dir).table("acquired_current", ACQUIRED_SCHEMA),
        [PARCEL_ID],
    )
    if not stored.exists():
        stored.merge(build_acquired_table(tables[SALES].where(is_before_batch), tables))
    before = stored.read()
    _upsert_parcels(
        stored,
        tables[SALES].where(~is_before_batch),
        tables,
        still_counts=is_before_batch,
    )
    return build_change_report(before, stored.read())


def merge_sales(
    stored: KeyedTable, sales: DataFrame, tables: Mapping[str, DataFrame], batch: int
) -> None:
    """Upsert a batch of sales with arbitrary dates, so the table matches a full rebuild over all batches so far.

    Batch IDs follow arrival order, and a batch that was already merged is skipped. A sale on a parcel's latest sale date
    is kept alongside the stored ones. A parcel sold after the cutoff stays deleted even if older sales arrive late.
    Only the parcels in the batch are written.
    """
    if not stored.has_batch(batch):
        _upsert_parcels(stored, sales, tables, still_counts=lit(True), batch=batch)


@releasing_scratch()
def _upsert_parcels(
    stored: KeyedTable,
    sales: DataFrame,
    tables: Mapping[str, DataFrame],
    still_counts: Column,
    batch: int | None = None,
) -> None:
    """Recompute and upsert the parcels in `sales`, using the new sales and their stored rows that match `still_counts`.

    A deleted parcel is stored as a tombstone with the date of the sale that deleted it, so it still supersedes older sales.
    """
    sales = sales.where(all_not_null([PARCEL_ID, SALE_DATE])).select(
        PARCEL_ID, ERROR, SALE_DATE
    )
    existing = stored.last_merged(
        materialize(sales.select(PARCEL_ID).distinct())
    ).where(still_counts)
    history = materialize(sales.unionByName(existing.select(sales.columns)))
    tombstones = (
        history.where(col(SALE_DATE) > LAST_DAY)
        .groupBy(PARCEL_ID)
        .agg(F.max(SALE_DATE).alias(SALE_DATE))
    )
    stored.merge(build_acquired_table(history, tables), tombstones, batch)


def build_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per parcel in either snapshot, with its `action` and its old and new sale date and row count."""
    old_date = col("old_date")
    new_date = col("new_date")
    old_rows = before.select(PARCEL_ID, col(SALE_DATE).alias("old_date"))
    new_rows = after.select(PARCEL_ID, col(SALE_DATE).alias("new_date"))
    snapshots = old_rows.unionByName(new_rows, allowMissingColumns=True)
    parcels = snapshots.groupBy(PARCEL_ID).agg(
        F.max(old_date).alias("old_date"),
        F.max(new_date).alias("new_date"),
        count(old_date).alias("old_rows"),
        count(new_date).alias("new_rows"),
    )
    action = first_matching_label(
        [
            (old_date.isNull(), "inserted"),
            (new_date.isNull(), "deleted"),
            (old_date != new_date, "updated"),
        ]
    )
    return parcels.select(
        PARCEL_ID,
        action.otherwise("unchanged").alias("action"),
        old_date,
        new_date,
        "old_rows",
        "new_rows",
    )
