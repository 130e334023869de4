"""Write file streams to stored tables with exactly-once semantics.

Rows can arrive arbitrarily late, so no watermark could safely evict streaming state. State is kept in the stored
tables instead. This also lets each micro-batch be pre-aggregated before a shuffle or join, which avoids skew from hot
keys. Writes are idempotent: Spark replays an unfinished batch with the same batch ID, and a table that has already
committed that ID skips it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources.files import child_path, exists, is_empty_folder
from lotwise.sources.schemas import TABLE_SCHEMAS
from lotwise.sources.store import OutputFolder, StoredTable
from lotwise.sources.tables import read_table

FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a Parquet file stream, using its declared schema."""
    if not is_empty_folder(spark, child_path(data_dir, f"{name}.parquet")):
        # Streaming reads do not validate the schema, so validate the existing files with a batch read.
        read_table(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    # The file source requires a directory or a glob. This glob matches both directory and single-file tables.
    return reader.parquet(child_path(data_dir, f"{{{name}.parquet}}"))


def run_stream(
    stream_df: DataFrame,
    outputs: OutputFolder,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all data that has arrived since the last run with `write_batch`, which maintains the table `name`."""
    checkpoint = child_path(outputs.path, f"_checkpoints/{name}")
    if outputs.table(name).exists() and not exists(outputs.spark, checkpoint):
        raise RuntimeError(
            f"Table {name} has lost its checkpoint {checkpoint}; going on would skip or repeat rows"
        )
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class Summary:
    """A stored table of partial aggregates, which `combine` merges into one row per key.

    Upserts are merge-on-read: each batch appends its rows without reading existing ones, so the cost scales with the
    batch size. Rows with the same key are merged when the table is read or compacted.
    """

    table: StoredTable
    combine: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_totals(cls, table: StoredTable, key_cols: Sequence[str]) -> "Summary":
        """Create a summary that groups by `key_cols` and sums all other columns."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in table.schema.names
            if name not in key_cols
        ]
        return cls(table, lambda df: df.groupBy(*key_cols).agg(*sum_exprs))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, unless the table has already committed `batch_id`."""
        self.table.append(self.combine(batch_df), batch_id)
        self.table.compact(lambda writes: self.combine(self.table.read(writes)))

    def read(self) -> DataFrame:
        """Return the merged summary, with one row per key."""
        writes = self.table.current_writes()
        return (
            self.combine(self.table.read(writes))
            if len(writes) > 1
            else self.table.read(writes)
        )
