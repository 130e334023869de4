"""Key-based upserts and deletes on a stored table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from lotwise.operators.joins import lookup_join
from lotwise.sources.store import MAX_LIVE_WRITES, StoredTable, TableWrite

_DELETED = "_deleted"
_SEQUENCE = "_sequence"


class KeyedTable:
    """A merge-on-read Parquet table where each merge replaces all rows for its keys. Keys must be non-null.

    A merge writes only its changes, and reads resolve each key to the latest write that contains it. When there are
    more than `max_writes` live writes, the small ones are compacted to keep reads cheap.
    """

    def __init__(
        self, table: StoredTable, key: Sequence[str], max_writes: int = MAX_LIVE_WRITES
    ):
        schema = table.schema or table.read().drop(_DELETED).schema
        self.key = list(key)
        self._columns = schema.names
        self._max_writes = max_writes
        self._table = replace(
            table, schema=StructType([*schema, StructField(_DELETED, BooleanType())])
        )

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return self._table.exists()

    def has_batch(self, batch: int) -> bool:
        """Return whether a batch has already been merged. Assumes batch IDs increase monotonically."""
        return self._table.has_batch(batch)

    def read(self) -> DataFrame:
        """Return the current rows, excluding tombstones."""
        return (
            self._overlay(self._table.current_writes())
            .where(isnull(_DELETED))
            .select(self._columns)
        )

    def last_merged(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows for the given distinct `keys`, including tombstones for deleted keys."""
        return self._overlay(self._table.current_writes(), keys).select(self._columns)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically replace all rows for the keys in `upserts` and delete the keys found only in `deletes`.

        `deletes` may include non-key columns. Their values are stored in the tombstones for `last_merged`.
        """
        changes = upserts.select(
            *self._columns, lit(None).cast("boolean").alias(_DELETED)
        )
        if deletes is not None:
            changes = changes.unionByName(
                deletes.withColumn(_DELETED, lit(True)), allowMissingColumns=True
            )
        if self.exists():
            self._table.append(changes, batch)
            self._table.compact(self._overlay, self._max_writes)
        else:
            self._table.replace(changes, batch=batch)

    def _overlay(
        self, writes: Sequence[TableWrite], keys: DataFrame | None = None
    ) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else lookup_join(df, keys, self.key, "left_semi")

        snapshot = filter_by_keys(self._table.read(writes[:1]))
        if len(writes) > 1:
            deltas = [
                self._table.read([write]).withColumn(_SEQUENCE, lit(write.number))
                for write in writes[1:]
            ]
            changes = filter_by_keys(reduce(DataFrame.unionByName, deltas))
            latest_sequences = changes.groupBy(*self.key).agg(
                F.max(_SEQUENCE).alias(_SEQUENCE)
            )
            latest_changes = lookup_join(
                changes, latest_sequences, [*self.key, _SEQUENCE], "left_semi"
            ).drop(_SEQUENCE)
            snapshot = lookup_join(
                snapshot, latest_sequences, self.key, "left_anti"
            ).unionByName(latest_changes)
        return snapshot.select(*self._columns, _DELETED)
