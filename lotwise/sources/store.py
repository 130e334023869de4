"""Versioned output tables with atomic writes.

A stored table is a directory of numbered writes, each a regular Spark output directory:

    clean_properties/000001-full/
    clean_properties/000002-full/

A write is committed once it has a success marker. Readers see only committed writes, starting from the latest full
write, so a rerun replaces the table atomically and an interrupted run leaves the previous version readable. Similarly,
a write named `since<number>` supersedes the writes from that number onward. This module never overwrites or deletes
files; `StoredTable.obsolete_paths` lists the paths that a retention policy can remove.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwise.sources.files import child_path, exists, folder_size_bytes, list_names
from lotwise.sources.formats import PARQUET, SUCCESS_MARKER, FileFormat
from lotwise.sources.scratch import create_scratch_folder
from lotwise.sources.tables import literal_table

MAX_LIVE_WRITES = 8

_WRITE_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|delta|since(?P<since>\d+))(?:-batch(?P<batch>\d+))?"
)


@dataclass(frozen=True)
class TableWrite:
    """One output directory of a table. Supersedes earlier writes from `since` onward and applies on top of the rest."""

    path: str
    number: int
    since: int
    batch: int | None

    @property
    def is_full(self) -> bool:
        """Whether this write supersedes all earlier writes."""
        return self.since == 0


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path`. If `schema` is omitted, it is inferred from the files on read."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    file_format: FileFormat = PARQUET

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return any(self._finished_writes())

    def has_batch(self, batch: int) -> bool:
        """Return whether a streaming micro-batch is already committed. Assumes batch IDs increase monotonically."""
        latest_batch = self._newest_batch()
        return latest_batch is not None and batch <= latest_batch

    def current_writes(self) -> list[TableWrite]:
        """Return the committed writes that make up the current snapshot, oldest first."""
        writes = []
        for write in self._writes():
            if (not writes or write.number < writes[-1].since) and self._is_finished(
                write
            ):
                writes.append(write)
        return writes[::-1]

    def obsolete_paths(self) -> list[str]:
        """Return the paths of superseded and abandoned writes, excluding any that may still be in progress."""
        live_numbers = {write.number for write in self.current_writes()}
        latest = max(live_numbers, default=0)
        return [
            write.path
            for write in self._writes()
            if write.number < latest and write.number not in live_numbers
        ]

    def read(self, writes: Sequence[TableWrite] | None = None) -> DataFrame:
        """Read the current snapshot or the given writes. An unwritten table with a schema reads as empty."""
        writes = self.current_writes() if writes is None else writes
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"No complete table at {self.path}")
            return literal_table(self.spark, [], self.schema)
        df = self.file_format.read(
            self.spark, [write.path for write in writes], self.schema
        )
        in_schema_order = self.schema is None or df.columns == self.schema.names
        return df if in_schema_order else df.select(self.schema.names)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), batch: int | None = None
    ) -> None:
        """Atomically replace the table's contents with `df`."""
        self.file_format.write(df, self._next_path("full", batch), partition_by)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append `df`, skipping the write if the micro-batch is already committed."""
        if batch is None or not self.has_batch(batch):
            self.file_format.write(df, self._next_path("delta", batch))

    def compact(
        self,
        merge_fn: Callable[[Sequence[TableWrite]], DataFrame],
        max_writes: int = MAX_LIVE_WRITES,
    ) -> None:
        """Compact the most recent writes with `merge_fn` when more than `max_writes` writes are live.

        An older write is included only if it is at most twice the combined size of the newer ones. This avoids
        rewriting a large table for small appends: each row is rewritten about once each time the table doubles.
        """
        writes = self.current_writes()
        if len(writes) > max_writes:
            sizes = [folder_size_bytes(self.spark, write.path) for write in writes]
            start = len(writes) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            kind = f"since{writes[start].since:06d}" if start else "full"
            self.file_format.write(
                merge_fn(writes[start:]), self._next_path(kind, self._newest_batch())
            )

    def read_or_build(
        self, build_fn: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Read the table, first building it with `build_fn` if it does not exist or `refresh` is set."""
        if refresh or not self.exists():
            self.replace(build_fn())
        return self.read()

    def _writes(self) -> list[TableWrite]:
        """List all writes, including uncommitted ones, newest first."""
        matches = filter(
            None, map(_WRITE_NAME_PATTERN.fullmatch, list_names(self.spark, self.path))
        )
        writes = [
            TableWrite(
                path=child_path(self.path, match.string),
                number=int(match["number"]),
                since=(
                    0
                    if match["kind"] == "full"
                    else int(match["since"] or match["number"])
                ),
                batch=int(match["batch"]) if match["batch"] else None,
            )
            for match in matches
        ]
        return sorted(writes, key=lambda write: write.number, reverse=True)

    def _finished_writes(self) -> Iterator[TableWrite]:
        return filter(self._is_finished, self._writes())

    def _newest_batch(self) -> int | None:
        return next(
            (
                write.batch
                for write in self._finished_writes()
                if write.batch is not None
            ),
            None,
        )

    def _is_finished(self, write: TableWrite) -> bool:
        return exists(self.spark, child_path(write.path, SUCCESS_MARKER))

    def _next_path(self, kind: str, batch: int | None) -> str:
        next_number = 1 + max((write.number for write in self._writes()), default=0)
        return child_path(
            self.path,
            f"{next_number:06d}-{kind}" + ("" if batch is None else f"-batch{batch}"),
        )


class OutputFolder:
    """The directory for a job's output tables. Defaults to scratch space that lasts for the session."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path) if path else create_scratch_folder(spark)

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
    ) -> StoredTable:
        """Return a handle to the named table in this directory, whether or not it exists yet."""
        return StoredTable(self.spark, child_path(self.path, name), schema, file_format)

    def save(
        self,
        name: str,
        df: DataFrame,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the named table with `df` and read it back."""
        table = self.table(name, df.schema, file_format)
        table.replace(df, partition_by)
        return table.read()
