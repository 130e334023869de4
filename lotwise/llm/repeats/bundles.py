"""Shuffle large numbers of small rows as compressed bundles.

An anchor is only a few bytes, far less than Spark's per-row overhead, so each task serializes all its rows for a
partition into a single value. The benefit disappears when there are so many partitions that each gets only a row or
two. In that case rows are routed through two or three coarser shuffles, like the passes of a radix sort.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from lotwise.llm.arrays import run_starts, sort_with_indices

BUNDLE_SCHEMA = "part int, rows binary"
MAX_FAN_OUT = 1_024


@dataclass(frozen=True)
class Dealer:
    """Routes rows to the partition in their `to` column. Each pass moves a row to within that pass's stride of it."""

    strides: tuple[int, ...]

    @classmethod
    def among(cls, num_partitions: int) -> "Dealer":
        """Create a `Dealer` with the fewest passes that limit each task to `MAX_FAN_OUT` bundles."""
        num_passes = max(math.ceil(math.log(num_partitions, MAX_FAN_OUT)), 1)
        return cls(
            tuple(
                math.ceil(num_partitions ** (1 / num_passes)) ** power
                for power in reversed(range(num_passes))
            )
        )

    def pack(self, rows: pa.Table, source_partition: int, step: int = 0) -> pa.Table:
        """Serialize the rows of `source_partition` into one `BUNDLE_SCHEMA` row per destination in pass `step`."""
        stride = self.strides[step]
        partition_ids, order = sort_with_indices(
            rows["to"].to_numpy().astype(np.int64) // stride * stride
            + source_partition % stride
        )
        rows, starts = rows.take(order), run_starts(partition_ids)
        return serialize_bundles(
            partition_ids[starts],
            [rows[start:end] for start, end in pairwise([*starts.tolist(), len(rows)])],
        )

    def waves(self, bundles: DataFrame) -> list[DataFrame]:
        """Split packed bundles into batches to shuffle sequentially. All rows for a partition are in the same batch.

        There are two batches per pass, so each batch shuffles about half the total bundle size regardless of the
        number of passes.
        """
        num_batches = 2 * len(self.strides)
        return [
            bundles.where(f"(part div {self.strides[0]}) % {num_batches} = {batch_id}")
            for batch_id in range(num_batches)
        ]

    def deliver(
        self, bundles: DataFrame, schema: pa.Schema, step: int = 1
    ) -> GroupedData:
        """Apply the remaining shuffle passes and group the packed bundles by destination partition."""
        if step == len(self.strides):
            return bundles.groupBy("part")

        def repack(incoming: pa.Table) -> pa.Table:
            return self.pack(
                deserialize_bundles(incoming, schema), incoming["part"][0].as_py(), step
            )

        return self.deliver(
            bundles.groupBy("part").applyInArrow(repack, BUNDLE_SCHEMA),
            schema,
            step + 1,
        )


def serialize_bundles(
    partition_ids: np.ndarray | list[int], tables: list[pa.Table]
) -> pa.Table:
    """Serialize and compress each table into one bundle. Tables must be non-empty."""
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(table.combine_chunks().to_batches()[0].serialize())
        for table in tables
    ]
    return pa.table(
        {
            "part": pa.array(partition_ids, pa.int32()),
            "rows": pa.array(payloads, pa.binary()),
        }
    )


def deserialize_bundles(bundles: pa.Table, schema: pa.Schema) -> pa.Table:
    """Decompress and deserialize bundles into a single table."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = (decompressor.decompress(value) for value in bundles["rows"].to_pylist())
    return pa.Table.from_batches(
        [pa.ipc.read_record_batch(data, schema) for data in payloads], schema
    ).combine_chunks()
