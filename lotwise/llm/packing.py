"""Pack document pieces into training sequences using sum-of-squares bin packing.

The algorithm follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006): count the open sequences
by remaining capacity (gap), and place each piece so as to minimise the sum of the squared counts. This keeps many
different gap sizes available, so most later pieces find an exact fit.

The paper assumes an unbounded stream, where it can pay to open a sequence just for its gap. A finite corpus would leave
such gaps unfilled, so this version chooses among the open sequences and opens a new one only when a piece fits in none.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from lotwise.llm.frames import (
    to_working_frame,
    content_hash,
    hash_partition_id,
    get_num_partitions,
    restore_columns,
    salt_ties,
)
from lotwise.sources.scratch import materialize

# Bit offset of the lane (partition) number within a sequence id.
_LANE_SHIFT = 32


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    length_column: str = "length",
    pieces_per_lane: int = 25_000,
) -> DataFrame:
    """Pack pieces into sequences of at most `capacity` tokens, adding each piece's `sequence_id` and `offset`.

    Pieces are hash-partitioned into lanes that are packed independently, longest piece first. Every lane has the same
    length distribution, so partitioning costs about one partly filled sequence per lane. Ties are broken by tightest
    fit, and each occurrence of a duplicate row is packed separately. A piece whose length is null, below 1 or above
    `capacity` cannot be packed and gets nulls.
    Empty input returns no rows. Added columns overwrite input columns of the same name; all others pass through.
    """
    length = col(length_column).cast("long")
    working_df = to_working_frame(
        pieces, size=when(length.between(1, capacity), length)
    )
    working_df = materialize(
        working_df.withColumn("tie", content_hash(pieces)), bulky=True
    )
    num_lanes = get_num_partitions(working_df.count(), pieces_per_lane)
    partitioned = (
        salt_ties(working_df, "tie")
        .withColumn("lane", hash_partition_id(num_lanes, "tie"))
        .repartitionById(num_lanes, "lane")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = defaultdict(lambda: SumOfSquaresPacker(capacity))
        for batch in batches:
            sequence_ids, offsets = [], []
            for lane, size in zip(batch["lane"].to_pylist(), batch["size"].to_pylist()):
                sequence_index, offset = (
                    packers[lane].place(size) if size else (None, None)
                )
                sequence_ids.append(
                    lane << _LANE_SHIFT | sequence_index if size else None
                )
                offsets.append(offset)
            batch = batch.append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    schema = StructType(
        [
            *partitioned.schema,
            StructField("sequence_id", LongType()),
            StructField("offset", LongType()),
        ]
    )
    packed = partitioned.sortWithinPartitions(desc("size"), "tie").mapInArrow(
        pack_partition, schema
    )
    return restore_columns(packed, pieces, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its `length`, token `ids`, and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    assigned = packed.where(isnotnull("sequence_id"))
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Bin packer for one lane, with open sequences indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._sequences = 0
        self._with_gap = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)

    def place(self, size: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence index and the piece's offset within it."""
        counts = self._counts
        gaps = np.flatnonzero(counts[size:]) + size
        if len(gaps):
            # The old gap's count decreases, and the new gap's count increases unless the sequence is now full.
            cost_deltas = (
                1
                - 2 * counts[gaps]
                + np.where(gaps > size, 2 * counts[gaps - size] + 1, 0)
            )
            gap = int(gaps[cost_deltas.argmin()])
            sequence_index = self._with_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap = self._capacity
            sequence_index = self._sequences
            self._sequences += 1
        if gap > size:
            self._with_gap[gap - size].append(sequence_index)
            counts[gap - size] += 1
        return sequence_index, self._capacity - gap
