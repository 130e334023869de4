"""Cluster 64-bit fingerprints by Hamming distance, using the pigeonring principle.

See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018). Split the bits into a ring
of m segments. If two fingerprints differ in at most d bits, there is a starting segment from which every chain of l
consecutive segments has at most l * d / m differing bits. The join key covers the first segments of that chain, the
rest are used to filter candidate pairs, and the full distance is computed only for the pairs that pass.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
)

from lotwise.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from lotwise.llm.frames import hash_partition_id, get_num_partitions
from lotwise.operators.joins import lookup_join
from lotwise.session import shuffle_partitions
from lotwise.sources.scratch import materialized, release

BUCKET_ROWS = 1_000

_BITS = 64
_ROWS_PER_TASK = 100_000
# Shuffling a row costs about as much as comparing this many pairs in a task.
_PAIRS_PER_ROW = 100


@dataclass(frozen=True)
class Ring:
    """A ring of `max_distance + 1` bit segments, so that a valid chain starts on an exactly matching segment."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < _BITS // 4:
            raise ValueError(f"The distance must be from 0 to {_BITS // 4 - 1} bits")

    @property
    def segments(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the bit masks for both halves of each segment in a chain."""
        num_halves = 2 * self.segments
        indices = [(2 * start + offset) % num_halves for offset in range(2 * length)]
        return [
            (1 << (i + 1) * _BITS // num_halves) - (1 << i * _BITS // num_halves)
            for i in indices
        ]

    def key_masks(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) pairs such that fingerprints match on some mask if a chain of `length` stays in budget.

        Each mask excludes one combination of half segments in which the budgets allow differing bits.
        """
        exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                num_diffs <= self.budget(half // 2 + 1)
                for num_diffs, half in enumerate(excluded, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    mask
                    for half, mask in enumerate(self.halves(start, length))
                    if half not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in exclusions
        ]

    def cheapest_key_masks(self, num_fingerprints: int) -> list[tuple[int, int]]:
        """Return the lowest-cost masks. Longer chains give more keys and fewer collisions, but the same matches."""

        def estimate_cost(masks: list[tuple[int, int]]) -> float:
            return sum(
                _PAIRS_PER_ROW + num_fingerprints / 2 ** (mask.bit_count() + 1)
                for _, mask in masks
            )

        lengths = range(min(2, self.segments), min(5, self.segments) + 1)
        return min(map(self.key_masks, lengths), key=estimate_cost)

    def close(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs within `max_distance` whose chain from `starts` meets every budget."""
        diff_bits, indices = diff_bits.view(np.uint64), np.arange(len(diff_bits))
        for length in range(2, self.segments):
            chain_masks = np.array(
                [sum(self.halves(start, length)) for start in range(self.segments)],
                np.uint64,
            )
            indices = indices[
                np.bitwise_count(diff_bits[indices] & chain_masks[starts[indices]])
                <= self.budget(length)
            ]
        return indices[np.bitwise_count(diff_bits[indices]) <= self.max_distance]


def hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Map each non-root fingerprint (`node`) to the smallest fingerprint in its connected component (`root`).

    Input `fingerprint` values must be distinct. Tasks return spanning forests rather than all matching pairs. A bucket
    larger than `bucket_rows` is first processed in separate chunks, which connects most of a large near-duplicate
    cluster. Only members outside its largest component are then compared with the other chunks, so no connectivity
    is lost.
    """
    ring = Ring(max_distance)
    num_fingerprints = fingerprints.count()
    masks = ring.cheapest_key_masks(num_fingerprints)
    keys_sql = ", ".join(
        f"struct({start}Y AS start, xxhash64({i}, fingerprint & {np.uint64(mask).view(np.int64)}L) AS bucket)"
        for i, (start, mask) in enumerate(masks)
    )
    entries = fingerprints.selectExpr("fingerprint", f"inline(array({keys_sql}))")
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("size"))

    with materialized(
        bucket_sizes.where(col("size") > bucket_rows)
    ) as oversized_buckets:
        num_chunks = coalesce(ceil(col("size") / bucket_rows), lit(1)).cast("int")
        entries = lookup_join(
            entries, oversized_buckets, ["bucket"], "left", rows_column="size"
        ).withColumn("chunks", num_chunks)
        entries = entries.withColumn(
            "chunk", hash_partition_id(col("chunks"), "bucket", "fingerprint")
        )
        cells = entries.select(
            "fingerprint",
            "start",
            (col("bucket").bitwiseXOR(col("chunk"))).alias("cell"),
        )
        num_partitions = max(
            get_num_partitions(num_fingerprints * len(masks), _ROWS_PER_TASK),
            shuffle_partitions(cells.sparkSession),
        )
        partitioned = cells.withColumn(
            "task", hash_partition_id(num_partitions, "cell")
        )
        components = connected_components(
            partitioned.groupBy("task").applyInArrow(
                lambda table: _link_cells(ring, table), EDGE_SCHEMA
            )
        )
        if oversized_buckets.isEmpty():
            return components
        members = with_component_root(entries.where(isnotnull("size")), components)
        with materialized(members) as members:
            merged_components = connected_components(
                components.unionByName(
                    _link_oversized_buckets(ring, members, bucket_rows)
                )
            )
    release(components)
    return merged_components


def with_component_root(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `fingerprint`. Assumes `df` is not skewed on `fingerprint`."""
    joined = df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _link_cells(ring: Ring, table: pa.Table) -> pa.Table:
    """Compare all pairs of rows within each cell, one row offset at a time, vectorised across cells."""
    table = table.sort_by("cell")
    cells, starts, fingerprints = (
        table[name].to_numpy() for name in ("cell", "start", "fingerprint")
    )
    union_find = UnionFind(fingerprints)
    num_following = (
        np.searchsorted(cells, cells, side="right") - np.arange(len(cells)) - 1
    )
    left = np.arange(len(cells))
    for offset in range(1, num_following.max() + 1):
        left = left[num_following[left] >= offset]
        matches = left[
            ring.close(fingerprints[left] ^ fingerprints[left + offset], starts[left])
        ]
        union_find.link(matches, matches + offset)
    return union_find.links()


def _link_oversized_buckets(
    ring: Ring, members: DataFrame, bucket_rows: int
) -> DataFrame:
    """Find cross-component edges by comparing rows outside a bucket's largest component with its chunks, in tiles."""
    component_sizes = members.groupBy("bucket", "root").agg(count("*").alias("rows"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("rows", "root"))["root"].alias("main"),
        ceil((F.sum("rows") - F.max("rows")) / bucket_rows)
        .cast("int")
        .alias("batches"),
        F.sum("rows").alias("rows"),
    )
    members = lookup_join(
        members, bucket_stats.where(col("batches") > 0), ["bucket"], rows_column="rows"
    )

    def explode_range(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    probes = members.where(col("root") != col("main")).withColumn(
        "batch", hash_partition_id(col("batches"), "fingerprint")
    )
    probes = probes.withColumn("chunk", explode_range("chunks")).withColumn(
        "is_stray", lit(True)
    )
    candidates = members.withColumn("batch", explode_range("batches")).withColumn(
        "is_stray", lit(False)
    )
    tiles = probes.unionByName(candidates).select(
        "bucket", "batch", "chunk", "is_stray", "start", "fingerprint", "root"
    )
    return tiles.groupBy("bucket", "batch", "chunk").applyInArrow(
        lambda tile: _link_tile(ring, tile), EDGE_SCHEMA
    )


def _link_tile(ring: Ring, tile: pa.Table) -> pa.Table:
    is_probe, starts, fingerprints, roots = (
        tile[name].to_numpy() for name in ("is_stray", "start", "fingerprint", "root")
    )
    probe_indices = np.flatnonzero(is_probe)
    candidate_indices = np.flatnonzero(~is_probe)
    left, right = np.nonzero(roots[probe_indices, None] != roots[candidate_indices])
    left = probe_indices[left]
    right = candidate_indices[right]
    matches = ring.close(fingerprints[left] ^ fingerprints[right], starts[left])
    union_find = UnionFind(roots)
    union_find.link(left[matches], right[matches])
    return union_find.links()
