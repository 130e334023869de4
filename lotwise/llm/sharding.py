"""Assign groups of rows to shards with best-fit decreasing bin packing, without splitting groups.

Best-fit decreasing is sequential, but groups of equal size are interchangeable. It therefore runs on a histogram of
group sizes and determines how many groups of each size go to each shard. Spark then indexes the groups within each
size and assigns them according to that plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    length,
    lit,
    pmod,
    struct,
)

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.llm.balanced_tree import BalancedTree
from lotwise.llm.frames import (
    ROWS_PER_SLICE,
    to_working_frame,
    content_hash,
    restore_columns,
    salt_ties,
    with_row_index,
)
from lotwise.operators.joins import lookup_join
from lotwise.sources.scratch import materialize, materialized
from lotwise.sources.tables import literal_table

# Group sizes are rounded up to this many significant bits. This adds less than 0.03% and caps the histogram at
# 213,000 entries for any input.
_SIZE_DIGITS = 13

Histogram = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class ShardAssignment:
    """Assigns the groups of a given `size` with indices in [`low`, `high`) to `shard`."""

    size: int
    low: int
    high: int
    shard: int


def assign_shards(
    rows: DataFrame,
    size: ColumnOrName,
    group: ColumnOrName,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add zero-based `shard` and `slot` (position within the shard) columns, keeping each `group` in one shard.

    Pass either `capacity`, to pack into as few shards as best-fit decreasing allows, or `shards`, to use the smallest
    capacity that fits that many shards, which makes them nearly equal in size. A group larger than the capacity gets
    its own shard. Some shards stay empty if there are few groups.

    Null and negative sizes count as zero, and each group has a size of at least one. Null group keys form one group.
    Hashes break ties between groups of equal size and determine the order within a shard. Each duplicate row counts
    toward the size and gets its own slot. For long group keys, pass a digest instead.
    Empty input returns no rows. Output columns overwrite input columns of the same name; all others are preserved.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    weight = greatest(as_column(size).cast("long"), lit(0))
    working_df = to_working_frame(
        rows, weight=weight, group=struct(as_column(group).alias("value"))
    )
    with materialized(
        working_df.withColumn("tie", content_hash(rows)), bulky=True
    ) as working_df:
        totals_df = working_df.groupBy("group").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("rows")
        )
        with materialized(
            totals_df.select(
                "group", "rows", _round_up_size(col("weight")).alias("size")
            )
        ) as groups_df:
            histogram = sorted(
                map(tuple, groups_df.groupBy("size").count().collect()), reverse=True
            )
            plan = (
                best_fit_decreasing(histogram, capacity)
                if capacity
                else find_min_capacity_packing(histogram, shards)
            )
            with materialized(_apply_shard_plan(groups_df, plan)) as group_shards_df:
                joined_df = lookup_join(
                    salt_ties(working_df, "tie"),
                    group_shards_df,
                    ["group"],
                    rows_column="rows",
                )
                assigned_df = materialize(joined_df.drop("group"), bulky=True)
    return restore_columns(
        with_row_index(assigned_df, "slot", "shard", ["tie"], assigned_df.count()),
        rows,
        "shard",
        "slot",
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new path as Parquet, partitioned by shard and sorted by slot."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardAssignment]:
    """Pack each group into the fullest shard that fits it, given (size, count) pairs in descending size order.

    The best-fit shard for a group remains the best fit for further groups of that size until it runs out of space,
    so they are assigned in one batch.
    """
    open_shards = BalancedTree()
    num_shards = 0
    plan = []
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                capacity,
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            batch_size = min(count - num_assigned, max(free_space // size, 1))
            plan.append(
                ShardAssignment(size, num_assigned, num_assigned + batch_size, shard)
            )
            num_assigned += batch_size
            if free_space > batch_size * size:
                open_shards.add((free_space - batch_size * size, shard))
    return plan


def find_min_capacity_packing(
    histogram: Histogram, shards: int
) -> list[ShardAssignment]:
    """Return the best-fit decreasing plan for the smallest capacity (within 0.01%) that fits in `shards` shards."""

    def try_pack(capacity: int) -> list[ShardAssignment] | None:
        plan = best_fit_decreasing(histogram, capacity)
        return plan if all(assignment.shard < shards for assignment in plan) else None

    lower_bound = _target_shard_size(histogram, shards) - 1
    tolerance = step = lower_bound // 10_000 + 1
    while (plan := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (candidate_plan := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            plan = candidate_plan
    return plan


def _target_shard_size(histogram: Histogram, shards: int) -> int:
    """Return the mean shard size, excluding groups that exceed it and get their own shard."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * shards <= total:
            break
        total = total - size * count
        shards = shards - count
    return max(-(-total // shards), 1)


def _round_up_size(size: Column) -> Column:
    unit = F.pow(lit(2), greatest(length(F.bin(size)) - _SIZE_DIGITS, lit(0))).cast(
        "long"
    )
    return greatest(size + pmod(-size, unit), lit(1))


def _apply_shard_plan(
    groups_df: DataFrame, plan: Sequence[ShardAssignment]
) -> DataFrame:
    """Look up each group's `shard`. Bucketing group indices into pages turns the range join into an equi-join."""
    ranges = [
        (assignment.size, assignment.low, assignment.high, assignment.shard)
        for assignment in plan
    ]
    page_sizes = {}
    for size, low, high, _ in ranges:
        page_sizes[size] = min(max(page_sizes.get(size, 1), high - low), ROWS_PER_SLICE)
    spark = groups_df.sparkSession
    page_sizes_df = literal_table(
        spark, page_sizes.items(), "size long, page_size long"
    )
    assignments_df = literal_table(
        spark, ranges, "size long, low long, high long, shard int"
    ).join(page_sizes_df, "size")
    pages_df = assignments_df.withColumn(
        "page", expr("explode(sequence(low div page_size, (high - 1) div page_size))")
    )

    indexed_df = with_row_index(
        groups_df,
        "number",
        "size",
        ["group"],
        sum(high - low for _, low, high, _ in ranges),
    )
    # Safe to broadcast: there is one row per histogram entry, and the histogram size is bounded.
    bucketed_df = indexed_df.join(broadcast(page_sizes_df), "size").withColumn(
        "page", expr("number div page_size")
    )
    matched_df = bucketed_df.join(pages_df.drop("page_size"), ["size", "page"]).where(
        expr("number >= low AND number < high")
    )
    return matched_df.select("group", "rows", "shard")
