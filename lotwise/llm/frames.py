"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from lotwise.functions.columns import ColumnOrName, as_column
from lotwise.operators.skew import SALT_COLUMN, HotKeys
from lotwise.sources.scratch import materialize

ROWS_PER_SLICE = 50_000


def to_working_frame(df: DataFrame, /, **inputs: ColumnOrName) -> DataFrame:
    """Alias the columns of `df` to avoid collisions with working columns, then append the named `inputs`."""
    return df.select("*", *map(as_column, inputs.values())).toDF(
        *get_passthrough_names(df), *inputs
    )


def get_passthrough_names(df: DataFrame) -> list[str]:
    """Return the aliases that `to_working_frame` assigns to the columns of `df`."""
    return [f"carried_{index}" for index in range(len(df.columns))]


def restore_columns(
    working_df: DataFrame, df: DataFrame, /, *names: str, **expressions: Column
) -> DataFrame:
    """Undo `to_working_frame(df)` and add the given `working_df` columns, replacing input columns of the same name."""
    new_columns = {**{name: col(name) for name in names}, **expressions}
    columns = [
        (
            (name.lower(), new_columns.pop(name.lower()))
            if name.lower() in new_columns
            else (name, col(alias))
        )
        for name, alias in zip(df.columns, get_passthrough_names(df))
    ]
    output_names, output_columns = zip(*columns, *new_columns.items())
    return working_df.select(*output_columns).toDF(*output_names)


def content_hash(df: DataFrame) -> Column:
    """Hash all passthrough columns of `df` for use as a final sort tiebreaker."""
    return xxhash64(to_json(struct(*get_passthrough_names(df))))


def salt_ties(df: DataFrame, tiebreaker: str) -> DataFrame:
    """Salt hot keys in the `tiebreaker` hash column to spread large groups of identical rows across tasks."""
    hot_keys = HotKeys.of(df, [tiebreaker])
    return (
        hot_keys.spread(df)
        .withColumn(tiebreaker, col(tiebreaker).bitwiseXOR(col(SALT_COLUMN)))
        .drop(SALT_COLUMN)
        if hot_keys
        else df
    )


def get_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions (at least one) needed for an average size of at most `partition_size`."""
    return max(1, -(-(total_size or 0) // partition_size))


def hash_partition_id(num_partitions: int | Column, *keys: ColumnOrName) -> Column:
    """Return a zero-based partition ID from the hash of `keys`."""
    return pmod(xxhash64(*keys), lit(num_partitions)).cast("int")


def with_row_index(
    df: DataFrame,
    name: str,
    group_key: str,
    order_by: Sequence[ColumnOrName],
    row_count: int,
) -> DataFrame:
    """Add a contiguous zero-based row index per group. `row_count` is the size of `df`; `group_key` must be non-null.

    Each group is hash-partitioned into slices on `order_by`. Each slice is numbered independently and offset by the
    row count of the preceding slices, so no task sorts an entire group.
    """
    sliced_df = df.withColumn(
        "slice",
        hash_partition_id(get_num_partitions(row_count, ROWS_PER_SLICE), *order_by),
    )
    sizes_df = sliced_df.groupBy(group_key, "slice").agg(count("*").alias("slice_rows"))
    slice_offset = F.sum("slice_rows").over(
        Window.partitionBy(group_key).orderBy("slice")
    ) - col("slice_rows")
    offsets_df = materialize(sizes_df.withColumn("slice_start", slice_offset))
    local_index = (
        row_number().over(Window.partitionBy(group_key, "slice").orderBy(*order_by)) - 1
    )
    # Use a sort-merge join: the offsets table grows with the input, and the row-number window reuses the shuffle.
    joined_df = sliced_df.join(offsets_df.hint("merge"), [group_key, "slice"])
    return joined_df.select(*df.columns, (col("slice_start") + local_index).alias(name))
