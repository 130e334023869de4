"""Skew-resistant joins for data where a single key holds a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from lotwise.functions.columns import quoted
from lotwise.operators.missing import all_not_null
from lotwise.operators.skew import SALT_COLUMN, HotKeys
from lotwise.sources.scratch import materialize

# Tables up to this size are broadcast even if automatic broadcast joins are disabled for the session.
ALWAYS_BROADCAST_BYTES = 128 * 1024


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def equi_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on same-named columns, keeping one copy of each join key. With `match_nulls`, use null-safe equality."""
    if not match_nulls:
        return df.join(other, list(on), how)
    aliases = {name: f"_key{index}" for index, name in enumerate(on)}
    # Null-safe equality doubles the join key, so use it only for nullable columns.
    operators = {name: "<=>" if df.schema[name].nullable else "=" for name in on}
    condition = expr(
        " AND ".join(
            f"{quoted(name)} {operators[name]} {alias}"
            for name, alias in aliases.items()
        )
    )
    return df.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    rows_column: str | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join to a `lookup` table with at most a few rows per key.

    A small lookup is broadcast. Otherwise hot keys are salted across many shuffle partitions, and only their lookup
    rows are replicated. Detecting hot keys takes one pass over the keys of `df`, unless the lookup already provides
    per-key row counts in `rows_column`.
    """
    if can_broadcast(lookup):
        return equi_join(df, broadcast(lookup), on, how, match_nulls)
    hot_keys = (
        HotKeys(lookup.select(*on, rows_column), on, rows_column)
        if rows_column
        else HotKeys.of(df, on)
    )
    if not hot_keys:
        return equi_join(df, lookup, on, how, match_nulls)
    return equi_join(
        hot_keys.spread(df),
        hot_keys.repeat(lookup),
        [*on, SALT_COLUMN],
        how,
        match_nulls,
    ).drop(SALT_COLUMN)


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join each row to its group's row in `summary`, with nulls for unmatched groups.

    Without `by`, the summary must have at most one row. It is collected eagerly and inlined as literals, so filters
    on it can be pushed down to the scan.
    """
    if not by:
        rows = summary.collect()
        values = rows[0] if rows else [None] * len(summary.columns)
        return df.withColumns(
            {
                f.name: lit(value).cast(f.dataType)
                for f, value in zip(summary.schema, values)
            }
        )
    # Spark estimates an aggregate's size from its input. Materializing the summary gives its actual size.
    summary = summary if can_broadcast(summary) else materialize(summary)
    return lookup_join(df, summary, by, "left", match_nulls=True)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_col: str, join_to: DataFrame | None = None
) -> DataFrame:
    """Return all rows with the maximum `order_col` per key, including ties and duplicates.

    Rows with a null key or `order_col` are dropped. A ranking window alone would sort a hot key's entire history in
    one task, so the maxima of hot keys are computed first, their older rows are dropped before the shuffle, and the
    rest are salted. If `join_to` (one row per key) is given, the result is inner-joined to it without a reshuffle.
    """
    rows = df.where(all_not_null([*key, order_col]))
    partition_cols = list(key)
    hot_keys = HotKeys.of(rows, key, [F.max(order_col).alias("_newest")])
    if hot_keys:
        is_candidate = isnull("_newest") | (col(order_col) == col("_newest"))
        rows = hot_keys.spread(
            rows.join(hot_keys.table(), partition_cols, "left")
            .where(is_candidate)
            .select(df.columns)
        )
        join_to = None if join_to is None else hot_keys.repeat(join_to)
        partition_cols = [*key, SALT_COLUMN]
    rank = F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc(order_col)))
    latest = rows.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")
    return (latest if join_to is None else latest.join(join_to, partition_cols)).drop(
        SALT_COLUMN
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Keep the single row with the maximum `order_col` per key, breaking ties by the other columns, descending."""
    other_cols = [name for name in df.columns if name not in (*key, order_col)]
    latest = (
        df.where(all_not_null([*key, order_col]))
        .groupBy(*key)
        .agg(F.max(struct(order_col, *other_cols)).alias("_last"))
    )
    return latest.select(*key, "_last.*")


def key_coverage(
    foreign_keys: DataFrame, primary_keys: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count null, matched and unmatched foreign keys, and unreferenced primary keys."""
    ref_count = col("_uses")
    has_pk = col("_known")
    fk_df = foreign_keys.select(
        *by, key, lit(1).alias("_uses"), lit(False).alias("_known")
    )
    pk_df = primary_keys.select(
        *by, key, lit(0).alias("_uses"), isnotnull(key).alias("_known")
    )
    keys = (
        fk_df.unionByName(pk_df)
        .groupBy(*by, key)
        .agg(F.sum(ref_count).alias("_uses"), F.max(has_pk).alias("_known"))
    )
    is_unmatched = isnotnull(key) & ~has_pk

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, ref_count)), lit(0))

    return keys.groupBy(*by).agg(
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(isnull(key)).alias("n_null"),
        count_rows_where(has_pk).alias("n_matched"),
        count_rows_where(is_unmatched).alias("n_unmatched"),
        count_if(is_unmatched).alias("unmatched_keys"),
        count_if(has_pk & (ref_count == 0)).alias("unused_keys"),
    )
