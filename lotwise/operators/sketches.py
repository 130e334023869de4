"""Single-pass estimates from bounded-size sketches, for tables where exact computation is too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    isnotnull,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
)

from lotwise.functions.columns import floating_columns
from lotwise.functions.numeric import is_finite
from lotwise.operators.reshape import fill_missing_keys, apply_by_value_type

# A KLL sketch of this size has a normalized rank error of about 0.0003 at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192
# HyperLogLog with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_MERGE_SHARDS = 256


def approx_quantiles(
    df: DataFrame,
    column: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Approximate `quantiles` in one pass. Each estimate is a value from the group and may differ between runs."""
    values = df.where(is_finite(column)).select(
        *by, col(column).cast("double").alias("value")
    )
    merged = _aggregate_in_two_stages(
        values,
        by,
        n=("count(*)", "sum(n)"),
        sketch=(
            f"kll_sketch_agg_double(value, {sketch_size})",
            f"kll_merge_agg_double(sketch, {sketch_size})",
        ),
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(float(q))).alias(name)
        for name, q in levels.items()
    ]
    return merged.where("n > 0").select(*by, "n", *estimates)


def approx_distinct(df: DataFrame, precision: int = DISTINCT_SKETCH_BITS) -> DataFrame:
    """Return an approximate `n_distinct` for each column, along with the exact `n_filled` and `is_constant`."""

    def build_report(values: DataFrame) -> DataFrame:
        merged = _aggregate_in_two_stages(
            values.dropna(),
            ["name"],
            n_filled=("count(*)", "sum(n_filled)"),
            low=("min(value)", "min(low)"),
            high=("max(value)", "max(high)"),
            sketch=(
                f"hll_sketch_agg(xxhash64(value), {precision})",
                "hll_union_agg(sketch)",
            ),
        )
        estimate = least(hll_sketch_estimate("sketch"), "n_filled").alias("n_distinct")
        return merged.select(
            "name",
            "n_filled",
            estimate,
            (col("low") == col("high")).alias("is_constant"),
        )

    counts = fill_missing_keys(
        apply_by_value_type(df, build_report),
        ["name"],
        df.columns,
        zero=["n_filled", "n_distinct"],
    )
    return counts.fillna(False, subset=["is_constant"])


def frequent_values(df: DataFrame, support: float = 0.01) -> DataFrame:
    """Return each column's frequent non-null values with their estimated row count, `n_estimate`.

    Includes every value whose relative frequency is at least `support`, and none below half of `support`.
    """
    # The sketch overcounts by at most 3.5 * rows / max_tracked, which this size keeps below support * rows / 4.
    max_tracked = math.ceil(16 / support)
    k = math.ceil(2 / support)

    def build_report(values: DataFrame) -> DataFrame:
        merged = _aggregate_in_two_stages(
            # Add zero to normalize -0.0 to 0.0, which the sketch would otherwise count separately.
            values.withColumns(
                {name: col(name) + 0.0 for name in floating_columns(values)}
            ),
            ["name"],
            n_rows=("count(*)", "sum(n_rows)"),
            sketch=(
                f"approx_top_k_accumulate(value, {max_tracked})",
                f"approx_top_k_combine(sketch, {max_tracked})",
            ),
        )
        top_k = merged.selectExpr(
            "name", "n_rows", f"inline(approx_top_k_estimate(sketch, {k}))"
        )
        frequent = top_k.where(
            isnotnull("item") & (col("count") >= 0.75 * support * col("n_rows"))
        )
        return frequent.selectExpr("name", "item AS value", "count AS n_estimate")

    return apply_by_value_type(df, build_report)


def _aggregate_in_two_stages(
    df: DataFrame, by: Sequence[str], **aggregates: tuple[str, str]
) -> DataFrame:
    """Aggregate per shard and then across shards, using a (partial, merge) pair of SQL expressions per output.

    Sketches are larger than typical aggregates. The intermediate stage keeps a single task from having to merge a
    sketch from every input partition.
    """
    shard = (spark_partition_id() % _MERGE_SHARDS).alias("_shard")
    partial_aggs = [
        expr(partial_sql).alias(name) for name, (partial_sql, _) in aggregates.items()
    ]
    merge_aggs = [
        expr(merge_sql).alias(name) for name, (_, merge_sql) in aggregates.items()
    ]
    return (
        df.select("*", shard)
        .groupBy(*by, "_shard")
        .agg(*partial_aggs)
        .groupBy(*by)
        .agg(*merge_aggs)
    )
