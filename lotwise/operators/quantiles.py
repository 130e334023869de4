"""Exact quantiles for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This operator computes the same result by
histogram-based selection. It counts values in ordered buckets (cells), keeps the few that contain a target rank, and
splits those until each holds a single distinct value. Every pass is a scan with partial aggregation, so only counts
are shuffled. It takes two passes, plus one for each 4096-way split that an oversized cell needs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lotwise.functions.numeric import is_finite
from lotwise.operators.joins import lookup_join
from lotwise.sources.scratch import materialize, release

# The initial cells are log-scaled: they need no prior knowledge of the data, handle long tails, and cover the
# full range of doubles with fewer than 400,000 cells per group.
_CELLS_PER_LOG_UNIT = 256
_FAN_OUT = 4096
MAX_SORTED_VALUES = 2_000_000


def quantiles(
    df: DataFrame,
    column: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    max_sorted: int = MAX_SORTED_VALUES,
    moments: bool = False,
) -> DataFrame:
    """Return one row per group with finite values: `by`, the value count `n`, and a column for each of `levels`.

    Quantile q is linearly interpolated at 0-based position q * (n - 1) of the sorted values. No task sorts more than
    `max_sorted` values from one cell. With `moments`, the first pass also computes the `mean` and the sample standard
    deviation `std`.
    """
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1, not {list(levels.values())}"
        )
    values = df.where(is_finite(column)).select(
        *by, col(column).cast("double").alias("_x")
    )
    log_bucket = expr(
        f"coalesce(int(signum(_x) * ln(1 + abs(_x)) * {_CELLS_PER_LOG_UNIT}), 0)"
    )
    values = values.withColumn("_band", log_bucket)
    has_target_rank = _contains_target_rank(levels)

    cells = materialize(
        _build_initial_cells(values, by, moments).where(has_target_rank)
    )
    while not cells.where(
        (col("_low") < col("_high")) & (col("_rows") > max_sorted)
    ).isEmpty():
        prev_cells = cells
        cells = materialize(
            _split_cells(cells, values, by, into_values=False).where(has_target_rank)
        )
        release(prev_cells)
    leaf_cells = _split_cells(cells, values, by, into_values=True).where(
        has_target_rank
    )
    return leaf_cells.groupBy(*_group_columns(cells)).agg(
        *[_interpolate(q).alias(name) for name, q in levels.items()]
    )


def _build_initial_cells(
    values: DataFrame, by: Sequence[str], moments: bool
) -> DataFrame:
    """Aggregate values into cells with min `_low`, max `_high`, count `_rows` and 0-based in-group offset `_below`."""
    window = Window.partitionBy(*by)
    row_count = col("_rows")
    partial_moments = [F.sum("_x").alias("_sum"), var_pop("_x").alias("_var")]
    cells = values.groupBy(*by, "_band").agg(*_cell_aggregates(), *partial_moments)
    cells = cells.withColumns(
        {"n": F.sum(row_count).over(window), "_below": _rows_before(window)}
    )
    if moments:
        has_variance = F.min("_low").over(window) < F.max("_high").over(window)
        sum_squares = F.sum(
            row_count * (col("_var") + (col("_sum") / row_count - col("mean")) ** 2)
        ).over(window)
        mean = when(has_variance, F.sum("_sum").over(window) / col("n")).otherwise(
            col("_low")
        )
        variance = try_divide(
            when(has_variance, sum_squares).otherwise(0.0), col("n") - 1
        )
        cells = cells.withColumn("mean", mean).withColumn("std", sqrt(variance))
    return cells.drop("_sum", "_var")


def _group_columns(cells: DataFrame) -> list[str]:
    """Return the columns that are constant across all cells of a group."""
    return [
        name
        for name in cells.columns
        if name not in ("_band", "_low", "_high", "_rows", "_below")
    ]


def _split_cells(
    cells: DataFrame, values: DataFrame, by: Sequence[str], into_values: bool
) -> DataFrame:
    """Split each cell into narrower cells, or into one cell per distinct value if `into_values` is set."""
    x = col("_x")
    start = col("_start")
    end = col("_end")
    is_single_value = col("_low") == col("_high")
    parent_cells = cells.where(~is_single_value).withColumnsRenamed(
        {"_low": "_start", "_high": "_end"}
    )
    child_key = x if into_values else floor((x - start) / (end - start) * _FAN_OUT)
    child_cells = (
        lookup_join(values, parent_cells, [*by, "_band"], match_nulls=True)
        .where(x.between(start, end))
        .groupBy(*_group_columns(cells), "_band", "_below", child_key.alias("_part"))
        .agg(*_cell_aggregates())
        .withColumn(
            "_below", col("_below") + _rows_before(Window.partitionBy(*by, "_below"))
        )
    )
    return cells.where(is_single_value).unionByName(child_cells.drop("_part"))


def _cell_aggregates() -> list[Column]:
    return [
        F.min("_x").alias("_low"),
        F.max("_x").alias("_high"),
        count("*").alias("_rows"),
    ]


def _rows_before(window: WindowSpec) -> Column:
    return F.sum("_rows").over(window.orderBy("_low")) - col("_rows")


def _contains_target_rank(levels: Mapping[str, float]) -> Column:
    positions = [f"{float(level)!r}D * (n - 1)" for level in levels.values()]
    return expr(
        " OR ".join(
            f"(ceil({pos}) >= _below AND floor({pos}) < _below + _rows)"
            for pos in positions
        )
    )


def _interpolate(level: float) -> Column:
    position = f"{float(level)!r}D * (n - 1)"
    lower = f"max(CASE WHEN _below <= floor({position}) THEN _low END)"
    upper = f"max(CASE WHEN _below <= ceil({position}) THEN _low END)"
    return expr(f"{lower} + ({upper} - {lower}) * ({position} % 1)")
