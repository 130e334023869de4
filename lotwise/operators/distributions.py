"""Aggregations for distribution charts: histograms, 2D binning, kernel density estimates and distribution shift."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from lotwise.functions.aggregates import sample_stddev
from lotwise.functions.bins import bin_edge, bin_index, bin_range
from lotwise.functions.numeric import all_finite, clamp, is_finite
from lotwise.operators.joins import join_summary, equi_join
from lotwise.operators.ranks import with_total_before
from lotwise.operators.reshape import fill_missing_keys, unpivot_numeric, union_all
from lotwise.sources.scratch import materialize

# Kernel cutoff radius in bandwidths. At this distance a Gaussian kernel is below 1e-31 of its peak.
_KERNEL_REACH = 12.0


def histogram(
    df: DataFrame,
    column: str,
    bins: Column | int,
    by: Sequence[str] = (),
    edges_by: Sequence[str] = (),
) -> DataFrame:
    """Count each group's finite values in equal-width bins, returning `by`, `bin`, `low`, `high` and `n`.

    Empty bins are included. Groups with the same `edges_by` (a subset of `by`) share bins. `bins` may vary by group.
    """
    start = col("_start")
    end = col("_end")
    num_bins = col("_bins")
    values = df.where(is_finite(column)).select(
        *by, col(column).cast("double"), lit(bins).alias("_bins")
    )
    start_expr, end_expr = bin_range(column)
    ranges = values.groupBy(*edges_by).agg(
        start_expr.alias("_start"), end_expr.alias("_end")
    )
    group_cols = [*by, "_start", "_end", "_bins"]
    return (
        join_summary(values, ranges, edges_by)
        .groupBy(*group_cols, bin_index(column, start, end, num_bins).alias("bin"))
        .count()
        .groupBy(*group_cols)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("_counts"))
        .withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
        .select(
            *by,
            "bin",
            bin_edge(col("bin"), start, end, num_bins).alias("low"),
            bin_edge(col("bin") + 1, start, end, num_bins).alias("high"),
            coalesce(try_element_at("_counts", "bin"), lit(0)).alias("n"),
        )
    )


def with_bins(df: DataFrame, output_cols: Mapping[str, str], bins: int) -> DataFrame:
    """Add a bin index for each column in `output_cols` under its mapped name, keeping rows where all are finite.

    Each column gets `bins` equal-width bins between its own min and max. Counting rows by two bin columns gives a
    binned scatter plot whose size is independent of the row count.
    """
    finite_df = df.where(all_finite(output_cols))
    ranges = _compute_bin_ranges(finite_df, list(output_cols), shared=False)
    return finite_df.withColumns(
        {
            output: bin_index(name, *ranges[name], bins)
            for name, output in output_cols.items()
        }
    )


def with_cells(
    df: DataFrame, axes: Mapping[str, str], bins: int, shared_range: bool = False
) -> DataFrame:
    """Like `with_bins`, but add the `cell_columns` of the axis that each column is mapped to.

    With `shared_range`, all axes use the same bins, spanning the min and max across all the columns.
    """
    finite_df = df.where(all_finite(axes))
    new_cols = {}
    for column, bounds in _compute_bin_ranges(
        finite_df, list(axes), shared_range
    ).items():
        index = bin_index(column, *bounds, bins)
        edges = [bin_edge(index + offset, *bounds, bins) for offset in (0, 1)]
        new_cols.update(zip(cell_columns(axes[column]), [index, *edges]))
    return finite_df.withColumns(new_cols)


def cell_columns(axis: str) -> list[str]:
    """Return the column names for a cell's bin index, lower edge and upper edge along one axis."""
    return [f"{axis}_bin", f"{axis}_low", f"{axis}_high"]


def distribution_shift(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each side's mean and finite, missing and distinct counts, and the `shift` between them, per column `name`.

    The shift is the exact two-sample Kolmogorov-Smirnov statistic, or null if either side has no values. It is
    computed from integer cumulative sums over the distinct values, which are never sorted in a single task.
    """
    sides = {"before": before, "after": after}
    unpivoted = union_all(
        unpivot_numeric(df, columns).withColumn(side, lit(1))
        for side, df in sides.items()
    )
    counts = materialize(
        unpivoted.groupBy("name", "value").agg(
            *(F.count(side).alias(side) for side in sides)
        )
    )
    is_not_null = isnotnull("value").cast("long")
    agg_funcs = {
        "n": lambda count: F.sum(count * is_not_null),
        "missing": lambda count: F.sum(count * (1 - is_not_null)),
        "distinct": lambda count: count_if(count * is_not_null > 0),
        "mean": lambda count: try_divide(
            F.sum(count * col("value")), F.sum(count * is_not_null)
        ),
    }
    agg_exprs = {
        f"{name}_{side}": func(col(side))
        for name, func in agg_funcs.items()
        for side in sides
    }
    totals = materialize(
        counts.groupBy("name").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
    )

    n_before, n_after = (col(f"n_{side}").cast("decimal(18, 0)") for side in sides)
    steps = join_summary(
        counts.dropna(), totals.select("name", "n_before", "n_after"), ["name"]
    )
    diffs = with_total_before(
        steps,
        "gap",
        n_after * col("before") - n_before * col("after"),
        ["value"],
        ["name"],
    )
    cdf_distance = try_divide(F.abs("gap").cast("double"), n_before * n_after)
    shifts = diffs.groupBy("name").agg(F.max(cdf_distance).alias("shift"))
    count_cols = [name for name in agg_exprs if not name.startswith("mean")]
    return fill_missing_keys(
        totals.join(shifts, "name", "left"), ["name"], columns, zero=count_cols
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    grid_by: Sequence[str] = (),
    num_points: int = 200,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Compute a Gaussian KDE per group, returning `by`, `point`, `x`, `n`, `bandwidth` and `density`.

    The bandwidth follows Scott's rule, s * n^(-1/5). Groups with fewer than two distinct values are omitted. Groups
    with the same `grid_by` (a subset of `by`) share `num_points` evenly spaced points between their min and max.
    Duplicate values are pre-aggregated. With `cells_per_bandwidth`, values are binned at that resolution and replaced
    by their bin mean, so the cost after the scan is nearly independent of the row count. With 8 cells per bandwidth,
    the error is about 0.2% of the peak density.
    """
    value = col("_value")
    weight = col("_weight")
    bandwidth = col("bandwidth")
    start, end = col("_start"), col("_end")
    values = df.where(is_finite(column)).select(
        *by, col(column).cast("double").alias("_value")
    )
    kde_params = _compute_kde_params(values, by, grid_by)

    cell = value
    if cells_per_bandwidth:
        values = join_summary(values, kde_params, by)
        cell = floor((value - col("_min")) / bandwidth * cells_per_bandwidth)
    binned = values.groupBy(*by, cell.alias("_cell")).agg(
        avg(value).alias("_value"), F.count("*").alias("_weight")
    )

    def grid_position(offset: float) -> Column:
        return clamp((value + offset * bandwidth - start) / (end - start), 0.0, 1.0) * (
            num_points - 1
        )

    x = bin_edge(col("point"), start, end, num_points - 1)
    support_points = sequence(
        floor(grid_position(-_KERNEL_REACH)), ceil(grid_position(_KERNEL_REACH))
    )
    distance = (x - value) / bandwidth
    kernel_sums = (
        join_summary(binned, kde_params, by)
        .where(isnotnull("n"))
        .withColumn("point", explode(support_points))
        .groupBy(*by, "point")
        .agg(F.sum(weight * exp(-distance * distance / 2)).alias("_height"))
    )
    grid = kde_params.withColumn(
        "point", explode(sequence(lit(0), lit(num_points - 1)))
    )
    density = coalesce("_height", lit(0.0)) / (
        col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return equi_join(
        grid, kernel_sums, [*by, "point"], "left", match_nulls=True
    ).select(*by, "point", x.alias("x"), "n", "bandwidth", density.alias("density"))


def _compute_bin_ranges(
    df: DataFrame, columns: Sequence[str], shared: bool
) -> dict[str, list[Column]]:
    """Return the lower and upper bound of each column's bin range as literals."""
    ranges = [bin_range(col(name).cast("double")) for name in columns]
    if shared:
        lows, highs = zip(*ranges)
        ranges = [(array_min(array(*lows)), array_max(array(*highs)))] * len(columns)
    bounds_row = df.agg(*(array(*bounds) for bounds in ranges)).collect()[0]
    return {
        name: [lit(bound).cast("double") for bound in bounds]
        for name, bounds in zip(columns, bounds_row)
    }


def _compute_kde_params(
    values: DataFrame, by: Sequence[str], grid_by: Sequence[str]
) -> DataFrame:
    """Return the row count, bandwidth, minimum and grid bounds of each group with a positive bandwidth."""
    bandwidth = sample_stddev("_value") * F.pow(F.count("*"), -0.2)
    group_stats = materialize(
        values.groupBy(*by).agg(
            F.count("*").alias("n"),
            bandwidth.alias("bandwidth"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
    )
    grid_bounds = group_stats.groupBy(*grid_by).agg(
        F.min("_min").alias("_start"), F.max("_max").alias("_end")
    )
    return join_summary(group_stats.where("bandwidth > 0"), grid_bounds, grid_by).drop(
        "_max"
    )
