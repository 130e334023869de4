"""Detect and drop missing values. NaN counts as missing; zero and empty strings do not."""

import math
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    getbit,
    lit,
    posexplode,
    sequence,
    try_divide,
)

from lotwise.functions.columns import (
    floating_columns,
    quoted,
    string_array,
    text_literal,
)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return _apply_sql_template(df, floating_columns(df), "nanvl({0}, NULL)")


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and positive or negative infinity with null in every column."""
    # Any non-finite value times zero is NaN. This check generates the least code, which matters on wide tables.
    return _apply_sql_template(
        df, floating_columns(df), "IF(isnan({0} * 0D), NULL, {0})"
    )


def fill_nulls_with_zero(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace null with 0 in the given numeric `columns`, ignoring any that are not in `df`."""
    return _apply_sql_template(df, columns, "coalesce({0}, 0)")


def column_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, missing-value counts and the table shape, in a single pass."""
    count_exprs = ", ".join(f"count({quoted(name)})" for name in df.columns)
    totals = nan_to_null(df).selectExpr(
        "count(*) AS n_rows", f"array({count_exprs}) AS _filled"
    )
    names, types = zip(*df.dtypes)
    missing_count = col("n_rows") - col("n_filled")
    return totals.select(
        "n_rows", posexplode("_filled").alias("position", "n_filled")
    ).select(
        string_array(names)[col("position")].alias("name"),
        "position",
        string_array(types)[col("position")].alias("data_type"),
        "n_filled",
        "n_rows",
        lit(len(names)).alias("n_columns"),
        missing_count.alias("num_rows_missing"),
        try_divide(missing_count, "n_rows").alias("pct_rows_missing"),
    )


def compute_null_fractions(df: DataFrame) -> dict[str, float]:
    """Return the fraction of missing values in each column, or 0 if the DataFrame is empty."""
    count_exprs = [f"count({quoted(name)})" for name in df.columns]
    row_count, *non_null_counts = (
        nan_to_null(df).selectExpr("count(*)", *count_exprs).collect()[0]
    )
    return {
        name: (row_count - count) / max(row_count, 1)
        for name, count in zip(df.columns, non_null_counts)
    }


def drop_empty_columns(df: DataFrame, keep_cols: Collection[str] = ()) -> DataFrame:
    """Drop the columns that are missing in every row, except those in `keep_cols`."""
    return df.drop(
        *[
            name
            for name, frac in compute_null_fractions(df).items()
            if frac == 1 and name not in keep_cols
        ]
    )


def drop_sparse_columns(
    df: DataFrame, min_fill_rate: float, keep_cols: Collection[str] = ()
) -> DataFrame:
    """Drop the columns whose null fraction exceeds `1 - min_fill_rate`, except those in `keep_cols`."""
    _validate_fraction(min_fill_rate)
    sparse_cols = [
        name
        for name, frac in compute_null_fractions(df).items()
        if frac > 1 - min_fill_rate
    ]
    return df.drop(*[name for name in sparse_cols if name not in keep_cols])


def drop_sparse_rows(df: DataFrame, min_fill_rate: float) -> DataFrame:
    """Keep the rows with values in at least `min_fill_rate` of the columns, rounding the column count down."""
    _validate_fraction(min_fill_rate)
    return df.dropna(thresh=math.floor(min_fill_rate * len(df.columns)))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all `columns` are non-null. Unlike `dropna`, it is pushed down to the scan."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def null_count(columns: Sequence[str]) -> Column:
    """Count the `columns` that are null in each row."""
    return expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the names of the `columns` that are null in each row, in the given order."""
    cases = ", ".join(
        f"CASE WHEN {quoted(name)} IS NULL THEN {text_literal(name)} END"
        for name in columns
    )
    return expr(f"array_compact(array({cases}))")


def null_bitmask(columns: Sequence[str]) -> Column:
    """Encode a row's nulls as an array of 64-bit words, with bit i of word w set if column 64 * w + i is null.

    `is_complete` needs only this bitmask, so the source columns can be pruned beforehand.
    """
    bits = [
        f"IF({quoted(name)} IS NULL, 1L << {index % 64}, 0L)"
        for index, name in enumerate(columns)
    ]
    return expr(
        f"array({', '.join(' | '.join(bits[start : start + 64]) for start in range(0, len(bits), 64))})"
    )


def is_complete(df: DataFrame, bitmask_col: str, min_fill_rate: float) -> Column:
    """Return a predicate for rows whose `null_bitmask` has no nulls in columns that meet `min_fill_rate`."""
    _validate_fraction(min_fill_rate)
    word_counts = (
        df.select(posexplode(bitmask_col).alias("place", "word"))
        .groupBy("place", "word")
        .count()
    )
    bits = word_counts.withColumn("bit", explode(sequence(lit(0), lit(63))))
    null_fraction = F.sum(col("count") * getbit("word", "bit")) / F.sum("count")
    dense_bits = (
        bits.groupBy("place", "bit")
        .agg(null_fraction.alias("share"))
        .where(col("share") <= 1 - min_fill_rate)
    )
    required_masks = Counter()
    for word_idx, bit, _ in dense_bits.collect():
        required_masks[word_idx] |= 1 << bit if bit < 63 else -(1 << 63)
    conditions = [
        f"({quoted(bitmask_col)}[{word_idx}] & {mask}L) = 0"
        for word_idx, mask in required_masks.items()
    ]
    return expr(" AND ".join(conditions) or "true")


def _apply_sql_template(
    df: DataFrame, columns: Collection[str], template: str
) -> DataFrame:
    target_cols = set(map(quoted, columns))
    all_cols = map(quoted, df.columns)
    return df.selectExpr(
        [
            f"{template.format(name)} AS {name}" if name in target_cols else name
            for name in all_cols
        ]
    )


def _validate_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A required share must lie between 0 and 1, not {fraction}")
