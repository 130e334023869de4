"""Helpers to unpivot columns, so that one grouped aggregation covers any number of them, and to finalize reports."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, expr
from pyspark.sql.types import IntegralType, StructType

from lotwise.functions.columns import columns_of_type, floating_columns, quoted
from lotwise.functions.numeric import finite_or_null
from lotwise.operators.missing import nan_to_null
from lotwise.sources.tables import literal_table


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name_column: str = "name",
) -> DataFrame:
    """Unpivot `columns` into rows of `keep`, `name_column` and `value`. Non-finite values become null."""
    return _unpivot(df, columns, "double", keep, name_column).withColumn(
        "value", finite_or_null("value")
    )


def apply_by_value_type(
    df: DataFrame, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Unpivot all columns to (`name`, `value`) rows, run `build_report` per value type and union the results.

    NaN is treated as null. Handling each type separately avoids casting numbers to strings to fit a shared column.
    If the report has a `value` column, it is returned as `value_long`, `value_double` and `value_text`.
    """
    integers = columns_of_type(df, IntegralType)
    doubles = floating_columns(df)
    strings = [name for name in df.columns if name not in integers + doubles]
    type_groups = [
        ("value_long", "bigint", integers),
        ("value_double", "double", doubles),
        ("value_text", "string", strings),
    ]
    df = nan_to_null(df)
    reports = union_all(
        build_report(_unpivot(df, names, dtype)).withColumnRenamed("value", output)
        for output, dtype, names in type_groups
        if names
    )
    leading_columns = [
        "name",
        *(output for output, _, _ in type_groups if output in reports.columns),
    ]
    return reports.select(
        *leading_columns,
        *[name for name in reports.columns if name not in leading_columns],
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_keys(
    report: DataFrame,
    key: Sequence[str],
    expected_keys: Iterable[Any],
    zero: Sequence[str] = (),
) -> DataFrame:
    """Return one row per expected key. Keys missing from `report` get nulls, or 0 in the `zero` columns."""
    rows = [value if isinstance(value, tuple) else (value,) for value in expected_keys]
    keys_df = literal_table(
        report.sparkSession, rows, StructType([report.schema[name] for name in key])
    )
    joined = keys_df.join(report, list(key), "left")
    return joined.fillna(0, subset=list(zero)) if zero else joined


def round_columns(df: DataFrame, columns: Sequence[str], decimals: int) -> DataFrame:
    """Round `columns` to `decimals` places using half-even rounding."""
    return df.withColumns({name: bround(name, decimals) for name in columns})


def _unpivot(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str,
    keep: Sequence[str] = (),
    name_column: str = "name",
) -> DataFrame:
    values = [
        expr(f"CAST({quoted(column)} AS {dtype}) AS {quoted(column)}")
        for column in columns
    ]
    return df.unpivot(list(keep), values, name_column, "value")
