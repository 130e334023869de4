"""Exact column profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from lotwise.functions.columns import numeric_columns, quoted, string_array
from lotwise.operators.joins import lookup_join
from lotwise.operators.quantiles import quantiles
from lotwise.operators.reshape import fill_missing_keys, apply_by_value_type
from lotwise.sources.scratch import materialize

_FIVE_NUMBER_SUMMARY = {
    "min_value": 0.0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "max_value": 1.0,
}
STATISTICS = ("mean", "std", *_FIVE_NUMBER_SUMMARY)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row per numeric column with its `name`, and the count `n` and `STATISTICS` of its finite values."""
    columns = columns or numeric_columns(df)
    # Group by column index instead of name: integer-only keys make the passes over the values about twice as fast.
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in columns)
    values = df.selectExpr(f"posexplode(array({cast_exprs})) AS (place, value)")
    statistics = quantiles(
        values, "value", _FIVE_NUMBER_SUMMARY, by=["place"], moments=True
    )
    statistics = statistics.withColumn("name", string_array(columns)[col("place")])
    return fill_missing_keys(statistics, ["name"], columns, zero=["n"]).select(
        "name", "n", *STATISTICS
    )


def value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct value in every column, treating missing values as one category.

    `position` is the frequency rank: 1 plus the number of more frequent values in the column. To avoid sorting a
    column's values in a single task, it is computed per distinct count, of which N rows have at most sqrt(2N).
    """
    counts = materialize(
        apply_by_value_type(
            df, lambda rows: rows.groupBy("name", "value").agg(count("*").alias("n"))
        )
    )
    num_more_frequent = F.sum("_values").over(
        Window.partitionBy("name").orderBy(desc("n"))
    ) - col("_values")
    ranks = (
        counts.groupBy("name", "n")
        .agg(count("*").alias("_values"))
        .withColumn("position", num_more_frequent + 1)
    )
    return lookup_join(
        counts, materialize(ranks), ["name", "n"], rows_column="_values"
    ).select(*counts.columns, "position")


def first_rows(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows ordered by a unique, non-null `key`, with a 1-based `position`.

    The keys are collected first by reading only the key column. Filtering on them then lets the scan skip nearly
    all data in the other columns.
    """
    keys = [row[key] for row in df.select(key).orderBy(key).limit(num_rows).collect()]
    head_df = df.where(col(key).isin(keys)).orderBy(key).limit(num_rows)
    return head_df.select(row_number().over(Window.orderBy(key)).alias("position"), "*")
