"""Data profiling jobs for the input, acquired and cleaned tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from lotwise.functions.columns import numeric_columns
from lotwise.functions.labels import all_matching_labels
from lotwise.operators.distributions import distribution_shift, histogram
from lotwise.operators.missing import column_info, nan_to_null
from lotwise.operators.profile import STATISTICS, describe, first_rows, value_counts
from lotwise.operators.reshape import unpivot_numeric, union_all
from lotwise.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    frequent_values,
)
from lotwise.plans.acquisition import acquired_table
from lotwise.plans.cleaning import clean, cleaned_table
from lotwise.plans.domain import (
    CLEANED_COLUMNS,
    COORDINATES,
    COUNTY_COLUMNS,
    ERROR,
    PARCEL_ID,
    COLUMN_RENAMES,
    is_identifier,
)
from lotwise.sources.schemas import CUSTOMERS, HOME_VALUES, PROPERTIES, SALES
from lotwise.sources.scratch import materialize, materialize_from
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table, read_tables

PROFILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Measure columns present in both the acquired and cleaned tables.
SHARED_MEASURES = (
    *(
        name
        for name in CLEANED_COLUMNS
        if name in COLUMN_RENAMES.values() and name not in COUNTY_COLUMNS
    ),
    *COORDINATES,
    ERROR,
)

_DERIVED_TABLE_BUILDERS = {"acquired": acquired_table, "cleaned": cleaned_table}


def load_table_to_profile(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the table named by a profiling job's `table` option: an input table, 'acquired' or 'cleaned'."""
    if table in _DERIVED_TABLE_BUILDERS:
        return materialize_from(lambda: _DERIVED_TABLE_BUILDERS[table](spark, data_dir))
    return read_table(spark, data_dir, table)


def preview_first_parcels(
    spark: SparkSession, data_dir: str, rows: int = 5
) -> DataFrame:
    """Return the parcels with the lowest IDs, so the preview is deterministic regardless of storage layout."""
    return nan_to_null(
        first_rows(read_table(spark, data_dir, PROPERTIES), PARCEL_ID, rows)
    )


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape, column types and non-null counts of the four main input tables."""
    tables = read_tables(spark, data_dir, [PROPERTIES, SALES, HOME_VALUES, CUSTOMERS])
    column_stats = union_all(
        column_info(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    return column_stats.select(
        "table_name", "name", "position", "data_type", "n_filled", "n_rows", "n_columns"
    )


def null_report(
    spark: SparkSession, data_dir: str, table: str = PROPERTIES
) -> DataFrame:
    """Report missing values per column, as a count and as a fraction from 0 to 1."""
    return _null_summary(load_table_to_profile(spark, data_dir, table))


def describe_numeric_columns(
    spark: SparkSession, data_dir: str, table: str = PROPERTIES
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each non-identifier numeric column."""
    df = load_table_to_profile(spark, data_dir, table)
    return describe(df, _measure_columns(df))


def value_counts_all_columns(
    spark: SparkSession, data_dir: str, table: str = PROPERTIES
) -> DataFrame:
    """Return the count and frequency rank of each distinct value in every column."""
    return value_counts(load_table_to_profile(spark, data_dir, table))


def zero_value_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels that may not be homes, with one row per zero value in living area, lot size or bedroom count."""
    zero_checks = {
        name: col(name) == 0
        for name in ("calculatedfinishedsquarefeet", "lotsizesquarefeet", "bedroomcnt")
    }
    properties = read_table(spark, data_dir, PROPERTIES)
    flagged = nan_to_null(
        properties.where(reduce(or_, zero_checks.values())).select(
            PARCEL_ID, "propertylandusetypeid", *zero_checks
        )
    )
    return flagged.select(
        PARCEL_ID,
        explode(all_matching_labels(zero_checks)).alias("zero_column"),
        "propertylandusetypeid",
        *zero_checks,
    )


def profile_acquired_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the data type, missing values and summary statistics of each acquired column before cleaning.

    Also saves a 50-bin log error histogram and the value counts of `poolcnt`.
    """
    outputs = OutputFolder(spark, output_dir)

    def build_profile() -> DataFrame:
        acquired = materialize(acquired_table(spark, data_dir))
        outputs.save("acquired_error_histogram", _error_histogram(acquired))
        outputs.save("acquired_pool_counts", _pool_counts(acquired))
        profile = column_info(acquired).join(describe(acquired), "name", "left")
        return profile.select(
            "name",
            "data_type",
            "n_rows",
            "num_rows_missing",
            "pct_rows_missing",
            *STATISTICS,
        )

    return materialize_from(build_profile)


def profile_cleaning_effect(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each measure's count and mean before and after cleaning, and its distribution shift.

    Also saves null reports and value counts for all columns of both tables.
    """
    outputs = OutputFolder(spark, output_dir)

    def build_comparison() -> DataFrame:
        acquired = materialize(acquired_table(spark, data_dir))
        before = acquired.withColumnsRenamed(COLUMN_RENAMES)
        after = materialize_from(lambda: clean(acquired))
        for name, df in {"acquired": before, "cleaned": after}.items():
            outputs.save(f"{name}_null_report", _null_summary(df))
            outputs.save(f"{name}_value_counts", value_counts(df))
        return distribution_shift(before, after, SHARED_MEASURES)

    return materialize_from(build_comparison)


def acquired_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin log error histogram over the acquired sales, before outlier removal."""
    return _error_histogram(materialize(acquired_table(spark, data_dir).select(ERROR)))


def approx_quantile_profile(
    spark: SparkSession, data_dir: str, table: str = PROPERTIES
) -> DataFrame:
    """Compute seven approximate quantiles per measure in one pass, with a rank error of at most 0.1% of the rows."""
    df = load_table_to_profile(spark, data_dir, table)
    probabilities = {str(percent): percent / 100 for percent in PROFILE_PERCENTS}
    quantiles = approx_quantiles(
        unpivot_numeric(df, _measure_columns(df)), "value", probabilities, by=["name"]
    )
    unpivoted = quantiles.unpivot(
        ["name", "n"], list(probabilities), "percent", "value"
    )
    return unpivoted.select("name", col("percent").cast("int"), "n", "value")


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, table: str = PROPERTIES
) -> DataFrame:
    """Return each column's approximate distinct count, with an exact check for whether the column is constant."""
    return approx_distinct(load_table_to_profile(spark, data_dir, table))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find values with a relative frequency of at least `share` in each non-identifier properties column.

    Avoids counting every distinct value.
    """
    properties = read_table(spark, data_dir, PROPERTIES)
    return frequent_values(
        properties.drop(*filter(is_identifier, properties.columns)), share
    )


def _null_summary(df: DataFrame) -> DataFrame:
    return column_info(df).select("name", "num_rows_missing", "pct_rows_missing")


def _measure_columns(df: DataFrame) -> list[str]:
    return [name for name in numeric_columns(df) if not is_identifier(name)]


def _error_histogram(acquired: DataFrame) -> DataFrame:
    return histogram(acquired, ERROR, 50)


def _pool_counts(acquired: DataFrame) -> DataFrame:
    return acquired.groupBy("poolcnt").agg(count("*").alias("n"))
