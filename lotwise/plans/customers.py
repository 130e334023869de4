"""Profiling and preprocessing jobs for the mall customers table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from lotwise.operators.distributions import histogram
from lotwise.operators.encoding import (
    dense_flags,
    fit_levels,
    indicator_columns,
    with_hot_levels,
)
from lotwise.operators.missing import column_info
from lotwise.operators.outliers import find_iqr_outliers, trim, compute_trim_bounds
from lotwise.operators.profile import STATISTICS, describe
from lotwise.operators.scaling import fit_min_max_scaling, min_max_scale
from lotwise.operators.splits import SPLIT_COLUMN, SplitPlan, is_train, with_split
from lotwise.sources.schemas import CUSTOMERS
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table

CUSTOMER_SEED = 7
BASELINE_GENDER = "Male"
SCALED_COLUMNS = ("age", "annual_income")


def profile_mall_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and summary statistics per customer column, with a 10-bin histogram of spending score."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    bins = histogram(customers, "spending_score", 10).groupBy(
        lit("spending_score").alias("name")
    )
    bin_counts = bins.agg(
        sort_array(collect_list(struct("bin", "n")))["n"].alias("bin_counts")
    )
    completeness = column_info(customers).selectExpr(
        "name", "n_filled AS n", "num_rows_missing AS n_missing"
    )
    return completeness.join(
        describe(customers).select("name", *STATISTICS), "name", "left"
    ).join(bin_counts, "name", "left")


def iqr_age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose age is above the upper IQR fence."""
    return (
        find_iqr_outliers(read_table(spark, data_dir, CUSTOMERS), "age")
        .where(col("side") == "high")
        .drop("side")
    )


def customer_indicator_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    genders: Sequence[str] = ("Female",),
) -> DataFrame:
    """Return all customers with a 0/1 indicator column for each of `genders`, for tools that do not support arrays.

    Any other non-baseline gender is represented by its level index. The fitted levels are saved.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    levels = OutputFolder(spark, output_dir).save(
        "gender_levels", _fit_gender_levels(customers)
    )
    return indicator_columns(customers, levels, {"gender": genders})


def prepare_mall_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = CUSTOMER_SEED,
) -> DataFrame:
    """Encode gender, trim the youngest and oldest 5%, split 70/15/15, and min-max scale age and income.

    Only training rows are scaled. Saves the result partitioned by split, along with the gender levels, age bounds and
    scaling parameters.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    outputs = OutputFolder(spark, output_dir)
    levels = outputs.save("gender_levels", _fit_gender_levels(customers))
    bounds = outputs.save(
        "age_bounds", compute_trim_bounds(customers, "age", 0.05, 0.95)
    )

    trimmed = with_split(
        trim(customers, "age", bounds), "customer_id", SplitPlan(0.70, 0.15, seed)
    )
    scaling_params = outputs.save(
        "customer_scaling",
        fit_min_max_scaling(trimmed.where(is_train()), SCALED_COLUMNS),
    )
    scaled = min_max_scale(trimmed, scaling_params, SCALED_COLUMNS, only=is_train())
    prepared = with_hot_levels(scaled, levels, ["gender"]).select(
        "customer_id",
        SPLIT_COLUMN,
        dense_flags().alias("gender_flags"),
        *SCALED_COLUMNS,
        "spending_score"
    )
    return outputs.save("prepared_customers", prepared, partition_by=[SPLIT_COLUMN])


def _fit_gender_levels(customers: DataFrame) -> DataFrame:
    return fit_levels(customers, ["gender"], {"gender": BASELINE_GENDER})
