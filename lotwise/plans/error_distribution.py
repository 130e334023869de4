"""Log error distribution tables for the exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, when

from lotwise.functions.bins import interval_label
from lotwise.operators.bootstrap import bootstrap_means
from lotwise.operators.distributions import histogram, kernel_density, with_bins
from lotwise.operators.outliers import box_plot_stats
from lotwise.operators.significance import group_means
from lotwise.plans.acquisition import get_sold_homes
from lotwise.plans.cleaning import cleaned_table
from lotwise.plans.domain import AGE_BIN_EDGES, ERROR, SEED, county_name
from lotwise.sources.schemas import LAND_USES, PROPERTIES, SALES
from lotwise.sources.tables import read_table, read_tables

# Densities below this threshold are reported as 0.
_DENSITY_EPSILON = 1e-12


def load_county_sales(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Load the cleaned sales that have a known county."""
    return cleaned_table(spark, data_dir, stage_dir).dropna(subset=["county_name"])


def logerror_histogram(
    spark: SparkSession, data_dir: str, bins: Sequence[int] = (20, 50)
) -> DataFrame:
    """Compute a log error histogram over all sales for each bin count in `bins`, using two passes in total."""
    sales = read_table(spark, data_dir, SALES).select(
        ERROR, explode(lit(list(bins))).alias("bins")
    )
    return histogram(sales, ERROR, col("bins"), by=["bins"])


def error_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log error per county with a 95% confidence interval.

    Uses each home's latest sale, before outlier removal.
    """
    tables = read_tables(spark, data_dir, [SALES, PROPERTIES, LAND_USES])
    sales = (
        get_sold_homes(tables[SALES], tables)
        .select(county_name(), ERROR)
        .dropna(subset=["county_name"])
    )
    means = group_means(
        sales,
        ERROR,
        ["county_name"],
        extra=[avg(F.abs(ERROR)).alias("mean_abs_logerror")],
    )
    return means.select(
        "county_name",
        "n",
        col("mean").alias("mean_logerror"),
        "std",
        "ci_low",
        "ci_high",
        "mean_abs_logerror",
    )


def error_by_age_band(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Compute the mean log error per house age bin with a 95% confidence interval."""
    sales = _with_age_bin(cleaned_table(spark, data_dir, stage_dir))
    return group_means(sales, ERROR, ["age_bins"]).withColumnRenamed(
        "mean", "mean_logerror"
    )


def bootstrap_error_intervals(
    spark: SparkSession,
    data_dir: str,
    stage_dir: str | None = None,
    resamples: int = 1000,
) -> DataFrame:
    """Compute the mean log error per house age bin with a 95% bootstrap confidence interval."""
    sales = _with_age_bin(cleaned_table(spark, data_dir, stage_dir))
    return bootstrap_means(
        sales, ERROR, ["age_bins"], resamples, seed=SEED
    ).withColumnRenamed("mean", "mean_logerror")


def error_histogram_by_county(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Compute a 10-bin log error histogram per county, with shared bin edges."""
    return histogram(
        load_county_sales(spark, data_dir, stage_dir), ERROR, 10, by=["county_name"]
    )


def error_density_by_county(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Compute a kernel density estimate of log error per county on a shared 200-point grid."""
    curves = kernel_density(
        load_county_sales(spark, data_dir, stage_dir), ERROR, by=["county_name"]
    )
    density = col("density")
    return curves.withColumn(
        "density", when(density < _DENSITY_EPSILON, 0.0).otherwise(density)
    )


def error_box_by_bath(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics of log error by bathroom count."""
    return box_plot_stats(
        cleaned_table(spark, data_dir, stage_dir).dropna(subset=["bath"]),
        ERROR,
        ["bath"],
    )


def zip_error_grid(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Count sales by county, zip code and log error bin, using 50 bins."""
    sales = with_bins(
        load_county_sales(spark, data_dir, stage_dir).dropna(subset=["zip"]),
        {ERROR: "error_bin"},
        50,
    )
    return sales.groupBy("county_name", "zip", "error_bin").agg(count("*").alias("n"))


def _with_age_bin(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        coalesce(interval_label("age", AGE_BIN_EDGES), lit("outside")).alias(
            "age_bins"
        ),
        ERROR,
    )
