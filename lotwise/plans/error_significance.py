"""Significance tests and feature screening for log error against location and property features."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, rank, when

from lotwise.functions.labels import recode
from lotwise.functions.numeric import is_finite
from lotwise.operators.correlation import (
    pearson_tests,
    spearman_tests,
    trend_bands,
    trend_lines,
)
from lotwise.operators.distributions import cell_columns, with_cells
from lotwise.operators.reshape import fill_missing_keys, round_columns
from lotwise.operators.significance import anova, t_tests
from lotwise.operators.splits import is_train
from lotwise.plans import domain
from lotwise.plans.acquisition import read_sales_with_parcels
from lotwise.plans.cleaning import cleaned_table
from lotwise.plans.domain import ERROR
from lotwise.plans.error_distribution import load_county_sales
from lotwise.plans.model_inputs import build_split_table

CANDIDATE_FEATURES = (
    *domain.SIZE_COLUMNS,
    *domain.PRICE_COLUMNS,
    "bath",
    *domain.COORDINATES,
    *domain.AMENITY_COLUMNS,
)
TREND_FEATURES = ("sqft", "garage_sqft")
CONFIDENCE_LEVEL = 0.95

# Features excluded from the error models regardless of screening results, mapped to the reason.
EXCLUSION_REASONS = {
    "price": "correlated_with_other_feature",
    "city_id": "computationally_infeasible",
    "zip": "computationally_infeasible",
    "latitude": "added_to_cluster",
    "longitude": "added_to_cluster",
    "county_land_code": "theoretically_ruled_out",
    "county_number": "model_split_along_feature_options",
}
INSIGNIFICANT = "statistically_insignificant"


def screen_error_drivers(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Rank features by the p-value of their Pearson correlation with absolute log error on the training set."""
    train = _with_abs_error(
        build_split_table(spark, data_dir, stage_dir).where(is_train())
    )
    correlations = round_columns(
        pearson_tests(train, "error_size", CANDIDATE_FEATURES), ["p_value"], 6
    )
    confidence = 1 - col("p_value")
    has_p_value = isnotnull("p_value")
    return correlations.select(
        "feature",
        "n",
        col("r").alias("coefficient"),
        "p_value",
        confidence.alias("minus_p"),
        # An unpartitioned window is safe here because there is only one row per feature.
        when(
            has_p_value, rank().over(Window.orderBy(confidence.desc_nulls_last()))
        ).alias("position"),
        when(confidence >= CONFIDENCE_LEVEL, "Yes").otherwise("No").alias("keep"),
    )


def feature_decisions(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Report which cleaned columns are selected for the error models, with the reason for each exclusion."""
    candidates = [
        name
        for name in domain.CLEANED_COLUMNS
        if name not in (domain.PARCEL_ID, "county_name")
    ]
    features = fill_missing_keys(
        screen_error_drivers(spark, data_dir, stage_dir), ["feature"], candidates
    )
    reason = coalesce(
        recode("feature", EXCLUSION_REASONS), when(col("keep") == "No", INSIGNIFICANT)
    )
    return features.select(
        "feature",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "coefficient",
        "p_value",
    )


def error_trend_lines(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Fit separate linear trends of absolute log error against living area and garage area."""
    sales = _with_abs_error(cleaned_table(spark, data_dir, stage_dir))
    return trend_lines(sales, "error_size", TREND_FEATURES)


def error_trend_bands(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Evaluate both trend lines at 100 points each, with 95% confidence bands."""
    return trend_bands(
        _with_abs_error(cleaned_table(spark, data_dir, stage_dir)),
        "error_size",
        TREND_FEATURES,
    )


def error_size_grid(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of each trend feature against absolute log error, with bin edges and sale counts."""
    sales = _with_abs_error(cleaned_table(spark, data_dir, stage_dir))
    binned = with_cells(
        sales, {name: name for name in TREND_FEATURES} | {"error_size": "error"}, bins
    )
    stack_args = ", ".join(
        f"'{name}', {', '.join(cell_columns(name))}" for name in TREND_FEATURES
    )
    stack_expr = expr(f"stack({len(TREND_FEATURES)}, {stack_args})").alias(
        "feature", *cell_columns("feature")
    )
    unpivoted = binned.select(stack_expr, *cell_columns("error"))
    return unpivoted.groupBy(unpivoted.columns).agg(count("*").alias("n"))


def error_correlations_by_county(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Compute Pearson and Spearman correlations of the size and age features with signed log error, per county."""
    sales = load_county_sales(spark, data_dir, stage_dir)
    group_keys = ["county_name"]
    pearson = pearson_tests(sales, ERROR, domain.SIZE_COLUMNS, group_keys)
    spearman = spearman_tests(sales, ERROR, domain.SIZE_COLUMNS, group_keys)
    correlations = pearson.withColumnsRenamed(
        {"r": "pearson_r", "p_value": "pearson_p"}
    ).join(
        spearman.withColumnsRenamed({"r": "spearman_rho", "p_value": "spearman_p"}),
        [*group_keys, "feature", "n"],
    )
    return round_columns(correlations, ["pearson_p", "spearman_p"], 3)


def county_error_anova(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Run a one-way ANOVA to test whether mean log error differs between counties."""
    return round_columns(
        anova(load_county_sales(spark, data_dir, stage_dir), ERROR, ["county_name"]),
        ["f", "p_value"],
        3,
    )


def zip_error_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test per zip code, comparing the mean log error of all its sales with the overall mean."""
    sales = read_sales_with_parcels(spark, data_dir, ["regionidzip"]).where(
        is_finite("regionidzip")
    )
    results = round_columns(t_tests(sales, ERROR, ["regionidzip"]), ["p_value"], 3)
    return results.select(
        "regionidzip",
        "n",
        col("mean").alias("mean_logerror"),
        "std",
        "overall_mean",
        "t",
        "p_value",
        "significant",
    )


def _with_abs_error(sales: DataFrame) -> DataFrame:
    return sales.withColumn("error_size", F.abs(ERROR))
