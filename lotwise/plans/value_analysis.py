"""Distribution, geographic and correlation analysis of home values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
)

from lotwise.functions.columns import floating_columns
from lotwise.functions.labels import all_matching_labels, recode
from lotwise.functions.numeric import all_finite
from lotwise.operators.correlation import correlations, spearman_tests
from lotwise.operators.distributions import histogram, kernel_density, with_bins
from lotwise.operators.outliers import (
    box_plot_stats,
    find_iqr_outliers,
    trim,
    compute_trim_bounds,
)
from lotwise.operators.quantiles import quantiles
from lotwise.operators.reshape import fill_missing_keys, round_columns, unpivot_numeric
from lotwise.plans.domain import MAP_AXES, MAP_BINS, PARCEL_ID, county_name
from lotwise.plans.value_models import EXTENDED, SIMPLE, TAX_VALUE
from lotwise.sources.schemas import HOME_VALUES, PROPERTIES
from lotwise.sources.tables import read_table

CITY = "regionidcity"
ASSESSED_VALUE = "taxvaluedollarcnt"
HISTOGRAM_BINS = {"tax_value": 50, "sq_feet": 50, "bedrooms": 4, "baths": 4}


def value_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five quantiles of assessed value per city. Results are exact regardless of city size."""
    probabilities = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return quantiles(
        _load_city_values(spark, data_dir), ASSESSED_VALUE, probabilities, [CITY]
    )


def city_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parcels whose assessed value is outside their city's IQR fences."""
    return find_iqr_outliers(_load_city_values(spark, data_dir), ASSESSED_VALUE, [CITY])


def county_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parcels per county in each cell of a 100 by 100 spatial grid."""
    binned = with_bins(read_table(spark, data_dir, PROPERTIES), MAP_AXES, MAP_BINS)
    county = coalesce(county_name(), lit("unknown")).alias("county_name")
    return binned.groupBy(*MAP_AXES.values(), county).agg(count("*").alias("n"))


def value_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for each variable in the value models."""
    homes = read_table(spark, data_dir, HOME_VALUES)
    variables = floating_columns(homes)
    box_stats = box_plot_stats(unpivot_numeric(homes, variables), "value", ["name"])
    return fill_missing_keys(box_stats, ["name"], variables, zero=["n", "n_outliers"])


def value_histograms_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-county histograms of value, living area, bedrooms and baths, using shared bin edges."""
    values = unpivot_numeric(
        _load_county_homes(spark, data_dir), list(HISTOGRAM_BINS), keep=["fips"]
    )
    return histogram(
        values,
        "value",
        recode("name", HISTOGRAM_BINS),
        by=["name", "fips"],
        edges_by=["name"],
    )


def approx_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of value and living area per county, accurate to 1% of each curve's peak."""
    values = unpivot_numeric(
        _load_county_homes(spark, data_dir), [TAX_VALUE, "sq_feet"], keep=["fips"]
    )
    return kernel_density(
        values, "value", by=["name", "fips"], grid_by=["name"], cells_per_bandwidth=8
    )


def approx_trim_values(
    spark: SparkSession, data_dir: str, tail: float = 0.05
) -> DataFrame:
    """Drop the bottom and top `tail` fraction of each county's homes by value, using approximate quantiles."""
    homes = _load_county_homes(spark, data_dir).select(PARCEL_ID, "fips", TAX_VALUE)
    return trim(
        homes,
        TAX_VALUE,
        compute_trim_bounds(homes, TAX_VALUE, tail, 1 - tail, ["fips"], exact=False),
        ["fips"],
    )


def spearman_value_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Spearman rank correlation test between each feature and home value."""
    homes = read_table(spark, data_dir, HOME_VALUES)
    results = spearman_tests(
        homes,
        TAX_VALUE,
        [name for name in floating_columns(homes) if name != TAX_VALUE],
    )
    return round_columns(results, ["p_value"], 3).withColumnRenamed("r", "rho")


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank variables by correlation with home value, separately for the simple and extended models."""
    homes = read_table(spark, data_dir, HOME_VALUES)
    corr_df = correlations(homes, TAX_VALUE, floating_columns(homes)).withColumnRenamed(
        "feature", "name"
    )
    feature_sets = all_matching_labels(
        {
            family.name: col("name").isin(TAX_VALUE, *family.features)
            for family in (SIMPLE, EXTENDED)
        }
    )
    # Treat correlations that differ only by floating-point error as ties.
    rank_window = Window.partitionBy("feature_set").orderBy(
        F.round("r", 12).desc_nulls_last(), "name"
    )
    return corr_df.select(explode(feature_sets).alias("feature_set"), "*").withColumn(
        "position", row_number().over(rank_window)
    )


def _load_city_values(spark: SparkSession, data_dir: str) -> DataFrame:
    properties = read_table(spark, data_dir, PROPERTIES)
    return properties.where(all_finite([CITY, ASSESSED_VALUE])).select(
        PARCEL_ID, CITY, ASSESSED_VALUE
    )


def _load_county_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOME_VALUES).where(isnotnull("fips"))
