"""Feature engineering for parcels and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_subtract, when
from pyspark.sql.types import StringType

from lotwise.functions.bins import interval_label
from lotwise.functions.columns import columns_of_type
from lotwise.functions.labels import parse_digits, recode
from lotwise.functions.numeric import rounded_ratio, truncate_to_integer
from lotwise.operators.encoding import fit_levels, with_hot_levels
from lotwise.operators.missing import non_finite_to_null, fill_nulls_with_zero
from lotwise.operators.ranks import with_average_rank
from lotwise.plans import domain
from lotwise.plans.acquisition import read_sales_with_parcels
from lotwise.plans.domain import ERROR, PARCEL_ID, SALE_DATE
from lotwise.sources.schemas import PROPERTIES
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table

_COUNT_COLUMNS = ("bath", "beds", *domain.AMENITY_COLUMNS)
_CONTINUOUS_COLUMNS = (
    "sqft",
    "garage_sqft",
    "lot_sqft",
    "year_built",
    *domain.PRICE_COLUMNS,
)
_LOCATION_COLUMNS = (*domain.REGION_COLUMNS, *domain.COORDINATES)


def with_short_names(parcels: DataFrame) -> DataFrame:
    """Rename columns to their short names and zero-fill null amenities. Numeric inputs must be finite or null."""
    return fill_nulls_with_zero(
        parcels.withColumnsRenamed(domain.COLUMN_RENAMES), domain.ZERO_FILL_COLUMNS
    )


def with_features(parcels: DataFrame) -> DataFrame:
    """Truncate measures to integers and derive age, bed/bath ratio, land use code and county.

    Expects the output of `with_short_names`.
    """
    has_pool_by_flag = (col("pool") == 0) & (col("pool_10") == 1)
    land_code = coalesce(
        recode("county_land_code", domain.ALPHANUMERIC_LAND_CODES),
        parse_digits("county_land_code"),
    )
    return (
        parcels.withColumn("pool", when(has_pool_by_flag, 1.0).otherwise(col("pool")))
        .withColumns(
            {
                **{
                    name: truncate_to_integer(name, "smallint")
                    for name in _COUNT_COLUMNS
                },
                **{
                    name: truncate_to_integer(name)
                    for name in (*_CONTINUOUS_COLUMNS, *_LOCATION_COLUMNS)
                },
                "county_land_code": land_code,
                "county_name": domain.county_name("city_id"),
            }
        )
        .withColumns(
            {
                "age": try_subtract(lit(domain.STUDY_YEAR), "year_built"),
                "bed_bath_ratio": rounded_ratio("beds", "bath"),
                "county_number": recode("county_name", domain.COUNTY_NUMBERS).cast(
                    "smallint"
                ),
            }
        )
    )


def derive_roll_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive model features for all parcels, including unsold ones. Features that cannot be derived are null."""
    properties = non_finite_to_null(read_table(spark, data_dir, PROPERTIES))
    return with_features(with_short_names(properties)).select(
        PARCEL_ID,
        *domain.ROOM_COLUMNS,
        "age",
        "fireplace",
        "garage",
        "garage_sqft",
        "hottub_spa",
        "pool",
        "county_land_code",
        "county_name",
        "county_number",
    )


def bin_age_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sale that has a matching parcel with its house age bin and log error bin."""
    sales = non_finite_to_null(read_sales_with_parcels(spark, data_dir, ["yearbuilt"]))
    sales_with_age = sales.select(
        PARCEL_ID, SALE_DATE, ERROR, (domain.STUDY_YEAR - col("yearbuilt")).alias("age")
    )
    return sales_with_age.withColumns(
        {
            "age_bins": interval_label("age", domain.AGE_BIN_EDGES),
            "log_bins": interval_label(ERROR, domain.ERROR_BIN_EDGES),
        }
    )


def one_hot_text_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the properties table's string columns as a sparse vector per parcel. Saves the indexed levels."""
    properties = read_table(spark, data_dir, PROPERTIES)
    string_columns = columns_of_type(properties, StringType)
    levels = OutputFolder(spark, output_dir).save(
        "text_levels", fit_levels(properties, string_columns), partition_by=["column"]
    )
    return with_hot_levels(
        properties.select(PARCEL_ID, *string_columns), levels, string_columns
    ).select(PARCEL_ID, "width", "hot")


def average_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's exact global rank by assessed value. Ties get their average rank."""
    values = read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_ID, col("taxvaluedollarcnt").alias("value")
    )
    return with_average_rank(non_finite_to_null(values), "value", "average_rank")
