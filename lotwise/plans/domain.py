"""Shared definitions for the property data: column names, codes, thresholds and feature sets."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from lotwise.functions.labels import recode
from lotwise.operators.splits import SplitPlan

PARCEL_ID = "parcelid"
SALE_DATE = "transactiondate"
ERROR = "logerror"

SEED = 42
STUDY_YEAR = 2017
PARCEL_SPLIT = SplitPlan(train=0.56, validate=0.24, seed=SEED)
SINGLE_FAMILY = "Single Family Residential"

# An absolute log error at or above this threshold is an outlier.
MAX_ABS_LOG_ERROR = 0.55

# Edges of the right-closed bins for house age and log error.
AGE_BIN_EDGES = (0, 20, 40, 60, 80, 100, 130)
ERROR_BIN_EDGES = (-0.55, -0.25, 0.0, 0.25, 0.55)

# Map grid axes and the number of bins per axis.
MAP_AXES = {"longitude": "x_bin", "latitude": "y_bin"}
MAP_BINS = 100

# County FIPS codes and names. The city of Los Angeles is large enough to be treated as a separate county.
LOS_ANGELES, ORANGE, VENTURA = 6037, 6059, 6111
LOS_ANGELES_CITY = 12447
COUNTY_NAMES = {LOS_ANGELES: "LA", ORANGE: "Orange", VENTURA: "Ventura"}
COUNTY_NUMBERS = {"LA": 0, "LA_city": 1, "Ventura": 2, "Orange": 3}

# Numeric replacements for alphanumeric county land use codes.
ALPHANUMERIC_LAND_CODES = {"010G": 106, "010M": 107}

# Maps properties columns to their short names in cleaned tables, in source schema order.
COLUMN_RENAMES = {
    "bathroomcnt": "bath",
    "bedroomcnt": "beds",
    "calculatedfinishedsquarefeet": "sqft",
    "fireplacecnt": "fireplace",
    "fullbathcnt": "fullbath",
    "garagecarcnt": "garage",
    "garagetotalsqft": "garage_sqft",
    "hashottuborspa": "hottub_spa",
    "lotsizesquarefeet": "lot_sqft",
    "poolcnt": "pool",
    "pooltypeid10": "pool_10",
    "pooltypeid2": "pool_2",
    "pooltypeid7": "pool_7",
    "propertycountylandusecode": "county_land_code",
    "regionidcity": "city_id",
    "regionidzip": "zip",
    "unitcnt": "unit",
    "yearbuilt": "year_built",
    "structuretaxvaluedollarcnt": "structure_price",
    "taxvaluedollarcnt": "price",
    "landtaxvaluedollarcnt": "land_price",
    "taxamount": "tax_amount",
}

# Short names of the columns where a null in the assessor data means zero.
ZERO_FILL_COLUMNS = (
    "fireplace",
    "fullbath",
    "garage",
    "garage_sqft",
    "hottub_spa",
    "pool",
    "pool_10",
    "pool_2",
    "pool_7",
    "unit",
)

# Column groups of the cleaned table, in schema order.
SIZE_COLUMNS = ("sqft", "garage_sqft", "lot_sqft", "age")
PRICE_COLUMNS = ("structure_price", "price", "land_price", "tax_amount")
ROOM_COLUMNS = ("bath", "beds", "bed_bath_ratio")
REGION_COLUMNS = ("city_id", "zip")
COORDINATES = ("latitude", "longitude")
AMENITY_COLUMNS = ("fireplace", "garage", "hottub_spa", "pool")
COUNTY_COLUMNS = ("county_land_code", "county_number", "county_name")
MEASURE_COLUMNS = (*SIZE_COLUMNS, *PRICE_COLUMNS, *ROOM_COLUMNS)
CLEANED_COLUMNS = (
    PARCEL_ID,
    *MEASURE_COLUMNS,
    *REGION_COLUMNS,
    *COORDINATES,
    *AMENITY_COLUMNS,
    *COUNTY_COLUMNS,
    ERROR,
)


def is_identifier(name: str) -> bool:
    """Return whether a source column is an ID or lookup code, based on its `id` suffix."""
    return name.endswith("id")


def county_name(city_column: str = "regionidcity") -> Column:
    """Map `fips` and the city to 'LA', 'LA_city', 'Orange' or 'Ventura'. Other counties map to null."""
    is_la_city = (col("fips") == LOS_ANGELES) & (col(city_column) == LOS_ANGELES_CITY)
    return (
        when(is_la_city, "LA_city")
        .otherwise(recode("fips", COUNTY_NAMES))
        .alias("county_name")
    )
