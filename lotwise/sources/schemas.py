"""Input table schemas and schema validation."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _fields(data_type: DataType, names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names.split()]


_BIGINT = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_DATE = DateType()

PROPERTIES = "properties_2017"
SALES = "predictions_2017"
HOME_VALUES = "home_values"
CUSTOMERS = "mall_customers"
EXTRACT_LINES = "snapshot_lines"
LAND_USES = "propertylandusetype"

# Lookup tables that map assessment roll codes to descriptions.
LOOKUPS = (
    "airconditioningtype",
    "architecturalstyletype",
    "buildingclasstype",
    "heatingorsystemtype",
    LAND_USES,
    "storytype",
    "typeconstructiontype",
)
LOOKUP_CODES = {table: f"{table}id" for table in LOOKUPS}
LOOKUP_DESCRIPTIONS = {table: f"{table.removesuffix('type')}desc" for table in LOOKUPS}

_ROLL_FIELDS = [
    *_fields(_BIGINT, "parcelid id airconditioningtypeid architecturalstyletypeid"),
    *_fields(_DOUBLE, "basementsqft bathroomcnt bedroomcnt"),
    *_fields(_BIGINT, "buildingclasstypeid buildingqualitytypeid"),
    *_fields(
        _DOUBLE,
        "calculatedbathnbr finishedfloor1squarefeet calculatedfinishedsquarefeet",
    ),
    *_fields(
        _DOUBLE, "finishedsquarefeet12 finishedsquarefeet50 finishedsquarefeet6 fips"
    ),
    *_fields(
        _DOUBLE, "fireplacecnt fullbathcnt garagecarcnt garagetotalsqft hashottuborspa"
    ),
    *_fields(_BIGINT, "heatingorsystemtypeid"),
    *_fields(
        _DOUBLE,
        "latitude longitude lotsizesquarefeet poolcnt poolsizesum pooltypeid10 pooltypeid2 pooltypeid7",
    ),
    *_fields(_STRING, "propertycountylandusecode"),
    *_fields(_BIGINT, "propertylandusetypeid"),
    *_fields(_STRING, "propertyzoningdesc"),
    *_fields(
        _DOUBLE,
        "rawcensustractandblock regionidcity regionidcounty regionidneighborhood regionidzip roomcnt",
    ),
    *_fields(_BIGINT, "storytypeid typeconstructiontypeid"),
    *_fields(
        _DOUBLE, "unitcnt yardbuildingsqft17 yardbuildingsqft26 yearbuilt fireplaceflag"
    ),
    *_fields(
        _DOUBLE,
        "structuretaxvaluedollarcnt taxvaluedollarcnt assessmentyear landtaxvaluedollarcnt taxamount",
    ),
    *_fields(_STRING, "taxdelinquencyflag"),
    *_fields(_DOUBLE, "censustractandblock"),
]
_SALE_FIELDS = [*_fields(_DOUBLE, "logerror"), *_fields(_DATE, "transactiondate")]

TABLE_SCHEMAS = {
    PROPERTIES: StructType(_ROLL_FIELDS),
    SALES: StructType([*_fields(_BIGINT, "parcelid"), *_SALE_FIELDS]),
    HOME_VALUES: StructType(
        _fields(_BIGINT, "parcelid fips")
        + _fields(
            _DOUBLE,
            "tax_value bedrooms baths sq_feet bath_adv squared_sq_feet lot_size year_built",
        )
    ),
    CUSTOMERS: StructType(
        _fields(_BIGINT, "customer_id")
        + _fields(_STRING, "gender")
        + _fields(_BIGINT, "age annual_income spending_score")
    ),
    EXTRACT_LINES: StructType(
        _fields(_BIGINT, "line_id") + _fields(_STRING, "file_name line_text")
    ),
    **{
        table: StructType(
            _fields(_BIGINT, LOOKUP_CODES[table])
            + _fields(_STRING, LOOKUP_DESCRIPTIONS[table])
        )
        for table in LOOKUPS
    },
}

# Schema of the acquired table and saved extracts: a parcel joined with one sale and its lookup descriptions.
ACQUIRED_SCHEMA = StructType(
    [
        *_ROLL_FIELDS,
        *_SALE_FIELDS,
        *(StructField(name, _STRING) for name in LOOKUP_DESCRIPTIONS.values()),
    ]
)


def check_schema(
    df: DataFrame,
    schema: StructType,
    source: str,
    allowed_casts: Collection[tuple[str, str]] = (),
) -> DataFrame:
    """Return the declared columns in schema order, or raise a `SchemaError` listing every mismatch.

    `allowed_casts` lists the (actual, expected) type pairs that are cast instead of rejected.
    """
    actual_types = dict(df.dtypes)
    expected_types = [(field.name, field.dataType.simpleString()) for field in schema]
    mismatches = [
        (
            f"column {name} is {actual_types[name]}, expected {dtype}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, dtype in expected_types
        if actual_types.get(name) != dtype
        and (actual_types.get(name), dtype) not in allowed_casts
    ]
    if mismatches:
        raise SchemaError(
            f"{source} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return df if df.dtypes == expected_types else df.to(schema)
