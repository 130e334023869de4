"""Jobs that join the properties, sales and lookup tables."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit

from lotwise.functions.labels import recode
from lotwise.operators.joins import (
    key_coverage,
    deduplicate_by_key,
    latest_per_key,
    lookup_join,
)
from lotwise.operators.missing import all_not_null, nan_to_null, non_finite_to_null
from lotwise.operators.reshape import fill_missing_keys, union_all
from lotwise.plans.domain import (
    COORDINATES,
    ERROR,
    PARCEL_ID,
    SALE_DATE,
    SINGLE_FAMILY,
    STUDY_YEAR,
)
from lotwise.sources.formats import CSV
from lotwise.sources.schemas import (
    ACQUIRED_SCHEMA,
    LAND_USES,
    LOOKUP_CODES,
    LOOKUP_DESCRIPTIONS,
    LOOKUPS,
    PROPERTIES,
    SALES,
)
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table, read_tables

SOURCE_TABLES = (PROPERTIES, SALES, *LOOKUPS)
FIRST_DAY = date(STUDY_YEAR, 1, 1)
LAST_DAY = date(STUDY_YEAR, 12, 31)


def acquired_table(
    spark: SparkSession, data_dir: str, keep_infinities: bool = True
) -> DataFrame:
    """Join single-family parcels that have coordinates to their latest sale and lookup descriptions (62 flat columns).

    All sales tied for the latest date are kept. A parcel whose latest sale is after the study year is excluded,
    even if it was also sold during that year. NaN becomes null, as do infinities unless `keep_infinities` is set.
    """
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    return build_acquired_table(tables[SALES], tables, keep_infinities)


def acquire_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquired table with its seven lookup codes and descriptions packed into two arrays."""
    return pack_lookups(acquired_table(spark, data_dir))


def acquired_snapshot(
    spark: SparkSession, data_dir: str, snapshot_dir: str, refresh: bool = False
) -> DataFrame:
    """Read the acquired table's CSV snapshot, building it first if it is missing or incomplete, or `refresh` is set.

    Empty strings are read back as null; all other values round-trip unchanged.
    """
    snapshot = OutputFolder(spark, snapshot_dir).table(
        "acquired_snapshot", ACQUIRED_SCHEMA, CSV
    )
    return snapshot.read_or_build(lambda: acquired_table(spark, data_dir), refresh)


def cache_acquired_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Ensure a CSV snapshot of the acquired table exists, then read it back as a downstream reader would."""
    snapshot_dir = OutputFolder(spark, output_dir).path
    acquired_snapshot(spark, data_dir, snapshot_dir, refresh)
    return pack_lookups(acquired_snapshot(spark, data_dir, snapshot_dir))


def latest_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's latest sale across the full history, keeping ties on the sale date."""
    latest_sales = latest_per_key(
        read_table(spark, data_dir, SALES), [PARCEL_ID], SALE_DATE
    )
    return nan_to_null(latest_sales.select(PARCEL_ID, SALE_DATE, ERROR))


def last_2017_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sale in the study year as exactly one row per sold parcel with coordinates, for any land use."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    sales = deduplicate_by_key(
        tables[SALES].where(col(SALE_DATE).between(FIRST_DAY, LAST_DAY)),
        [PARCEL_ID],
        SALE_DATE,
    )
    sold_parcels = _with_descriptions(
        _filter_valid_coordinates(tables[PROPERTIES]).join(sales, PARCEL_ID),
        tables,
        LOOKUPS,
    )
    return nan_to_null(
        sold_parcels.select(
            PARCEL_ID,
            SALE_DATE,
            ERROR,
            "fips",
            *COORDINATES,
            *LOOKUP_DESCRIPTIONS.values()
        )
    )


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows and keys per foreign key: the parcel ID in sales and each lookup code in properties."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    target_tables = {
        PARCEL_ID: PROPERTIES,
        **{code: table for table, code in LOOKUP_CODES.items()},
    }

    def unpivot_keys(table: str, *columns: str) -> DataFrame:
        return tables[table].unpivot([], list(columns), "key_column", "key")

    foreign_keys = unpivot_keys(SALES, PARCEL_ID).unionByName(
        unpivot_keys(PROPERTIES, *LOOKUP_CODES.values())
    )
    primary_keys = union_all(
        unpivot_keys(table, column) for column, table in target_tables.items()
    )
    coverage = key_coverage(foreign_keys, primary_keys, "key", by=["key_column"])
    count_columns = coverage.columns[1:]
    return fill_missing_keys(
        coverage, ["key_column"], target_tables, zero=count_columns
    ).select(
        "key_column",
        recode("key_column", target_tables).alias("target_table"),
        *count_columns
    )


def get_sold_homes(
    sales: DataFrame, tables: Mapping[str, DataFrame], keep_infinities: bool = True
) -> DataFrame:
    """Join single-family parcels with coordinates to their latest `sales`, dropping any sold after the study year."""
    to_null = nan_to_null if keep_infinities else non_finite_to_null
    homes = filter_single_family_homes(
        _filter_valid_coordinates(tables[PROPERTIES]), tables[LAND_USES]
    )
    latest_sales = latest_per_key(
        to_null(sales), [PARCEL_ID], SALE_DATE, join_to=to_null(homes)
    )
    return latest_sales.where(col(SALE_DATE) <= LAST_DAY)


def build_acquired_table(
    sales: DataFrame, tables: Mapping[str, DataFrame], keep_infinities: bool = True
) -> DataFrame:
    """Build the acquired table from the given `sales`."""
    # Join the descriptions last to minimize the size of the single shuffle of the wide properties table.
    sold_homes = get_sold_homes(sales, tables, keep_infinities).withColumn(
        LOOKUP_DESCRIPTIONS[LAND_USES], lit(SINGLE_FAMILY)
    )
    enriched = _with_descriptions(
        sold_homes, tables, [table for table in LOOKUPS if table != LAND_USES]
    )
    return enriched.select(ACQUIRED_SCHEMA.names)


def filter_single_family_homes(
    properties: DataFrame, land_uses: DataFrame
) -> DataFrame:
    """Keep parcels whose land use description exactly matches `SINGLE_FAMILY`."""
    join_key = LOOKUP_CODES[LAND_USES]
    single_family_codes = land_uses.where(
        col(LOOKUP_DESCRIPTIONS[LAND_USES]) == SINGLE_FAMILY
    ).select(join_key)
    return lookup_join(properties, single_family_codes, [join_key])


def read_sales_with_parcels(
    spark: SparkSession, data_dir: str, property_columns: Sequence[str]
) -> DataFrame:
    """Read sales of any date that match a parcel in the properties table, adding its `property_columns`."""
    tables = read_tables(spark, data_dir, [SALES, PROPERTIES])
    return lookup_join(
        tables[SALES].where(isnotnull(PARCEL_ID)),
        tables[PROPERTIES].select(PARCEL_ID, *property_columns),
        [PARCEL_ID],
    )


def pack_lookups(acquired: DataFrame) -> DataFrame:
    """Replace the seven lookup codes and descriptions with the arrays `lookup_codes` and `lookup_descs`."""
    codes = list(LOOKUP_CODES.values())
    descriptions = list(LOOKUP_DESCRIPTIONS.values())
    packed = acquired.withColumns(
        {"lookup_codes": array(codes), "lookup_descs": array(descriptions)}
    )
    return packed.drop(*codes, *descriptions)


def _filter_valid_coordinates(properties: DataFrame) -> DataFrame:
    """Keep parcels with both coordinates. The null filter is pushed down to the scan; `dropna` also removes NaN."""
    return properties.where(all_not_null(COORDINATES)).dropna(subset=COORDINATES)


def _with_descriptions(
    parcels: DataFrame, tables: Mapping[str, DataFrame], lookups: Sequence[str]
) -> DataFrame:
    for table in lookups:
        parcels = lookup_join(parcels, tables[table], [LOOKUP_CODES[table]], "left")
    return parcels
