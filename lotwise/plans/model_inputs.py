"""Data splitting and feature scaling for the error models. Scaling parameters are fitted on training rows only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators.encoding import with_indicators
from lotwise.operators.missing import nan_to_null
from lotwise.operators.scaling import fit_standard_scaling, standardize
from lotwise.operators.splits import (
    SPLIT_COLUMN,
    SplitPlan,
    is_train,
    with_exact_split,
    with_split,
)
from lotwise.plans.cleaning import cleaned_table
from lotwise.plans.domain import (
    COORDINATES,
    ERROR,
    MEASURE_COLUMNS,
    PARCEL_ID,
    PARCEL_SPLIT,
)
from lotwise.sources.schemas import PROPERTIES
from lotwise.sources.scratch import materialize_from, releasing_scratch
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table

# Input features for the error models. The pooled model leaves two of them unscaled.
ERROR_FEATURES = (
    "garage_sqft",
    "age",
    "beds",
    "garage",
    "fireplace",
    "bath",
    "land_price",
    "bed_bath_ratio",
    "lot_sqft",
    "tax_amount",
    "hottub_spa",
)
UNSCALED_FEATURES = ("land_price", "hottub_spa")
SCALED_FEATURES = tuple(
    name for name in ERROR_FEATURES if name not in UNSCALED_FEATURES
)

# The city of Los Angeles is the baseline category, so it has no indicator column.
COUNTY_INDICATORS = {
    "county_orange": "Orange",
    "county_ventura": "Ventura",
    "county_la": "LA",
}
POOLED_FEATURES = (*SCALED_FEATURES, *UNSCALED_FEATURES, *COUNTY_INDICATORS)

COUNTY_SCALING_TABLE = "county_feature_scaling"


def build_split_table(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Return the cleaned table with a `split` column assigned by parcel ID."""
    return with_split(
        cleaned_table(spark, data_dir, stage_dir), PARCEL_ID, PARCEL_SPLIT
    )


def materialize_split_table(
    spark: SparkSession, data_dir: str, stage_dir: str | None, columns: Sequence[str]
) -> DataFrame:
    """Materialize selected `build_split_table` columns to scratch space so multi-pass jobs clean and split only once."""
    return materialize_from(
        lambda: build_split_table(spark, data_dir, stage_dir).select(
            SPLIT_COLUMN, *dict.fromkeys(columns)
        )
    )


def with_pooled_features(sales: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Standardize the features of a split table, save the scaling parameters and add county indicator columns."""
    scaling_params = outputs.save(
        "feature_scaling",
        fit_standard_scaling(sales.where(is_train()), SCALED_FEATURES),
    )
    return with_indicators(
        standardize(sales, scaling_params, SCALED_FEATURES),
        "county_name",
        COUNTY_INDICATORS,
    )


@releasing_scratch()
def prepare_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Save training, validation and test sets of `POOLED_FEATURES` and the target, partitioned by split."""
    outputs = OutputFolder(spark, output_dir)
    inputs = with_pooled_features(
        build_split_table(spark, data_dir, stage_dir), outputs
    )
    return outputs.save(
        "model_inputs",
        inputs.select(PARCEL_ID, SPLIT_COLUMN, *POOLED_FEATURES, ERROR),
        partition_by=[SPLIT_COLUMN],
    )


def standardize_train_rows(
    spark: SparkSession, data_dir: str, stage_dir: str | None = None
) -> DataFrame:
    """Return the training rows with all `MEASURE_COLUMNS` standardized, for exploratory clustering."""
    train = build_split_table(spark, data_dir, stage_dir).where(is_train())
    scaled = standardize(
        train, fit_standard_scaling(train, MEASURE_COLUMNS), MEASURE_COLUMNS
    )
    return scaled.select(PARCEL_ID, *MEASURE_COLUMNS, *COORDINATES, "county_number")


def standardize_by_county(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage_dir: str | None = None,
) -> DataFrame:
    """Fit and save scaling parameters on each county's training rows, then standardize `ERROR_FEATURES` in all splits."""
    group_keys = ["county_name"]
    sales = build_split_table(spark, data_dir, stage_dir).dropna(subset=group_keys)
    fitted_params = fit_standard_scaling(
        sales.where(is_train()), ERROR_FEATURES, group_keys
    )
    scaling_params = OutputFolder(spark, output_dir).save(
        COUNTY_SCALING_TABLE, fitted_params
    )
    return standardize(sales, scaling_params, ERROR_FEATURES, group_keys).select(
        PARCEL_ID, *group_keys, SPLIT_COLUMN, *ERROR_FEATURES, ERROR
    )


def split_exact_sizes(
    spark: SparkSession,
    data_dir: str,
    train: float = PARCEL_SPLIT.train,
    validate: float = PARCEL_SPLIT.validate,
    seed: int = PARCEL_SPLIT.seed,
) -> DataFrame:
    """Randomly split all parcels into training, validation and test sets with exactly the given fractions."""
    parcels = nan_to_null(
        read_table(spark, data_dir, PROPERTIES).select(PARCEL_ID, "fips")
    )
    return with_exact_split(parcels, PARCEL_ID, SplitPlan(train, validate, seed))
