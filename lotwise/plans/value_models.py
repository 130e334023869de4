"""Train and apply linear regression models of assessed home value."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, when

from lotwise.functions.labels import recode
from lotwise.functions.numeric import all_finite, floor_double, is_finite
from lotwise.operators.missing import non_finite_to_null
from lotwise.operators.regression import fit_least_squares, predict
from lotwise.operators.reshape import fill_missing_keys
from lotwise.operators.splits import is_train, with_split
from lotwise.plans.acquisition import filter_single_family_homes
from lotwise.plans.domain import LOS_ANGELES, ORANGE, PARCEL_ID, PARCEL_SPLIT, VENTURA
from lotwise.sources.schemas import HOME_VALUES, LAND_USES, PROPERTIES
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_table, read_tables

TAX_VALUE = "tax_value"

# County labels used in model and table names.
MODEL_PREFIXES = {LOS_ANGELES: "la", ORANGE: "or", VENTURA: "vent"}
TABLE_NAMES = {LOS_ANGELES: "la", ORANGE: "orange", VENTURA: "ventura"}


@dataclass(frozen=True)
class ModelFamily:
    """Models that share a feature set: one per county, plus a pooled model over all homes if `has_pooled` is set."""

    name: str
    features: tuple[str, ...]
    has_pooled: bool = False

    @property
    def county_models(self) -> dict[int, str]:
        """Model names keyed by county FIPS code."""
        return {
            fips: f"{prefix}_{self.name}_model"
            for fips, prefix in MODEL_PREFIXES.items()
        }

    @property
    def pooled_models(self) -> list[str]:
        """The name of the pooled model, if there is one."""
        return [f"{self.name}_model"] if self.has_pooled else []

    @property
    def models(self) -> list[str]:
        """The names of all models in the family."""
        return [*self.pooled_models, *self.county_models.values()]

    @property
    def table_name(self) -> str:
        """The name of the table that stores the fitted models."""
        return f"{self.name}_value_models"

    def county_model(self) -> Column:
        """Map `fips` to the county's model name, or null for counties without a model."""
        return recode("fips", self.county_models).alias("model")

    def usable(self, homes: DataFrame) -> DataFrame:
        """Filter to homes whose value and features are all finite."""
        return homes.where(all_finite([TAX_VALUE, *self.features]))

    def model_rows(self, homes: DataFrame) -> DataFrame:
        """Explode valid homes into one row per applicable `model`, so all models are processed in a single pass."""
        model_names = array(*map(lit, self.pooled_models), self.county_model())
        return (
            self.usable(homes)
            .withColumn("model", explode(model_names))
            .where(isnotnull("model"))
        )

    def fit(self, homes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Fit every model that has rows in `homes`, separately for each `by` group."""
        return fit_least_squares(
            self.model_rows(homes), TAX_VALUE, self.features, ["model", *by]
        )

    def score(
        self, homes: DataFrame, models: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return `model_rows` with a `predicted` column computed from the fitted `models`."""
        return predict(self.model_rows(homes), models, self.features, ["model", *by])

    def train_and_save(self, homes: DataFrame, outputs: OutputFolder) -> DataFrame:
        """Fit on the training set and save one row per model. Models without training rows get null coefficients."""
        fitted = self.fit(homes.where(is_train())).select(
            "model", "n", "intercept", *self.features
        )
        return outputs.save(
            self.table_name,
            fill_missing_keys(fitted, ["model"], self.models, zero=["n"]),
        )

    def estimate_parcels(self, properties: DataFrame, models: DataFrame) -> DataFrame:
        """Score `properties`, returning each parcel's county `model`, `predicted_value` and `assessed_value`."""
        parcels = _to_home_values(properties).select("*", self.county_model())
        predictions = predict(
            parcels, models, self.features, ["model"], "predicted_value"
        )
        return predictions.select(
            PARCEL_ID,
            "model",
            "predicted_value",
            col(TAX_VALUE).alias("assessed_value"),
        )


SIMPLE = ModelFamily("simple", ("bedrooms", "baths", "sq_feet"), has_pooled=True)
EXTENDED = ModelFamily(
    "complex", ("bedrooms", "bath_adv", "squared_sq_feet", "lot_size", "year_built")
)


def split_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the home values table and assign each parcel to a `split`."""
    return with_split(read_table(spark, data_dir, HOME_VALUES), PARCEL_ID, PARCEL_SPLIT)


def county_model_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the simple model's valid input rows, partitioned by county, and return the saved table."""
    homes = SIMPLE.usable(read_table(spark, data_dir, HOME_VALUES)).where(
        col("fips").isin(*TABLE_NAMES)
    )
    model_inputs = homes.select(
        recode("fips", TABLE_NAMES).alias("county"),
        PARCEL_ID,
        TAX_VALUE,
        *SIMPLE.features,
    )
    return OutputFolder(spark, output_dir).save(
        "county_model_tables", model_inputs, partition_by=["county"]
    )


def fit_simple_value_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress value on bedrooms, baths and square footage, pooled and per county, and save the four models."""
    return SIMPLE.train_and_save(
        split_homes(spark, data_dir), OutputFolder(spark, output_dir)
    )


def fit_extended_value_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a five-feature value model for each of the three counties."""
    models = EXTENDED.train_and_save(
        split_homes(spark, data_dir), OutputFolder(spark, output_dir)
    )
    fips = recode(
        "model", {name: fips for fips, name in EXTENDED.county_models.items()}
    ).cast("bigint")
    return models.select(
        "model", fips.alias("fips"), "n", "intercept", *EXTENDED.features
    )


def fit_city_value_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the simple model per city. Cities without a unique least-squares solution get null coefficients."""
    slope_names = {
        "bedroomcnt": "per_bedroom",
        "bathroomcnt": "per_bath",
        "calculatedfinishedsquarefeet": "per_sqft",
    }
    parcels = read_table(spark, data_dir, PROPERTIES).where(is_finite("regionidcity"))
    models = fit_least_squares(
        parcels, "taxvaluedollarcnt", list(slope_names), ["regionidcity"]
    ).withColumnsRenamed(slope_names)
    fit_columns = [
        when(col("is_unique"), col(name)).alias(name)
        for name in ("intercept", *slope_names.values(), "r2")
    ]
    return models.select("regionidcity", "n", *fit_columns)


def score_roll_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict every single-family parcel's value with the extended models and save the predictions.

    Models are loaded from `model_dir`. If it is not set, they are trained and saved first.
    """
    outputs = OutputFolder(spark, output_dir)
    if model_dir is None:
        models = EXTENDED.train_and_save(split_homes(spark, data_dir), outputs)
    else:
        models = OutputFolder(spark, model_dir).table(EXTENDED.table_name).read()
    tables = read_tables(spark, data_dir, [PROPERTIES, LAND_USES])
    homes = filter_single_family_homes(tables[PROPERTIES], tables[LAND_USES])
    return outputs.save("scored_parcels", EXTENDED.estimate_parcels(homes, models))


def _to_home_values(properties: DataFrame) -> DataFrame:
    """Map property records to the columns of the home values table."""
    bathrooms = col("bathroomcnt")
    area = col("calculatedfinishedsquarefeet")
    homes = properties.select(
        PARCEL_ID,
        "fips",
        col("taxvaluedollarcnt").alias(TAX_VALUE),
        col("bedroomcnt").alias("bedrooms"),
        floor_double(bathrooms).alias("baths"),
        area.alias("sq_feet"),
        bathrooms.alias("bath_adv"),
        (area * area).alias("squared_sq_feet"),
        col("lotsizesquarefeet").alias("lot_size"),
        col("yearbuilt").alias("year_built"),
    )
    return non_finite_to_null(homes)
