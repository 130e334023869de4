"""Evaluate the value models against each other and against constant baselines."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lotwise.functions.labels import recode
from lotwise.functions.numeric import truncate_double
from lotwise.operators.distributions import cell_columns, with_cells
from lotwise.operators.joins import join_summary
from lotwise.operators.metrics import (
    MEASURES,
    baselines,
    fit_measures,
    regression_metrics,
    stack_predictions,
    with_baselines,
)
from lotwise.operators.regression import fit_least_squares, predict
from lotwise.operators.reshape import fill_missing_keys, round_columns, union_all
from lotwise.operators.splits import SPLIT_COLUMN, SPLITS, TEST, TRAIN, is_train
from lotwise.plans.domain import PARCEL_ID
from lotwise.plans.value_models import (
    EXTENDED,
    SIMPLE,
    TAX_VALUE,
    ModelFamily,
    split_homes,
)
from lotwise.sources.scratch import materialize_from, releasing_scratch
from lotwise.sources.store import OutputFolder

(POOLED_MODEL,) = SIMPLE.pooled_models
REFERENCE_MODELS = ("target", "baseline_mean", "baseline_median")
BASELINE_MODELS = (*REFERENCE_MODELS, POOLED_MODEL)

# Number of predictors used to compute each model's adjusted R-squared.
PREDICTOR_COUNTS = {
    **dict.fromkeys(BASELINE_MODELS, 4),
    **dict.fromkeys(SIMPLE.county_models.values(), 5),
    **dict.fromkeys(EXTENDED.county_models.values(), 6),
}


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training home's value using the mean, the median and the pooled regression model."""
    return _with_baseline_predictions(split_homes(spark, data_dir)).select(
        PARCEL_ID, *BASELINE_MODELS
    )


@releasing_scratch()
def compare_value_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save training metrics for the baselines, the pooled model and both models of each county."""
    train = split_homes(spark, data_dir).where(is_train())
    fit_stats = join_summary(
        _fit_statistics(train), baselines(SIMPLE.usable(train), TAX_VALUE)
    )
    comparison = _build_comparison_report(
        fit_stats, {name: col(name) for name in REFERENCE_MODELS[1:]}
    )
    return OutputFolder(spark, output_dir).save("value_model_comparison", comparison)


def explained_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's explained and unexplained fraction of variance, based on adjusted R-squared."""
    fit_stats = _fit_statistics(split_homes(spark, data_dir).where(is_train()))
    metrics = _build_comparison_report(
        fit_stats, {"baseline_mean": truncate_double("target_mean")}
    ).where(col("model") != "target")
    return metrics.selectExpr(
        "model", "adj_r2 AS explained", "1 - adj_r2 AS unexplained"
    )


@releasing_scratch()
def holdout_value_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the extended models on the test set and save their metrics alongside the training baselines.

    Each county is reported twice: fitted on its training rows, which gives the out-of-sample estimate, and refitted
    on its test rows, which gives an upper bound on the model's test performance.
    """
    homes = split_homes(spark, data_dir)
    fit_splits = [TRAIN, TEST]
    fit_rows = homes.where(col(SPLIT_COLUMN).isin(fit_splits)).withColumnRenamed(
        SPLIT_COLUMN, "fit_split"
    )
    test_rows = homes.where(col(SPLIT_COLUMN) == TEST).withColumn(
        "fit_split", explode(lit(fit_splits))
    )
    county_preds = EXTENDED.score(
        test_rows, EXTENDED.fit(fit_rows, by=["fit_split"]), by=["fit_split"]
    )
    baseline_preds = stack_predictions(
        _with_baseline_predictions(homes),
        BASELINE_MODELS,
        keep=[SPLIT_COLUMN, TAX_VALUE],
    )
    scored = union_all(
        [baseline_preds.withColumn("fit_split", lit(TRAIN)), county_preds]
    )
    expected_keys = [
        *product(BASELINE_MODELS, [TRAIN], [TRAIN]),
        *product(EXTENDED.models, fit_splits, [TEST]),
    ]
    report = _build_metrics_report(
        scored.withColumnRenamed(SPLIT_COLUMN, "score_split"),
        ["model", "fit_split", "score_split"],
        expected_keys,
    )
    return OutputFolder(spark, output_dir).save("value_model_holdout", report)


def models_beat_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model on the training set and check whether its SSE on each split beats that split's mean baseline."""
    homes = split_homes(spark, data_dir)
    scored = union_all(
        _train_and_score(family, homes) for family in (SIMPLE, EXTENDED)
    ).dropna(subset=["predicted"])
    metrics = regression_metrics(
        scored,
        TAX_VALUE,
        "predicted",
        recode("model", PREDICTOR_COUNTS),
        ["model", SPLIT_COLUMN],
    )
    results = metrics.select(
        "model", SPLIT_COLUMN, "n", "sse", "baseline_sse", "beats_baseline"
    )
    return fill_missing_keys(
        results,
        ["model", SPLIT_COLUMN],
        product([*SIMPLE.models, *EXTENDED.models], SPLITS),
        zero=["n"],
    )


def value_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's actual value, predicted value and residual under its county's extended model."""
    scored = _train_and_score(EXTENDED, split_homes(spark, data_dir))
    return scored.select(
        PARCEL_ID,
        "fips",
        SPLIT_COLUMN,
        TAX_VALUE,
        "predicted",
        (col(TAX_VALUE) - col("predicted")).alias("residual"),
    )


def value_residual_grid(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Bin actual vs. predicted value per county, returning each cell's edges, home count and mean residual.

    Both axes use the same bins, so accurate predictions fall on the diagonal.
    """
    residuals = materialize_from(
        lambda: value_model_residuals(spark, data_dir).drop(PARCEL_ID, SPLIT_COLUMN)
    )
    binned = with_cells(
        residuals,
        {TAX_VALUE: "actual", "predicted": "predicted"},
        bins,
        shared_range=True,
    )
    return binned.groupBy(
        "fips", *cell_columns("actual"), *cell_columns("predicted")
    ).agg(count("*").alias("n"), avg("residual").alias("mean_residual"))


def _train_and_score(family: ModelFamily, homes: DataFrame) -> DataFrame:
    return family.score(homes, family.fit(homes.where(is_train())))


def _with_baseline_predictions(homes: DataFrame) -> DataFrame:
    """Return valid training rows with perfect (`target`), mean, median and pooled model predictions."""
    train = with_baselines(
        SIMPLE.usable(homes.where(is_train())), TAX_VALUE
    ).withColumn("target", col(TAX_VALUE))
    return predict(
        train,
        fit_least_squares(train, TAX_VALUE, SIMPLE.features),
        SIMPLE.features,
        output=POOLED_MODEL,
    )


def _fit_statistics(train: DataFrame) -> DataFrame:
    """Return each model's in-sample sums of squares. Fitting computes them, so no scoring pass is needed."""
    fits = [
        fit_least_squares(
            family.model_rows(train),
            TAX_VALUE,
            family.features,
            ["model"],
            squares=True,
        )
        for family in (SIMPLE, EXTENDED)
    ]
    return union_all(fits).select("model", "n", "target_mean", "ess", "sse")


def _build_comparison_report(
    fit_stats: DataFrame, baseline_values: Mapping[str, Column]
) -> DataFrame:
    """Report metrics for the fitted models, plus a perfect predictor and constant baselines on the pooled rows."""
    n = col("n")
    ess = col("ess")
    sse = col("sse")
    tss = col("spread")

    def build_entry(model: Column, explained_ss: Column, residual_ss: Column) -> Column:
        return struct(
            model.alias("model"), explained_ss.alias("ess"), residual_ss.alias("sse")
        )

    baseline_bias_ss = {
        name: n * (value - col("target_mean")) ** 2
        for name, value in baseline_values.items()
    }
    baseline_entries = [
        build_entry(lit(name), bias_ss, tss + bias_ss)
        for name, bias_ss in baseline_bias_ss.items()
    ]
    model_entry = build_entry(col("model"), ess, sse)
    target_entry = build_entry(lit("target"), tss, lit(0.0))
    entries = when(
        col("model") == POOLED_MODEL,
        array(model_entry, target_entry, *baseline_entries),
    ).otherwise(array(model_entry))
    sums_of_squares = fit_stats.select(
        "n", (ess + sse).alias("spread"), entries.alias("entries")
    ).select("*", inline("entries"))
    metrics = sums_of_squares.select(
        "model", "n", *fit_measures(n, ess, sse, tss, recode("model", PREDICTOR_COUNTS))
    )
    return _format_metrics(
        metrics,
        ["model"],
        ["target", *baseline_values, *SIMPLE.models, *EXTENDED.models],
    )


def _build_metrics_report(
    scored: DataFrame, key_columns: Sequence[str], expected_keys: Iterable
) -> DataFrame:
    metrics = regression_metrics(
        scored, TAX_VALUE, "predicted", recode("model", PREDICTOR_COUNTS), key_columns
    )
    return _format_metrics(metrics, key_columns, expected_keys)


def _format_metrics(
    metrics: DataFrame, key_columns: Sequence[str], expected_keys: Iterable
) -> DataFrame:
    return fill_missing_keys(
        round_columns(metrics, MEASURES, 3).select(*key_columns, "n", *MEASURES),
        key_columns,
        expected_keys,
        zero=["n"],
    )
