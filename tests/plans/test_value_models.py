"""Test the value models against NumPy on data containing NaN, infinities and duplicate rows."""

import numpy as np
import pandas as pd
import pytest

from lotwise.plans import value_evaluation, value_models
from lotwise.sources.store import OutputFolder
from lotwise.streaming.sales import stream_value_scoring
from tests.support.brute_force import (
    finite_rows,
    reference_regression_metrics,
    least_squares,
    predict_linear,
    reference_splits,
)
from tests.support.compare import assert_same_rows, pandas_to_rows

SIMPLE = ["bedrooms", "baths", "sq_feet"]
EXTENDED = ["bedrooms", "bath_adv", "squared_sq_feet", "lot_size", "year_built"]
COUNTIES = {"la": 6037, "or": 6059, "vent": 6111}
SIMPLE_MODELS = {
    "simple_model": None,
    **{f"{name}_simple_model": fips for name, fips in COUNTIES.items()},
}
EXTENDED_MODELS = {f"{name}_complex_model": fips for name, fips in COUNTIES.items()}


class Model:
    def __init__(self, homes, name):
        self.features = SIMPLE if name in SIMPLE_MODELS else EXTENDED
        self.fips = {**SIMPLE_MODELS, **EXTENDED_MODELS}[name]
        self.rows = finite_rows(
            homes[homes.fips == self.fips] if self.fips else homes,
            ["tax_value", *self.features],
        )

    def part(self, split):
        return self.rows[self.rows.split == split]

    def coefficients(self, split="train"):
        return least_squares(self.part(split), "tax_value", self.features)

    def predict(self, pdf, fit_split="train"):
        return predict_linear(self.coefficients(fit_split), pdf, self.features)

    def measures(self, num_predictors, split="train", fit_split="train"):
        return round_metrics(
            reference_regression_metrics(
                self.part(split).tax_value,
                self.predict(self.part(split), fit_split),
                num_predictors,
            )
        )


def round_metrics(metrics):
    return [round(value, 3) for value in metrics]


@pytest.fixture(scope="module")
def models(awkward):
    homes = awkward.table("home_values")
    homes["split"] = reference_splits(homes.parcelid)
    return {name: Model(homes, name) for name in (*SIMPLE_MODELS, *EXTENDED_MODELS)}


@pytest.fixture(scope="module")
def baselines(models):
    train_pdf = models["simple_model"].part("train")
    return train_pdf[["parcelid"]].assign(
        target=train_pdf.tax_value,
        baseline_mean=np.trunc(train_pdf.tax_value.mean()),
        baseline_median=np.trunc(train_pdf.tax_value.median()),
        simple_model=models["simple_model"].predict(train_pdf),
    )


@pytest.fixture(scope="module")
def comparison(models, baselines):
    metrics = {
        name: round_metrics(
            reference_regression_metrics(baselines.target, baselines[name], 4)
        )
        for name in baselines.columns[1:]
    }
    county_models = {name: model for name, model in models.items() if model.fips}
    return metrics | {
        name: model.measures(5 if name in SIMPLE_MODELS else 6)
        for name, model in county_models.items()
    }


@pytest.fixture(scope="module")
def roll(awkward):
    parcels = awkward.table("properties_2017").replace([np.inf, -np.inf], np.nan)
    return parcels.assign(
        bedrooms=parcels.bedroomcnt,
        baths=np.floor(parcels.bathroomcnt),
        sq_feet=parcels.calculatedfinishedsquarefeet,
        bath_adv=parcels.bathroomcnt,
        squared_sq_feet=parcels.calculatedfinishedsquarefeet**2,
        lot_size=parcels.lotsizesquarefeet,
        year_built=parcels.yearbuilt,
    )


def with_predictions(parcels, models, fips_by_model):
    parcels = parcels.assign(
        model=parcels.fips.map(
            {fips: name for name, fips in fips_by_model.items() if fips}
        )
    )
    for name, rows in parcels.groupby("model"):
        parcels.loc[rows.index, "estimate"] = models[name].predict(rows)
    return parcels


def test_simple_model_coefficients_match_numpy(awkward, models, tmp_path):
    expected = [
        (name, len(models[name].part("train")), *models[name].coefficients())
        for name in SIMPLE_MODELS
    ]
    assert_same_rows(
        awkward.run(value_models.fit_simple_value_models, output_dir=tmp_path), expected
    )
    assert_same_rows(
        OutputFolder(awkward.spark, tmp_path).table("simple_value_models").read(),
        expected,
    )


def test_extended_model_coefficients_match_numpy(awkward, models):
    expected = [
        (name, fips, len(models[name].part("train")), *models[name].coefficients())
        for name, fips in EXTENDED_MODELS.items()
    ]
    assert_same_rows(
        awkward.run(value_models.fit_extended_value_models), expected, tolerance=1e-7
    )


def test_city_models_are_null_when_rank_deficient(small):
    features = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet"]
    parcels = finite_rows(
        small.table("properties_2017"), ["regionidcity", "taxvaluedollarcnt", *features]
    )
    expected = []
    for city, rows in parcels.groupby("regionidcity"):
        fit = [None] * 5
        if (
            np.linalg.matrix_rank(np.column_stack([np.ones(len(rows)), rows[features]]))
            == 4
        ):
            coefficients = least_squares(rows, "taxvaluedollarcnt", features)
            residuals = rows.taxvaluedollarcnt - predict_linear(
                coefficients, rows, features
            )
            fit = [
                *coefficients,
                1 - (residuals**2).mean() / rows.taxvaluedollarcnt.var(ddof=0),
            ]
        expected.append((city, len(rows), *fit))
    assert {row[2] is None for row in expected} == {True, False}
    assert_same_rows(
        small.run(value_models.fit_city_value_models), expected, tolerance=1e-7
    )


def test_baseline_predictions(awkward, baselines):
    assert_same_rows(
        awkward.run(value_evaluation.baseline_predictions), pandas_to_rows(baselines)
    )


def test_model_comparison(awkward, comparison):
    expected = [(name, *metrics) for name, metrics in comparison.items()]
    assert_same_rows(awkward.run(value_evaluation.compare_value_models), expected)


def test_explained_share_matches_adjusted_r2(awkward, comparison):
    reported_models = comparison.keys() - {"target", "baseline_median"}
    expected = [
        (name, comparison[name][-1], 1 - comparison[name][-1])
        for name in reported_models
    ]
    assert_same_rows(awkward.run(value_evaluation.explained_share), expected)


def test_holdout_evaluates_train_fit_and_test_refit(awkward, models, comparison):
    expected = [
        (name, "train", "train", *comparison[name]) for name in list(comparison)[:4]
    ]
    for name in EXTENDED_MODELS:
        expected += [
            (name, fit_split, "test", *models[name].measures(6, "test", fit_split))
            for fit_split in ("train", "test")
        ]
    assert_same_rows(awkward.run(value_evaluation.holdout_value_models), expected)


def test_models_are_compared_to_mean_baseline_per_split(awkward, models):
    expected = []
    for name, model in models.items():
        for split, rows in model.rows.groupby("split"):
            sse = ((rows.tax_value - model.predict(rows)) ** 2).sum()
            baseline_sse = len(rows) * rows.tax_value.var(ddof=0)
            expected.append(
                (name, split, len(rows), sse, baseline_sse, sse < baseline_sse)
            )
    assert_same_rows(awkward.run(value_evaluation.models_beat_baseline), expected)


def test_residuals_and_residual_grid_match_numpy(awkward, models):
    county_models = [models[name] for name in EXTENDED_MODELS]
    homes = pd.concat(
        model.rows.assign(predicted=model.predict(model.rows))
        for model in county_models
    )
    homes["residual"] = homes.tax_value - homes.predicted
    columns = ["parcelid", "fips", "split", "tax_value", "predicted", "residual"]
    assert_same_rows(
        awkward.run(value_evaluation.value_model_residuals),
        pandas_to_rows(homes[columns]),
        tolerance=1e-5,
    )

    axis_values = homes[["tax_value", "predicted"]]
    edges = np.histogram_bin_edges(axis_values, 50)
    bin_indices = np.digitize(axis_values, edges[1:-1]).T
    bin_keys = [
        key
        for indices in bin_indices
        for key in (indices, edges[indices], edges[indices + 1])
    ]
    cells = (
        homes.groupby(["fips", *bin_keys]).residual.agg(["size", "mean"]).reset_index()
    )
    assert_same_rows(
        awkward.run(value_evaluation.value_residual_grid),
        pandas_to_rows(cells),
        tolerance=1e-5,
    )


def test_batch_scoring_matches_numpy(awkward, models, roll):
    land_uses = awkward.table("propertylandusetype")
    homes = roll.merge(
        land_uses[land_uses.propertylandusedesc == "Single Family Residential"]
    )
    expected = with_predictions(homes, models, EXTENDED_MODELS)[
        ["parcelid", "model", "estimate", "taxvaluedollarcnt"]
    ]
    assert_same_rows(
        awkward.run(value_models.score_roll_values),
        pandas_to_rows(expected),
        tolerance=1e-7,
    )


def test_stream_scoring_matches_numpy(awkward, models, roll):
    sale_keys = (
        awkward.table("predictions_2017")[["parcelid", "transactiondate"]]
        .dropna()
        .drop_duplicates()
    )
    expected = sale_keys.merge(
        with_predictions(roll, models, SIMPLE_MODELS)[["parcelid", "model", "estimate"]]
    )
    assert_same_rows(awkward.run(stream_value_scoring), pandas_to_rows(expected))


@pytest.mark.parametrize(
    "job, rows, key_width",
    [
        (value_models.fit_simple_value_models, 4, 1),
        (value_models.fit_extended_value_models, 3, 2),
        (value_evaluation.compare_value_models, 10, 1),
        (value_evaluation.holdout_value_models, 10, 3),
        (value_evaluation.models_beat_baseline, 21, 2),
    ],
)
def test_all_models_are_reported_for_empty_input(empty, job, rows, key_width):
    report = empty.run(job).collect()
    assert len({row[:key_width] for row in report}) == len(report) == rows
    assert all(row.n == 0 and set(row[key_width + 1 :]) == {None} for row in report)
