"""Test that approximate and randomized jobs stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from lotwise.plans import error_distribution, model_inputs, profiling, value_analysis
from tests.support.brute_force import finite_rows, gaussian_density, within_rank_error


@pytest.fixture(scope="module")
def roll(awkward):
    return awkward.table("properties_2017")


@pytest.fixture(scope="module")
def homes(awkward):
    return awkward.table("home_values").dropna(subset="fips")


def test_approx_quantiles_are_within_rank_error(awkward, roll):
    profile = awkward.frame(profiling.approx_quantile_profile).sort_values(
        ["name", "percent"]
    )
    assert len(profile) == 40 * 7
    for name, rows in profile.groupby("name"):
        values = finite_rows(roll, [name])[name]
        assert set(rows.n) == {len(values)}
        assert rows.value.is_monotonic_increasing
        assert all(
            within_rank_error(values, row.value, row.percent / 100)
            for row in rows.itertuples()
        )


def test_approx_distinct_counts_are_within_tolerance(awkward, roll):
    counts = awkward.frame(profiling.approx_distinct_counts)
    assert sorted(counts.name) == sorted(roll.columns)
    for row in counts.itertuples():
        exact_distinct = roll[row.name].nunique()
        assert (row.n_filled, row.is_constant) == (
            roll[row.name].count(),
            exact_distinct == 1,
        )
        assert abs(row.n_distinct - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_approx_frequent_values_are_within_tolerance(awkward, roll):
    rows = awkward.run(profiling.approx_frequent_values).collect()
    estimates = {
        (name, text if number is None else number): n for name, number, text, n in rows
    }
    profiled_columns = [name for name in roll.columns if not name.endswith("id")]
    exact_counts = {
        (name, value): n
        for name in profiled_columns
        for value, n in roll[name].value_counts().items()
    }
    assert len(estimates) == len(rows)
    assert estimates.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.01 * len(roll)
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(roll) >= abs(estimate - exact_counts[key])
        )


def test_approx_value_density_matches_exact_kde(awkward, homes):
    curves = awkward.frame(value_analysis.approx_value_density).sort_values("point")
    for name in ("tax_value", "sq_feet"):
        finite_pdf = finite_rows(homes, [name])
        grid = np.linspace(finite_pdf[name].min(), finite_pdf[name].max(), 200)
        for fips, values in finite_pdf.groupby("fips")[name]:
            curve = curves[(curves.name == name) & (curves.fips == fips)]
            bandwidth = values.std() * len(values) ** -0.2
            peak_density = gaussian_density(
                values.to_numpy(), values.to_numpy()[:500], bandwidth
            ).max()
            assert curve.x.to_numpy() == pytest.approx(grid)
            assert curve[["n", "bandwidth"]].to_numpy() == pytest.approx(
                np.tile([len(values), bandwidth], (200, 1))
            )
            exact_density = gaussian_density(values.to_numpy(), grid, bandwidth)
            assert curve.density.to_numpy() == pytest.approx(
                exact_density, abs=0.003 * peak_density
            )


def test_approx_trim_keeps_values_within_county_quantile_bounds(awkward, homes):
    trimmed_pdf = awkward.frame(value_analysis.approx_trim_values)
    for fips, rows in finite_rows(homes, ["tax_value"]).groupby("fips"):
        county_pdf = trimmed_pdf[trimmed_pdf.fips == fips]
        ((low, high),) = set(zip(county_pdf.low, county_pdf.high))
        assert within_rank_error(rows.tax_value, low, 0.05) and within_rank_error(
            rows.tax_value, high, 0.95
        )
        assert sorted(county_pdf.parcelid) == sorted(
            rows.parcelid[rows.tax_value.between(low, high, inclusive="right")]
        )


def test_bootstrap_intervals_match_normal_approximation(awkward):
    analytic = (
        awkward.defined("error_by_age_band")
        .to_pandas()
        .set_index("age_bins")
        .sort_index()
    )
    bootstrap = (
        awkward.frame(error_distribution.bootstrap_error_intervals)
        .set_index("age_bins")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        bootstrap[["n", "mean_logerror"]], analytic[["n", "mean_logerror"]]
    )
    deviations = (bootstrap - analytic)[["ci_low", "ci_high"]].abs().max(axis=1)
    assert (deviations <= 0.5 * analytic["std"] / np.sqrt(analytic.n))[
        analytic.n >= 100
    ].all()


def test_exact_split_has_expected_sizes_and_is_balanced_across_groups(awkward):
    parcels = awkward.frame(model_inputs.split_exact_sizes)
    assert parcels.split.value_counts().to_dict() == {
        "train": 5600,
        "validate": 2400,
        "test": 2000,
    }
    split_fractions = parcels.split.value_counts(normalize=True)
    for group_key in (parcels.fips, pd.qcut(parcels.parcelid, 10, labels=False)):
        for _, splits in parcels.groupby(group_key).split:
            deviations = (
                splits.value_counts()
                .sub(split_fractions * len(splits), fill_value=0)
                .abs()
            )
            assert deviations.max() <= 2.5 * math.sqrt(len(splits)) + 1


@pytest.mark.parametrize(
    "job",
    [
        profiling.approx_quantile_profile,
        profiling.approx_frequent_values,
        value_analysis.approx_value_density,
        value_analysis.approx_trim_values,
        error_distribution.bootstrap_error_intervals,
        model_inputs.split_exact_sizes,
    ],
)
def test_empty_input_returns_no_rows(empty, job):
    assert empty.run(job).collect() == []


def test_empty_columns_have_no_distinct_values(empty):
    assert [
        row[1:] for row in empty.run(profiling.approx_distinct_counts).collect()
    ] == [(0, 0, False)] * 53
