"""Test profiles and chart data for the acquired and cleaned tables against pandas and NumPy."""

import numpy as np
import pytest

from lotwise.plans import profiling
from lotwise.plans.cleaning import clean_properties
from lotwise.plans.domain import COLUMN_RENAMES
from lotwise.plans.error_significance import error_size_grid
from lotwise.sources.store import OutputFolder
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def cleaned(awkward):
    return awkward.defined("clean_properties").to_pandas()


def test_cleaning_effect_profile_matches_numpy(spark, awkward, cleaned, tmp_path):
    tables = [
        awkward.defined("acquired").to_pandas().rename(columns=COLUMN_RENAMES),
        cleaned,
    ]
    expected = []
    for name in profiling.SHARED_MEASURES:
        columns = [table[name].to_numpy(float) for table in tables]
        samples = [np.sort(column[np.isfinite(column)]) for column in columns]
        cdf_before, cdf_after = (
            np.searchsorted(sample, np.concatenate(samples), "right") / len(sample)
            for sample in samples
        )
        missing_counts = [
            len(column) - len(sample) for column, sample in zip(columns, samples)
        ]
        counts = [
            *map(len, samples),
            *missing_counts,
            *(len(set(sample)) for sample in samples),
        ]
        expected.append(
            (
                name,
                *counts,
                *map(np.mean, samples),
                np.abs(cdf_before - cdf_after).max(),
            )
        )
    assert len(expected) == 18
    assert_same_rows(
        awkward.run(profiling.profile_cleaning_effect, output_dir=tmp_path), expected
    )

    outputs = OutputFolder(spark, tmp_path)
    assert_same_rows(
        outputs.table("cleaned_null_report").read().drop("pct_rows_missing"),
        cleaned.isna().sum().items(),
    )
    totals = (
        outputs.table("acquired_value_counts").read().groupBy("name").sum("n").collect()
    )
    assert [total for _, total in totals] == [len(tables[0])] * 62


def test_cleaning_effect_profile_handles_empty_input(empty):
    expected = [
        (name, *[0] * 6, None, None, None) for name in profiling.SHARED_MEASURES
    ]
    assert_same_rows(empty.run(profiling.profile_cleaning_effect), expected)


def test_derived_tables_can_be_profiled(awkward, cleaned):
    nulls = (
        awkward.frame(profiling.null_report, table="acquired")
        .set_index("name")
        .num_rows_missing
    )
    assert len(nulls) == 62 and nulls.equals(
        awkward.defined("acquired").to_pandas()[nulls.index].isna().sum()
    )
    medians = (
        awkward.frame(profiling.describe_numeric_columns, table="cleaned")
        .set_index("name")
        .p50
    )
    assert {"sqft", "beds", "logerror"} < set(medians.index)
    assert list(medians) == pytest.approx(list(cleaned[medians.index].median()))


def test_required_share_controls_null_row_filtering(awkward, cleaned):
    lenient_pdf = awkward.frame(clean_properties, required_share=1)
    assert (
        set(cleaned.parcelid) < set(lenient_pdf.parcelid)
        and lenient_pdf.lot_sqft.isna().any()
    )
    assert awkward.run(clean_properties, required_share=0).count() == 0
    assert awkward.run(clean_properties).count() == len(cleaned)


def test_error_size_grid_matches_2d_histogram(awkward, cleaned):
    expected = []
    for feature in ("sqft", "garage_sqft"):
        counts, x_edges, y_edges = np.histogram2d(
            cleaned[feature], cleaned.logerror.abs(), 16
        )
        expected += [
            (feature, x, *x_edges[x : x + 2], y, *y_edges[y : y + 2], counts[x, y])
            for x, y in np.argwhere(counts)
        ]
    assert_same_rows(awkward.run(error_size_grid, bins=16), expected)
