"""Test persisted job outputs, reruns and recovery from interrupted writes."""

from datetime import date
from functools import wraps
from inspect import signature
from pathlib import Path

import pytest

from lotwise.catalog import JOBS
from lotwise.cli import build_parser, main
from lotwise.plans import acquisition, cleaning, customers, profiling, refresh
from lotwise.plans.value_models import score_roll_values
from lotwise.sources.formats import CSV
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.schemas import ACQUIRED_SCHEMA, CUSTOMERS
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import read_tables
from tests.support.compare import assert_same_rows, assert_same_table
from tests.support.faults import simulate_incomplete_write

MISSING_DATA_DIR = "/no/such/folder"


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, tmp_path)


def list_output_files(outputs):
    return set(Path(outputs.path).rglob("*"))


def test_snapshot_is_reused_without_sources_and_rebuilt_if_incomplete(
    spark, small, outputs
):
    small.run(acquisition.cache_acquired_snapshot, output_dir=outputs.path)
    files_before = list_output_files(outputs)
    snapshot_df = acquisition.cache_acquired_snapshot(
        spark, MISSING_DATA_DIR, outputs.path
    )
    assert_same_table(snapshot_df, small.defined("cache_acquired_snapshot"))
    assert list_output_files(outputs) == files_before
    assert (
        next(Path(outputs.path).rglob("*.csv"))
        .read_text()
        .startswith(",".join(ACQUIRED_SCHEMA.names) + "\n")
    )

    simulate_incomplete_write(f"{outputs.path}/acquired_snapshot")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        acquisition.cache_acquired_snapshot(spark, MISSING_DATA_DIR, outputs.path)


def test_restart_reuses_completed_stages(spark, small, outputs):
    cleaning.cleaned_table(spark, small.folder, outputs.path)
    simulate_incomplete_write(f"{outputs.path}/cleaned")
    assert_same_table(
        cleaning.cleaned_table(spark, MISSING_DATA_DIR, outputs.path),
        small.defined("clean_properties"),
    )


def test_cleaning_rerun_replaces_csv_output(small, typical, outputs):
    typical.run(cleaning.clean_properties, output_dir=outputs.path)
    small.run(cleaning.clean_properties, output_dir=outputs.path, stage_dir=None)
    assert_same_rows(
        outputs.table("clean_properties", file_format=CSV).read(),
        small.defined("clean_properties"),
    )


def test_incremental_refresh_matches_full_rebuild_after_interrupted_write(
    awkward, outputs
):
    target_table = KeyedTable(
        outputs.table("acquired_current", ACQUIRED_SCHEMA), ["parcelid"]
    )
    awkward.run(refresh.refresh_acquired_table, output_dir=outputs.path)
    simulate_incomplete_write(f"{outputs.path}/acquired_current")
    assert target_table.read().agg({"transactiondate": "max"}).first()[0] == date(
        2017, 6, 30
    )

    for expected_actions in (
        {"inserted", "updated", "deleted", "unchanged"},
        {"unchanged"},
    ):
        assert (
            set(
                awkward.frame(
                    refresh.refresh_acquired_table, output_dir=outputs.path
                ).action
            )
            == expected_actions
        )
        assert_same_table(
            acquisition.pack_lookups(target_table.read()),
            awkward.defined("acquire_properties"),
        )


def test_merge_sales_handles_late_data_ties_and_replayed_batches(
    spark, awkward, outputs
):
    tables = read_tables(spark, awkward.folder, acquisition.SOURCE_TABLES)
    # Half of the study year's sales arrive first, then later sales that trigger deletes, then the rest of the year's.
    batch_expr = "if(year(transactiondate) > 2017, 1, array(0, 0, 2, 3)[pmod(hash(parcelid, logerror), 4)])"
    target_table = KeyedTable(
        outputs.table("acquired_current", ACQUIRED_SCHEMA), ["parcelid"], max_writes=2
    )
    for batch_id in (0, 1, 0, 2, 2, 3, 1):
        refresh.merge_sales(
            target_table,
            tables["predictions_2017"].where(f"{batch_expr} = {batch_id}"),
            tables,
            batch_id,
        )
    assert_same_table(
        acquisition.pack_lookups(target_table.read()),
        awkward.defined("acquire_properties"),
    )


@pytest.mark.parametrize("job", [score_roll_values])
def test_saved_models_score_without_training_data(spark, small, tmp_path, job):
    expected = small.run(job, output_dir=tmp_path / "models")
    for name in ("properties_2017.parquet", "propertylandusetype.parquet"):
        (tmp_path / name).symlink_to(f"{small.folder}/{name}")
    assert_same_rows(job(spark, str(tmp_path), model_dir=tmp_path / "models"), expected)


def test_every_checked_sale_is_either_passed_or_quarantined(small, outputs):
    num_rejected = small.run(
        cleaning.outlier_rule_rejects, output_dir=outputs.path
    ).count()
    outcomes = dict(
        outputs.table("checked_sales").read().groupBy("outcome").count().collect()
    )
    assert outcomes == {
        "quarantined": num_rejected,
        "passed": small.defined("bin_age_and_error").num_rows - num_rejected,
    }


def test_completeness_thresholds_filter_saved_columns_and_rows(small, outputs):
    small.run(
        cleaning.drop_sparse_and_save,
        output_dir=outputs.path,
        column_share=0.5,
        row_share=1,
    )
    acquired_pdf = small.defined("acquired").to_pandas()[ACQUIRED_SCHEMA.names]
    expected = acquired_pdf.loc[:, acquired_pdf.notna().mean() >= 0.5].dropna()
    saved_df = outputs.table("acquired_reduced", file_format=CSV).read()
    assert (saved_df.columns, saved_df.count()) == (
        list(expected.columns),
        len(expected),
    )


def test_profile_saves_error_histogram_and_pool_counts(small, outputs):
    small.run(profiling.profile_acquired_properties, output_dir=outputs.path)
    assert_same_table(
        outputs.table("acquired_error_histogram").read(),
        small.defined("acquired_error_histogram"),
    )
    pool_counts = (
        small.defined("acquired").group_by("poolcnt").aggregate([([], "count_all")])
    )
    assert_same_rows(outputs.table("acquired_pool_counts").read(), pool_counts)


def test_customer_job_saves_splits_and_fitted_parameters(spark, small, outputs):
    prepared_pdf = small.frame(
        customers.prepare_mall_customers, output_dir=outputs.path
    )
    (write,) = outputs.table("prepared_customers").current_writes()
    assert (
        spark.read.parquet(f"{write.path}/split=test").count()
        == (prepared_pdf.split == "test").sum()
    )
    customers_pdf = small.table(CUSTOMERS)
    assert_same_rows(
        outputs.table("age_bounds").read(), [customers_pdf.age.quantile([0.05, 0.95])]
    )
    levels = enumerate(sorted(set(customers_pdf.gender.dropna()) - {"Male"}))
    assert_same_rows(outputs.table("gender_levels").read().drop("column"), levels)
    assert outputs.table("customer_scaling").read().count() == 1


def test_cli_runs_job_and_saves_result(small, outputs, capsys):
    main(
        [
            "logerror_histogram",
            "--data-dir",
            small.folder,
            "--bins",
            "3",
            "4",
            "--output-dir",
            outputs.path,
        ]
    )
    assert "|bins|bin|" in capsys.readouterr().out
    assert outputs.table("logerror_histogram").read().count() == 7


@pytest.mark.parametrize(
    "name",
    [
        "one_hot_text_columns",
        "standardize_by_county",
        "profile_acquired_properties",
        "refresh_acquired_table",
    ],
)
def test_cli_saves_result_of_job_with_side_outputs(small, outputs, name):
    results = []

    @wraps(JOBS[name])
    def job_spy(*args, **kwargs):
        results.append(JOBS[name](*args, **kwargs))
        return results[0]

    stage_args = ["--stage-dir", small.stage_dir] * (
        "stage_dir" in signature(job_spy).parameters
    )
    main(
        [
            name,
            "--data-dir",
            small.folder,
            "--output-dir",
            outputs.path,
            "--show",
            "0",
            *stage_args,
        ],
        {name: job_spy},
    )
    assert_same_table(outputs.table(name).read(), results[0].toArrow())
    assert (
        outputs.table(name).obsolete_paths() == []
        and len(list(Path(outputs.path).iterdir())) > 1
    )


def test_cli_does_not_rewrite_already_saved_result(small, outputs, capsys):
    main(
        [
            "county_model_tables",
            "--data-dir",
            small.folder,
            "--output-dir",
            outputs.path,
        ]
    )
    (write_path,) = Path(outputs.path).glob("*/*")
    assert str(write_path.parent) in capsys.readouterr().out


def test_cli_parses_options_by_type():
    parser = build_parser()
    args = parser.parse_args(
        ["refresh_acquired_table", "--data-dir", "in", "--batch-start", "2017-09-01"]
    )
    assert args.batch_start == date(2017, 9, 1)
    assert (
        parser.parse_args(
            ["cache_acquired_snapshot", "--data-dir", "in", "--refresh"]
        ).refresh
        is True
    )
    assert "stream_latest_sales" in parser.format_help()
