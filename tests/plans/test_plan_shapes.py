"""Test column pruning, predicate pushdown, shuffle counts and results with automatic broadcast joins disabled."""

import re

import pytest

from lotwise.catalog import JOBS
from lotwise.operators import joins, skew
from tests.support.compare import assert_same_table, final_plan
from tests.support.faults import losing_shuffle_output


@pytest.fixture
def only_lookups_are_small(settings, monkeypatch):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    monkeypatch.setattr(joins, "ALWAYS_BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)


def find_file_scan(table_name, plan):
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    )


def test_properties_scan_uses_predicate_pushdown_and_column_pruning(
    awkward, only_lookups_are_small
):
    plan = final_plan(awkward.run(JOBS["error_by_county"]))
    scan = find_file_scan("properties_2017", plan)
    scanned_columns = set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))
    assert scanned_columns == {
        "parcelid",
        "fips",
        "latitude",
        "longitude",
        "propertylandusetypeid",
        "regionidcity",
    }
    assert "IsNotNull(latitude)" in scan.partition("PushedFilters: ")[2]


def test_zero_value_filter_is_pushed_down(awkward, only_lookups_are_small):
    scan = find_file_scan(
        "properties_2017", final_plan(awkward.run(JOBS["zero_value_parcels"]))
    )
    assert "EqualTo(bedroomcnt,0.0)" in scan.partition("PushedFilters: ")[2]


def test_acquisition_shuffles_properties_and_sales_once_each(
    awkward, only_lookups_are_small
):
    plan = final_plan(awkward.run(JOBS["acquire_properties"]))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(parcelid#\d+L, .*_salt", plan)) == 2
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "acquire_properties",
        "refresh_acquired_table",
        "outlier_rule_rejects",
        "one_hot_text_columns",
        "city_value_outliers",
        "spearman_value_tests",
    ],
)
def test_salted_joins_match_sql_definition(awkward, only_lookups_are_small, name):
    assert_same_table(awkward.run(JOBS[name]), awkward.defined(name))


@pytest.mark.parametrize("name", ["latest_sale_per_parcel", "average_value_ranks"])
def test_skew_handling_recovers_from_lost_shuffle_output(
    spark, awkward, only_lookups_are_small, settings, name
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(8 * spark.sparkContext.defaultParallelism)
    }
    settings({**shuffle_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with losing_shuffle_output(spark) as affected_stages:
        assert_same_table(awkward.run(JOBS[name]), awkward.defined(name))
    assert affected_stages
