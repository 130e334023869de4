"""Test schema validation, scratch storage and file formats."""

import math
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from lotwise.sources.files import create_temp_folder
from lotwise.sources.formats import CSV
from lotwise.sources.schemas import SchemaError
from lotwise.sources.scratch import (
    materialize,
    materialize_from,
    release,
    releasing_scratch,
    shared_folder,
)
from lotwise.sources.tables import literal_table, read_table
from tests.support.compare import assert_same_rows
from tests.support.datasets import EDGE_CASE_TEXTS


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    literal_table(spark, [], "parcelid string, logerror double").write.parquet(
        f"{tmp_path}/predictions_2017.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="parcelid is string, expected bigint; column transactiondate is missing",
    ):
        read_table(spark, tmp_path, "predictions_2017")


def test_read_table_selects_only_declared_columns_in_schema_order(spark, tmp_path):
    source_df = literal_table(
        spark, [("Attic", 1, 2)], "storydesc string, extra int, storytypeid long"
    )
    source_df.write.parquet(f"{tmp_path}/storytype.parquet")
    assert_same_rows(read_table(spark, tmp_path, "storytype"), [(2, "Attic")])


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_only_superseded_scratch_tables_are_released(spark, tmp_path, own_scratch):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    with releasing_scratch():
        total_df = materialize_from(
            lambda: materialize(input_df, bulky=True).groupBy().sum()
        )
        release(input_df, total_df.select("*"))
        assert len(list(own_scratch.iterdir())) == 1 and total_df.first()[0] == 3
    assert not any(own_scratch.iterdir()) and input_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


def test_create_temp_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temp_folder(spark, str(tmp_path))


def test_csv_round_trip_preserves_text_but_reads_empty_strings_as_null(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\ufeffmarked",
        "nul\0byte",
        "\uffff",
        "next\x85line",
        '"\r\n"',
    ]
    df = literal_table(
        spark,
        [(text, index, text) for index, text in enumerate(texts)],
        "a string, n int, b string",
    )
    CSV.write(df, f"{tmp_path}/out")
    expected = [(text or None, index, text or None) for index, text in enumerate(texts)]
    assert_same_rows(CSV.read(spark, f"{tmp_path}/out", df.schema), expected)


def test_csv_round_trip_preserves_numbers_and_dates_exactly(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2, date(2017, 3, 12)),
        (-(2**63), 5e-324, date(1582, 10, 10)),
        (0, math.inf, date(9999, 12, 31)),
        (1, -math.inf, date(1, 1, 1)),
        (None, None, None),
    ]
    df = literal_table(spark, rows, "whole long, fraction double, day date")
    CSV.write(df, f"{tmp_path}/out")
    assert_same_rows(CSV.read(spark, f"{tmp_path}/out", df.schema), rows, tolerance=0)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_types_are_inferred_without_a_schema(spark, tmp_path, line_end):
    Path(tmp_path, "in.csv").write_text(
        "id,area,note\n1,2.5,a\n2,,b\n", newline=line_end
    )
    assert CSV.read(spark, str(tmp_path)).dtypes == [
        ("id", "int"),
        ("area", "double"),
        ("note", "string"),
    ]


def test_csv_read_rejects_mismatched_header(spark, tmp_path):
    Path(tmp_path, "in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        CSV.read(
            spark, str(tmp_path), literal_table(spark, [], "a int, b int").schema
        ).collect()


def test_csv_round_trip_preserves_special_character_combinations(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a",\\\r\n \0#', repeat=length)
    ]
    df = literal_table(
        spark, [(text, 1, text) for text in texts], "a string, n int, b string"
    )
    CSV.write(df, f"{tmp_path}/out")
    assert_same_rows(CSV.read(spark, f"{tmp_path}/out", df.schema), df)
