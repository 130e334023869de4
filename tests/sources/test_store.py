"""Test that writes to stored tables are atomic."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from lotwise.sources.formats import CSV, PARQUET
from lotwise.sources.keyed_table import KeyedTable
from lotwise.sources.store import OutputFolder
from lotwise.sources.tables import literal_table
from tests.support.compare import to_sorted_rows
from tests.support.faults import simulate_incomplete_write

SCHEMA = "key long, note string"


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return OutputFolder(spark, tmp_path).table("notes", StructType.fromDDL(SCHEMA))


def test_replace_overwrites_rows_without_deleting_files(table, rows):
    table.replace(rows((1, "old")))
    files_before = set(Path(table.path).rglob("*"))
    table.replace(rows((2, "new")))
    assert to_sorted_rows(table.read()) == [(2, "new")]
    assert files_before < set(Path(table.path).rglob("*"))
    assert table.obsolete_paths() == [f"{table.path}/000001-full"]


def test_failed_write_preserves_existing_rows(spark, table, rows):
    table.replace(rows((1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr(
                "id AS key", "IF(id < 8, 'new', raise_error('stopped')) AS note"
            )
        )
    assert to_sorted_rows(table.read()) == [(1, "old")]
    assert table.obsolete_paths() == []


def test_read_or_build_rebuilds_incomplete_table_and_reuses_complete_table(table, rows):
    table.replace(rows((1, "partial")))
    simulate_incomplete_write(table.path)
    assert not table.exists()
    assert to_sorted_rows(table.read_or_build(lambda: rows((2, "built")))) == [
        (2, "built")
    ]
    assert to_sorted_rows(table.read_or_build(pytest.fail)) == [(2, "built")]
    assert to_sorted_rows(
        table.read_or_build(lambda: rows((3, "fresh")), refresh=True)
    ) == [(3, "fresh")]


def test_append_is_idempotent_for_replayed_batch(table, rows):
    for batch_id in (0, 1, 1):
        table.append(rows((batch_id, "note")), batch_id)
    assert to_sorted_rows(table.read()) == [(0, "note"), (1, "note")]


def test_partitions_can_be_read_individually(spark, table, rows):
    table.replace(rows((1, "a"), (2, "b")), partition_by=["key"])
    assert to_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert to_sorted_rows(
        spark.read.parquet(f"{table.current_writes()[0].path}/key=2")
    ) == [("b",)]


@pytest.mark.parametrize(
    "file_format, partition_by", [(PARQUET, []), (PARQUET, ["key"]), (CSV, [])]
)
def test_empty_table_preserves_schema(spark, rows, file_format, partition_by):
    saved_df = OutputFolder(spark).save("notes", rows(), file_format, partition_by)
    assert (saved_df.dtypes, saved_df.count()) == (rows().dtypes, 0)


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="notes"):
        OutputFolder(spark, tmp_path).table("notes").read()


def test_merge_applies_upserts_and_deletes_across_compaction(table, rows):
    keyed_table, expected = KeyedTable(table, ["key"], max_writes=3), []
    batches = [
        ([(1, "a"), (2, "b"), (2, "b"), (3, "c")], []),
        ([(2, "x"), (4, None)], [3]),
        ([(3, "back"), (3, "twice")], [3, 4, 99]),
        ([(1, "y")], [2]),
        ([], [1]),
    ]
    for upserts, deleted_keys in batches:
        keyed_table.merge(rows(*upserts), rows(*[(key, None) for key in deleted_keys]))
        affected_keys = {*deleted_keys, *(key for key, _ in upserts)}
        expected = [row for row in expected if row[0] not in affected_keys] + upserts
        assert to_sorted_rows(keyed_table.read()) == to_sorted_rows(expected)
    assert [write.is_full for write in table.current_writes()] == [True, False]


def test_compaction_preserves_tombstones(table, rows):
    keyed_table = KeyedTable(table, ["key"], max_writes=1)
    keyed_table.merge(rows((1, "a"), (2, "b"), (3, "c")))
    keyed_table.merge(rows(), rows((2, "why")), batch=4)
    assert len(table.current_writes()) == 1 and table.current_writes()[0].batch == 4
    assert to_sorted_rows(
        keyed_table.last_merged(rows((1, None), (2, None)).select("key"))
    ) == [(1, "a"), (2, "why")]


def test_merge_writes_only_changed_rows(table, rows):
    keyed_table = KeyedTable(table, ["key"])
    keyed_table.merge(rows(*[(key, "old") for key in range(50)]))
    keyed_table.merge(rows((7, "new")))
    assert to_sorted_rows(table.read(table.current_writes()[1:])) == [(7, "new")]
