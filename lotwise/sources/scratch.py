"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.files import child_path, create_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the Spark application exits."""
    path = _new_scratch_path(spark)
    create_temp_folder(spark, path)
    return path


def materialize(df: DataFrame, bulky: bool = False) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    Like a checkpoint, this truncates the lineage. Using Parquet also enables column pruning in later passes and gives
    joins accurate size statistics. With `bulky`, the table uses stronger (zstd) compression and its shuffle files are
    deleted as soon as it is written. The table is kept until it is released or the application exits.
    """
    spark = df.sparkSession
    scratch_dir = _new_scratch_path(spark)
    cleanup = create_temp_folder(spark, scratch_dir)
    path = child_path(scratch_dir, "rows")
    with _shuffle_cleanup_enabled(spark) if bulky else nullcontext():
        df.write.parquet(path, compression="zstd" if bulky else None)
    table = spark.read.schema(df.schema).parquet(path)
    _cleanup_callbacks[table] = cleanup
    return _register_in_scope(table)


def materialize_from(
    build_fn: Callable[[], DataFrame], bulky: bool = False
) -> DataFrame:
    """Materialize the result of `build_fn`, then release the intermediate scratch tables it created."""
    with releasing_scratch() as scoped_tables:
        materialize(build_fn(), bulky)
        table = scoped_tables.pop()
    return _register_in_scope(table)


@contextmanager
def releasing_scratch() -> Iterator[list[DataFrame]]:
    """On exit, release the scratch tables this thread created in the `with` block or decorated function.

    DataFrames used after the block must not depend on those tables. A job can safely return its saved output.
    """
    scoped_tables = []
    token = _scope.set(scoped_tables)
    try:
        yield scoped_tables
    finally:
        _scope.reset(token)
        release(*scoped_tables)


def release(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. DataFrames not returned by `materialize` are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def materialized(df: DataFrame, bulky: bool = False) -> Iterator[DataFrame]:
    """Materialize `df` for the actions in the `with` block and release it on exit."""
    table = materialize(df, bulky)
    try:
        yield table
    finally:
        release(table)


def _register_in_scope(table: DataFrame) -> DataFrame:
    if (scoped_tables := _scope.get()) is not None:
        scoped_tables.append(table)
    return table


def _new_scratch_path(spark: SparkSession) -> str:
    return child_path(shared_folder(spark), f"lotwise-{uuid.uuid4().hex}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
