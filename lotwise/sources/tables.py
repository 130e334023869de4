"""Utilities for reading the Parquet input tables and creating small parameter DataFrames."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotwise.session import map_concurrently
from lotwise.sources.files import child_path
from lotwise.sources.schemas import TABLE_SCHEMAS, check_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or directory) and validate it against its declared schema."""
    df = spark.read.parquet(child_path(data_dir, f"{name}.parquet"))
    return check_schema(df, TABLE_SCHEMAS[name], f"Table {name}")


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read multiple input tables, listing their files and validating their schemas concurrently."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def files_digest(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a hex digest of the named tables' file metadata, without opening any files.

    The digest changes when a file is added, removed or rewritten.
    """
    paths = [child_path(data_dir, f"{name}.parquet") for name in names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "lower(hex(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
