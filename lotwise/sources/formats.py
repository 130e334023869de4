"""File formats for stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed to round-trip data."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: str | list[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read files or directories. If `schema` is omitted it is inferred, which costs an extra pass for CSV."""
        return spark.read.load(paths, self.source, schema, **self.read_options)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write `df` to a new directory, followed by the success marker. Fails if the path already exists."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            path,
            self.source,
            "errorifexists",
            list(partition_by) or None,
            **self.write_options
        )


PARQUET = FileFormat("parquet")

# RFC 4180 quoting with a header. Preserves whitespace, backslashes and newlines; empty strings are read back as null.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # The default (NUL) would cause NUL characters to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "inferSchema": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    # Multiline CSV files are not splittable, so cap each file at a row count that one task can handle.
    write_options={**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": "500000"},
)
