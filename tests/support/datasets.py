"""Helpers for building test datasets and running jobs and SQL against them."""

import inspect
import math
import random
from datetime import date
from functools import cached_property

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from lotwise.sources.schemas import (
    CUSTOMERS,
    EXTRACT_LINES,
    HOME_VALUES,
    LAND_USES,
    PROPERTIES,
    SALES,
    TABLE_SCHEMAS,
)
from lotwise.sql_definitions import sql_definition

# Synthetic test data: values that are valid in the tables but easy to mishandle.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NULL",
        "null",
        "nan",
        '"',
        '""',
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "#first",
    ),
    *(
        "two\nlines",
        "dos\r\nlines",
        "old\rlines",
        "\n",
        "\r",
        " padded\t",
        "\xe9",
        "e\u0301",
        "\uffee",
        "\U0001f3e0",
    ),
    *("0042", "42\n", "+42", "\u0664\u0662", "9" * 25, "long, " * 7_000),
]
EDGE_CASE_VALUES = {
    pa.float64(): [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        0.5,
        -2.7,
        7.0,
        6_037.5,
        12_447.5,
        40_000.5,
    ],
    pa.int64(): [None, 0, -1, 2**40],
    pa.date32(): [
        None,
        date(2016, 12, 31),
        date(2017, 6, 30),
        date(2017, 7, 1),
        date(2017, 12, 31),
        date(2018, 1, 1),
    ],
    pa.string(): EDGE_CASE_TEXTS,
}

# Synthetic test data: deliberately malformed or unusual fields for extract lines.
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        "7",
        "+7",
        "-7.0",
        "7.00",
        "7.",
        ".5",
        ".",
        "1e3",
        "1E+3",
        "1e",
        "1e999",
    ),
    *("1d", "0x1p3", " 7", "7 "),
    *(
        "NaN",
        "inf",
        "Infinity",
        "NULL",
        "٧",
        "1_000",
        '"1,000"',
        "9223372036854775807.0",
        "9223372036854775808",
    ),
    *(
        "2017-02-29",
        "2016-02-29",
        "2017-2-3",
        "0000-01-01",
        "2017-03-04T00",
        "7\n",
        'a"b',
        '"a"b',
        '"a',
        ' "a"',
    ),
    *(
        '"a""b"',
        '""""',
        '"a\\"',
        "a\\",
        '"two\nlines"',
        "a,b",
        '"' + 'x""' * 5_000 + '"',
    ),
]


class Dataset:
    """A directory of input tables. Jobs run against it share one staged, cleaned table."""

    def __init__(self, spark, input_dir, stage_dir):
        self.spark = spark
        self.folder = str(input_dir)
        self.stage_dir = str(stage_dir)

    def run(self, job, **kwargs):
        if "stage_dir" in inspect.signature(job).parameters:
            kwargs.setdefault("stage_dir", self.stage_dir)
        return job(self.spark, self.folder, **kwargs)

    def frame(self, job, **kwargs):
        return self.run(job, **kwargs).toArrow().to_pandas()

    def defined(self, name):
        """Run the SQL definition `name` in DuckDB and return the result as an Arrow table."""
        return pa.table(self._connection.sql(sql_definition(name)))

    def table(self, name):
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def _connection(self):
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )
        return connection


def write_first_rows(source_dir, target_dir, rows):
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet").slice(0, rows),
            target_dir / f"{name}.parquet",
        )
    return target_dir


def write_edge_case_tables(source_dir, target_dir, seed=1):
    """Copy the tables, randomly injecting edge-case values and skewing sales so one parcel has a third of them."""
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLE_SCHEMAS
    }
    rows = {name: table.to_pylist() for name, table in tables.items()}

    for name, key in {
        PROPERTIES: "parcelid",
        SALES: None,
        HOME_VALUES: "parcelid",
        CUSTOMERS: "customer_id",
    }.items():
        for field in tables[name].schema:
            injection_rate = 0.02 if field.type == pa.string() else 0.004
            for row in rows[name]:
                if field.name != key and rng.random() < injection_rate:
                    row[field.name] = rng.choice(EDGE_CASE_VALUES[field.type])

    for line in rows[EXTRACT_LINES]:
        fields = line["line_text"].split(",")
        if len(fields) == 63 and rng.random() < 0.4:
            fields[rng.choice([0, 1, 3, 6, 33, 55, 62])] = rng.choice(EDGE_CASE_FIELDS)
            line["line_text"] = ",".join(fields)

    land_uses = {use["propertylandusedesc"]: use for use in rows[LAND_USES]}
    single_family_id = land_uses.pop("Single Family Residential")[
        "propertylandusetypeid"
    ]
    for use, description in zip(
        land_uses.values(),
        ["Single Family Residential ", "Single Family Residential", None],
    ):
        use["propertylandusedesc"] = description
    rows["heatingorsystemtype"][0]["heatingorsystemdesc"] = ""

    hot_parcel = next(
        r
        for r in rows[PROPERTIES]
        if r["propertylandusetypeid"] == single_family_id and r["latitude"]
    )
    rows[SALES] += [
        {
            "parcelid": hot_parcel["parcelid"],
            "logerror": i % 7 / 16,
            "transactiondate": date(2017, 12, 29 + i % 3),
        }
        for i in range(len(rows[SALES]) // 2)
    ]
    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )
    return target_dir
