"""Fixtures for building small DataFrames and running them through the operators' large-table code paths."""

import pytest

from lotwise.operators import joins, skew
from lotwise.sources.tables import literal_table


@pytest.fixture
def table(spark):
    return lambda schema, rows: literal_table(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing, and lower the hot key threshold to 50 rows."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "ALWAYS_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
