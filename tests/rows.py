"""Small hand-built staging frames for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import STAGING, STAGING_TEXT_COLUMNS
from ordermill.sources.tables import blanks_as_nulls

LANDED = dt.datetime(2024, 9, 2, 8, 0, 0)


def staging(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Staging rows from dicts; missing text columns are NULL, empty text becomes NULL."""
    records = []
    for r in rows:
        record = [r["row_id"], r.get("received_at", LANDED)]
        record += [r.get(c, "landing/test.csv" if c == "source_file" else None) for c in STAGING_TEXT_COLUMNS]
        records.append(tuple(record))
    return blanks_as_nulls(spark.createDataFrame(records, STAGING))
