"""Keyed tables that micro-batches append to.

Every row carries its delivery key (arrival time, then file).  A micro-batch
only appends its own rows; the current table is the newest row of each key,
chosen on reading.  Nothing written earlier is touched, so a stop at any
point loses nothing, and a batch that runs again only repeats rows that the
choice drops.  A key that should disappear gets a newer row that says so.

History can be cut by writing the current rows to a new folder (:func:`compact`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyjoin.operators.ingest import latest_rows
from skyjoin.sources.kept import read_or_none


def append_rows(path: str, rows: DataFrame, key: str) -> None:
    """Append a batch's newest row of each key."""
    latest_rows(rows, [key]).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, key: str, schema) -> DataFrame:
    """The newest row of each key; an empty table before the first batch."""
    rows = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else latest_rows(rows, [key])


def compact(spark: SparkSession, path: str, key: str, target: str) -> None:
    """Write the newest row of each key of a table to the new folder ``target``."""
    current_rows(spark, path, key, spark.read.parquet(path).schema).write.parquet(target)
