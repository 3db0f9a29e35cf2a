"""Writing datasets: Parquet data plus a small description beside it.

Partitioned writes use Spark's ``rebalance`` hint on the partition columns:
rows of one partition value land in few tasks (few files per folder), while
adaptive execution still splits a hot value, such as a crowded sky cell, over
several tasks instead of one.  Where partitions are of bounded size but rows
are large, a number of tasks keeps what each has to sort within its memory:
such rows can be far smaller in a shuffle than in memory, so their size there
tells adaptive execution too little.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

META_FOLDER = "_meta"


def write_dataset(df: DataFrame, path: str, *, partition_by: Sequence[str] = (), order_by: Sequence[str] = (), tasks: int | None = None,
                  description: str | None = None, mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet under ``path`` and its schema and description under ``path/_meta``.

    With ``tasks``, whole partitions are dealt to that many tasks.  The columns ``order_by`` order the rows within each file and are not written.

    Folders whose names start with an underscore are skipped when the
    dataset root is read, so the description never shows up as data.
    """
    writer_df = df
    if partition_by:
        writer_df = df.repartition(tasks, *partition_by) if tasks else df.hint("rebalance", *partition_by)
    if order_by:
        writer_df = writer_df.sortWithinPartitions(*partition_by, *order_by).drop(*order_by)
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if description is not None:
        write_description(df.sparkSession, path, writer_df.schema, description, partition_by)
    return path


def write_description(spark: SparkSession, path: str, schema: T.StructType, description: str,
                      partition_by: Sequence[str] = ()) -> None:
    meta = spark.createDataFrame(
        [(description, schema.json(), json.dumps(list(partition_by)))],
        "description string, schema_json string, partition_by string",
    )
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/{META_FOLDER}")


def read_description(spark: SparkSession, path: str) -> dict:
    row = spark.read.json(f"{path}/{META_FOLDER}").first()
    return {"description": row["description"],
            "schema": T.StructType.fromJson(json.loads(row["schema_json"])),
            "partition_by": json.loads(row["partition_by"])}


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a dataset written by :func:`write_dataset` with a declared schema."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))
