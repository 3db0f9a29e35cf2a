"""Datasets derived once from input files and read again while those files stay the same.

Each attempt writes to a folder of its own, and a small note with that
folder's path is written last.  A reader follows the note, so it never sees
what a stopped attempt has left, and nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.session import new_run_dir, work_root

# Raise this when a rule changes what kept datasets hold.
RULES_VERSION = 1


def read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """Text that changes when a file below ``paths`` is added, removed or rewritten.

    Only names, sizes and times are read, never file contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    n, mark = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{RULES_VERSION}-{n}-{(mark or 0) & (2**64 - 1):016x}"


def written_once(spark: SparkSession, note: str, job: str, write: Callable[[str], object]) -> str:
    """The folder that ``note`` names; without a note, ``write`` fills a new folder and the note follows."""
    notes = read_or_none(spark, note, "path string")
    path = None if notes is None else notes.agg(F.min("path")).first()[0]
    if path is None:
        path = f"{new_run_dir(spark, job)}/data"
        write(path)
        spark.range(1).coalesce(1).select(F.lit(path).alias("path")).write.mode("append").parquet(note)
    return path


def kept_dataset(spark: SparkSession, name: str, inputs: list[str], write: Callable[[str], object]) -> str:
    """Folder of the dataset ``name`` derived from the files ``inputs``, written on first use."""
    return written_once(spark, f"{work_root(spark)}/kept/{name}/{files_version(spark, inputs)}", name, write)
