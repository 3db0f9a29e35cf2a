"""Reading the text tables and writing intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.session import ensure_checkpoint_dir, new_run_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_bytes(column: str = "text") -> Column:
    """The whole text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def settled(df: DataFrame) -> DataFrame:
    """The same rows from a reliable checkpoint, so that later jobs do not compute them again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """The same rows written as Parquet below the shared work folder and read back."""
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
