"""Attach catalog coordinates to shaped survey objects.

A catalog entry is usable when its id occurs exactly once and its position
is valid.  A shaped object is published when its id hits exactly one usable
entry; otherwise it is quarantined with the first reason that applies.

The catalog is reduced to one row per id before the join (an aggregation with
map-side combine), so repeated entries never multiply shaped rows.  The join
never sorts shaped rows, whose payload would not fit in memory and be spilled:
entries are sent to every task or, if there are many, looked up by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyjoin.functions.sky import usable_position

# Largest catalog whose entries are sent to every task.
MAX_BROADCAST_ENTRIES = 500_000


def catalog_entries(catalog: DataFrame, key: str = "object_id", max_broadcast: int = MAX_BROADCAST_ENTRIES) -> DataFrame:
    """One row per catalog id: entry count, the position when there is one entry, and usability.

    With more than ``max_broadcast`` rows in the catalog, a join builds hash tables of the entries instead of sending them to every task.
    """
    agg = catalog.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.any_value("ra").alias("ra"),
        F.any_value("dec").alias("dec"),
        F.any_value("healpix").alias("cat_healpix"),
    )
    entries = agg.withColumn("usable", (F.col("n_entries") == 1) & usable_position("ra", "dec"))
    return F.broadcast(entries) if catalog.count() <= max_broadcast else entries.hint("shuffle_hash")


def publish_reason() -> F.Column:
    """Null when published, else why the object stays out."""
    return (F.when(F.col("n_entries").isNull(), F.lit("no_entry"))
            .when(F.col("n_entries") > 1, F.lit("repeated_entries"))
            .when(~F.col("usable"), F.lit("bad_position")))


def attach_catalog(shaped: DataFrame, entries: DataFrame, shaped_key: str, catalog_key: str = "object_id") -> DataFrame:
    """Left join of shaped objects to catalog entries; adds ra, dec, cat_healpix, n_entries, usable, reason."""
    ent = entries.withColumnRenamed(catalog_key, "__cat_key")
    joined = shaped.join(ent, F.col(shaped_key) == F.col("__cat_key"), "left").drop("__cat_key")
    return joined.withColumn("reason", publish_reason())


def published(joined: DataFrame, columns: list[str]) -> DataFrame:
    """Published rows: the shaped columns with healpix replaced by the catalog cell, plus ra, dec."""
    out = joined.where(F.col("reason").isNull()).withColumn("healpix", F.col("cat_healpix"))
    return out.select(*columns, "ra", "dec")


def publish_rejects(joined: DataFrame, survey: str) -> DataFrame:
    return joined.where(F.col("reason").isNotNull()).select(
        F.lit(survey).alias("survey"), "object_id", "reason", "source_file")
