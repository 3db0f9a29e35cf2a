"""Rank within groups without sending a whole group to one task.

A window ``row_number() over (partition by cell order by id)`` sorts each
cell inside a single task, so a crowded cell (a deep field can hold a large
share of all rows) becomes one straggler.  Here the rows are instead
range-partitioned on (group, order) keys, which splits a hot group over
several tasks; each task numbers its rows in order, and a small table of
per-task, per-group counts gives each task's offset inside each group.
That table has at most (tasks + groups) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyjoin.session import ensure_checkpoint_dir

# Largest offsets table broadcast back to the ranked rows.
MAX_BROADCAST_OFFSETS = 1_000_000


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str = "rank") -> DataFrame:
    """Add the 0-based rank of each row within its group, in ``order``; order keys must be unique per group."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*groups, *order]
    ranked = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()))
    # Reliable checkpoint: both uses below must see the same partitioning and positions.
    ranked = ranked.checkpoint()
    offsets = ranked.groupBy("__part", *groups).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = offsets.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    offsets = offsets.select("__part", *groups, "__first", "__before")
    if offsets.count() <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    joined = ranked.join(offsets, ["__part", *groups])
    return joined.withColumn(out, F.col("__before") + F.col("__pos") - F.col("__first")).drop(
        "__part", "__pos", "__first", "__before")
