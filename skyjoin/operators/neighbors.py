"""The k nearest rows by several measurements, exactly and without comparing all pairs.

The known rows are packed into blocks of rows that lie close together.  The
nearest block of an asked row already holds k rows, so only blocks that begin
within the distance of the k-th of them have to be opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyjoin.operators.ranking import rank_within
from skyjoin.session import checkpointed

# Rows per block, and the largest number of blocks: every task gets their bounds.
# Beyond MAX_BLOCKS * BLOCK_ROWS known rows, blocks grow instead.
BLOCK_ROWS = 512
MAX_BLOCKS = 4096
_PART_ROWS = 500_000  # asked rows that are compared with one block in one task
_RESULTS = 1 << 20  # distances worked out at a time


def _length(parts: Sequence[np.ndarray]) -> np.ndarray:
    return np.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _slices(table, columns: Sequence[str], width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The measurements as columns of numbers, so many rows at a time that ``width`` results for each fit in memory."""
    values, step = [table[c].to_numpy() for c in columns], max(1, _RESULTS // max(1, width))
    for at in range(0, table.num_rows, step):
        yield at, [v[at: at + step, None] for v in values]


def packed(known: DataFrame, columns: Sequence[str], key: str, block_rows: int) -> DataFrame:
    """Add ``block``: rows cut into equal slices by each column in turn, so that a block has at most ``block_rows`` rows."""
    n = known.count()
    slices = max(1, math.ceil(math.ceil(n / block_rows) ** (1 / len(columns))))
    rows, size = known.withColumn("block", F.lit(0).cast("long")), n
    if slices == 1:
        return rows
    for c in columns:
        size = math.ceil(size / slices)
        ranked = rank_within(rows, ["block"], [c, key])
        rows = ranked.withColumn("block", F.col("block") * slices + F.floor(F.col("rank") / size)).drop("rank")
    return rows


def k_nearest(asked: DataFrame, known: DataFrame, columns: Sequence[str], k: int, *, asked_key: str, known_key: str, value: str,
              block_rows: int = BLOCK_ROWS, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """(asked_key, nearest): for each asked row, its k nearest known rows as an array of (distance, known_key, value).

    Distance is Euclidean over ``columns``, which are finite doubles in both
    inputs; ties go to the smaller ``known_key``.  With fewer than k known
    rows all are taken, and with none there is no result.  Both keys are unique.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    # Of rows that agree in all columns, only the first k can ever be taken.
    same = Window.partitionBy(*columns).orderBy(known_key)
    known = known.select(known_key, value, *columns).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k).drop("place")
    known = checkpointed(known)
    rows = checkpointed(packed(known, columns, known_key, max(block_rows, k, math.ceil(known.count() / max_blocks))))
    bounds = rows.groupBy("block").agg(F.count("*").alias("n"), *[f(c).alias(f"{end}_{c}") for end, f in (("low", F.min), ("high", F.max)) for c in columns]).toArrow()
    names, full = bounds["block"].to_numpy(), bounds["n"].to_numpy() >= k
    low, high = ([bounds[f"{end}_{c}"].to_numpy() for c in columns] for end in ("low", "high"))

    def begins(values: list[np.ndarray]) -> np.ndarray:
        return _length([np.maximum(np.maximum(a - v, v - b), 0.0) for v, a, b in zip(values, low, high)])

    def nearest_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(names) else ():
            found = [names[np.where(full, begins(values), np.inf).argmin(axis=1)] for _, values in _slices(batch, columns, len(names))]
            if found:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found), pa.int64())], [*batch.schema.names, "block"])

    def reached(own: pa.Table, members: pa.Table) -> pa.Table:
        others, found = [members[c].to_numpy() for c in columns], [np.empty(0)]
        for _, values in _slices(own, columns, members.num_rows):
            away = _length([v - o for v, o in zip(values, others)])
            found.append(np.partition(away, k - 1, axis=1)[:, k - 1] if members.num_rows >= k else np.full(len(away), np.inf))
        return own.select([asked_key, *columns, "part"]).append_column("reach", pa.array(np.concatenate(found)))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = batch["reach"].to_numpy()
            for at, values in _slices(batch, columns, len(names)):
                row, block = np.nonzero(begins(values) <= reach[at: at + len(values[0]), None])
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row + at)).columns, pa.array(names[block], pa.int64())], [*batch.schema.names, "block"])

    def near(own: pa.Table, members: pa.Table) -> pa.Table:
        others, reach, found = [members[c].to_numpy() for c in columns], own["reach"].to_numpy(), [np.empty((3, 0))]
        for at, values in _slices(own, columns, members.num_rows):
            away = _length([v - o for v, o in zip(values, others)])
            row, member = np.nonzero(away <= reach[at: at + len(away), None])
            found.append(np.stack((row + at, member, away[row, member])))
        row, member, away = np.concatenate(found, axis=1)
        taken = members.take(pa.array(member.astype(np.int64)))
        return pa.table({asked_key: own[asked_key].take(pa.array(row.astype(np.int64))), "distance": pa.array(away), known_key: taken[known_key], value: taken[value]})

    # Each asked row opens a block once, so a part of a block never has more than _PART_ROWS of them.
    asked = asked.select(asked_key, *columns)
    n = asked.count()
    parts = n // _PART_ROWS + 1
    asked = asked.repartition(max(asked.sparkSession.sparkContext.defaultParallelism, n // 20_000), asked_key).withColumn("part", F.pmod(F.xxhash64(asked_key), F.lit(parts)))
    members = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))).groupBy("block", "part")
    row_type = T.StructType([*asked.schema.fields, T.StructField("block", T.LongType())])
    reach_type = T.StructType([*asked.schema.fields, T.StructField("reach", T.DoubleType())])
    open_type = T.StructType([*reach_type.fields, T.StructField("block", T.LongType())])
    pair_type = T.StructType([asked.schema[asked_key], T.StructField("distance", T.DoubleType()), known.schema[known_key], known.schema[value]])
    reach = asked.mapInArrow(nearest_block, row_type).groupBy("block", "part").cogroup(members).applyInArrow(lambda own, others: reached(own, others), reach_type)
    pairs = reach.mapInArrow(opened, open_type).groupBy("block", "part").cogroup(members).applyInArrow(lambda own, others: near(own, others), pair_type)
    found = F.array_sort(F.collect_list(F.struct("distance", known_key, value)))
    return pairs.groupBy(asked_key).agg(F.slice(found, 1, k).alias("nearest"))
