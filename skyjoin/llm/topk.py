"""Exact nearest vectors by inner product, found by distributed histogram selection.

All candidates are scored against a block of queries.  Score histograms,
summed over the cluster, tell which range holds each query's k-th highest
score; the range is refined until it is a single value.  One more pass then
keeps the scores at or above it, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, stored
from skyjoin.session import new_run_dir

BLOCK_QUERIES = 2048  # mean number of queries sent to the tasks at a time
_DIGIT_BITS = 10  # a pass refines the scores by at most this many bits
_TILE = 1 << 22  # scores held at once


def scaled(vector: str, scale: int = 256) -> Column:
    """Each component as floor(scale * x); null for vectors that are null or hold a null, NaN or infinite component."""
    parts = F.col(vector).cast("array<double>")
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point serves where it holds them exactly."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _top_k_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, bits: int) -> DataFrame:
    """(query_id, vec_id, score) of at least the k best candidates of one block of queries; scores fit ``bits`` bits."""
    context, half = vectors.sparkSession.sparkContext, 1 << (bits - 1)
    block = context.broadcast((ids, queries))

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scores by query and vector, moved above zero, and the vectors' ids; -1 for a query's own vector."""
        own, wanted = block.value
        step = max(1, _TILE // len(own))
        for batch in batches:
            names, rows = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
            for at in range(0, len(names), step):
                scores = _scores(wanted, rows[at: at + step]) + half
                scores[own[:, None] == names[None, at: at + step]] = -1
                yield scores, names[at: at + step]

    # The leading digits of each query's k-th score, and how many scores are still to be found below them.
    known, missing, shift = np.zeros(len(ids), np.int64), np.full(len(ids), k), bits
    few = np.zeros(len(ids), bool)
    passes = -(-bits // _DIGIT_BITS)
    for width in [-(-(bits - i) // passes) for i in range(passes)]:
        shift -= width
        state = context.broadcast((known, missing))

        def histogram(batches: Iterator[pa.RecordBatch], shift=shift, width=width, state=state) -> Iterator[pa.RecordBatch]:
            prefix, needed = state.value
            counts = np.zeros((len(prefix), 1 << width), np.int64)
            for scores, _ in tiles(batches):
                rows, columns = np.nonzero(scores >> (shift + width) == prefix[:, None])
                digits = (scores[rows, columns] >> shift) & ((1 << width) - 1)
                counts += np.bincount((rows << width) | digits, minlength=counts.size).reshape(counts.shape)
            # The k-th score of all is never below the k-th of this task alone.
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            rows, digits = np.nonzero((counts > 0) & (above < needed[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(digits), pa.array(counts[rows, digits])], ["query", "digit", "n"])

        bins = vectors.mapInArrow(histogram, "query long, digit long, n long").groupBy("query", "digit").agg(F.sum("n").alias("n"))
        total = F.sum("n").over(Window.partitionBy("query").orderBy(F.col("digit").desc()))
        known, missing = known << width, missing.copy()
        reached = np.zeros(len(ids), bool)
        needed = missing.copy()
        # At most k bins of each query reach the driver.
        for query, digit, n, upto in bins.withColumn("total", total).where(F.col("total") - F.col("n") < k).toLocalIterator():
            if upto - n < needed[query] <= upto:
                known[query] |= digit
                missing[query] = needed[query] - (upto - n)
                reached[query] = True
        few |= ~reached  # fewer than k candidates: all of them count
    lowest = context.broadcast(np.where(few, 0, known))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((3, 0), np.int64)  # query, score, vec_id
        for scores, names in tiles(batches):
            rows, columns = np.nonzero(scores >= lowest.value[:, None])
            kept = np.concatenate((kept, np.stack((rows, scores[rows, columns], names[columns]))), axis=1)
            kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
            place = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
            kept = kept[:, place < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), pa.array(kept[2]), pa.array(kept[1] - half)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(best, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest integer inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    its rows.  Components count as floor(256 * x).  Ties go to the smaller
    vec_id; a query with fewer than k candidates gets them all.  Rows with a
    null vec_id, or an embedding that is null, empty, holds null, NaN or
    infinite components or differs in length from most of the others, take no
    part.  Rows that repeat a vec_id and its embedding count once.  Scores
    must fit 62 bits.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", is_query.alias("is_query"), scaled("embedding").alias("vector")) \
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).distinct()
    usable = stored(usable, "top-k-vectors")
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if common is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("vector") == common["length"])
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, n_queries = usable.agg(F.max(norm), F.count_if("is_query")).first()
    bits = int(longest).bit_length() + 2
    blocks = max(1, -(-n_queries // block_queries))
    queries = usable.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    path = f"{new_run_dir(spark, 'top-k')}/found"
    for number in range(blocks):
        rows = queries.where(F.col("block") == number).select("vec_id", "vector").toArrow()
        if rows.num_rows:
            ids = rows["vec_id"].to_numpy().astype(np.int64)
            found = _top_k_block(usable.select("vec_id", "vector"), ids, _matrix(rows["vector"].combine_chunks()), k, bits)
            place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path) if n_queries else spark.createDataFrame([], schema)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors of the folder for each vector whose id is divisible by 50."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
