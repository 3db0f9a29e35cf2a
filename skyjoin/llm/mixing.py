"""Mixing sources to target weights.

Each source has a token budget.  Its documents are put in a random but
repeatable order by a hash key, prefix sums of their sizes are computed
range by range, and the order is cut exactly where the budget is used up,
after whole repetitions if the budget exceeds the source.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyjoin.llm.tables import WORD_PATTERN, read_table, settled, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
_RANGE_ROWS = 4096  # mean number of documents whose running sum one window holds


def word_count(column: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
            max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, n_docs, source_size, target) from rows of source and size.

    Sources in code-point order, null last, take the weights in turn.  Of
    ``share`` times all sizes, each gets its part by weight, at most
    ``max_epochs`` times its own size; what is above goes to the others by
    weight.  So target = min(cap, level * weight), where the level is the
    largest one that follows from taking the sources with the lowest
    cap / weight as full.  The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                           (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    rows = per_source.withColumn("weight", in_turn).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    full = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(full), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return rows.select("source", "n_docs", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def mix(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
        max_epochs: int = MAX_EPOCHS, seed: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each row of ``docs``.

    taken is how many tokens of the document the mix holds, repetitions
    counted: whole repetitions, and for the one document at the cut its first
    tokens.  The taken tokens of a source add up to its target, rounded down.
    The order depends on doc_id, text and seed only, so reruns agree; rows
    equal in both share a place and are cut alike in any order.  Null sources
    form a source of their own; empty tables give no rows.  ``carry`` names
    further columns of ``docs`` that the result keeps.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = settled(docs.select(*carry, "doc_id", "source", size.alias("size"), F.shiftrightunsigned(key, 1).alias("key")))
    shares = budgets(rows, weights, share, max_epochs).withColumnRenamed("source", "of")
    # Ranges of the random keys: as many per source as keep each one small.
    count = F.ceil(F.col("n_docs") / _RANGE_ROWS)
    rows = rows.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("range", F.floor(F.col("key") / F.lit(2.0 ** 63) * count))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "range").agg(F.sum("size").alias("in_range")) \
        .select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    budget = F.floor("target").cast("long")
    place = F.col("offset") + F.col("earlier")
    part = [F.least(F.greatest(budget - F.lit(epoch) * F.col("source_size") - place, F.lit(0)), F.col("size")) for epoch in range(max_epochs)]
    return rows.select(*carry, "doc_id", "source", "size", "source_size", "target", sum(part[1:], part[0]).cast("long").alias("taken"))


@F.pandas_udf(StringType())
def _first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The text up to the end of its n-th word; null stays null."""
    def cut(body: str, n: int) -> str:
        return body[: next(islice(re.finditer(WORD_PATTERN, body), int(n) - 1, None)).end()]

    return pd.Series([None if body is None else cut(body, n) for body, n in zip(text, words)], dtype=object)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: repeated documents are repeated rows.

    The document at a source's cut holds only its first words, so that the
    source has exactly its budget.  Documents without words take no part.
    """
    # Written with a number for each row: neither ids nor texts tell rows apart for certain.
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row")), "mix")
    sized = rows.select("row", "doc.doc_id", "doc.source", "doc.text")
    plan = mix(sized, word_count(), carry=("row",), **options).where("taken > 0").select("row", "size", "taken")
    epochs = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    rows = rows.join(plan, "row").withColumn("epoch", epochs).withColumn("words", F.col("taken") - F.col("epoch") * F.col("size"))
    cut = _first_words(F.when(F.col("words") < F.col("size"), F.col("doc.text")), F.col("words"))
    rows = rows.withColumn("cut", F.coalesce(cut, "doc.text"))
    return rows.select(*[F.col("cut").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source target and words taken of every document in the folder."""
    plan = mix(read_table(spark, folder, "documents"), word_count())
    return plan.select("doc_id", "size", "source_size", "target", "taken")
