"""Nearest rows against all distances worked out one by one."""

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from skyjoin.operators.neighbors import k_nearest
from skyjoin.session import checkpointed


def nearest(spark, asked, known, k, **sizes):
    columns = [f"m{i}" for i in range(3)]
    left = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(asked)], "a long, " + ", ".join(f"{c} double" for c in columns))
    right = spark.createDataFrame([(f"{i:05}", float(i), *map(float, p)) for i, p in enumerate(known)], "b string, v double, " + ", ".join(f"{c} double" for c in columns))
    rows = k_nearest(left, right, columns, k, asked_key="a", known_key="b", value="v", **sizes).collect()
    return {r.a: [(x.distance, int(x.b)) for x in r.nearest] for r in rows}


def by_brute_force(asked, known, k):
    def length(p, q):
        a, b, c = ((x - y) * (x - y) for x, y in zip(p, q))
        return math.sqrt(a + b + c)  # added in order: sum() would round differently

    return {i: sorted((length(p, q), j) for j, q in enumerate(known))[:k] for i, p in enumerate(asked)}


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 8}, {"block_rows": 8, "max_blocks": 5}])
def test_nearest_rows_equal_brute_force(spark, sizes):
    rng = random.Random(3)
    known = [[20 + rng.gauss(0, 1) for _ in range(3)] for _ in range(300)] + [[21, 21, 21]] * 60 + [[rng.randint(18, 20) for _ in range(3)] for _ in range(60)]
    rng.shuffle(known)
    asked = [[20 + rng.gauss(0, 1) for _ in range(3)] for _ in range(60)] + [[21, 21, 21], [99, 99, -99], [19, 19, 19]]
    assert nearest(spark, asked, known, 7, **sizes) == by_brute_force(asked, known, 7)


def test_few_known_rows(spark):
    assert nearest(spark, [[0, 0, 0]], [[1, 0, 0], [0, 0, 0]], 5) == {0: [(0.0, 1), (1.0, 0)]}
    assert nearest(spark, [[0, 0, 0]], [], 5) == {} and nearest(spark, [], [[1, 0, 0]], 5) == {}
    with pytest.raises(ValueError, match="positive"):
        nearest(spark, [[0, 0, 0]], [[1, 0, 0]], 0)


def test_many_rows_are_searched_in_good_time(spark):
    columns = [f"m{i}" for i in range(5)]
    rows = checkpointed(spark.range(20_000).select("id", *[F.randn(i).alias(c) for i, c in enumerate(columns)]))
    known = rows.select(F.col("id").cast("string").alias("b"), F.col("id").alias("v"), *columns)
    start = time.time()
    found = k_nearest(rows, known, columns, 10, asked_key="id", known_key="b", value="v")
    itself = F.element_at("nearest", 1)
    assert found.where((itself["v"] == F.col("id")) & (itself["distance"] == 0) & (F.size("nearest") == 10)).count() == 20_000
    assert time.time() - start < 90
