"""The grid-keyed radius join equals a brute-force pairing, whatever the radius,
grid width or partitioning."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyjoin.functions.sky import separation_arcsec
from skyjoin.operators.match import radius_pairs


def _clustered_points(seed: int, n: int, spread_arcsec: float):
    """Points crowded around a few centres, including RA = 0 and the south pole."""
    rng = random.Random(seed)
    centres = [(0.0, 0.0), (359.9995, 30.0), (123.4, -89.9995), (200.0, 45.0)]
    pts = []
    for i in range(n):
        ra0, dec0 = centres[i % len(centres)]
        dec = max(-90.0, min(90.0, dec0 + rng.uniform(-1, 1) * spread_arcsec / 3600))
        ra = (ra0 + rng.uniform(-1, 1) * spread_arcsec / 3600 / max(math.cos(math.radians(dec)), 1e-3)) % 360
        pts.append((str(i), ra, dec))
    return pts


def _brute(spark, left, right, radius):
    a = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    b = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    pairs = a.crossJoin(b).withColumn("sep_arcsec", separation_arcsec("l_ra", "l_dec", "r_ra", "r_dec"))
    return {(r.l_object_id, r.r_object_id) for r in pairs.where(F.col("sep_arcsec") < radius).collect()}


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), radius=st.sampled_from([0.3, 1.0, 2.5, 7.0]),
       factor=st.sampled_from([2.0, 4.0, 16.0]))
def test_grid_join_equals_brute_force(spark, seed, radius, factor):
    left = spark.createDataFrame(_clustered_points(seed, 60, 5.0), "object_id string, ra double, dec double")
    right = spark.createDataFrame(_clustered_points(seed + 1, 90, 5.0), "object_id string, ra double, dec double")
    got = radius_pairs(left, right, radius, left_prefix="l_", right_prefix="r_", cube_factor=factor)
    assert {(r.l_object_id, r.r_object_id) for r in got.collect()} == _brute(spark, left, right, radius)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_partitioning_does_not_change_pairs(spark, partitions):
    pts = _clustered_points(3, 120, 4.0)
    left = spark.createDataFrame(pts[:60], "object_id string, ra double, dec double").repartition(partitions)
    right = spark.createDataFrame(pts[60:], "object_id string, ra double, dec double").repartition(partitions)
    got = radius_pairs(left, right, 2.0, left_prefix="l_", right_prefix="r_")
    assert {(r.l_object_id, r.r_object_id) for r in got.collect()} == _brute(spark, left, right, 2.0)
