"""Sky objects against links worked out pair by pair, and on shapes that are hard to link."""

import math
import random

import pytest

from skyjoin.plans.objects import link_detections

ARCSEC = 1 / 3600


def objects(spark, rows, radius=1.0):
    """Sky object id of each detection, from (id, ra, dec)."""
    df = spark.createDataFrame([("s", str(i), ra, dec) for i, ra, dec in rows], "survey string, object_id string, ra double, dec double")
    return {r.object_id: r.sky_object.id for r in link_detections(df.repartition(4), radius).collect()}


def separation(a, b):
    (_, ra, dec), (_, ra2, dec2) = a, b
    ra, dec, ra2, dec2 = map(math.radians, (ra, dec, ra2, dec2))
    h = math.sin((dec2 - dec) / 2) ** 2 + math.cos(dec) * math.cos(dec2) * math.sin((ra2 - ra) / 2) ** 2
    return math.degrees(2 * math.asin(math.sqrt(h))) * 3600


def by_brute_force(rows, radius=1.0):
    root = {str(r[0]): str(r[0]) for r in rows}
    links = [(str(a[0]), str(b[0])) for a in rows for b in rows if separation(a, b) < radius]
    while True:
        lower = {i: min(root[j] for a, j in links if a == i) for i in root}
        if lower == root:
            return {i: f"s:{r}" for i, r in root.items()}
        root = lower


@pytest.mark.parametrize("centre", [(0.0, 0.0), (120.0, 89.9999), (200.0, -35.0)])
def test_objects_equal_brute_force(spark, centre):
    rng = random.Random(11)
    spread = 5 * ARCSEC / max(math.cos(math.radians(centre[1])), 1e-5)
    rows = [(i, (centre[0] + rng.uniform(-spread, spread)) % 360, min(90.0, centre[1] + rng.uniform(-5, 5) * ARCSEC)) for i in range(70)]
    rows += [(100 + i, *rows[0][1:]) for i in range(5)]
    assert objects(spark, rows) == by_brute_force(rows)


def test_a_long_chain_is_one_object_across_ra_zero(spark):
    rows = [(i, ((i - 150) * 0.9 * ARCSEC) % 360, 0.0) for i in range(300)] + [(900, 160 * ARCSEC, 0.0)]
    found = objects(spark, rows)
    assert {found[str(i)] for i in range(300)} == {"s:0"} and found["900"] == "s:900"


def test_dense_piles_are_linked_by_their_closest_detections(spark):
    rng = random.Random(12)
    # Discs of 20,000 detections each, with gaps of 1.2, 0.9 and 1.2 radii between neighbouring ones.
    rows, at = [], 0.0
    for disc, gap in enumerate((0.0, 1.2, 0.9, 1.2)):
        at += gap + 0.2
        for i in range(20_000):
            angle, distance = rng.uniform(0, 2 * math.pi), 0.1 * math.sqrt(rng.random())
            if i < 2:
                angle, distance = i * math.pi, 0.1  # the ends that face the neighbours
            rows.append((disc * 100_000 + i, 10 + (at + distance * math.cos(angle)) * ARCSEC, distance * math.sin(angle) * ARCSEC))
    found = objects(spark, rows)
    names = [{v for k, v in found.items() if int(k) // 100_000 == disc} for disc in range(4)]
    assert names == [{"s:0"}, {"s:100000"}, {"s:100000"}, {"s:300000"}]


def test_no_detections_and_wrong_radius(spark):
    assert objects(spark, []) == {}
    with pytest.raises(ValueError, match="radius"):
        objects(spark, [(1, 0.0, 0.0)], 0)
