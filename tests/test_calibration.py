"""Medians of groups against Python's own."""

import random
import statistics

from skyjoin.plans.calibration import group_medians


def test_medians_are_exact_for_groups_of_any_size(spark):
    rng = random.Random(4)
    groups = {"most": 20_001, "even": 40, "two": 2, "one": 1}
    rows = [(g, rng.choice([-1.5, 0.0, 2.25, rng.uniform(-3, 3)]), i) for g, n in groups.items() for i in range(n)]
    df = spark.createDataFrame(rows, "place string, offset double, id long").repartition(5)
    found = {r.place: (r.n, r.median) for r in group_medians(df, ["place"], "offset", "id").collect()}
    assert found == {g: (n, statistics.median(v for p, v, _ in rows if p == g)) for g, n in groups.items()}
    assert group_medians(df.limit(0), ["place"], "offset", "id").count() == 0
