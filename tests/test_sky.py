"""Sky geometry: cells, separations, mean RA and the single-pair edge cases of matching."""

import math

import pytest
from pyspark.sql import functions as F

from skyjoin.functions.sky import mean_ra, separation_arcsec, with_cell_center, with_healpix
from skyjoin.operators.cells import neighbor_table
from skyjoin.plans.crossmatch import matched_catalog, nearest_pairs

CHECK_CELLS = [((10.0, 20.0), 1241), ((359.9999, 10.0), 1228), ((0.0, 89.9999), 255),
               ((89.9999, 60.0), 119), ((90.0001, 60.0), 443), ((180.0, 89.9999), 767),
               ((100.0, 80.0), 506), ((10.0, 0.5), 1129)]


def test_cells_equal_published_check_values(spark):
    df = spark.createDataFrame([p for p, _ in CHECK_CELLS], "ra double, dec double")
    got = [r.hp for r in with_healpix(df, "ra", "dec", 16, "hp").collect()]
    assert got == [c for _, c in CHECK_CELLS]


@pytest.mark.parametrize("nside", [1, 2, 16, 64])
def test_cell_centres_map_back_to_their_cell(spark, nside):
    cells = spark.range(12 * nside * nside)
    back = with_healpix(with_cell_center(cells, "id", nside, "ra", "dec"), "ra", "dec", nside, "back")
    rows = back.select("id", "back").collect()
    assert all(r.id == r.back for r in rows)


def test_cells_nest_across_resolutions(spark):
    pts = spark.range(50000).select((F.rand(7) * 360).alias("ra"),
                                    F.degrees(F.asin(F.rand(8) * 2 - 1)).alias("dec"))
    fine = with_healpix(with_healpix(pts, "ra", "dec", 32, "a"), "ra", "dec", 16, "b")
    rows = fine.select("a", "b").collect()
    assert all(r.a // 4 == r.b for r in rows)
    assert len({r.b for r in rows}) == 3072


def test_neighbours_are_symmetric_and_counted(spark):
    table = neighbor_table(spark.range(3072).withColumnRenamed("id", "c"), "c", 16).collect()
    pairs = {(r.cell, r.neighbor) for r in table}
    assert all((b, a) in pairs for a, b in pairs)
    sizes = {}
    for a, _ in pairs:
        sizes[a] = sizes.get(a, 0) + 1
    assert set(sizes.values()) == {8, 9}
    assert sum(1 for v in sizes.values() if v == 8) == 24


def test_separation_and_mean_ra(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0 + 0.5 / 3600), (359.9999, 10.0, 0.0001, 10.0)],
                               "ra1 double, dec1 double, ra2 double, dec2 double")
    rows = df.select(separation_arcsec("ra1", "dec1", "ra2", "dec2").alias("s"),
                     mean_ra("ra1", "ra2").alias("m"), mean_ra("ra1", "ra2", wrap=False).alias("p")).collect()
    assert rows[0].s == pytest.approx(0.5, abs=1e-6)
    assert rows[1].s == pytest.approx(0.7091, abs=1e-3)
    assert rows[1].m == pytest.approx(0.0, abs=1e-6) or rows[1].m == pytest.approx(360.0, abs=1e-6)
    assert rows[1].p == pytest.approx(180.0)


def _side(spark, rows):
    return spark.createDataFrame(rows, "object_id string, ra double, dec double")


def _match(spark, left_rows, right_rows, radius=1.0, same_cell=True):
    left = with_healpix(_side(spark, left_rows), "ra", "dec", 16, "healpix")
    right = with_healpix(_side(spark, right_rows), "ra", "dec", 16, "healpix")
    right = right.withColumn("id_num", F.col("object_id").cast("long"))
    near = nearest_pairs(left, right, radius, "spec_", "img_", "id_num")
    return (matched_catalog(near) if same_cell else near).collect()


# Edge cases at radius 1 arcsecond and nside 16: (left, right, matches same-cell, matches border-aware).
EDGE_CASES = {
    "inside": ((10, 20), (10, 20 + 0.5 / 3600), True, True),
    "outside": ((10, 20), (10, 20 + 1.5 / 3600), False, False),
    "ra_wrap": ((359.9999, 10), (0.0001, 10), True, True),
    "across_pole": ((0, 89.9999), (180, 89.9999), False, True),
    "cell_border": ((89.9999, 60), (90.0001, 60), False, True),
    "high_dec_ra_step": ((100, 80), (100.001, 80), True, True),
    "equator_ra_step": ((10, 0.5), (10.001, 0.5), False, False),
}


@pytest.mark.parametrize("case", sorted(EDGE_CASES))
def test_single_pair_edge_cases(spark, case):
    (lra, ldec), (rra, rdec), same, border = EDGE_CASES[case]
    left, right = [("1", float(lra), float(ldec))], [("7", float(rra), float(rdec))]
    assert (len(_match(spark, left, right)) == 1) == same
    assert (len(_match(spark, left, right, same_cell=False)) == 1) == border


def test_ra_wrap_mean_is_zero(spark):
    rows = _match(spark, [("1", 359.9999, 10.0)], [("7", 0.0001, 10.0)])
    assert min(rows[0].ra, 360 - rows[0].ra) < 1e-9


def test_radius_equal_to_separation_is_outside(spark):
    left, right = [("1", 10.0, 20.0)], [("7", 10.0, 20.0 + 0.5 / 3600)]
    sep = _match(spark, left, right)[0].sep_arcsec
    assert _match(spark, left, right, radius=sep) == []


def test_tie_goes_to_smaller_numeric_id(spark):
    rows = _match(spark, [("1", 10.0, 20.0)], [("10", 10.0, 20.0001), ("9", 10.0, 20.0001)])
    assert [r.img_object_id for r in rows] == ["9"]


def test_nearest_across_border_gives_no_fallback(spark):
    # Nearest image lies across the cell border; a farther one shares the cell.
    left = [("1", 89.99995, 60.0)]
    right = [("7", 90.00005, 60.0), ("8", 89.9998, 60.0)]
    assert _match(spark, left, right) == []
    assert [r.img_object_id for r in _match(spark, left, right, same_cell=False)] == ["7"]


def test_two_spectra_share_one_image(spark):
    rows = _match(spark, [("1", 10.0, 20.0), ("2", 10.0, 20.0002)], [("7", 10.0, 20.0001)])
    assert sorted(r.spec_object_id for r in rows) == ["1", "2"]
    assert {r.img_object_id for r in rows} == {"7"}


def test_non_positive_radius_is_rejected(spark):
    with pytest.raises(ValueError):
        _match(spark, [("1", 10.0, 20.0)], [("7", 10.0, 20.0)], radius=0.0)


def test_chord_grid_handles_poles(spark):
    # Points around the north pole, all within 1 arcsecond of it.
    ring = [(str(i), float(i * 45), 90 - 0.4 / 3600) for i in range(8)]
    rows = _match(spark, [("1", 0.0, 90.0)], [r for r in ring], same_cell=False)
    assert len(rows) == 1 and rows[0].sep_arcsec == pytest.approx(0.4, abs=1e-6)
    assert math.isfinite(rows[0].sep_arcsec)


@pytest.mark.parametrize("table", ["phot_catalog", "spec_catalog", "img_catalog"])
def test_computed_cells_equal_catalog_cells(spark, data_dir, table):
    from skyjoin.functions.sky import usable_position
    from skyjoin.sources.tables import read_table
    df = read_table(spark, f"{data_dir}/odd", table).where(usable_position("ra", "dec"))
    rows = with_healpix(df, "ra", "dec", 16, "mine").select("healpix", "mine").collect()
    assert rows and all(r.healpix == r.mine for r in rows)
