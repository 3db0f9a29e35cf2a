"""Coverage maps: the area stays the same while its cells become few."""

import pytest

from skyjoin.operators.cells import expand_neighbors
from skyjoin.functions.sky import with_healpix
from skyjoin.plans.coverage import merge_cells, survey_coverage_maps
from skyjoin.sources.tables import read_table


def merged(spark, cells, nside):
    df = spark.createDataFrame([("a", c) for c in cells], "coverage string, healpix long")
    return {(r.nside, r.healpix) for r in merge_cells(df, nside).collect()}


def by_steps(cells, nside):
    """Replace full sets of four, one level at a time."""
    out, cells = set(), set(cells)
    while nside > 1:
        full = {c // 4 for c in cells if {c // 4 * 4 + i for i in range(4)} <= cells}
        out |= {(nside, c) for c in cells if c // 4 not in full}
        cells, nside = full, nside // 2
    return out | {(1, c) for c in cells}


def test_full_cells_are_merged(spark):
    assert merged(spark, range(12 * 16), 4) == {(1, c) for c in range(12)}
    cells = set(range(0, 64)) - {21} | set(range(100, 117)) | {190}
    assert merged(spark, cells, 8) == by_steps(cells, 8)
    assert merged(spark, [5], 1) == {(1, 5)} and merged(spark, [], 8) == set()
    with pytest.raises(ValueError, match="power of two"):
        merged(spark, [1], 6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_maps_cover_the_cells_around_all_objects(spark, data_dir, scale):
    folder, nside = f"{data_dir}/{scale}", 64
    maps = {}
    for r in survey_coverage_maps(spark, folder, nside).collect():
        k = (nside // r.nside) ** 2
        fine = set(range(r.healpix * k, (r.healpix + 1) * k))
        assert not fine & maps.setdefault(r.coverage, (set(), set()))[0]
        maps[r.coverage][0].update(fine)
        maps[r.coverage][1].add((r.nside, r.healpix))
    assert set(maps) == {"spectra", "images", "phot", "shared"}
    assert maps["shared"][0] == maps["spectra"][0] & maps["images"][0] & maps["phot"][0]
    for area, cells in maps.values():
        assert cells == by_steps(area, nside)
    phot = read_table(spark, folder, "phot_catalog").where("ra >= 0 and ra < 360 and dec between -90 and 90 and not isnan(ra)")
    near = expand_neighbors(with_healpix(phot.select("ra", "dec"), nside=nside, out="own"), "own", nside)
    assert maps["phot"][0] == {r[0] for r in near.select("neighbor_healpix").distinct().collect()}
