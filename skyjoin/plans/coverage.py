"""Where on the sky surveys have data, as sets of cells of mixed sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.functions.sky import usable_position, with_healpix
from skyjoin.operators.cells import expand_neighbors
from skyjoin.plans.published import thin_images, thin_spectra
from skyjoin.session import checkpointed
from skyjoin.sources.tables import read_table

DEFAULT_NSIDE = 256
SHARED = "shared"


def covered_cells(positions: DataFrame, nside: int) -> DataFrame:
    """(coverage, healpix): for each ``coverage``, the cells that hold a position (ra, dec) or touch one that does."""
    occupied = with_healpix(positions.select("coverage", "ra", "dec"), nside=nside, out="occupied").select("coverage", "occupied").distinct()
    return expand_neighbors(checkpointed(occupied), "occupied", nside, "healpix").select("coverage", "healpix").distinct()


def merge_cells(cells: DataFrame, nside: int) -> DataFrame:
    """(coverage, nside, healpix): the same area in as few cells as possible.

    ``cells`` holds distinct (coverage, healpix) at ``nside``.  A larger cell is
    full if all the smallest cells inside it are covered; the full cells whose
    own parent is not full make up the area.
    """
    if nside < 1 or nside & (nside - 1):
        raise ValueError(f"nside must be a power of two, got {nside}")
    levels = cells.withColumn("up", F.explode(F.sequence(F.lit(0), F.lit(nside.bit_length() - 1))))
    counts = levels.groupBy("coverage", "up", F.expr("shiftright(healpix, 2 * up)").alias("healpix")).agg(F.count("*").alias("n"))
    full = checkpointed(counts.where("n = shiftleft(1L, 2 * up)").drop("n"))
    parents = full.select("coverage", (F.col("up") - 1).alias("up"), F.col("healpix").alias("parent"))
    largest = full.withColumn("parent", F.shiftright("healpix", 2)).join(parents, ["coverage", "up", "parent"], "left_anti")
    return largest.select("coverage", F.expr(f"shiftright({nside}, up)").alias("nside"), "healpix")


def survey_coverage_maps(spark: SparkSession, folder: str, nside: int = DEFAULT_NSIDE) -> DataFrame:
    """The sky area of the published spectra, the published images and the photometric objects, and what all three share.

    An area reaches one cell of ``nside`` beyond its objects, so that objects
    of different surveys that lie close together are in the shared area.
    """
    phot = read_table(spark, folder, "phot_catalog").where(usable_position("ra", "dec"))
    surveys = {"spectra": thin_spectra(spark, folder), "images": thin_images(spark, folder), "phot": phot}
    positions = None
    for name, rows in surveys.items():
        part = rows.select(F.lit(name).alias("coverage"), "ra", "dec")
        positions = part if positions is None else positions.unionByName(part)
    cells = checkpointed(covered_cells(positions, nside))
    shared = cells.groupBy("healpix").agg(F.count("*").alias("n")).where(F.col("n") == len(surveys))
    return merge_cells(cells.unionByName(shared.select(F.lit(SHARED).alias("coverage"), "healpix")), nside)
