"""Comparing the measurements of matched objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.operators.ranking import rank_within
from skyjoin.plans.crossmatch import DEFAULT_RADIUS, id_filter
from skyjoin.plans.matching import PHOT_NEAREST_SQL_TEMPLATE, cross_match_images_phot
from skyjoin.plans.published import published_images
from skyjoin.session import checkpointed
from skyjoin.sources.tables import read_table

BANDS = ("g", "r", "i", "z")


def group_medians(rows: DataFrame, groups: Sequence[str], value: str, tie: str) -> DataFrame:
    """(groups, n, median): the exact median of each group, the mean of the two middle values if n is even.

    Rows are ranked across tasks and only the middle ones picked, so a group
    never has to fit into one task, as it must for Spark's own median.
    ``value`` and ``tie`` together must be unique in a group, and never null.
    """
    ranked = rank_within(rows.select(*groups, value, tie), groups, [value, tie])
    sizes = ranked.groupBy(*groups).agg(F.count("*").alias("n"))
    middle = ranked.join(sizes, list(groups)).where((F.col("rank") == F.floor((F.col("n") - 1) / 2)) | (F.col("rank") == F.floor(F.col("n") / 2)))
    return middle.groupBy(*groups, "n").agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def photometric_offsets(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per sky cell and band, how far image magnitudes lie from those of the matched photometric objects.

    Gives the number of pairs with both magnitudes, the median offset and the
    median absolute deviation from it.  A cell whose calibration is off stands
    out by its median, whatever single objects do.
    """
    pairs = checkpointed(cross_match_images_phot(spark, folder, radius).select("img_object_id", "phot_object_id", "healpix"))
    images = published_images(spark, folder, only_ids=id_filter(pairs.select(F.col("img_object_id").cast("long").alias("id_num"))))
    images = images.select(F.col("object_id").alias("img_object_id"), *[f"{b}_cmodel_mag" for b in BANDS])
    phot = read_table(spark, folder, "phot_catalog").select(F.col("object_id").alias("phot_object_id"), *[f"mag_{b}" for b in BANDS])

    each = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(f"{b}_cmodel_mag").cast("double").alias("a"), F.col(f"mag_{b}").cast("double").alias("b"))
                               for b in BANDS]))
    both = pairs.join(images, "img_object_id").join(phot, "phot_object_id").select("healpix", "img_object_id", each.alias("m")).select("healpix", "img_object_id", "m.*")
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    offsets = checkpointed(both.where(finite("a") & finite("b")).select("healpix", "band", "img_object_id", (F.col("a") - F.col("b")).alias("offset")))

    medians = group_medians(offsets, ["healpix", "band"], "offset", "img_object_id").withColumnRenamed("median", "median_offset")
    medians = checkpointed(medians)
    deviations = offsets.join(medians, ["healpix", "band"]).withColumn("deviation", F.abs(F.col("offset") - F.col("median_offset")))
    mads = group_medians(deviations, ["healpix", "band"], "deviation", "img_object_id").select("healpix", "band", F.col("median").alias("mad"))
    return medians.join(mads, ["healpix", "band"]).select("healpix", "band", F.col("n").alias("n_pairs"), "median_offset", "mad")


# Reference SQL (DuckDB dialect), appended to PUBLISHED_SURVEYS_SQL.
PHOTOMETRIC_OFFSETS_SQL = PHOT_NEAREST_SQL_TEMPLATE.replace("LEFT_SIDE", "img_pub").replace("PREFIX", "img") + """,
magnitudes AS (
  SELECT object_id, g_cmodel_mag, r_cmodel_mag, i_cmodel_mag, z_cmodel_mag FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY arrived_at DESC, source_file DESC) AS rn FROM img_raw) WHERE rn = 1),
paired AS (
  SELECT m.img_healpix AS healpix, i.* EXCLUDE (object_id), p.* EXCLUDE (object_id, healpix) FROM nearest m
  JOIN magnitudes i ON CAST(i.object_id AS VARCHAR) = m.img_object_id JOIN phot_catalog p ON p.object_id = m.phot_object_id
  WHERE m.img_healpix = m.phot_healpix),
offsets AS (
  SELECT healpix, 'g' AS band, CAST(CAST(g_cmodel_mag AS FLOAT) AS DOUBLE) - mag_g AS d FROM paired
  UNION ALL SELECT healpix, 'r', CAST(CAST(r_cmodel_mag AS FLOAT) AS DOUBLE) - mag_r FROM paired
  UNION ALL SELECT healpix, 'i', CAST(CAST(i_cmodel_mag AS FLOAT) AS DOUBLE) - mag_i FROM paired
  UNION ALL SELECT healpix, 'z', CAST(CAST(z_cmodel_mag AS FLOAT) AS DOUBLE) - mag_z FROM paired)
SELECT healpix, band, count(*) AS n_pairs, median(d) AS median_offset, mad(d) AS mad
FROM offsets WHERE isfinite(d) GROUP BY ALL
"""
