"""Redshifts of images without a spectrum, from spectra of similar objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.operators.neighbors import k_nearest
from skyjoin.plans.crossmatch import id_filter, matched_catalog_spectra_images
from skyjoin.plans.published import published_images, published_spectra
from skyjoin.session import checkpointed

MAGNITUDES = [f"{b}_cmodel_mag" for b in "grizy"]


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def photometric_redshifts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The median redshift of the k matched spectra whose images are most alike in their five magnitudes.

    One row for each published image that matches no spectrum and has all
    magnitudes.  ``max_distance`` (magnitudes) tells how far the search had to
    go: a redshift from distant neighbours is a guess.
    """
    matches = checkpointed(matched_catalog_spectra_images(spark, folder).select("spec_object_id", "img_object_id"))
    images = published_images(spark, folder).select("object_id", *[F.col(m).cast("double").alias(m) for m in MAGNITUDES])
    for m in MAGNITUDES:
        images = images.where(_finite(F.col(m)))
    images = checkpointed(images)
    spectra = published_spectra(spark, folder, only_ids=id_filter(matches.select(F.col("spec_object_id").alias("object_id"))))
    spectra = spectra.where(~F.col("ZWARNING") & _finite(F.col("Z"))).select(F.col("object_id").alias("spec_object_id"), F.col("Z").cast("double").alias("redshift"))
    known = matches.join(spectra, "spec_object_id").join(images, F.col("img_object_id") == F.col("object_id"))
    asked = images.join(matches.select(F.col("img_object_id").alias("object_id")).distinct(), "object_id", "left_anti")
    found = k_nearest(asked, known, MAGNITUDES, k, asked_key="object_id", known_key="spec_object_id", value="redshift")

    found = found.select("object_id", F.size("nearest").alias("n"), F.array_sort("nearest.redshift").alias("z"), F.array_max("nearest.distance").alias("max_distance"))
    middle = (F.element_at("z", F.expr("(n + 1) div 2").cast("int")) + F.element_at("z", F.expr("n div 2 + 1").cast("int"))) / 2
    return found.select("object_id", middle.alias("redshift"), F.col("n").alias("n_neighbors"), "max_distance")


# Reference SQL (DuckDB dialect), appended to PUBLISHED_SURVEYS_SQL + SPECTRA_IMAGES_NEAREST_SQL: all distances by brute force.
PHOTOMETRIC_REDSHIFTS_SQL = """,
matches AS (SELECT spec_object_id, img_object_id FROM nearest WHERE spec_healpix = img_healpix),
magnitudes AS (
  SELECT CAST(object_id AS VARCHAR) AS object_id, CAST(CAST(g_cmodel_mag AS FLOAT) AS DOUBLE) AS g, CAST(CAST(r_cmodel_mag AS FLOAT) AS DOUBLE) AS r,
    CAST(CAST(i_cmodel_mag AS FLOAT) AS DOUBLE) AS i, CAST(CAST(z_cmodel_mag AS FLOAT) AS DOUBLE) AS z, CAST(CAST(y_cmodel_mag AS FLOAT) AS DOUBLE) AS y
  FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY arrived_at DESC, source_file DESC) AS rn FROM img_raw)
  WHERE rn = 1 AND isfinite(g_cmodel_mag) AND isfinite(r_cmodel_mag) AND isfinite(i_cmodel_mag) AND isfinite(z_cmodel_mag) AND isfinite(y_cmodel_mag)),
redshifts AS (
  SELECT object_id, CAST(CAST(Z AS FLOAT) AS DOUBLE) AS redshift
  FROM (SELECT trim(object_id, 'b''') AS object_id, Z, ZWARNING,
          row_number() OVER (PARTITION BY trim(object_id, 'b''') ORDER BY arrived_at DESC, source_file DESC) AS rn FROM spec_raw)
  WHERE rn = 1 AND ZWARNING = 0 AND isfinite(Z)),
known AS (
  SELECT m.spec_object_id, s.redshift, i.* EXCLUDE (object_id)
  FROM matches m JOIN redshifts s ON s.object_id = m.spec_object_id JOIN magnitudes i ON i.object_id = m.img_object_id),
asked AS (
  SELECT i.* FROM magnitudes i JOIN img_pub p ON p.object_id = i.object_id WHERE i.object_id NOT IN (SELECT img_object_id FROM matches)),
distances AS (
  SELECT a.object_id, k.redshift, k.spec_object_id, sqrt((a.g - k.g) * (a.g - k.g) + (a.r - k.r) * (a.r - k.r) + (a.i - k.i) * (a.i - k.i)
    + (a.z - k.z) * (a.z - k.z) + (a.y - k.y) * (a.y - k.y)) AS distance
  FROM asked a, known k),
taken AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY distance, spec_object_id) <= 10)
SELECT object_id, median(redshift) AS redshift, CAST(count(*) AS INTEGER) AS n_neighbors, max(distance) AS max_distance
FROM taken GROUP BY object_id
"""
