"""The published surveys over the raw tables of a folder.

``ingest`` keeps each object's latest valid delivery and ``publish`` attaches
its single usable catalog entry.  Whole surveys are lazy plans; the jobs in
:mod:`skyjoin.plans.surveys` decide what to write.  Ids, positions and cells
come from a thin catalog that is written on first use and read again while
the raw files stay the same, because checking the deliveries means reading
every array once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.functions.ids import normalize_spectrum_id
from skyjoin.operators.ingest import (
    SHAPED_IMAGE_COLUMNS,
    SHAPED_SPECTRA_COLUMNS,
    accepted,
    ingest_rejects,
    latest_deliveries,
    latest_rows,
)
from skyjoin.operators.shaping import shaped_image_rows, shaped_spectrum_rows
from skyjoin.operators.publish import attach_catalog, catalog_entries, publish_rejects, published
from skyjoin.sources.kept import kept_dataset
from skyjoin.sources.tables import read_table, table_path

THIN_SCHEMA = "object_id string, ra double, dec double, healpix long"
PUBLISHED_SPECTRA_COLUMNS = SHAPED_SPECTRA_COLUMNS + ["ra", "dec"]
PUBLISHED_IMAGE_COLUMNS = SHAPED_IMAGE_COLUMNS + ["ra", "dec"]


def spectra_latest(spark: SparkSession, folder: str, only_ids: DataFrame | None = None) -> DataFrame:
    """Latest delivery per spectrum; with ``only_ids`` (column object_id) the raw rows of other
    objects are dropped before any payload is shuffled."""
    if only_ids is None:
        return shaped_spectrum_rows(latest_deliveries(read_table(spark, folder, "spec_raw"), [normalize_spectrum_id("object_id")]))
    rows = shaped_spectrum_rows(read_table(spark, folder, "spec_raw")).join(only_ids, "object_id", "left_semi")
    return latest_rows(rows, ["object_id"])


def images_latest(spark: SparkSession, folder: str, only_ids: DataFrame | None = None) -> DataFrame:
    """Latest delivery per image object; ``only_ids`` (column id_num) restricts it as for spectra."""
    if only_ids is None:
        return shaped_image_rows(latest_deliveries(read_table(spark, folder, "img_raw"), [F.col("object_id")]))
    rows = shaped_image_rows(read_table(spark, folder, "img_raw")).join(only_ids, "id_num", "left_semi")
    return latest_rows(rows, ["id_num"])


def shaped_spectra(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spectra_latest(spark, folder), SHAPED_SPECTRA_COLUMNS)


def shaped_images(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(images_latest(spark, folder), SHAPED_IMAGE_COLUMNS)


def spectra_with_catalog(spark: SparkSession, folder: str, latest: DataFrame | None = None) -> DataFrame:
    """Accepted spectra joined to their catalog entries, with a publish ``reason`` (null = published)."""
    latest = latest if latest is not None else spectra_latest(spark, folder)
    shaped = accepted(latest, SHAPED_SPECTRA_COLUMNS + ["source_file"])
    entries = catalog_entries(read_table(spark, folder, "spec_catalog"))
    return attach_catalog(shaped, entries, "object_id")


def images_with_catalog(spark: SparkSession, folder: str, latest: DataFrame | None = None) -> DataFrame:
    """Accepted images joined on their integer id to catalog entries, with a publish ``reason``."""
    latest = latest if latest is not None else images_latest(spark, folder)
    shaped = accepted(latest, ["id_num"] + SHAPED_IMAGE_COLUMNS + ["source_file"])
    entries = catalog_entries(read_table(spark, folder, "img_catalog"))
    return attach_catalog(shaped, entries, "id_num")


def published_spectra(spark: SparkSession, folder: str, only_ids: DataFrame | None = None) -> DataFrame:
    latest = spectra_latest(spark, folder, only_ids)
    return published(spectra_with_catalog(spark, folder, latest), SHAPED_SPECTRA_COLUMNS)


def published_images(spark: SparkSession, folder: str, only_ids: DataFrame | None = None) -> DataFrame:
    latest = images_latest(spark, folder, only_ids)
    return published(images_with_catalog(spark, folder, latest), SHAPED_IMAGE_COLUMNS)


def thin_catalog(spark: SparkSession, folder: str, survey: str, published: DataFrame | None = None) -> DataFrame:
    """Stored ids, positions and cells of a published survey.

    On first use they are taken from ``published``, if that is at hand, or
    else from the raw tables.
    """
    plan, tables = {"spectra": (published_spectra, ("spec_raw", "spec_catalog")),
                    "images": (published_images, ("img_raw", "img_catalog"))}[survey]

    def write(path: str) -> None:
        rows = published if published is not None else plan(spark, folder)
        rows.select("object_id", "ra", "dec", "healpix").write.parquet(path)

    path = kept_dataset(spark, f"{survey}_catalog", [table_path(folder, t) for t in tables], write)
    return spark.read.schema(THIN_SCHEMA).parquet(path)


def thin_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Ids, positions and cells of published spectra."""
    return thin_catalog(spark, folder, "spectra")


def thin_images(spark: SparkSession, folder: str) -> DataFrame:
    """Ids, positions and cells of published images, with the integer id for tie-breaks."""
    return thin_catalog(spark, folder, "images").withColumn("id_num", F.col("object_id").cast("long"))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every object kept out of either published survey, with the first reason that applies."""
    spec_latest = spectra_latest(spark, folder)
    img_latest = images_latest(spark, folder)
    parts = [
        ingest_rejects(spec_latest, "spectra"),
        publish_rejects(spectra_with_catalog(spark, folder, spec_latest), "spectra"),
        ingest_rejects(img_latest, "images"),
        publish_rejects(images_with_catalog(spark, folder, img_latest), "images"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) for the published surveys: a WITH clause that
# defines spec_pub and img_pub with every published column used by the
# SQL checks.  Queries append their own CTEs and SELECT.
PUBLISHED_SURVEYS_SQL = """
WITH spec_rows AS (
  SELECT trim(object_id, 'b''') AS object_id, source_file, arrived_at, subsurvey,
    coalesce(spectrum_flux IS NOT NULL AND spectrum_ivar IS NOT NULL AND spectrum_lsf_sigma IS NOT NULL
      AND spectrum_lambda IS NOT NULL AND spectrum_mask IS NOT NULL
      AND len(spectrum_ivar) = len(spectrum_flux) AND len(spectrum_lsf_sigma) = len(spectrum_flux)
      AND len(spectrum_lambda) = len(spectrum_flux) AND len(spectrum_mask) = len(spectrum_flux), false) AS valid,
    row_number() OVER (PARTITION BY trim(object_id, 'b''') ORDER BY arrived_at DESC, source_file DESC) AS rn
  FROM spec_raw),
spec_latest AS (SELECT * EXCLUDE (rn) FROM spec_rows WHERE rn = 1),
spec_cat AS (
  SELECT object_id, count(*) AS n_entries, any_value(ra) AS ra, any_value(dec) AS dec,
    any_value(healpix) AS healpix
  FROM spec_catalog GROUP BY object_id),
spec_pub AS (
  SELECT s.object_id, c.ra, c.dec, c.healpix, s.subsurvey, s.source_file
  FROM spec_latest s JOIN spec_cat c ON s.object_id = c.object_id
  WHERE s.valid AND c.n_entries = 1 AND c.ra IS NOT NULL AND c.dec IS NOT NULL
    AND NOT isnan(c.ra) AND NOT isnan(c.dec) AND c.ra >= 0 AND c.ra < 360 AND c.dec >= -90 AND c.dec <= 90),
img_rows AS (
  SELECT object_id AS id_num, CAST(object_id AS VARCHAR) AS object_id, source_file, arrived_at,
    coalesce(len(image_band) >= 5 AND len(image_array) >= 5 AND len(image_ivar) >= 5 AND len(image_mask) >= 5
      AND len(image_psf_fwhm) >= 5 AND len(image_scale) >= 5
      AND list_bool_and(list_transform(image_array[1:5], lambda p: len(p) = len(image_array[1])
            AND list_bool_and(list_transform(p, lambda r: len(r) = len(image_array[1])))))
      AND list_bool_and(list_transform(image_ivar[1:5], lambda p: len(p) = len(image_array[1])
            AND list_bool_and(list_transform(p, lambda r: len(r) = len(image_array[1])))))
      AND list_bool_and(list_transform(image_mask[1:5], lambda p: len(p) = len(image_array[1])
            AND list_bool_and(list_transform(p, lambda r: len(r) = len(image_array[1]))))), false) AS valid,
    row_number() OVER (PARTITION BY object_id ORDER BY arrived_at DESC, source_file DESC) AS rn
  FROM img_raw),
img_latest AS (SELECT * EXCLUDE (rn) FROM img_rows WHERE rn = 1),
img_cat AS (
  SELECT object_id, count(*) AS n_entries, any_value(ra) AS ra, any_value(dec) AS dec,
    any_value(healpix) AS healpix
  FROM img_catalog GROUP BY object_id),
img_pub AS (
  SELECT i.object_id, i.id_num, c.ra, c.dec, c.healpix, i.source_file
  FROM img_latest i JOIN img_cat c ON i.id_num = c.object_id
  WHERE i.valid AND c.n_entries = 1 AND c.ra IS NOT NULL AND c.dec IS NOT NULL
    AND NOT isnan(c.ra) AND NOT isnan(c.dec) AND c.ra >= 0 AND c.ra < 360 AND c.dec >= -90 AND c.dec <= 90)
"""
