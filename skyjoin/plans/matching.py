"""Match-level jobs and reports built on the spectra-image and photometric matches.

All of them work on the thin path (ids, positions, cells); only
:func:`pair_columns` and :func:`semi_join_payload` touch payloads, and only
after the pairs are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.functions.sky import unit_vector, usable_position, with_healpix
from skyjoin.operators.cells import expand_neighbors
from skyjoin.plans.crossmatch import (
    DEFAULT_RADIUS,
    MATCHED_CATALOG_COLUMNS,
    catalog_columns,
    id_filter,
    match_statistics,
    matched_catalog_spectra_images,
    nearest_pairs,
    same_cell,
    spectra_images_nearest,
    spectra_images_pairs,
    usable_phot,
    value_map,
)
from skyjoin.plans.published import published_images, published_spectra, thin_images, thin_spectra
from skyjoin.session import ensure_checkpoint_dir, new_run_dir
from skyjoin.sources.sinks import write_dataset
from skyjoin.sources.tables import IMAGE_MEASUREMENTS, SPECTRUM_FLOATS, read_table

DEFAULT_RADII = (0.5, 1.0, 2.0, 3.0)


# ---------------------------------------------------------------------------
# Pairs, nearest and same-cell
# ---------------------------------------------------------------------------

def radius_pairs_spectra_images(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Every spectrum-image pair closer than the radius, across cell borders too."""
    pairs = spectra_images_pairs(spark, folder, radius)
    return pairs.select("spec_object_id", "img_object_id", "sep_arcsec",
                        (F.col("spec_healpix") == F.col("img_healpix")).alias("same_cell"))


def nearest_match(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Nearest image of each spectrum strictly inside the radius; cells play no part."""
    return spectra_images_nearest(spark, folder, radius).select("spec_object_id", "img_object_id", "sep_arcsec")


def same_cell_matches(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Nearest pairs kept only when both sides share a cell (chosen after the nearest)."""
    near = same_cell(spectra_images_nearest(spark, folder, radius), "spec_", "img_")
    return near.select("spec_object_id", "img_object_id", F.col("spec_healpix").alias("healpix"), "sep_arcsec")


def match_count(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Number of rows of the merged cross-match: one per final match, as published ids are unique."""
    return match_statistics(spark, folder, radius).select(F.col("final_matches").alias("n_rows"))


def pair_columns(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Both sides of each nearest pair in one row; shared names get a spec_ / img_ prefix.

    The pairs are found on the thin path first, and the raw deliveries are
    restricted to the paired objects before their payloads are shaped.
    """
    ensure_checkpoint_dir(spark)
    near = spectra_images_nearest(spark, folder, radius).checkpoint()
    spec_ids = id_filter(near.select(F.col("spec_object_id").alias("object_id")))
    img_ids = id_filter(near.select(F.col("img_object_id").cast("long").alias("id_num")))
    spec = published_spectra(spark, folder, only_ids=spec_ids).select(
        F.col("object_id").alias("spec_object_id"), "spectrum", "ZWARNING", "subsurvey",
        value_map(SPECTRUM_FLOATS).alias("spec_values"))
    img = published_images(spark, folder, only_ids=img_ids).select(
        F.col("object_id").alias("img_object_id"), "image", value_map(IMAGE_MEASUREMENTS).alias("img_values"))
    return (near.join(spec, "spec_object_id").join(img, "img_object_id")
            .select("spec_object_id", "spec_healpix", "spec_ra", "spec_dec",
                    "img_object_id", "img_healpix", "img_ra", "img_dec",
                    "spectrum", "image", "ZWARNING", "subsurvey", "spec_values", "img_values"))


def semi_join_payload(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Published spectra restricted to those with a final match, before any payload moves."""
    ensure_checkpoint_dir(spark)
    matched = matched_catalog_spectra_images(spark, folder, radius).select(
        F.col("spec_object_id").alias("object_id")).checkpoint()
    return published_spectra(spark, folder, only_ids=id_filter(matched))


# ---------------------------------------------------------------------------
# Reports on the spectra-image match
# ---------------------------------------------------------------------------

def match_radius_sweep(spark: SparkSession, folder: str, radii: Sequence[float] = DEFAULT_RADII) -> DataFrame:
    """Match statistics at several radii.

    The nearest image does not depend on the radius, so one search at the
    largest radius and conditional counts give all rows.
    """
    radii = sorted({float(r) for r in radii})
    near = spectra_images_nearest(spark, folder, max(radii))
    differ = F.col("spec_healpix") != F.col("img_healpix")

    def counts(radius: float) -> F.Column:
        inside = F.col("sep_arcsec") < radius
        return F.struct(F.lit(radius).alias("radius_arcsec"), F.count_if(inside).alias("initial_matches"),
                        F.count_if(inside & differ).alias("lost_at_borders"),
                        F.count_if(inside & ~differ).alias("final_matches"))

    return near.agg(F.array(*[counts(r) for r in radii]).alias("rows")).select(F.inline("rows"))


def border_loss_report(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Spectra whose nearest image lies in another cell, and whether an own-cell image was also inside."""
    own = F.col("img_healpix") == F.col("spec_healpix")
    best = spectra_images_pairs(spark, folder, radius).groupBy("spec_object_id", "spec_healpix").agg(
        F.min(F.struct("sep_arcsec", "img_id_num", "img_object_id", "img_healpix")).alias("near"),
        F.bool_or(own).alias("same_cell_alternative"))
    return best.where(F.col("spec_healpix") != F.col("near.img_healpix")).select(
        "spec_object_id", "near.img_object_id", "spec_healpix", "near.img_healpix", "near.sep_arcsec",
        "same_cell_alternative")


def ra_wrap_matches(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Final matches straddling RA = 0, with the wrap-aware and the plain mean RA."""
    m = matched_catalog_spectra_images(spark, folder, radius)
    return m.where(F.abs(F.col("spec_ra") - F.col("img_ra")) > 180).select(
        "spec_object_id", "img_object_id", "spec_ra", "img_ra", "ra",
        ((F.col("spec_ra") + F.col("img_ra")) / 2).alias("ra_plain_mean"))


def matches_per_cell(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per cell: published spectra, published images and final matches."""
    s = thin_spectra(spark, folder).groupBy("healpix").agg(F.count(F.lit(1)).alias("n_spectra"))
    i = thin_images(spark, folder).groupBy("healpix").agg(F.count(F.lit(1)).alias("n_images"))
    m = matched_catalog_spectra_images(spark, folder, radius).groupBy("healpix").agg(
        F.count(F.lit(1)).alias("n_matches"))
    out = s.join(i, "healpix", "full_outer").join(m, "healpix", "left")
    return out.select("healpix", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("n_spectra", "n_images", "n_matches")])


def shared_counterparts(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Image objects that are the final match of two or more spectra."""
    m = matched_catalog_spectra_images(spark, folder, radius)
    g = m.groupBy("img_object_id").agg(
        F.count(F.lit(1)).alias("n_spectra"), F.array_sort(F.collect_list("spec_object_id")).alias("spec_object_ids"))
    return g.where(F.col("n_spectra") >= 2)


def compare_match_methods(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per spectrum matched by either rule: whether the same-cell and the border-aware rule match it."""
    near = spectra_images_nearest(spark, folder, radius)
    return near.select("spec_object_id",
                       (F.col("spec_healpix") == F.col("img_healpix")).alias("in_same_cell"),
                       F.lit(True).alias("in_border_aware"),
                       "img_object_id", "sep_arcsec", "spec_healpix", "img_healpix")


def cross_match_across_borders(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Catalog-only match that keeps nearest pairs lying in different cells."""
    near = spectra_images_nearest(spark, folder, radius)
    out = catalog_columns(near, "spec_", "img_", id_from="spec_", cell_from="spec_")
    return out.select("spec_object_id", "img_object_id", "spec_healpix", "img_healpix", "object_id",
                      "ra", "dec", "healpix", "sep_arcsec",
                      (F.col("spec_healpix") != F.col("img_healpix")).alias("crosses_border"))


def ambiguous_matches(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Spectra with two or more images inside the radius, the nearest, and the second-smallest separation."""
    pairs = spectra_images_pairs(spark, folder, radius).select(
        "spec_object_id", "img_object_id", "img_id_num", "sep_arcsec")
    stats = pairs.groupBy("spec_object_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_candidates"),
        F.min(F.struct("sep_arcsec", "img_id_num", "img_object_id")).alias("best"))
    multi = stats.where(F.col("n_candidates") >= 2)
    others = pairs.join(multi.select("spec_object_id", F.col("best.img_object_id").alias("nearest_id")),
                        "spec_object_id").where(F.col("img_object_id") != F.col("nearest_id"))
    second = others.groupBy("spec_object_id").agg(F.min("sep_arcsec").alias("second_sep_arcsec"))
    return multi.join(second, "spec_object_id").select(
        "spec_object_id", "n_candidates", F.col("best.img_object_id").alias("nearest_img_object_id"),
        "second_sep_arcsec")


def cluster_by_cell(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Matched catalog ordered by cell, then id; written so that each file holds a contiguous cell range.

    Range partitioning on (healpix, object_id) keeps each cell's rows together
    while still splitting a crowded cell over several files.
    """
    m = matched_catalog_spectra_images(spark, folder, radius)
    ordered = m.repartitionByRange("healpix", "object_id").sortWithinPartitions("healpix", "object_id")
    path = f"{new_run_dir(spark, 'cluster_by_cell')}/matched"
    ordered.write.parquet(path)
    return spark.read.schema(m.schema).parquet(path).orderBy("healpix", "object_id").select(*MATCHED_CATALOG_COLUMNS)


# ---------------------------------------------------------------------------
# Photometric survey
# ---------------------------------------------------------------------------

PHOT_MATCH_TAIL = ["ra", "dec", "healpix", "sep_arcsec"]


def _phot_match(left: DataFrame, right: DataFrame, lp: str, radius: float) -> DataFrame:
    near = same_cell(nearest_pairs(left, right, radius, lp, "phot_", "id_num"), lp, "phot_")
    out = catalog_columns(near, lp, "phot_", id_from=lp, cell_from=lp)
    return out.select(f"{lp}object_id", f"{lp}ra", f"{lp}dec", f"{lp}healpix",
                      F.col("phot_object_id").cast("long").alias("phot_object_id"),
                      "phot_ra", "phot_dec", "phot_healpix", *PHOT_MATCH_TAIL)


def cross_match_spectra_phot(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Catalog-only match of published spectra to the photometric catalog, same-cell rule."""
    return _phot_match(thin_spectra(spark, folder), usable_phot(spark, folder), "spec_", radius)


def cross_match_images_phot(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Catalog-only match of published images to the photometric catalog, same-cell rule."""
    return _phot_match(thin_images(spark, folder).drop("id_num"), usable_phot(spark, folder), "img_", radius)


# ---------------------------------------------------------------------------
# Sky positions and cells of the photometric catalog
# ---------------------------------------------------------------------------

def sky_positions_with_rejects(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    phot = read_table(spark, folder, "phot_catalog")
    ok = usable_position("ra", "dec")
    x, y, z = unit_vector("ra", "dec")
    good = phot.where(ok).select("object_id", x.alias("x"), y.alias("y"), z.alias("z"))
    bad = phot.where(~ok).select("object_id", "ra", "dec")
    return good, bad


def sky_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Unit vectors of usable photometric positions; unusable rows are written as rejects."""
    good, bad = sky_positions_with_rejects(spark, folder)
    write_dataset(bad, f"{new_run_dir(spark, 'sky_positions')}/rejects")
    return good


def assign_healpix(spark: SparkSession, folder: str, nside: int = 16) -> DataFrame:
    """NESTED cell of every usable photometric position at the chosen resolution."""
    phot = read_table(spark, folder, "phot_catalog")
    finite = (F.col("ra").isNotNull() & F.col("dec").isNotNull() & ~F.isnan("ra") & ~F.isnan("dec")
              & (F.abs(F.col("ra")) != float("inf")) & (F.col("dec") >= -90) & (F.col("dec") <= 90))
    cells = with_healpix(phot.where(finite).select("object_id", "ra", "dec"), "ra", "dec", nside, "healpix")
    return cells.select("object_id", F.lit(nside).cast("int").alias("nside"), "healpix")


def expand_neighbor_cells(spark: SparkSession, folder: str, nside: int = 16) -> DataFrame:
    """Each photometric row copied to its own cell and every adjacent cell."""
    phot = read_table(spark, folder, "phot_catalog").where(F.col("healpix").isNotNull())
    return expand_neighbors(phot.select("object_id", "healpix"), "healpix", nside)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  Each is appended to PUBLISHED_SURVEYS_SQL
# followed by SPECTRA_IMAGES_NEAREST_SQL (brute-force pairs ``inside`` and
# ``nearest`` at 1 arcsecond), except where noted.
# ---------------------------------------------------------------------------

RADIUS_PAIRS_SQL = """
SELECT spec_object_id, img_object_id, sep_arcsec, spec_healpix = img_healpix AS same_cell FROM inside
"""

NEAREST_MATCH_SQL = """
SELECT spec_object_id, img_object_id, sep_arcsec FROM nearest
"""

SAME_CELL_MATCHES_SQL = """
SELECT spec_object_id, img_object_id, spec_healpix AS healpix, sep_arcsec
FROM nearest WHERE spec_healpix = img_healpix
"""

MATCH_COUNT_SQL = """
SELECT count(*) AS n_rows FROM nearest WHERE spec_healpix = img_healpix
"""

COMPARE_MATCH_METHODS_SQL = """
SELECT spec_object_id, spec_healpix = img_healpix AS in_same_cell, true AS in_border_aware,
  img_object_id, sep_arcsec, spec_healpix, img_healpix
FROM nearest
"""

CROSS_MATCH_ACROSS_BORDERS_SQL = """
SELECT spec_object_id, img_object_id, spec_healpix, img_healpix, spec_object_id AS object_id,
  CASE WHEN abs(spec_ra - img_ra) > 180 THEN ((spec_ra + img_ra) / 2 + 180) % 360
       ELSE (spec_ra + img_ra) / 2 END AS ra,
  (spec_dec + img_dec) / 2 AS dec, spec_healpix AS healpix, sep_arcsec,
  spec_healpix <> img_healpix AS crosses_border
FROM nearest
"""

BORDER_LOSS_REPORT_SQL = """
SELECT n.spec_object_id, n.img_object_id, n.spec_healpix, n.img_healpix, n.sep_arcsec,
  EXISTS (SELECT 1 FROM inside p WHERE p.spec_object_id = n.spec_object_id
          AND p.img_healpix = p.spec_healpix) AS same_cell_alternative
FROM nearest n WHERE n.spec_healpix <> n.img_healpix
"""

RA_WRAP_MATCHES_SQL = """
SELECT spec_object_id, img_object_id, spec_ra, img_ra,
  ((spec_ra + img_ra) / 2 + 180) % 360 AS ra, (spec_ra + img_ra) / 2 AS ra_plain_mean
FROM nearest WHERE spec_healpix = img_healpix AND abs(spec_ra - img_ra) > 180
"""

MATCHES_PER_CELL_SQL = """,
cells AS (SELECT healpix FROM spec_pub UNION SELECT healpix FROM img_pub)
SELECT c.healpix,
  (SELECT count(*) FROM spec_pub s WHERE s.healpix = c.healpix) AS n_spectra,
  (SELECT count(*) FROM img_pub i WHERE i.healpix = c.healpix) AS n_images,
  (SELECT count(*) FROM nearest n WHERE n.spec_healpix = n.img_healpix AND n.spec_healpix = c.healpix) AS n_matches
FROM cells c
"""

SHARED_COUNTERPARTS_SQL = """
SELECT img_object_id, count(*) AS n_spectra, list_sort(list(spec_object_id)) AS spec_object_ids
FROM nearest WHERE spec_healpix = img_healpix
GROUP BY img_object_id HAVING count(*) >= 2
"""

AMBIGUOUS_MATCHES_SQL = """,
ranked AS (
  SELECT spec_object_id, img_object_id, sep_arcsec,
    row_number() OVER (PARTITION BY spec_object_id ORDER BY sep_arcsec, img_id_num) AS rn,
    count(*) OVER (PARTITION BY spec_object_id) AS n
  FROM inside)
SELECT a.spec_object_id, CAST(a.n AS INTEGER) AS n_candidates, a.img_object_id AS nearest_img_object_id,
  b.sep_arcsec AS second_sep_arcsec
FROM ranked a JOIN ranked b ON a.spec_object_id = b.spec_object_id AND b.rn = 2
WHERE a.rn = 1 AND a.n >= 2
"""

# Appended to PUBLISHED_SURVEYS_SQL only: brute-force pairs up to 3 arcseconds, then the
# nearest per spectrum at each radius of the sweep.
MATCH_RADIUS_SWEEP_SQL = """,
radii AS (SELECT unnest([0.5, 1.0, 2.0, 3.0]) AS radius_arcsec),
pairs AS (
  SELECT s.object_id AS spec_object_id, s.healpix AS spec_healpix, i.id_num AS img_id_num,
    i.healpix AS img_healpix,
    degrees(2 * asin(sqrt(least(1, pow(sin(radians(i.dec - s.dec) / 2), 2)
      + cos(radians(s.dec)) * cos(radians(i.dec)) * pow(sin(radians(i.ra - s.ra) / 2), 2))))) * 3600
      AS sep_arcsec
  FROM spec_pub s, img_pub i WHERE abs(s.dec - i.dec) < 0.01),
best AS (
  SELECT * FROM (
    SELECT r.radius_arcsec, p.*, row_number() OVER (PARTITION BY r.radius_arcsec, p.spec_object_id
                                                    ORDER BY p.sep_arcsec, p.img_id_num) AS rn
    FROM radii r JOIN pairs p ON p.sep_arcsec < r.radius_arcsec) WHERE rn = 1)
SELECT r.radius_arcsec,
  count(b.spec_object_id) AS initial_matches,
  count(b.spec_object_id) FILTER (WHERE b.spec_healpix <> b.img_healpix) AS lost_at_borders,
  count(b.spec_object_id) FILTER (WHERE b.spec_healpix = b.img_healpix) AS final_matches
FROM radii r LEFT JOIN best b ON b.radius_arcsec = r.radius_arcsec
GROUP BY r.radius_arcsec
"""

# Appended to PUBLISHED_SURVEYS_SQL only; LEFT_SIDE is replaced by spec_pub or img_pub and
# PREFIX by spec or img.
PHOT_NEAREST_SQL_TEMPLATE = """,
phot_pub AS (
  SELECT object_id, ra, dec, healpix FROM phot_catalog
  WHERE isfinite(ra) AND dec >= -90 AND dec <= 90),
pairs AS (
  SELECT l.object_id AS PREFIX_object_id, l.ra AS PREFIX_ra, l.dec AS PREFIX_dec, l.healpix AS PREFIX_healpix,
    p.object_id AS phot_object_id, p.ra AS phot_ra, p.dec AS phot_dec, p.healpix AS phot_healpix,
    degrees(2 * asin(sqrt(least(1, pow(sin(radians(p.dec - l.dec) / 2), 2)
      + cos(radians(l.dec)) * cos(radians(p.dec)) * pow(sin(radians(p.ra - l.ra) / 2), 2))))) * 3600
      AS sep_arcsec
  FROM LEFT_SIDE l, phot_pub p WHERE abs(l.dec - p.dec) < 0.01),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY PREFIX_object_id ORDER BY sep_arcsec, phot_object_id) AS rn
    FROM pairs WHERE sep_arcsec < 1.0) WHERE rn = 1)
"""

PHOT_MATCH_SQL_TEMPLATE = PHOT_NEAREST_SQL_TEMPLATE + """
SELECT PREFIX_object_id, PREFIX_ra, PREFIX_dec, PREFIX_healpix, phot_object_id, phot_ra, phot_dec, phot_healpix,
  CASE WHEN abs(PREFIX_ra - phot_ra) > 180 THEN ((PREFIX_ra + phot_ra) / 2 + 180) % 360
       ELSE (PREFIX_ra + phot_ra) / 2 END AS ra,
  (PREFIX_dec + phot_dec) / 2 AS dec, PREFIX_healpix AS healpix, sep_arcsec
FROM nearest WHERE PREFIX_healpix = phot_healpix
"""

CROSS_MATCH_SPECTRA_PHOT_SQL = PHOT_MATCH_SQL_TEMPLATE.replace("LEFT_SIDE", "spec_pub").replace("PREFIX", "spec")
CROSS_MATCH_IMAGES_PHOT_SQL = PHOT_MATCH_SQL_TEMPLATE.replace("LEFT_SIDE", "img_pub").replace("PREFIX", "img")

# Appended to nothing: reads phot_catalog directly.
SKY_POSITIONS_SQL = """
SELECT object_id, cos(radians(dec)) * cos(radians(ra)) AS x, cos(radians(dec)) * sin(radians(ra)) AS y,
  sin(radians(dec)) AS z
FROM phot_catalog
WHERE ra IS NOT NULL AND dec IS NOT NULL AND NOT isnan(ra) AND NOT isnan(dec)
  AND ra >= 0 AND ra < 360 AND dec >= -90 AND dec <= 90
"""
