"""Cross-match jobs between the published surveys.

The thin path (ids, positions, cells) is matched first; payloads are only
touched by :func:`merge_payloads`, after the matched pairs are known and
written, so that spectra and image arrays never pass through the spatial
join or the nearest-neighbour shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.functions.sky import finite_position
from skyjoin.operators.match import collapse_copies, nearest, radius_pairs, with_pair_center
from skyjoin.operators.match import match_statistics as _match_statistics
from skyjoin.plans.published import (
    published_images,
    published_spectra,
    thin_images,
    thin_spectra,
)
from skyjoin.session import new_run_dir
from skyjoin.sources.sinks import write_dataset
from skyjoin.sources.tables import IMAGE_MEASUREMENTS, SPECTRUM_FLOATS, read_table

DEFAULT_RADIUS = 1.0
# Largest number of matched pairs sent to every task to filter payload scans
# without a shuffle; beyond it the payload joins are sort-merge joins.
MAX_BROADCAST_PAIRS = 500_000

SIDE_COLUMNS = ("object_id", "ra", "dec", "healpix")
MATCHED_CATALOG_COLUMNS = [
    "spec_ra", "spec_dec", "spec_healpix", "spec_object_id",
    "img_ra", "img_dec", "img_healpix", "img_object_id",
    "object_id", "ra", "dec", "healpix", "sep_arcsec",
]
MERGED_COLUMNS = [
    "spec_object_id", "object_id", "healpix", "ra", "dec", "sep_arcsec",
    "spectrum", "image", "ZWARNING", "subsurvey", "spec_values", "img_values",
]


# ---------------------------------------------------------------------------
# Generic two-catalog matching
# ---------------------------------------------------------------------------

def nearest_pairs(left: DataFrame, right: DataFrame, radius_arcsec: float, lp: str, rp: str,
                  right_tie: str) -> DataFrame:
    """Nearest right object of each left object inside the radius, no cell condition.

    Inputs carry ``object_id, ra, dec, healpix`` (right also ``right_tie``);
    output columns are prefixed ``lp`` / ``rp`` plus ``sep_arcsec``.
    """
    right = collapse_copies(right, right_tie, right.columns)
    pairs = radius_pairs(left, right, radius_arcsec, left_prefix=lp, right_prefix=rp)
    left_cols = [f"{lp}{c}" for c in SIDE_COLUMNS]
    right_cols = [f"{rp}{c}" for c in SIDE_COLUMNS]
    return nearest(pairs, left_cols, right_cols, F.col(f"{rp}{right_tie}"))


def same_cell(near: DataFrame, lp: str, rp: str) -> DataFrame:
    """Keep nearest pairs whose two cells agree; chosen after the nearest, never before."""
    return near.where(F.col(f"{lp}healpix") == F.col(f"{rp}healpix"))


def catalog_columns(df: DataFrame, lp: str, rp: str, *, id_from: str, cell_from: str) -> DataFrame:
    """Add object_id, wrap-aware mean ra/dec and healpix to a table of pairs."""
    df = with_pair_center(df, lp, rp)
    return df.withColumns({"object_id": F.col(f"{id_from}object_id"), "healpix": F.col(f"{cell_from}healpix")})


def match_published(spark: SparkSession, left: DataFrame | str, right: DataFrame | str, names: tuple[str, str],
                    radius: float = DEFAULT_RADIUS, catalog_only: bool = False) -> DataFrame:
    """Cross-match two published datasets, given as DataFrames or as paths of stored ones.

    Both need object_id, ra, dec and healpix.  Each left object gets its
    nearest right object within ``radius`` arcseconds (ties to the smaller
    id), if the two cells agree.  Returns both sides' ids, positions and
    cells with the ``names`` as prefixes, object_id and healpix of the left
    side, the mean ra and dec, and sep_arcsec; unless ``catalog_only``, also
    every other column of both datasets, prefixed in the same way.
    """
    if names[0] == names[1]:
        raise ValueError("the two datasets need different names")
    left, right = (d if isinstance(d, DataFrame) else spark.read.parquet(d) for d in (left, right))
    lp, rp = (f"{n}_" for n in names)
    near = same_cell(nearest_pairs(left.select(*SIDE_COLUMNS), right.select(*SIDE_COLUMNS), radius, lp, rp, "object_id"), lp, rp)
    out = catalog_columns(near, lp, rp, id_from=lp, cell_from=lp)
    if catalog_only:
        return out
    for side, prefix in ((left, lp), (right, rp)):
        payload = [c for c in side.columns if c not in SIDE_COLUMNS]
        out = out.join(side.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}") for c in ("object_id", *payload)]), f"{prefix}object_id")
    return out


# ---------------------------------------------------------------------------
# Spectra x images
# ---------------------------------------------------------------------------

def spectra_images_pairs(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    return radius_pairs(thin_spectra(spark, folder), thin_images(spark, folder), radius,
                        left_prefix="spec_", right_prefix="img_")


def spectra_images_nearest(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS,
                           spectra: DataFrame | None = None, images: DataFrame | None = None) -> DataFrame:
    spectra = spectra if spectra is not None else thin_spectra(spark, folder)
    images = images if images is not None else thin_images(spark, folder)
    return nearest_pairs(spectra, images, radius, "spec_", "img_", "id_num")


def matched_catalog(near: DataFrame) -> DataFrame:
    """Final matches (same cell) in the matched-catalog layout."""
    out = catalog_columns(same_cell(near, "spec_", "img_"), "spec_", "img_", id_from="spec_", cell_from="spec_")
    return out.select(*MATCHED_CATALOG_COLUMNS)


def matched_catalog_spectra_images(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Catalog-only cross-match: ids, positions and cells of both sides per final match."""
    return matched_catalog(spectra_images_nearest(spark, folder, radius))


def value_map(columns: list[str]) -> F.Column:
    """Map of float column name to value, nulls kept."""
    return F.map_from_arrays(F.array(*[F.lit(c) for c in columns]),
                             F.array(*[F.col(c).cast("float") for c in columns]))


def id_filter(ids: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Distinct ids to restrict raw deliveries with; broadcast when the checked count is small."""
    ids = ids.distinct()
    return F.broadcast(ids) if ids.count() <= max_broadcast else ids


def merge_payloads(pairs: DataFrame, spectra: DataFrame, images: DataFrame,
                   max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """One merged row per matched spectrum; the image side wins shared names.

    ``pairs`` must be materialised (it is counted): ``spec_object_id``,
    ``img_object_id`` and ``sep_arcsec``.  When it is small enough, it is
    broadcast so that each payload table is filtered to matched objects where
    it is read, and only matched payloads are shuffled.
    """
    keys = pairs.select("spec_object_id", "img_object_id", "sep_arcsec")
    img_ids = keys.select("img_object_id").distinct()
    if pairs.count() <= max_broadcast:
        keys, img_ids = F.broadcast(keys), F.broadcast(img_ids)
    spec = spectra.select(
        F.col("object_id").alias("spec_object_id"), "spectrum", "ZWARNING", "subsurvey",
        value_map(SPECTRUM_FLOATS).alias("spec_values"))
    img = images.select(
        F.col("object_id").alias("img_object_id"), "healpix", "ra", "dec", "image",
        value_map(IMAGE_MEASUREMENTS).alias("img_values"))
    spec_side = spec.join(keys, "spec_object_id", "inner")
    img_side = img.join(img_ids, "img_object_id", "left_semi")
    merged = spec_side.join(img_side, "img_object_id", "inner")
    return merged.select(F.col("spec_object_id"), F.col("img_object_id").alias("object_id"),
                         *MERGED_COLUMNS[2:])


def cross_match_spectra_images(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Flagship: match spectra to images on the thin path, then merge both payloads.

    Payloads are materialised late: the nearest pairs are found from ids and
    positions only and written; then the raw deliveries are cut down to the
    matched objects (a semi-join, broadcast when the matched ids are few)
    before the latest-delivery selection, so only matched payloads are ever
    shuffled.  Writes, below a fresh run folder, the thin nearest pairs, the
    match statistics and the merged dataset with its description; returns
    the merged dataset as read back.
    """
    run = new_run_dir(spark, "cross_match_spectra_images")
    near_path = write_dataset(spectra_images_nearest(spark, folder, radius), f"{run}/nearest")
    near = spark.read.parquet(near_path)
    write_dataset(_match_statistics(near, "spec_healpix", "img_healpix"), f"{run}/statistics",
                  description=f"Match statistics of spectra x images at {radius} arcsec.")
    final = same_cell(near, "spec_", "img_")
    spec_ids = id_filter(final.select(F.col("spec_object_id").alias("object_id")))
    img_ids = id_filter(final.select(F.col("img_object_id").cast("long").alias("id_num")))
    spectra = published_spectra(spark, folder, only_ids=spec_ids)
    images = published_images(spark, folder, only_ids=img_ids)
    merged = merge_payloads(final, spectra, images)
    merged_path = write_dataset(
        merged, f"{run}/merged",
        description=f"Each spectrum with its nearest image within {radius} arcsec in the same cell; "
                    "id, position and cell are the image's.")
    return spark.read.parquet(merged_path).select(*MERGED_COLUMNS)


def match_statistics(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    return _match_statistics(spectra_images_nearest(spark, folder, radius), "spec_healpix", "img_healpix")


# ---------------------------------------------------------------------------
# Photometric survey
# ---------------------------------------------------------------------------

def usable_phot(spark: SparkSession, folder: str) -> DataFrame:
    """Photometric objects with finite positions, in the thin matching layout."""
    phot = read_table(spark, folder, "phot_catalog")
    return phot.where(finite_position("ra", "dec")).select(
        "object_id", "ra", "dec", "healpix", F.col("object_id").alias("id_num"))


# Reference SQL (DuckDB dialect), appended to PUBLISHED_SURVEYS_SQL: every
# spectrum-image pair inside the radius by brute force (no grid), the nearest
# per spectrum with ties to the smaller image id, and the same-cell matches.
SPECTRA_IMAGES_NEAREST_SQL = """,
pairs AS (
  SELECT s.object_id AS spec_object_id, s.ra AS spec_ra, s.dec AS spec_dec, s.healpix AS spec_healpix,
    i.object_id AS img_object_id, i.id_num AS img_id_num, i.ra AS img_ra, i.dec AS img_dec,
    i.healpix AS img_healpix,
    degrees(2 * asin(sqrt(least(1, pow(sin(radians(i.dec - s.dec) / 2), 2)
      + cos(radians(s.dec)) * cos(radians(i.dec)) * pow(sin(radians(i.ra - s.ra) / 2), 2))))) * 3600
      AS sep_arcsec
  FROM spec_pub s, img_pub i
  WHERE abs(s.dec - i.dec) < 0.01),
inside AS (SELECT * FROM pairs WHERE sep_arcsec < 1.0),
nearest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY spec_object_id ORDER BY sep_arcsec, img_id_num) AS rn
    FROM inside) WHERE rn = 1)
"""

MATCHED_CATALOG_SQL = """
SELECT spec_ra, spec_dec, spec_healpix, spec_object_id, img_ra, img_dec, img_healpix, img_object_id,
  spec_object_id AS object_id,
  CASE WHEN abs(spec_ra - img_ra) > 180 THEN ((spec_ra + img_ra) / 2 + 180) % 360
       ELSE (spec_ra + img_ra) / 2 END AS ra,
  (spec_dec + img_dec) / 2 AS dec, spec_healpix AS healpix, sep_arcsec
FROM nearest WHERE spec_healpix = img_healpix
"""

MATCH_STATISTICS_SQL = """
SELECT count(*) AS initial_matches,
  count(*) FILTER (WHERE spec_healpix <> img_healpix) AS lost_at_borders,
  count(*) FILTER (WHERE spec_healpix = img_healpix) AS final_matches
FROM nearest
"""
