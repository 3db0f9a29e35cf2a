"""Aligned multi-survey results: one primary survey matched to several others.

An aligned result has one row per surviving primary object and one struct
column per survey holding that survey's record.  A primary object survives
only when every other survey matches it (nearest within the tolerance, same
cell).  Keeping all surveys in one row makes alignment a property of the
table: filtering or mapping can never shift one survey against another.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.functions.sky import finite_position
from skyjoin.plans.crossmatch import DEFAULT_RADIUS, id_filter, nearest_pairs, same_cell
from skyjoin.plans.published import published_images, published_spectra, thin_images, thin_spectra
from skyjoin.session import ensure_checkpoint_dir
from skyjoin.sources.tables import read_table

PRIMARY = "spectra"
OTHERS = ("images", "phot")


def _phot(spark: SparkSession, folder: str) -> DataFrame:
    phot = read_table(spark, folder, "phot_catalog").where(finite_position("ra", "dec"))
    return phot.withColumn("object_id", F.col("object_id").cast("string"))


def _catalogs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Ids, positions and cells of each survey."""
    return {"spectra": thin_spectra(spark, folder), "images": thin_images(spark, folder), "phot": _phot(spark, folder)}


def _thin(df: DataFrame) -> DataFrame:
    return df.select("object_id", "ra", "dec", "healpix", F.col("object_id").cast("long").alias("id_num"))


def nearest_per_survey(tables: Mapping[str, DataFrame], primary: str, others, tolerance: float) -> dict[str, DataFrame]:
    """For each other survey, (primary id, matched id) of its same-cell nearest matches."""
    left = _thin(tables[primary]).drop("id_num")
    out = {}
    for s in others:
        near = same_cell(nearest_pairs(left, _thin(tables[s]), tolerance, "p_", "o_", "id_num"), "p_", "o_")
        out[s] = near.select(F.col("p_object_id").alias("__primary_id"), F.col("o_object_id").alias(f"__{s}_id"))
    return out


def multi_survey_match(spark: SparkSession, folder: str, primary: str = PRIMARY, others=OTHERS,
                       tolerance: float = DEFAULT_RADIUS, keep=None) -> DataFrame:
    """Aligned records: one struct column per survey, for primary objects matched by every other survey.

    With ``keep``, only these surveys' records are read and returned.
    """
    keep = keep or (primary, *others)
    if unknown := set(keep) - {primary, *others}:
        raise ValueError(f"unknown surveys {sorted(unknown)}")
    ensure_checkpoint_dir(spark)
    matches = nearest_per_survey(_catalogs(spark, folder), primary, others, tolerance)
    ids = None
    for s in others:
        ids = matches[s] if ids is None else ids.join(matches[s], "__primary_id")
    # Thin ids first; payloads are shaped only for the surviving objects.
    ids = ids.checkpoint()
    restricted = {"spectra": lambda col: published_spectra(spark, folder, only_ids=id_filter(
                      ids.select(F.col(col).alias("object_id")))),
                  "images": lambda col: published_images(spark, folder, only_ids=id_filter(
                      ids.select(F.col(col).cast("long").alias("id_num")))),
                  "phot": lambda col: _phot(spark, folder)}
    out = ids
    for s in keep:
        column = "__primary_id" if s == primary else f"__{s}_id"
        table = restricted[s](column)
        out = out.join(table.select(F.col("object_id").alias(column), F.struct(*table.columns).alias(s)), column)
    return out.select(*keep)


def multi_survey_cross_match(spark: SparkSession, folder: str) -> DataFrame:
    """Spectra aligned with their image and photometric counterparts (1 arcsecond, same cell)."""
    return multi_survey_match(spark, folder)


def select_survey(aligned: DataFrame, survey: str) -> DataFrame:
    """One survey's records of an aligned result as a plain table."""
    if survey not in aligned.columns:
        raise ValueError(f"unknown survey {survey!r}; aligned surveys: {aligned.columns}")
    return aligned.select(f"{survey}.*")


def map_surveys(aligned: DataFrame, functions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a column function to each named survey's record; rows stay aligned."""
    unknown = set(functions) - set(aligned.columns)
    if unknown:
        raise ValueError(f"unknown surveys {sorted(unknown)}")
    return aligned.withColumns({s: fn(F.col(s)) for s, fn in functions.items()})


def filter_surveys(aligned: DataFrame, predicate: Column) -> DataFrame:
    """Keep aligned rows passing one predicate over any surveys' fields."""
    return aligned.where(predicate)


def aligned_select(spark: SparkSession, folder: str, survey: str = "images") -> DataFrame:
    """One survey's records of the aligned spectra-images-phot result; no other survey's payload is read."""
    return select_survey(multi_survey_match(spark, folder, keep=(survey,)), survey)


def add_colour_fields(record: Column, survey: str) -> Column:
    """A user function per survey: add a g - r colour to each record from that survey's magnitudes or fluxes."""
    if survey == "images":
        return record.withField("g_r", record["g_cmodel_mag"] - record["r_cmodel_mag"])
    if survey == "phot":
        return record.withField("g_r", record["mag_g"] - record["mag_r"])
    g, r = record["SPECTROFLUX_G"], record["SPECTROFLUX_R"]
    return record.withField("g_r", F.when((g > 0) & (r > 0), -2.5 * F.log10(g / r)))


def aligned_map(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned result with a g - r colour added to each survey's record."""
    aligned = multi_survey_cross_match(spark, folder)
    return map_surveys(aligned, {s: (lambda rec, s=s: add_colour_fields(rec, s)) for s in aligned.columns})


def aligned_filter(spark: SparkSession, folder: str, limit: float = 22.5) -> DataFrame:
    """Aligned records whose image is brighter than the i-band limit; all surveys stay aligned."""
    aligned = multi_survey_cross_match(spark, folder)
    return filter_surveys(aligned, F.coalesce(F.col("images.i_cmodel_mag") < limit, F.lit(False)))


def multi_survey_statistics(spark: SparkSession, folder: str, tolerance: float = DEFAULT_RADIUS) -> DataFrame:
    """Per other survey: primary objects it matches, and how many aligned records survive."""
    matches = nearest_per_survey(_catalogs(spark, folder), PRIMARY, OTHERS, tolerance)
    found = reduce(DataFrame.unionByName, [matches[s].select("__primary_id", F.lit(s).alias("survey")) for s in OTHERS])
    flags = found.groupBy("__primary_id").agg(*[F.bool_or(F.col("survey") == s).alias(s) for s in OTHERS])
    kept = F.count_if(reduce(Column.__and__, [F.col(s) for s in OTHERS]))
    rows = [F.struct(F.lit(s).alias("survey"), F.count_if(F.col(s)).alias("nearest_matches"), kept.alias("kept_records"))
            for s in OTHERS]
    return flags.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


# Reference SQL (DuckDB dialect), appended to PUBLISHED_SURVEYS_SQL: same-cell
# nearest images and photometric objects of each spectrum by brute force, and
# the spectra both match.
MULTI_SURVEY_STATISTICS_SQL = """,
phot_pub AS (
  SELECT CAST(object_id AS VARCHAR) AS object_id, object_id AS id_num, ra, dec, healpix FROM phot_catalog
  WHERE isfinite(ra) AND dec >= -90 AND dec <= 90),
others AS (SELECT 'images' AS survey, object_id, id_num, ra, dec, healpix FROM img_pub
           UNION ALL SELECT 'phot', object_id, id_num, ra, dec, healpix FROM phot_pub),
pairs AS (
  SELECT o.survey, s.object_id AS spec_id, s.healpix AS spec_healpix, o.id_num, o.healpix AS o_healpix,
    degrees(2 * asin(sqrt(least(1, pow(sin(radians(o.dec - s.dec) / 2), 2)
      + cos(radians(s.dec)) * cos(radians(o.dec)) * pow(sin(radians(o.ra - s.ra) / 2), 2))))) * 3600 AS sep
  FROM spec_pub s JOIN others o ON abs(s.dec - o.dec) < 0.01),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY survey, spec_id ORDER BY sep, id_num) AS rn
                 FROM pairs WHERE sep < 1.0) WHERE rn = 1 AND spec_healpix = o_healpix),
kept AS (SELECT spec_id FROM best GROUP BY spec_id HAVING count(DISTINCT survey) = 2)
SELECT s.survey, count(b.spec_id) AS nearest_matches, (SELECT count(*) FROM kept) AS kept_records
FROM (SELECT unnest(['images', 'phot']) AS survey) s LEFT JOIN best b ON b.survey = s.survey
GROUP BY s.survey
"""
