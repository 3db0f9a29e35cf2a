"""Composite spectra: many spectra averaged at rest wavelength."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.plans.published import shaped_spectra

DEFAULT_BIN_WIDTH = 10


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def composite(spectra: DataFrame, bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """The mean flux of clean spectra per subsurvey and bin of rest wavelength, weighted by inverse variance.

    ``spectra`` are shaped rows, one per object.  Bins are ``bin_width`` whole
    Angstrom wide and named by their lower edge.  Spectra with a redshift
    warning or without a finite redshift above -1 are left out, as are masked
    samples and those with a value that is missing or not usable.  All samples
    are summed where they are read; only sums per bin are shuffled.
    """
    if bin_width < 1 or bin_width != int(bin_width):
        raise ValueError(f"bin width must be a whole number of Angstrom, got {bin_width}")
    redshift = F.col("Z").cast("double")
    clean = spectra.where(~F.col("ZWARNING") & _finite(redshift) & (redshift > -1))
    samples = F.filter(F.arrays_zip(*[F.col(f"spectrum.{c}") for c in ("flux", "ivar", "lambda", "mask")]),
                       lambda s: ~s["mask"] & _finite(s["flux"]) & _finite(s["ivar"]) & (s["ivar"] > 0) & _finite(s["lambda"]) & (s["lambda"] > 0))

    def entry(rest_lambda: Column, weight: Column, weighted: Column, spectra: int) -> Column:
        return F.struct(rest_lambda.alias("rest_lambda"), weight.alias("weight"), weighted.alias("weighted"), F.lit(spectra).cast("long").alias("spectra"))

    def sample(s: Column) -> Column:
        rest = F.floor(s["lambda"].cast("double") / (1 + redshift))
        weight = s["ivar"].cast("double")
        return entry(rest - F.pmod(rest, F.lit(int(bin_width)).cast("long")), weight, weight * s["flux"].cast("double"), 0)

    rows = clean.select("subsurvey", F.transform(samples, sample).alias("samples"))
    # One more entry for each bin that a spectrum reaches counts the spectra.
    reached = F.transform(F.array_distinct("samples.rest_lambda"), lambda edge: entry(edge, F.lit(0.0), F.lit(0.0), 1))
    sums = rows.select("subsurvey", F.inline(F.concat("samples", reached))).groupBy("subsurvey", "rest_lambda").agg(
        F.sum("spectra").alias("n_spectra"), F.sum("weighted").alias("weighted"), F.sum("weight").alias("weight"))
    return sums.select("subsurvey", "rest_lambda", "n_spectra", (F.col("weighted") / F.col("weight")).alias("flux"),
                       (1 / F.sqrt("weight")).alias("flux_error"))


def composite_spectra(spark: SparkSession, folder: str, bin_width: int = DEFAULT_BIN_WIDTH) -> DataFrame:
    """One low-noise template spectrum per sub-survey, from the latest delivery of every clean spectrum."""
    return composite(shaped_spectra(spark, folder), bin_width)


# Reference SQL (DuckDB dialect), appended to PUBLISHED_SURVEYS_SQL: one row per sample.
COMPOSITE_SPECTRA_SQL = """,
kept AS (
  SELECT object_id, subsurvey, CAST(CAST(Z AS FLOAT) AS DOUBLE) AS z, spectrum_flux, spectrum_ivar, spectrum_lambda, spectrum_mask
  FROM (SELECT trim(object_id, 'b''') AS object_id, * EXCLUDE (object_id),
          row_number() OVER (PARTITION BY trim(object_id, 'b''') ORDER BY arrived_at DESC, source_file DESC) AS rn FROM spec_raw)
  WHERE rn = 1 AND ZWARNING = 0 AND len(spectrum_mask) = len(spectrum_flux) AND len(spectrum_ivar) = len(spectrum_flux)
    AND len(spectrum_lambda) = len(spectrum_flux) AND len(spectrum_lsf_sigma) = len(spectrum_flux)),
samples AS (
  SELECT object_id, subsurvey, z, CAST(unnest(spectrum_flux) AS DOUBLE) AS flux, CAST(unnest(spectrum_ivar) AS DOUBLE) AS ivar,
    CAST(unnest(spectrum_lambda) AS DOUBLE) AS wave, unnest(spectrum_mask) AS bad
  FROM kept WHERE isfinite(z) AND z > -1)
SELECT subsurvey, CAST(floor(floor(wave / (1 + z)) / 10) * 10 AS BIGINT) AS rest_lambda, count(DISTINCT object_id) AS n_spectra,
  sum(flux * ivar) / sum(ivar) AS flux, 1 / sqrt(sum(ivar)) AS flux_error
FROM samples WHERE NOT bad AND isfinite(flux) AND isfinite(ivar) AND ivar > 0 AND isfinite(wave) AND wave > 0
GROUP BY 1, 2
"""
