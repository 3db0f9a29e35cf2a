"""Survey-side jobs: ingest, publish, quarantine, audits and scans of raw files.

Every job reads the raw tables of one folder and returns a DataFrame; jobs
whose purpose is to produce a dataset also write it below a fresh run folder
(see :mod:`skyjoin.session`) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyjoin.functions.ids import image_id_text, normalize_spectrum_id, parse_image_id
from skyjoin.functions.sky import finite_position, separation_arcsec
from skyjoin.operators import shaping
from skyjoin.operators.ingest import (
    SHAPED_IMAGE_COLUMNS,
    SHAPED_SPECTRA_COLUMNS,
    accepted,
    ingest_rejects,
    latest_deliveries,
)
from skyjoin.operators.rows import side_by_side
from skyjoin.operators.publish import catalog_entries, publish_rejects, published
from skyjoin.plans.crossmatch import id_filter, usable_phot
from skyjoin.plans.published import (
    PUBLISHED_IMAGE_COLUMNS,
    PUBLISHED_SPECTRA_COLUMNS,
    images_latest,
    images_with_catalog,
    published_images,
    published_spectra,
    quarantine,
    spectra_latest,
    spectra_with_catalog,
    thin_catalog,
    thin_images,
    thin_spectra,
)
from skyjoin.session import checkpointed, new_run_dir
from skyjoin.sources.configs import config_patterns, matches_any_glob
from skyjoin.sources.sinks import read_dataset, write_dataset
from skyjoin.sources.tables import IMAGE_MEASUREMENTS, SPECTRUM_ARRAYS, read_table

SURVEY_TABLES = {"spectra": "spec_raw", "images": "img_raw"}


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------
# Ingest and publish
# ---------------------------------------------------------------------------

def ingest_spectra_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shaped spectra table, one row per object from its latest valid delivery.

    Writes the table partitioned by subsurvey and healpix, and the quarantined
    objects beside it.
    """
    run = new_run_dir(spark, "ingest_spectra_files")
    latest = spectra_latest(spark, folder)
    shaped = accepted(latest, SHAPED_SPECTRA_COLUMNS)
    path = write_dataset(shaped, f"{run}/spectra", partition_by=("subsurvey", "healpix"),
                         description="Shaped spectra, latest valid delivery per object.")
    write_dataset(ingest_rejects(latest, "spectra"), f"{run}/quarantine")
    return read_dataset(spark, path, shaped.schema, SHAPED_SPECTRA_COLUMNS)


def ingest_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shaped image table, one row per object; written partitioned by healpix."""
    run = new_run_dir(spark, "ingest_image_files")
    latest = images_latest(spark, folder)
    shaped = accepted(latest, SHAPED_IMAGE_COLUMNS)
    path = write_dataset(shaped, f"{run}/images", partition_by=("healpix",),
                         description="Shaped image cutouts, latest valid delivery per object.")
    write_dataset(ingest_rejects(latest, "images"), f"{run}/quarantine")
    return read_dataset(spark, path, shaped.schema, SHAPED_IMAGE_COLUMNS)


def _publish(spark: SparkSession, folder: str, joined: DataFrame, survey: str, columns: list[str],
             description: str) -> DataFrame:
    """Write a survey, its quarantine and, for later matches, its thin catalog."""
    run = new_run_dir(spark, f"publish_{survey}")
    out = published(joined, columns[:-2])
    path = write_dataset(out, f"{run}/{survey}", description=description)
    write_dataset(publish_rejects(joined, survey), f"{run}/quarantine")
    stored = read_dataset(spark, path, out.schema, columns)
    thin_catalog(spark, folder, survey, stored)
    return stored


def publish_spectra_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Shaped spectra with catalog ra, dec and cell; objects without one usable entry are quarantined."""
    return _publish(spark, folder, spectra_with_catalog(spark, folder), "spectra", PUBLISHED_SPECTRA_COLUMNS,
                    "Spectra with catalog coordinates (degrees) and HEALPix cell (NESTED, nside 16).")


def publish_images_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Shaped images with catalog ra, dec and cell; objects without one usable entry are quarantined."""
    return _publish(spark, folder, images_with_catalog(spark, folder), "images", PUBLISHED_IMAGE_COLUMNS,
                    "Image cutouts with catalog coordinates (degrees) and HEALPix cell (NESTED, nside 16).")


def union_subsurveys(spark: SparkSession, folder: str) -> DataFrame:
    """Each sub-survey ingested on its own, then concatenated without de-duplication."""
    latest = latest_deliveries(read_table(spark, folder, "spec_raw"), [normalize_spectrum_id("object_id"), F.col("subsurvey")])
    return accepted(shaping.shaped_spectrum_rows(latest), SHAPED_SPECTRA_COLUMNS)


def scan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Thin catalog (id, position, cell) of both published surveys."""
    return _union_all([
        thin_spectra(spark, folder).select(F.lit("spectra").alias("survey"), "object_id", "ra", "dec", "healpix"),
        thin_images(spark, folder).select(F.lit("images").alias("survey"), "object_id", "ra", "dec", "healpix"),
    ])


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every object kept out of the published surveys, with the first reason that applies."""
    return quarantine(spark, folder)


# ---------------------------------------------------------------------------
# Audits of raw deliveries
# ---------------------------------------------------------------------------

def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, exact repeats, and objects superseded by another file."""
    def per_file(raw: DataFrame, survey: str, key) -> DataFrame:
        rows = raw.select(key.alias("key"), "source_file", "healpix", "arrived_at")
        latest = rows.groupBy("key").agg(
            F.max_by("source_file", F.struct("arrived_at", "source_file")).alias("latest_file"))
        objects = (rows.groupBy("source_file", "key").agg(F.count(F.lit(1)).alias("n"))
                   .join(latest, "key"))
        per_obj = objects.groupBy("source_file").agg(
            F.sum(F.col("n") - 1).alias("n_exact_repeats"),
            F.count_if(F.col("latest_file") != F.col("source_file")).alias("n_superseded"))
        files = rows.groupBy("source_file").agg(
            F.min("healpix").alias("healpix"), F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("n_rows"))
        return files.join(per_obj, "source_file").select(
            F.lit(survey).alias("survey"), "source_file", "healpix", "arrived_at", "n_rows",
            "n_exact_repeats", "n_superseded")

    spec = read_table(spark, folder, "spec_raw")
    img = read_table(spark, folder, "img_raw")
    return per_file(spec, "spectra", normalize_spectrum_id("object_id")).unionByName(
        per_file(img, "images", F.col("object_id").cast("string")))


def spectrum_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per sub-survey: rows with missing or unequal spectrum arrays, length range, NaN flux."""
    raw = read_table(spark, folder, "spec_raw")
    arrays = [F.col(c) for c in SPECTRUM_ARRAYS]
    any_null = F.lit(False)
    for c in arrays:
        any_null = any_null | c.isNull()
    unequal = F.lit(False)
    for c in arrays[1:]:
        unequal = unequal | (F.size(c) != F.size(arrays[0]))
    return raw.groupBy("subsurvey").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~any_null & unequal).alias("n_unequal_lengths"),
        F.count_if(any_null).alias("n_null_arrays"),
        F.min(F.size("spectrum_flux")).alias("min_samples"),
        F.max(F.size("spectrum_flux")).alias("max_samples"),
        F.count_if(F.coalesce(F.exists("spectrum_flux", lambda x: F.isnan(x)), F.lit(False)))
        .alias("n_rows_with_nan_flux"),
    )


def image_band_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each decoded band name occurs at each 1-based position of the raw band lists."""
    raw = read_table(spark, folder, "img_raw")
    bands = raw.select(F.posexplode("image_band").alias("pos", "b"))
    text = F.col("b").cast("string")
    name = F.when(F.col("b").isNull() | ~F.is_valid_utf8(text), F.lit("?")).otherwise(text)
    return (bands.select(name.alias("band"), (F.col("pos") + 1).cast("int").alias("position"))
            .groupBy("band", "position").agg(F.count(F.lit(1)).alias("n_rows")))


def catalog_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per coordinate catalog: bad positions, repeated ids, exact repeats and usable objects."""
    def report(name: str) -> DataFrame:
        cat = read_table(spark, folder, name)
        ra, dec = F.col("ra"), F.col("dec")
        finite_ra = ra.isNotNull() & ~F.isnan(ra) & (F.abs(ra) != float("inf"))
        finite_dec = dec.isNotNull() & ~F.isnan(dec) & (F.abs(dec) != float("inf"))
        rows = cat.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(ra.isNull() | dec.isNull()).alias("null_position_rows"),
            F.count_if(F.coalesce(F.isnan(ra), F.lit(False)) | F.coalesce(F.isnan(dec), F.lit(False)))
            .alias("nan_position_rows"),
            F.count_if((finite_ra & ((ra < 0) | (ra >= 360))) | (finite_dec & ((dec < -90) | (dec > 90))))
            .alias("out_of_range_rows"),
        )
        ids = catalog_entries(cat).agg(
            F.count_if(F.col("n_entries") > 1).alias("repeated_ids"),
            F.count_if(F.col("usable")).alias("usable_objects"))
        repeats = (cat.groupBy(*cat.columns).agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeat_rows")))
        return side_by_side(rows, ids, repeats).select(
            F.lit(name).alias("catalog"), "n_rows", "null_position_rows", "nan_position_rows",
            "out_of_range_rows", "repeated_ids", "exact_repeat_rows", "usable_objects")

    return _union_all(report(n) for n in ("spec_catalog", "img_catalog", "phot_catalog"))


def pair_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog and repeated id: number of entries and the widest separation between them.

    Exact copies of a position are collapsed before pairing, so the pairing
    only sees the distinct usable positions of one id.
    """
    def per_catalog(name: str, survey: str) -> DataFrame:
        cat = read_table(spark, folder, name).withColumn("object_id", F.col("object_id").cast("string"))
        counts = cat.groupBy("object_id").agg(F.count(F.lit(1)).alias("n_entries")).where("n_entries >= 2")
        usable = cat.join(counts.select("object_id"), "object_id", "left_semi").where(finite_position("ra", "dec"))
        n_usable = usable.groupBy("object_id").agg(F.count(F.lit(1)).alias("n_usable"))
        pos = usable.select("object_id", "ra", "dec").distinct()
        a, b = pos.alias("a"), pos.alias("b")
        pairs = a.join(b, (F.col("a.object_id") == F.col("b.object_id"))
                       & (F.struct("a.ra", "a.dec") < F.struct("b.ra", "b.dec")))
        widest = pairs.groupBy(F.col("a.object_id").alias("object_id")).agg(
            F.max(separation_arcsec("a.ra", "a.dec", "b.ra", "b.dec")).alias("widest"))
        out = counts.join(n_usable, "object_id", "left").join(widest, "object_id", "left")
        sep = (F.when(F.coalesce(F.col("n_usable"), F.lit(0)) < 2, F.lit(None).cast("double"))
               .otherwise(F.coalesce(F.col("widest"), F.lit(0.0))))
        return out.select(F.lit(survey).alias("survey"), "object_id", "n_entries", sep.alias("max_sep_arcsec"))

    return per_catalog("spec_catalog", "spectra").unionByName(per_catalog("img_catalog", "images"))


def published_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey and cell: published objects and their share of the survey."""
    cells = _union_all([
        thin_spectra(spark, folder).select(F.lit("spectra").alias("survey"), "healpix"),
        thin_images(spark, folder).select(F.lit("images").alias("survey"), "healpix"),
        usable_phot(spark, folder).select(F.lit("phot").alias("survey"), "healpix"),
    ])
    counts = cells.groupBy("survey", "healpix").agg(F.count(F.lit(1)).alias("n_objects"))
    totals = counts.groupBy("survey").agg(F.sum("n_objects").alias("total"))
    return counts.join(F.broadcast(totals), "survey").select(
        "survey", "healpix", "n_objects", (F.col("n_objects") / F.col("total")).alias("share"))


# ---------------------------------------------------------------------------
# Ids and coordinates
# ---------------------------------------------------------------------------

def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw spectrum id text, its catalog key and how many catalog rows carry it."""
    raw_ids = read_table(spark, folder, "spec_raw").select(F.col("object_id").alias("raw_id")).distinct()
    keyed = raw_ids.withColumn("object_id", normalize_spectrum_id("raw_id"))
    counts = read_table(spark, folder, "spec_catalog").groupBy("object_id").agg(
        F.count(F.lit(1)).alias("catalog_entries"))
    return keyed.join(counts, "object_id", "left").select(
        "raw_id", "object_id", F.coalesce("catalog_entries", F.lit(0)).cast("long").alias("catalog_entries"))


def attach_coordinates_with_errors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Raw spectrum rows with the position of their single catalog entry, and the rows without one."""
    raw = read_table(spark, folder, "spec_raw").select(
        "object_id", "source_file", normalize_spectrum_id("object_id").alias("key"))
    cat = read_table(spark, folder, "spec_catalog").groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.any_value("ra").alias("ra"),
        F.any_value("dec").alias("dec"), F.any_value("healpix").alias("healpix"))
    joined = raw.join(cat.withColumnRenamed("object_id", "key"), "key", "left")
    ok = joined.where(F.col("n_entries") == 1).select("object_id", "source_file", "ra", "dec", "healpix")
    errors = joined.where(F.coalesce(F.col("n_entries"), F.lit(0)) != 1).select(
        "object_id", "source_file", F.coalesce("n_entries", F.lit(0)).alias("catalog_entries"))
    return ok, errors


def attach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spectrum rows with catalog ra, dec and cell; rows without exactly one entry are reported."""
    ok, errors = attach_coordinates_with_errors(spark, folder)
    write_dataset(errors, f"{new_run_dir(spark, 'attach_coordinates')}/errors")
    return ok


def fetch_requested_objects_with_rejects(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Requests resolved against the published surveys, and the requests that found nothing."""
    req = read_table(spark, folder, "id_requests")
    key = (F.when(F.col("survey") == "spectra", normalize_spectrum_id("object_id"))
           .when(F.col("survey") == "images", image_id_text(parse_image_id("object_id"))))
    req = req.withColumn("key", key)
    catalog = scan_catalog(spark, folder).withColumnRenamed("object_id", "key")
    found = req.join(catalog, ["survey", "key"], "inner").select(
        "ordinal", "request_id", "survey", F.col("key").alias("object_id"), "ra", "dec", "healpix")
    rejects = req.join(catalog.select("survey", "key"), ["survey", "key"], "left_anti").select(
        "ordinal", "request_id", "survey", "object_id")
    return found.orderBy("ordinal"), rejects


def fetch_requested_objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per found request, in request order; unknown ids are written as rejects."""
    found, rejects = fetch_requested_objects_with_rejects(spark, folder)
    write_dataset(rejects, f"{new_run_dir(spark, 'fetch_requested_objects')}/rejects")
    return found


# ---------------------------------------------------------------------------
# Row shaping of raw rows
# ---------------------------------------------------------------------------

def assemble_spectra(spark: SparkSession, folder: str) -> DataFrame:
    return shaping.assemble_spectra(read_table(spark, folder, "spec_raw"))


def assemble_images(spark: SparkSession, folder: str) -> DataFrame:
    return shaping.assemble_images(read_table(spark, folder, "img_raw"))


def cast_measurements(spark: SparkSession, folder: str) -> DataFrame:
    return shaping.cast_measurements(read_table(spark, folder, "img_raw"))


def unpack_band_fluxes(spark: SparkSession, folder: str) -> DataFrame:
    return shaping.unpack_band_fluxes(read_table(spark, folder, "spec_raw"))


def flags_to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    return shaping.flags_to_boolean(read_table(spark, folder, "spec_raw"))


def stringify_ids(spark: SparkSession, folder: str) -> DataFrame:
    return shaping.stringify_ids(read_table(spark, folder, "img_raw"))


# ---------------------------------------------------------------------------
# Scans, projections and filters
# ---------------------------------------------------------------------------

def scan_subsurvey(spark: SparkSession, folder: str, config_name: str = "all") -> DataFrame:
    """Raw spectra rows of one named file configuration, repeats kept."""
    patterns = config_patterns(spark, folder, config_name, survey="spectra")
    return read_table(spark, folder, "spec_raw").where(matches_any_glob("source_file", patterns))


def scan_split(spark: SparkSession, folder: str, config_name: str = "all", split: str = "train") -> DataFrame:
    """Delivered files of a configuration's split, with their row counts."""
    survey, patterns = config_patterns(spark, folder, config_name, split=split, with_survey=True)
    raw = read_table(spark, folder, SURVEY_TABLES[survey])
    return (raw.where(matches_any_glob("source_file", patterns))
            .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(config_name).alias("config_name"), F.lit(split).alias("split"), "source_file", "n_rows"))


DEFAULT_CELLS = (1175, 1703)


def scan_cells(spark: SparkSession, folder: str, cells: Sequence[int] = DEFAULT_CELLS) -> DataFrame:
    """Raw spectra rows of the chosen cells; the cell filter is pushed into the scan."""
    wanted = sorted({int(c) for c in cells})
    return read_table(spark, folder, "spec_raw").where(F.col("healpix").isin(wanted))


DEFAULT_MATCH_COLUMNS = ("ra", "dec", "healpix", "object_id")


def select_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by exact, case-sensitive name; a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns {missing}; available: {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def project_columns(spark: SparkSession, folder: str, columns: Sequence[str] = DEFAULT_MATCH_COLUMNS) -> DataFrame:
    """Published spectra restricted to the given columns before matching; the id comes first."""
    ordered = [c for c in columns if c == "object_id"] + [c for c in columns if c != "object_id"]
    thin = thin_spectra(spark, folder)
    return select_exact(thin if set(ordered) <= set(thin.columns) else published_spectra(spark, folder), ordered)


def filter_rows(spark: SparkSession, folder: str, limit: float = 22.5) -> DataFrame:
    """Published images brighter than the i-band limit; null and NaN magnitudes fail."""
    df = published_images(spark, folder)
    return df.where(F.coalesce(F.col("i_cmodel_mag") < limit, F.lit(False)))


def map_rows_with(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Apply a user function to every row, batch by batch, on the executors."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def spectrum_quality(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per raw spectrum: samples usable for fitting and their median signal-to-noise."""
    good, snr = [], []
    for flux, ivar, mask in zip(pdf["spectrum_flux"], pdf["spectrum_ivar"], pdf["spectrum_mask"]):
        f = np.asarray(flux, dtype="float64")
        iv = np.asarray(ivar, dtype="float64") if ivar is not None else np.full(f.shape, np.nan)
        m = np.asarray(mask, dtype=bool) if mask is not None else np.zeros(f.shape, dtype=bool)
        if iv.shape != f.shape or m.shape != f.shape:
            good.append(0)
            snr.append(None)
            continue
        ok = np.isfinite(f) & np.isfinite(iv) & (iv > 0) & ~m
        good.append(int(ok.sum()))
        snr.append(float(np.median(f[ok] * np.sqrt(iv[ok]))) if ok.any() else None)
    return pd.DataFrame({"object_id": pdf["object_id"], "source_file": pdf["source_file"],
                         "n_good_samples": good, "median_snr": snr})


QUALITY_COLUMNS = ("object_id", "source_file", "spectrum_flux", "spectrum_ivar", "spectrum_mask")
QUALITY_SCHEMA = "object_id string, source_file string, n_good_samples int, median_snr double"


def map_rows(spark: SparkSession, folder: str, function: Callable[[pd.DataFrame], pd.DataFrame] = spectrum_quality,
             schema=QUALITY_SCHEMA, survey: str = "spectra", columns: Sequence[str] = QUALITY_COLUMNS) -> DataFrame:
    """A user's function applied to every raw row of a survey ('spectra' or 'images').

    It gets batches of the named ``columns`` and returns rows of ``schema``.
    By default it counts each spectrum's usable samples and their median
    signal-to-noise.
    """
    return map_rows_with(select_exact(read_table(spark, folder, SURVEY_TABLES[survey]), columns), function, schema)


# ---------------------------------------------------------------------------
# Comparing two versions of the shaped spectra
# ---------------------------------------------------------------------------

COMPARE_IGNORED = ("subsurvey", "healpix")


def _hashable(value: F.Column, kind: T.DataType) -> list[F.Column]:
    """What to hash so that different values differ: Spark's hash passes over nulls, so these are told apart here."""
    if isinstance(kind, T.StructType):
        return [value.isNull(), *[part for f in kind.fields for part in _hashable(value.getField(f.name), f.dataType)]]
    if isinstance(kind, T.ArrayType):
        inner = kind.elementType
        nested = isinstance(inner, (T.ArrayType, T.StructType))
        items = F.transform(value, lambda x: F.xxhash64(*_hashable(x, inner))) if nested else value
        return [items, F.size(value), F.transform(value, lambda x: x.isNull())]
    return [value, value.isNull()]


def row_digests(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, digest) of each row, equal for rows that are equal in ``columns``."""
    parts = [part for c in columns for part in _hashable(F.col(f"`{c}`"), df.schema[c].dataType)]
    return df.select(key, F.xxhash64(*parts).alias("digest"))


def compare_datasets_of(old: DataFrame, new: DataFrame, key: str = "object_id",
                        ignore: Sequence[str] = COMPARE_IGNORED, buckets: int = 1 << 12) -> DataFrame:
    """Rows missing from new, extra in new, or changed, with the changed columns in name order.

    Two nulls compare equal, and so do two NaN values.  Digests of the rows are
    first summed up by buckets of keys.  Keys and digests are joined only for
    buckets that differ, and other columns only for rows that do.
    """
    compared = sorted(c for c in old.columns if c != key and c not in ignore and c in new.columns)
    digests = {side: row_digests(df, key, compared).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
               for side, df in (("old", old), ("new", new))}
    sums = None
    for side, sign in (("old", 1), ("new", -1)):
        part = digests[side].select("bucket", (F.xxhash64(key, "digest").cast("decimal(20,0)") * sign).alias("sum"), F.lit(sign).alias("n"))
        sums = part if sums is None else sums.unionByName(part)
    differ = sums.groupBy("bucket").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).where("sum <> 0 or n <> 0")
    in_differing = F.col("bucket").isin([r["bucket"] for r in differ.select("bucket").collect()])  # at most ``buckets``

    o, n = (digests[side].where(in_differing).select(key, F.col("digest").alias(side)) for side in ("old", "new"))
    status = F.when(F.col("new").isNull(), "missing").when(F.col("old").isNull(), "extra").when(F.col("old") != F.col("new"), "changed")
    rows = checkpointed(o.join(n, key, "full_outer").select(key, status.alias("status")).where("status is not null"))

    changed = id_filter(rows.where("status = 'changed'").select(key))
    o = old.join(changed, key, "left_semi").select(key, *[F.col(f"`{c}`").alias(f"o__{c}") for c in compared])
    n = new.join(changed, key, "left_semi").select(key, *[F.col(f"`{c}`").alias(f"n__{c}") for c in compared])
    names = F.filter(F.array(*[F.when(~F.col(f"o__{c}").eqNullSafe(F.col(f"n__{c}")), F.lit(c)) for c in compared]), lambda x: x.isNotNull())
    named = o.join(n, key).select(key, F.lit("changed").alias("status"), names.alias("changed_columns"))
    return rows.where("status <> 'changed'").withColumn("changed_columns", F.array().cast("array<string>")).unionByName(named)


def compare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest-delivery shaping against latest-delivery shaping of the spectra."""
    raw = read_table(spark, folder, "spec_raw")
    old, new = (accepted(shaping.shaped_spectrum_rows(latest_deliveries(raw, [normalize_spectrum_id("object_id")], latest)), SHAPED_SPECTRA_COLUMNS)
                for latest in (False, True))
    return compare_datasets_of(old, new)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables registered as views.
# Those that continue a WITH clause are appended to PUBLISHED_SURVEYS_SQL.
# ---------------------------------------------------------------------------

def _unusable_sql(t: str) -> str:
    return (f"NOT coalesce({t}.ra IS NOT NULL AND {t}.dec IS NOT NULL AND NOT isnan({t}.ra) AND NOT isnan({t}.dec)"
            f" AND {t}.ra >= 0 AND {t}.ra < 360 AND {t}.dec >= -90 AND {t}.dec <= 90, false)")


QUARANTINE_REPORT_SQL = f""",
quarantined AS (
  SELECT 'spectra' AS survey, s.object_id,
    CASE WHEN NOT s.valid THEN 'bad_arrays' WHEN c.object_id IS NULL THEN 'no_entry'
         WHEN c.n_entries > 1 THEN 'repeated_entries' WHEN {_unusable_sql('c')} THEN 'bad_position' END AS reason,
    s.source_file
  FROM spec_latest s LEFT JOIN spec_cat c ON s.object_id = c.object_id
  UNION ALL
  SELECT 'images', i.object_id,
    CASE WHEN NOT i.valid THEN 'bad_arrays' WHEN c.object_id IS NULL THEN 'no_entry'
         WHEN c.n_entries > 1 THEN 'repeated_entries' WHEN {_unusable_sql('c')} THEN 'bad_position' END,
    i.source_file
  FROM img_latest i LEFT JOIN img_cat c ON i.id_num = c.object_id)
SELECT * FROM quarantined WHERE reason IS NOT NULL
"""

SCAN_CATALOG_SQL = """
SELECT 'spectra' AS survey, object_id, ra, dec, healpix FROM spec_pub
UNION ALL SELECT 'images', object_id, ra, dec, healpix FROM img_pub
"""

PROJECT_COLUMNS_SQL = """
SELECT object_id, ra, dec, healpix FROM spec_pub
"""

FETCH_REQUESTED_OBJECTS_SQL = """,
cat AS (SELECT 'spectra' AS survey, object_id, ra, dec, healpix FROM spec_pub
        UNION ALL SELECT 'images', object_id, ra, dec, healpix FROM img_pub)
SELECT q.ordinal, q.request_id, q.survey, c.object_id, c.ra, c.dec, c.healpix
FROM id_requests q JOIN cat c ON c.survey = q.survey AND c.object_id =
  CASE WHEN q.survey = 'spectra' THEN trim(q.object_id, 'b''')
       ELSE CAST(TRY_CAST(trim(q.object_id) AS BIGINT) AS VARCHAR) END
ORDER BY q.ordinal
"""

PUBLISHED_PER_CELL_SQL = """,
phot_pub AS (
  SELECT healpix FROM phot_catalog WHERE isfinite(ra) AND dec >= -90 AND dec <= 90),
cells AS (SELECT 'spectra' AS survey, healpix FROM spec_pub UNION ALL SELECT 'images', healpix FROM img_pub
          UNION ALL SELECT 'phot', healpix FROM phot_pub),
counts AS (SELECT survey, healpix, count(*) AS n_objects FROM cells GROUP BY ALL)
SELECT survey, healpix, n_objects, n_objects / sum(n_objects) OVER (PARTITION BY survey) AS share FROM counts
"""

# Standalone statements (no WITH clause before them).
DELIVERY_REPORT_SQL = """
WITH raw_rows AS (
  SELECT 'spectra' AS survey, trim(object_id, 'b''') AS key, source_file, healpix, arrived_at FROM spec_raw
  UNION ALL SELECT 'images', CAST(object_id AS VARCHAR), source_file, healpix, arrived_at FROM img_raw),
latest AS (
  SELECT survey, key, source_file AS latest_file FROM (
    SELECT *, row_number() OVER (PARTITION BY survey, key ORDER BY arrived_at DESC, source_file DESC) AS rn
    FROM raw_rows) WHERE rn = 1),
per_obj AS (SELECT survey, source_file, key, count(*) AS n FROM raw_rows GROUP BY ALL),
objs AS (
  SELECT p.survey, p.source_file, sum(p.n - 1) AS n_exact_repeats,
    count(*) FILTER (WHERE l.latest_file <> p.source_file) AS n_superseded
  FROM per_obj p JOIN latest l ON l.survey = p.survey AND l.key = p.key GROUP BY ALL),
files AS (
  SELECT survey, source_file, min(healpix) AS healpix, min(arrived_at) AS arrived_at, count(*) AS n_rows
  FROM raw_rows GROUP BY ALL)
SELECT f.survey, f.source_file, f.healpix, f.arrived_at, f.n_rows, o.n_exact_repeats, o.n_superseded
FROM files f JOIN objs o ON o.survey = f.survey AND o.source_file = f.source_file
"""

SPECTRUM_SHAPE_AUDIT_SQL = """
WITH flagged AS (
  SELECT subsurvey, spectrum_flux,
    (spectrum_flux IS NULL OR spectrum_ivar IS NULL OR spectrum_lsf_sigma IS NULL OR spectrum_lambda IS NULL
     OR spectrum_mask IS NULL) AS any_null,
    (len(spectrum_ivar) <> len(spectrum_flux) OR len(spectrum_lsf_sigma) <> len(spectrum_flux)
     OR len(spectrum_lambda) <> len(spectrum_flux) OR len(spectrum_mask) <> len(spectrum_flux)) AS unequal
  FROM spec_raw)
SELECT subsurvey, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT any_null AND unequal) AS n_unequal_lengths,
  count(*) FILTER (WHERE any_null) AS n_null_arrays,
  CAST(min(len(spectrum_flux)) AS INTEGER) AS min_samples,
  CAST(max(len(spectrum_flux)) AS INTEGER) AS max_samples,
  count(*) FILTER (WHERE list_bool_or(list_transform(spectrum_flux, lambda x: isnan(x)))) AS n_rows_with_nan_flux
FROM flagged GROUP BY subsurvey
"""

IMAGE_BAND_AUDIT_SQL = """
SELECT coalesce(try(decode(b)), '?') AS band, CAST(pos AS INTEGER) AS position, count(*) AS n_rows
FROM (SELECT unnest(image_band) AS b, generate_subscripts(image_band, 1) AS pos FROM img_raw)
GROUP BY ALL
"""


def _catalog_quality_sql(t: str) -> str:
    return f"""
SELECT '{t}' AS catalog, count(*) AS n_rows,
  count(*) FILTER (WHERE ra IS NULL OR dec IS NULL) AS null_position_rows,
  count(*) FILTER (WHERE isnan(ra) OR isnan(dec)) AS nan_position_rows,
  count(*) FILTER (WHERE (isfinite(ra) AND (ra < 0 OR ra >= 360)) OR (isfinite(dec) AND (dec < -90 OR dec > 90)))
    AS out_of_range_rows,
  (SELECT count(*) FROM (SELECT object_id FROM {t} GROUP BY object_id HAVING count(*) > 1)) AS repeated_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeat_rows,
  (SELECT count(*) FROM (SELECT object_id FROM {t} GROUP BY object_id
     HAVING count(*) = 1 AND bool_and(ra IS NOT NULL AND dec IS NOT NULL AND NOT isnan(ra) AND NOT isnan(dec)
       AND ra >= 0 AND ra < 360 AND dec >= -90 AND dec <= 90))) AS usable_objects
FROM {t}"""


CATALOG_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _catalog_quality_sql(t) for t in ("spec_catalog", "img_catalog", "phot_catalog"))

NORMALIZE_IDS_SQL = """
SELECT r.raw_id, trim(r.raw_id, 'b''') AS object_id,
  (SELECT count(*) FROM spec_catalog c WHERE c.object_id = trim(r.raw_id, 'b''')) AS catalog_entries
FROM (SELECT DISTINCT object_id AS raw_id FROM spec_raw) r
"""

ATTACH_COORDINATES_SQL = """
WITH cat AS (
  SELECT object_id, count(*) AS n, any_value(ra) AS ra, any_value(dec) AS dec, any_value(healpix) AS healpix
  FROM spec_catalog GROUP BY object_id)
SELECT r.object_id, r.source_file, c.ra, c.dec, c.healpix
FROM spec_raw r JOIN cat c ON c.object_id = trim(r.object_id, 'b''') WHERE c.n = 1
"""

PAIR_SEPARATION_SQL = """
WITH cats AS (
  SELECT 'spectra' AS survey, object_id, ra, dec FROM spec_catalog
  UNION ALL SELECT 'images', CAST(object_id AS VARCHAR), ra, dec FROM img_catalog),
rep AS (SELECT survey, object_id, count(*) AS n_entries FROM cats GROUP BY ALL HAVING count(*) >= 2),
us AS (
  SELECT c.* FROM cats c JOIN rep r ON r.survey = c.survey AND r.object_id = c.object_id
  WHERE isfinite(c.ra) AND c.dec >= -90 AND c.dec <= 90),
nu AS (SELECT survey, object_id, count(*) AS n FROM us GROUP BY ALL),
sep AS (
  SELECT a.survey, a.object_id,
    max(degrees(2 * asin(sqrt(least(1, pow(sin(radians(b.dec - a.dec) / 2), 2)
      + cos(radians(a.dec)) * cos(radians(b.dec)) * pow(sin(radians(b.ra - a.ra) / 2), 2))))) * 3600) AS m
  FROM us a JOIN us b ON a.survey = b.survey AND a.object_id = b.object_id GROUP BY ALL)
SELECT r.survey, r.object_id, r.n_entries, CASE WHEN coalesce(nu.n, 0) >= 2 THEN sep.m END AS max_sep_arcsec
FROM rep r LEFT JOIN nu ON nu.survey = r.survey AND nu.object_id = r.object_id
LEFT JOIN sep ON sep.survey = r.survey AND sep.object_id = r.object_id
"""

FLAGS_TO_BOOLEAN_SQL = """
SELECT object_id, source_file, ZWARNING <> 0 AS ZWARNING FROM spec_raw
"""

STRINGIFY_IDS_SQL = """
SELECT CAST(object_id AS VARCHAR) AS object_id, source_file FROM img_raw
"""

UNPACK_BAND_FLUXES_SQL = "SELECT object_id, source_file, " + ", ".join(
    f"CAST({v}[{i}] AS FLOAT) AS {v}_{b}"
    for v in ("SPECTROFLUX", "SPECTROFLUX_IVAR", "SPECTROSYNFLUX", "SPECTROSYNFLUX_IVAR")
    for i, b in enumerate("UGRIZ", start=1)) + " FROM spec_raw"

CAST_MEASUREMENTS_SQL = "SELECT object_id, source_file, " + ", ".join(
    f"CAST({c} AS FLOAT) AS {c}" for c in IMAGE_MEASUREMENTS) + " FROM img_raw"

SCAN_CELLS_SQL = """
SELECT * FROM spec_raw WHERE healpix IN (1175, 1703)
"""

SCAN_SUBSURVEY_SQL = """
SELECT r.* FROM spec_raw r
WHERE EXISTS (SELECT 1 FROM survey_configs c
              WHERE c.config_name = 'all' AND c.survey = 'spectra' AND c.pattern IS NOT NULL
                AND regexp_full_match(r.source_file, replace(replace(c.pattern, '.', '\\.'), '*', '[^/]*')))
"""

SCAN_SPLIT_SQL = """
SELECT 'all' AS config_name, 'train' AS split, r.source_file, count(*) AS n_rows FROM spec_raw r
WHERE EXISTS (SELECT 1 FROM survey_configs c
              WHERE c.config_name = 'all' AND c.split = 'train' AND c.pattern IS NOT NULL
                AND regexp_full_match(r.source_file, replace(replace(c.pattern, '.', '\\.'), '*', '[^/]*')))
GROUP BY r.source_file
"""
