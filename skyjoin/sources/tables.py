"""Declared schemas of the survey tables and readers that use them.

Raw survey files are always read with a declared schema: schema inference
would have to open files, and a file with a missing or re-typed column must
not silently change the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Image bands carried as measurement prefixes, in stored order.
IMAGE_BANDS = ["g", "r", "i", "z", "y"]
# Per-band measurement suffixes of the imaging survey, in stored order.
IMAGE_MEASUREMENT_SUFFIXES = [
    "extendedness_value", "cmodel_mag", "cmodel_magerr",
    "sdssshape_psf_shape11", "sdssshape_psf_shape22", "sdssshape_psf_shape12",
    "sdssshape_shape11", "sdssshape_shape22", "sdssshape_shape12",
]


def image_measurement_columns() -> list[str]:
    """The 50 per-band catalog measurements: extinction a_<b>, then the nine <b>_ values."""
    cols = []
    for b in IMAGE_BANDS:
        cols.append(f"a_{b}")
        cols.extend(f"{b}_{s}" for s in IMAGE_MEASUREMENT_SUFFIXES)
    return cols


IMAGE_MEASUREMENTS = image_measurement_columns()

# Spectroscopic scalar measurements and five-band flux vectors (bands u, g, r, i, z).
SPECTRUM_SCALARS = ["VDISP", "VDISP_ERR", "Z", "Z_ERR"]
SPECTRUM_FLUX_VECTORS = ["SPECTROFLUX", "SPECTROFLUX_IVAR", "SPECTROSYNFLUX", "SPECTROSYNFLUX_IVAR"]
SPECTRUM_BAND_SUFFIXES = ["U", "G", "R", "I", "Z"]
SPECTRUM_BAND_COLUMNS = [f"{v}_{b}" for v in SPECTRUM_FLUX_VECTORS for b in SPECTRUM_BAND_SUFFIXES]
SPECTRUM_FLOATS = SPECTRUM_SCALARS + SPECTRUM_BAND_COLUMNS

# Raw per-sample spectrum arrays and the field each becomes in the nested spectrum.
SPECTRUM_ARRAYS = {
    "spectrum_flux": "flux",
    "spectrum_ivar": "ivar",
    "spectrum_lsf_sigma": "lsf_sigma",
    "spectrum_lambda": "lambda",
    "spectrum_mask": "mask",
}
# Raw per-band image lists and the field each becomes in the nested image.
IMAGE_LISTS = {
    "image_band": "band",
    "image_array": "flux",
    "image_ivar": "ivar",
    "image_mask": "mask",
    "image_psf_fwhm": "psf_fwhm",
    "image_scale": "scale",
}

_F = T.FloatType()
_D = T.DoubleType()
_PLANES_F = T.ArrayType(T.ArrayType(T.ArrayType(_F)))
_PLANES_B = T.ArrayType(T.ArrayType(T.ArrayType(T.BooleanType())))

SPEC_RAW_SCHEMA = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("subsurvey", T.StringType()),
    T.StructField("healpix", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("spectrum_flux", T.ArrayType(_F)),
    T.StructField("spectrum_ivar", T.ArrayType(_F)),
    T.StructField("spectrum_lsf_sigma", T.ArrayType(_F)),
    T.StructField("spectrum_lambda", T.ArrayType(_F)),
    T.StructField("spectrum_mask", T.ArrayType(T.BooleanType())),
    *[T.StructField(c, _D) for c in SPECTRUM_SCALARS],
    *[T.StructField(c, T.ArrayType(_D)) for c in SPECTRUM_FLUX_VECTORS],
    T.StructField("ZWARNING", T.LongType()),
])

IMG_RAW_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("healpix", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("image_band", T.ArrayType(T.BinaryType())),
    T.StructField("image_array", _PLANES_F),
    T.StructField("image_ivar", _PLANES_F),
    T.StructField("image_mask", _PLANES_B),
    T.StructField("image_psf_fwhm", T.ArrayType(_F)),
    T.StructField("image_scale", T.ArrayType(_F)),
    *[T.StructField(c, _D) for c in IMAGE_MEASUREMENTS],
])

SPEC_CATALOG_SCHEMA = T.StructType([
    T.StructField("object_id", T.StringType()),
    T.StructField("ra", _D),
    T.StructField("dec", _D),
    T.StructField("healpix", T.LongType()),
])

IMG_CATALOG_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("ra", _D),
    T.StructField("dec", _D),
    T.StructField("healpix", T.LongType()),
])

PHOT_CATALOG_SCHEMA = T.StructType([
    T.StructField("object_id", T.LongType()),
    T.StructField("ra", _D),
    T.StructField("dec", _D),
    T.StructField("healpix", T.LongType()),
    *[T.StructField(f"mag_{b}", _F) for b in ("g", "r", "i", "z")],
    T.StructField("flags", T.IntegerType()),
])

ID_REQUESTS_SCHEMA = T.StructType([
    T.StructField("ordinal", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("survey", T.StringType()),
    T.StructField("object_id", T.StringType()),
])

SURVEY_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_name", T.StringType()),
    T.StructField("survey", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

SCHEMAS = {
    "spec_raw": SPEC_RAW_SCHEMA,
    "img_raw": IMG_RAW_SCHEMA,
    "spec_catalog": SPEC_CATALOG_SCHEMA,
    "img_catalog": IMG_CATALOG_SCHEMA,
    "phot_catalog": PHOT_CATALOG_SCHEMA,
    "id_requests": ID_REQUESTS_SCHEMA,
    "survey_configs": SURVEY_CONFIGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the survey tables from ``folder`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
