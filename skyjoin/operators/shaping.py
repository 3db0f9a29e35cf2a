"""Row-level shaping of raw survey rows into the published column layout.

Each function here is a projection over the raw table: nesting per-sample
spectrum arrays, nesting per-band image lists, spreading five-band flux
vectors, collapsing warning flags and casting measurements to float32.  They
never change row counts, so they can run before or after de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyjoin.functions.ids import image_id_text, normalize_spectrum_id
from skyjoin.sources.tables import (
    IMAGE_LISTS,
    IMAGE_MEASUREMENTS,
    SPECTRUM_ARRAYS,
    SPECTRUM_BAND_SUFFIXES,
    SPECTRUM_FLUX_VECTORS,
    SPECTRUM_SCALARS,
)

N_IMAGE_BANDS = 5
PLANE_LISTS = ("image_array", "image_ivar", "image_mask")


# ---------------------------------------------------------------------------
# Spectra
# ---------------------------------------------------------------------------

def spectrum_arrays_valid() -> Column:
    """True when all five per-sample arrays are present and equally long."""
    cols = [F.col(c) for c in SPECTRUM_ARRAYS]
    present = F.lit(True)
    for c in cols:
        present = present & c.isNotNull()
    same = F.lit(True)
    for c in cols[1:]:
        same = same & (F.size(c) == F.size(cols[0]))
    return F.coalesce(present & same, F.lit(False))


def nested_spectrum() -> Column:
    """The five per-sample arrays as one struct, values unchanged."""
    return F.struct(*[F.col(raw).alias(name) for raw, name in SPECTRUM_ARRAYS.items()])


def band_flux_columns() -> list[Column]:
    """Elements 1 to 5 of each flux vector as float columns <vector>_<band>; missing gives null."""
    out = []
    for vec in SPECTRUM_FLUX_VECTORS:
        for i, band in enumerate(SPECTRUM_BAND_SUFFIXES, start=1):
            out.append(F.try_element_at(F.col(vec), F.lit(i)).cast("float").alias(f"{vec}_{band}"))
    return out


def warning_flag() -> Column:
    """ZWARNING bit flags collapsed to true when non-zero (null stays null)."""
    return (F.col("ZWARNING") != 0).alias("ZWARNING")


def assemble_spectra(raw: DataFrame) -> DataFrame:
    """One row per raw row: the nested spectrum when its arrays agree, else nulls."""
    valid = spectrum_arrays_valid()
    return raw.select(
        "object_id", "source_file",
        F.when(valid, nested_spectrum()).alias("spectrum"),
        F.when(valid, F.size("spectrum_flux")).alias("n_samples"),
        valid.alias("valid"),
    )


def unpack_band_fluxes(raw: DataFrame) -> DataFrame:
    return raw.select("object_id", "source_file", *band_flux_columns())


def flags_to_boolean(raw: DataFrame) -> DataFrame:
    return raw.select("object_id", "source_file", warning_flag())


def shaped_spectrum_rows(raw: DataFrame) -> DataFrame:
    """Every raw spectrum row in the shaped layout, with its delivery key and validity.

    Columns: object_id (normalised), raw_id, source_file, arrived_at, valid,
    then the shaped columns.  No rows are removed.
    """
    return raw.select(
        normalize_spectrum_id("object_id").alias("object_id"),
        F.col("object_id").alias("raw_id"),
        "source_file", "arrived_at",
        spectrum_arrays_valid().alias("valid"),
        nested_spectrum().alias("spectrum"),
        *[F.col(c).cast("float").alias(c) for c in SPECTRUM_SCALARS],
        *band_flux_columns(),
        warning_flag(),
        "subsurvey", "healpix",
    )


# ---------------------------------------------------------------------------
# Images
# ---------------------------------------------------------------------------

def band_name(b: Column) -> Column:
    """UTF-8 text of one raw band name."""
    return b.cast("string")


def nested_image() -> Column:
    """First five entries of each per-band list as one struct; band names decoded."""
    fields = []
    for raw, name in IMAGE_LISTS.items():
        first = F.slice(F.col(raw), 1, N_IMAGE_BANDS)
        if raw == "image_band":
            first = F.transform(first, band_name)
        fields.append(first.alias(name))
    return F.struct(*fields)


def image_lists_valid() -> Column:
    """True when every per-band list has at least five entries and the first five
    planes of the flux, inverse-variance and mask lists are all squares of one size."""
    ok = F.lit(True)
    for raw in IMAGE_LISTS:
        ok = ok & F.col(raw).isNotNull() & (F.size(F.col(raw)) >= N_IMAGE_BANDS)
    side = F.size(F.element_at(F.col("image_array"), 1))
    for raw in PLANE_LISTS:
        planes = F.slice(F.col(raw), 1, N_IMAGE_BANDS)
        ok = ok & F.forall(
            planes,
            lambda p: p.isNotNull() & (F.size(p) == side)
            & F.forall(p, lambda r: r.isNotNull() & (F.size(r) == side)),
        )
    return F.coalesce(ok, F.lit(False))


def measurement_columns() -> list[Column]:
    """The 50 imaging measurements rounded to float32, names kept exactly."""
    return [F.col(c).cast("float").alias(c) for c in IMAGE_MEASUREMENTS]


def assemble_images(raw: DataFrame) -> DataFrame:
    """One row per raw row: the nested first five bands and how many bands were dropped."""
    return raw.select(
        "object_id", "source_file",
        nested_image().alias("image"),
        F.greatest(F.lit(0), F.size("image_band") - N_IMAGE_BANDS).alias("n_bands_dropped"),
    )


def cast_measurements(raw: DataFrame) -> DataFrame:
    return raw.select("object_id", "source_file", *measurement_columns())


def stringify_ids(raw: DataFrame) -> DataFrame:
    return raw.select(image_id_text("object_id").alias("object_id"), "source_file")


def shaped_image_rows(raw: DataFrame) -> DataFrame:
    """Every raw image row in the shaped layout, with its integer key, delivery key and validity."""
    return raw.select(
        F.col("object_id").alias("id_num"),
        image_id_text("object_id").alias("object_id"),
        "source_file", "arrived_at",
        image_lists_valid().alias("valid"),
        nested_image().alias("image"),
        *measurement_columns(),
        "healpix",
    )
