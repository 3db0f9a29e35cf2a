"""Keeping the merged dataset of spectra and images up to date as files arrive.

A delivery is first applied to the layouts of both surveys (see
:mod:`skyjoin.plans.refresh`).  The objects that changed there, and the spectra
near images that came or went, are the only ones whose match can differ.  They
are matched again on thin columns; then the cells in which a merged row really
changed are written anew, and all others keep their files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyjoin.operators.match import radius_pairs
from skyjoin.plans.crossmatch import DEFAULT_RADIUS, MERGED_COLUMNS, SIDE_COLUMNS, id_filter, merge_payloads, nearest_pairs, same_cell
from skyjoin.plans.indexing import layout_rows, layout_schema, matched_partitions_of, read_index, read_partitions
from skyjoin.plans.refresh import (
    CHANGES_FOLDER,
    CHANGES_SCHEMA,
    DEFAULT_CUTOFF,
    current_layout,
    layout_before,
    refreshed_stores,
    switch_layout,
    write_cell_folders,
)
from skyjoin.session import checkpointed, new_run_dir
from skyjoin.sources.kept import kept_dataset, read_or_none
from skyjoin.sources.sinks import read_description, write_dataset
from skyjoin.sources.tables import table_path


def positions_in(spark: SparkSession, layout: str) -> DataFrame:
    """Ids, exact positions and cells of a layout, read without payload."""
    rows = layout_rows(spark, layout, layout_schema(read_description(spark, layout)["schema"]))
    return rows.select("object_id", "ra", "dec", F.col("healpix").cast("long").alias("healpix"))


def matches_of(spectra: DataFrame, images: DataFrame, radius: float) -> DataFrame:
    """(spec_object_id, img_object_id, healpix, sep_arcsec) of each spectrum's nearest image, if both lie in one cell."""
    near = nearest_pairs(spectra.select(*SIDE_COLUMNS), images.select(*SIDE_COLUMNS, F.col("object_id").cast("long").alias("id_num")),
                         radius, "spec_", "img_", "id_num")
    return same_cell(near, "spec_", "img_").select("spec_object_id", "img_object_id", F.col("img_healpix").alias("healpix"), "sep_arcsec")


def merged_rows(spark: SparkSession, layouts: dict[str, str], pairs: DataFrame) -> DataFrame:
    """Merged rows of written ``pairs``, from the partitions that hold their objects."""
    partitions = matched_partitions_of(pairs, read_index(spark, layouts["spectra"]), read_index(spark, layouts["images"]))

    def side(survey: str) -> DataFrame:
        schema = layout_schema(read_description(spark, layouts[survey])["schema"])
        rows = read_partitions(spark, layouts[survey], schema, partitions.where(F.col("survey") == survey))
        return rows.withColumn("healpix", F.col("healpix").cast("long"))

    return merge_payloads(pairs, side("spectra"), side("images")).select(*MERGED_COLUMNS)


def write_merged(rows: DataFrame, path: str, radius: float) -> None:
    write_dataset(rows, path, partition_by=("healpix",), description=f"Each spectrum with its nearest image within {radius} arcsec in the same cell.")


def read_merged(spark: SparkSession, store: str) -> DataFrame:
    """The current version of the merged dataset kept in ``store``."""
    path = current_layout(spark, store)
    stored = read_description(spark, path)["schema"]
    schema = T.StructType([f for f in stored.fields if f.name != "healpix"] + [T.StructField("healpix", T.IntegerType())])
    return layout_rows(spark, path, schema).withColumn("healpix", F.col("healpix").cast("long")).select(*MERGED_COLUMNS)


def merged_before(spark: SparkSession, folder: str, cutoff: datetime, radius: float = DEFAULT_RADIUS) -> str:
    """The merged dataset of what had arrived before ``cutoff``, by cell, written on first use."""
    def write(path: str) -> None:
        layouts = {survey: layout_before(spark, folder, survey, cutoff) for survey in ("spectra", "images")}
        pairs = checkpointed(matches_of(positions_in(spark, layouts["spectra"]), positions_in(spark, layouts["images"]), radius))
        write_merged(merged_rows(spark, layouts, pairs), path, radius)

    name = f"merged-{radius}-before-{cutoff.astimezone(timezone.utc):%Y%m%dT%H%M%S}"
    return kept_dataset(spark, name, [table_path(folder, t) for t in ("spec_raw", "spec_catalog", "img_raw", "img_catalog")], write)


def refresh_merged(spark: SparkSession, store: str, old: dict[str, str], new: dict[str, str], radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Bring the merged dataset in ``store`` from the layouts ``old`` to their refreshed versions ``new``.

    Returns (spec_object_id, change, old_object_id, new_object_id) of the
    spectra whose merged row changed: 'added', 'removed', 'rematched' (to
    another image), or 'replaced' (same image, one of the two delivered anew).
    """
    def changed(survey: str) -> DataFrame:
        found = read_or_none(spark, f"{new[survey]}/{CHANGES_FOLDER}", CHANGES_SCHEMA) if new[survey] != old[survey] else None
        return (spark.createDataFrame([], CHANGES_SCHEMA) if found is None else found).select("object_id", "change")

    new_spectra, new_images = positions_in(spark, new["spectra"]), positions_in(spark, new["images"])
    changed_spectra, changed_images = changed("spectra"), changed("images")
    before = read_merged(spark, store).select("spec_object_id", F.col("object_id").alias("old_object_id"), F.col("healpix").alias("old_cell"))

    # Spectra whose match can differ: delivered themselves, near an image that came or went, or matched to one delivered anew.
    def at(rows: DataFrame, change: str) -> DataFrame:
        return rows.join(id_filter(changed_images.where(F.col("change") == change).select("object_id")), "object_id", "left_semi").select("ra", "dec")

    moved = at(new_images, "added").unionByName(at(positions_in(spark, old["images"]), "removed"))
    near = radius_pairs(moved, new_spectra, radius).select(F.col("right_object_id").alias("spec_object_id"))
    matched = before.join(id_filter(changed_images.select(F.col("object_id").alias("old_object_id"))), "old_object_id", "left_semi").select("spec_object_id")
    open_ids = checkpointed(changed_spectra.select(F.col("object_id").alias("spec_object_id")).unionByName(near).unionByName(matched).distinct())

    spectra = new_spectra.join(id_filter(open_ids.select(F.col("spec_object_id").alias("object_id"))), "object_id", "left_semi")
    pairs = matches_of(spectra, new_images, radius)
    rows = before.join(id_filter(open_ids), "spec_object_id", "left_semi").join(pairs, "spec_object_id", "full_outer")
    for key, changes, name in (("spec_object_id", changed_spectra, "spec_change"), ("img_object_id", changed_images, "img_change")):
        rows = rows.join(changes.select(F.col("object_id").alias(key), F.col("change").alias(name)), key, "left")
    change = (F.when(F.col("old_object_id").isNull(), "added").when(F.col("img_object_id").isNull(), "removed")
              .when(F.col("old_object_id") != F.col("img_object_id"), "rematched")
              .when(F.col("spec_change").isNotNull() | F.col("img_change").isNotNull(), "replaced"))
    changes = checkpointed(rows.select("spec_object_id", "img_object_id", "sep_arcsec", "old_object_id", F.coalesce("old_cell", "healpix").alias("cell"),
                                       change.alias("change")).where("change is not null"))

    cells = [r["cell"] for r in changes.select("cell").distinct().collect()]  # at most the cells of the sky
    if cells:
        path, current = f"{new_run_dir(spark, 'merged')}/data", current_layout(spark, store)
        stay = read_merged(spark, store).where(F.col("healpix").isin(cells)).join(id_filter(changes.select("spec_object_id")), "spec_object_id", "left_anti")
        come = merged_rows(spark, new, changes.where("img_object_id is not null"))
        write_merged(stay.unionByName(come).select(*MERGED_COLUMNS), path, radius)
        every = before.select(F.col("old_cell").alias("healpix")).unionByName(changes.select(F.col("cell").alias("healpix")))
        write_cell_folders(spark, current, path, every.select(F.col("healpix").cast("int").alias("healpix")).distinct(), cells)
        switch_layout(spark, store, path)
    return changes.select("spec_object_id", "change", "old_object_id", F.col("img_object_id").alias("new_object_id"))


def refreshed_merged_store(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF, radius: float = DEFAULT_RADIUS) -> tuple[str, DataFrame]:
    """A store whose merged dataset was built before ``cutoff`` and then refreshed, and the matches that changed."""
    store = f"{new_run_dir(spark, 'refresh_merged_dataset')}/merged"
    switch_layout(spark, store, merged_before(spark, folder, cutoff, radius))
    old = {survey: layout_before(spark, folder, survey, cutoff) for survey in ("spectra", "images")}
    new = {survey: current_layout(spark, refreshed) for survey, (refreshed, _) in refreshed_stores(spark, folder, cutoff).items()}
    return store, refresh_merged(spark, store, old, new, radius)


def refresh_merged_dataset(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Apply the files that arrived since ``cutoff`` to the stored merged dataset; returns the matches that changed."""
    return refreshed_merged_store(spark, folder, cutoff, radius)[1]
