"""Keeping stored survey layouts up to date as files arrive.

A new version of a layout holds only the cells that changed and says where the
others lie, so their files stay as they are.  The data is written first, then
the index, and a note of the version last: readers go on with the old version,
whose files are never touched, until the new one is complete.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.operators.ingest import SHAPED_IMAGE_COLUMNS, SHAPED_SPECTRA_COLUMNS, latest_images, latest_rows, latest_spectra
from skyjoin.operators.publish import published
from skyjoin.functions.ids import image_id_text, normalize_spectrum_id
from skyjoin.plans.crossmatch import id_filter
from skyjoin.plans.indexing import (
    CELLS_FOLDER,
    CELLS_SCHEMA,
    DEFAULT_OBJECTS_PER_GROUP,
    GROUP_COLUMN,
    INDEX_COLUMNS,
    INDEX_FOLDER,
    checked_index,
    index_rows,
    layout_rows,
    layout_schema,
    read_index,
    with_groups,
    write_cells,
    write_layout,
)
from skyjoin.plans.published import images_with_catalog, spectra_with_catalog
from skyjoin.session import checkpointed, new_run_dir
from skyjoin.sources.kept import kept_dataset, read_or_none
from skyjoin.sources.sinks import read_description
from skyjoin.sources.tables import read_table, table_path

DEFAULT_CUTOFF = datetime(2026, 8, 1, tzinfo=timezone.utc)
VERSIONS_SCHEMA = "version long, path string"
# In a refreshed layout: the objects that the refresh added, removed or replaced.
CHANGES_FOLDER = "_changes"
CHANGES_SCHEMA = "object_id string, healpix long, change string"

# Per survey: raw table, catalog, latest deliveries, catalog join, shaped columns, id as text.
SURVEYS = {
    "spectra": ("spec_raw", "spec_catalog", latest_spectra, spectra_with_catalog, SHAPED_SPECTRA_COLUMNS, normalize_spectrum_id),
    "images": ("img_raw", "img_catalog", latest_images, images_with_catalog, SHAPED_IMAGE_COLUMNS, image_id_text),
}


def current_layout(spark: SparkSession, store: str) -> str:
    """Folder of the newest complete version of the layout kept in ``store``."""
    versions = read_or_none(spark, f"{store}/versions", VERSIONS_SCHEMA)
    path = None if versions is None else versions.agg(F.max_by("path", "version")).first()[0]
    if path is None:
        raise ValueError(f"no layout in {store}")
    return path


def switch_layout(spark: SparkSession, store: str, path: str) -> None:
    """Make ``path`` the version that readers of ``store`` get from now on."""
    versions = read_or_none(spark, f"{store}/versions", VERSIONS_SCHEMA)
    last = None if versions is None else versions.agg(F.max("version")).first()[0]
    note = spark.range(1).select(F.lit((last or 0) + 1).cast("long").alias("version"), F.lit(path).alias("path"))
    note.coalesce(1).write.mode("append").parquet(f"{store}/versions")


def write_cell_folders(spark: SparkSession, old: str, new: str, cells: DataFrame, changed_cells: list[int]) -> None:
    """Note in the version ``new`` where each of ``cells`` (healpix) lies: there if it changed, else where ``old`` has it."""
    folders = read_or_none(spark, f"{old}/{CELLS_FOLDER}", CELLS_SCHEMA)
    cells = cells.withColumn("folder", F.lit(old)) if folders is None else cells.join(folders, "healpix", "left")
    cells = cells.withColumn("folder", F.when(F.col("healpix").isin(changed_cells), F.lit(new)).otherwise(F.col("folder")))
    cells.coalesce(1).write.parquet(f"{new}/{CELLS_FOLDER}")


def published_deliveries(spark: SparkSession, folder: str, survey: str, raw: DataFrame) -> DataFrame:
    """Published rows that the raw rows ``raw`` give by themselves, with the file each comes from."""
    _, _, latest, with_catalog, columns, _ = SURVEYS[survey]
    return published(with_catalog(spark, folder, latest(raw)), [*columns, "source_file"])


def object_changes(fresh: DataFrame, delivered: DataFrame, earlier: DataFrame, index: DataFrame) -> DataFrame:
    """(object_id, healpix, change) of the objects that a delivery adds, removes or replaces.

    ``fresh`` are the published rows of the delivery, ``delivered`` all its
    (object_id), ``earlier`` (object_id, earlier_file) of those delivered
    before, and ``index`` that of the layout.  An object whose newest delivery
    cannot be published is removed; one that comes again from the same file is
    the same as before.
    """
    before = index.join(delivered, "object_id", "left_semi").select("object_id", F.col("healpix").cast("long").alias("old_cell"))
    now = fresh.select("object_id", F.col("healpix").alias("new_cell"), "source_file")
    rows = before.join(now, "object_id", "full_outer").join(earlier, "object_id", "left")
    change = (F.when(F.col("old_cell").isNull(), "added").when(F.col("new_cell").isNull(), "removed")
              .when(~F.col("source_file").eqNullSafe(F.col("earlier_file")), "replaced"))
    return rows.select("object_id", F.coalesce("new_cell", "old_cell").alias("healpix"), change.alias("change")).where("change is not null")


def refresh_layout(spark: SparkSession, store: str, survey: str, fresh: DataFrame, delivered: DataFrame, earlier: DataFrame,
                   objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP) -> DataFrame:
    """Bring the layout in ``store`` up to date with a delivery (see :func:`object_changes`).

    Returns (healpix, n_added, n_removed, n_replaced, n_objects) for each cell
    that changed.  Only these cells are read and written.
    """
    old = current_layout(spark, store)
    old_index = read_index(spark, old)
    changes = checkpointed(object_changes(fresh, delivered, earlier, old_index))
    changed_cells = [r["healpix"] for r in changes.select("healpix").distinct().collect()]  # at most the cells of the sky
    in_changed = F.col("healpix").isin(changed_cells)

    new_ids, gone_ids = id_filter(changes.where("change <> 'removed'").select("object_id")), id_filter(changes.select("object_id"))
    thin = ["object_id", "ra", "dec", "healpix"]
    stay = old_index.where(in_changed).join(gone_ids, "object_id", "left_anti").select(*thin)
    come = fresh.join(new_ids, "object_id", "left_semi")
    # Positions of an index are single precision, whether they stay or come.
    changed_index = checkpointed(index_rows(stay.unionByName(come.select(*[F.col(c).cast(stay.schema[c].dataType).alias(c) for c in thin])), objects_per_group))
    index = checked_index(old_index.where(~in_changed).select(*INDEX_COLUMNS).unionByName(changed_index), survey)

    if changed_cells:
        path = f"{new_run_dir(spark, f'{survey}_layout')}/data"
        stored = layout_schema(read_description(spark, old)["schema"])
        kept = layout_rows(spark, old, stored).where(in_changed).join(gone_ids, "object_id", "left_anti").drop(GROUP_COLUMN)
        rows = kept.withColumn("healpix", F.col("healpix").cast("long")).unionByName(come.drop("source_file"))
        write_cells(with_groups(spark, rows, changed_index), changed_index.count(), path,
                    f"Cells of the published {survey} layout that a delivery changed; {CELLS_FOLDER} names the folders of all.")
        index.write.parquet(f"{path}/{INDEX_FOLDER}")
        changes.write.parquet(f"{path}/{CHANGES_FOLDER}")
        write_cell_folders(spark, old, path, index.select("healpix").distinct(), changed_cells)
        switch_layout(spark, store, path)

    objects = changed_index.groupBy(F.col("healpix").cast("long").alias("healpix")).agg(F.count("*").alias("n_objects"))
    counts = changes.groupBy("healpix").agg(*[F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("added", "removed", "replaced")])
    return counts.join(objects, "healpix", "left").withColumn("n_objects", F.coalesce("n_objects", F.lit(0)).cast("long"))


def layout_before(spark: SparkSession, folder: str, survey: str, cutoff: datetime, objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP) -> str:
    """The layout of what had arrived before ``cutoff``, written on first use."""
    table, catalog, *_ = SURVEYS[survey]

    def write(path: str) -> None:
        raw = read_table(spark, folder, table)
        rows = published_deliveries(spark, folder, survey, raw.where(~_arrived_since(cutoff))).drop("source_file")
        index = checked_index(index_rows(rows, objects_per_group), survey)
        write_layout(spark, rows, index, path, f"Published {survey} that had arrived before {cutoff}, by cell and object group.")

    name = f"{survey}_layout-{objects_per_group}-before-{cutoff.astimezone(timezone.utc):%Y%m%dT%H%M%S}"
    return kept_dataset(spark, name, [table_path(folder, t) for t in (table, catalog)], write)


def _arrived_since(cutoff: datetime) -> F.Column:
    return F.coalesce(F.col("arrived_at") >= F.lit(cutoff), F.lit(False))


def refreshed_stores(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF,
                     objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP) -> dict[str, tuple[str, DataFrame]]:
    """Per survey, a store whose layout was built before ``cutoff`` and then refreshed, and the changes by cell."""
    run, found = new_run_dir(spark, "refresh_survey_layouts"), {}
    for survey, (table, _, _, _, _, id_text) in SURVEYS.items():
        store = f"{run}/{survey}"
        switch_layout(spark, store, layout_before(spark, folder, survey, cutoff, objects_per_group))
        raw = read_table(spark, folder, table)
        since = raw.where(_arrived_since(cutoff))
        delivered = checkpointed(since.select(id_text("object_id").alias("object_id")).distinct())
        earlier = raw.where(~_arrived_since(cutoff)).select(id_text("object_id").alias("object_id"), "source_file", "arrived_at")
        earlier = latest_rows(earlier.join(id_filter(delivered), "object_id", "left_semi"), ["object_id"])
        earlier = earlier.select("object_id", F.col("source_file").alias("earlier_file"))
        fresh = published_deliveries(spark, folder, survey, since)
        found[survey] = store, refresh_layout(spark, store, survey, fresh, delivered, earlier, objects_per_group)
    return found


def refresh_survey_layouts(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Apply the files that arrived since ``cutoff`` to the stored layouts of both surveys.

    Returns one row per survey and cell that changed, with the objects added,
    removed and replaced, and how many it holds now.
    """
    out = None
    for survey, (_, changes) in refreshed_stores(spark, folder, cutoff).items():
        part = changes.select(F.lit(survey).alias("survey"), "healpix", "n_added", "n_removed", "n_replaced", "n_objects")
        out = part if out is None else out.unionByName(part)
    return out
