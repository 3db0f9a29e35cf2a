"""A refreshed merged dataset against one made anew, and the changes against a comparison of both."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from skyjoin.functions.ids import image_id_text, normalize_spectrum_id
from skyjoin.operators.ingest import latest_rows
from skyjoin.plans.crossmatch import cross_match_spectra_images
from skyjoin.plans.indexing import CELLS_FOLDER
from skyjoin.plans.merged import merged_before, read_merged, refresh_merged_dataset, refreshed_merged_store
from skyjoin.plans.refresh import DEFAULT_CUTOFF
from skyjoin.sources.tables import read_table
from tests.test_refresh import layout_files


def digests(df):
    maps = [c for c, kind in df.dtypes if kind.startswith("map")]
    return sorted(r[0] for r in df.select(F.xxhash64(*[F.map_entries(c) if c in maps else F.col(c) for c in df.columns])).collect())


def sources(spark, folder, table, id_text, before):
    rows = read_table(spark, folder, table).select(id_text("object_id").alias("id"), "source_file", "arrived_at")
    rows = rows.where(F.col("arrived_at") < F.lit(DEFAULT_CUTOFF)) if before else rows
    return {r.id: r.source_file for r in latest_rows(rows, ["id"]).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_refreshed_dataset_equals_one_made_anew(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    first = merged_before(spark, folder, DEFAULT_CUTOFF)
    files = layout_files(first)
    store, changes = refreshed_merged_store(spark, folder)
    whole, found = cross_match_spectra_images(spark, folder), changes.collect()
    assert digests(read_merged(spark, store)) == digests(whole.select(*read_merged(spark, store).columns))

    old = {r.spec_object_id: r.object_id for r in spark.read.parquet(first).select("spec_object_id", "object_id").collect()}
    new = {r.spec_object_id: (r.object_id, r.healpix) for r in whole.select("spec_object_id", "object_id", "healpix").collect()}
    spec, img = (([sources(spark, folder, t, f, before) for before in (True, False)]) for t, f in (("spec_raw", normalize_spectrum_id), ("img_raw", image_id_text)))
    expected = set()
    for s in old.keys() | new.keys():
        a, b = old.get(s), new.get(s, (None,))[0]
        again = a == b and (spec[0][s] != spec[1][s] or img[0][a] != img[1][a])
        change = "added" if a is None else "removed" if b is None else "rematched" if a != b else "replaced" if again else None
        expected |= {(s, change, a, b)} if change else set()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 0

    # Files of the first version stay, and only cells with changes lie elsewhere.
    assert layout_files(first) == files
    after = spark.read.parquet(f"{store}/versions").orderBy(F.desc("version")).first().path
    cells = {r.healpix for r in spark.read.parquet(f"{after}/{CELLS_FOLDER}").where(F.col("folder") == after).collect()}
    assert {new[r.spec_object_id][1] for r in found if r.new_object_id} <= cells and len(cells) <= len(found)


def test_early_and_late_cutoffs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert refresh_merged_dataset(spark, folder, datetime(2030, 1, 1, tzinfo=timezone.utc)).count() == 0
    rows = refresh_merged_dataset(spark, folder, datetime(2020, 1, 1, tzinfo=timezone.utc)).collect()
    assert {r.change for r in rows} == {"added"} and len(rows) == cross_match_spectra_images(spark, folder).count()
