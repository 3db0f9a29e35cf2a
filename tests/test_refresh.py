"""Refreshed layouts against layouts built anew."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from skyjoin.plans import indexing
from skyjoin.plans.refresh import DEFAULT_CUTOFF, current_layout, layout_before, refresh_survey_layouts, refreshed_stores
from skyjoin.sources.sinks import read_description


def layout_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(path.removeprefix("file:"))
            for f in files if f.endswith(".parquet") and "/_" not in d}


def rows_of(spark, layout):
    schema = indexing.layout_schema(read_description(spark, layout)["schema"])
    return indexing.layout_rows(spark, layout, schema)


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    """Files of the layouts before, then the refreshed stores."""
    folder = f"{data_dir}/sf0.01"
    files = {s: layout_files(layout_before(spark, folder, s, DEFAULT_CUTOFF)) for s in ("spectra", "images")}
    return files, refreshed_stores(spark, folder)


def assert_equal_to_new_layouts(spark, stores, whole):
    for survey, (store, _) in stores.items():
        for read in (indexing.read_index, rows_of):
            new, full = read(spark, current_layout(spark, store)), read(spark, whole[survey])
            digest = lambda df: df.select(F.xxhash64(*sorted(full.columns)).alias("row")).groupBy("row").count()
            assert new.count() == full.count() > 0 and digest(new).exceptAll(digest(full)).isEmpty()


def test_a_refreshed_layout_equals_one_built_anew(spark, data_dir, refreshed):
    assert_equal_to_new_layouts(spark, refreshed[1], indexing.build_layouts(spark, f"{data_dir}/sf0.01"))


def test_groups_are_numbered_anew_in_changed_cells(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert_equal_to_new_layouts(spark, refreshed_stores(spark, folder, objects_per_group=5), indexing.build_layouts(spark, folder, 5))


def test_unchanged_cells_keep_their_files(spark, refreshed):
    for survey, (store, changes) in refreshed[1].items():
        before, after = [r.path for r in spark.read.parquet(f"{store}/versions").orderBy("version").collect()]
        assert layout_files(before) == refreshed[0][survey]
        cells = {r.healpix: r.folder for r in spark.read.parquet(f"{after}/{indexing.CELLS_FOLDER}").collect()}
        rewritten = {c for c, folder in cells.items() if folder == after}
        assert rewritten == {r.healpix for r in changes.where("n_objects > 0").collect()} and set(cells.values()) == {before, after}
        assert {f.split("/")[-3] for f in layout_files(after)} == {f"healpix={c}" for c in rewritten}


def test_refreshed_layouts_can_be_matched(spark, data_dir, refreshed):
    folder = f"{data_dir}/sf0.01"
    layouts = {survey: current_layout(spark, store) for survey, (store, _) in refreshed[1].items()}
    ids = lambda df: sorted(map(tuple, df.select("spec_object_id", "object_id").collect()))
    assert ids(indexing.cross_match_layouts(spark, layouts)) == ids(indexing.index_first_cross_match(spark, folder))


def test_early_and_late_cutoffs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert refresh_survey_layouts(spark, folder, datetime(2030, 1, 1, tzinfo=timezone.utc)).count() == 0
    rows = refresh_survey_layouts(spark, folder, datetime(2020, 1, 1, tzinfo=timezone.utc)).collect()
    assert all(r.n_added == r.n_objects and r.n_removed == r.n_replaced == 0 for r in rows)
    assert sum(r.n_added for r in rows) == indexing.index_surveys(spark, folder).count()
