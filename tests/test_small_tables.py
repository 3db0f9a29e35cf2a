"""Jobs on a few hand-built rows, with expected results worked out by hand.

All rows are made up for these tests.  Spectra 1 to 3 lie beside images 11 to
13; spectrum 3 and its image are in different cells.
"""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyjoin.plans import aligned, crossmatch, indexing, matching, surveys
from skyjoin.sources.tables import IMG_RAW_SCHEMA, SCHEMAS, SPEC_RAW_SCHEMA

ARCSEC = 1 / 3600


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema)


def _spectrum(object_id, subsurvey="boss", day=1, samples=2, **values):
    return _row(SPEC_RAW_SCHEMA, **{
        "object_id": object_id, "subsurvey": subsurvey, "healpix": 5, "source_file": f"{subsurvey}/healpix=5/{day}.hdf5",
        "arrived_at": datetime.datetime(2026, 3, day), "spectrum_flux": [1.0, 2.0], "spectrum_ivar": [4.0, 4.0],
        "spectrum_lsf_sigma": [1.0, 1.0], "spectrum_lambda": [5.0, 6.0], "spectrum_mask": [False] * samples,
        "SPECTROFLUX": [1.0, 10.0, 1.0, 1.0, 1.0], "ZWARNING": 4} | values)


def _image(object_id, magnitude):
    planes, mask = [[[1.0]]] * 5, [[[False]]] * 5
    return _row(IMG_RAW_SCHEMA, object_id=object_id, healpix=5, source_file="pdr3_dud_22.5/healpix=5/1.hdf5",
                arrived_at=datetime.datetime(2026, 3, 1), image_band=[b.encode() for b in "GRIZY"], image_array=planes,
                image_ivar=planes, image_mask=mask, image_psf_fwhm=[1.0] * 5, image_scale=[0.2] * 5, i_cmodel_mag=magnitude)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    tables = {
        "spec_raw": [_spectrum("b'1'"), _spectrum("2"), _spectrum("2", "eboss", day=2), _spectrum("3"), _spectrum("4", samples=1)],
        "img_raw": [_image(11, 20.0), _image(12, 23.0), _image(13, None), _image(14, float("nan"))],
        "spec_catalog": [("1", 10.0, 0.0, 7), ("2", 20.0, 0.0, 6), ("3", 30.0, 0.0, 5), ("4", 40.0, 0.0, 5)],
        "img_catalog": [(11, 10.0, 0.5 * ARCSEC, 7), (12, 20.0, 0.5 * ARCSEC, 6), (13, 30.0, 0.5 * ARCSEC, 4), (14, 50.0, 0.0, 4)],
        "phot_catalog": [(21, 10.0, 0.0, 7, 20.0, 19.0, 19.0, 19.0, 0), (22, 20.0, 0.0, 6, 20.0, 19.0, 19.0, 19.0, 0)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _ids(df, column="object_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_assembled_spectra_are_null_when_arrays_disagree(spark, small):
    rows = {r.object_id: r for r in surveys.assemble_spectra(spark, small).collect()}
    assert rows["3"].n_samples == 2 and rows["3"].spectrum.flux == [1.0, 2.0] and rows["3"].valid
    assert rows["4"].spectrum is None and rows["4"].n_samples is None and not rows["4"].valid


def test_filter_drops_faint_null_and_nan_magnitudes(spark, small):
    assert _ids(surveys.filter_rows(spark, small)) == ["11"]


def test_subsurveys_are_joined_without_removing_copies(spark, small):
    assert _ids(surveys.union_subsurveys(spark, small)) == ["1", "2", "2", "3"]


def test_pair_columns_keep_pairs_across_cells(spark, small):
    rows = sorted(matching.pair_columns(spark, small).select("spec_object_id", "img_object_id", "subsurvey").collect())
    assert [tuple(r) for r in rows] == [("1", "11", "boss"), ("2", "12", "eboss"), ("3", "13", "boss")]


def test_payload_is_cut_to_final_matches(spark, small):
    assert _ids(matching.semi_join_payload(spark, small)) == ["1", "2"]


def test_catalog_is_ordered_by_cell_then_id(spark, small):
    rows = matching.cluster_by_cell(spark, small).select("healpix", "object_id").collect()
    assert [tuple(r) for r in rows] == [(6, "2"), (7, "1")]


def test_users_function_maps_either_survey(spark, small):
    def shouted(pdf):
        return pd.DataFrame({"name": pdf["object_id"].astype(str) + "!"})

    for survey, expected in (("spectra", ["2!", "2!", "3!", "4!", "b'1'!"]), ("images", ["11!", "12!", "13!", "14!"])):
        assert _ids(surveys.map_rows(spark, small, shouted, "name string", survey, ["object_id"]), "name") == expected
    quality = {r.object_id: (r.n_good_samples, r.median_snr) for r in surveys.map_rows(spark, small).collect()}
    assert quality["3"] == (2, 3.0) and quality["4"][0] == 0


def test_aligned_filter_and_map_keep_surveys_together(spark, small):
    rows = aligned.aligned_filter(spark, small).collect()
    assert [(r.spectra.object_id, r.images.object_id, r.phot.object_id) for r in rows] == [("1", "11", "21")]
    colours = [r.g_r for r in aligned.aligned_map(spark, small).select("spectra.g_r").collect()]
    assert colours == [pytest.approx(-2.5)] * 2


def test_own_matcher_chooses_the_pairs(spark, small):
    def first_with_last(spec_index, img_index):
        return spec_index.where("object_id = '1'").select(F.col("object_id").alias("spec_object_id")).withColumns(
            {"img_object_id": F.lit("14"), "sep_arcsec": F.lit(0.0)})

    rows = indexing.index_first_cross_match(spark, small, matcher=first_with_last).collect()
    assert [(r.spec_object_id, r.object_id) for r in rows] == [("1", "14")]


def test_index_checks_count_faults_and_refuse_wrong_types(spark):
    rows = [("1", 10.0, 0.0, 5, 0), ("1", 10.0, 0.0, 5, 0), ("2", None, 0.0, 5, 0), ("3", 10.0, 95.0, 5, 0)]
    index = spark.createDataFrame(rows, indexing.INDEX_SCHEMA)
    found = indexing.validate_index(index, "spectra").first()
    assert (found.n_rows, found.null_rows, found.duplicate_ids, found.out_of_range_rows) == (4, 1, 1, 1)
    with pytest.raises(ValueError, match="ra is string"):
        indexing.validate_index(index.withColumn("ra", F.lit("x")), "spectra")


def test_two_stored_surveys_are_matched_by_path_or_table(spark, small, tmp_path):
    surveys.publish_spectra_with_coordinates(spark, small).write.parquet(f"{tmp_path}/spectra")
    images = surveys.publish_images_with_coordinates(spark, small)
    merged = crossmatch.match_published(spark, f"{tmp_path}/spectra", images, ("a", "b"))
    rows = sorted(merged.select("a_object_id", "b_object_id", "a_ZWARNING", "b_i_cmodel_mag", "healpix").collect())
    assert [tuple(r) for r in rows] == [("1", "11", True, 20.0, 7), ("2", "12", True, 23.0, 6)]
    thin = crossmatch.match_published(spark, f"{tmp_path}/spectra", images, ("a", "b"), catalog_only=True)
    assert thin.count() == 2 and len(thin.columns) == 13


def test_a_kept_catalog_follows_its_files(spark, tmp_path):
    folder = str(tmp_path)
    for name, rows in (("spec_raw", [_spectrum("1")]), ("spec_catalog", [("1", 10.0, 0.0, 7), ("2", 20.0, 0.0, 6)])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    assert _ids(crossmatch.thin_spectra(spark, folder)) == ["1"]
    spark.createDataFrame([_spectrum("2")], SPEC_RAW_SCHEMA).write.mode("append").parquet(f"{folder}/spec_raw.parquet")
    assert _ids(crossmatch.thin_spectra(spark, folder)) == ["1", "2"]
