"""Jobs whose results are checked against the other jobs and the published tables."""

import pytest
from pyspark.sql import functions as F

from skyjoin.plans import aligned, crossmatch, indexing, matching, surveys
from skyjoin.plans.published import published_images, published_spectra
from skyjoin.sources.tables import IMAGE_MEASUREMENTS, SPECTRUM_FLOATS, read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_merged_rows_carry_both_payloads(spark, folder):
    merged = crossmatch.cross_match_spectra_images(spark, folder)
    catalog = crossmatch.matched_catalog_spectra_images(spark, folder)
    assert merged.count() == catalog.count() > 0
    spec = published_spectra(spark, folder).alias("s")
    img = published_images(spark, folder).alias("i")
    j = (merged.alias("m").join(spec, F.col("m.spec_object_id") == F.col("s.object_id"))
         .join(img, F.col("m.object_id") == F.col("i.object_id")))
    bad = j.where(
        (F.col("m.ra") != F.col("i.ra")) | (F.col("m.dec") != F.col("i.dec"))
        | (F.col("m.healpix") != F.col("i.healpix")) | (F.col("m.spectrum") != F.col("s.spectrum"))
        | (F.col("m.image") != F.col("i.image")) | ~F.col("m.ZWARNING").eqNullSafe(F.col("s.ZWARNING"))
        | (F.col("m.subsurvey") != F.col("s.subsurvey"))
        | ~F.col("m.spec_values")[SPECTRUM_FLOATS[0]].eqNullSafe(F.col(f"s.{SPECTRUM_FLOATS[0]}"))
        | ~F.col("m.img_values")[IMAGE_MEASUREMENTS[-1]].eqNullSafe(F.col(f"i.{IMAGE_MEASUREMENTS[-1]}")))
    assert j.count() == merged.count() and bad.count() == 0
    sizes = merged.select(F.size("spec_values").alias("a"), F.size("img_values").alias("b")).distinct().collect()
    assert [(r.a, r.b) for r in sizes] == [(24, 50)]


def test_index_first_equals_flagship_away_from_the_radius(spark, folder):
    keys = ["spec_object_id", "object_id", "healpix"]
    first = {tuple(r) for r in indexing.index_first_cross_match(spark, folder).select(*keys).collect()}
    plain = {tuple(r) for r in crossmatch.cross_match_spectra_images(spark, folder).select(*keys).collect()}
    pairs = matching.radius_pairs_spectra_images(spark, folder, 1.3).collect()
    fragile = {r.spec_object_id for r in pairs if abs(r.sep_arcsec - 1.0) <= 0.3}
    assert {k for k in first if k[0] not in fragile} == {k for k in plain if k[0] not in fragile}


def test_aligned_select_and_map_keep_alignment(spark, folder):
    al = aligned.multi_survey_cross_match(spark, folder)
    images = aligned.aligned_select(spark, folder)
    assert images.count() == al.count() > 0
    assert images.columns == published_images(spark, folder).columns
    mapped = aligned.aligned_map(spark, folder)
    row = mapped.first()
    assert "g_r" in row["images"].asDict() and "g_r" in row["phot"].asDict()
    with pytest.raises(ValueError):
        aligned.select_survey(al, "nope")


def test_image_ingest_keeps_valid_latest_deliveries(spark, folder):
    shaped = surveys.ingest_image_files(spark, folder)
    raw = read_table(spark, folder, "img_raw")
    assert shaped.count() == shaped.select("object_id").distinct().count()
    assert shaped.count() <= raw.select("object_id").distinct().count()
    bands = shaped.select(F.size("image.band").alias("n")).distinct().collect()
    assert [r.n for r in bands] == [5]
    dropped = surveys.assemble_images(spark, folder).agg(F.sum("n_bands_dropped")).first()[0]
    assert dropped == raw.where(F.size("image_band") > 5).count()


def test_neighbour_expansion_covers_own_cell(spark, folder):
    out = matching.expand_neighbor_cells(spark, folder)
    per = out.groupBy("object_id").agg(F.count(F.lit(1)).alias("n"),
                                       F.max((F.col("healpix") == F.col("neighbor_healpix")).cast("int")).alias("own"))
    stats = per.agg(F.min("n"), F.max("n"), F.min("own")).first()
    assert stats[0] >= 8 and stats[1] == 9 and stats[2] == 1


def test_unknown_configuration_is_an_error(spark, folder):
    with pytest.raises(ValueError):
        surveys.scan_subsurvey(spark, folder, "nope")
    with pytest.raises(ValueError):
        surveys.scan_split(spark, folder, "empty")


def test_layout_rows_sit_in_their_index_group(spark, folder):
    layouts = indexing.build_layouts(spark, folder, objects_per_group=3)
    for survey in ("spectra", "images"):
        data = spark.read.parquet(layouts[survey]).select("object_id", "healpix", "object_group_id")
        index = indexing.read_index(spark, layouts[survey]).select("object_id", "healpix", "object_group_id")
        assert data.count() == index.count() > 0
        assert data.exceptAll(index).count() == 0
        sizes = index.groupBy("healpix", "object_group_id").count().agg(F.max("count")).first()[0]
        assert sizes <= 3


def test_exact_positions_settle_which_of_two_close_images_is_nearest(spark):
    # Index positions are rounded to single precision, which can swap images this close to each other.
    spectra = spark.createDataFrame([("7", 300.0, 0.0, 5)], "object_id string, ra double, dec double, healpix long")
    images = spark.createDataFrame([("1", 300.00001000, 0.0, 5), ("2", 300.00000900, 0.0, 5)], spectra.schema)
    index = lambda rows: rows.withColumn("ra", F.col("ra").cast("float")).withColumn("dec", F.col("dec").cast("float"))
    candidates = indexing.candidate_pairs(index(spectra), index(images), 1.0)
    assert candidates.count() == 2
    assert [r.img_object_id for r in indexing.settle_pairs(candidates, spectra, images, 1.0).collect()] == ["2"]


def test_index_folder_name_is_a_parameter(spark, folder):
    assert indexing.scan_index(spark, folder, "_thin").count() == indexing.scan_index(spark, folder).count() > 0
