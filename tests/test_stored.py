"""Jobs on stored surveys: the same rows as without storing them, read from no more than is needed."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyjoin.plans import indexing
from skyjoin.plans.matching import PHOT_NEAREST_SQL_TEMPLATE
from skyjoin.plans.published import PUBLISHED_SURVEYS_SQL
from skyjoin.sources.tables import read_table

NEAREST = PUBLISHED_SURVEYS_SQL + PHOT_NEAREST_SQL_TEMPLATE.replace("LEFT_SIDE", "spec_pub").replace("PREFIX", "spec")
MERGED_SQL = NEAREST + """
SELECT n.spec_object_id AS spectra_object_id, p.object_id, p.ra, p.dec, p.healpix, n.sep_arcsec, s.subsurvey, p.mag_g, p.mag_z, p.flags
FROM nearest n JOIN spec_pub s ON s.object_id = n.spec_object_id JOIN phot_catalog p ON p.object_id = n.phot_object_id
WHERE n.spec_healpix = n.phot_healpix
"""
# The nearest image of each photometric object: the brute-force pairs from the other side.
CUTOUTS_SQL = PUBLISHED_SURVEYS_SQL + PHOT_NEAREST_SQL_TEMPLATE.replace("LEFT_SIDE", "img_pub").replace("PREFIX", "img").replace(
    "PARTITION BY img_object_id ORDER BY sep_arcsec, phot_object_id", "PARTITION BY phot_object_id ORDER BY sep_arcsec, CAST(img_object_id AS BIGINT)") + """
SELECT phot_object_id AS target_id, img_object_id AS object_id, img_ra AS ra, img_dec AS dec, img_healpix AS healpix, sep_arcsec FROM nearest
"""


def test_tasks_that_write_a_layout_hold_few_objects_however_well_they_compress(spark, tmp_path):
    objects = spark.range(40_000).select(F.col("id").cast("string").alias("object_id"), (F.col("id") % 360).cast("double").alias("ra"), F.lit(0.0).alias("dec"),
                                         (F.col("id") % 200).alias("healpix"), F.array_repeat(F.lit(0.0), 500).alias("payload"))
    layout = indexing.write_layout(spark, objects, indexing.index_rows(objects), str(tmp_path / "layout"), "Made up.")
    written = spark.read.parquet(layout).groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count()
    assert written.agg(F.sum("count"), F.count("*") >= 30, F.max("count") <= 3_000).first() == (40_000, True, True)
