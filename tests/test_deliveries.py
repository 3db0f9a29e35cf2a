"""Delivered files give the same spectra as the raw table that holds their rows."""

import datetime

from pyspark.sql import functions as F

from skyjoin.plans.deliveries import delivered_rows, ingest_delivery_files
from skyjoin.plans.surveys import ingest_spectra_files


def test_delivered_files_equal_the_raw_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    digest = lambda df: sorted(df.select("object_id", F.xxhash64(*df.columns)).collect())
    found = digest(ingest_delivery_files(spark, folder))
    assert found and found == digest(ingest_spectra_files(spark, folder))


def test_unreadable_files_are_listed(spark):
    # Made-up files: one with a bad path, one whose content is no Parquet file.
    when = datetime.datetime(2026, 3, 1)
    rows = [("boss/1.hdf5", when, b""), ("boss/healpix=3/a.hdf5", when, b"broken"), (None, None, None)]
    found = delivered_rows(spark.createDataFrame(rows, "source_file string, arrived_at timestamp, content binary")).collect()
    assert [r.source_file for r in found] == [r[0] for r in rows] and all(r.fault for r in found)
