"""Raw deliveries read from cell-partitioned files equal the rows they were written from.

The .npz files are made by the test from raw table rows.
"""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from skyjoin.sources.files import read_deliveries
from skyjoin.sources.tables import SPEC_RAW_SCHEMA, read_table

COMPARED = ["object_id", "subsurvey", "healpix", "source_file", "spectrum_flux", "spectrum_mask",
            "Z", "VDISP_ERR", "SPECTROFLUX", "ZWARNING"]


def _write_npz(rows, root):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append(r)
    for source_file, group in by_file.items():
        path = os.path.join(root, source_file.replace(".hdf5", ".npz"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        cols = {}
        for c in SPEC_RAW_SCHEMA.fieldNames():
            if c in ("subsurvey", "healpix", "source_file", "arrived_at"):
                continue
            values = np.empty(len(group), dtype=object)
            for i, r in enumerate(group):
                v = r[c]
                values[i] = np.array(v) if isinstance(v, list) else v
            cols[c] = values
        with open(path, "wb") as f:
            np.savez(f, **cols)


def test_npz_deliveries_round_trip(spark, data_dir):
    def open_npz(path):
        with np.load(path.removeprefix("file:"), allow_pickle=True) as f:  # the test wrote these files itself
            return {name: f[name] for name in f.files}

    raw = read_table(spark, f"{data_dir}/odd", "spec_raw").orderBy("source_file", "object_id").limit(60)
    rows = [r.asDict() for r in raw.collect()]
    root = tempfile.mkdtemp(prefix="deliveries-")
    _write_npz(rows, root)
    got = read_deliveries(spark, root, ["*/healpix=*/*.npz"], "spectra", opener=open_npz)
    got = got.withColumn("source_file", F.regexp_replace("source_file", r"\.npz$", ".hdf5"))
    want = spark.createDataFrame(rows, SPEC_RAW_SCHEMA)
    assert got.count() == len(rows)
    assert got.select(*COMPARED).exceptAll(want.select(*COMPARED)).count() == 0
    assert want.select(*COMPARED).exceptAll(got.select(*COMPARED)).count() == 0
