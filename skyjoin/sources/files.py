"""Raw survey deliveries read straight from cell-partitioned files.

Deliveries arrive as ``<subsurvey>/healpix=<N>/<name>.hdf5`` files holding one
array per column, one entry per object.  Spark lists the files (the
``binaryFile`` source, reading only paths and modification times), and each
task opens its files and emits their rows in the raw table layout, so files
are read in parallel and no file passes through the driver.

Openers map a path to ``{column: per-object values}``.  HDF5 needs ``h5py``
on the executors and is imported only when used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyjoin.sources.configs import matches_any_glob
from skyjoin.sources.tables import IMG_RAW_SCHEMA, SPEC_RAW_SCHEMA

Opener = Callable[[str], Mapping[str, Sequence]]
SCHEMAS = {"spectra": SPEC_RAW_SCHEMA, "images": IMG_RAW_SCHEMA}
CELL_FOLDER = re.compile(r"healpix=(\d+)")


def open_hdf5(path: str) -> dict:
    """Columns of an HDF5 delivery (needs h5py on the executors)."""
    import h5py
    with h5py.File(path.removeprefix("file:"), "r") as f:
        return {name: f[name][()] for name in f.keys()}


def _to_value(v):
    if isinstance(v, np.ndarray):
        return [_to_value(x) for x in v] if v.dtype == object or v.ndim > 1 else v.tolist()
    if isinstance(v, np.generic):
        return v.item()
    return v


def _text(v) -> str:
    """Id text as the raw table carries it: bytes keep their b'...' form."""
    if isinstance(v, np.generic):
        v = v.item()
    return str(v)


def list_deliveries(spark: SparkSession, root: str, globs: Sequence[str]) -> DataFrame:
    """(path, source_file, modificationTime) of every file under ``root`` matching a glob."""
    root = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "modificationTime"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.split(":")[-1]) + "/", "")
    files = files.withColumn("source_file", rel)
    return files.where(matches_any_glob("source_file", globs))


def read_deliveries(spark: SparkSession, root: str, globs: Sequence[str], survey: str,
                    opener: Opener = open_hdf5) -> DataFrame:
    """Raw rows of every matching delivery, in the raw table layout of ``survey``.

    ``subsurvey`` comes from the first folder, ``healpix`` from the
    ``healpix=<N>`` folder, ``source_file`` is the path below ``root`` and
    ``arrived_at`` the file's modification time.
    """
    schema = SCHEMAS[survey]
    columns = schema.fieldNames()
    files = list_deliveries(spark, root, globs)
    n_files = max(1, files.count())

    arrow_schema = to_arrow_schema(schema)

    def read(batches):
        # Arrow batches are built from Python values directly: NaN samples stay NaN
        # (a pandas round trip would turn them into nulls).
        for batch in batches:
            cols = batch.to_pydict()
            for path, source_file, arrived in zip(cols["path"], cols["source_file"], cols["modificationTime"]):
                data = opener(path)
                n = len(data["object_id"])
                cell = CELL_FOLDER.search(source_file)
                out = {}
                for c in columns:
                    if c == "subsurvey":
                        out[c] = [source_file.split("/", 1)[0]] * n
                    elif c == "healpix":
                        out[c] = [int(cell.group(1)) if cell else None] * n
                    elif c == "source_file":
                        out[c] = [source_file] * n
                    elif c == "arrived_at":
                        out[c] = [arrived] * n
                    elif c == "object_id" and survey == "spectra":
                        out[c] = [_text(v) for v in data[c]]
                    elif c in data:
                        out[c] = [_to_value(v) for v in data[c]]
                    else:
                        out[c] = [None] * n
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return files.repartition(n_files).mapInArrow(read, schema)
