"""Ingest of spectra files as they were delivered: one table row per file, its bytes included."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from skyjoin.operators.ingest import SHAPED_SPECTRA_COLUMNS, accepted, ingest_rejects, latest_spectra
from skyjoin.session import new_run_dir
from skyjoin.sources.sinks import read_dataset, write_dataset
from skyjoin.sources.tables import SPEC_RAW_SCHEMA

_PATH = re.compile(r"([^/]+)/healpix=(\d+)/[^/]+")
_FROM_TABLE = ("subsurvey", "healpix", "source_file", "arrived_at")
_DELIVERED_SCHEMA = T.StructType([*SPEC_RAW_SCHEMA.fields, T.StructField("fault", T.StringType())])


def delivered_rows(deliveries: DataFrame) -> DataFrame:
    """Raw spectra rows of all files, in the declared schema, with ``fault`` null.

    ``deliveries`` has source_file, arrived_at and content, a Parquet file.
    Sub-survey and cell come from the path.  A file whose path or content
    cannot be read gives one row with its path and the ``fault`` instead.
    """
    stored = [(f.name, to_arrow_type(f.dataType)) for f in SPEC_RAW_SCHEMA.fields if f.name not in _FROM_TABLE]

    def opened(path: str | None, content: bytes | None) -> tuple[dict[str, pa.Array], int, str | None]:
        """The file's own columns and those of its path, the number of rows, and what is wrong."""
        try:
            place = _PATH.fullmatch(path or "")
            if place is None:
                raise ValueError("path is not <subsurvey>/healpix=<cell>/<name>")
            table = pq.read_table(pa.BufferReader(content or b""), columns=[name for name, _ in stored])
            columns = {name: table[name].cast(kind).combine_chunks() for name, kind in stored}
            size = len(table)
            return columns | {"subsurvey": pa.repeat(place[1], size), "healpix": pa.repeat(int(place[2]), size)}, size, None
        except (ValueError, KeyError, OSError, pa.ArrowException) as error:
            empty = dict(stored) | {"subsurvey": pa.string(), "healpix": pa.int64()}
            return {name: pa.nulls(1, kind) for name, kind in empty.items()}, 1, str(error)[:200] or type(error).__name__

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                path = batch["source_file"][i].as_py()
                columns, size, fault = opened(path, batch["content"][i].as_py())
                columns["source_file"] = pa.array([path] * size, pa.string())
                columns["arrived_at"] = batch["arrived_at"].take(pa.array([i] * size, pa.int64()))
                columns["fault"] = pa.array([fault] * size, pa.string())
                yield pa.RecordBatch.from_arrays([columns[n] for n in _DELIVERED_SCHEMA.names], _DELIVERED_SCHEMA.names)

    return deliveries.select("source_file", "arrived_at", "content").mapInArrow(read, _DELIVERED_SCHEMA)


def ingest_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shaped spectra table from the delivered files, one row per object from its latest valid delivery.

    Writes the table partitioned by subsurvey and healpix, and beside it the
    quarantined objects and the rejected files with their paths.
    """
    run = new_run_dir(spark, "ingest_delivery_files")
    write_dataset(delivered_rows(spark.read.parquet(f"{folder}/spec_deliveries.parquet")), f"{run}/rows")
    rows = read_dataset(spark, f"{run}/rows", _DELIVERED_SCHEMA)
    write_dataset(rows.where("fault is not null").select("source_file", "fault"), f"{run}/rejected_files")
    latest = latest_spectra(rows.where("fault is null").drop("fault"))
    shaped = accepted(latest, SHAPED_SPECTRA_COLUMNS)
    path = write_dataset(shaped, f"{run}/spectra", partition_by=("subsurvey", "healpix"),
                         description="Shaped spectra from delivered files, latest valid delivery per object.")
    write_dataset(ingest_rejects(latest, "spectra"), f"{run}/quarantine")
    return read_dataset(spark, path, shaped.schema, SHAPED_SPECTRA_COLUMNS)
