"""Structured Streaming jobs over arriving spectra files.

Raw spectra files are read as a file stream with the declared raw schema.
Each micro-batch runs the batch logic through ``foreachBatch``:

* :func:`stream_ingest` appends shaped rows, invalid ones marked;
* :func:`stream_cross_match` also publishes, matches and merges them,
  against a spectra catalog and an image survey that stay fixed for the run.
  A spectrum without a match, or kept out, gets a row with the reason.

The result of a delivered row depends on no other spectrum, so a micro-batch
needs no state.  Progress lives in the stream checkpoint, and the newest
delivery of each spectrum is chosen on reading (see
:mod:`skyjoin.streaming.state`).  When the stream has read everything, the
tables equal the batch jobs' results, however the stream was split into
batches, stopped or restarted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyjoin.operators.ingest import DELIVERY_ORDER, SHAPED_SPECTRA_COLUMNS, accepted, ingest_rejects, latest_rows
from skyjoin.operators.publish import attach_catalog, catalog_entries
from skyjoin.operators.shaping import shaped_spectrum_rows
from skyjoin.plans.crossmatch import DEFAULT_RADIUS, MERGED_COLUMNS, merge_payloads, nearest_pairs, same_cell
from skyjoin.plans.published import published_images
from skyjoin.session import new_run_dir
from skyjoin.sources.kept import written_once
from skyjoin.sources.sinks import write_dataset
from skyjoin.sources.tables import SPEC_RAW_SCHEMA, read_table, table_path
from skyjoin.streaming.state import append_rows, current_rows

# Why a spectrum has no merged row although its delivery is sound and published.
NO_MATCH = "no_match"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def spectra(self) -> str:
        return f"{self.root}/spectra"

    @property
    def results(self) -> str:
        return f"{self.root}/results"


def raw_spectra_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw spectra files under ``source``, read with the declared schema in arrival order."""
    reader = spark.readStream.schema(SPEC_RAW_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

def stream_ingest(spark: SparkSession, source: str, paths: StreamPaths, *, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None):
    """Start the ingest stream (available-now trigger); returns the streaming query."""
    def each(batch: DataFrame, batch_id: int) -> None:
        append_rows(paths.spectra, shaped_spectrum_rows(batch).drop("raw_id"), "object_id")

    return (raw_spectra_stream(spark, source, file_glob, max_files_per_trigger).writeStream
            .foreachBatch(each).option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True).start())


def _ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = shaped_spectrum_rows(spark.createDataFrame([], SPEC_RAW_SCHEMA)).drop("raw_id").schema
    return current_rows(spark, paths.spectra, "object_id", schema)


def shaped_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current shaped spectra table of an ingest stream."""
    return accepted(_ingested(spark, paths), SHAPED_SPECTRA_COLUMNS)


def shaped_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Spectra whose latest delivery so far is unusable."""
    return ingest_rejects(_ingested(spark, paths), "spectra")


# ---------------------------------------------------------------------------
# Cross-match
# ---------------------------------------------------------------------------

def matched_rows(latest: DataFrame, entries: DataFrame, images: DataFrame, radius: float) -> DataFrame:
    """One row per delivered spectrum: its merged match, or the ``reason`` why it has none."""
    joined = attach_catalog(latest, entries, "object_id").withColumn(
        "reason", F.when(~F.col("valid"), F.lit("bad_arrays")).otherwise(F.col("reason")))
    spectra = joined.where(F.col("reason").isNull()).withColumn("healpix", F.col("cat_healpix"))
    thin = images.select("object_id", "ra", "dec", "healpix", F.col("object_id").cast("long").alias("id_num"))
    near = same_cell(nearest_pairs(spectra.select("object_id", "ra", "dec", "healpix"), thin,
                                   radius, "spec_", "img_", "id_num"), "spec_", "img_")
    merged = merge_payloads(near, spectra, images)
    delivered = joined.select(F.col("object_id").alias("spec_object_id"), *DELIVERY_ORDER, F.col("reason").alias("kept_out"))
    reason = F.when(F.col("object_id").isNull(), F.coalesce("kept_out", F.lit(NO_MATCH)))
    return delivered.join(merged, "spec_object_id", "left").select(*MERGED_COLUMNS, *DELIVERY_ORDER, reason.alias("reason"))


def stream_cross_match(spark: SparkSession, source: str, folder: str, paths: StreamPaths, *,
                       images_path: str | None = None, radius: float = DEFAULT_RADIUS,
                       file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start the cross-match stream; the spectra catalog and the published images stay fixed."""
    images_path = images_path or written_once(
        spark, f"{paths.root}/images_ready", "stream_images",
        lambda path: write_dataset(published_images(spark, folder), path,
                                   description="Image survey held fixed for the stream."))
    images = spark.read.parquet(images_path)
    entries = catalog_entries(read_table(spark, folder, "spec_catalog"))

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(shaped_spectrum_rows(batch), ["object_id"])
        append_rows(paths.results, matched_rows(latest, entries, images, radius), "spec_object_id")

    return (raw_spectra_stream(spark, source, file_glob, max_files_per_trigger).writeStream
            .foreachBatch(each).option("checkpointLocation", paths.checkpoint)
            .trigger(availableNow=True).start())


def _results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    stored: T.StructType = spark.read.parquet(paths.results).schema
    return current_rows(spark, paths.results, "spec_object_id", stored)


def result_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current merged cross-match kept by a stream that has read at least one batch."""
    return _results(spark, paths).where(F.col("reason").isNull()).select(*MERGED_COLUMNS)


def result_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Spectra kept out of the match so far, with the reason; unmatched ones are not among them."""
    return _results(spark, paths).where(F.col("reason") != NO_MATCH).select(
        F.lit("spectra").alias("survey"), F.col("spec_object_id").alias("object_id"), "reason", "source_file")


# ---------------------------------------------------------------------------
# Jobs over a table folder
# ---------------------------------------------------------------------------

def table_files(folder: str, name: str) -> str:
    """Pattern that streams a table of the folder, whether it is one file or a folder of files.

    A file stream takes a single file only by a pattern.
    """
    return table_path(folder, f"{{{name}}}")


def stream_ingest_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw spectra of a table folder into a shaped table; returns the table when done."""
    paths = StreamPaths(new_run_dir(spark, "stream_ingest_spectra"))
    stream_ingest(spark, table_files(folder, "spec_raw"), paths).awaitTermination()
    return shaped_table(spark, paths)


def stream_cross_match_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw spectra of a table folder through the cross-match; returns the result when done."""
    paths = StreamPaths(new_run_dir(spark, "stream_cross_match_spectra"))
    stream_cross_match(spark, table_files(folder, "spec_raw"), folder, paths).awaitTermination()
    return result_table(spark, paths)
