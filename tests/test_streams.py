"""Streams split into several arrival batches, stopped and restarted, end equal to the batch jobs."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyjoin.plans import crossmatch, surveys
from skyjoin.sources.kept import written_once
from skyjoin.sources.tables import read_table
from skyjoin.streaming.spectra import (
    StreamPaths,
    result_quarantine,
    result_table,
    shaped_table,
    stream_cross_match,
    stream_cross_match_spectra,
    stream_ingest,
    stream_ingest_spectra,
)
from skyjoin.streaming.state import append_rows, compact

def _digest(df):
    """Each row's id with a hash over all its columns, payloads included; maps as sorted entries."""
    flat = [F.sort_array(F.map_entries(f.name)).alias(f.name) if f.dataType.typeName() == "map" else F.col(f.name) for f in df.schema]
    flat = df.select(*flat)
    return sorted(flat.select(flat.columns[0], F.xxhash64(*flat.columns)).collect())


def _chunks(spark, folder, n_files):
    """The raw spectra cut by arrival time into ``n_files`` chunks, oldest first."""
    raw = read_table(spark, folder, "spec_raw")
    order = Window.orderBy("arrived_at", "source_file", "object_id")
    ranked = raw.withColumn("chunk", F.ntile(n_files).over(order))
    return [ranked.where(F.col("chunk") == k).drop("chunk") for k in range(1, n_files + 1)]


def _run_in_two_rounds(spark, folder, n_files, start):
    """Land the first half of the files, run the stream, land the rest, restart it."""
    chunks = _chunks(spark, folder, n_files)
    landing = tempfile.mkdtemp(prefix="landing-")
    for round_chunks in (chunks[: n_files // 2], chunks[n_files // 2:]):
        for chunk in round_chunks:
            chunk.coalesce(1).write.mode("append").parquet(landing)
        start(landing).awaitTermination()


def test_ingest_stream_with_restart_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-ingest-"))
    _run_in_two_rounds(spark, folder, 6, lambda src: stream_ingest(spark, src, paths, max_files_per_trigger=1))
    got = shaped_table(spark, paths)
    want = surveys.ingest_spectra_files(spark, folder)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cross_match_stream_with_restart_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-xmatch-"))
    _run_in_two_rounds(spark, folder, 4,
                       lambda src: stream_cross_match(spark, src, folder, paths, max_files_per_trigger=1))
    found = _digest(result_table(spark, paths))
    assert found and found == _digest(crossmatch.cross_match_spectra_images(spark, folder))
    kept_out = {tuple(r) for r in result_quarantine(spark, paths).collect()}
    assert kept_out == {tuple(r) for r in surveys.quarantine_report(spark, folder).where("survey = 'spectra'").collect()}


@pytest.mark.parametrize("start, read, batch_job", [
    (lambda spark, folder, paths: stream_ingest(spark, folder, paths, file_glob="spec_raw.parquet"),
     shaped_table, surveys.ingest_spectra_files),
    (lambda spark, folder, paths: stream_cross_match(spark, folder, folder, paths, file_glob="spec_raw.parquet"),
     result_table, crossmatch.cross_match_spectra_images),
])
def test_stop_after_a_write_loses_and_doubles_nothing(spark, data_dir, monkeypatch, start, read, batch_job):
    folder = f"{data_dir}/sf0.001"
    paths = StreamPaths(tempfile.mkdtemp(prefix="stream-stop-"))

    def write_then_stop(path, rows, key):
        append_rows(path, rows, key)
        raise RuntimeError("stopped before the batch was noted as done")

    monkeypatch.setattr("skyjoin.streaming.spectra.append_rows", write_then_stop)
    with pytest.raises(StreamingQueryException):
        start(spark, folder, paths).awaitTermination()
    monkeypatch.undo()
    start(spark, folder, paths).awaitTermination()
    found = _digest(read(spark, paths))
    assert found and found == _digest(batch_job(spark, folder))


@pytest.mark.parametrize("job, batch_job", [(stream_ingest_spectra, surveys.ingest_spectra_files),
                                            (stream_cross_match_spectra, crossmatch.cross_match_spectra_images)])
def test_tables_stored_as_folders_of_files_are_streamed_whole(spark, data_dir, tmp_path, job, batch_job):
    for name in ("spec_raw", "spec_catalog", "img_raw", "img_catalog"):
        read_table(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = _digest(job(spark, str(tmp_path)))
    assert found and found == _digest(batch_job(spark, f"{data_dir}/sf0.001"))


def test_half_written_dataset_is_not_accepted(spark, tmp_path):
    def stopped(path):
        spark.range(5).write.parquet(path)
        raise RuntimeError("stopped")

    note = str(tmp_path / "note")
    with pytest.raises(RuntimeError):
        written_once(spark, note, "test", stopped)
    path = written_once(spark, note, "test", lambda p: spark.range(9).write.parquet(p))
    assert spark.read.parquet(path).count() == 9
    assert written_once(spark, note, "test", stopped) == path


def test_compaction_keeps_the_current_rows(spark, tmp_path):
    schema = "k string, arrived_at int, source_file string, v int"
    path, target = str(tmp_path / "rows"), str(tmp_path / "compact")
    for rows in ([("a", 1, "f", 1), ("b", 1, "f", 2)], [("a", 2, "f", 3)], [("a", 2, "f", 3), ("a", 1, "f", 1)]):
        append_rows(path, spark.createDataFrame(rows, schema), "k")
    compact(spark, path, "k", target)
    assert sorted((r.k, r.v) for r in spark.read.parquet(target).collect()) == [("a", 3), ("b", 2)]
