"""Physical plans of the matching jobs: what a scan reads and how pairs are found."""

import re

from skyjoin.plans import aligned, crossmatch, indexing, surveys
from skyjoin.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_match_uses_equi_join_and_no_python(spark, data_dir):
    plan = plan_text(crossmatch.matched_catalog_spectra_images(spark, f"{data_dir}/sf0.01"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_thin_catalog_reads_ids_positions_and_cells_only(spark, data_dir):
    plan = surveys.scan_catalog(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    schemas = set(re.findall(r"ReadSchema: (\S+)", plan))
    assert schemas == {"struct<object_id:string,ra:double,dec:double,healpix:bigint>"}


def test_reports_plan_no_nested_loop_join(spark, data_dir):
    for job in (surveys.catalog_quality_report, aligned.multi_survey_statistics):
        assert "NestedLoop" not in plan_text(job(spark, f"{data_dir}/sf0.01"))


def test_cells_are_pruned_on_a_partitioned_table(spark, data_dir, tmp_path):
    raw = read_table(spark, f"{data_dir}/sf0.001", "spec_raw")
    raw.write.partitionBy("healpix").parquet(f"{tmp_path}/spec_raw.parquet")
    cell = raw.first()["healpix"]
    found = surveys.scan_cells(spark, str(tmp_path), [cell, cell, -1])
    assert found.count() == raw.where(raw["healpix"] == cell).count() > 0
    assert {path.split("healpix=")[1].split("/")[0] for path in
            [r[0] for r in found.select("_metadata.file_path").distinct().collect()]} == {str(cell)}
    assert "PartitionFilters: [healpix" in plan_text(found)


def test_pruned_layout_read_filters_partitions(spark, data_dir):
    df = indexing.scan_matched_partitions(spark, f"{data_dir}/sf0.01")
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scan and all("PartitionFilters: [" in line and "PartitionFilters: []" not in line for line in scan)
    everything = indexing.scan_matched_partitions(spark, f"{data_dir}/sf0.01", matcher=None)
    assert 0 < df.count() < everything.count()


def test_payloads_are_cut_to_matched_ids_before_the_window(spark, data_dir):
    from pyspark.sql import functions as F

    from skyjoin.plans.published import published_spectra

    folder = f"{data_dir}/sf0.01"
    ids = crossmatch.matched_catalog_spectra_images(spark, folder).select(
        F.col("spec_object_id").alias("object_id")).limit(5)
    plan = plan_text(published_spectra(spark, folder, only_ids=F.broadcast(ids)))
    semi = plan.find("LeftSemi")
    window = plan.find("WindowGroupLimit")
    # The plan text lists parents before children: the window sits above the semi-join.
    assert semi != -1 and window != -1 and window < semi
    assert "BroadcastHashJoin" in plan


def test_selecting_one_aligned_survey_reads_no_other_payload(spark, data_dir):
    plan = plan_text(aligned.aligned_select(spark, f"{data_dir}/sf0.01"))
    assert "image_array" in plan and "spectrum_flux" not in plan
