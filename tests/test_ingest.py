"""Ingest and publish rules on small hand-built raw rows (ids and values made up for the tests)."""

import datetime

import pytest
from pyspark.sql import functions as F

from skyjoin.functions.ids import normalize_spectrum_id
from skyjoin.operators.ingest import SHAPED_SPECTRA_COLUMNS, accepted, latest_deliveries, latest_rows, latest_spectra
from skyjoin.operators.publish import attach_catalog, catalog_entries, published
from skyjoin.operators.ranking import rank_within
from skyjoin.plans.published import shaped_spectra
from skyjoin.plans.surveys import compare_datasets_of, row_digests, select_exact
from skyjoin.sources.tables import SPEC_CATALOG_SCHEMA, SPEC_RAW_SCHEMA, read_table

T0 = datetime.datetime(2026, 3, 1)


def spec_row(object_id, source_file, day, flux=(1.0, 2.0), mask_len=None, ivar=True, z=0.5, zwarning=0):
    n = len(flux)
    return (object_id, "sdss", 1241, source_file, T0 + datetime.timedelta(days=day),
            list(flux), [1.0] * n if ivar else None, [0.1] * n, [4000.0 + i for i in range(n)],
            [False] * (n if mask_len is None else mask_len),
            100.0, 5.0, z, 0.001, [1.0, 2.0, 3.0, 4.0, 5.0], [1.0] * 5, [2.0] * 5, [1.0] * 5, zwarning)


def shaped(spark, rows):
    raw = spark.createDataFrame(rows, SPEC_RAW_SCHEMA)
    return latest_spectra(raw)


def test_ids_lose_wrapper_characters_only(spark):
    rows = [spec_row("b'12'", "f1", 0), spec_row("b'b34b'", "f1", 0), spec_row("b'56' ", "f1", 0),
            spec_row("7 8", "f1", 0)]
    ids = sorted(r.object_id for r in shaped(spark, rows).collect())
    assert ids == ["12", "34", "56' ", "7 8"]


def test_latest_delivery_wins_and_repeats_count_once(spark):
    rows = [spec_row("b'1'", "sdss/healpix=1241/a.hdf5", 0, z=0.1),
            spec_row("b'1'", "sdss/healpix=1241/a.hdf5", 0, z=0.1),
            spec_row("b'1'", "sdss/healpix=1241/a.v2.hdf5", 30, z=0.2),
            spec_row("2", "x/b.hdf5", 5, z=0.3), spec_row("2", "x/c.hdf5", 5, z=0.4)]
    got = {r.object_id: (r.Z, r.source_file) for r in shaped(spark, rows).collect()}
    assert got["1"] == (pytest.approx(0.2), "sdss/healpix=1241/a.v2.hdf5")
    # Same arrival time: the greater source_file wins.
    assert got["2"] == (pytest.approx(0.4), "x/c.hdf5")


def test_bad_arrays_quarantine_the_object(spark):
    rows = [spec_row("1", "a", 0), spec_row("1", "b", 9, mask_len=1),
            spec_row("2", "a", 0, ivar=False), spec_row("3", "a", 0)]
    latest = shaped(spark, rows)
    assert sorted(r.object_id for r in accepted(latest, SHAPED_SPECTRA_COLUMNS).collect()) == ["3"]


def test_shaping_keeps_nan_and_flags(spark):
    rows = [spec_row("1", "a", 0, flux=(float("nan"), 2.0), z=float("nan"), zwarning=4),
            spec_row("2", "a", 0, zwarning=0)]
    got = {r.object_id: r for r in accepted(shaped(spark, rows), SHAPED_SPECTRA_COLUMNS).collect()}
    assert got["1"].ZWARNING is True and got["2"].ZWARNING is False
    assert got["1"].Z != got["1"].Z and got["1"].spectrum.flux[0] != got["1"].spectrum.flux[0]
    assert got["2"].SPECTROFLUX_U == 1.0 and got["2"].SPECTROFLUX_Z == 5.0


def test_publish_needs_exactly_one_usable_entry(spark):
    rows = [spec_row(i, "a", 0) for i in ("1", "2", "3", "4", "5")]
    cat = spark.createDataFrame([("1", 10.0, 20.0, 1241), ("2", 10.0, 20.0, 1241), ("2", 10.0, 20.0, 1241),
                                 ("3", float("nan"), 20.0, 1241), ("4", 360.0, 20.0, 1241)], SPEC_CATALOG_SCHEMA)
    joined = attach_catalog(accepted(shaped(spark, rows), SHAPED_SPECTRA_COLUMNS + ["source_file"]),
                            catalog_entries(cat), "object_id")
    reasons = {r.object_id: r.reason for r in joined.collect()}
    assert reasons == {"1": None, "2": "repeated_entries", "3": "bad_position", "4": "bad_position",
                       "5": "no_entry"}
    assert [r.object_id for r in published(joined, SHAPED_SPECTRA_COLUMNS).collect()] == ["1"]


@pytest.mark.parametrize("options, join", [({}, "BroadcastHashJoin"), ({"max_broadcast": 0}, "ShuffledHashJoin")])
def test_catalog_is_attached_without_sorting_payloads(spark, capsys, options, join):
    rows = spark.createDataFrame([("1", [1.0]), ("2", [2.0]), ("3", None), (None, None)], "object_id string, payload array<double>")
    cat = spark.createDataFrame([("1", 10.0, 20.0, 1241), ("2", 10.0, 20.0, 1241), ("2", 10.0, 20.0, 1241)], SPEC_CATALOG_SCHEMA)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a catalog that Spark would not broadcast by itself
    try:
        joined = attach_catalog(rows, catalog_entries(cat, **options), "object_id")
        joined.explain()
        plan = capsys.readouterr().out
        assert join in plan and "SortMergeJoin" not in plan
        assert {r.object_id: (r.payload, r.reason) for r in joined.collect()} == {
            "1": ([1.0], None), "2": ([2.0], "repeated_entries"), "3": (None, "no_entry"), None: (None, "no_entry")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_compare_reports_missing_extra_and_changed_columns(spark):
    schema = "object_id string, a double, b array<float>, healpix long"
    old = spark.createDataFrame([("1", 1.0, [1.0], 5), ("2", float("nan"), [float("nan")], 5),
                                 ("3", None, None, 5), ("4", 1.0, [1.0], 5)], schema)
    new = spark.createDataFrame([("1", 1.0, [1.5], 6), ("2", float("nan"), [float("nan")], 6),
                                 ("3", None, None, 6), ("5", 1.0, [1.0], 5)], schema)
    got = {r.object_id: (r.status, list(r.changed_columns)) for r in compare_datasets_of(old, new).collect()}
    assert got == {"1": ("changed", ["b"]), "4": ("missing", []), "5": ("extra", [])}


def test_select_exact_is_case_sensitive(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Z double, ra double")
    assert select_exact(df, ["Z"]).columns == ["Z"]
    with pytest.raises(ValueError):
        select_exact(df, ["z"])


def test_rank_within_equals_window_rank_with_a_hot_group(spark):
    # One group holds most rows, as a crowded deep field would.
    rows = [(1703 if i % 10 else i % 7, f"id{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "healpix long, object_id string").repartition(5)
    got = {(r.healpix, r.object_id): r["rank"] for r in rank_within(df, ["healpix"], ["object_id"]).collect()}
    expected = {}
    for cell in {c for c, _ in rows}:
        for k, oid in enumerate(sorted(o for c, o in rows if c == cell)):
            expected[(cell, oid)] = k
    assert got == expected


@pytest.mark.parametrize("latest", [True, False])
@pytest.mark.parametrize("max_broadcast", [500_000, 0])
def test_deliveries_picked_on_thin_columns_equal_a_window(spark, data_dir, latest, max_broadcast):
    for name, key in (("spec_raw", normalize_spectrum_id("object_id")), ("img_raw", F.col("object_id"))):
        raw = read_table(spark, f"{data_dir}/odd", name)
        found = latest_deliveries(raw, [key], latest, max_broadcast)
        plain = latest_rows(raw.withColumn("key", key), ["key"], latest=latest).drop("key")
        digest = lambda df: df.select(F.xxhash64(*df.columns).alias("row"))
        assert found.count() == plain.count() > 0 and digest(found).exceptAll(digest(plain)).isEmpty()


def test_latest_deliveries_shuffle_no_payload(spark, data_dir):
    plan = shaped_spectra(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Window" not in plan


def test_digests_tell_nulls_in_arrays_apart(spark):
    schema = "object_id string, v array<array<int>>, s struct<a: array<double>, b: string>, healpix int"
    values = [[[1, None]], [[None, 1]], [[1]], [[1], []], [[], [1]], [None, [1]], [[1], None], None, []]
    rows = [(str(i), v, (None, "x"), 1) for i, v in enumerate(values)] + [("9", None, ([float("nan"), 0.0], None), 1), ("10", None, None, 1)]
    old = spark.createDataFrame(rows, schema)
    assert row_digests(old, "object_id", ["v", "s"]).select("digest").distinct().count() == len(rows)
    assert compare_datasets_of(old, old.repartition(3).withColumn("healpix", F.lit(2))).count() == 0
    new = spark.createDataFrame([(r[0], values[0], *r[2:]) for r in rows], schema)
    assert {r.object_id: r.changed_columns for r in compare_datasets_of(old, new).collect()} == {str(i): ["v"] for i in range(1, 11)}
