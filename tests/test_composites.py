"""Composite spectra from samples made up for the test."""

import math

import pytest

from skyjoin.plans.composites import composite

SPECTRUM = "struct<flux:array<float>,ivar:array<float>,lsf_sigma:array<float>,lambda:array<float>,mask:array<boolean>>"


def spectra(spark, rows):
    """From (object_id, Z, ZWARNING, [(lambda, flux, ivar, mask)])."""
    data = [(i, "boss", z, w, ([s[1] for s in samples], [s[2] for s in samples], [1.0] * len(samples), [s[0] for s in samples], [s[3] for s in samples]))
            for i, z, w, samples in rows]
    return spark.createDataFrame(data, f"object_id string, subsurvey string, Z float, ZWARNING boolean, spectrum {SPECTRUM}")


def test_samples_are_averaged_at_rest_wavelength(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("1", 1.0, False, [(2000.0, 1.0, 1.0, False), (2018.0, 3.0, 3.0, False), (2020.0, 7.0, 4.0, False), (2002.0, 50.0, 9.0, True)]),
            ("2", 0.0, False, [(1005.0, 5.0, 4.0, False), (1006.0, nan, 1.0, False), (1006.0, 9.0, 0.0, False), (1006.0, None, 1.0, False),
                               (1006.0, 9.0, inf, False), (nan, 9.0, 1.0, False), (1006.0, 9.0, 1.0, None)]),
            ("3", 0.0, True, [(1005.0, 99.0, 4.0, False)]), ("4", nan, False, [(1005.0, 99.0, 4.0, False)]),
            ("5", -1.0, False, [(1005.0, 99.0, 4.0, False)]), ("6", None, False, [(1005.0, 99.0, 4.0, False)]), ("7", 0.0, False, [])]
    found = {r.rest_lambda: (r.n_spectra, r.flux, r.flux_error) for r in composite(spectra(spark, rows)).collect()}
    assert found == {1000: (2, pytest.approx(30 / 8), pytest.approx(1 / math.sqrt(8))), 1010: (1, 7.0, 0.5)}


def test_bin_width_must_be_whole(spark):
    with pytest.raises(ValueError, match="whole"):
        composite(spectra(spark, []), 2.5)
