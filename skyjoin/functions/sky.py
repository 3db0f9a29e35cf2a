"""Sky geometry as Spark column expressions.

Everything here builds ``Column`` objects, so the work stays inside
whole-stage code generation: unit vectors, great-circle separations,
HEALPix NESTED cells (Gorski et al. 2005, ApJ 622, 759), cell corners and
the wrap-aware mean of two right ascensions.  Angles are degrees unless a
name says otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCSEC_PER_DEGREE = 3600.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_position(ra, dec) -> Column:
    """True when ra and dec are non-null, not NaN, 0 <= ra < 360 and -90 <= dec <= 90."""
    ra, dec = _col(ra), _col(dec)
    return F.coalesce(
        ra.isNotNull() & dec.isNotNull() & ~F.isnan(ra) & ~F.isnan(dec)
        & (ra >= 0) & (ra < 360) & (dec >= -90) & (dec <= 90),
        F.lit(False),
    )


def finite_position(ra, dec) -> Column:
    """True when ra and dec are finite and -90 <= dec <= 90 (ra may lie outside [0, 360))."""
    ra, dec = _col(ra), _col(dec)
    return F.coalesce(
        ra.isNotNull() & dec.isNotNull() & ~F.isnan(ra) & (F.abs(ra) != float("inf"))
        & (dec >= -90) & (dec <= 90),
        F.lit(False),
    )


def unit_vector(ra, dec) -> tuple[Column, Column, Column]:
    """(x, y, z) of the point on the unit sphere."""
    r, d = F.radians(_col(ra)), F.radians(_col(dec))
    return F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)


def separation_arcsec(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle angle in arcseconds by the haversine formula.

    The haversine keeps its precision at sub-arcsecond angles, where the
    arc cosine of a dot product does not.
    """
    d1, d2 = F.radians(_col(dec1)), F.radians(_col(dec2))
    dra = F.radians(_col(ra2) - _col(ra1))
    h = F.pow(F.sin((d2 - d1) / 2), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin(dra / 2), 2)
    return F.degrees(2 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))) * ARCSEC_PER_DEGREE


def around_circle(ra, dec, center_ra: float, center_dec: float, radius_arcsec: float) -> Column:
    """True for every position in a circle of sky, and for some near it.

    These are plain bounds on ra and dec, which Parquet readers use to skip
    data; :func:`separation_arcsec` then decides.
    """
    ra, dec, radius = _col(ra), _col(dec), radius_arcsec / ARCSEC_PER_DEGREE * (1 + 1e-9) + 1e-9
    low, high = center_dec - radius, center_dec + radius
    near = (dec >= low) & (dec <= high)
    if low <= -90 or high >= 90:  # every ra is met near a pole
        return near
    reach = math.degrees(math.asin(math.sin(math.radians(radius)) / math.cos(math.radians(center_dec)))) * (1 + 1e-9) + 1e-9
    start, end = center_ra % 360 - reach, center_ra % 360 + reach
    if start < 0 or end >= 360:
        return near & ((ra >= start % 360) | (ra <= end % 360))
    return near & (ra >= start) & (ra <= end)


def mean_ra(ra1, ra2, wrap: bool = True) -> Column:
    """Mean of two right ascensions; across RA = 0 it is the mean of the short arc."""
    ra1, ra2 = _col(ra1), _col(ra2)
    plain = (ra1 + ra2) / 2
    if not wrap:
        return plain
    return F.when(F.abs(ra1 - ra2) > 180, F.pmod(plain + 180, F.lit(360.0))).otherwise(plain)


def chord_of_arcsec(radius_arcsec: float) -> float:
    """Straight-line distance between two unit vectors separated by the angle."""
    angle = min(math.radians(radius_arcsec / ARCSEC_PER_DEGREE), math.pi)
    return 2.0 * math.sin(angle / 2.0)


# ---------------------------------------------------------------------------
# HEALPix NESTED numbering
# ---------------------------------------------------------------------------

def _check_nside(nside: int) -> int:
    if nside < 1 or nside & (nside - 1):
        raise ValueError(f"nside must be a power of two, got {nside}")
    return int(math.log2(nside))


def _interleave(ix: Column, iy: Column, order: int) -> Column:
    """Bit interleave with ix in the even bits and iy in the odd bits."""
    out = F.lit(0).cast("long")
    for b in range(order):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(ix, b).bitwiseAND(1), 2 * b))
        out = out.bitwiseOR(F.shiftleft(F.shiftright(iy, b).bitwiseAND(1), 2 * b + 1))
    return out


def _deinterleave(p: Column, order: int, odd: bool) -> Column:
    out = F.lit(0).cast("long")
    for b in range(order):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(p, 2 * b + int(odd)).bitwiseAND(1), b))
    return out


_TMP = "__hp_"


def _with_nested(df: DataFrame, z: str, sin_theta: str, tt: str, nside: int, out: str) -> DataFrame:
    """Add ``out``, the NESTED cell of the point with z = sin(dec), sin_theta = cos(dec)
    and tt = ra / 90 in [0, 4), all given as column names.

    The work is split over several projections so that each expression stays
    small; Spark keeps them apart rather than duplicating costly terms.
    """
    order = _check_nside(nside)
    n = float(nside)
    t = _TMP
    zc, st, ttc = F.col(z), F.col(sin_theta), F.col(tt)
    df = df.withColumns({
        # Equatorial belt, |z| <= 2/3: indices along the two diagonal line sets.
        f"{t}jp": F.floor(n * (F.lit(0.5) + ttc) - n * zc * 0.75).cast("long"),
        f"{t}jm": F.floor(n * (F.lit(0.5) + ttc) + n * zc * 0.75).cast("long"),
        # Polar caps; 3 (1 - |z|) is written as 3 sin^2(theta) / (1 + |z|) for precision.
        f"{t}ntt": F.least(F.lit(3), F.floor(ttc).cast("long")),
        f"{t}rad": n * st * F.sqrt(F.lit(3.0) / (F.lit(1.0) + F.abs(zc))),
        f"{t}eq": F.abs(zc) <= F.lit(2.0 / 3.0),
        f"{t}north": zc > 0,
    })
    jp, jm, ntt, rad = (F.col(f"{t}{k}") for k in ("jp", "jm", "ntt", "rad"))
    tp = F.col(tt) - ntt
    top = F.lit(nside - 1).cast("long")
    df = df.withColumns({
        f"{t}ifp": F.shiftright(jp, order),
        f"{t}ifm": F.shiftright(jm, order),
        f"{t}pjp": F.least(top, F.floor(tp * rad).cast("long")),
        f"{t}pjm": F.least(top, F.floor((F.lit(1.0) - tp) * rad).cast("long")),
    })
    ifp, ifm, pjp, pjm = (F.col(f"{t}{k}") for k in ("ifp", "ifm", "pjp", "pjm"))
    eq, north = F.col(f"{t}eq"), F.col(f"{t}north")
    face_eq = F.when(ifp == ifm, ifp.bitwiseOR(4)).when(ifp < ifm, ifp).otherwise(ifm + 8)
    df = df.withColumns({
        f"{t}face": F.when(eq, face_eq).when(north, ntt).otherwise(ntt + 8),
        f"{t}ix": F.when(eq, jm.bitwiseAND(nside - 1))
                   .when(north, top - pjm).otherwise(pjp),
        f"{t}iy": F.when(eq, top - jp.bitwiseAND(nside - 1))
                   .when(north, top - pjp).otherwise(pjm),
    })
    cell = F.col(f"{t}face") * (nside * nside) + _interleave(F.col(f"{t}ix"), F.col(f"{t}iy"), order)
    df = df.withColumn(out, cell)
    return df.drop(*[c for c in df.columns if c.startswith(t)])


def with_healpix(df: DataFrame, ra="ra", dec="dec", nside: int = 16, out: str = "healpix") -> DataFrame:
    """Add the HEALPix NESTED cell of (ra, dec) in degrees; ra is taken modulo 360."""
    t = "__hpin_"
    df = df.withColumns({
        f"{t}z": F.sin(F.radians(_col(dec))),
        f"{t}st": F.cos(F.radians(_col(dec))),
        f"{t}tt": F.pmod(_col(ra), F.lit(360.0)) / 90.0,
    })
    df = _with_nested(df, f"{t}z", f"{t}st", f"{t}tt", nside, out)
    return df.drop(f"{t}z", f"{t}st", f"{t}tt")


def with_healpix_of_vector(df: DataFrame, x: str, y: str, z: str, nside: int, out: str) -> DataFrame:
    """Add the NESTED cell of the unit vector held in columns x, y, z."""
    t = "__hpv_"
    df = df.withColumns({
        f"{t}st": F.sqrt(F.col(x) * F.col(x) + F.col(y) * F.col(y)),
        f"{t}tt": F.pmod(F.degrees(F.atan2(F.col(y), F.col(x))), F.lit(360.0)) / 90.0,
    })
    df = _with_nested(df, z, f"{t}st", f"{t}tt", nside, out)
    return df.drop(f"{t}st", f"{t}tt")


# Face layout of the HEALPix base resolution: for faces 0 to 11, the ring
# index (in units of a face) of each face's southern corner, and its
# longitude index in units of 45 degrees.
FACE_RING = [2, 2, 2, 2, 3, 3, 3, 3, 4, 4, 4, 4]
FACE_LON = [1, 3, 5, 7, 0, 2, 4, 6, 1, 3, 5, 7]


def with_face_point(df: DataFrame, face: str, fx: str, fy: str, out: tuple[str, str, str]) -> DataFrame:
    """Add the unit vector of the point with face coordinates (fx, fy) in [0, 1] on a base face."""
    t = "__fp_"
    f = F.col(face)
    df = df.withColumns({
        f"{t}jr": F.element_at(F.array(*[F.lit(v) for v in FACE_RING]), (f + 1).cast("int"))
        - F.col(fx) - F.col(fy),
        f"{t}jp": F.element_at(F.array(*[F.lit(v) for v in FACE_LON]), (f + 1).cast("int")),
    })
    jr = F.col(f"{t}jr")
    df = df.withColumn(f"{t}nr", F.when(jr < 1, jr).when(jr > 3, F.lit(4.0) - jr).otherwise(F.lit(1.0)))
    nr = F.col(f"{t}nr")
    df = df.withColumns({
        f"{t}z": (F.when(jr < 1, F.lit(1.0) - nr * nr / 3.0)
                  .when(jr > 3, nr * nr / 3.0 - 1.0)
                  .otherwise((F.lit(2.0) - jr) * 2.0 / 3.0)),
        f"{t}phi": F.when(nr < 1e-15, F.lit(0.0)).otherwise(
            F.pmod(F.col(f"{t}jp") * nr + F.col(fx) - F.col(fy), F.lit(8.0)) * (math.pi / 4.0) / nr),
    })
    z, phi = F.col(f"{t}z"), F.col(f"{t}phi")
    df = df.withColumn(f"{t}st", F.sqrt(F.greatest(F.lit(0.0), F.lit(1.0) - z * z)))
    st = F.col(f"{t}st")
    df = df.withColumns({out[0]: st * F.cos(phi), out[1]: st * F.sin(phi), out[2]: z})
    return df.drop(*[c for c in df.columns if c.startswith(t)])


def cell_face_xy(pixel, nside: int) -> tuple[Column, Column, Column]:
    """(face, ix, iy) of a NESTED cell."""
    order = _check_nside(nside)
    p = _col(pixel).cast("long")
    face = F.floor(p / (nside * nside)).cast("long")
    local = F.pmod(p, F.lit(nside * nside).cast("long"))
    return face, _deinterleave(local, order, odd=False), _deinterleave(local, order, odd=True)


def with_cell_center(df: DataFrame, pixel: str, nside: int, ra_out: str, dec_out: str) -> DataFrame:
    """Add the (ra, dec) in degrees of the centre of the NESTED cell in column ``pixel``."""
    t = "__cc_"
    face, ix, iy = cell_face_xy(pixel, nside)
    df = df.withColumns({f"{t}f": face, f"{t}fx": (ix + 0.5) / nside, f"{t}fy": (iy + 0.5) / nside})
    df = with_face_point(df, f"{t}f", f"{t}fx", f"{t}fy", (f"{t}x", f"{t}y", f"{t}z"))
    df = df.withColumns({
        ra_out: F.pmod(F.degrees(F.atan2(F.col(f"{t}y"), F.col(f"{t}x"))), F.lit(360.0)),
        dec_out: F.degrees(F.asin(F.col(f"{t}z"))),
    })
    return df.drop(*[c for c in df.columns if c.startswith(t)])
