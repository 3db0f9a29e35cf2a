"""Positional cross-matching of two catalogs.

``radius_pairs`` is the spatial join.  Spark has no spatial join, and a bare
distance condition would become a nested-loop join, so the join gets
equi-join keys from a grid of cubes over the unit sphere:

1. each position becomes the unit vector (x, y, z);
2. ``c`` is the chord of the radius (slightly padded) and ``w = k * c``
   (k >= 2, default 4) the cube width;
3. a right row gets one key, ``floor(v / w)`` on each axis;
4. a left row gets every key from ``floor((v - c) / w)`` to
   ``floor((v + c) / w)`` on each axis: at most two per axis, eight in all;
5. the equi-join on the three keys is followed by the exact haversine test.

Every pair closer than the radius meets on exactly one key, so no pair is
produced twice and RA = 0 and the poles need no special case.  The keys do
not depend on the catalogs' HEALPix cells, so crowded cells do not become hot
join keys, and AQE's skew-join splitting handles hot cubes.  A narrow cube
(k = 4) keeps candidate pairs close to true pairs in crowded fields: a left
row lands in about (1 + 2/k)^3 = 3.4 cubes, and a cube holds (k/16)^3 = 1/64
of the objects a 16-chord cube would.

``nearest`` keeps, per left object, the pair with the smallest separation
(ties to the smaller right id).  It is an aggregation, so partial aggregation
right after the join reduces each left object's candidates before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyjoin.functions.sky import chord_of_arcsec, mean_ra, separation_arcsec, unit_vector

CHORD_PAD = 1.0 + 1e-6


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])


def _check_radius(radius_arcsec: float) -> None:
    if not radius_arcsec > 0:
        raise ValueError(f"radius must be positive, got {radius_arcsec}")


def radius_pairs(left: DataFrame, right: DataFrame, radius_arcsec: float = 1.0, *,
                 left_prefix: str = "left_", right_prefix: str = "right_",
                 cube_factor: float = 4.0) -> DataFrame:
    """Every (left, right) pair whose great-circle separation is strictly below the radius.

    Both inputs need ``ra`` and ``dec`` in degrees; all their columns are kept,
    prefixed, and ``sep_arcsec`` is added.  Positions must be usable (see
    :func:`skyjoin.functions.sky.usable_position`); filter or reject bad ones first.
    """
    _check_radius(radius_arcsec)
    if cube_factor < 2:
        raise ValueError("cube_factor must be at least 2")
    c = chord_of_arcsec(radius_arcsec) * CHORD_PAD
    w = cube_factor * c
    lp, rp = left_prefix, right_prefix
    L = _prefixed(left, lp)
    R = _prefixed(right, rp)

    lx, ly, lz = unit_vector(F.col(f"{lp}ra"), F.col(f"{lp}dec"))
    L = L.withColumns({"__lx": lx, "__ly": ly, "__lz": lz})
    for axis in ("x", "y", "z"):
        v = F.col(f"__l{axis}")
        L = L.withColumn(f"__k{axis}", F.explode(F.sequence(
            F.floor((v - c) / w), F.floor((v + c) / w))))
    L = L.drop("__lx", "__ly", "__lz")

    rx, ry, rz = unit_vector(F.col(f"{rp}ra"), F.col(f"{rp}dec"))
    R = R.withColumns({"__kx": F.floor(rx / w), "__ky": F.floor(ry / w), "__kz": F.floor(rz / w)})

    sep = separation_arcsec(F.col(f"{lp}ra"), F.col(f"{lp}dec"), F.col(f"{rp}ra"), F.col(f"{rp}dec"))
    pairs = L.join(R, ["__kx", "__ky", "__kz"], "inner").drop("__kx", "__ky", "__kz")
    return pairs.withColumn("sep_arcsec", sep).where(F.col("sep_arcsec") < radius_arcsec)


def nearest(pairs: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str],
            tie: Column) -> DataFrame:
    """Per left object, the pair with the smallest separation, ties to the smallest ``tie`` value.

    ``left_cols`` identify the left object (its id first); ``right_cols`` are
    carried from the chosen pair.
    """
    best = F.min(F.struct(F.col("sep_arcsec").alias("sep_arcsec"), tie.alias("__tie"),
                          *[F.col(c) for c in right_cols]))
    agg = pairs.groupBy(*left_cols).agg(best.alias("__best"))
    return agg.select(*left_cols, *[F.col(f"__best.{c}").alias(c) for c in right_cols],
                      F.col("__best.sep_arcsec").alias("sep_arcsec"))


def collapse_copies(right: DataFrame, tie: str, keep: Sequence[str]) -> DataFrame:
    """One right row per exact position: the one a nearest search would pick (smallest ``tie``).

    Rows at one position are equally near to every left object, so only the
    tie winner can ever be chosen; dropping the others is exact and stops
    piles of copies from multiplying candidate pairs.
    """
    best = F.min(F.struct(F.col(tie).alias(tie), *[F.col(c) for c in keep if c not in (tie, "ra", "dec")]))
    agg = right.groupBy("ra", "dec").agg(best.alias("__b"))
    return agg.select(*[F.col(f"__b.{c}").alias(c) if c not in ("ra", "dec") else F.col(c) for c in keep])


def with_pair_center(df: DataFrame, left_prefix: str, right_prefix: str, wrap_ra: bool = True) -> DataFrame:
    """Add ra, dec: the mean position of both sides (wrap-aware in RA by default)."""
    return df.withColumns({
        "ra": mean_ra(F.col(f"{left_prefix}ra"), F.col(f"{right_prefix}ra"), wrap=wrap_ra),
        "dec": (F.col(f"{left_prefix}dec") + F.col(f"{right_prefix}dec")) / 2,
    })


def match_statistics(nearest_pairs: DataFrame, left_cell: str, right_cell: str) -> DataFrame:
    """One row: nearest matches, those whose two cells differ, and the rest."""
    differ = ~F.col(left_cell).eqNullSafe(F.col(right_cell))
    return nearest_pairs.agg(
        F.count(F.lit(1)).alias("initial_matches"),
        F.count_if(differ).alias("lost_at_borders"),
        F.count_if(~differ).alias("final_matches"),
    )
