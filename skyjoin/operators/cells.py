"""Adjacent HEALPix cells, for border-aware work on cell-partitioned data.

Two cells are adjacent when they share an edge or a corner.  Every shared
edge ends in shared corners, so the cells adjacent to C are exactly the
cells that touch one of C's four corners.  They are found geometrically:
points a tiny step away from each corner, in many directions around it, fall
in every cell meeting at that corner.  This needs no face-adjacency tables
and is symmetric by construction.

Only the distinct cells present in the input are expanded, so the table is
bounded by the number of cells (12 * nside^2), whatever the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyjoin.functions.sky import cell_face_xy, with_face_point, with_healpix_of_vector
from skyjoin.session import ensure_checkpoint_dir

# Directions sampled around each corner; cells meet at corners at angles far
# wider than 360 / 24 degrees.
N_DIRECTIONS = 24
# Step away from a corner, as a fraction of a cell's angular size (about 1 / nside radians).
STEP_FRACTION = 1e-4
# Largest neighbour table that is broadcast to the tasks reading the rows.
MAX_BROADCAST_CELLS = 5_000_000


def neighbor_table(cells: DataFrame, cell_col: str, nside: int) -> DataFrame:
    """(cell, neighbor) for every distinct cell in ``cells`` and each cell sharing an edge or corner, itself included."""
    eps = STEP_FRACTION / nside
    face, ix, iy = cell_face_xy("cell", nside)
    df = cells.select(F.col(cell_col).cast("long").alias("cell")).distinct()
    df = df.select("cell", face.alias("f"), ix.alias("ix"), iy.alias("iy"))
    df = df.withColumn("d", F.explode(F.array(*[F.array(F.lit(a), F.lit(b)) for a in (0, 1) for b in (0, 1)])))
    df = df.select("cell", "f", ((F.col("ix") + F.col("d")[0]) / nside).alias("fx"),
                   ((F.col("iy") + F.col("d")[1]) / nside).alias("fy"))
    df = with_face_point(df, "f", "fx", "fy", ("cx", "cy", "cz")).select("cell", "cx", "cy", "cz")
    # Tangent basis at the corner: east (or x at the poles) and its cross product with the corner.
    rho = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2)
    polar = rho < 1e-12
    df = df.withColumns({
        "e1x": F.when(polar, F.lit(1.0)).otherwise(-F.col("cy") / rho),
        "e1y": F.when(polar, F.lit(0.0)).otherwise(F.col("cx") / rho),
    })
    df = df.withColumns({
        "e2x": -F.col("cz") * F.col("e1y"),
        "e2y": F.col("cz") * F.col("e1x"),
        "e2z": F.col("cx") * F.col("e1y") - F.col("cy") * F.col("e1x"),
    })
    angles = [2 * math.pi * k / N_DIRECTIONS for k in range(N_DIRECTIONS)]
    df = df.withColumn("t", F.explode(F.array(*[F.lit(a) for a in angles])))
    c, s = F.cos("t") * eps, F.sin("t") * eps
    df = df.select("cell",
                   (F.col("cx") + c * F.col("e1x") + s * F.col("e2x")).alias("px"),
                   (F.col("cy") + c * F.col("e1y") + s * F.col("e2y")).alias("py"),
                   (F.col("cz") + s * F.col("e2z")).alias("pz"))
    norm = F.sqrt(F.col("px") ** 2 + F.col("py") ** 2 + F.col("pz") ** 2)
    df = df.select("cell", (F.col("px") / norm).alias("px"), (F.col("py") / norm).alias("py"),
                   (F.col("pz") / norm).alias("pz"))
    df = with_healpix_of_vector(df, "px", "py", "pz", nside, "neighbor")
    return df.select("cell", "neighbor").distinct()


def expand_neighbors(df: DataFrame, cell_col: str, nside: int, out: str = "neighbor_healpix") -> DataFrame:
    """Each row of ``df`` once per cell in its own cell's neighbourhood (own cell included).

    The neighbour table is computed for the distinct cells present and
    checkpointed, which also keeps its long cell expressions out of the
    plan that joins it back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    table = neighbor_table(df.select(cell_col), cell_col, nside).checkpoint()
    if 12 * nside * nside * 9 <= MAX_BROADCAST_CELLS:
        table = F.broadcast(table)
    joined = df.join(table, F.col(cell_col).cast("long") == F.col("cell"))
    return joined.select(*df.columns, F.col("neighbor").alias(out))
