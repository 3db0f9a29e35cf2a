"""Sky objects: the detections of all surveys that belong together.

Detections closer than the radius are linked, and everything that is connected
by links is one object.  Listing all links would take the square of a crowded
field, so detections are first put into cubes so small that all in one cube are
linked.  A cube then stands for its detections:

1. cubes whose first detections are linked are joined, which settles nearly all;
2. what that leaves apart although some pair might still be close enough is
   tested pair by pair, between the detections near the other cube only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.functions.sky import chord_of_arcsec, separation_arcsec, unit_vector, usable_position
from skyjoin.operators.components import components
from skyjoin.operators.match import CHORD_PAD, radius_pairs
from skyjoin.plans.crossmatch import DEFAULT_RADIUS
from skyjoin.plans.published import PUBLISHED_SURVEYS_SQL, thin_images, thin_spectra
from skyjoin.session import checkpointed
from skyjoin.sources.tables import read_table

AXES = ("x", "y", "z")


def _gap(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Squared distance of two boxes, or of a point and a box, given by the prefixes of their bounds."""
    apart = [F.greatest(F.col(low + i) - F.col(other_high + i), F.col(other_low + i) - F.col(high + i), F.lit(0.0)) for i in AXES]
    return sum((a * a for a in apart[1:]), apart[0] * apart[0])


def _close_pairs(points: DataFrame, pairs: DataFrame, radius: float, reach: float) -> DataFrame:
    """Those of ``pairs`` of cubes that hold two detections closer than the radius."""
    def near(side: str, other: str) -> DataFrame:
        boxes = pairs.select("a_node", "b_node", F.col(f"{side}_node.cube").alias("cube"), *[f"{other}_{end}{i}" for end in ("low_", "high_") for i in AXES])
        found = points.join(boxes, "cube").where(_gap("", "", f"{other}_low_", f"{other}_high_") < reach * reach)
        return found.select("a_node", "b_node", F.col("ra").alias(f"{side}_ra"), F.col("dec").alias(f"{side}_dec")).distinct()

    both = near("a", "b").join(near("b", "a"), ["a_node", "b_node"])
    return both.where(separation_arcsec("a_ra", "a_dec", "b_ra", "b_dec") < radius).select("a_node", "b_node").distinct()


def link_detections(detections: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """``detections`` (survey, object_id, ra, dec) with the ``sky_object`` each belongs to.

    Its field ``id`` is the smallest '<survey>:<object_id>' of the object in
    text order.  Positions must be usable.
    """
    if not radius > 0:
        raise ValueError(f"radius must be positive, got {radius}")
    reach = chord_of_arcsec(radius) * CHORD_PAD
    width = 0.999 * chord_of_arcsec(radius) / math.sqrt(3)
    x, y, z = unit_vector("ra", "dec")
    points = detections.withColumns({"x": x, "y": y, "z": z, "id": F.concat_ws(":", "survey", "object_id")})
    points = points.withColumn("cube", F.struct(*[F.floor(F.col(i) / width).alias(i) for i in AXES]))

    bounds = [f(i).alias(f"{name}_{i}") for name, f in (("low", F.min), ("high", F.max)) for i in AXES]
    cubes = points.groupBy("cube").agg(F.min(F.struct("id", "ra", "dec")).alias("first"), F.count("*").alias("n"), *bounds)
    cubes = checkpointed(cubes.select(F.struct("first.id", "cube").alias("node"), "first.ra", "first.dec", "n",
                                      *[f"{end}_{i}" for end in ("low", "high") for i in AXES]))

    # Any link between two cubes puts their first detections within three radii.
    pairs = radius_pairs(cubes, cubes, 3 * radius, left_prefix="a_", right_prefix="b_").where("a_node < b_node")
    linked, crowded = F.col("sep_arcsec") < radius, (F.col("a_n") > 1) | (F.col("b_n") > 1)
    pairs = checkpointed(pairs.withColumn("linked", linked).where(linked | crowded & (_gap("a_low_", "a_high_", "b_low_", "b_high_") < reach * reach)))
    roots = components(pairs.where("linked").select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))

    def rooted(rows: DataFrame, node: str, out: str, known: DataFrame) -> DataFrame:
        """Add as ``out`` the root of the node, which is the node itself where it has no link."""
        known = known.select(F.col("node").alias("known_node"), F.col("root").alias("known_root"))
        return rows.join(known, F.col(node) == F.col("known_node"), "left").withColumn(out, F.coalesce("known_root", node)).drop("known_node", "known_root")

    open_pairs = rooted(rooted(pairs.where("not linked"), "a_node", "a_root", roots), "b_node", "b_root", roots).where("a_root <> b_root")
    open_pairs = checkpointed(open_pairs)
    labels = rooted(cubes.select("node"), "node", "root", roots)
    if not open_pairs.isEmpty():
        close = open_pairs.join(_close_pairs(points, open_pairs, radius, reach), ["a_node", "b_node"])
        labels = rooted(labels, "root", "root", components(close.select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))))
    labels = labels.select(F.col("node.cube").alias("cube"), F.col("root").alias("sky_object"))
    return points.join(labels, "cube").select(*detections.columns, "sky_object")


def sky_object_catalog(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Every detection of the three surveys with the id and the size of its sky object.

    Spectra and images are those published, photometric objects those with a
    usable position.
    """
    phot = read_table(spark, folder, "phot_catalog").where(usable_position("ra", "dec"))
    surveys = {"spectra": thin_spectra(spark, folder), "images": thin_images(spark, folder), "phot": phot}
    rows = [df.select(F.lit(name).alias("survey"), F.col("object_id").cast("string").alias("object_id"), "ra", "dec") for name, df in surveys.items()]
    linked = checkpointed(link_detections(rows[0].unionByName(rows[1]).unionByName(rows[2]), radius).select("survey", "object_id", "sky_object"))
    sizes = linked.groupBy("sky_object").agg(*[F.count_if(F.col("survey") == name).alias(f"n_{name}") for name in surveys])
    return linked.join(sizes, "sky_object").select("survey", "object_id", F.col("sky_object.id").alias("sky_object_id"), *[f"n_{name}" for name in surveys])


# Reference SQL (DuckDB dialect): every link by brute force, followed from each detection to all it reaches.
SKY_OBJECT_CATALOG_SQL = PUBLISHED_SURVEYS_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
detections AS (
  SELECT 'spectra' AS survey, object_id, ra, dec FROM spec_pub
  UNION ALL SELECT 'images', object_id, ra, dec FROM img_pub
  UNION ALL SELECT 'phot', CAST(object_id AS VARCHAR), ra, dec FROM phot_catalog
    WHERE ra >= 0 AND ra < 360 AND dec >= -90 AND dec <= 90 AND NOT isnan(ra) AND NOT isnan(dec)),
named AS (SELECT *, survey || ':' || object_id AS id FROM detections),
links AS (
  SELECT a.id AS a, b.id AS b FROM named a JOIN named b ON b.dec BETWEEN a.dec - 0.0003 AND a.dec + 0.0003
  WHERE degrees(2 * asin(sqrt(least(1, pow(sin(radians(b.dec - a.dec) / 2), 2)
    + cos(radians(a.dec)) * cos(radians(b.dec)) * pow(sin(radians(b.ra - a.ra) / 2), 2))))) * 3600 < 1.0),
reached AS (
  SELECT a AS origin, b AS id FROM links
  UNION SELECT r.origin, l.b FROM reached r JOIN links l ON l.a = r.id),
objects AS (SELECT origin AS id, min(id) AS sky_object_id FROM reached GROUP BY origin),
labelled AS (SELECT n.survey, n.object_id, o.sky_object_id FROM named n JOIN objects o ON o.id = n.id)
SELECT *, count(*) FILTER (WHERE survey = 'spectra') OVER w AS n_spectra,
  count(*) FILTER (WHERE survey = 'images') OVER w AS n_images, count(*) FILTER (WHERE survey = 'phot') OVER w AS n_phot
FROM labelled WINDOW w AS (PARTITION BY sky_object_id)
"""
