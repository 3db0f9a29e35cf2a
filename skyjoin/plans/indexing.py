"""Index-first loading: cell/group layouts, thin indexes and pruned reads.

Each published survey is laid out as ``healpix=<cell>/object_group_id=<g>/``
with a thin index (id, float32 position, cell, group) in ``_index/`` beside
the data.  A cross-match then runs on the two indexes alone, and only the
data partitions that hold matched objects are read: the partition list is
turned into a filter on the partition columns, which Spark applies while
listing files (``PartitionFilters``), before any payload byte is read.

Groups bound the size of every layout partition (``objects_per_group``), so
the layout has no hot partition even where a cell is crowded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyjoin.functions.sky import separation_arcsec, usable_position, with_healpix
from skyjoin.operators.match import nearest, radius_pairs
from skyjoin.operators.ranking import rank_within
from skyjoin.operators.rows import side_by_side
from skyjoin.plans.crossmatch import (
    DEFAULT_RADIUS,
    MERGED_COLUMNS,
    merge_payloads,
    nearest_pairs,
    same_cell,
)
from skyjoin.plans.published import (
    PUBLISHED_IMAGE_COLUMNS,
    published_images,
    published_spectra,
    thin_images,
    thin_spectra,
)
from skyjoin.session import new_run_dir
from skyjoin.sources.kept import kept_dataset, read_or_none
from skyjoin.sources.sinks import read_description, write_dataset
from skyjoin.sources.tables import read_table, table_path

INDEX_FOLDER = "_index"
# In a refreshed layout: which folder holds each cell.
CELLS_FOLDER = "_cells"
CELLS_SCHEMA = "healpix int, folder string"
DEFAULT_OBJECTS_PER_GROUP = 10_000
# Objects that one task sorts and writes on average; it never has less than a whole group.
OBJECTS_PER_TASK = 1_000
GROUP_COLUMN = "object_group_id"
GROUP_COLUMN_ALIASES = ("object_id_group",)
INDEX_COLUMNS = ["object_id", "ra", "dec", "healpix", GROUP_COLUMN]
INDEX_TYPES = {"object_id": T.StringType(), "ra": T.FloatType(), "dec": T.FloatType(),
               "healpix": T.IntegerType(), GROUP_COLUMN: T.ShortType()}
INDEX_SCHEMA = T.StructType([T.StructField(c, INDEX_TYPES[c]) for c in INDEX_COLUMNS])
# Combined partition key healpix * PARTITION_KEY_BASE + group; groups stay below it.
PARTITION_KEY_BASE = 1 << 16
# Positions in an index are single precision: two of them can be this far (arcsec) from the true separation.
INDEX_ROUNDING = 0.3
# Rows of a file are in the order of cells this fine (about 50 arcsec), so that neighbours are stored together.
ROW_ORDER_NSIDE = 4096
# The default rule of a pruned read; None instead means no rule, so every partition is read.
POSITIONS = "positions"
MAX_CELL = 12 * 16 * 16 - 1

SURVEYS = ("spectra", "images")


# ---------------------------------------------------------------------------
# Building
# ---------------------------------------------------------------------------

def index_rows(thin: DataFrame, objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP) -> DataFrame:
    """Thin index of a published survey: objects numbered within each cell by id text into groups."""
    if objects_per_group < 1:
        raise ValueError("objects_per_group must be positive")
    ranked = rank_within(thin.select("object_id", "ra", "dec", "healpix"), ["healpix"], ["object_id"])
    return ranked.select(
        F.col("object_id").cast("string"), F.col("ra").cast("float"), F.col("dec").cast("float"),
        F.col("healpix").cast("int"),
        F.floor(F.col("rank") / objects_per_group).cast("smallint").alias(GROUP_COLUMN))


def with_groups(spark: SparkSession, rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add each row's object_group_id.

    A group is a contiguous range of ids within its cell, so the number of
    groups that start at or before an id gives its group.  The sorted starts,
    one row per cell, are written first: with their size known, Spark
    broadcasts them while they are small and joins them otherwise.  A row
    whose cell or id lies before every group is an error.
    """
    starts = (index.groupBy("healpix", GROUP_COLUMN).agg(F.min("object_id").alias("start"))
              .groupBy(F.col("healpix").cast("long").alias("healpix"))
              .agg(F.sort_array(F.collect_list("start")).alias("__starts")))
    path = f"{new_run_dir(spark, 'group_starts')}/starts"
    starts.write.parquet(path)
    group = F.size(F.filter("__starts", lambda start: start <= F.col("object_id"))) - 1
    placed = F.when(group >= 0, group).otherwise(F.raise_error(F.lit("a row's cell is missing from the index")))
    return (rows.join(spark.read.schema(starts.schema).parquet(path), "healpix", "left")
            .withColumn(GROUP_COLUMN, placed.cast("smallint")).drop("__starts"))


def write_cells(rows: DataFrame, n_rows: int, path: str, description: str) -> None:
    """Write rows, ``n_rows`` in all, under their cell and group, ordered along the sky within each file.

    Parquet keeps the range of ra and dec of every stretch of rows, so a
    search of a small area skips most of the payload of a cell.
    """
    write_dataset(with_healpix(rows, nside=ROW_ORDER_NSIDE, out="__along_sky"), path, partition_by=("healpix", GROUP_COLUMN),
                  order_by=("__along_sky",), tasks=max(rows.sparkSession.sparkContext.defaultParallelism, n_rows // OBJECTS_PER_TASK), description=description)


def write_layout(spark: SparkSession, published: DataFrame, index: DataFrame, path: str,
                 description: str, index_folder: str = INDEX_FOLDER) -> str:
    """Write the published rows under their cell and group, then the index folder.

    The payload is written once.  The index is written last, so a reader
    never finds an index that points at data not yet written.
    """
    write_cells(with_groups(spark, published, index), index.count(), path, description)
    index.write.parquet(f"{path}/{index_folder}")
    return path


def build_layout(spark: SparkSession, folder: str, survey: str, objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP,
                 index_folder: str = INDEX_FOLDER) -> str:
    """The layout folder of a published survey, written on first use and kept while the raw files stay the same."""
    plan, thin, tables = {"spectra": (published_spectra, thin_spectra, ("spec_raw", "spec_catalog")),
                          "images": (published_images, thin_images, ("img_raw", "img_catalog"))}[survey]

    def write(path: str) -> None:
        index = checked_index(index_rows(thin(spark, folder), objects_per_group), survey)
        write_layout(spark, plan(spark, folder), index, path,
                     f"Published {survey} laid out by cell and object group.", index_folder)

    name = f"{survey}_layout-{objects_per_group}-{index_folder}"
    return kept_dataset(spark, name, [table_path(folder, t) for t in tables], write)


def build_layouts(spark: SparkSession, folder: str, objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP,
                  index_folder: str = INDEX_FOLDER) -> dict[str, str]:
    """The layout folders of both published surveys (see :func:`build_layout`)."""
    return {survey: build_layout(spark, folder, survey, objects_per_group, index_folder) for survey in SURVEYS}


# ---------------------------------------------------------------------------
# Reading and checking
# ---------------------------------------------------------------------------

def read_index(spark: SparkSession, layout: str, folder: str = INDEX_FOLDER) -> DataFrame:
    """The thin index of a layout; a group column named object_id_group is read as object_group_id."""
    df = spark.read.parquet(f"{layout}/{folder}")
    for alias in GROUP_COLUMN_ALIASES:
        if alias in df.columns and GROUP_COLUMN not in df.columns:
            df = df.withColumnRenamed(alias, GROUP_COLUMN)
    return df


def index_schema_problems(index: DataFrame) -> list[str]:
    types = {f.name: f.dataType for f in index.schema.fields}
    problems = []
    for name, want in INDEX_TYPES.items():
        if name not in types:
            problems.append(f"missing column {name}")
        elif types[name] != want:
            problems.append(f"column {name} is {types[name].simpleString()}, expected {want.simpleString()}")
    return problems


def validate_index(index: DataFrame, survey: str) -> DataFrame:
    """One row of counts for an index; raises ``ValueError`` on a missing or mistyped column."""
    problems = index_schema_problems(index)
    if problems:
        raise ValueError(f"index of {survey}: " + "; ".join(problems))
    any_null = F.lit(False)
    for c in INDEX_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    bad = (~usable_position("ra", "dec") | (F.col("healpix") < 0) | (F.col("healpix") > MAX_CELL))
    counts = index.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_if(any_null).alias("null_rows"),
                       F.count_if(~any_null & bad).alias("out_of_range_rows"))
    dups = (index.groupBy("object_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .agg(F.count(F.lit(1)).alias("duplicate_ids")))
    return side_by_side(counts, dups).select(
        F.lit(survey).alias("survey"), F.lit(True).alias("schema_ok"), "n_rows", "null_rows",
        "duplicate_ids", "out_of_range_rows")


def checked_index(index: DataFrame, survey: str) -> DataFrame:
    """The index itself, if its columns are right and every object is in it once."""
    counts = validate_index(index, survey).first()
    if counts["null_rows"] or counts["duplicate_ids"]:
        raise ValueError(f"index of {survey}: {counts['null_rows']} rows with nulls, {counts['duplicate_ids']} repeated ids")
    return index


def list_partitions_of(index: DataFrame) -> DataFrame:
    return index.groupBy("healpix", GROUP_COLUMN).agg(F.count(F.lit(1)).alias("n_objects"))


def partition_key(healpix="healpix", group=GROUP_COLUMN) -> F.Column:
    return F.col(healpix).cast("long") * PARTITION_KEY_BASE + F.col(group).cast("long")


def layout_rows(spark: SparkSession, layout: str, schema: T.StructType) -> DataFrame:
    """All rows of a layout; a refreshed one reads the cells it left alone where they were written."""
    cells = read_or_none(spark, f"{layout}/{CELLS_FOLDER}", CELLS_SCHEMA)
    if cells is None:
        return spark.read.schema(schema).parquet(layout)
    rows = spark.createDataFrame([], schema)
    for found in cells.groupBy("folder").agg(F.collect_set("healpix").alias("cells")).collect():
        rows = rows.unionByName(spark.read.schema(schema).parquet(found["folder"]).where(F.col("healpix").isin(found["cells"])))
    return rows


def read_partitions(spark: SparkSession, layout: str, schema: T.StructType,
                    partitions: DataFrame | None) -> DataFrame:
    """Rows of a layout, restricted to the given (healpix, object_group_id) partitions.

    ``partitions=None`` reads every partition.  The partition list becomes a
    filter on the partition columns, so Spark skips the other folders; it is
    never longer than the list of folders that Spark itself keeps.
    """
    df = layout_rows(spark, layout, schema)
    if partitions is None:
        return df
    wanted = [row["k"] for row in partitions.select(partition_key().alias("k")).distinct().collect()]
    return df.where(partition_key().isin(wanted))


def layout_schema(stored: T.StructType) -> T.StructType:
    """Schema to read a layout with: the stored row schema, partition columns typed as written."""
    fields = [f for f in stored.fields if f.name not in ("healpix", GROUP_COLUMN)]
    return T.StructType(fields + [T.StructField("healpix", T.IntegerType()),
                                  T.StructField(GROUP_COLUMN, T.ShortType())])


# ---------------------------------------------------------------------------
# Matching on indexes
# ---------------------------------------------------------------------------

Matcher = Callable[[DataFrame, DataFrame], DataFrame]


def index_side(index: DataFrame, with_tie: bool = False) -> DataFrame:
    cols = [F.col("object_id"), F.col("ra").cast("double").alias("ra"), F.col("dec").cast("double").alias("dec"),
            F.col("healpix").cast("long").alias("healpix")]
    if with_tie:
        cols.append(F.col("object_id").cast("long").alias("id_num"))
    return index.select(*cols)


def positional_matcher(radius: float = DEFAULT_RADIUS, same_cell_rule: bool = True) -> Matcher:
    """Nearest image within the radius of each spectrum, on index positions."""
    def match(spec_index: DataFrame, img_index: DataFrame) -> DataFrame:
        near = nearest_pairs(index_side(spec_index), index_side(img_index, with_tie=True), radius,
                             "spec_", "img_", "id_num")
        return same_cell(near, "spec_", "img_") if same_cell_rule else near
    return match


def matched_partitions_of(pairs: DataFrame, spec_index: DataFrame, img_index: DataFrame) -> DataFrame:
    """(survey, healpix, object_group_id, n_matched) for every partition holding a matched object."""
    def side(ids: DataFrame, index: DataFrame, survey: str) -> DataFrame:
        hit = index.join(ids.distinct(), "object_id", "left_semi")
        return hit.groupBy("healpix", GROUP_COLUMN).agg(F.count(F.lit(1)).alias("n_matched")).select(
            F.lit(survey).alias("survey"), "healpix", GROUP_COLUMN, "n_matched")
    return side(pairs.select(F.col("spec_object_id").alias("object_id")), spec_index, "spectra").unionByName(
        side(pairs.select(F.col("img_object_id").alias("object_id")), img_index, "images"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def index_surveys(spark: SparkSession, folder: str, objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP) -> DataFrame:
    """Lay out both published surveys by cell and group; returns the index rows of both."""
    layouts = build_layouts(spark, folder, objects_per_group)
    return scan_index_of(spark, layouts)


def scan_index_of(spark: SparkSession, layouts: dict[str, str], folder: str = INDEX_FOLDER) -> DataFrame:
    out = None
    for survey in SURVEYS:
        part = read_index(spark, layouts[survey], folder).select(F.lit(survey).alias("survey"), *INDEX_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def scan_index(spark: SparkSession, folder: str, index_folder: str = INDEX_FOLDER) -> DataFrame:
    """Indexes of both surveys as written by the layout job below ``index_folder`` (a name that starts with "_")."""
    return scan_index_of(spark, build_layouts(spark, folder, index_folder=index_folder), index_folder)


def validate_indexes(spark: SparkSession, folder: str) -> DataFrame:
    layouts = build_layouts(spark, folder)
    return validate_index(read_index(spark, layouts["spectra"]), "spectra").unionByName(
        validate_index(read_index(spark, layouts["images"]), "images"))


def _stored_indexes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    layouts = build_layouts(spark, folder)
    return read_index(spark, layouts["spectra"]), read_index(spark, layouts["images"])


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (cell, group) partitions of each survey index with their object counts."""
    spec, img = _stored_indexes(spark, folder)
    return list_partitions_of(spec).select(F.lit("spectra").alias("survey"), "*").unionByName(
        list_partitions_of(img).select(F.lit("images").alias("survey"), "*"))


def matched_partitions(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per survey, the (cell, group) partitions holding objects of the final spectra-image matches."""
    from skyjoin.plans.crossmatch import matched_catalog_spectra_images
    spec, img = _stored_indexes(spark, folder)
    return matched_partitions_of(matched_catalog_spectra_images(spark, folder, radius), spec, img)


def index_pruning_report(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per survey: all partitions and rows of the layout against those a pruned read needs."""
    all_parts = list_partitions(spark, folder).groupBy("survey").agg(
        F.count(F.lit(1)).alias("partitions_total"), F.sum("n_objects").alias("rows_total"))
    needed = (matched_partitions(spark, folder, radius)
              .join(list_partitions(spark, folder), ["survey", "healpix", GROUP_COLUMN])
              .groupBy("survey").agg(F.count(F.lit(1)).alias("partitions_needed"),
                                     F.sum("n_objects").alias("rows_needed")))
    out = all_parts.join(needed, "survey", "left")
    return out.select("survey", "partitions_total",
                      F.coalesce("partitions_needed", F.lit(0)).cast("long").alias("partitions_needed"),
                      F.col("rows_total").cast("long"),
                      F.coalesce("rows_needed", F.lit(0)).cast("long").alias("rows_needed"))


def scan_matched_partitions(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS,
                            matcher: Matcher | str | None = POSITIONS) -> DataFrame:
    """Image layout rows of every partition holding a matched image.

    By default the matches are those of the spectra-image cross-match; a
    function of the two indexes sets another rule, and with None every
    partition is needed.
    """
    layouts = build_layouts(spark, folder)
    spec_index, img_index = read_index(spark, layouts["spectra"]), read_index(spark, layouts["images"])
    schema = layout_schema(read_description(spark, layouts["images"])["schema"])
    parts = None
    if matcher is not None:
        if matcher == POSITIONS:
            from skyjoin.plans.crossmatch import matched_catalog_spectra_images
            pairs = matched_catalog_spectra_images(spark, folder, radius)
        else:
            pairs = matcher(spec_index, img_index)
        parts = matched_partitions_of(pairs, spec_index, img_index).where(F.col("survey") == "images")
    rows = read_partitions(spark, layouts["images"], schema, parts)
    return rows.select(*PUBLISHED_IMAGE_COLUMNS, GROUP_COLUMN).withColumn("healpix", F.col("healpix").cast("long"))


def candidate_pairs(spec_index: DataFrame, img_index: DataFrame, radius: float) -> DataFrame:
    """All pairs that can lie within the radius, given the rounding of index positions."""
    return radius_pairs(index_side(spec_index), index_side(img_index), radius + INDEX_ROUNDING,
                        left_prefix="spec_", right_prefix="img_").select("spec_object_id", "img_object_id", "sep_arcsec")


def settle_pairs(candidates: DataFrame, spectra: DataFrame, images: DataFrame, radius: float) -> DataFrame:
    """Of candidate pairs, the nearest image of each spectrum by exact positions, if their cells agree.

    sep_arcsec stays the separation of the index positions.
    """
    def side(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(prefix + c) for c in ("object_id", "ra", "dec", "healpix")])

    pairs = candidates.withColumnRenamed("sep_arcsec", "index_sep").join(side(spectra, "spec_"), "spec_object_id") \
        .join(side(images, "img_"), "img_object_id")
    exact = separation_arcsec(F.col("spec_ra"), F.col("spec_dec"), F.col("img_ra"), F.col("img_dec"))
    near = nearest(pairs.withColumn("sep_arcsec", exact).where(F.col("sep_arcsec") < radius), ["spec_object_id", "spec_healpix"],
                   ["img_object_id", "img_healpix", "index_sep"], F.col("img_object_id").cast("long"))
    return same_cell(near, "spec_", "img_").select("spec_object_id", "img_object_id", F.col("index_sep").alias("sep_arcsec"))


def cross_match_layouts(spark: SparkSession, layouts: dict[str, str], radius: float = DEFAULT_RADIUS,
                        matcher: Matcher | str | None = POSITIONS) -> DataFrame:
    """Cross-match two existing layouts: match their indexes, read only needed partitions, merge.

    ``layouts`` maps 'spectra' and 'images' to layout folders written by
    :func:`write_layout`; their stored schemas are used to read them.  The
    indexes name the candidates and so the partitions; the exact positions
    there settle which image is nearest.  A function as ``matcher`` chooses
    the pairs itself; with None the usual pairs are found, but every
    partition is read.
    """
    spec_index, img_index = read_index(spark, layouts["spectra"]), read_index(spark, layouts["images"])
    run = new_run_dir(spark, "cross_match_layouts")

    def written(pairs: DataFrame, name: str) -> DataFrame:
        pairs.write.parquet(f"{run}/{name}")
        return spark.read.schema(pairs.schema).parquet(f"{run}/{name}")

    own_rule = matcher is not None and matcher != POSITIONS
    pairs = written(matcher(spec_index, img_index) if own_rule else candidate_pairs(spec_index, img_index, radius), "candidates")
    parts = None if matcher is None else matched_partitions_of(pairs, spec_index, img_index)

    def side(survey: str) -> DataFrame:
        p = None if parts is None else parts.where(F.col("survey") == survey)
        schema = read_description(spark, layouts[survey])["schema"]
        rows = read_partitions(spark, layouts[survey], layout_schema(schema), p)
        return rows.withColumn("healpix", F.col("healpix").cast("long"))

    spectra, images = side("spectra"), side("images")
    if not own_rule:
        pairs = written(settle_pairs(pairs, spectra, images, radius), "pairs")
    return merge_payloads(pairs, spectra, images).select(*MERGED_COLUMNS)


def index_first_cross_match(spark: SparkSession, folder: str, radius: float = DEFAULT_RADIUS,
                            matcher: Matcher | str | None = POSITIONS, layouts: dict[str, str] | None = None) -> DataFrame:
    """Cross-match index-first (see :func:`cross_match_layouts`), on existing layouts or on new ones."""
    return cross_match_layouts(spark, layouts or build_layouts(spark, folder), radius, matcher)


def assign_groups(spark: SparkSession, folder: str, objects_per_group: int = DEFAULT_OBJECTS_PER_GROUP) -> DataFrame:
    """Photometric objects numbered within each cell by id into groups of bounded size."""
    phot = read_table(spark, folder, "phot_catalog").select("object_id", "healpix")
    ranked = rank_within(phot, ["healpix"], ["object_id"])
    return ranked.select("object_id", "healpix",
                         F.floor(F.col("rank") / objects_per_group).cast("int").alias(GROUP_COLUMN))


def wide_border_aware_matcher(radius: float = 1.5) -> Matcher:
    """A user rule: nearest image within a wider radius, keeping pairs across cell borders."""
    return positional_matcher(radius, same_cell_rule=False)


def custom_matcher(spark: SparkSession, folder: str, matcher: Matcher | None = None) -> DataFrame:
    """Partitions chosen by a user's matching rule over the two indexes (default: a wide, border-aware rule)."""
    spec, img = _stored_indexes(spark, folder)
    pairs = (matcher or wide_border_aware_matcher())(spec, img)
    return matched_partitions_of(pairs, spec, img)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), appended to PUBLISHED_SURVEYS_SQL: index
# rows ranked within each cell by id text, groups of 10000.
# ---------------------------------------------------------------------------

INDEX_ROWS_SQL = """,
idx AS (
  SELECT 'spectra' AS survey, object_id, CAST(ra AS FLOAT) AS ra, CAST(dec AS FLOAT) AS dec,
    CAST(healpix AS INTEGER) AS healpix,
    CAST((row_number() OVER (PARTITION BY healpix ORDER BY object_id) - 1) // 10000 AS SMALLINT) AS object_group_id
  FROM spec_pub
  UNION ALL
  SELECT 'images', object_id, CAST(ra AS FLOAT), CAST(dec AS FLOAT), CAST(healpix AS INTEGER),
    CAST((row_number() OVER (PARTITION BY healpix ORDER BY object_id) - 1) // 10000 AS SMALLINT)
  FROM img_pub)
"""

INDEX_SURVEYS_SQL = INDEX_ROWS_SQL + """
SELECT * FROM idx
"""

LIST_PARTITIONS_SQL = INDEX_ROWS_SQL + """
SELECT survey, healpix, object_group_id, count(*) AS n_objects FROM idx GROUP BY ALL
"""

# Appended to PUBLISHED_SURVEYS_SQL + SPECTRA_IMAGES_NEAREST_SQL.
MATCHED_PARTITIONS_SQL = INDEX_ROWS_SQL + """,
fin AS (SELECT * FROM nearest WHERE spec_healpix = img_healpix),
contributed AS (
  SELECT DISTINCT 'spectra' AS survey, spec_object_id AS object_id FROM fin
  UNION ALL SELECT DISTINCT 'images', img_object_id FROM fin)
SELECT i.survey, i.healpix, i.object_group_id, count(DISTINCT i.object_id) AS n_matched
FROM idx i JOIN contributed c ON c.survey = i.survey AND c.object_id = i.object_id
GROUP BY ALL
"""

INDEX_PRUNING_REPORT_SQL = INDEX_ROWS_SQL + """,
fin AS (SELECT * FROM nearest WHERE spec_healpix = img_healpix),
contributed AS (
  SELECT DISTINCT 'spectra' AS survey, spec_object_id AS object_id FROM fin
  UNION ALL SELECT DISTINCT 'images', img_object_id FROM fin),
parts AS (SELECT survey, healpix, object_group_id, count(*) AS n_objects FROM idx GROUP BY ALL),
needed AS (
  SELECT DISTINCT i.survey, i.healpix, i.object_group_id
  FROM idx i JOIN contributed c ON c.survey = i.survey AND c.object_id = i.object_id)
SELECT p.survey, count(*) AS partitions_total, count(n.survey) AS partitions_needed,
  sum(p.n_objects) AS rows_total, coalesce(sum(p.n_objects) FILTER (WHERE n.survey IS NOT NULL), 0) AS rows_needed
FROM parts p LEFT JOIN needed n
  ON n.survey = p.survey AND n.healpix = p.healpix AND n.object_group_id = p.object_group_id
GROUP BY p.survey
"""

# Standalone.
ASSIGN_GROUPS_SQL = """
SELECT object_id, healpix,
  CAST((row_number() OVER (PARTITION BY healpix ORDER BY object_id) - 1) // 10000 AS INTEGER) AS object_group_id
FROM phot_catalog
"""
