"""Latest-delivery selection and validation of raw survey rows.

A survey object can be delivered several times: exact repeats of a file and
re-processed ``.v2`` files.  Ingest keeps, per object, the row of the latest
delivery (latest ``arrived_at``, then greatest ``source_file``) and sends it
to quarantine when its arrays are unusable.

Whole surveys are read from files, and there :func:`latest_deliveries` picks
the rows on thin columns.  Elsewhere the selection is a top-1 per key,
``row_number() = 1`` over the delivery order.  Spark plans it with a partial group limit before the shuffle, so
each map task forwards at most one row per object: an object delivered very
many times (or a hot key holding a large share of rows) is reduced on the
map side and never lands whole in one task.  Unused columns are pruned
below the window, so thin queries never move payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyjoin.operators.shaping import shaped_image_rows, shaped_spectrum_rows
from skyjoin.session import checkpointed
from skyjoin.sources.tables import IMAGE_MEASUREMENTS, SPECTRUM_FLOATS

DELIVERY_ORDER = ("arrived_at", "source_file")
# Largest number of repeatedly delivered objects that every task is told about.
MAX_BROADCAST_IDS = 500_000

SHAPED_SPECTRA_COLUMNS = ["object_id", "spectrum", *SPECTRUM_FLOATS, "ZWARNING", "subsurvey", "healpix"]
SHAPED_IMAGE_COLUMNS = ["object_id", "image", *IMAGE_MEASUREMENTS, "healpix"]


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DELIVERY_ORDER,
                latest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (the smallest with ``latest=False``).

    Rows that tie on the key and the order tuple must be identical (exact
    repeats), so whichever of them is kept, the result is the same.
    """
    sort = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_deliveries(raw: DataFrame, keys: Sequence[Column], latest: bool = True, max_broadcast: int = MAX_BROADCAST_IDS) -> DataFrame:
    """The rows of ``raw`` without those superseded by a later delivery (an earlier one with ``latest=False``).

    ``raw`` is read from files.  Which row of an object stays is decided on its
    key, delivery order and place in the files; the places of objects that came
    more than once are then sent to every task, so no payload is shuffled.
    Only with more than ``max_broadcast`` such objects is it joined to them.
    """
    names = [f"__key{i}" for i in range(len(keys))]
    rows = raw.withColumns({n: k for n, k in zip(names, keys)} | {"__at": F.struct("_metadata.file_path", "_metadata.row_index")})
    order = F.struct(*[part for c in DELIVERY_ORDER for part in (F.col(c).isNull() != F.lit(latest), c)], "__at")
    best = (F.max_by if latest else F.min_by)("__at", order)
    again = rows.groupBy(*[F.col(n).alias(f"{n}_again") for n in names]).agg(best.alias("__stays"), F.count("*").alias("__times"))
    again = checkpointed(again.where("__times > 1").drop("__times"))
    if again.count() <= max_broadcast:
        again = F.broadcast(again)
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"{n}_again"))
    return rows.join(again, same, "left").where(F.col("__stays").isNull() | (F.col("__at") == F.col("__stays"))).select(*raw.columns)


def latest_spectra(raw: DataFrame, keys: Sequence[str] = ("object_id",)) -> DataFrame:
    """Latest delivery per normalised spectrum id, with ``valid`` and the delivery key."""
    return latest_rows(shaped_spectrum_rows(raw), list(keys))


def latest_images(raw: DataFrame) -> DataFrame:
    """Latest delivery per integer image id (``id_num``), with ``valid`` and the delivery key."""
    return latest_rows(shaped_image_rows(raw), ["id_num"])


def accepted(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    return latest.where(F.col("valid")).select(*columns)


def ingest_rejects(latest: DataFrame, survey: str) -> DataFrame:
    """Objects whose latest delivery fails validation."""
    return latest.where(~F.col("valid")).select(
        F.lit(survey).alias("survey"), "object_id",
        F.lit("bad_arrays").alias("reason"), "source_file",
    )
