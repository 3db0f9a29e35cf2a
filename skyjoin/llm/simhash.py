"""Near-duplicate texts by SimHash fingerprints.

Fingerprints at most ``distance`` bits apart are linked.  The 64 bits are cut
into ``distance + 2`` blocks; two linked fingerprints then agree in at least
two whole blocks, so every link is found among fingerprints that share the
bits of some pair of blocks.  Those groups are small for texts that are not
alike, and inside a group only the links of a spanning forest are returned,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, settled, text_bytes
from skyjoin.operators.components import components

HASH_SEED = 42
_CHUNK = 1 << 15  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as an unsigned number; a text without words has fingerprint 0.

    A-Z count as lower case.  A bit is set if more than half of the shingles'
    hashes have it; repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    shingles = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at: at + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, *more: Column) -> DataFrame:
    """(doc_id, fingerprint) of every row, and ``more`` columns; the fingerprint's 64 bits are held in a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text, shingle_words) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(prints.view(np.int64))], [*batch.schema.names[1:], "fingerprint"])

    rows = docs.select(text_bytes().alias("text"), "doc_id", *more)
    kinds = "".join(f"`{name}` {kind}, " for name, kind in rows.dtypes[1:])
    return rows.mapInArrow(hashed, f"{kinds}fingerprint long")


def block_masks(distance: int) -> list[int]:
    """Masks of all pairs of ``distance + 2`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, distance + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all values (distinct uint64) reachable over steps of at most ``distance`` bits."""
    links = []
    while values.size > 1:
        frontier, values = [values[0]], values[1:]
        while frontier and values.size:
            at = frontier.pop()
            near = np.bitwise_count(values ^ at) <= distance
            if near.any():
                found = values[near]
                links += [(int(at), int(x)) for x in found]
                frontier.extend(found)
                values = values[~near]
    return links


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all that are within ``distance`` bits.

    ``prints`` holds distinct values in ``fingerprint``.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block"))
                     for i, m in enumerate(signed)])
    blocks = (prints.select("fingerprint", F.explode(keys).alias("key")).select("key.slot", "key.block", "fingerprint")
              .repartition("slot", "block").sortWithinPartitions("slot", "block"))

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [rows.shape[1]]))
        values, sizes = rows[2].view(np.uint64), ends - starts
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(values[twos] ^ values[twos + 1]) <= distance]
        more = [x for s, e in zip(starts[sizes > 2], ends[sizes > 2]) for x in spanning_links(values[s:e], distance)]
        pairs = np.concatenate((np.stack((values[twos], values[twos + 1]), 1), np.array(more, np.uint64).reshape(-1, 2)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs.T.copy().view(np.int64)], ["a", "b"])

    def within_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)  # the last group of a batch may go on in the next one
        for batch in batches:
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("slot", "block", "fingerprint")])
            rows = np.concatenate((rest, rows), axis=1)
            done = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0)) if rows.size else rows[0]
            cut = done[-1] + 1 if done.size else 0
            if cut:
                yield linked(rows[:, :cut])
            rest = rows[:, cut:]
        yield linked(rest)

    return blocks.mapInArrow(within_groups, "a long, b long").distinct()


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, root, component_id) of every distinct fingerprint; root, one of the group's fingerprints, names it."""
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = settled(components(links(firsts.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint"))
    lowest = roots.join(firsts, "fingerprint").groupBy("root").agg(F.min("first_id").alias("low_id"))
    linked = roots.join(lowest, "root").select("fingerprint", "root", "low_id")
    return firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"),
                                                             F.coalesce("low_id", "first_id").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    component_id is the smallest doc_id that can be reached over links of at
    most ``distance`` differing bits, the document itself included.  Equal
    texts share a fingerprint and are linked as one.  Null and empty texts
    have fingerprint 0, like any other value.  A null doc_id never becomes a
    component_id unless the component has no other.  Repeated rows give
    repeated results; an empty table gives no rows.
    """
    prints = settled(fingerprints(docs, shingle_words))
    return prints.join(_groups(prints, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, with the columns of ``docs``.

    It is the one with the smallest doc_id; documents without a doc_id come
    last, and a hash of the text settles ties.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    prints = settled(fingerprints(docs, shingle_words, text_hash.alias("text_hash")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = firsts.join(_groups(prints, distance), "fingerprint").groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    kept = kept.select(F.col("doc_id").alias("__kept_id"), F.col("text_hash").alias("__kept_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__text_hash") == F.col("__kept_hash"))
    found = docs.withColumn("__text_hash", text_hash).join(kept, same, "left_semi")
    return found.dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document in the folder."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
