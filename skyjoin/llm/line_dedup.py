"""Removal of lines that many documents share.

Two Bloom filters over the line keys find the suspects: the first holds every
key seen, the second every key seen again.  Only lines that hit the second
one are shuffled, counted exactly and, if asked for, kept in the first
document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, text_bytes

# The filter that tasks receive has 2**27 bits, 16 MB, for any input.  With far
# more distinct lines than bits it lets most lines through to the exact count,
# which costs a larger shuffle and changes no result.
FILTER_BITS = 27
_SLICE_BITS = 21
_PROBES = 2


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip(b" \t\n\r\x0b\x0c").lower()


def _keys(text: bytes, min_chars: int) -> set[bytes]:
    keys = set(map(line_key, text.split(b"\n")))
    return {k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars)}


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """One row of filter positions per key."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([(hashes >> np.uint64(32 * i)) & np.uint64((1 << bits) - 1) for i in range(_PROBES)], 1).astype(np.int64)


def repeated_filter(docs: DataFrame, min_chars: int = 1, bits: int = FILTER_BITS) -> np.ndarray:
    """The second filter: a packed bit array of ``2**bits`` bits that every key of two or more documents hits.

    Each task sends the positions it has set, not whole filters; they are
    merged slice by slice, and the driver receives the merged slices only.
    """
    slice_bits = min(bits, _SLICE_BITS)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            keys = [k for text in batch["text"].to_pylist() for k in _keys(text, min_chars)]
            rows, counts = np.unique(_positions(keys, bits), axis=0, return_counts=True)
            once.append(np.unique(rows))
            twice.append(np.unique(rows[counts > 1]))
        marks, hits = np.unique(np.concatenate(once), return_counts=True)
        again = np.union1d(np.concatenate(twice), marks[hits > 1])
        for number in np.unique(marks >> slice_bits):
            low, high = number << slice_bits, (number + 1) << slice_bits
            cut = lambda x: (x[np.searchsorted(x, low): np.searchsorted(x, high)] - low).astype(np.uint32).tobytes()
            yield pa.RecordBatch.from_pylist([{"slice": int(number), "once": cut(marks), "twice": cut(again)}])

    def merged(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << slice_bits, bool), np.zeros(1 << slice_bits, bool)
        for batch in parts:
            for a, b in zip(batch["once"].to_pylist(), batch["twice"].to_pylist()):
                marks = np.frombuffer(a, np.uint32)
                twice[marks[once[marks]]] = True
                twice[np.frombuffer(b, np.uint32)] = True
                once[marks] = True
        yield pa.RecordBatch.from_pylist([{"slice": key[0].as_py(), "twice": np.packbits(twice).tobytes()}])

    parts = docs.select(text_bytes().alias("text")).mapInArrow(seen, "slice long, once binary, twice binary")
    found = np.zeros((1 << bits) // 8, np.uint8)
    size = (1 << slice_bits) // 8
    for row in parts.groupBy("slice").applyInArrow(merged, "slice long, twice binary").toLocalIterator():
        found[row["slice"] * size: (row["slice"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return found


def common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, bits: int = FILTER_BITS) -> DataFrame:
    """(doc_id, key, first_id) for each line key found in at least ``min_documents`` (two or more) documents.

    One row per document that has the key; first_id is the smallest doc_id.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(repeated_filter(docs, min_chars, bits))
    kind = dict(docs.dtypes)["doc_id"]

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            keys = [sorted(_keys(text, min_chars)) for text in batch["text"].to_pylist()]
            flat = [k for own in keys for k in own]
            places = _positions(flat, bits)
            hit = ((twice[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).all(axis=1)
            owner = np.repeat(np.arange(len(keys)), [len(own) for own in keys])[hit]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner)), pa.array([k for k, h in zip(flat, hit) if h], pa.binary())], ["doc_id", "key"])

    rows = docs.select("doc_id", text_bytes().alias("text")).mapInArrow(suspects, f"doc_id {kind}, key binary")
    counted = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")).where(F.col("n") >= min_documents)
    return rows.join(counted.drop("n"), "key")


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False,
                      bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with common lines removed from ``text``, plus n_lines and n_dropped.

    Lines are split at the line feed; a null or empty text is one empty line.
    A line's key has no white space at its ends and A-Z in lower case.  Lines
    whose key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents go; with ``keep_first`` the document with the
    smallest doc_id keeps its first one.  Rows count as documents, so repeated
    rows count each time.  A null text stays null.  Other columns are kept as
    they are; n_lines and n_dropped replace columns of that name.
    """
    found = common_lines(docs, min_documents, min_chars, bits)
    first = (F.col("doc_id") == F.col("first_id")) if keep_first else F.lit(False)
    per_doc = found.groupBy("doc_id").agg(F.collect_set(F.when(~F.coalesce(first, F.lit(False)), F.col("key"))).alias("__drop_all"),
                                          F.collect_set(F.when(first, F.col("key"))).alias("__drop_later"))
    per_doc = per_doc.withColumnRenamed("doc_id", "__drop_id").hint("shuffle_hash")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cleaned(text, drop_all, drop_later):
        import pandas as pd

        out = []
        for body, every, later in zip(text, drop_all, drop_later):
            lines = (body or b"").split(b"\n")
            if every is None or not len(every) + len(later):
                out.append((body, len(lines), 0))
                continue
            gone, kept = set(every), []
            once = set(later)
            for line in lines:
                key = line_key(line)
                if key in gone:
                    continue
                kept.append(line)
                if key in once:
                    gone.add(key)
            out.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        texts, total, dropped = zip(*out) if out else ((), (), ())
        return pd.DataFrame({"text": [None if t is None else t.decode("utf-8", "replace") for t in texts], "n_lines": total, "n_dropped": dropped})

    joined = docs.drop("n_lines", "n_dropped").join(per_doc, F.col("doc_id").eqNullSafe(F.col("__drop_id")), "left")
    joined = joined.withColumn("__cleaned", cleaned(F.col("text").cast("binary"), "__drop_all", "__drop_later"))
    kept = [F.col("__cleaned.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*kept, "__cleaned.n_lines", "__cleaned.n_dropped")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what is left of every document in the folder."""
    left = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256"))
