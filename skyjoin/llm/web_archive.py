"""WARC archives of any size, written and read as tables of chunks.

A record is one or more rows: its identifier, the chunk number and up to
``CHUNK_BYTES`` of its payload.  Archives are read back the same way, each
chunk with the SHA-1 of the payload so far, so neither side ever holds a whole
record, however long.  Every task writes files of its own, one gzip member a
record as the format asks for; the table of finished files says which count,
so files left by a task that died are never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, stored, text_bytes
from skyjoin.session import new_run_dir

CHUNK_BYTES = 1 << 18
FILE_BYTES = 1 << 28  # payload after which a task starts its next file
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:record:"

CHUNKS = ("record_id string, chunk int, data binary, sha1 string, record_type string, refers_to string, url string, "
          "payload_bytes long, payload_digest string, last boolean")


def base32(sha1_hex: str) -> str:
    return b32encode(bytes.fromhex(sha1_hex)).decode()


def to_chunks(records: DataFrame, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of ``records`` (record_id text, rank, url, payload binary), with equal payloads kept once.

    Of equal payloads of at least ``least_bytes``, that of the greatest ``rank``
    is kept as a response and the others, without data, revisit it; rows that
    share the greatest rank are all responses.  A null payload is empty.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = records.select("record_id", "rank", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    # Written first: with the size of this thin table known, payloads are not shuffled for the join while it is small.
    kept = rows.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("sha1").alias("kept_sha1")) \
        .agg(F.max_by("record_id", "rank").alias("first"), F.max("rank").alias("first_rank"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored(kept, "payloads"), F.col("sha1") == F.col("kept_sha1"), "left")
    revisit = F.col("kept_sha1").isNotNull() & ~F.col("rank").eqNullSafe(F.col("first_rank"))
    rows = rows.withColumn("refers_to", F.when(revisit, F.col("first")))
    n_chunks = F.when(revisit, 1).otherwise(F.greatest(F.ceil(F.col("payload_bytes") / chunk_bytes), F.lit(1))).cast("int")
    rows = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
    data = F.when(~revisit, F.substring(F.col("payload"), F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return rows.select("record_id", "url", "refers_to", "sha1", "payload_bytes", "chunk", data.alias("data"))


def _head(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{_URN}{quote(row['record_id'], safe='')}>", "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{base32(row['sha1'])}", "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": f"<{_URN}{quote(row['refers_to'], safe='')}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in fields.items() if v is not None], "\r\n", http]).encode()


def write_archives(chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write chunk rows, a record's rows one after the other, as archives below ``folder``; returns (path, records)."""
    columns = ["record_id", "url", "refers_to", "sha1", "payload_bytes"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else FileSystem.from_uri(f"file://{folder}")
        system.create_dir(top, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out = packer = path = None
        done, size, records = [], 0, 0

        def end_record():
            if packer:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())

        for batch in batches:
            heads, data = batch.select(columns).to_pylist(), batch["data"]
            for head, chunk, piece in zip(heads, batch["chunk"].to_pylist(), data):
                if chunk == 0:
                    end_record()
                    if out and size >= file_bytes:
                        out.close()
                        done.append((path, records))
                        out = None
                    if not out:
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        path, size, records = f"{folder}/{name}", 0, 0
                        out = system.open_output_stream(f"{top}/{name}", compression=None)
                    packer = zlib.compressobj(1, wbits=31)
                    out.write(packer.compress(_head(head, date)))
                    records += 1
                if piece.is_valid:
                    out.write(packer.compress(piece.as_buffer()))
                    size += len(piece.as_buffer())
        if out:
            end_record()
            out.close()
            done.append((path, records))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    return stored(chunks.select(*columns, "chunk", "data").mapInArrow(write, "path string, records long"), "archives")


class _Unpacked:
    """The bytes of a gzip file of any number of members, a bounded piece at a time."""

    def __init__(self, source):
        self.source, self.packer, self.packed, self.ready = source, zlib.decompressobj(31), b"", b""

    def _fill(self) -> bool:
        while True:
            if self.packer.eof:
                self.packed, self.packer = self.packer.unused_data, zlib.decompressobj(31)
            self.packed = self.packed or self.source.read(CHUNK_BYTES)
            if not self.packed:
                return False
            more = self.packer.decompress(self.packed, CHUNK_BYTES)
            self.packed = b"" if self.packer.eof else self.packer.unconsumed_tail
            if more:
                self.ready += more
                return True

    def read(self, n: int) -> bytes:
        """Up to ``n`` bytes, none only at the end."""
        if not self.ready:
            self._fill()
        piece, self.ready = self.ready[:n], self.ready[n:]
        return piece

    def head(self) -> dict[str, str] | None:
        """The next block of header lines by lower-case name, without its first line; None at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._fill():
                if self.ready.strip():
                    raise ValueError("archive ends within a header")
                return None
        lines, self.ready = self.ready[:end].decode().split("\r\n"), self.ready[end + 4:]
        return {"": str(end + 4), **{k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}}


def _named(uri: str | None) -> str | None:
    return None if uri is None else unquote(uri.strip("<>").removeprefix(_URN))


def _records(source, with_data: bool) -> Iterator[tuple]:
    """Rows of CHUNKS for one archive."""
    archive = _Unpacked(source)
    while (head := archive.head()) is not None:
        http = archive.head()
        left, digest, chunk = int(head["content-length"]) - int(http[""]), hashlib.sha1(), 0
        claimed = head["warc-payload-digest"].removeprefix("sha1:")
        about = head["warc-type"], _named(head.get("warc-refers-to")), head.get("warc-target-uri")
        while True:
            parts, size = [], 0
            while left and size < CHUNK_BYTES:
                piece = archive.read(min(left, CHUNK_BYTES - size))
                if not piece:
                    raise ValueError("archive ends within a record")
                parts.append(piece)
                digest.update(piece)
                size, left = size + len(piece), left - len(piece)
            if not left and about[0] == "response" and base32(digest.hexdigest()) != claimed:
                raise ValueError(f"payload of {head['warc-record-id']} does not have its digest")
            yield (_named(head["warc-record-id"]), chunk, b"".join(parts) if with_data else None, digest.hexdigest(), *about, int(http["content-length"]), claimed, not left)
            chunk += 1
            if not left:
                break
        if archive.head() is None:
            raise ValueError("archive ends within a record")


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """Chunk rows of the archives whose ``path`` is given, in the columns of CHUNKS.

    sha1 covers the payload up to and including the chunk.  A payload that does
    not have the digest its header claims is an error.  Revisits have one row,
    without data, and the size and digest of the payload they refer to.
    """
    names = [f.split()[0] for f in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([pa.field(n, {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}.get(t, pa.string()))
                            for n, t in (f.split() for f in CHUNKS.split(", "))])
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = FileSystem.from_uri(path if ":/" in path else f"file://{path}")
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as source:
                    for row in _records(source, with_data):
                        rows.append(row)
                        size += len(row[2] or b"") + 200
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    n_files = max(1, archives.count())
    return archives.select("path").repartition(n_files).mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page of the folder into archives, read them back, and return what each page's record says."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = pages.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"), F.col("page_id").alias("rank"), "url", text_bytes("html").alias("payload"))
    archives = write_archives(to_chunks(records), f"{new_run_dir(spark, 'pages')}/archives")
    found = read_archives(archives, with_data=False).where("last")
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast(kind)
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
