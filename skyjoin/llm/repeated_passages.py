"""Removal of passages that already stand in an earlier document, by a run-length index.

The work goes in three steps, each spread over the cluster:

1. Anchors.  Every window of ``min_bytes`` bytes has an anchor, the 16-byte
   string in it with the smallest hash.  Equal windows have equal anchors, so
   only text around anchors that several documents have can repeat.
2. Run-length index.  That text is gathered by anchor.  Each bucket is
   indexed by a Burrows-Wheeler transform kept as runs, sampled at the run
   ends: where the run continues one character earlier, and the smallest
   document that has the same next ``min_bytes`` bytes.  All texts are then
   streamed backwards through the index at once, and windows matched in a
   smaller document are marked.
3. The marked bytes are cut out of the documents.

Anchors found in very many places are gathered by whole windows instead, so
that no bucket grows with the number of documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, text_bytes

MIN_BYTES = 50
_ANCHOR = 16
_CHUNK_BYTES = 4 << 20  # text whose documents are handled together
_BUCKET_BYTES = 8 << 20  # text for which there is one bucket of anchors
_BLOCK = 1 << 20  # bytes whose windows are looked at together
_INDEXED = 1 << 17  # characters indexed together
_SPREAD_CHUNKS = 256  # an anchor in more chunks than this is gathered by whole windows
_KEY_BITS = np.uint64(41)  # of an anchor's hash, the last one a mark; anchors that agree by chance only cost time
_PLACE_BITS = np.uint64(21)
_PLACE = np.uint64((1 << 21) - 1)
_LAST = np.iinfo(np.int64).max  # stands for a missing doc_id: such documents come last
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * _ODD[0]
    x ^= x >> np.uint64(32)
    x += b
    x *= _ODD[1]
    x ^= x >> np.uint64(29)
    return x


def _key(hashes: np.ndarray) -> np.ndarray:
    """Short keys, evenly spread although anchors have small hashes."""
    return (hashes * _ODD[0]) >> (np.uint64(64) - _KEY_BITS)


def _blocks(texts: list[bytes], overlap: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Pieces (text number, offset, bytes) in blocks; longer texts are cut with an overlap."""
    block, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), _BLOCK):
            piece = text[at: at + _BLOCK + overlap]
            if size + len(piece) > _BLOCK + overlap and block:
                yield block
                block, size = [], 0
            block.append((number, at, piece))
            size += len(piece)
    if block:
        yield block


class Windows:
    """Runs of neighbouring windows with one anchor, over one block of texts.

    ``first`` and ``count`` give a run's first window and number of windows as
    places in ``data``; ``key`` is its anchor's hash, ``text`` its text.
    """

    def __init__(self, block: list[tuple[int, int, bytes]], size: int):
        joined = b"".join(piece for _, _, piece in block)
        self.size, n = size, len(joined)
        self.data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(piece) for _, _, piece in block])
        self.starts = ends - [len(piece) for _, _, piece in block]
        self.numbers, self.offsets = np.array([x[0] for x in block]), np.array([x[1] for x in block])
        if n < size:
            self.first = self.count = self.piece = np.empty(0, np.int64)
            self.key = self.hashes = np.empty(0, np.uint64)
            return
        words = np.ndarray((n,), "<u8", joined + bytes(8), strides=(1,))
        self.hashes = _mixed(words[: n - _ANCHOR + 1], words[8: n - _ANCHOR + 9])
        least = (self.hashes & ~_PLACE) | np.arange(len(self.hashes), dtype=np.uint64)
        width, span = size - _ANCHOR + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: n - size + 1], least[width - span:])
        # Runs also end where texts do; those of windows that reach into the next text are dropped.
        new = np.concatenate(([True], least[1:] != least[:-1]))
        for borders in (self.starts, ends - size + 1):
            new[borders[(borders >= 0) & (borders < len(least))]] = True
        cuts = np.flatnonzero(new)
        piece = np.searchsorted(ends, cuts, side="right")
        whole = cuts + size <= ends[piece]
        self.first, self.count = cuts[whole], np.diff(np.append(cuts, len(least)))[whole]
        self.piece = piece[whole]
        self.key = _key(self.hashes[(least[self.first] & _PLACE).astype(np.int64)])

    def window_keys(self, first: np.ndarray) -> np.ndarray:
        """A hash of the whole content of single windows."""
        last, found = self.size - _ANCHOR, self.hashes[first]
        for at in [*range(_ANCHOR, last, _ANCHOR), last]:
            found = _mixed(found, self.hashes[first + at])
        return _key(found)

    def bytes_of(self, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.data[_ranges(first, lengths)]


def _ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [first, first + length), one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - lengths), lengths)


def _sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of pairs of ranks, and for each place in it whether the pair is a new one."""
    if len(high) < 1 << 21:
        keys = (high << (_PLACE_BITS * np.uint64(2))) | (low << _PLACE_BITS) | np.arange(len(high), dtype=np.uint64)
        keys.sort()
        order, keys = (keys & _PLACE).astype(np.int64), keys >> _PLACE_BITS
        return order, np.concatenate(([True], keys[1:] != keys[:-1]))
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    return order, np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))


def _ranks(order: np.ndarray, new: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.uint64)
    ranks[order] = np.cumsum(new, dtype=np.uint64)
    return ranks


def _first_alike(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each text (of 16 bytes or more) the one with its content and the smallest owner, by place."""
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data.tobytes(), strides=(1,))
    content = lengths.astype(np.uint64)
    for at in range(0, int(lengths.max(initial=0)), 8):
        content = _mixed(content, words[starts + np.minimum(at, lengths - 8)])
    order = np.lexsort((owner, content))
    new = np.concatenate(([True], content[order[1:]] != content[order[:-1]])) if len(order) else np.empty(0, bool)
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    # Equal hashes are checked byte by byte.
    copies = np.flatnonzero((first != np.arange(len(first))) & (lengths[first] == lengths))
    same = data[_ranges(starts[copies], lengths[copies])] == data[_ranges(starts[first[copies]], lengths[copies])]
    alike = np.logical_and.reduceat(same, np.cumsum(lengths[copies]) - lengths[copies]) if len(copies) else np.empty(0, bool)
    found = np.arange(len(first))
    found[copies[alike]] = first[copies[alike]]
    return found


class RunLengthIndex:
    """Run-length Burrows-Wheeler transform of many texts, with samples at the runs' starts.

    ``owners`` holds a number per text.  A run is a stretch of rows with the
    same preceding character and the same smallest owner of the next ``size``
    characters.
    """

    def __init__(self, data: np.ndarray, lengths: np.ndarray, owners: np.ndarray, size: int):
        ends = np.cumsum(lengths + 1) - 1  # a terminator, the smallest character, follows each text
        n = int(ends[-1]) + 1
        text = np.zeros(n, np.uint64)
        inside = np.ones(n, bool)
        inside[ends] = False
        text[inside] = data.astype(np.uint64) + np.uint64(1)
        self.size, self.starts, self.ends = size, ends - lengths, ends

        def later(ranks: np.ndarray, by: int) -> np.ndarray:
            return np.concatenate((ranks[by:], np.zeros(min(by, n), np.uint64)))

        # Ranks by the first characters, twice as many each time.  Nothing behind a terminator may count.
        room = np.repeat(ends, lengths + 1) - np.arange(n)
        ranks, depth, of_window = text, 1, None
        if n < 1 << 21:  # four characters fit into the first ranks
            for by in (1, 2, 3):
                ranks = (ranks << np.uint64(9)) | np.where(room >= by, later(text, by), np.uint64(0))
            order = np.argsort(ranks)
            ranks = _ranks(order, np.concatenate(([True], np.diff(ranks[order]) != 0)))
            depth = 4
        longest = int(lengths.max())
        while True:
            if of_window is None and 2 * depth > size:
                of_window = ranks, later(ranks, size - depth)
            order, new = _sorted_pairs(ranks, np.where(room >= depth, later(ranks, depth), np.uint64(0)))
            ranks = _ranks(order, new)
            depth *= 2
            if depth > longest and of_window is not None:
                break
        self.row_of = np.empty(n, np.int64)
        self.row_of[order] = np.arange(n)

        # Rows that share the next characters are neighbours: their smallest owner is one number.
        a, b = of_window[0][order], of_window[1][order]
        full = room[order] >= size
        begins = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | ~full[1:] | ~full[:-1])))
        least = np.minimum.reduceat(np.repeat(owners, lengths + 1)[order], begins)
        least = np.repeat(least, np.diff(np.append(begins, n)))
        before = text[order - 1]
        before[order == 0] = 0
        cuts = np.concatenate(([True], (before[1:] != before[:-1]) | (least[1:] != least[:-1]) | (before[1:] == 0)))
        self.run_start = np.flatnonzero(cuts)
        self.run_least = least[self.run_start]
        self.run_target = self.row_of[order[self.run_start] - 1]

    def stream(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each step back from the last full window of every text: texts, window starts, smallest owners."""
        texts = np.flatnonzero(self.ends - self.starts >= self.size)
        at = self.ends[texts] - self.starts[texts] - self.size
        rows = self.row_of[self.starts[texts] + at]
        while len(texts):
            run = np.searchsorted(self.run_start, rows, side="right") - 1
            yield texts, at, self.run_least[run]
            more = at > 0
            rows = (self.run_target[run] + rows - self.run_start[run])[more]
            texts, at = texts[more], at[more] - 1


def _marked(key: np.ndarray, owner: np.ndarray, lengths: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (text, first window, end) of all windows that a text with a smaller owner has too.

    Texts that can have a window in common have equal keys.  Equal texts are
    indexed and streamed once; each copy compares the samples with its own
    owner.
    """
    starts = np.cumsum(lengths) - lengths
    first = _first_alike(data, starts, lengths, owner)
    texts = np.flatnonzero(first == np.arange(len(first)))
    texts = texts[np.argsort(key[texts], kind="stable")]
    copies = np.argsort(first, kind="stable")
    copy_start, copy_end = np.searchsorted(first[copies], texts), np.searchsorted(first[copies], texts, side="right")
    # Whole keys are indexed together, about _INDEXED characters at a time.
    filled = np.cumsum(lengths[texts] + 1) // _INDEXED
    changes = np.flatnonzero(np.diff(key[texts])) + 1
    cuts = changes[np.flatnonzero(np.diff(filled[changes - 1], prepend=0))] if len(changes) else changes
    found = [np.empty((3, 0), np.int64)]
    for a, b in zip([0, *cuts], [*cuts, len(texts)]):
        own = texts[a:b]
        if not len(own):
            continue
        index = RunLengthIndex(data[_ranges(starts[own], lengths[own])], lengths[own], owner[own], size)
        least = np.full((len(own), int(lengths[own].max()) - size + 2), _LAST)
        for text, at, smallest in index.stream():
            least[text, at] = smallest
        counts = copy_end[a:b] - copy_start[a:b]
        every = copies[_ranges(copy_start[a:b], counts)]
        # The last column is never marked, so every run ends within its row.
        hit = np.repeat(least, counts, axis=0) < owner[every, None]
        edges = np.diff(hit.astype(np.int8), axis=1, prepend=0)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        found.append(np.stack((every[row], begin, end)))
    return tuple(np.concatenate(found, axis=1))


def _grouped(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(group[part[0]]), part


def _packed(values: np.ndarray) -> bytes:
    """Numbers column by column, compressed, behind their size in bytes."""
    raw = np.ascontiguousarray(values.T).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    """One column of numbers that _packed has written."""
    if not packed:
        return np.empty(0, kind)
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), kind)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences, all first bytes, then all second ones and so on."""
    return _packed(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8))


def _unpacked_keys(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(_unpacked(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _table(packed: bytes, columns: int) -> np.ndarray:
    return _unpacked(packed, np.int64).reshape(columns, -1).T


def _packed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk compressed together, as they are moved and stored between tasks."""
    for batch in batches:
        chunks, rows = [], []
        for chunk, at in _grouped(batch["chunk"].to_numpy()):
            own, out = batch.select(["doc_id", "text"]).take(pa.array(at)), pa.BufferOutputStream()
            with pa.ipc.new_stream(out, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(own)
            chunks.append(chunk)
            rows.append(out.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(rows, pa.binary())], ["chunk", "rows"])


def _in_order(table: pa.Table) -> tuple[list[bytes], np.ndarray]:
    """Texts and ids of a chunk in an order that does not depend on how rows arrive."""
    if not len(table):
        return [], np.empty(0, np.int64)
    table = pa.concat_tables([pa.ipc.open_stream(rows).read_all() for rows in table["rows"].to_pylist()])
    ids = table["doc_id"].fill_null(_LAST).to_pylist()
    rows = sorted(zip(ids, table["text"].to_pylist()))
    return [text for _, text in rows], np.array([i for i, _ in rows], np.int64)


class _Steps:
    """What is done with the rows of one chunk, one part of the anchors or one bucket."""

    def __init__(self, size: int, buckets: int):
        self.size, self.buckets = size, buckets

    def anchors(self, table: pa.Table) -> pa.Table:
        """Each anchor of a chunk once; its last bit tells whether several documents have it."""
        texts, ids = _in_order(table)
        found = [(w.key | np.uint64(1), ids[w.numbers[w.piece]]) for w in (Windows(b, self.size) for b in _blocks(texts, self.size - 1))]
        key, owner = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
        order = np.argsort(key)
        key, owner = key[order], owner[order]
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, np.int64)
        if not len(begins):
            return pa.table({"part": [], "chunk": [], "keys": []}, pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary())]))
        alone = np.minimum.reduceat(owner, begins) == np.maximum.reduceat(owner, begins)
        key = key[begins] ^ alone.astype(np.uint64)
        # Parts are ranges of keys, so that the keys in each lie close together.
        parts = [(part, _packed_keys(key[at])) for part, at in _grouped((key * np.uint64(self.buckets)) >> _KEY_BITS)]
        return pa.table({"part": pa.array([p for p, _ in parts], pa.int64()), "chunk": pa.array([table["chunk"][0].as_py()] * len(parts), pa.int64()),
                         "keys": pa.array([k for _, k in parts], pa.binary())})

    def shared(self, table: pa.Table) -> pa.Table:
        """For each chunk, its anchors that other documents have; the last bit tells those in very many chunks."""
        sent = [_unpacked_keys(k) for k in table["keys"].to_pylist()]
        keys = np.concatenate(sent)
        names, at, times = np.unique(keys | np.uint64(1), return_inverse=True, return_counts=True)
        several = np.zeros(len(names), bool)
        several[at[(keys & np.uint64(1)) == 1]] = True
        answer = names[at] ^ (times <= _SPREAD_CHUNKS)[at].astype(np.uint64)
        ends = np.cumsum([len(k) for k in sent])[:-1]
        answers = zip(np.split(answer, ends), np.split((several | (times > 1))[at], ends))
        return pa.table({"chunk": table["chunk"], "keys": pa.array([_packed_keys(a[found]) for a, found in answers], pa.binary())})

    def passages(self, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Text around shared anchors, by bucket: number of the text in its chunk, place, length, doc_id and key."""
        known = np.sort(np.concatenate([np.empty(0, np.uint64), *map(_unpacked_keys, answers["keys"].to_pylist())]))
        texts, ids = _in_order(table)
        parts = [(np.empty((0, 5), np.int64), np.empty(0, np.uint8))]
        for w in (Windows(b, self.size) for b in _blocks(texts, self.size - 1) if len(known)):
            at = np.minimum(np.searchsorted(known | np.uint64(1), w.key | np.uint64(1)), len(known) - 1)
            hit = np.flatnonzero((known[at] | np.uint64(1)) == (w.key | np.uint64(1)))
            spread = (known[at[hit]] & np.uint64(1)) == 1
            runs, single = hit[~spread], hit[spread]
            windows = _ranges(w.first[single], w.count[single])
            first = np.concatenate((w.first[runs], windows))
            lengths = np.concatenate((w.count[runs] + self.size - 1, np.full(len(windows), self.size)))
            piece = np.concatenate((w.piece[runs], np.repeat(w.piece[single], w.count[single])))
            key = np.concatenate((w.key[runs], w.window_keys(windows))) if len(windows) else w.key[runs]
            number = w.numbers[piece]
            parts.append((np.stack((number, first - w.starts[piece] + w.offsets[piece], lengths, ids[number], key.view(np.int64)), axis=1),
                          w.bytes_of(first, lengths)))
        about, data = np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])
        lengths, owner = about[:, 2], about[:, 3]
        starts = np.cumsum(lengths) - lengths
        # Of equal texts within the chunk only the smallest document's are sent; all others are repeats.
        repeated = owner > owner[_first_alike(data, starts, lengths, owner)]
        done = np.stack((about[repeated, 0], about[repeated, 1], about[repeated, 1] + lengths[repeated]), axis=1)
        sent = np.flatnonzero(~repeated)
        buckets = (about[sent, 4].view(np.uint64) >> np.uint64(8)) % np.uint64(self.buckets)
        chunk = table["chunk"][0].as_py() if len(table) else None
        about[:, 4] &= 0xFFFFFFFF  # enough to tell the anchors of one bucket apart
        rows = [(chunk % self.buckets, b"", b"", _packed(done))] if len(done) else []
        for bucket, places in _grouped(buckets):
            own = sent[places]
            rows.append((bucket, _packed(about[own]), _packed(data[_ranges(starts[own], lengths[own])]), b""))
        names = ("bucket", "about", "data", "done")
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
        columns = {name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds))}
        return pa.table({"bucket": columns["bucket"], "chunk": pa.array([chunk] * len(rows), pa.int64()), **{n: columns[n] for n in names[1:]}})

    def marked(self, table: pa.Table) -> pa.Table:
        """For each chunk, the spans to remove: number of the text, start, end."""
        sent = [_table(x, 5) for x in table["about"].to_pylist()]
        about = np.concatenate(sent)
        chunk = np.repeat(table["chunk"].to_numpy(), [len(x) for x in sent])
        data = np.concatenate([_unpacked(x, np.uint8) for x in table["data"].to_pylist()])
        text, first, end = _marked(about[:, 4], about[:, 3], about[:, 2], data, self.size)
        spans = np.stack((about[text, 0], about[text, 1] + first, about[text, 1] + end - 1 + self.size), axis=1)
        out = [(c, _packed(spans[own])) for c, own in _grouped(chunk[text])]
        out += [(c, x) for c, x in zip(table["chunk"].to_pylist(), table["done"].to_pylist()) if x]
        return pa.table({"chunk": pa.array([c for c, _ in out], pa.int64()), "spans": pa.array([p for _, p in out], pa.binary())})

    def cut(self, table: pa.Table, marks: pa.Table) -> pa.Table:
        """The documents of a chunk without the bytes of marked windows."""
        texts, ids = _in_order(table)
        found = np.concatenate([np.empty((0, 3), np.int64), *(_table(x, 3) for x in marks["spans"].to_pylist())])
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        # Spans that touch or overlap make one.  Numbers of texts are added to the ends to tell texts apart.
        base = found[:, 0] * (max(map(len, texts), default=0) + 1)
        reach = np.maximum.accumulate(found[:, 2] + base)
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] + base[1:] > reach[:-1])
        begins = np.flatnonzero(new)
        number, start = found[begins, 0], found[begins, 1]
        end = reach[np.append(begins[1:], len(found)) - 1] - base[begins] if len(found) else start
        borders = np.searchsorted(number, np.arange(len(texts) + 1)).tolist()
        start, end = start.tolist(), end.tolist()
        kept, spans = [], []
        for text, a, b in zip(texts, borders, borders[1:]):
            kept.append(b"".join(text[x:y] for x, y in zip([0, *end[a:b]], [*start[a:b], len(text)])) if a < b else text)
            spans.append([{"start": x, "end": y} for x, y in zip(start[a:b], end[a:b])])
        return pa.table({"doc_id": pa.array([None if i == _LAST else i for i in ids.tolist()], pa.int64()), "n_bytes": pa.array(map(len, texts), pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row of ``docs`` (doc_id integer, text).

    A byte goes if a string of ``min_bytes`` (32 or more) bytes around it also
    starts in a document with a smaller doc_id.  Texts are UTF-8 bytes, null
    ones empty.  spans are the maximal removed runs as [start, end) offsets,
    kept is what is left.  Documents without a doc_id count as the last, and
    rows that share one do not take text from each other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = total // _CHUNK_BYTES + 1, total // _BUCKET_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    rows = rows.mapInArrow(_packed_rows, "chunk long, rows binary")
    by_chunk = rows.repartition(int(max(8, chunks // 4)), "chunk").groupBy("chunk")
    step = _Steps(min_bytes, buckets)

    keys = by_chunk.applyInArrow(lambda rows: step.anchors(rows), "part long, chunk long, keys binary").groupBy("part").applyInArrow(lambda rows: step.shared(rows), "chunk long, keys binary")
    texts = by_chunk.cogroup(keys.groupBy("chunk")).applyInArrow(lambda rows, more: step.passages(rows, more), "bucket long, chunk long, about binary, data binary, done binary")
    marks = texts.groupBy("bucket").applyInArrow(lambda rows: step.marked(rows), "chunk long, spans binary")
    return by_chunk.cogroup(marks.groupBy("chunk")).applyInArrow(lambda rows, more: step.cut(rows, more), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document in the folder without passages that an earlier one has."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
