"""Byte-pair encoding and decoding with a tokenizer file.

White space always separates tokens, so a text is encoded word by word, and
each distinct word only once per task.  Very long text without white space is
encoded as a tree: halves in parallel, then a growing window around each join
until its tokens agree with both sides.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from skyjoin.llm.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
UNSPLIT_CHARS = 4096  # longer runs without white space are encoded as a tree
_WINDOW = 64  # characters on either side of a join at first
_CACHED_WORDS = 200_000
_JOINED_WORDS = 100
_BATCH_CHARS = 1 << 20
_BLANKS = re.compile(r"[ \t\n\r]+")

Token = tuple[int, int, int]  # id, first and end offset in code points


class TextEncoder:
    """Encodes whole texts with one tokenizer file, without special tokens around them.

    The tokenizer must separate tokens at white space and drop it.
    """

    def __init__(self, path: str, unsplit_chars: int = UNSPLIT_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.unsplit_chars = unsplit_chars
        self.tokens = {i: token for token, i in self.tokenizer.get_vocab().items()}
        self.words: dict[str, bytes] = {}  # ids as packed 32-bit numbers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the words new to all of them are encoded in one batch."""
        split = [_BLANKS.split(text) for text in texts]
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        new = {w for words in split for w in words}.difference(self.words)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks run side by side already
        short = [w for w in new if len(w) <= self.unsplit_chars]
        # Words side by side cost half of what they cost alone; offsets tell whose a token is.
        groups = [short[at: at + _JOINED_WORDS] for at in range(0, len(short), _JOINED_WORDS)]
        for at in range(0, len(groups), _JOINED_WORDS):
            part = groups[at: at + _JOINED_WORDS]
            for group, found in zip(part, self.tokenizer.encode_batch([" ".join(g) for g in part], add_special_tokens=False)):
                ends = np.cumsum([len(w) + 1 for w in group])
                places = np.searchsorted([start for start, _ in found.offsets], ends) * 4
                ids = array("i", found.ids).tobytes()
                self.words.update(zip(group, map(ids.__getitem__, map(slice, [0, *places[:-1].tolist()], places.tolist()))))
        for word in new.difference(short):
            self.words[word] = array("i", [t[0] for t in self.encode_unsplit(word)]).tobytes()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the tokens, special ones included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))  # what decoding means without a decoder

    def _tokens(self, pieces: list[str], starts: list[int]) -> list[list[Token]]:
        found = self.tokenizer.encode_batch(pieces, add_special_tokens=False)
        return [[(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets)] for e, at in zip(found, starts)]

    def encode_unsplit(self, text: str) -> list[Token]:
        """Tokens of one run of text without white space, joined from halves of halves."""
        cuts = [0, len(text)]
        while cuts[1] - cuts[0] > self.unsplit_chars:
            cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        parts = self._tokens([text[a:b] for a, b in zip(cuts, cuts[1:])], cuts)
        while len(parts) > 1:
            cuts = cuts[::2] if len(parts) % 2 == 0 else [*cuts[:-1:2], cuts[-1]]
            pairs = zip(parts[::2], parts[1::2], cuts, cuts[1:])
            parts = [self._join(text, *pair) for pair in pairs] + parts[len(parts) // 2 * 2:]
        return parts[0]

    def _join(self, text: str, left: list[Token], right: list[Token], low: int, high: int) -> list[Token]:
        """Tokens of text[low:high], given those of its two halves.

        A byte-pair encoding is right if each two neighbouring tokens are, so
        it may change over from one encoding to another at any token that
        both have.  The window around the join grows until it has such a
        token in common with either side.
        """
        middle, reach = (low + high) // 2, _WINDOW
        while True:
            start, end = max(low, middle - reach), min(high, middle + reach)
            window = self._tokens([text[start:end]], [start])[0]
            head = (0, 0) if start == low else _common(left, window, start, middle)
            tail = (len(window), len(right)) if end == high else _common(window[::-1], right[::-1], middle, end)
            if tail and end < high:
                tail = len(window) - 1 - tail[0], len(right) - 1 - tail[1]
            if head and tail and head[1] <= tail[0]:
                return left[: head[0]] + window[head[1]: tail[0]] + right[tail[1]:]
            reach *= 2


def _common(left: list[Token], right: list[Token], start: int, end: int) -> tuple[int, int] | None:
    """Places of the first token that both lists have between two offsets.

    Tokens that share a character with a neighbour do not count: several of
    them can look alike.
    """
    def alone(tokens: list[Token]) -> dict[Token, int]:
        inside = [(i, t) for i, t in enumerate(tokens) if start <= t[1] and t[2] <= end]
        times = Counter(t[1] for _, t in inside)
        return {t: i for i, t in inside if times[t[1]] == 1 and t[2] > t[1]}

    known = alone(left)
    return next(((known[t], i) for t, i in alone(right).items() if t in known), None)


def encode_documents(docs: DataFrame, path: str, unsplit_chars: int = UNSPLIT_CHARS) -> DataFrame:
    """``docs`` with token_ids (array of int) and decoded (text of the decoded ids).

    ``path`` names the tokenizer file on every executor.  Null texts count as
    empty and give no tokens and an empty decoded text.  Columns named
    token_ids or decoded are replaced; all other columns and rows are kept.
    """
    rest = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    schema = StructType([docs.schema[c] for c in rest]).add("token_ids", ArrayType(IntegerType())).add("decoded", "string")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path, unsplit_chars)
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, chars = [], 0
                while at + len(texts) < len(batch) and chars < _BATCH_CHARS:
                    texts.append(batch["text"][at + len(texts)].as_py() or "")
                    chars += len(texts[-1])
                ids = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                columns = [batch[c].slice(at, len(texts)) for c in rest]
                columns += [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                            pa.array(map(encoder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*rest, "token_ids", "decoded"])
                at += len(texts)

    return docs.select(*rest).mapInArrow(encoded, schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document in the folder."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    found = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
