"""A quality classifier on statistics of the text: regularised quadratic discriminant analysis.

Each class has its own mean and a covariance shrunk towards the pooled and
the spherical one.  A score is the logistic of the difference of the two log
densities, whose Mahalanobis distances come from Cholesky factors computed
once per fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, settled, text_bytes

THRESHOLD = 0.3
FEATURES = (
    "words", "word length", "distinct words", "repeated neighbours", "upper case", "digits", "symbols",
    "separators", "sentence ends", "line length", "distinct lines", "entropy", "longest word", "short words",
)
_UPPER, _DIGIT = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91], _DIGIT[48:58] = True, True
_MARKS = np.zeros(256, bool)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_COMMON = np.zeros(256, bool)
_COMMON[list(b".,;:?'\"-()")] = True


def text_statistics(text: bytes) -> list[float]:
    """The numbers in FEATURES for one whole UTF-8 text, on scales where they vary evenly."""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_bytes, n_words = max(1, len(text)), max(1, len(words))
    shares = counts[counts > 0] / n_bytes
    rate = lambda part, whole: float(np.log((part + 0.5) / (whole + 1.0)))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        float(np.log1p(len(words))),
        float(np.log1p(lengths.mean())) if words else 0.0,
        # Longer texts repeat more words by nature; the square root takes most of that out.
        float(np.log((len(set(words)) + 1) / (n_words ** 0.75 + 1))),
        rate(sum(map(eq, words, words[1:])), n_words),
        rate(counts[_UPPER].sum(), n_bytes),
        rate(counts[_DIGIT].sum(), n_bytes),
        rate(counts[_MARKS & ~_COMMON].sum(), n_bytes),
        rate(counts[124] + counts[9], n_bytes),
        rate(counts[46] + counts[33] + counts[63], n_words),
        float(np.log1p(n_bytes / len(lines))),
        rate(len(lines) - len(set(lines)), len(lines)),
        float(-(shares * np.log(shares)).sum()),
        float(np.log1p(lengths.max(initial=0))),
        rate((lengths < 4).sum(), n_words),
    ]


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row and its ``statistics``; null texts count as empty."""
    kinds = dict(docs.dtypes)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(rows, pa.list_(pa.float64()))], [*keep, "statistics"])

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "statistics array<double>"])
    return docs.select(*keep, text_bytes().alias("text")).mapInArrow(measured, schema)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverse Cholesky factors and log-density constants of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, own: float = 0.5, sphere: float = 0.05) -> QuadraticDiscriminant:
        """Fit from each class's row count, sums and sums of products.

        A class covariance keeps the part ``own``, the rest being the pooled
        one; ``sphere`` of the result is spread evenly over all directions.
        """
        size = sums.shape[1]
        means = sums / counts[:, None]
        each = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.average(each, axis=0, weights=counts)
        mixed = own * each + (1 - own) * pooled
        spread = np.trace(mixed, axis1=1, axis2=2)[:, None, None] / size
        mixed = (1 - sphere) * mixed + (sphere * spread + 1e-9) * np.eye(size)
        factors = np.linalg.cholesky(mixed)
        logs = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - logs)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((rows - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whiteners, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on all rows of ``measured`` (doc_id, statistics) that have a label (doc_id, quality of 0 or 1).

    Sums are formed where the rows are, so only one set per class reaches the
    driver.  None if a class has no row.
    """
    size = len(FEATURES)
    wanted = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(-1, size)
            classes = batch["quality"].to_numpy()
            for c in (0, 1):
                own = rows[classes == c]
                totals[c] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        places = np.arange(totals.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel())], ["place", "total"])

    parts = measured.join(wanted, "doc_id").select("quality", "statistics").mapInArrow(moments, "place long, total double")
    totals = np.zeros((2, 1 + size + size * size))
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():
        totals.ravel()[place] = total
    if not totals[:, 0].all():
        return None
    return QuadraticDiscriminant.fit(totals[:, 0], totals[:, 1: size + 1], totals[:, size + 1:].reshape(2, size, size))


def scored(measured: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """``measured`` with ``score`` in place of its statistics: 0 to 1, higher for better text; 0.5 without a model."""
    if model is None:
        return measured.drop("statistics").withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(statistics):
        import pandas as pd

        return pd.Series(model.scores(np.stack(statistics)) if len(statistics) else [], dtype=float)

    return measured.withColumn("score", score("statistics")).drop("statistics")


def held_out() -> Column:
    """Whether a document is kept from fitting: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score) of every row of ``docs``; held-out documents take no part in the fit.

    Empty and null texts are scored like any other.  Repeated rows are scored
    alike; without labels of both classes every score is 0.5.
    """
    measured = settled(with_statistics(docs, "doc_id"))
    return scored(measured, fit_quality(measured.where(~held_out()), labels)).withColumn("held_out", held_out())


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their columns.

    Every row is judged by its own text, whatever its doc_id; held-out
    documents take no part in the fit.
    """
    model = fit_quality(with_statistics(docs.where(~held_out()).join(labels.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id"), labels)
    if model is None:
        return docs

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd

        return pd.Series(model.scores(np.array([text_statistics(t) for t in text]).reshape(-1, len(FEATURES))))

    return docs.where(score(text_bytes()) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document in the folder, learnt from its labels."""
    found = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
