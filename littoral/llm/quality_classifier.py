"""Document quality by regularised quadratic discriminant analysis.

Each class of labelled documents is a normal distribution over transformed
statistics of the text. A class covariance is shrunk towards the covariance
within all classes, and that towards its diagonal, so that statistics that
hardly vary in one class cannot decide alone. The score follows from the
difference of the two log densities, whose Mahalanobis distances come from
Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.llm.shingles import shingle_hashes
from littoral.llm.workspace import Workspace
from littoral.tables import read_table

# Shares are seen on a log scale from this value up: below it, they count as absent.
LEAST_SHARE = 0.01

# Weight of the common covariance in each class, and of the diagonal in the common one.
CLASS_SHRINKAGE = 0.7
DIAGONAL_SHRINKAGE = 0.1

STATISTICS = ("words", "word_bytes", "symbols", "shouting", "capitals", "digits",
              "repeated_words", "repeated_runs", "repeated_lines", "stuttering")


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=np.int64)
    flags[list(characters)] = 1
    return flags


_SYMBOLS = _flags(b"#*$%&|<>{}[]\\^~=_@")
_SHOUTING = _flags(b"!?")
_CAPITALS = _flags(bytes(range(65, 91)))
_DIGITS = _flags(bytes(range(48, 58)))


def _distinct(hashes: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct hashes of each text."""
    own = texts.mix(hashes + texts.mix(index.astype(np.uint64) + np.uint64(1)))
    _, where = np.unique(own, return_index=True)
    return np.bincount(index[where], minlength=n)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; a text without words has none of anything."""
    data, at = texts.byte_view(column)
    n = len(column)
    starts, ends = texts.word_borders(data, at)
    first = texts.words_per_text(starts, at)
    words = np.diff(first)
    index = np.repeat(np.arange(n), words)
    hashes = texts.span_hashes(data, starts, ends)
    size = np.bincount(index, weights=ends - starts, minlength=n)

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log(LEAST_SHARE + part / np.maximum(whole, 1))

    def held(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[data])])
        return share(sums[at[1:]] - sums[at[:-1]], size)

    breaks = np.union1d(np.flatnonzero(data == 10) + 1, at[:-1][np.diff(at) > 0])
    line_ends = np.append(breaks[1:], len(data))[:len(breaks)]
    lines, line_text = texts.span_hashes(data, breaks, line_ends), np.searchsorted(at, breaks, "right") - 1
    n_lines = np.bincount(line_text, minlength=n)
    runs, run_text = shingle_hashes(data, at, 3)
    n_runs = np.bincount(run_text, minlength=n)
    same = np.bincount(index[1:][(hashes[1:] == hashes[:-1]) & (index[1:] == index[:-1])], minlength=n)
    return np.column_stack([
        np.log1p(words), np.log1p(size / np.maximum(words, 1)),
        held(_SYMBOLS), held(_SHOUTING), held(_CAPITALS), held(_DIGITS),
        np.log1p(words) - np.log1p(_distinct(hashes, index, n)),
        share(n_runs - _distinct(runs, run_text, n), n_runs),
        share(n_lines - _distinct(lines, line_text, n), n_lines),
        share(same, words)])


@dataclass
class QuadraticDiscriminant:
    """Two normal distributions, each with the inverse Cholesky factor of its covariance."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> QuadraticDiscriminant:
        """From the number, sum and sum of outer products of each class's rows.

        A class without rows gets the common covariance and mean.
        """
        size, some = sums.shape[1], np.maximum(counts, 1)
        means = np.where(counts[:, None] > 0, sums / some[:, None], sums.sum(axis=0) / max(counts.sum(), 1))
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        common = scatter.sum(axis=0) / max(counts.sum(), 1)
        common = ((1 - DIAGONAL_SHRINKAGE) * common
                  + DIAGONAL_SHRINKAGE * np.diag(np.diag(common)) + 1e-3 * np.eye(size))
        own = np.where(counts[:, None, None] > 0, scatter / some[:, None, None], common)
        factors = np.linalg.inv(np.linalg.cholesky(
            (1 - CLASS_SHRINKAGE) * own + CLASS_SHRINKAGE * common))
        log_scale = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, factors, log_scale + np.log((counts + 1) / (counts.sum() + 2)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1, higher when class 1 is likelier.

        The log-density difference is averaged over the statistics. They depend
        on each other, so their sum would claim near certainty for every text.
        """
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / rows.shape[1], -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """id and statistics of each text, from columns id and text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            rows = text_statistics(texts.text_column(part, "text"))
            ends = pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))],
                names=["id", "statistics"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(measure, f"id {kind}, statistics array<double>")


def fit(labelled: DataFrame) -> QuadraticDiscriminant:
    """Model from rows with statistics and quality (0 or 1); all rows count, in one aggregation."""
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = [F.col("statistics")[i] for i in range(size)]
    found = labelled.groupBy("quality").agg(
        F.count("*").alias("n"), *[F.sum(v) for v in x], *[F.sum(x[i] * x[j]) for i, j in pairs]).collect()
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in found:
        k = int(row["quality"])
        counts[k], sums[k] = row["n"], row[2:2 + size]
        for (i, j), value in zip(pairs, row[2 + size:], strict=True):
            products[k, i, j] = products[k, j, i] = value
    return QuadraticDiscriminant.of(counts, sums, products)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and score of each document; the score is higher when quality 1 is likelier.

    ``labels`` has ``id_col`` and quality; only its rows with an id and a
    quality of 0 or 1 teach the model. One row per input row; a null text
    counts as empty, and an empty one is scored like any other. Without labels
    every score is 0.5. Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "quality_classifier")
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = work.save(with_statistics(plain))
    taught = labels.select(F.col(id_col).alias("id"), "quality").filter("quality in (0, 1)").distinct()
    model = docs.sparkSession.sparkContext.broadcast(fit(rows.join(taught, "id")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            values = part.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.value.scores(values))],
                                             names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


KEEP_FROM = 0.3
FOLDS = 5


def held_out() -> F.Column:
    """Whether a document is kept from teaching: one in five, chosen by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def quality_scores_query(spark: SparkSession, tables: str) -> DataFrame:
    """Score and verdict for every document, learnt from the labels of four fifths of them."""
    labels = read_table(spark, tables, "labels").filter(~held_out())
    return (quality_scores(read_table(spark, tables, "documents"), labels)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))
