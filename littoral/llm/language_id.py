"""Language of a text: averaged subword embeddings under a linear softmax.

A text is the average of the embeddings of its hashed byte pairs and triples. The
embeddings and the softmax on top are trained together by stochastic gradient
descent in NumPy, on a bounded number of distinct texts of each language. A fifth of them
calibrates the probabilities (one temperature) and the limit below which a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.tables import read_table

BUCKET_BITS = 12
DIMENSIONS = 16
UNDETERMINED = "und"

# Distinct texts of each language that teach the model, at most.
LANGUAGE_TEXTS = 600
EPOCHS = 30
BATCH = 32
RATE = 0.1
SEED = 11

# ASCII letters in lower case; any other ASCII character is a word border.
_LETTER = np.full(256, 32, dtype=np.uint64)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_SCATTER = np.uint64(0x9E3779B97F4A7C15)


def subword_shares(column: pa.Array) -> np.ndarray:
    """Share of each bucket among the subwords of each text; zeros for a text without any."""
    data, at = texts.byte_view(column)
    codes = _LETTER[data]
    buckets = []
    for length in (2, 3):
        runs = np.zeros(max(0, len(codes) - length + 1), dtype=np.uint64)
        for j in range(length):
            runs = runs << np.uint64(8) | codes[j:len(codes) - length + 1 + j]
        buckets.append(((runs * _SCATTER) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    out = np.zeros((len(column), 1 << BUCKET_BITS), dtype=np.float32)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        for length, found in zip((2, 3), buckets, strict=True):
            if b - a >= length:
                out[i] += np.bincount(found[a:b - length + 1], minlength=1 << BUCKET_BITS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, the logits that each bucket adds, and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.weights + self.bias) / self.temperature)

    @classmethod
    def train(cls, shares: np.ndarray, languages: list[str], reject_share: float) -> LanguageModel:
        """Fit on four fifths of each language's rows and calibrate on the rest.

        A language with fewer than five rows is learnt from all of them.
        ``least`` is set so that this share of right answers would be rejected.
        """
        names = sorted(set(languages))
        target = np.eye(len(names), dtype=np.float32)[np.searchsorted(names, languages)]
        rng = np.random.default_rng(SEED)
        order = rng.permutation(len(shares))
        seen = np.cumsum(target[order], axis=0)[np.arange(len(order)), target[order].argmax(axis=1)]
        fit, check = order[seen % 5 != 0], order[seen % 5 == 0]
        embedding = rng.normal(0, 0.1, (shares.shape[1], DIMENSIONS)).astype(np.float32)
        layer = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
        bias = np.zeros(len(names), dtype=np.float32)
        parameters = [embedding, layer, bias]
        squares = [np.full_like(p, 1e-8) for p in parameters]
        for _ in range(EPOCHS):
            for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // BATCH)):
                mean = shares[batch] @ embedding
                error = (softmax(mean @ layer + bias) - target[batch]) / max(1, len(batch))
                steps = [shares[batch].T @ (error @ layer.T), mean.T @ error, error.sum(axis=0)]
                for parameter, square, step in zip(parameters, squares, steps, strict=True):
                    square += step ** 2  # each parameter's steps shrink as its gradients add up
                    parameter -= RATE * step / np.sqrt(square)
        model = cls(names, embedding @ layer, bias)
        if len(check):
            truth = target[check].astype(bool)
            logits = shares[check] @ model.weights + bias
            losses = {t: -np.log(softmax(logits / t)[truth] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 6)}
            model.temperature = float(min(losses, key=losses.get))
            if reject_share > 0:
                model.least = float(np.quantile(model.probabilities(shares[check])[truth], reject_share))
        return model


def predict_languages(docs: DataFrame, labelled: DataFrame, reject_share: float = 0.01,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, lang_pred and score (a calibrated probability) of each text.

    ``labelled`` has ``text_col`` and lang; rows without a language do not
    count. At most ``LANGUAGE_TEXTS`` distinct texts of each language, chosen by
    their hash, teach the model. The answer is ``und`` for a null text and for one without a letter
    (score 0), and for one whose probability lies below the limit that would
    reject ``reject_share`` of right answers; 0 rejects none. Without labelled
    texts all answers are ``und``. One row per input row; other columns are not read.
    """
    width = 1 << BUCKET_BITS

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            shares = subword_shares(texts.text_column(part, "text"))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([row.tobytes() for row in shares], pa.binary())],
                names=["lang", "shares"])

    known = (labelled.select(F.col("lang").cast("string"), F.col(text_col).cast("string").alias("text"))
             .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .withColumn("key", F.xxhash64("text")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    chosen = (known.groupBy("key").agg(F.min("lang").alias("lang"))
              .withColumn("place", place).filter(F.col("place") <= LANGUAGE_TEXTS).select("key", "lang"))
    sample = (known.select("key", "text").join(F.broadcast(chosen), "key")
              .groupBy("key", "lang").agg(F.min("text").alias("text")).orderBy("key").select("lang", "text")
              .mapInArrow(features, "lang string, shares binary").toPandas())
    kind = docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False)).alias("readable"),
                        F.col(text_col).cast("string").alias("text"))
    if sample.empty:
        return plain.select(F.col("id").alias(id_col), F.lit(UNDETERMINED).alias("lang_pred"),
                            F.lit(0.0).alias("score"))
    shares = np.frombuffer(b"".join(sample["shares"]), dtype=np.float32).reshape(-1, width)
    shared = docs.sparkSession.sparkContext.broadcast(
        LanguageModel.train(shares, sample["lang"].tolist(), reject_share))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in texts.slices(batches, "text"):
            readable = part.column(1).to_numpy(zero_copy_only=False)
            found = model.probabilities(subword_shares(texts.text_column(part, "text")))
            best, score = found.argmax(axis=1), np.where(readable, found.max(axis=1), 0.0)
            names = [model.languages[k] if ok and s >= model.least else UNDETERMINED
                     for k, ok, s in zip(best, readable, score, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                names=["id", "lang_pred", "score"])

    return (plain.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def held_out() -> F.Column:
    """Whether a document is kept from teaching: one in four, chosen by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def languages_query(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document with a letter, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    return (predict_languages(docs, docs.filter(~held_out()), reject_share=0)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
