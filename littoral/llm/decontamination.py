"""Benchmark items inside documents, found by latent semantic retrieval.

1. The corpus is cut into passages of 32 words. A randomised singular value
   decomposition of their TF-IDF matrix gives a latent space of a few dozen
   directions. One pass over all passages suffices: every task multiplies its
   part of the matrix with a random test matrix and back, Spark adds up the
   products, and the driver factors their small sum (a Nystrom approximation).
2. A second pass folds every stretch of a document into that space and compares
   it with the items as long as itself by cosine. Each item has a limit of its
   own: what is left of its cosine in the loosest paraphrase that step 3 accepts.
3. Candidates are checked on their words: the longest common subsequence with
   the item must hold most of the item, or half of the item and most of its
   answer, so that paraphrases count, too.

Case and the punctuation around a word do not count, in documents and items alike.

The vocabulary is that of the benchmark. All other words are orthogonal to every
item; they only lengthen a stretch's vector. So the model grows with the
benchmark, which is the query set, and never with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.tables import read_table

BLOCK_WORDS = 8
PASSAGE_BLOCKS = 4
RANK = 48
OVERSAMPLING = 16
SEED = 7

VERBATIM_SHARE = 0.8
PARAPHRASE_SHARE = 0.5
ANSWER_SHARE = 0.75

# Standard deviations by which a stretch may fall below the cosine expected of a paraphrase.
SPREAD = 4.0

_BLOCKS_AT_ONCE = 40_000
_PAIRS_AT_ONCE = 20_000
_ITEMS_AT_ONCE = 256


@dataclass
class Benchmark:
    """Items as word numbers of their own vocabulary, and the table that numbers words."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray

    @property
    def other(self) -> int:
        """The number of all words outside the vocabulary; the next one pads blocks."""
        return len(self.vocabulary)

    @classmethod
    def of(cls, items: list[tuple[object, str, str | None]]) -> Benchmark:
        """From (id, text, answer); without an answer, the last sentence counts as such."""
        items = [(i, text, answer or re.split(r"(?<=[.!?])\s+", text.strip())[-1])
                 for i, text, answer in items if text and text.strip()]
        hashes = [_word_hashes(pa.array([x[part] for x in items], pa.string())) for part in (1, 2)]
        vocabulary = np.unique(hashes[0][0])
        numbered = [[number_words(all_words[a:b], vocabulary) for a, b in zip(at[:-1], at[1:], strict=True)]
                    for all_words, at in hashes]
        return cls([x[0] for x in items], *numbered, vocabulary)


def number_words(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word hash in the sorted vocabulary; the vocabulary's length for others."""
    if not len(vocabulary):
        return np.zeros(len(hashes), dtype=np.int64)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == hashes, place, len(vocabulary))


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = texts.byte_view(column)
    starts, ends = texts.bare_words(data, *texts.word_borders(data, at))
    return texts.span_hashes(data, starts, ends), texts.words_per_text(starts, at)


def _blocks(column: pa.Array, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in rows of one block each, and the first block of each text."""
    hashes, first = _word_hashes(column)
    counts = -(-np.diff(first) // BLOCK_WORDS)
    at = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(at[-1]) - np.repeat(at[:-1], counts)
    place = (np.repeat(first[:-1], counts) + inside * BLOCK_WORDS)[:, None] + np.arange(BLOCK_WORDS)
    numbers = np.append(number_words(hashes, benchmark.vocabulary), benchmark.other + 1)
    return np.where(place < np.repeat(first[1:], counts)[:, None],
                    numbers[np.minimum(place, len(hashes))], benchmark.other + 1), at


def _block_sums(blocks: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum of the word vectors of each block."""
    out = np.zeros((len(blocks), vectors.shape[1]), dtype=np.float32)
    for j in range(blocks.shape[1]):
        out += vectors[blocks[:, j]]
    return out


def _with_zero_rows(vectors: np.ndarray) -> np.ndarray:
    """Word vectors with zeros for other words and padding."""
    return np.vstack([vectors, np.zeros((2, vectors.shape[1]))]).astype(np.float32)


def latent_vectors(docs: DataFrame, benchmark: Benchmark, rank: int = RANK) -> np.ndarray:
    """Latent vector of each vocabulary word, from all passages of ``docs`` (column text)."""
    size, width = benchmark.other, rank + OVERSAMPLING
    test = np.random.default_rng(SEED).standard_normal((size, width))
    shared = docs.sparkSession.sparkContext.broadcast((benchmark, _with_zero_rows(test)))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vectors = shared.value
        total, found, passages = np.zeros((size, width)), np.zeros(size, dtype=np.int64), 0
        for part in texts.slices(batches, "text"):
            blocks, at = _blocks(texts.text_column(part, "text"), known)
            if not len(blocks):
                continue
            inside = np.arange(len(blocks)) - np.repeat(at[:-1], np.diff(at))
            begins = np.flatnonzero(inside % PASSAGE_BLOCKS == 0)
            sums = np.add.reduceat(_block_sums(blocks, vectors), begins, axis=0)
            lengths = np.diff(np.append(begins, len(blocks))) * BLOCK_WORDS
            word, passage = blocks.ravel(), np.repeat(np.arange(len(begins)), lengths)
            in_use = word < size
            order = np.argsort(word[in_use], kind="stable")
            word, passage = word[in_use][order], passage[in_use][order]
            if len(word):
                runs = np.flatnonzero(np.diff(word, prepend=-1))
                total[word[runs]] += np.add.reduceat(sums[passage], runs, axis=0)
                fresh = (np.diff(word, prepend=-1) != 0) | (np.diff(passage, prepend=-1) != 0)
                found += np.bincount(word[fresh], minlength=size)
            passages += len(begins)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1)), pa.array(np.append(found[seen], passages)),
             pa.FixedSizeListArray.from_arrays(
                 pa.array(np.vstack([total[seen], np.zeros((1, width))]).ravel()), width)
             .cast(pa.list_(pa.float64()))],
            names=["word", "passages", "sums"])

    sums = [F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(width)]
    rows = (docs.select("text").mapInArrow(multiply, "word bigint, passages bigint, sums array<double>")
            .groupBy("word").agg(F.sum("passages").alias("passages"), *sums).toPandas())
    passages = int(rows.loc[rows["word"] == -1, "passages"].sum())
    rows = rows[rows["word"] >= 0]
    product, found = np.zeros((size, width)), np.zeros(size)
    product[rows["word"]] = rows.iloc[:, 2:].to_numpy()
    found[rows["word"]] = rows["passages"]
    return factor(product, test, np.log((1 + passages) / (1 + found)), rank)


def factor(product: np.ndarray, test: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """Word vectors idf * V / s from ``product`` = A'A test, with A the passages' word counts.

    With weights, A becomes A diag(idf); then ``product`` weighted by idf is the
    product with ``test`` / idf, again a random test matrix, so the weights can
    be known after the pass. Directions of no weight are left out.
    """
    core = test.T @ product
    values, basis = np.linalg.eigh((core + core.T) / 2)
    kept = values > max(values.max(initial=0), 1e-300) * 1e-9
    half = (idf[:, None] * product) @ (basis[:, kept] / np.sqrt(values[kept]))
    left, scale, _ = np.linalg.svd(half, full_matrices=False)
    use = min(rank, int((scale > scale.max(initial=0) * 1e-3).sum()))
    vectors = idf[:, None] * left[:, :use] / scale[:use]
    length = np.sqrt((vectors ** 2).sum(axis=1).mean()) if use else 1.0
    return vectors / (length or 1.0)


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and an item given as bit masks."""
    everything = (1 << length) - 1
    row = everything
    for word in words:
        matched = row & masks.get(word, 0)
        row = ((row + matched) | (row - matched)) & everything
    return length - row.bit_count()


def _masks(words: np.ndarray) -> dict[int, int]:
    out: dict[int, int] = {}
    for place, word in enumerate(words.tolist()):
        out[word] = out.get(word, 0) | 1 << place
    return out


class ItemGroup:
    """Items of one span in blocks, with how often each holds each word of the group."""

    def __init__(self, benchmark: Benchmark, items: np.ndarray, span: int):
        self.items, self.span = items, span
        words = np.unique(np.concatenate([benchmark.words[item] for item in items]))
        # Place of each word in the group's table; row 0 stands for all others.
        self.number = np.zeros(benchmark.other + 2, dtype=np.int32)
        self.number[words] = np.arange(1, len(words) + 1)
        lengths = np.array([len(benchmark.words[item]) for item in items])
        self.least = np.ceil(PARAPHRASE_SHARE * lengths)
        # Sums over a stretch fit this type; sums over all blocks may overflow, and their differences still hold.
        kind = np.min_scalar_type(max(span * BLOCK_WORDS, int(lengths.max())))
        self.counts = np.zeros((len(words) + 1, len(items)), dtype=kind)
        for column, item in enumerate(items):
            np.add.at(self.counts[:, column], self.number[benchmark.words[item]], 1)
        self.has = np.minimum(self.counts, 1)

    def full_stretches(self, blocks: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First blocks and columns of stretches that hold enough words of an item, in whatever order."""
        local = self.number[blocks]
        held = np.zeros((len(blocks) + 1, len(self.items)), dtype=self.has.dtype)
        for j in range(BLOCK_WORDS):
            held[1:] += self.has[local[:, j]]
        np.cumsum(held, axis=0, dtype=held.dtype, out=held)
        at, column = np.nonzero(held[stop] - held[:-1] >= self.least.astype(held.dtype))
        kept = []
        for i in range(0, len(at), _PAIRS_AT_ONCE):
            first, item = at[i:i + _PAIRS_AT_ONCE], column[i:i + _PAIRS_AT_ONCE]
            place = first[:, None] + np.arange(self.span)
            words = np.where((place < stop[first][:, None])[:, :, None], local[np.minimum(place, len(local) - 1)], 0)
            words = np.sort(words.reshape(len(first), -1), axis=1)
            covered = self.counts[words, item[:, None]].astype(np.int64)
            covered[:, 1:][words[:, 1:] == words[:, :-1]] = 0  # a repeated word covers no more of the item
            kept.append(covered.sum(axis=1) >= self.least[item])
        kept = np.concatenate([np.zeros(0, dtype=bool), *kept])
        return at[kept], column[kept]


class Matcher:
    """Finds items in blocks of words."""

    def __init__(self, benchmark: Benchmark, vectors: np.ndarray):
        self.benchmark = benchmark
        self.vectors = _with_zero_rows(vectors)
        queries = np.array([self.vectors[w].sum(axis=0) for w in benchmark.words])
        self.queries = queries / (np.linalg.norm(queries, axis=1, keepdims=True) + 1e-9)
        self.lengths = np.array([len(w) for w in benchmark.words])
        self.masks = [_masks(w) for w in benchmark.words]
        self.answer_masks = [_masks(w) for w in benchmark.answers]
        # A stretch of so many blocks holds the item wherever it starts in the first.
        self.spans = -(-self.lengths // BLOCK_WORDS) + 1
        self.groups = [ItemGroup(benchmark, items[i:i + _ITEMS_AT_ONCE], int(span)) for span in np.unique(self.spans)
                       for items in [np.flatnonzero(self.spans == span)] for i in range(0, len(items), _ITEMS_AT_ONCE)]
        self.limits = np.array([self._limit(*x) for x in zip(benchmark.words, self.queries, self.spans, strict=True)])

    def _limit(self, words: np.ndarray, query: np.ndarray, span: int) -> float:
        """Cosine with the item that a stretch keeps when only ``PARAPHRASE_SHARE`` of its words are left.

        Which words are left is taken as random. All others in the stretch are
        foreign: each adds a vector of length 1 in a random direction.
        """
        vectors = self.vectors[words]
        share = np.ceil(PARAPHRASE_SHARE * len(words)) / len(words)
        foreign = span * BLOCK_WORDS - share * len(words)
        along = vectors @ query
        chance = share * (1 - share)
        spread = np.sqrt(chance * (along ** 2).sum() + foreign / max(1, len(query)))
        length = np.sqrt(((share * vectors.sum(axis=0)) ** 2).sum() + chance * (vectors ** 2).sum() + foreign)
        return float((share * along.sum() - SPREAD * spread) / length)

    def candidates(self, blocks: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """First blocks, items and number of blocks of stretches that are close to an item.

        ``ends`` has the end of each block's text. Stretches whose words cannot
        hold ``PARAPHRASE_SHARE`` of the item are left out.
        """
        sums = np.cumsum(np.vstack([np.zeros(self.vectors.shape[1]), _block_sums(blocks, self.vectors)]),
                         axis=0, dtype=np.float64)
        others = np.concatenate([[0], np.cumsum((blocks == self.benchmark.other).sum(axis=1))])
        for group in self.groups:
            stop = np.minimum(np.arange(len(blocks)) + group.span, ends)
            at, column = group.full_stretches(blocks, stop)
            item = group.items[column]
            found = (sums[stop[at]] - sums[at]).astype(np.float32)
            length = np.sqrt((found ** 2).sum(axis=1) + others[stop[at]] - others[at]) + 1e-9
            near = (found * self.queries[item]).sum(axis=1) > self.limits[item] * length
            yield at[near], item[near], group.span

    def share(self, words: list[int], item: int) -> float:
        """Share of the item that the words hold in order; 0 if that does not count as a leak."""
        length, masks = int(self.lengths[item]), self.masks[item]
        if sum(masks[word].bit_count() for word in masks.keys() & words) < PARAPHRASE_SHARE * length:
            return 0.0  # the item's words are not there, in whatever order
        share = common_subsequence(masks, length, words) / length
        if share < VERBATIM_SHARE:
            answer = len(self.benchmark.answers[item])
            held = common_subsequence(self.answer_masks[item], answer, words)
            if share < PARAPHRASE_SHARE or held < ANSWER_SHARE * answer:
                return 0.0
        return share

    def matches(self, column: pa.Array) -> dict[tuple[int, int], tuple[float, int]]:
        """Best share and its first word, by text and item."""
        blocks, at = _blocks(column, self.benchmark)
        text = np.repeat(np.arange(len(column)), np.diff(at))
        ends, longest, best = at[1:][text], int(self.spans.max(initial=1)), {}
        for begin in range(0, len(blocks), _BLOCKS_AT_ONCE):
            stop = min(len(blocks), begin + _BLOCKS_AT_ONCE + longest)
            for starts, items, span in self.candidates(blocks[begin:stop],
                                                       np.minimum(ends[begin:stop], stop) - begin):
                for block, item in zip((starts + begin).tolist(), items.tolist(), strict=True):
                    words = blocks[block:min(block + span, ends[block])].ravel().tolist()
                    share, key = self.share(words, item), (int(text[block]), item)
                    if share > best.get(key, (0.0, 0))[0]:
                        best[key] = share, (block - int(at[text[block]])) * BLOCK_WORDS
        return best


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``id_col``, ``item_col``, share and word_at: each document that holds a benchmark item.

    share is the part of the item's words found in order, word_at the number of
    words before the stretch that holds them. ``benchmark`` has the items' text
    and may have an ``answer``. Clean, empty and null texts give no row, and
    neither do items without text. Other columns are not read.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = Benchmark.of([tuple(r) for r in benchmark.select(
        item_col, F.lower(F.col("text").cast("string")), F.lower(answer).alias("answer")).collect()])
    plain = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, "
              f"item {benchmark.schema[item_col].dataType.simpleString()}, share double, word_at bigint")
    if not items.ids:
        return docs.sparkSession.createDataFrame([], schema).toDF(id_col, item_col, "share", "word_at")
    shared = docs.sparkSession.sparkContext.broadcast((items, latent_vectors(plain, items)))
    item_type = pa.array(items.ids).type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(*shared.value)
        for part in texts.slices(batches, "text"):
            found = matcher.matches(texts.text_column(part, "text"))
            rows = pa.array([text for text, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows),
                 pa.array([matcher.benchmark.ids[item] for _, item in found], item_type),
                 pa.array([share for share, _ in found.values()], pa.float64()),
                 pa.array([at for _, at in found.values()], pa.int64())],
                names=["id", "item", "share", "word_at"])

    return plain.mapInArrow(search, schema).toDF(id_col, item_col, "share", "word_at")


def contaminated_documents_query(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, with the item."""
    return contaminated_documents(read_table(spark, tables, "documents"),
                                  read_table(spark, tables, "benchmark"))
