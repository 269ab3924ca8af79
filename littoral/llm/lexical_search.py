"""The documents that rank highest for each query text, by rare terms they share.

Every document is read once into a chunk: a small inverted list of a few
thousand documents that holds only terms of the queries. In each chunk the
presence bits of a query's terms give every document the mask of the terms it
matches. Documents with equal masks form a group whose highest possible score
is known from the best part of each term, so groups are scored in descending
order of that bound, until it falls below the k-th best score found.

A term is a run of ASCII letters and digits and of all characters beyond ASCII;
only A to Z count as lower case. Terms are compared by 64-bit hashes. With
``N`` documents that hold a term, ``L`` terms in all of them and ``df`` documents
with a term, its weight is floor(1000 ln((2N + 2) / (2 df + 1))). A document of
``n`` terms, ``tf`` of them this one, adds weight * (10^9 tf // (1000 tf + 8 m)),
with m = 10 + 90 n N // L.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.llm.workspace import Workspace
from littoral.tables import read_table

TOP = 10

# Bytes of terms as they are compared; all others become a space.
_TERM_BYTES = np.full(256, 32, dtype=np.uint8)
for _first, _after in ((48, 58), (97, 123), (128, 256)):
    _TERM_BYTES[_first:_after] = np.arange(_first, _after)
_TERM_BYTES[65:91] = np.arange(97, 123)

# Documents and term entries of a chunk, and queries that are sent together.
CHUNK_DOCS = 8_192
CHUNK_ENTRIES = 2_000_000
BLOCK_QUERIES = 500
# Copies of each block of queries, so that no task receives all chunks of a block.
BLOCK_COPIES = 16

# The filter of query terms has a bit for each value of this many leading hash bits: 512 kB.
FILTER_BITS = 22
_BUCKET_BITS = 15  # Spark's bitmaps hold 2**15 bits each.


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each term, in text order."""
    data, at = texts.byte_view(column)
    data = _TERM_BYTES[data]
    starts, ends = texts.word_borders(data, at)
    counts = np.diff(texts.words_per_text(starts, at))
    return texts.span_hashes(data, starts, ends), np.repeat(np.arange(len(counts)), counts)


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Distinct (item, term) rows; texts with the same id count as one text."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            hashes, index = text_terms(texts.text_column(part, "text"))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(index)), pa.array(hashes.view(np.int64))], names=["item", "term"])

    return (queries.select(F.col(id_col).cast("bigint").alias("item"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(terms, "item bigint, term bigint").distinct())


def term_filter(terms: DataFrame) -> np.ndarray:
    """Which leading hash bits occur among the terms; of one size, however many terms there are."""
    place = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    buckets = (terms.groupBy(F.shiftright(place, _BUCKET_BITS).alias("bucket"))
               .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _BUCKET_BITS) - 1))).alias("bits")))
    out = np.zeros(1 << FILTER_BITS, dtype=bool)
    for bucket, bits in buckets.collect():
        first = bucket << _BUCKET_BITS
        out[first:first + (1 << _BUCKET_BITS)] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    return out


class _Chunk:
    """Documents and the entries (term, document) of query terms found in them."""

    def __init__(self):
        self.ids, self.sizes, self.terms, self.docs = [], [], [], []
        self.n_docs = self.n_entries = 0

    def add(self, part: pa.RecordBatch, wanted: np.ndarray) -> None:
        terms, docs = text_terms(texts.text_column(part, "text"))
        self.ids.append(part.column(0).to_numpy())
        self.sizes.append(np.bincount(docs, minlength=part.num_rows))
        keep = wanted[(terms >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        self.terms.append(terms[keep])
        self.docs.append(docs[keep] + self.n_docs)
        self.n_docs += part.num_rows
        self.n_entries += int(keep.sum())

    def row(self) -> pa.RecordBatch:
        terms, number = np.unique(np.concatenate(self.terms).view(np.int64), return_inverse=True)
        entries, tf = np.unique(number * self.n_docs + np.concatenate(self.docs), return_counts=True)
        term_of, docs = np.divmod(entries, self.n_docs)
        sizes = np.concatenate(self.sizes)
        lists = [pa.array(v) for v in (np.concatenate(self.ids), sizes, terms, np.bincount(term_of, minlength=len(terms)))]
        lists += [pa.array(v, pa.int32()) for v in (docs, tf)]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([v], pa.int64()) for v in (np.count_nonzero(sizes), sizes.sum())),
             *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists)],
            names=["n_docs", "n_terms", "ids", "sizes", "terms", "df", "docs", "tf"])


def index_chunks(docs: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Inverted lists of the wanted terms, one row for each chunk of documents.

    ``df`` holds the number of documents of each term; ``docs`` and ``tf`` hold
    them and the term's occurrences, term by term.
    """
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = _Chunk()
        for part in texts.slices(batches, "text"):
            chunk.add(part, sent.value)
            if chunk.n_docs >= CHUNK_DOCS or chunk.n_entries >= CHUNK_ENTRIES:
                yield chunk.row()
                chunk = _Chunk()
        if chunk.n_docs:
            yield chunk.row()

    return (docs.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(index, "n_docs bigint, n_terms bigint, ids array<bigint>, sizes array<bigint>, "
                               "terms array<bigint>, df array<bigint>, docs array<int>, tf array<int>"))


def mask_groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document of each distinct mask, and the group number of each document.

    ``masks`` has one row for every 64 terms and one column for each document.
    """
    _, first, group = np.unique(masks[0], return_index=True, return_inverse=True)
    for word in masks[1:]:
        values, number = np.unique(word, return_inverse=True)
        _, first, group = np.unique(group * len(values) + number, return_index=True, return_inverse=True)
    return first, group


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, ids: np.ndarray, k: int,
                   floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the k best documents with at least ``floor``; ties go to smaller ids.

    ``lists`` holds, for each term, the documents that hold it in ascending order
    and what it adds to the score of each.
    """
    masks = np.zeros((len(lists) // 64 + 1, n_docs), dtype=np.uint64)
    for t, (docs, _) in enumerate(lists):
        masks[t // 64, docs] |= np.uint64(1 << t % 64)
    first, group = mask_groups(masks)
    bounds = np.zeros(len(first), dtype=np.int64)
    for t, (_, parts) in enumerate(lists):
        bounds += (masks[t // 64, first] >> np.uint64(t % 64) & np.uint64(1)).astype(np.int64) * parts.max()
    order = np.argsort(-bounds[group], kind="stable")
    ranked = bounds[group][order]
    found, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4 * k
    while at < n_docs and ranked[at] >= floor:
        # Whole groups only, so that the next one starts with a lower or equal bound.
        last = max(ranked[min(at + step, n_docs) - 1], floor)
        stop = int(np.searchsorted(-ranked, -last, "right"))
        docs = np.sort(order[at:stop])
        sums = np.zeros(len(docs), dtype=np.int64)
        for holders, parts in lists:
            place = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            sums += np.where(holders[place] == docs, parts[place], 0)
        found, scores = np.concatenate([found, docs]), np.concatenate([scores, sums])
        best = np.lexsort((ids[found], -scores))[:k]
        best = best[scores[best] >= floor]
        found, scores = found[best], scores[best]
        if len(found) == k:
            floor = int(scores[-1])
        at, step = stop, 4 * step
    return found, scores


def search(docs: DataFrame, queries: DataFrame, work: Workspace, k: int = TOP, id_col: str = "doc_id",
           text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The k documents with the highest scores above 0 for each query, as ``query_id``, rank, ``id_col``, score.

    Equal scores rank by ascending document id. Documents without an id and
    texts without a term take no part; a query without a match gives no row.
    Rows that repeat a document id rank each for itself.
    """
    items = work.save(query_terms(queries, query_id, query_text))
    chunks = work.save(index_chunks(docs, term_filter(items), id_col, text_col))
    n_docs, n_terms = chunks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = n_docs or 0, n_terms or 1
    n_blocks = max(1, -(-items.select("item").distinct().count() // BLOCK_QUERIES))

    df = (chunks.select(F.explode(F.arrays_zip("terms", "df")).alias("t"))
          .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.df").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    blocks = (items.join(df, "term").select("item", "term", weight.alias("weight")).filter("weight > 0")
              .groupBy("item").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
              .groupBy(F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("item", "terms", "weights")).alias("items"))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_COPIES - 1)))))
    pairs = (chunks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
             .withColumn("copy", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(BLOCK_COPIES)))
             .join(blocks, ["block", "copy"]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                _rank_chunk([column[row].values for column in batch.columns], best)
        ids, scores = ([found[i] for found in best.values()] for i in (0, 1))
        items = np.repeat(np.fromiter(best, np.int64, len(best)), [len(one) for one in ids])
        none = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items), pa.array(np.concatenate([none, *ids])), pa.array(np.concatenate([none, *scores]))],
            names=["item", "id", "score"])

    def _rank_chunk(columns: list, best: dict) -> None:
        items = columns.pop()
        ids, sizes, terms, df, docs, tf = (c.to_numpy() for c in columns)
        m = 10 + 90 * sizes * n_docs // n_terms
        tf = tf.astype(np.int64)
        parts = 10**9 * tf // (1000 * tf + 8 * m[docs])
        starts = np.concatenate([[0], np.cumsum(df)])
        for item in items:
            wanted, weights = (item[name].values.to_numpy() for name in ("terms", "weights"))
            place = np.searchsorted(terms, wanted)
            held = np.flatnonzero(place < len(terms))
            held = held[terms[place[held]] == wanted[held]]
            lists = [(docs[a:b], parts[a:b] * w) for a, b, w in zip(
                starts[place[held]], starts[place[held] + 1], weights[held], strict=True)]
            if not lists:
                continue
            number = item["item"].as_py()
            known_ids, known = best.get(number, (np.zeros(0, np.int64), np.zeros(0, np.int64)))
            found, scores = best_documents(lists, len(ids), ids, k, int(known[-1]) if len(known) == k else 1)
            found, scores = np.concatenate([known_ids, ids[found]]), np.concatenate([known, scores])
            top = np.lexsort((found, -scores))[:k]
            best[number] = found[top], scores[top]

    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (pairs.select("ids", "sizes", "terms", "df", "docs", "tf", "items")
            .mapInArrow(rank, "item bigint, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(query_id), "rank", F.col("id").alias(id_col), "score"))


def benchmark_search_query(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents nearest to each benchmark item by its terms."""
    return search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"),
                  Workspace(spark, "lexical_search"))
