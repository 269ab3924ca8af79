"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is a set of five-word shingles; a shingle that occurs c times weighs
1 + ln c. Each shingle sends arrivals at a rate equal to its weight (a Poisson
process seeded by its hash), every arrival goes to one of the signature's slots,
and a slot keeps the shingle that arrives first. Two signatures agree in a slot
with the probability Jaccard similarity of their documents. A shingle stops as
soon as its next arrival comes after every slot's first, so long documents cost
about one arrival a shingle.

Documents that agree in all slots of a band share a bucket. Within a bucket,
members are not compared all with all: see ``link_buckets``. A link
is a pair of texts whose shingle sets have a Jaccard similarity of at least the
threshold, measured exactly. Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.llm.shingles import shingle_hashes
from littoral.llm.workspace import Workspace
from littoral.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# At a similarity of 0.8, a pair is missed with probability (1 - 0.8**7)**36 = 0.0002. Shorter bands
# would do with fewer of them, but then documents that only share a passage meet too often.
BANDS = 36
BAND_SLOTS = 7

_ARRIVAL = np.array([0xA0761D6478BD642F], dtype=np.uint64)


def signatures(hashes: np.ndarray, index: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """ProbMinHash signature of each text: the first shingle to arrive in each slot.

    ``hashes`` and ``index`` are shingles with repeats and the text of each. A
    text without shingles keeps zeros.
    """
    own = texts.mix(hashes + index.astype(np.uint64) * _ARRIVAL)
    _, where, counts = np.unique(own, return_index=True, return_counts=True)
    element, text, weight = hashes[where], index[where], 1 + np.log(counts)
    first = np.full(n_texts * slots, np.inf)
    chosen = np.zeros(n_texts * slots, dtype=np.uint64)
    time, step = np.zeros(len(element)), np.zeros(1, dtype=np.uint64)
    while len(element):
        step += np.uint64(1)
        draw = texts.mix(element + step * _ARRIVAL)
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        slot = text * slots + (texts.mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        chosen[slot[won]] = element[won]
        latest = first.reshape(n_texts, slots).max(axis=1)
        going = time < latest[text]
        element, text, weight, time = element[going], text[going], weight[going], time[going]
    return chosen.reshape(n_texts, slots)


def band_hashes(chosen: np.ndarray, bands: int) -> np.ndarray:
    """One hash per text and band; equal when all slots of the band are."""
    n, slots = chosen.shape
    parts = chosen.reshape(n, bands, slots // bands)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _ARRIVAL, (n, bands))
    for j in range(parts.shape[2]):
        out = texts.mix(out + parts[:, :, j])
    return out.view(np.int64)


def fingerprints(docs: DataFrame, bands: int = BANDS, band_slots: int = BAND_SLOTS,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """id, text_key (digest of the text) and one bucket per band, from columns id and text.

    A text without a word has no bucket.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            data, at = texts.byte_view(texts.text_column(part, "text"))
            hashes, index = shingle_hashes(data, at, shingle_words)
            found = band_hashes(signatures(hashes, index, part.num_rows, bands * band_slots), bands)
            filled = np.bincount(index, minlength=part.num_rows) > 0
            ends = np.concatenate([[0], np.cumsum(filled * bands)])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[filled].ravel()))],
                names=["id", "text_key", "buckets"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.select("id", text_key().alias("text_key"), "text")
            .mapInArrow(fingerprint, f"id {kind}, text_key binary, buckets array<bigint>"))


def text_key() -> F.Column:
    """Digest that stands for a whole text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """text_key and the sorted distinct shingles of each text, as packed 32-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            data, at = texts.byte_view(texts.text_column(part, "text"))
            hashes, index = shingle_hashes(data, at, shingle_words)
            cuts = np.searchsorted(index, np.arange(part.num_rows + 1))
            small = (hashes >> np.uint64(32)).astype("<u4")
            sets = [np.unique(small[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())],
                                             names=["text_key", "shingles"])

    return (docs.select("text_key", "text")
            .mapInArrow(collect, "text_key binary, shingles binary"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of text keys whose shingle sets are at least so similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keep = []
            for x, y in zip(part.column(2), part.column(3), strict=True):
                a, b = (np.frombuffer(v.as_buffer(), "<u4") for v in (x, y))
                least, most = sorted((len(a), len(b)))
                both = (len(np.intersect1d(a, b, assume_unique=True)) if least >= similarity * most else 0)
                keep.append(both >= similarity * (len(a) + len(b) - both))
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("text_key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("text_key").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(verify, "a binary, b binary"))


def merge_labels(links: DataFrame, work: Workspace) -> DataFrame:
    """old and new label of every label that occurs in ``links`` (a, b); new is its component's least.

    Each step sends a node to its least neighbour and follows the links there,
    so paths shrink fast and no component is ever gathered.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    edges = work.save(both.filter("a != b").distinct())
    moved = None
    while not edges.isEmpty():
        step = work.save(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        ends = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        moved = step.toDF("old", "new") if moved is None else work.save(
            moved.join(step, moved["new"] == step["a"], "left")
            .select("old", F.coalesce("to", "new").alias("new")))
        edges = work.save(edges.join(step, "a").join(ends, "b")
                          .select(F.col("to").alias("a"), F.col("to_b").alias("b"))
                          .filter("a != b").distinct())
    return moved


def rare_shingle_pairs(labelled: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts with different labels that can be so similar, from (text_key, label).

    Put the shingles of all texts in one order: first those that only texts of
    one label hold, then from rare to frequent. If the shared part must be at
    least k of a text's n shingles, it begins within the first n - k + 1. The
    smaller text of a similar pair needs a larger k than the other, so a text
    that changed too much to be like any other meets none. From
    the first shingle that two texts share, enough must follow in both for the
    similarity; the join drops all other pairs. No similar pair is lost.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            raw = part.column(2).to_pylist()
            sizes = np.array([len(x) // 4 for x in raw], dtype=np.int64)
            row = np.repeat(np.arange(len(raw)), sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(sizes[row]),
                 pa.array(np.frombuffer(b"".join(raw), "<u4").astype(np.int64))],
                names=["text_key", "label", "size", "shingle"])

    held = (labelled.join(sets, "text_key").select("text_key", "label", "shingles")
            .mapInArrow(unpack, "text_key binary, label binary, size bigint, shingle bigint"))
    common = held.groupBy("shingle").agg(F.count("*").alias("n"),
                                         (F.min("label") != F.max("label")).alias("mixed"))
    need = 2 * similarity / (1 + similarity)
    ordered = (held.join(common, "shingle").groupBy("text_key", "label", "size")
               .agg(F.sort_array(F.collect_list(F.struct("mixed", "n", "shingle"))).alias("ordered")))
    larger = (ordered.select("text_key", "label", "size",
                             F.posexplode(F.slice("ordered", F.lit(1), _first_part(similarity))).alias("place", "one"))
              .filter("one.mixed").select("text_key", "label", "size", "place", "one.shingle"))
    smaller = larger.filter(F.col("place") < _first_part(need))
    other = larger.toDF("b", "label_b", "size_b", "place_b", "shingle")
    return (smaller.join(other, "shingle")
            .filter((F.struct("size", "text_key") < F.struct("size_b", "b")) & (F.col("label") != F.col("label_b"))
                    & (F.col("size") >= similarity * F.col("size_b"))
                    & (F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
                       >= need / 2 * (F.col("size") + F.col("size_b")) - 1e-6))
            .select(F.col("text_key").alias("a"), "b").distinct())


def _first_part(share: float) -> F.Column:
    """Number of leading shingles among which a shared part of at least ``share`` of ``size`` begins."""
    return (F.col("size") - F.ceil(share * F.col("size") - 1e-6) + 1).cast("int")


def link_buckets(members: DataFrame, sets: DataFrame, similarity: float, work: Workspace) -> DataFrame:
    """text_key and label of all ``members`` (bucket, text_key); linked texts share a label.

    First every member of a bucket is compared with the one whose buckets hold
    most members in all: the text that most near copies of a group derive from.
    So a group of n near copies takes about n comparisons. A bucket whose
    members then all have one label is finished. The texts of the others are
    compared wherever they share a rare shingle, which finds every link left.
    """
    labels = work.save(members.select("text_key", F.col("text_key").alias("label")).distinct())
    sized = work.save(members.join(members.groupBy("bucket").agg(F.count("*").alias("size")), "bucket"))
    company = sized.groupBy("text_key").agg(F.sum("size").alias("company"))
    pivots = (sized.join(company, "text_key").groupBy("bucket")
              .agg(F.max(F.struct("company", "text_key")).alias("best")).select("bucket", F.col("best.text_key").alias("a")))
    pairs = (members.join(pivots, "bucket").filter("a != text_key")
             .select("a", F.col("text_key").alias("b")).distinct())
    labels = merge_links(labels, similar_pairs(pairs, sets, similarity), work)
    named = members.join(labels, "text_key")
    mixed = (named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .filter("low != high").select("bucket"))
    left = work.save(named.join(mixed, "bucket", "left_semi").select("text_key", "label").distinct())
    return merge_links(labels, similar_pairs(rare_shingle_pairs(left, sets, similarity), sets, similarity), work)


def merge_links(labels: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """``labels`` (text_key, label) after the labels of linked texts (a, b) are merged."""
    named = (links.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b")
             .select(F.col("from").alias("a"), F.col("to").alias("b")))
    moved = merge_labels(named, work)
    if moved is None:
        return labels
    return work.save(labels.join(moved, labels["label"] == moved["old"], "left")
                     .select("text_key", F.coalesce("new", "label").alias("label")))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY,
                           shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``id_col``, class_id and representative, one row per input row.

    Documents of one class are joined by a chain of links; class_id is the least
    id of the class, and the row with that id is the representative (each of
    them, if the id is repeated). Equal texts,
    empty and null ones included, are always in one class and are compared as
    one text. A row without an id only joins equal texts. Other columns are not
    read.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = work.save(fingerprints(plain, shingle_words=shingle_words))
    members = (prints.groupBy("text_key").agg(F.first("buckets").alias("buckets"))
               .select("text_key", F.explode("buckets").alias("bucket")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = work.save(members.join(shared, "bucket", "left_semi"))
    wanted = (prints.join(members.select("text_key").distinct(), "text_key", "left_semi")
              .groupBy("text_key").agg(F.min("id").alias("id")))
    sets = work.save(shingle_sets(plain.withColumn("text_key", text_key())
                                  .join(wanted, ["text_key", "id"], "left_semi"), shingle_words)
                     .dropDuplicates(["text_key"]))
    labels = link_buckets(members, sets, similarity, work)
    classed = prints.join(labels, "text_key", "left").select(
        "id", F.coalesce("label", "text_key").alias("label"))
    least = classed.groupBy("label").agg(F.min("id").alias("class_id"))
    return (classed.join(least, "label")
            .select(F.col("id").alias(id_col), "class_id",
                    F.coalesce(F.col("id") == F.col("class_id"), F.lit(False)).alias("representative")))


def near_duplicate_classes_query(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))
