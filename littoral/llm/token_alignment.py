"""Alignment of the tokens that two tokenizers make of the same text.

One tokenizer is a byte-level BPE, the other a piece model that puts a space
before the text, so both read a space and the text. Their tokens are laid on
the bytes of the text as incidence matrices in compressed sparse rows, one row
a token. The product of one matrix with the transpose of the other holds a
value wherever two tokens share a marked byte: all bytes of a token are marked
for overlaps, only its last byte for tokens that end together. Places where
both tokenizers end a token cut the text into groups; the product of the
token-by-group matrices links all tokens of a group.

A text that is null or empty, or whose tokens do not spell it exactly (a
tokenizer that normalises may change it), has no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from littoral.llm import texts
from littoral.llm.byte_bpe import SPLIT_PATTERN
from littoral.llm.byte_level import byte_level_tokens
from littoral.llm.workspace import Workspace
from littoral.tables import read_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Texts aligned at a time, and texts whose links share one list of distinct id pairs.
SLICE_BYTES = 1_000_000
CHUNK_BYTES = 8_000_000
# Chunks are rows of megabytes, and tasks hold those of a file in memory.
CHUNKS_PER_FILE = 8


@dataclass
class Csr:
    """A sparse 0/1 matrix: the marked columns of row i are columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, first: np.ndarray, after: np.ndarray, width: int) -> Csr:
        """Row i marks the columns from first[i] up to after[i]."""
        starts = np.concatenate([[0], np.cumsum(after - first)])
        return cls(starts, np.arange(starts[-1]) + np.repeat(first - starts[:-1], after - first), width)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transpose(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns, minlength=self.width)
        return Csr(np.concatenate([[0], np.cumsum(counts)]), self.row_numbers()[order], len(self.starts) - 1)

    def times(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and value of the product's cells above 0, row by row.

        Each row of the product is the sum of the rows of ``other`` that the row
        of this matrix marks.
        """
        first, counts = other.starts[self.columns], np.diff(other.starts)[self.columns]
        picked = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        cells = np.repeat(self.row_numbers(), counts) * other.width + other.columns[picked]
        if np.any(cells[1:] < cells[:-1]):
            cells.sort()
        new = np.flatnonzero(np.diff(cells, prepend=-1))
        rows, columns = np.divmod(cells[new], max(other.width, 1))
        return rows, columns, np.diff(new, append=len(cells))


@dataclass
class Alignment:
    """Tokens of several texts laid on their joined bytes; ``*_ends`` are the offsets after each token."""

    a_ids: np.ndarray
    a_ends: np.ndarray
    b_ids: np.ndarray
    b_ends: np.ndarray
    size: int

    def links(self, relation: str = "end") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked tokens by number in each list, with the bytes or groups they share.

        ``end``: tokens that end together; ``overlap``: tokens that share a byte;
        ``group``: tokens between the same two common ends.
        """
        if relation == "group":
            a, b = self.groups()
            n = int(a[-1]) + 1 if len(a) else 0
            first, second, width = a, b, n
            a_after, b_after = a + 1, b + 1
        else:
            a_after, b_after, width = self.a_ends, self.b_ends, self.size
            if relation == "overlap":
                first, second = (np.concatenate([[0], ends])[:-1] for ends in (a_after, b_after))
            elif relation == "end":
                first, second = a_after - 1, b_after - 1
            else:
                raise ValueError(f"unknown relation {relation!r}")
        return Csr.of_spans(first, a_after, width).times(Csr.of_spans(second, b_after, width).transpose())

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Group number of each token of either list."""
        a, b, _ = self.links("end")
        out = []
        for closing, n in ((a, len(self.a_ids)), (b, len(self.b_ids))):
            closed = np.zeros(n + 1, dtype=np.int64)
            closed[closing + 1] = 1
            out.append(np.cumsum(closed)[:n])
        return out[0], out[1]


def piece_bytes(piece: str) -> bytes:
    """Bytes a piece stands for: its text with U+2581 as a space, or the byte of a <0xHH> piece."""
    if len(piece) == 6 and piece.startswith("<0x"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class TokenAligner:
    """Encodes texts with both tokenizers and lays their tokens on the same bytes."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        ranks = byte_level_tokens(json.loads(byte_bpe))
        self.a = tiktoken.Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, number in ranks.items():
            self.a_sizes[number] = len(token)
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.b_sizes = np.array([len(token) for token in self.b_bytes])
        digits = len(str(max(len(self.a_sizes), len(self.b_sizes))))
        numbers = np.arange(max(len(self.a_sizes), len(self.b_sizes))).astype(f"S{digits}")
        # Decimal digits of each id as a row of bytes, with room for a separator.
        self.digits = np.zeros((len(numbers), digits + 1), dtype=np.uint8)
        self.digits[:, :digits] = numbers.view(np.uint8).reshape(-1, digits)
        self.n_digits = np.char.str_len(numbers)

    def align(self, batch: list[str | None]) -> tuple[Alignment, np.ndarray, np.ndarray]:
        """Alignment of all texts in one, and the number of tokens that each text has in either list."""
        whole = [" " + text if text else "" for text in batch]
        b_lists = self.b.encode([text[1:] for text in whole], num_threads=1)
        spelt = [b"".join(map(self.b_bytes.__getitem__, ids)) == text.encode()
                 for ids, text in zip(b_lists, whole, strict=True)]
        b_lists = [ids if same else [] for ids, same in zip(b_lists, spelt, strict=True)]
        none = np.zeros(0, np.int64)
        a_lists = [self.a.encode_to_numpy(text, disallowed_special=()) if same else none
                   for text, same in zip(whole, spelt, strict=True)]
        a_ids = np.concatenate([none, *a_lists])
        b_ids = np.fromiter(chain.from_iterable(b_lists), np.int64, sum(map(len, b_lists)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        return (Alignment(a_ids, a_ends, b_ids, b_ends, int(a_ends[-1]) if len(a_ends) else 0),
                np.array([len(one) for one in a_lists], np.int64), np.array([len(one) for one in b_lists], np.int64))

    def group_texts(self, aligned: Alignment, n_a: np.ndarray, n_b: np.ndarray) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of both lists, group by group."""
        a_group, b_group = aligned.groups()
        if len(a_group) == 0:
            return [b""] * len(n_a)
        n = int(a_group[-1]) + 1
        a_sizes, b_sizes = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        a_at = np.arange(len(a_group)) + (np.cumsum(b_sizes) - b_sizes)[a_group]
        b_at = np.arange(len(b_group)) + np.cumsum(a_sizes)[b_group]
        ids = np.empty(len(a_at) + len(b_at), dtype=np.int64)
        ids[a_at], ids[b_at] = aligned.a_ids, aligned.b_ids
        marks = np.full(len(ids), ord(","), dtype=np.uint8)
        marks[np.cumsum(a_sizes + b_sizes) - 1] = ord(";")
        marks[np.cumsum(a_sizes + b_sizes) - b_sizes - 1] = ord("|")
        rows = self.digits[ids]
        rows[np.arange(len(ids)), self.n_digits[ids]] = marks
        flat = rows.ravel()
        flat = flat[flat != 0].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.n_digits[ids] + 1)])[np.cumsum(n_a + n_b)]
        return [flat[start:max(start, end - 1)] for start, end in zip([0, *ends[:-1]], ends, strict=True)]


@lru_cache(maxsize=1)
def _worker_aligner(byte_bpe: str, pieces: bytes) -> TokenAligner:
    return TokenAligner(byte_bpe, pieces)


def _definitions(spark: SparkSession, byte_bpe_path: str, piece_path: str):
    """Both tokenizer files, sent to all tasks; their size does not depend on the documents."""
    with open(byte_bpe_path, encoding="utf-8") as byte_bpe, open(piece_path, "rb") as pieces:
        return spark.sparkContext.broadcast((byte_bpe.read(), pieces.read()))


def align_tokens(docs: DataFrame, byte_bpe_path: str, piece_path: str, relation: str = "end",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of both tokenizers and the links between them, one row a document.

    ``links`` holds the numbers of the linked tokens in ``a_ids`` and ``b_ids``,
    counted from 0, and what they share (see ``Alignment.links``). Rows with
    equal ids are aligned each for itself.
    """
    definitions = _definitions(docs.sparkSession, byte_bpe_path, piece_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*definitions.value)
        for part in texts.slices(batches, "text", SLICE_BYTES):
            aligned, n_a, n_b = aligner.align(part.column(1).to_pylist())
            a, b, shared = aligned.links(relation)
            a_at, b_at = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
            link_at = np.searchsorted(a, a_at)
            text = np.repeat(np.arange(len(n_a)), np.diff(link_at))
            links = pa.StructArray.from_arrays(
                [pa.array(v, pa.int32()) for v in (a - a_at[text], b - b_at[text], shared)], ["a", "b", "shared"])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.ListArray.from_arrays(pa.array(at, pa.int32()), values) for at, values in (
                    (a_at, pa.array(aligned.a_ids, pa.int32())), (b_at, pa.array(aligned.b_ids, pa.int32())),
                    (link_at, links)))], names=["id", "a_ids", "b_ids", "links"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(align, f"id {kind}, a_ids array<int>, b_ids array<int>, "
                               "links array<struct<a:int,b:int,shared:int>>")
            .withColumnRenamed("id", id_col))


class _Chunk:
    """Aligned texts whose links refer to one list of distinct id pairs."""

    def __init__(self):
        self.size, self.columns, self.keys = 0, [], []

    def add(self, aligner: TokenAligner, part: pa.RecordBatch) -> None:
        aligned, n_a, n_b = aligner.align(part.column(1).to_pylist())
        a, b, _ = aligned.links("end")
        n_links = np.diff(np.searchsorted(a, np.concatenate([[0], np.cumsum(n_a)])))
        digests = [hashlib.sha256(text).hexdigest() if text else ""
                   for text in aligner.group_texts(aligned, n_a, n_b)]
        # Every pair of common ends encloses one group, so groups and end links are equally many.
        self.columns.append([part.column(0), n_a, n_b, n_links, digests])
        self.keys.append(aligned.a_ids[a] << 32 | aligned.b_ids[b])
        self.size += len(texts.byte_view(texts.text_column(part, "text"))[0])

    def row(self, number: int) -> pa.RecordBatch:
        ids, *others = zip(*self.columns, strict=True)
        pairs, links, counts = np.unique(np.concatenate(self.keys), return_inverse=True, return_counts=True)
        lists = [pa.concat_arrays(ids), *(pa.array(np.concatenate(c), pa.int32()) for c in others[:3]),
                 pa.array([digest for part in others[3] for digest in part], pa.string()),
                 pa.array(links, pa.int32()), pa.array(pairs, pa.int64()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()),
             *(pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists)],
            names=["chunk", "ids", "n_a", "n_b", "n_links", "groups_sha256", "links", "pairs", "counts"])


def alignment_statistics(docs: DataFrame, byte_bpe_path: str, piece_path: str, work: Workspace,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each document align, and how common its links are in all documents.

    A link joins two tokens that end together; its count is the number of links
    between the same two ids in all documents. Returns ``id_col``, n_a, n_b,
    n_groups, n_links, n_best (links whose count is the highest of their piece
    id, ties included), count_sum (over all links) and groups_sha256 (digest of
    the groups as text; empty without tokens). A document without tokens has
    zeros; every row gives one row.

    Texts are aligned once. Each chunk of them keeps its distinct id pairs with
    their counts, so only these are added up over all documents and joined back.
    """
    definitions = _definitions(docs.sparkSession, byte_bpe_path, piece_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*definitions.value)
        number, chunk = TaskContext.get().partitionId() << 32, _Chunk()
        for part in texts.slices(batches, "text", SLICE_BYTES):
            chunk.add(aligner, part)
            if chunk.size >= CHUNK_BYTES:
                yield chunk.row(number)
                number, chunk = number + 1, _Chunk()
        if chunk.columns:
            yield chunk.row(number)

    kind = docs.schema[id_col].dataType.simpleString()
    chunks = work.save(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(align, f"chunk bigint, ids array<{kind}>, n_a array<int>, n_b array<int>, n_links array<int>, "
                           "groups_sha256 array<string>, links array<int>, pairs array<bigint>, counts array<bigint>"),
        CHUNKS_PER_FILE)
    used = (chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
            .select("chunk", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n")))
    piece = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    totals = (used.groupBy("pair").agg(F.sum("n").alias("total"))
              .withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(piece))))
    known = (used.join(totals, "pair").groupBy("chunk")
             .agg(F.collect_list(F.struct("place", "total", "best")).alias("known")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, n_a, n_b, n_links, digests, links, known = (c[i].values for c in batch.columns)
                n_links, links = n_links.to_numpy(), links.to_numpy()
                ends = np.concatenate([[0], np.cumsum(n_links, dtype=np.int64)])
                sums = []
                place = np.zeros(0, np.int64) if known is None else known.field("place").to_numpy()
                for name in ("best", "total"):
                    values = np.zeros(len(place), dtype=np.int64)
                    if len(place):
                        values[place] = known.field(name).to_numpy(zero_copy_only=False)
                    added = np.concatenate([[0], np.cumsum(values[links])])
                    sums.append(pa.array(np.diff(added[ends])))
                counts = [c.cast(pa.int64()) for c in (n_a, n_b, pa.array(n_links), pa.array(n_links))]
                yield pa.RecordBatch.from_arrays(
                    [ids, *counts, *sums, digests],
                    names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return (chunks.join(known, "chunk", "left")
            .select("ids", "n_a", "n_b", "n_links", "groups_sha256", "links", "known")
            .mapInArrow(measure, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                 "n_best bigint, count_sum bigint, groups_sha256 string")
            .withColumnRenamed("id", id_col))


def alignment_statistics_query(spark: SparkSession, tables: str) -> DataFrame:
    """Alignment of the byte-level and the piece tokens of all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_statistics(
        read_table(spark, tables, "documents"), os.path.join(folder, BYTE_BPE_FILE),
        os.path.join(folder, PIECE_FILE), Workspace(spark, "token_alignment"))
