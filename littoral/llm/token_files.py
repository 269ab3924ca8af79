"""Token ids in Parquet files that allow selective reads.

Each row holds one document: its id, where its tokens start among those of the
file, their number, and the ids as a list column. Rows are in ascending id
order within and across files. The list is dictionary-encoded, so an id takes
as many bits as the vocabulary needs; the sorted number columns are
delta-encoded. Row groups and pages are small enough that the page index lets a
reader fetch the tokens of a few documents, or the numbers without any tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from littoral.llm import texts
from littoral.llm.byte_level import byte_level_tokens
from littoral.session import fresh_dir
from littoral.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Most words whose ids a Python worker keeps; a full table is emptied and fills again.
CACHED_WORDS = 600_000
ENCODED_BYTES = 4_000_000

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000


# Words of these characters alone are lower-cased and split the same way by all libraries.
LATIN_WORD = re.compile("[!-~\u00a1-\u024f]*")
WORD_END = "</w>"


class LatinWords:
    """Encodes many Latin words at once, by the ranks of a byte-level BPE that marks ends of words.

    The mark becomes a byte of its own behind each piece of a word. Its merges
    with single bytes have the lowest ranks, so it joins the last byte first.
    """

    def __init__(self, definition: dict):
        mark = "\x01"
        ranks = {}
        for token, number in byte_level_tokens(definition, WORD_END).items():
            ranks[token.removesuffix(WORD_END.encode()) + mark.encode() if token.endswith(WORD_END.encode()) else token] = number
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{mark}\n]+{mark}|\n", mergeable_ranks=ranks, special_tokens={})
        self.line_end = ranks[b"\n"]
        split, _ = definition["pre_tokenizer"]["pretokenizers"]
        self.pieces, self.marked = regex.compile(split["pattern"]["Regex"]), rf"\g<0>{mark}"

    @classmethod
    def of(cls, definition: str) -> LatinWords | None:
        """None if the tokenizer does more than lower-case, split and encode, or ranks its merges otherwise."""
        parsed = json.loads(definition)
        steps = [s["type"] for kind, part in (("normalizers", "normalizer"), ("pretokenizers", "pre_tokenizer"))
                 for s in (parsed[part] or {}).get(kind, [])]
        model = parsed["model"]
        merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model.get("merges", [])]
        in_order = [model["vocab"][token] for token in merged]
        known = (steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and in_order == sorted(in_order)
                 and model.get("end_of_word_suffix") == WORD_END)
        return cls(parsed) if known else None

    def encode(self, words: list[str]) -> list[bytes]:
        lines = self.pieces.sub(self.marked, "\n".join([*words, ""]).lower())
        ids = self.encoding.encode_to_numpy(lines, disallowed_special=()).astype("<u4")
        ends = 4 * np.flatnonzero(ids == self.line_end)
        raw = ids.tobytes()
        return [raw[start:end] for start, end in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=True)]


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins words across it.

    So each word is encoded once and its ids are kept.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.latin = LatinWords.of(definition)
        self.ids: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Keep the ids of new words."""
        plain = [word for word in words if LATIN_WORD.fullmatch(word)] if self.latin else []
        if plain:
            self.ids.update(zip(plain, self.latin.encode(plain), strict=True))
        others = list(words.difference(plain))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.ids.update((word, np.array(one.ids, "<u4").tobytes()) for word, one in zip(others, found, strict=True))

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian 32-bit integers."""
        words = [text.replace("\n", " ").split(" ") for text in batch]
        found = [list(map(self.ids.get, parts)) for parts in words]
        new = {word for parts, ids in zip(words, found, strict=True) if None in ids
               for word, known in zip(parts, ids, strict=True) if known is None}
        if len(self.ids) + len(new) > CACHED_WORDS:
            self.ids.clear()
        self.learn(new)
        return [b"".join([self.ids[word] if known is None else known for word, known in zip(parts, ids, strict=True)]
                         if None in ids else ids) for parts, ids in zip(words, found, strict=True)]


@lru_cache(maxsize=2)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the token files to a new ``folder``.

    A null or empty text gives the end id alone. Null ids come first; rows with
    equal ids stay side by side. Other columns are not written. Texts are dealt
    out by ranges of ids, so no task holds more than its range.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = _worker_tokenizer(definition.value), 0
        for part in texts.slices(batches, "text", ENCODED_BYTES):
            ids = tokenizer.encode(texts.text_column(part, "text").to_pylist())
            counts = np.array([len(x) // 4 + 1 for x in ids], dtype=np.int64)
            at = np.concatenate([[0], np.cumsum(counts)])
            values = np.frombuffer(end.join([*ids, b""]), dtype="<i4")
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(start + at[:-1]), pa.array(counts),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))],
                names=["id", "file_start", "n_tokens", "tokens"])
            start += int(at[-1])

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, f"id {kind}, file_start bigint, n_tokens bigint, tokens array<int>")
     .withColumnRenamed("id", id_col)
     .write.option("compression", "zstd")
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#tokens.list.element", "true")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the token files with ``start``, the number of ids of all rows before.

    Only the totals of files are added up in order; the table of files is small
    enough to send to all tasks.
    """
    rows = spark.read.parquet(folder).withColumn(
        "file_no", F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("bigint"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
             .select("file_no", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return (rows.join(F.broadcast(files), "file_no")
            .withColumn("start", F.col("base") + F.col("file_start"))
            .drop("file_no", "base", "file_start"))


def with_checksum(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, start, n_tokens and ids_crc32: CRC-32 of the ids as unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lists = part.column(3)
            at = lists.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(), dtype="<i4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(sums, pa.int64())],
                                             names=["id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema[id_col].dataType.simpleString()
    return (rows.select(F.col(id_col).alias("id"), "start", "n_tokens", "tokens")
            .mapInArrow(checksum, f"id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
            .withColumnRenamed("id", id_col))


def token_file_checksums_query(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, written in id order and read back with a checksum a row."""
    folder = f"{fresh_dir(spark, 'token_files')}/tokens"
    write_token_files(read_table(spark, tables, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), folder)
    return with_checksum(read_token_files(spark, folder))
