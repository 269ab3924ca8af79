"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string there is exactly one token with which its BPE
encoding can end. The encoder stores that token per prefix, so

* appended bytes only add entries,
* an edit only changes entries near it, and
* the encoding is read off backwards from the end.

A token may follow another one if BPE, run over the bytes of both, would keep
them apart. This is decided from the merge ranks alone.

Texts are first cut by a split pattern and each match is encoded on its own, as
the public rank files expect. Token ids are stored packed: little-endian
unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.llm import texts
from littoral.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# The public split pattern of the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Most entries kept per Python worker; a full table is emptied and fills again.
CACHED_WORDS = 600_000
CACHED_PAIRS = 500_000

# Text encoded at once; more text shares more words and prefixes but takes more memory.
ENCODED_BYTES = 4_000_000


class Vocabulary:
    """Tokens with their merge ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks), default=0)
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._pairs: dict[int, bool] = {}

    @classmethod
    def parse(cls, content: bytes) -> Vocabulary:
        """From the content of a rank file: base64 token and rank on each line."""
        lines = (line.split() for line in content.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a byte and for an unreachable token."""
        if token not in self._parts:
            raw, found = self.tokens[token], None
            for cut in range(1, len(raw)):
                left, right = self.ranks.get(raw[:cut]), self.ranks.get(raw[cut:])
                if (left is not None and right is not None and left < token and right < token
                        and self.reachable(left) and self.reachable(right)
                        and self._stay_apart(left, right, token)):
                    found = left, right
                    break
            self._parts[token] = found
        return self._parts[token]

    def reachable(self, token: int) -> bool:
        """Whether BPE ever produces the token."""
        return len(self.tokens[token]) == 1 or self.parts(token) is not None

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE over the bytes of both tokens gives back exactly these two."""
        key = left << 32 | right
        known = self._pairs.get(key)
        if known is None:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            known = self._pairs[key] = self._stay_apart(left, right, len(self.tokens))
        return known

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Undo the merges of both tokens, latest first, and look at the pair at the border.

        A merge across the border that ranks before the merge just undone would
        have come first and joined the tokens. Of equal ranks the leftmost comes
        first. ``before`` bounds the ranks that count at the start.
        """
        ranks, tokens = self.ranks, self.tokens
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < before:
                return False
            if left > right:
                inner = self.parts(left)
                if inner is None:
                    return True
                before, left = left, inner[1]
            else:
                inner = self.parts(right)
                if inner is None:
                    return True
                before, right = right + 1, inner[0]

    def extend(self, last: list[int], data: bytes) -> None:
        """Append to ``last`` the token that ends the encoding of each longer prefix of ``data``.

        Often this is the previous prefix's token with one more byte, so that is
        tried first; then all others, short ones first. Only one fits.
        """
        token_at, known, tokens, longest = self.ranks.get, self._pairs.get, self.tokens, self.longest
        for end in range(len(last) + 1, len(data) + 1):
            guess = end - 1 - len(tokens[last[-1]]) if last else 0
            for start in (guess, *range(end - 1, max(0, end - longest) - 1, -1)):
                token = token_at(data[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start - 1]
                    fits = known(before << 32 | token)
                    if fits is None:
                        fits = self.may_follow(before, token)
                else:
                    fits = self.reachable(token)
                if fits:
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def read_back(self, last: list[int]) -> list[int]:
        """Token ids in order, from the last tokens of all prefixes."""
        out, end = [], len(last)
        while end:
            token = last[end - 1]
            out.append(token)
            end -= len(self.tokens[token])
        return out[::-1]

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each match of the split pattern with its packed token ids.

        A match that is a token is that token.
        In sorted order, a piece takes over the prefixes that it shares with the one before.
        """
        last, previous = [], b""
        for piece in sorted(pieces):
            whole = self.ranks.get(piece)
            if whole is None:
                shared, most = 0, min(len(piece), len(previous))
                while shared < most and piece[shared] == previous[shared]:
                    shared += 1
                del last[shared:]
                self.extend(last, piece)
                previous = piece
            ids = self.read_back(last) if whole is None else (whole,)
            yield piece, pack("<%dI" % len(ids), *ids)


class PrefixEncoding:
    """Encoding of one byte string that can grow and be edited in place."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; nothing stored before changes."""
        self.data += data
        self.vocabulary.extend(self.last, self.data)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of ``[start:stop]``; returns how many prefixes were encoded anew.

        Once as many prefixes in a row as the longest token is long end as they
        did before, all later ones do, too.
        """
        old, shift = self.last, len(data) - (stop - start)
        whole = self.data = self.data[:start] + data + self.data[stop:]
        last, same, reach = old[:start], 0, self.vocabulary.longest
        for end in range(start + 1, len(whole) + 1):
            self.vocabulary.extend(last, whole[:end])
            beyond = end > start + len(data)
            same = same + 1 if beyond and last[-1] == old[end - 1 - shift] else 0
            if same >= reach:
                self.last = last + old[end - shift:]
                return end - start
        self.last = last
        return len(whole) - start

    def ids(self) -> list[int]:
        """Token ids of the whole byte string."""
        return self.vocabulary.read_back(self.last)


class TextEncoder:
    """Encodes whole texts; keeps the ids of words met before.

    A word that follows a single space gets the same tokens in every text, so
    texts are taken apart at spaces and the split pattern runs on new words
    only. White space after a space is the exception, as matches may then reach
    across: such a text is matched as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self.matches = regex.compile(pattern).findall
        self.after_space: dict[str, bytes] = {}

    def _encode_all(self, parts: dict[str, str]) -> dict[str, bytes]:
        """Packed ids of each value, under its key."""
        cut = {key: self.matches(part) for key, part in parts.items()}
        found = set(chain.from_iterable(cut.values()))
        packed = {m: self.after_space[m[1:]] for m in found
                  if m[0] == " " and m[1:] in self.after_space}
        new = {m.encode(): m for m in found - packed.keys()}
        packed.update((new[raw], ids) for raw, ids in self.vocabulary.encode_pieces(new))
        return {key: packed[ms[0]] if len(ms) == 1 else b"".join(map(packed.__getitem__, ms))
                for key, ms in cut.items()}

    def encode(self, batch: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        words = [text.split(" ") for text in batch]
        seen = set(chain.from_iterable(parts[1:] for parts in words))
        new = seen - self.after_space.keys()
        if odd := {word for word in new if not word or word[0].isspace()}:
            words = [parts if odd.isdisjoint(parts[1:]) else [text]
                     for text, parts in zip(batch, words, strict=True)]
            seen, new = seen - odd, new - odd
        if len(self.after_space) + len(new) > CACHED_WORDS:
            self.after_space.clear()
            new = seen
        self.after_space.update(self._encode_all({word: " " + word for word in new}))
        heads = self._encode_all({parts[0]: parts[0] for parts in words})
        ids_of = self.after_space.__getitem__
        return [heads[parts[0]] + b"".join(map(ids_of, parts[1:])) for parts in words]


@lru_cache(maxsize=2)
def _worker_encoder(content: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(Vocabulary.parse(content), pattern)


def rank_file(folder: str | None = None) -> str:
    """Path of the default rank file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text.

    Returns ``id_col`` (as given, null and repeated ones too), n_tokens and
    token_ids (packed). One row per input row; a null or empty text has no
    tokens. Other columns are not read. The vocabulary, a file of fixed size, is
    the only thing broadcast.
    """
    with open(ranks_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(content.value, pattern)
        for part in texts.slices(batches, "text", ENCODED_BYTES):
            ids = encoder.encode(texts.text_column(part, "text").to_pylist())
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), counts, pa.array(ids, pa.binary())],
                                             names=["id", "n_tokens", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(encode, f"id {kind}, n_tokens bigint, token_ids binary")
            .withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "token_ids",
               out_col: str = "decoded") -> DataFrame:
    """Adds the bytes that packed token ids stand for; null ids give null.

    A column that is already called ``out_col`` is replaced. An id that the
    vocabulary lacks is an error.
    """
    with open(ranks_path, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in encoded.columns if c != out_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = _worker_encoder(content.value, SPLIT_PATTERN).vocabulary.tokens.__getitem__
        for part in batches:
            for start in range(0, part.num_rows, 500):
                some = part.slice(start, 500)
                packed = some.column(some.schema.get_field_index(ids_col)).to_pylist()
                raw = [None if x is None else b"".join(map(token_of, np.frombuffer(x, "<u4").tolist()))
                       for x in packed]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(raw, pa.binary())],
                                                 names=[*some.schema.names, out_col])

    schema = encoded.select(*[F.col(f"`{c}`") for c in kept]).schema.add(out_col, "binary")
    return encoded.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(decode, schema)


def token_round_trip_query(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes decoded from them."""
    path = rank_file()
    encoded = encode_texts(read_table(spark, tables, "documents"), path)
    return decode_ids(encoded, path).select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
