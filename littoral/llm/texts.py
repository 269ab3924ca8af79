"""NumPy views of Arrow text columns: bounded slices, word borders and word hashes.

The functions run inside Spark tasks on Arrow batches. They never build Python
strings, so a pass over a text column costs a few nanoseconds a byte.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
HASH_BLOCK = 1_000_000

# ASCII white space: the space and the characters 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Punctuation by code point, with all ASCII signs that are neither letter nor digit.
_IS_MARK = np.array([unicodedata.category(chr(c))[0] == "P" for c in range(1 << 16)])
_IS_MARK[[ord(c) for c in string.punctuation]] = True

# An odd multiplier has an inverse modulo 2**64, so a hash can be shifted to position 0.
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The column as text; null counts as empty."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(name)), "")


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and the offset at which each text starts."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], name: str,
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text; a longer text stands alone."""
    for batch in batches:
        _, at = byte_view(text_column(batch, name))
        start, n = 0, batch.num_rows
        while start < n:
            stop = max(start + 1, int(np.searchsorted(at, at[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, min(stop, n) - start)
            start = stop


def word_borders(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes without white space; no word spans two texts."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~IS_SPACE[data]
    first = np.empty(len(data), dtype=bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    last = np.empty(len(data), dtype=bool)
    last[-1] = True
    np.logical_not(inside[1:], out=last[:-1])
    inner = at[(at > 0) & (at < len(data))]
    first[inner] = True
    last[inner - 1] = True
    return np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1


def mark_bytes(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text belongs to a punctuation mark."""
    out = np.where(data < 128, _IS_MARK[data], False)
    for length, lead, stop in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0)):
        at = np.flatnonzero((data >= lead) & (data < stop))
        at = at[at + length <= len(data)]
        point = data[at].astype(np.int64) - lead
        for j in range(1, length):
            point = point << 6 | data[at + j] & 63
        at = at[_IS_MARK[point]]
        for j in range(length):
            out[at + j] = True
    return out


def bare_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same words without the punctuation around them; one of punctuation alone stays whole."""
    if len(starts) == 0:
        return starts, ends
    marks = mark_bytes(data)
    touched = np.flatnonzero(marks[starts] | marks[ends - 1])
    plain = np.flatnonzero(~marks)
    first, after = np.searchsorted(plain, starts[touched]), np.searchsorted(plain, ends[touched])
    some = after > first
    starts, ends = starts.copy(), ends.copy()
    starts[touched[some]] = plain[first[some]]
    ends[touched[some]] = plain[after[some] - 1] + 1
    return starts, ends


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all input bits (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, HASH_BLOCK)
        for name, base in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes give equal hashes wherever they stand.

    Spans are in order and do not overlap. Work goes in blocks of about a
    megabyte, so memory does not grow with the texts.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BLOCK, "right")))
        part = data[base:ends[j - 1]]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[:len(part)], out=sums[1:])
        lo, hi = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[hi] - sums[lo]) * inverses[lo]
        i = j
    return mix(out)


def words_per_text(starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Index of the first word of each text, with the number of words at the end."""
    return np.searchsorted(starts, at, "left")
