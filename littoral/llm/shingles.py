"""Hashes of runs of consecutive words in Arrow text columns."""

from __future__ import annotations

import numpy as np

from littoral.llm import texts

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_STEP = 0xD6E8FEB86659FD93


def shingle_hashes(data: np.ndarray, at: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each run of ``words`` words, with repeats, in text order.

    A text with fewer words has one run of all of them; a text without a word
    has none. ASCII letters count as lower case. ``data`` and ``at`` come from
    ``texts.byte_view``.
    """
    lower = _ASCII_LOWER[data]
    starts, ends = texts.word_borders(lower, at)
    hashes = texts.span_hashes(lower, starts, ends)
    first = texts.words_per_text(starts, at)
    counts = np.diff(first)
    runs = np.zeros(len(hashes), dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    short_runs = np.zeros(len(short), dtype=np.uint64)
    for j in range(words):
        factor = np.uint64(pow(_STEP, j, 1 << 64))
        runs[:max(0, len(runs) - j)] += hashes[j:] * factor
        longer = counts[short] > j
        short_runs[longer] += hashes[first[short][longer] + j] * factor
    index = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(hashes)) + words <= first[1:][index]
    runs[first[short]] = short_runs
    whole[first[short]] = True
    return texts.mix(runs[whole]), index[whole]
