"""Arrow list columns built from NumPy arrays, handed on in pieces of bounded size.

A batch of rows is small where its rows are, but each may give a whole grid of
cells. So functions that make grids return them a few at a time, however many
rows Spark sends at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Cells that are handed on together; a longer row stands alone.
CELLS_AT_ONCE = 2_000_000


def pieces(rows: Iterable, cells: Callable[[object], int]) -> Iterator[list]:
    """The rows in lists of about ``CELLS_AT_ONCE`` cells."""
    piece, size = [], 0
    for row in rows:
        piece.append(row)
        size += cells(row)
        if size >= CELLS_AT_ONCE:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def float_rows(lists: pa.Array) -> Iterator[np.ndarray]:
    """The floats of each list, one list at a time; NULL becomes NaN."""
    for one in lists:
        yield np.zeros(0, np.float32) if one.values is None else one.values.fill_null(np.nan).to_numpy()


def list_column(rows: list[np.ndarray], kind: pa.DataType,
                missing: Callable[[np.ndarray], np.ndarray] | None = None) -> pa.Array:
    """Arrow lists from one array a row; cells for which ``missing`` holds become NULL."""
    flat = np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *rows])
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind, mask=missing(flat) if missing else None))
