"""Functions that make grids hand them on in pieces, however many rows come at once."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from littoral.functions import lists
from littoral.operators import raster as R, shoreline as S

ROWS = 7
PART = pa.list_(pa.struct([("x0", pa.float64())]))


def grids(*numbers):
    """One batch of targets without a block below, all on the same grid."""
    return (pa.array([[]] * ROWS, PART), *(pa.array([n] * ROWS) for n in numbers))


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(lists, "CELLS_AT_ONCE", 12)


@pytest.mark.parametrize(("function", "grid"), [
    (R._sampled, (0.0, 0.0, 10.0, -10.0, 3, 2)),
    (R._filled, (0.0, 0.0, 10.0, 3, 2)),
])
def test_chips_leave_in_pieces(small_pieces, function, grid):
    out = list(function.func(iter([grids(*grid)])))
    assert [len(piece) for piece in out] == [2, 2, 2, 1]
    assert pa.concat_arrays(out).to_pylist() == [[None] * 6] * ROWS


def test_votes_leave_in_pieces(small_pieces):
    strip = {"width": 3, "cells": zlib.compress(np.array([S.WATER, S.LAND, S.UNKNOWN], np.uint8).tobytes())}
    out = list(S._votes.func(iter([pa.array([[strip, strip]] * ROWS)])))
    assert [len(piece) for piece in out] == [2, 2, 2, 1]
    assert pa.concat_arrays(out).to_pylist() == [{"width": 3, "water": [2, 0, 0], "known": [2, 2, 0]}] * ROWS
