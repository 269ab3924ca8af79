"""Yearly shorelines of hand-worked and random masks."""

import base64
import datetime as dt
import json
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from test_plans import plan_of

from littoral.functions import lists
from littoral.functions.png import encode_rgba
from littoral.operators import messages, shoreline as S

COLOURS = {0: (0, 0, 0, 255), 1: (255, 255, 255, 255), None: (0, 0, 0, 0)}
RECORD = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def record(offset, site, date, mask, position=(12.0, 55.0)):
    """A made-up message whose image shows the rows of ``mask``."""
    image = encode_rgba(np.array([[COLOURS[v] for v in row] for row in mask], dtype=np.uint8))
    geo = dict(zip(("lon", "lat"), position)) if position else None
    body = {"countryCode": "DK", "locationName": site, "geoPosition": geo, "date": date,
            "image_bytes": base64.b64encode(image).decode()}
    return "masks", 0, offset, dt.datetime(2021, 1, 1), None, json.dumps(body).encode()


@pytest.fixture(scope="module")
def worked(spark):
    rows = [record(0, "a", "2019-05-01", [[1]]), record(1, "a", "2019-06-01", [[0]]), record(2, "a", "2019-07-01", [[1]]),
            record(3, "a", "2019-08-01", [[None]]), record(4, "a", "2019-08-01", [[0]]),  # a repeat of the date: not counted
            record(5, "b", "2018-01-01", [[0, 0, 1, None]], (13.0, 55.0)), record(6, "b", "2021-01-01", [[1, 0, 0, 1]], (12.0, 56.0)),
            record(7, "b", "2021-01-02", [[1, 0, 0, 1], [1, 0, 0, 0]], None),
            record(8, "tie", "2019-01-01", [[1]], None), record(9, "tie", "2019-01-02", [[0]], None),
            record(10, "lines", "2020-01-01", [[1, 0], [1, 0]]),
            ("masks", 0, 11, dt.datetime(2021, 1, 1), None, b"{not json")]
    return S.yearly_votes(S.dated_masks(spark.createDataFrame(rows, RECORD))).persist()


def test_median(worked):
    rows = {(r.locationName, r.year): r for r in S.shoreline_median(worked).collect()}
    assert {k: r.median for k, r in rows.items()} == {
        ("a", 2019): [1], ("b", 2018): [0, 0, 1, None], ("b", 2021): [1, 0, 0, 1, 1, 0, 0, 0],
        ("tie", 2019): [0], ("lines", 2020): [1, 0, 1, 0]}
    a, b = rows["a", 2019], rows["b", 2021]
    assert (a.masks, a.width, a.height, a.water_cells, a.land_cells) == (4, 1, 1, 1, 0)
    assert (b.masks, b.width, b.height, b.water_cells, b.land_cells) == (2, 4, 2, 3, 5)


def test_change_pairs_grids_from_their_corner(worked):
    (r,) = S.shoreline_change(S.shoreline_median(worked)).collect()
    assert (r.locationName, r.year, r.prev_year) == ("b", 2021, 2018)
    assert (r.compared_cells, r.flooded_squareMeters, r.emerged_squareMeters, r.net_share) == (3, 10, 10, 0.0)


def test_lines(worked):
    rows = S.shoreline_lines(S.shoreline_median(worked)).collect()
    (r,) = (r for r in rows if r.locationName == "lines")
    assert (r.x1, r.y1, r.x2, r.y2, r.water_side) == (1, 0, 1, 2, "left")
    assert (r.lon1, r.lat1, r.lon2, r.lat2) == pytest.approx((12.0, 55.01, 12.0, 54.99))
    # The least position of the year's masks is that of offset 6.
    b = {(r.x1, r.y1, r.x2, r.y2, r.water_side) for r in rows if (r.locationName, r.year) == ("b", 2021)}
    assert b == {(1, 0, 1, 2, "left"), (3, 0, 3, 1, "right"), (3, 1, 4, 1, "above")}
    assert {r.lat1 for r in rows if (r.locationName, r.year, r.y1) == ("b", 2021, 0)} == {56.01}
    assert all(r.lon1 is None for r in rows if r.locationName == "tie")


def test_forecast_follows_the_line_of_shares(spark):
    masks, offset = {2019: (0, 0, 0, 0), 2020: (0, 1, 0, 0), 2021: (1, 0, 1, 0)}, iter(range(100))
    rows = [record(next(offset), "s", f"{year}-0{m + 1}-01", [[v, 1, None if year > 2019 else 1]])
            for year, months in masks.items() for m, v in enumerate(months)]
    rows.append(record(99, "once", "2020-01-01", [[1]]))
    votes = S.yearly_votes(S.dated_masks(spark.createDataFrame(rows, RECORD)))
    (r,) = S.shoreline_forecast(votes).collect()  # shares 0, 0.25, 0.5 lead to 0.75
    assert (r.locationName, r.year, r.width, r.height, r.forecast) == ("s", 2022, 3, 1, [1, 1, None])
    assert (r.lost_squareMeters, r.gained_squareMeters) == (10, 0)


def test_random_masks_of_many_strips(spark):
    random = np.random.default_rng(4)
    masks = [(random.integers(0, 3, size=(random.integers(1, 90), random.integers(1, 12)))) for _ in range(12)]
    rows = [record(i, "s", f"20{18 + i % 3}-01-{i + 1:02}", [[None if v == 2 else int(v) for v in row] for row in m])
            for i, m in enumerate(masks)]
    medians = S.shoreline_median(S.yearly_votes(S.dated_masks(spark.createDataFrame(rows, RECORD)))).collect()
    assert len(medians) == 3
    for r in medians:
        votes = defaultdict(list)
        for i, m in enumerate(masks):
            if 2018 + i % 3 == r.year:
                for (y, x), v in np.ndenumerate(m):
                    votes[y, x].append(v)
        expected = []
        for y in range(r.height):
            for x in range(r.width):
                known = [v for v in votes[y, x] if v != 2]
                expected.append(int(2 * sum(known) > len(known)) if known else None)
        assert r.median == expected
        edges = {(x, y, x, y + 1) for y in range(r.height) for x in range(1, r.width)
                 if {expected[y * r.width + x - 1], expected[y * r.width + x]} == {0, 1}}
        grid = np.array([2 if v is None else v for v in expected]).reshape(r.height, r.width)
        runs = S.straight_runs(grid[:, :-1], grid[:, 1:])
        assert {(c + 1, y, c + 1, y + 1) for c, a, b, _ in runs for y in range(a, b)} == edges


def test_images_are_decoded_once(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    for job, decoder in ((messages.color_histogram_job, "_histogram_udf"), (messages.land_area_job, "_histogram_udf"),
                         (messages.analyzed_observations_job, "_histogram_udf"), (S.shoreline_change_job, "_mask_strips")):
        assert sum(f"[{decoder}(" in line for line in plan_of(job(spark, root)).splitlines()) == 1


def test_yearly_shorelines_are_handed_on_in_pieces(monkeypatch):
    monkeypatch.setattr(lists, "CELLS_AT_ONCE", 4)
    votes = {"width": 2, "water": [2, 0, 1, 0], "known": [2, 2, 2, 0]}
    strips = pa.array([[{"year": y, "strip": 0, "votes": votes} for y in (2019, 2020)]] * 3)
    two, one = pa.array([2] * 3, pa.int32()), pa.array([1] * 3, pa.int32())
    medians = list(S._median.func(iter([(strips, two, two)])))
    assert [m.to_pylist() for m in medians] == [[[1, 0, 0, None]]] * 3
    assert [f.to_pylist() for f in S._forecast.func(iter([(strips, two, two, one)]))] == [
        [{"cells": [1, 0, 0, None], "lost": 0, "gained": 0}]] * 3
    lines = list(S._lines.func(iter([(pa.concat_arrays(medians), two)])))
    assert [len(piece) for piece in lines] == [1] * 3 and lines[0].to_pylist()[0][0] == {
        "x1": 1, "y1": 0, "x2": 1, "y2": 1, "water_side": "left"}
