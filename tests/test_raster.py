import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from littoral.functions import geo
from littoral.operators import indices as I
from littoral.operators import raster as R


def block_rows(spark, cells, width, height, x0=0.0, y0=100.0, dx=10.0, band="B08", bx=0, by=0, bid=1):
    return spark.createDataFrame(
        [(bid, "u", "f", band, int(dx), 32632, bx, by, x0, y0, dx, -dx, width, height, cells)],
        "block_id long, uuid string, file string, band string, resolution_m int, epsg int, block_x int, "
        "block_y int, x0 double, y0 double, dx double, dy double, width int, height int, cell_values array<int>")


def test_resample_20_to_10(spark):
    b = block_rows(spark, [1, 2], 2, 1, dx=20.0)
    r = R.raster_resample(b, 10).collect()[0]
    assert (r.width, r.height, r["values"]) == (4, 2, [1, 1, 2, 2, 1, 1, 2, 2])


def test_mosaic_last_valid_wins(spark):
    chips = spark.createDataFrame(
        [("a", "2020-01-01", 32632, 0.0, 0.0, 10.0, 2, 2, 1, [5.0, 5.0, None, None]),
         ("a", "2020-01-01", 32632, 0.0, 0.0, 10.0, 2, 2, 2, [None, 7.0, 7.0, None])],
        "site_code string, date string, epsg int, x0 double, y0 double, dx double, width int, height int, "
        "pick_order int, values array<float>")
    assert R.raster_mosaic(chips).collect()[0]["values"] == [5.0, 7.0, 7.0, None]
    assert R.raster_mosaic(chips, "first").collect()[0]["values"] == [5.0, 5.0, 7.0, None]


def test_index_worked_values(spark):
    df = spark.createDataFrame([([100, 0], [300, 0], [200, 0], [600, 0], [100, 0], [400, 0])],
                               "B02 array<int>, B03 array<int>, B04 array<int>, B08 array<int>, B10 array<int>, B11 array<int>")
    c = F.col
    r = df.select(I.normalized_difference(c("B08"), c("B04")).alias("ndvi"),
                  I.normalized_difference(c("B08"), c("B11")).alias("ndwi"),
                  I.normalized_difference(c("B03"), c("B08")).alias("mcf"),
                  I.normalized_difference(c("B03"), c("B10")).alias("ndmi"),
                  I.enhanced_vegetation(c("B08"), c("B04"), c("B02")).alias("evi")).collect()[0]
    assert r.ndvi[0] == pytest.approx(0.5) and r.ndwi[0] == pytest.approx(0.2)
    assert r.mcf[0] == pytest.approx(-1 / 3, rel=1e-6) and r.ndmi[0] == pytest.approx(0.5)
    assert r.evi[0] == pytest.approx(1000 / 1051, rel=1e-6)
    assert [r.ndvi[1], r.mcf[1], r.evi[1]] == [None, None, None]
    with pytest.raises(ValueError):
        I.index_bands("NDXX")


def test_water_mask_relative_and_absolute(spark):
    df = spark.createDataFrame([([-0.5, -0.25, 0.0, 0.25, 0.5],), ([0.9, 0.9],), ([None, 0.1, 0.7],)],
                               "values array<float>")
    rel = [r.mask for r in I.water_mask(df).collect()]
    ab = [r.mask for r in I.water_mask(df, "absolute").collect()]
    assert rel[0] == [0, 0, 0, 1, 1] and ab[0] == [0, 0, 0, 0, 0]
    assert rel[1] == [0, 0] and ab[1] == [1, 1]
    assert rel[2] == [None, 0, 1]


def test_visible_ratio_classes(spark):
    df = spark.createDataFrame([(list(range(12)),)], "scl array<int>")
    r = df.select(I.visible_ratio_expr(F.col("scl")).alias("v"),
                  I.visible_ratio_expr(F.col("scl"), cirrus=True).alias("c")).collect()[0]
    assert r.v == pytest.approx(4 / 12) and r.c == pytest.approx(5 / 12)


def _chip(spark, blocks, box=(0.0, 0.0, 60.0, 40.0)):
    targets = spark.createDataFrame(
        [("t", "u", "B08", 10, box[0], box[3], 10.0, -10.0, int((box[2] - box[0]) / 10), int((box[3] - box[1]) / 10))],
        "tid string, uuid string, band string, resolution_m int, tx0 double, ty0 double, tdx double, tdy double, tw int, th int")
    return R.sample_onto(targets, ["tid"], blocks).collect()[0].cells


def test_sampling_does_not_depend_on_block_size(spark):
    width, height = 8, 8
    cells = [r * 100 + c for r in range(height) for c in range(width)]
    whole = block_rows(spark, cells, width, height, x0=0.0, y0=80.0)
    quarters = None
    for by in range(2):
        for bx in range(2):
            sub = [cells[(by * 4 + r) * width + bx * 4 + c] for r in range(4) for c in range(4)]
            part = block_rows(spark, sub, 4, 4, x0=bx * 40.0, y0=80.0 - by * 40.0, bx=bx, by=by, bid=10 + bx + 2 * by)
            quarters = part if quarters is None else quarters.union(part)
    box = (10.0, 20.0, 70.0, 60.0)
    a, b = _chip(spark, whole, box), _chip(spark, quarters, box)
    assert a == b
    expected = [r * 100 + c for r in range(2, 6) for c in range(1, 7)]
    assert a == expected


def test_sampling_outside_blocks_is_null(spark):
    blocks = block_rows(spark, [1, 2, 3, 4], 2, 2, x0=0.0, y0=20.0)
    cells = _chip(spark, blocks, (10.0, 0.0, 30.0, 20.0))
    assert cells == [2, None, 4, None]


def test_border_clean_clears_dark_frame(spark):
    w = h = 4
    red = [0] * 16
    for i in (5, 6, 9):
        red[i] = 200
    df = spark.createDataFrame([("u", 0, 0, w, h, red, [0] * 16, [0] * 16)],
                               "uuid string, block_x int, block_y int, width int, height int, red array<int>, green array<int>, blue array<int>")
    out = R.border_clean(df).collect()[0].red
    kept = [i for i, v in enumerate(out) if v is not None]
    assert kept == [5, 6, 9, 10]


def test_crop_beside_the_stored_blocks_is_all_null(spark):
    blocks = block_rows(spark, [1, 2, 3, 4], 2, 2, x0=500000.0, y0=1000.0)
    pairs = spark.createDataFrame(
        [("a", "2020-01-01", "u", "B08", 10, 9.01, 0.001, 9.011, 0.002),
         ("a", "2020-01-01", "no blocks", "B08", 10, 9.01, 0.001, 9.011, 0.002)],
        "site_code string, date string, scene_id string, band string, read_m int, "
        "xmin double, ymin double, xmax double, ymax double")
    (chip,) = R.raster_crop(pairs, blocks).collect()
    assert chip.scene_id == "u" and chip["values"] == [None] * (chip.width * chip.height)


def test_mosaic_moves_chips_to_the_grid_of_the_last_pick(spark):
    chips = spark.createDataFrame(
        [("a", "d", 32632, 0.0, 10.0, 10.0, 2, 1, 1, [1.0, 2.0]),
         ("a", "d", 32632, 10.0, 10.0, 10.0, 2, 1, 2, [None, 7.0]),
         ("two zones", "d", 32632, 0.0, 10.0, 10.0, 1, 1, 1, [1.0]),
         ("two zones", "d", 32633, 0.0, 10.0, 10.0, 1, 1, 2, [1.0])],
        "site_code string, date string, epsg int, x0 double, y0 double, dx double, width int, height int, "
        "pick_order int, values array<float>")
    (merged,) = R.raster_mosaic(chips).collect()
    assert (merged.site_code, merged.x0, merged["values"]) == ("a", 10.0, [2.0, 7.0])


def test_utm_of_known_points(spark):
    # On the equator, a point 3 degrees from the central meridian lies 333978.56 m from it.
    lon, lat = np.array([9.0, 12.0, 6.0]), np.zeros(3)
    east, north = geo.utm_forward(lon, lat, 32632, np)
    assert east == pytest.approx([500000, 833978.56, 166021.44], abs=0.01) and north == pytest.approx([0, 0, 0])
    point = spark.range(1).select(F.struct(*geo.utm_forward(F.lit(10.5), F.lit(55.2), F.lit(32632)))).first()[0]
    assert tuple(point) == pytest.approx(geo.utm_forward(10.5, 55.2, 32632, np), abs=1e-6)


def test_mercator_cells_take_the_part_cell_under_each_centre():
    # Kilometre cells on both sides of the central meridian, seen in half-kilometre Mercator cells.
    middle = geo.EARTH_RADIUS_M * np.radians(9.0)
    part = pa.scalar({"epsg": 32632, "x0": 499000.0, "y0": 2000.0, "dx": 1000.0, "dy": -1000.0,
                      "width": 2, "height": 2, "cells": [1, 2, 3, 4]})
    cells = np.zeros((1, 6))
    R.MercatorGrid(middle - 1500, 1000.0, 500.0, 6, 1).put(cells, part)
    assert cells.tolist() == [[0, 3, 3, 4, 4, 0]]
