"""Blocks of several UTM zones on one grid, clear pictures and the block store."""

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from helpers import duck, rows_of

from littoral.functions import geo
from littoral.operators import raster as R
from littoral.operators import sites
from littoral.plans import composite
from littoral.sources import blocks as B

BLOCK = ("block_id long, uuid string, file string, band string, resolution_m int, epsg int, block_x int, block_y int, "
         "x0 double, y0 double, dx double, dy double, width int, height int, cell_values array<int>")


def zone_blocks(box, epsg, value, uuid, band="B08", dx=10.0):
    """One block over the whole box in a zone, each cell holding ``value(lon side)``: west or east of the border."""
    lon, lat = np.meshgrid(np.linspace(box[0], box[2], 50), np.linspace(box[1], box[3], 50))
    east, north = geo.utm_forward(lon, lat, epsg, np)
    x0, y0 = np.floor(east.min() / 100 - 1) * 100, np.ceil(north.max() / 100 + 1) * 100
    width, height = int((east.max() - x0) / dx) + 20, int((y0 - north.min()) / dx) + 20
    return (hash((uuid, band)) % 1000, uuid, "f", band, int(dx), epsg, 0, 0, float(x0), float(y0), dx, -dx, width, height,
            [value] * (width * height))


def test_chip_across_two_zones(spark):
    box = (11.98, 55.9, 12.02, 55.92)
    west, east = (11.98, 55.9, 12.0, 55.92), (12.0, 55.9, 12.02, 55.92)
    # The western half lies in zone 32 only and the eastern half in zone 33 only, but for some cells of margin.
    blocks = spark.createDataFrame([zone_blocks(west, 32632, 5, "w"), zone_blocks(east, 32633, 7, "e")], BLOCK)
    pairs = spark.createDataFrame([("s", "d", u, n, "B08", 10, *box) for u, n in (("w", 1), ("e", 2), ("none", 3))],
                                  "site_code string, date string, scene_id string, pick_order int, band string, read_m int, "
                                  "xmin double, ymin double, xmax double, ymax double")
    (last,), (first,) = (R.raster_reproject(pairs, blocks, order=order).collect() for order in ("last", "first"))
    assert (last.epsg, len(last["values"])) == (3857, last.width * last.height)
    for chip, near_border in ((last, 7), (first, 5)):
        cells = np.array(chip["values"], dtype=float).reshape(chip.height, chip.width)
        lon = geo.mercator_lon(chip.x0 + (np.arange(chip.width) + 0.5) * chip.dx, np)
        assert set(cells[:, lon < 11.995].ravel()) == {5} and set(cells[:, lon > 12.005].ravel()) == {7}
        assert set(cells[:, abs(lon - 12) < 2e-4].ravel()) == {near_border}


def test_no_data_does_not_hide_an_earlier_pick(spark):
    box = (9.0, 55.0, 9.001, 55.001)
    blocks = spark.createDataFrame([zone_blocks(box, 32632, 5, "a"), zone_blocks(box, 32632, 0, "b")], BLOCK)
    pairs = spark.createDataFrame([("s", "d", u, n, "B08", 10, *box) for u, n in (("a", 1), ("b", 2))],
                                  "site_code string, date string, scene_id string, pick_order int, band string, read_m int, "
                                  "xmin double, ymin double, xmax double, ymax double")
    (chip,) = R.raster_reproject(pairs, blocks).collect()
    assert set(chip["values"]) == {5.0}


def plain_composite(root):
    """Pictures by (site_code, lon, lat, year), scene after scene from the raw tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    read = lambda *names: " UNION ALL BY NAME ".join(f"SELECT * FROM '{root}/{n}.parquet'" for n in names)
    years = dict(con.execute(f"SELECT DISTINCT uuid, year(beginposition) FROM ({read('scene_catalog', 'border_scenes')}) "
                             "WHERE producttype = 'S2MSI2A'").fetchall())
    parts = defaultdict(list)
    for uuid, *part in con.execute(
            "SELECT uuid, band, epsg, x0, y0, dx, dy, width, height, cell_values "
            f"FROM ({read('band_blocks', 'run_blocks', 'border_blocks')}) WHERE band IN ('B03', 'B08', 'SCL')").fetchall():
        if uuid in years:
            parts[uuid].append(part)

    def picture(lon, lat):
        half_x, half_y = 0.02, 0.01
        x = lambda v: geo.EARTH_RADIUS_M * np.radians(v)
        y = lambda v: geo.EARTH_RADIUS_M * np.log(np.tan(np.pi / 4 + np.radians(v) / 2))
        cell = 10 / np.cos(np.radians(lat))
        width, height = (int(np.ceil(d / cell)) for d in (x(lon + half_x) - x(lon - half_x), y(lat + half_y) - y(lat - half_y)))
        lons = geo.mercator_lon(x(lon - half_x) + (np.arange(width) + 0.5) * cell, np)
        lats = geo.mercator_lat(y(lat + half_y) - (np.arange(height) + 0.5) * cell, np)
        found = defaultdict(list)
        for uuid, held in parts.items():
            bands = {b: np.zeros((height, width)) for b in ("B03", "B08", "SCL")}
            east, north = geo.utm_forward(lons[None, :], lats[:, None], held[0][1], np)
            for band, _, x0, y0, dx, dy, w, h, cells in held:
                j, i = np.floor((east - x0) / dx).astype(int), np.floor((north - y0) / dy).astype(int)
                ok = (j >= 0) & (j < w) & (i >= 0) & (i < h)
                if ok.any():
                    bands[band][ok] = np.array(cells).reshape(h, w)[i[ok], j[ok]]
            green, nir, seen = bands["B03"], bands["B08"], np.isin(bands["SCL"], (4, 5, 6, 11))
            seen &= (green != 0) & (nir != 0)
            if seen.any():
                with np.errstate(all="ignore"):
                    found[years[uuid]].append(np.where(seen, (green - nir) / (green + nir), np.nan).ravel())
        return {year: (len(stack), np.nanmedian(stack, axis=0)) for year, stack in found.items()}
    return picture


@pytest.mark.filterwarnings("ignore:All-NaN")
def test_composite_equals_plain_pictures(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = composite.clear_composite_job(spark, root).collect()
    by_site = defaultdict(dict)
    for r in rows:
        by_site[r.site_code, r.lon, r.lat][r.year] = r
    boxes = sites.search_area(sites.site_rows(spark, root).unionByName(sites.site_rows(spark, root, table="border_sites")))
    picture = plain_composite(root)
    all_sites = {tuple(r) for r in boxes.select("site_code", "lon", "lat").collect()}
    assert rows and by_site.keys() <= all_sites
    some = sorted(by_site) + sorted(all_sites - by_site.keys())[:20]
    for site in some:
        expected = picture(*site[1:])
        assert by_site[site].keys() == expected.keys()
        for year, (scenes, cells) in expected.items():
            row = by_site[site][year]
            found = np.array(row["values"], dtype=float)
            assert row.scenes == scenes and row.clear_share == pytest.approx(np.mean(~np.isnan(found)))
            assert np.isclose(found, cells, atol=1e-6, equal_nan=True).mean() > 0.99


def test_median_of_even_and_missing_cells(spark):
    one = spark.createDataFrame([([[1.0, None, 3.0], [2.0, None, None], [9.0, None, 5.0], [4.0, None, None]],)],
                                "p array<array<float>>")
    assert one.select(composite._median("p")).first()[0] == [3.0, None, 4.0]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_holds_each_block_once(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    columns = ["uuid", "band", "resolution_m", "blocks", "cells"]
    assert rows_of(B.block_store_job(spark, root).select(columns).collect()) == rows_of(duck(root, B.BLOCK_STORE_SQL, columns))
