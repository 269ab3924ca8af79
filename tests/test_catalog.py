"""Catalogue, manifest and fetch-plan rows against results worked out by hand. All products are made up for the tests."""

import datetime as dt

from littoral.operators.raster import band_align
from littoral.operators.scenes import catalog_filter, fetch_plan
from littoral.sources.catalog import area_envelope, scene_footprints
from littoral.sources.manifests import manifest_scan


def test_manifest_lists_images_and_reports_unusable_documents(spark):
    head = "<PRODUCT_START_TIME>2019-03-04T10:00:00.000Z</PRODUCT_START_TIME>"
    images = ("<IMAGE_FILE>GRANULE/G1/IMG_DATA/T32_B08</IMAGE_FILE>"
              "<IMAGE_FILE>GRANULE/G2/IMG_DATA/R20m/T32_B11_20m</IMAGE_FILE>")
    rows = [("u", "a.xml", head + images), ("u", "a.xml", head + images), ("v", "no start", images),
            ("w", "no image", head), ("x", "null", None)]
    got = manifest_scan(spark.createDataFrame(rows, "uuid string, path string, xml string")).collect()
    day = dt.date(2019, 3, 4)
    assert sorted((r.path, r.position, r.granule, r.band, r.resolution_m, r.sensing_date)
                  for r in got if r.error is None) == [
        ("a.xml", 1, "G1", "B08", None, day), ("a.xml", 2, "G2", "B11", 20, day)]
    assert sorted((r.path, r.position) for r in got if r.error == "no_match") == [
        ("no image", None), ("no start", None), ("null", None)]


def test_footprint_and_envelope(spark):
    ring = "<gml:coordinates>55.0,9.5 55.0,10.0 56.25,10.0 55.0,9.5</gml:coordinates>"
    scenes = spark.createDataFrame([("one", ring), ("two rings", ring + ring), ("none", None)],
                                   "scene_id string, gmlfootprint string")
    rings = scene_footprints(scenes)
    assert {r.scene_id: (r.ring_count, len(r.ring)) for r in rings.collect()} == {
        "one": (1, 4), "two rings": (2, 0), "none": (0, 0)}
    (box,) = area_envelope(rings).collect()
    assert tuple(box) == ("one", 9.5, 55.0, 10.0, 56.25,
                          "POLYGON ((9.5 55.0, 10.0 55.0, 10.0 56.25, 9.5 56.25, 9.5 55.0))")


def test_catalog_filter_borders(spark):
    def scene(name, day, cloud, platform="Sentinel-2", kind="S2MSI2A"):
        return name, platform, kind, dt.datetime(2019, 1, day, 12), cloud

    scenes = spark.createDataFrame(
        [scene("first day", 1, 0.0), scene("end day", 6, 0.0), scene("cloud limit", 5, 80.0),
         scene("too cloudy", 5, 80.1), scene("unknown cloud", 5, None),
         scene("other level", 5, 1.0, kind="S2MSI1C"), scene("other platform", 5, 1.0, "Sentinel-1")],
        "scene_id string, platform string, product_type string, sensing_ts timestamp, cloud_pct double")
    kept = catalog_filter(scenes, "S2MSI2A", "2019-01-01", "2019-01-06")
    assert {r.scene_id for r in kept.collect()} == {"first day", "cloud limit"}


def test_fetch_plan_limits_offline_scenes_only_on_request(spark):
    found = spark.createDataFrame(
        [("s1", "f1", "2019-01-02", "ok"), ("s1", "f1", "2019-01-01", "ok"), ("s2", "f2", "2019-01-03", "ok"),
         ("s3", "f3", "2019-01-02", "ok"), ("s3", None, "2019-01-02", "no_file")],
        "scene_id string, file string, date string, status string")
    scenes = spark.createDataFrame([("s1", "T1", "ONLINE"), ("s2", "T2", "OFFLINE"), ("s3", "T3", "OFFLINE")],
                                   "scene_id string, title string, status string")
    none = spark.createDataFrame([], "file string")
    rows = sorted(tuple(r) for r in fetch_plan(found, scenes, none).collect())
    assert rows == [("s1", "f1", "T1.SAFE/f1.jp2", "downloads/s1/f1.jp2", False),
                    ("s2", "f2", "T2.SAFE/f2.jp2", "downloads/s2/f2.jp2", True),
                    ("s3", "f3", "T3.SAFE/f3.jp2", "downloads/s3/f3.jp2", True)]
    assert {r.scene_id for r in fetch_plan(found, scenes, none, quota=1).collect()} == {"s1", "s3"}


def test_bands_side_by_side(spark):
    def block(number, band, x, cells):
        return number, "u", band, 10, 32632, x, 0, 0.0, 10.0, 10.0, -10.0, len(cells), 1, cells

    blocks = spark.createDataFrame(
        [block(1, "B03", 0, [1, 2]), block(2, "B08", 0, [3, 4]), block(3, "B08", 0, [3, 4]),
         block(4, "B03", 1, [1, 2]), block(5, "B08", 1, [3]), block(6, "B03", 2, [1])],
        "block_id long, uuid string, band string, resolution_m int, epsg int, block_x int, block_y int, x0 double, "
        "y0 double, dx double, dy double, width int, height int, cell_values array<int>")
    got = {r.block_x: (r.band1, r.band2, r.status) for r in band_align(blocks, ["B03", "B08"]).collect()}
    assert got == {0: ([1, 2], [3, 4], "ok"), 1: (None, None, "shape_mismatch")}
