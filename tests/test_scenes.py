import datetime as dt

import pytest
from pyspark.sql import functions as F

from littoral.functions import geo
from littoral.functions.polygons import convex_parts, cover_walk, open_ring
from littoral.operators import scenes as SC
from littoral.sources.catalog import catalog_scan, footprint_errors, scenes_with_rings


def rect(x0, x1, y0=0.0, y1=1.0):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def test_cover_walk_worked_case():
    box = rect(0, 4)
    chosen, complete = cover_walk(box, [rect(0, 2), rect(0, 2), rect(1, 4), rect(0, 4)])
    assert chosen == [0, 2] and complete
    chosen, complete = cover_walk(box, [rect(0, 2), rect(0, 2)])
    assert chosen == [0] and not complete


def test_cover_walk_touching_scene_is_not_selected():
    chosen, complete = cover_walk(rect(0, 4), [rect(0, 2), rect(-3, 2), rect(2, 4)])
    assert chosen == [0, 2] and complete


def test_concave_footprint_is_split_and_covers():
    ell = open_ring([(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4), (0, 0)])
    assert len(convex_parts(ell)) >= 2
    chosen, complete = cover_walk(rect(0, 0.5, 0, 3), [ell])
    assert chosen == [0] and complete
    chosen, complete = cover_walk(rect(0, 4, 0, 4), [ell, rect(0, 4, 0, 4)])
    assert chosen == [0, 1] and complete


def test_ring_meets_box_cases(spark):
    ring = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
    boxes = [("inside", 0.5, 0.5, 1.0, 1.0, True), ("around", -1.0, -1.0, 3.0, 3.0, True),
             ("touch", 2.0, 0.5, 3.0, 1.0, True), ("apart", 2.1, 0.5, 3.0, 1.0, False),
             ("cross", -1.0, 0.5, 3.0, 1.0, True)]
    df = spark.createDataFrame([(b[0], [{"lon": x, "lat": y} for x, y in ring], *b[1:5]) for b in boxes],
                               "id string, ring array<struct<lon:double,lat:double>>, xmin double, ymin double, xmax double, ymax double")
    got = {r.id: r.hit for r in df.select("id", geo.ring_meets_box(
        F.col("ring"), F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")).alias("hit")).collect()}
    assert got == {b[0]: b[5] for b in boxes}


def test_scene_rank_ties_put_cloudier_first(spark):
    ts = dt.datetime(2020, 1, 1, 12)
    scenes = spark.createDataFrame([("x", ts, 0.2), ("y", ts, 0.9), ("z", ts - dt.timedelta(hours=1), 5.0)],
                                   "scene_id string, ingestion_ts timestamp, cloud_pct double")
    pairs = spark.createDataFrame([("a", dt.date(2020, 1, 2), s) for s in "xyz"],
                                  "site_code string, date date, scene_id string")
    order = [r.scene_id for r in SC.scene_rank(pairs, scenes).orderBy("pick_order").collect()]
    assert order == ["y", "x", "z"]
    clear = [r.scene_id for r in SC.scene_rank(pairs, scenes, prefer_clear=True).orderBy("pick_order").collect()]
    assert clear == ["x", "y", "z"]


def test_scene_match_pairs_once_across_cells(spark):
    ring = [{"lon": x, "lat": y} for x, y in [(9.5, 55.5), (11.5, 55.5), (11.5, 57.5), (9.5, 57.5), (9.5, 55.5)]]
    scenes = spark.createDataFrame(
        [("s1", "2A", "Sentinel-2", 10.0, ring, 9.5, 55.5, 11.5, 57.5, dt.datetime(2020, 1, 3, 10))],
        "scene_id string, level string, platform string, cloud_pct double, ring array<struct<lon:double,lat:double>>, "
        "xmin double, ymin double, xmax double, ymax double, sensing_ts timestamp")
    req = spark.createDataFrame([("a", dt.date(2020, 1, 5), "2A", dt.date(2019, 12, 31), dt.date(2020, 1, 5),
                                  9.99, 55.99, 10.01, 56.01)],
                                "site_code string, date date, level string, window_from date, window_to date, "
                                "xmin double, ymin double, xmax double, ymax double")
    assert SC.scene_match(req, scenes).count() == 1
    late = req.withColumn("window_to", F.lit(dt.date(2020, 1, 3)))
    assert SC.scene_match(late, scenes).count() == 0


def test_asset_lookup_first_match_and_missing(spark):
    cover = spark.createDataFrame([("a", dt.date(2020, 1, 5), "s1", 1, True), ("a", dt.date(2020, 1, 5), "s2", 2, True)],
                                  "site_code string, date date, scene_id string, pick_order int, complete boolean")
    scenes = spark.createDataFrame([("s1", "2A"), ("s2", "1C")], "scene_id string, level string")
    assets = spark.createDataFrame(
        [("s1", "p", 2, "B11_20m_second", "B11", 20, None), ("s1", "p", 1, "B11_20m_first", "B11", 20, None),
         ("s1", "p", 3, "B11_60m", "B11", 60, None), ("s2", "q", 4, "B08_file", "B08", None, None)],
        "uuid string, path string, position int, file string, band string, resolution_m int, error string")
    rows = {(r.scene_id, r.band): (r.read_m, r.file, r.status)
            for r in SC.asset_lookup(cover, scenes, assets, ["B11", "B08"], 10).collect()}
    assert rows[("s1", "B11")] == (20, "B11_20m_first", "ok")
    assert rows[("s1", "B08")] == (10, None, "missing")
    assert rows[("s2", "B08")] == (10, "B08_file", "ok")
    assert rows[("s2", "B11")] == (10, None, "missing")


GML = "<gml:coordinates>{}</gml:coordinates>"


def catalogue(spark, rings):
    """Catalogue rows of made-up scenes with the given (lon, lat) corners."""
    day = dt.datetime(2020, 1, 3, 10)
    return spark.createDataFrame(
        [(name, name, "Sentinel-2", "S2MSI2A", day, day, 1.0, None, "ONLINE",
          GML.format(" ".join(f"{lat},{lon}" for lon, lat in [*ring, ring[0]]))) for name, ring in rings.items()],
        "uuid string, title string, platformname string, producttype string, beginposition timestamp, "
        "ingestiondate timestamp, cloudcoverpercentage double, tileid string, status string, gmlfootprint string")


def requests_at(spark, lons):
    day = dt.date(2020, 1, 5)
    return spark.createDataFrame(
        [(name, day, "2A", dt.date(2019, 12, 31), day, lon - 0.02, -17.01, lon + 0.02, -16.99) for name, lon in lons.items()],
        "site_code string, date date, level string, window_from date, window_to date, "
        "xmin double, ymin double, xmax double, ymax double")


def test_footprints_across_180_degrees(spark):
    scenes = scenes_with_rings(catalogue(spark, {
        "across": [(179.0, -18.0), (-179.0, -18.0), (-179.0, -16.0), (179.0, -16.0)],
        "east": [(178.0, -18.0), (180.0, -18.0), (180.0, -16.0), (178.0, -16.0)],
        "far": [(0.0, -18.0), (2.0, -18.0), (2.0, -16.0), (0.0, -16.0)]}))
    requests = requests_at(spark, {"a": 179.5, "b": -179.5, "on the line": -179.99, "c": 178.5, "d": -178.5, "e": 1.0})
    matched = SC.scene_match(requests, scenes)
    assert sorted((r.site_code, r.scene_id) for r in matched.collect()) == [
        ("a", "across"), ("a", "east"), ("b", "across"), ("c", "east"), ("e", "far"),
        ("on the line", "across"), ("on the line", "east")]
    cover = SC.scene_cover(SC.scene_rank(matched, scenes), scenes, requests)
    assert {r.site_code: (r.scene_id, r.complete) for r in cover.collect()} == {
        "a": ("across", True), "b": ("across", True), "c": ("east", True), "e": ("far", True),
        "on the line": ("across", True)}


def test_a_crossed_footprint_leaves_out_its_scene_only(spark):
    table = catalogue(spark, {"crossed": [(0.0, -18.0), (2.0, -16.0), (2.0, -18.0), (0.0, -15.0)],
                              "line": [(0.0, -17.0), (1.0, -17.0), (2.0, -17.0)],
                              "good": [(0.0, -18.0), (2.0, -18.0), (2.0, -16.0), (0.0, -16.0)]})
    scenes, requests = scenes_with_rings(table), requests_at(spark, {"a": 1.0, "b": 0.5})
    pairs = requests.select("site_code", "date", F.explode(F.array(*map(F.lit, ("crossed", "good", "line")))).alias("scene_id"))
    cover = SC.scene_cover(SC.scene_rank(pairs, scenes), scenes, requests)
    assert {(r.site_code, r.scene_id, r.complete) for r in cover.collect()} == {("a", "good", True), ("b", "good", True)}
    odd = catalog_scan(table.unionByName(catalogue(spark, {"text": [("x", 1.0), (2.0, 2.0), (3.0, 1.0)]})).unionByName(
        catalogue(spark, {"none": [(0.0, 0.0)]}).withColumn("gmlfootprint", F.lit(None).cast("string"))))
    assert {r.scene_id: r.error for r in footprint_errors(odd).collect()} == {
        "crossed": "crosses_itself", "line": "no_area", "text": "bad_coordinates", "none": "no_ring"}


def test_status_of_dates_and_coverage_of_sites(spark):
    days = [dt.date(2020, 1, d) for d in (1, 6, 11)]
    requests = spark.createDataFrame([(s, d) for s in "ab" for d in days], "site_code string, date date")
    cover = spark.createDataFrame(
        [("a", days[0], "s1", 1, True), ("a", days[0], "s2", 2, True), ("a", days[1], "s1", 1, False), ("b", days[2], "s3", 1, True)],
        "site_code string, date date, scene_id string, pick_order int, complete boolean")
    marked = SC.missing_dates(requests, cover, mode="mark")
    assert {(r.site_code, r.date.day): (r.status, r.scenes) for r in marked.collect()} == {
        ("a", 1): ("ok", 2), ("a", 6): ("partial", 1), ("a", 11): ("no_scene", 0),
        ("b", 1): ("no_scene", 0), ("b", 6): ("no_scene", 0), ("b", 11): ("ok", 1)}
    assert sorted((r.site_code, r.date.day) for r in SC.missing_dates(requests, cover).collect()) == [("a", 1), ("b", 11)]
    with pytest.raises(Exception, match="request without full scene cover"):
        SC.missing_dates(requests, cover, mode="strict").collect()
    report = {r.site_code: tuple(r)[1:] for r in SC.site_coverage_report(marked).collect()}
    assert report == {"a": (1, 1, 1, 1 / 3), "b": (1, 0, 2, 1 / 3)}
