import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of
from littoral.functions.text import clean_site_name
from littoral.operators import sites as S
from littoral.sources import sites as src


def test_clean_site_name_worked_cases(spark):
    names = ["GL. STRANDSKOV", "STRAND/NORD-ØST 2A", "ST. MARY'S BAY", None, "gl. strandskov"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    out = [r[0] for r in df.select(clean_site_name(F.col("n"))).collect()]
    assert out == ["Gl Strandskov", "Strand_Nord-Øst 2A", "St Mary'S Bay", None, "Gl Strandskov"]


def test_search_area_box_and_ring(spark):
    sites = spark.createDataFrame([("a", 10.0, 56.0, True)], "site_code string, lon double, lat double, coords_valid boolean")
    r = S.search_area(sites).collect()[0]
    assert (r.xmin, r.ymin, r.xmax, r.ymax) == pytest.approx((9.98, 55.99, 10.02, 56.01))
    assert [(p.lon, p.lat) for p in r.ring] == [(r.xmin, r.ymax), (r.xmin, r.ymin), (r.xmax, r.ymin),
                                                 (r.xmax, r.ymax), (r.xmin, r.ymax)]


def test_date_grid_inclusive_and_reversed(spark):
    sites = spark.createDataFrame([("a", True)], "site_code string, coords_valid boolean")
    got = [r.date for r in S.date_grid(sites, "2021-10-06", "2021-10-13").collect()]
    assert got == [dt.date(2021, 10, 6), dt.date(2021, 10, 11)]
    assert S.date_grid(sites, "2021-10-13", "2021-10-06").count() == 0


def test_acquisition_window_level_switch(spark):
    req = spark.createDataFrame([(dt.date(2018, 12, 17),), (dt.date(2018, 12, 18),)], "date date")
    rows = S.acquisition_window(req).orderBy("date").collect()
    assert (rows[0].level, rows[0].window_from) == ("1C", dt.date(2018, 12, 12))
    assert (rows[1].level, rows[1].window_from) == ("2A", dt.date(2018, 12, 13))


def test_band_resolution_worked_cases(spark):
    cases = [("2A", "B11", 10, 20), ("2A", "B11", 60, 60), ("2A", "B08", 60, 10),
             ("2A", "B01", 20, 60), ("1C", "B11", 60, 10)]
    df = spark.createDataFrame([c[:3] for c in cases], "level string, band string, asked_m int")
    got = {(r.level, r.band, r.asked_m): r.read_m for r in S.band_resolution(df).collect()}
    assert all(got[c[:3]] == c[3] for c in cases)
    assert S.band_resolution(df, derive=False).filter("read_m != asked_m").count() == 0


def test_web_mercator_worked_case(spark):
    df = spark.createDataFrame([("a", 10.0, 56.0, 9.98, 55.99, 10.02, 56.01)],
                               "site_code string, lon double, lat double, xmin double, ymin double, xmax double, ymax double")
    r = S.web_mercator(df).collect()[0]
    assert (r.x, r.y) == (1113194.91, 7558415.66)


def test_site_shuffle_is_a_seeded_permutation(spark):
    codes = spark.createDataFrame([(f"s{i:03d}",) for i in range(200)], "site_code string")
    a = {r.site_code: r.rank for r in S.site_shuffle(codes, seed=7, buckets=16).collect()}
    b = {r.site_code: r.rank for r in S.site_shuffle(codes.repartition(5).union(codes), seed=7, buckets=3).collect()}
    c = {r.site_code: r.rank for r in S.site_shuffle(codes, seed=8).collect()}
    assert sorted(a.values()) == list(range(1, 201))
    assert a == b
    assert a != c
    assert S.site_shuffle(codes, seed=7, quota=20).count() == 20


def test_skip_processed_is_exact(spark):
    req = spark.createDataFrame([("a", "DK", "Bad Nord", dt.date(2020, 1, 5)),
                                 ("a", "DK", "Bad Nord", dt.date(2020, 1, 10)),
                                 ("b", "DK", "Vig", dt.date(2020, 1, 5))],
                                "site_code string, countryCode string, locationName string, date date")
    done = spark.createDataFrame([("processed/DK-Bad Nord-2020-01-05.png",),
                                  ("processed/dk/DK-Vig-2020-01-05.png",),
                                  ("processed/DK-Bad Nord-2020-01-10.png.tmp",)], "path string")
    left = sorted((r.site_code, r.date.day) for r in S.skip_processed(req, done).collect())
    assert left == [("a", 10), ("b", 5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_and_seed_scans_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    sites = src.site_scan_job(spark, root)
    assert rows_of(sites.collect()) == rows_of(duck(root, src.SITE_SCAN_SQL, sites.columns))
    seeds = src.seed_scan_job(spark, root)
    assert rows_of(seeds.collect()) == rows_of(duck(root, src.SEED_SCAN_SQL, seeds.columns))


def test_date_grid_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    grid = S.acquisition_window_job(spark, root)
    assert rows_of(grid.collect()) == rows_of(duck(root, S.ACQUISITION_WINDOW_SQL, grid.columns))
    merc = S.web_mercator_job(spark, root)
    assert rows_of(merc.collect()) == rows_of(duck(root, S.WEB_MERCATOR_SQL, merc.columns))


def test_polygon_mercator_keeps_outer_ring(spark):
    import json
    text = json.dumps({"type": "Polygon", "coordinates": [[[10, 56], [11, 56], [11, 57], [10, 56]],
                                                          [[10.2, 56.2], [10.3, 56.2], [10.2, 56.3], [10.2, 56.2]]]})
    df = spark.createDataFrame([("s", text)], "scene_id string, geojson string")
    out = json.loads(S.polygon_mercator(df).collect()[0].geojson)
    assert out["type"] == "Polygon" and len(out["coordinates"]) == 1
    assert out["coordinates"][0][0] == [1113194.91, 7558415.66]


def test_site_scan_country_filter_and_coordinates(spark):
    cols = "country string, site_code string, region string, site_name string, water_type string, season int, lon string, lat string, notes string"
    rows = [(" dk", "A", "r", "Bad", "sea", 2020, "10.5", "56.1", None),
            (" dk", "A", "r", "Bad", "sea", 2020, "10.5", "56.1", None),
            ("SE", "B", "r", None, "sea", 2020, "10,5", "56.1", None),
            ("DE", "C", "r", "X", "sea", 2020, "n/a", "", None),
            ("DK", "D", "r", "Y", "sea", 2020, "10.5.1", None, None)]
    sheet = spark.createDataFrame(rows, cols)
    a = src.site_scan(sheet, ["se", "DK"]).collect()
    b = src.site_scan(sheet, ["dk", " SE"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    got = {r.site_code: (r.countryCode, r.lon, r.lat, r.coords_valid) for r in a}
    assert got == {"A": ("DK", 10.5, 56.1, True), "B": ("SE", None, 56.1, False), "D": ("DK", None, None, False)}


def test_seed_scan_skips_header_empty_and_other_files(spark):
    # made-up seed file lines, including a carriage return and an empty line
    lines = [("seed/a.csv", 1, "country\tcode\tr\tname\tw\ts\tlon\tlat"),
             ("seed/a.csv", 2, "DK\tA\tr\tBad\tw\t1\t10.5\t56.1\r"),
             ("seed/a.csv", 3, ""), ("seed/a.csv", 4, "DK\tB\tr\tShort"),
             ("seed/b.tsv", 2, "DK\tC\tr\tTsv\tw\t1\t1.0\t2.0")]
    df = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    got = {r.line_no: (r.site_name, r.lon, r.lat, r.coords_valid) for r in src.seed_scan(df).collect()}
    assert got == {2: ("Bad", 10.5, 56.1, True), 4: ("Short", 0.0, 0.0, False)}
