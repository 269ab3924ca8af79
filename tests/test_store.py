import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from helpers import duck, rows_of
from littoral.operators import series as SE
from littoral.operators import store as ST

T0 = dt.datetime(2021, 1, 1)


def docs(spark, ids):
    return spark.createDataFrame(
        [(i, "DK", f"site{i}", {"lon": 1.0, "lat": 2.0}, "2021-01-01", 10, 0.5, 10, 0.5, None) for i in ids],
        "_id string, countryCode string, locationName string, geoPosition struct<lon:double,lat:double>, "
        "date string, land_squareMeters bigint, land_percentage double, water_squareMeters bigint, "
        "water_percentage double, Name string")


def reqs(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i), m, t, b) for i, m, t, b in rows],
                                 "request_id bigint, received_at timestamp, method string, target_id string, body string")


def body(**kw):
    base = {"countryCode": "DK", "locationName": "n", "date": "2021-02-02", "water_squareMeters": 5,
            "water_percentage": 0.1}
    return json.dumps({**base, **kw})


def test_unknown_ids_are_not_found(spark):
    d = docs(spark, ["a" * 24])
    r = reqs(spark, [(1, "PUT", "f" * 24, body()), (2, "DELETE", "f" * 24, None)])
    table, out = ST.observation_replace(d, r)
    assert table.count() == 1 and [o.outcome for o in out.collect()] == ["not_found"]
    table, out = ST.observation_delete(d, r)
    assert table.count() == 1 and [o.outcome for o in out.collect()] == ["not_found"]


def test_insert_duplicates_and_bad_bodies(spark):
    d = docs(spark, ["a" * 24])
    r = reqs(spark, [(1, "POST", None, body(_id="a" * 24)), (2, "POST", None, body(_id="b" * 24)),
                     (3, "POST", None, body(_id="b" * 24)), (4, "POST", None, "{trunc"),
                     (5, "POST", None, body())])
    table, out = ST.observation_insert(d, r)
    got = {o.request_id: o.outcome for o in out.collect()}
    assert got == {1: "duplicate", 2: "inserted", 3: "duplicate", 4: "bad_body", 5: "inserted"}
    assert table.count() == 3


def brute_force_apply(stored: dict, log):
    """Table and outcomes after applying the log request by request."""
    table, outcomes = dict(stored), {}
    for rid, method, target, text in sorted(log, key=lambda r: r[0]):
        try:
            doc = json.loads(text) if text else None
        except ValueError:
            doc = None
        if method in ("POST", "PUT") and not isinstance(doc, dict):
            outcomes[rid] = "bad_body"
        elif method == "POST":
            key = doc.get("_id") or new_id(rid)
            outcomes[rid] = "duplicate" if key in table else "inserted"
            table.setdefault(key, doc["water_squareMeters"])
        elif method in ("PUT", "DELETE") and target not in table:
            outcomes[rid] = "not_found"
        elif method == "PUT":
            outcomes[rid] = "replaced"
            table[target] = doc["water_squareMeters"]
        elif method == "DELETE":
            outcomes[rid] = "deleted"
            del table[target]
    return table, outcomes


def new_id(rid):
    return f"{int((T0 + dt.timedelta(minutes=rid)).replace(tzinfo=dt.timezone.utc).timestamp()):08x}{rid:016x}"


def apply(stored, requests, stretch):
    outcomes = ST.request_outcomes(stored, requests, stretch).persist()
    table = ST.changed_table(stored, outcomes)
    got = ({r._id: r.water_squareMeters for r in table.collect()}, {r.request_id: r.outcome for r in outcomes.collect()})
    outcomes.unpersist()
    return got


def test_request_log_equals_one_by_one_application(spark):
    ids = [f"{i:024x}" for i in range(1, 8)]
    pick = random.Random(5)
    log = []
    for rid in range(300):
        method = pick.choice(["POST", "PUT", "PUT", "DELETE", "GET"])
        one = pick.choice([*ids, *ids[:1] * 9])
        text = pick.choice(["{cut", None, "[]"]) if pick.random() < 0.2 else body(
            water_squareMeters=rid, **({"_id": one} if pick.random() < 0.8 else {}))
        target = None if method == "POST" or pick.random() < 0.05 else one
        log.append((rid, method, target, None if method in ("DELETE", "GET") else text))
    expected = brute_force_apply({i: 10 for i in ids[:4]}, log)
    for stretch in (1, 7, 1000):
        assert apply(docs(spark, ids[:4]), reqs(spark, log), stretch) == expected
    assert apply(docs(spark, ids), reqs(spark, log[:0]), 7) == ({i: 10 for i in ids}, {})


def test_many_requests_of_one_id(spark):
    """100,000 requests of one document: inserted, replaced and deleted in turn."""
    one = "a" * 24
    n = F.col("id")
    log = spark.range(100_000).select(
        n.alias("request_id"), F.lit(T0).alias("received_at"),
        F.when(n % 4 == 0, "POST").when(n % 4 == 3, "DELETE").otherwise("PUT").alias("method"),
        F.when(n % 4 != 0, one).alias("target_id"),
        F.when(n % 4 != 3, F.format_string(f'{{"_id": "{one}", "water_squareMeters": %d}}', n)).alias("body"))
    outcomes = ST.request_outcomes(docs(spark, []), log, stretch=1000)
    assert {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()} == {
        "inserted": 25_000, "replaced": 50_000, "deleted": 25_000}
    table = ST.changed_table(docs(spark, []), ST.request_outcomes(docs(spark, []), log.filter("request_id < 99999"), 1000))
    assert [(r._id, r.water_squareMeters) for r in table.collect()] == [(one, 99_998)]


def test_boxes_of_any_size_find_the_positions_inside(spark):
    pick = random.Random(3)
    places = [(pick.uniform(-180, 180), pick.uniform(-90, 90)) for _ in range(300)] + [(9.5, 55.0)] * 50 + [(999.0, -500.0)]
    stored = docs(spark, []).sparkSession.createDataFrame(
        [(f"{i:024x}", {"lon": x, "lat": y}) for i, (x, y) in enumerate(places)] + [("f" * 24, {"lon": None, "lat": 1.0})],
        "_id string, geoPosition struct<lon:double,lat:double>")
    boxes = [("world", -180.0, -90.0, 180.0, 90.0), ("place", 9.5, 55.0, 9.5, 55.0), ("turned", 20.0, 0.0, -20.0, 10.0),
             ("all", float("-inf"), float("-inf"), float("inf"), float("inf"))]
    for i in range(40):
        x, y, w = pick.uniform(-180, 180), pick.uniform(-90, 90), 10 ** pick.uniform(-3, 2.5)
        boxes.append((f"b{i}", x, y, x + w, y + w * pick.random()))
    found = ST.observations_in_area(stored, spark.createDataFrame(
        [*boxes, ("open", None, 0.0, 1.0, 1.0)], "box_id string, xmin double, ymin double, xmax double, ymax double"))
    expected = sorted((b, f"{i:024x}") for b, x0, y0, x1, y1 in boxes for i, (x, y) in enumerate(places)
                      if x0 <= x <= x1 and y0 <= y <= y1)
    assert sorted((r.box_id, r._id) for r in found.collect()) == expected


def test_result_insert_is_idempotent(spark):
    d = docs(spark, ["a" * 24])
    res = spark.createDataFrame(
        [(0, 1, "DK", "x", {"lon": 1.0, "lat": 2.0}, dt.date(2021, 1, 1), 1, 0.1, 2, 0.2),
         (0, 2, "DK", "x", {"lon": 1.0, "lat": 2.0}, dt.date(2021, 1, 1), 3, 0.3, 4, 0.4)],
        "partition int, offset bigint, countryCode string, locationName string, "
        "geoPosition struct<lon:double,lat:double>, date date, land_squareMeters bigint, "
        "land_percentage double, water_squareMeters bigint, water_percentage double")
    once = ST.insert_results(d, res)
    twice = ST.insert_results(once, res)
    assert once.count() == 2 and rows_of(once.collect()) == rows_of(twice.collect())
    added = once.filter("_id != '" + "a" * 24 + "'").collect()[0]
    assert added.land_squareMeters == 1 and len(added._id) == 24


def test_display_rounding(spark):
    d = docs(spark, ["a" * 24]).withColumn("land_percentage", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(0.123456))
    r = ST.observation_display(d).collect()[0]
    assert r.land_text == "12.35 %" and r.position_text == "2.00, 1.00"


def test_store_and_series_jobs_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root, folder)
        for job, sql in ((ST.observation_get_job, ST.OBSERVATION_GET_SQL),
                         (ST.observation_delete_job, ST.OBSERVATION_DELETE_SQL),
                         (ST.observation_dedup_job, ST.OBSERVATION_DEDUP_SQL),
                         (SE.water_change_job, SE.WATER_CHANGE_SQL),
                         (SE.country_water_summary_job, SE.COUNTRY_WATER_SUMMARY_SQL),
                         (SE.site_latest_job, SE.SITE_LATEST_SQL)):
            df = job(spark, root)
            assert rows_of(df.collect()) == rows_of(duck(root, sql, df.columns)), job.__name__


def test_trend_median_of_three(spark):
    s = spark.createDataFrame([("DK", "a", dt.date(2021, 1, d), w) for d, w in ((1, 0.1), (6, 0.5), (11, 0.3))],
                              "countryCode string, locationName string, date date, water_percentage double")
    rows = SE.water_trend(s).orderBy("date").collect()
    assert [r.median3 for r in rows] == [0.1, 0.3, 0.3]
    assert rows[0].slope is not None and 0.0 <= rows[0].fitted <= 1.0


def test_replace_last_valid_put_wins(spark):
    d = docs(spark, ["a" * 24, "b" * 24])
    r = reqs(spark, [(1, "PUT", "a" * 24, body(water_squareMeters=1)),
                     (2, "PUT", "a" * 24, body(water_squareMeters=2)),
                     (3, "PUT", "a" * 24, "{cut"), (4, "PUT", None, body())])
    table, out = ST.observation_replace(d, r)
    got = {o.request_id: o.outcome for o in out.collect()}
    assert got == {1: "superseded", 2: "replaced", 3: "bad_body", 4: "not_found"}
    rows = {t._id: t.water_squareMeters for t in table.collect()}
    assert rows == {"a" * 24: 2, "b" * 24: 10}
