"""The observation table and its bulk changes.

Documents are rows of (_id, countryCode, locationName, geoPosition, date,
land_squareMeters, land_percentage, water_squareMeters, water_percentage,
Name). Each change takes a table of API requests (request_id, received_at,
method, target_id, body) and returns the new table plus one outcome per
request; the caller writes the new table to a new location, since Parquet
tables are never changed in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from littoral.functions.dates import iso_date_text
from littoral.session import fresh_dir
from littoral.tables import read_table

DOC_FIELDS = ("countryCode string, locationName string, "
              "geoPosition struct<lon:double,lat:double>, date string, "
              "land_squareMeters bigint, land_percentage double, "
              "water_squareMeters bigint, water_percentage double, Name string")
DOC_COLUMNS = ["_id", "countryCode", "locationName", "geoPosition", "date", "land_squareMeters",
               "land_percentage", "water_squareMeters", "water_percentage", "Name"]
_OBJECT_CHECK = "_id string, _corrupt string"
# Log positions that one task judges at most for one id.
LOG_STRETCH = 100_000
# Sides of the square cells, in degrees, by which boxes find positions; wider boxes use one cell for all.
CELL_SIDES = tuple(0.01 * 4 ** k for k in range(8))
# Parts into which the positions of one cell are split.
CELL_PARTS = 8


def read_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observation_docs").select(*DOC_COLUMNS)


def observation_list(docs: DataFrame) -> DataFrame:
    """Every stored document, typed, in no particular order."""
    return docs.select(*DOC_COLUMNS)


def parse_body(requests: DataFrame) -> DataFrame:
    """Requests with ``body_ok`` (the body is a JSON object), its ``body_id`` and ``doc`` fields."""
    check = F.from_json(F.col("body"), _OBJECT_CHECK, {"columnNameOfCorruptRecord": "_corrupt"})
    ok = (F.col("body").isNotNull() & F.col("body").rlike(r"^\s*\{")
          & check.isNotNull() & check["_corrupt"].isNull())
    doc = F.from_json(F.col("body"), DOC_FIELDS)
    return requests.select("*", F.coalesce(ok, F.lit(False)).alias("body_ok"),
                           F.when(ok, check["_id"]).alias("body_id"),
                           F.when(ok, doc).alias("doc"))


def generated_id(received_at: Column, request_id: Column) -> Column:
    """A new 24-hex id: arrival second, then the request's log position."""
    return F.lower(F.concat(F.lpad(F.hex(F.unix_seconds(received_at)), 8, "0"),
                            F.lpad(F.hex(request_id), 16, "0")))


def _doc_row(id_col: Column, doc: Column) -> list[Column]:
    return [id_col.alias("_id")] + [doc[c].alias(c) for c in DOC_COLUMNS[1:]]


def observation_get(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome and fields of each GET request naming an id."""
    gets = requests.filter((F.col("method") == "GET") & F.col("target_id").isNotNull())
    found = docs.select(F.col("_id").alias("target_id"), "countryCode", "locationName", "date",
                        F.lit(True).alias("_hit"))
    return (gets.select("request_id", "target_id").join(found, "target_id", "left")
            .select("request_id", "target_id",
                    F.when(F.col("_hit"), F.lit("found")).otherwise(F.lit("not_found")).alias("outcome"),
                    "countryCode", "locationName", "date"))


def observation_insert(docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new table, outcomes) of the POST requests: inserted, duplicate or bad_body."""
    posts = parse_body(requests.filter(F.col("method") == "POST"))
    ids = docs.select(F.col("_id").alias("body_id"), F.lit(True).alias("_in_table"))
    earlier = Window.partitionBy("body_id").orderBy("request_id")
    # Only posts that name an id are ranked per id; the others (often most of
    # them) never meet in one window partition.
    named = posts.filter(F.col("body_ok") & F.col("body_id").isNotNull())
    unnamed = posts.filter(~(F.col("body_ok") & F.col("body_id").isNotNull()))
    p = (named.join(ids, "body_id", "left").withColumn("_n", F.row_number().over(earlier))
         .unionByName(unnamed.withColumn("_in_table", F.lit(None).cast("boolean"))
                      .withColumn("_n", F.lit(None).cast("int"))))
    outcome = (F.when(~F.col("body_ok"), F.lit("bad_body"))
               .when(F.col("_in_table") | (F.col("_n") > 1), F.lit("duplicate"))
               .otherwise(F.lit("inserted")))
    new_id = F.when(F.col("body_ok"), F.coalesce(F.col("body_id"),
                                                 generated_id(F.col("received_at"), F.col("request_id"))))
    p = p.withColumn("outcome", outcome).withColumn("new_id", new_id)
    outcomes = p.select("request_id", F.col("new_id").alias("_id"), "outcome")
    added = p.filter(F.col("outcome") == "inserted").select(*_doc_row(F.col("new_id"), F.col("doc")))
    return docs.select(*DOC_COLUMNS).unionByName(added), outcomes


def observation_replace(docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new table, outcomes) of the PUT requests; the last valid PUT per id wins."""
    puts = parse_body(requests.filter(F.col("method") == "PUT"))
    ids = docs.select(F.col("_id").alias("target_id"), F.lit(True).alias("_in_table"))
    last = (puts.filter(F.col("body_ok") & F.col("target_id").isNotNull())
            .groupBy("target_id").agg(F.max("request_id").alias("_last")))
    p = puts.join(ids, "target_id", "left").join(last, "target_id", "left")
    outcome = (F.when(~F.col("body_ok"), F.lit("bad_body"))
               .when(F.col("_in_table").isNull(), F.lit("not_found"))
               .when(F.col("request_id") < F.col("_last"), F.lit("superseded"))
               .otherwise(F.lit("replaced")))
    p = p.withColumn("outcome", outcome)
    winners = p.filter(F.col("outcome") == "replaced").select(
        *_doc_row(F.col("target_id"), F.col("doc")))
    kept = docs.select(*DOC_COLUMNS).join(winners.select("_id"), "_id", "left_anti")
    return kept.unionByName(winners), p.select("request_id", "target_id", "outcome")


def observation_delete(docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new table, outcomes) of the DELETE requests: deleted once, else not_found."""
    dels = requests.filter(F.col("method") == "DELETE")
    ids = docs.select(F.col("_id").alias("target_id"), F.lit(True).alias("_in_table"))
    first = (dels.filter(F.col("target_id").isNotNull()).groupBy("target_id")
             .agg(F.min("request_id").alias("_first")))
    d = (dels.join(ids, "target_id", "left").join(first, "target_id", "left")
         .withColumn("outcome", F.when(F.col("_in_table") & (F.col("request_id") == F.col("_first")),
                                       F.lit("deleted")).otherwise(F.lit("not_found"))))
    gone = d.filter(F.col("outcome") == "deleted").select(F.col("target_id").alias("_id"))
    return (docs.select(*DOC_COLUMNS).join(gone, "_id", "left_anti"),
            d.select("request_id", "target_id", "outcome"))


def request_outcomes(docs: DataFrame, requests: DataFrame, stretch: int = LOG_STRETCH) -> DataFrame:
    """What each POST, PUT and DELETE of a log does when they are applied in request_id order.

    One row per request: request_id, _id, outcome and, where a document is
    inserted or replaced, its new ``doc``.

    The outcome depends only on whether the document exists at that moment,
    which the latest POST or DELETE of its id before has settled. So each
    ``stretch`` of log positions is first summed up by its last POST or DELETE
    of each id; these sums tell the next stretches what they start from, and
    all stretches are then judged apart. No task needs all requests of one id.
    """
    parsed = parse_body(requests.filter(F.col("method").isin("POST", "PUT", "DELETE")))
    post, put = F.col("method") == "POST", F.col("method") == "PUT"
    new_id = F.coalesce(F.col("body_id"), generated_id(F.col("received_at"), F.col("request_id")))
    doc = F.struct(*[F.col(f"doc.{c}").alias(c) for c in DOC_COLUMNS[1:]])
    events = parsed.select(
        "request_id", "method", "body_ok", F.when(~post, F.col("target_id")).when(F.col("body_ok"), new_id).alias("_id"),
        F.floor(F.col("request_id") / stretch).alias("stretch"), F.when(~put, post).alias("leaves"), doc.alias("doc"))
    nameless = events.filter("_id is null").withColumn("there", F.lit(False))
    events = events.filter("_id is not null")

    settled = F.when(F.col("leaves").isNotNull(), F.col("request_id"))
    stored = docs.select("_id", F.lit(None).cast("bigint").alias("stretch"), F.lit(True).alias("leaves"))
    sums = (events.groupBy("_id", "stretch").agg(F.max_by("leaves", settled).alias("leaves"))
            .unionByName(stored.join(events.select("_id"), "_id", "left_semi")))

    def left_before(order: str, *part: str) -> Column:
        earlier = (Window.partitionBy(*part).orderBy(F.col(order).asc_nulls_first())
                   .rowsBetween(Window.unboundedPreceding, -1))
        return F.last("leaves", ignorenulls=True).over(earlier)

    starts = sums.select("_id", "stretch", left_before("stretch", "_id").alias("leaves")).filter("stretch is not null")
    judged = (events.unionByName(starts, allowMissingColumns=True)
              .withColumn("there", F.coalesce(left_before("request_id", "_id", "stretch"), F.lit(False)))
              .filter("request_id is not null").unionByName(nameless))
    there = F.col("there")
    outcome = (F.when((post | put) & ~F.col("body_ok"), "bad_body")
               .when(post, F.when(there, "duplicate").otherwise("inserted"))
               .when(~there, "not_found")
               .when(put, "replaced").otherwise("deleted"))
    return (judged.withColumn("outcome", outcome)
            .select("request_id", "_id", "outcome",
                    F.when(F.col("outcome").isin("inserted", "replaced"), F.col("doc")).alias("doc")))


def changed_table(docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The table after the changes that ``request_outcomes`` lists: the last change of each id counts."""
    last = (outcomes.filter(F.col("outcome").isin("inserted", "replaced", "deleted"))
            .groupBy("_id").agg(F.max_by(F.struct("outcome", "doc"), "request_id").alias("last")))
    return (docs.select(*DOC_COLUMNS).join(last.select("_id"), "_id", "left_anti")
            .unionByName(last.filter("last.outcome != 'deleted'").select(*_doc_row(F.col("_id"), F.col("last.doc")))))


def result_id(country: Column, name: Column, date_text: Column) -> Column:
    """Key of a measured result: first 24 hex digits of MD5 of 'country:name:date'."""
    return F.substring(F.md5(F.concat_ws(":", country, name, date_text)), 1, 24)


def result_documents(results: DataFrame) -> DataFrame:
    """Measured results as documents with a derived id; of equal ids the first by (partition, offset)."""
    date_text = iso_date_text(F.col("date"))
    keyed = results.select(
        result_id(F.col("countryCode"), F.col("locationName"), date_text).alias("_id"),
        F.struct("partition", "offset").alias("_pos"),
        F.struct("countryCode", "locationName", "geoPosition", date_text.alias("date"),
                 "land_squareMeters", "land_percentage", "water_squareMeters",
                 "water_percentage", F.lit(None).cast("string").alias("Name")).alias("doc"))
    return (keyed.groupBy("_id").agg(F.min_by("doc", "_pos").alias("doc"))
            .select(*_doc_row(F.col("_id"), F.col("doc"))))


def new_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Measured results, as documents, whose derived id is not stored yet."""
    return result_documents(results).join(docs.select("_id"), "_id", "left_anti").select(*DOC_COLUMNS)


def insert_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Stored table plus the results whose derived id is new; replays add nothing."""
    return docs.select(*DOC_COLUMNS).unionByName(new_results(docs, results))


def observation_dedup(docs: DataFrame) -> DataFrame:
    """One document per (countryCode, locationName, date), nulls equal: the least _id."""
    return docs.groupBy("countryCode", "locationName", "date").agg(
        F.min("_id").alias("_id"), F.count(F.lit(1)).alias("copies")).select(
        "_id", "countryCode", "locationName", "date", "copies")


def observations_in_area(docs: DataFrame, boxes: DataFrame) -> DataFrame:
    """(box, document) pairs with the document's position inside the box.

    Each box looks in cells about as wide as itself, at most 3 x 3 of them
    whatever its size, and the pairing is an equi-join on the cell. Positions
    are spread only over the cell widths that occur among the boxes. The
    positions of a cell are split into ``CELL_PARTS``, as many may share one
    place. A box with a null side, or whose sides are the wrong way round, holds nothing.
    """
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    level = F.lit(len(CELL_SIDES))
    for k in reversed(range(len(CELL_SIDES))):
        level = F.when(side <= 2 * CELL_SIDES[k], k).otherwise(level)
    levelled = (boxes.select("box_id", "xmin", "ymin", "xmax", "ymax")
                .filter("xmin <= xmax and ymin <= ymax").withColumn("level", level))
    levels = [r.level for r in levelled.select("level").distinct().collect()]  # at most one per cell width

    def cell(degrees: str) -> Column:
        width = F.try_element_at(F.array(*map(F.lit, CELL_SIDES)), F.col("level") + 1)
        return F.coalesce(F.floor(F.col(degrees) / width), F.lit(0))

    pts = (docs.select("_id", F.col("geoPosition.lon").alias("lon"), F.col("geoPosition.lat").alias("lat"))
           .filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
           .withColumn("part", F.pmod(F.xxhash64("_id"), F.lit(CELL_PARTS)))
           .withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
           .withColumn("cx", cell("lon")).withColumn("cy", cell("lat")))
    b = (levelled.withColumn("cx", F.explode(F.sequence(cell("xmin"), cell("xmax"))))
         .withColumn("cy", F.explode(F.sequence(cell("ymin"), cell("ymax"))))
         .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(CELL_PARTS - 1).cast("bigint")))))
    return (pts.join(b, ["level", "cx", "cy", "part"])
            .filter(F.col("lon").between(F.col("xmin"), F.col("xmax"))
                    & F.col("lat").between(F.col("ymin"), F.col("ymax")))
            .select("box_id", "_id", "lon", "lat"))


def fixed2(x: Column) -> Column:
    """A number rounded half away from zero and printed with exactly two decimals."""
    return F.round(x, 2).cast("decimal(38,2)").cast("string")


def observation_display(docs: DataFrame) -> DataFrame:
    """Report texts: position 'lat, lon' and shares as percent, two decimals each."""
    lon, lat = F.col("geoPosition.lon"), F.col("geoPosition.lat")
    pos = F.when(lon.isNotNull() & lat.isNotNull(),
                 F.concat(fixed2(lat), F.lit(", "), fixed2(lon)))

    def pct(c):
        return F.when(F.col(c).isNotNull(), F.concat(fixed2(F.col(c) * 100), F.lit(" %")))
    return docs.select("_id", F.col("locationName").alias("name_text"),
                       F.col("date").alias("date_text"), pos.alias("position_text"),
                       pct("land_percentage").alias("land_text"),
                       pct("water_percentage").alias("water_text"))


# Jobs over the raw tables -------------------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observation_requests")


def observation_list_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_list(read_docs(spark, root))


def observation_get_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_get(read_docs(spark, root), _requests(spark, root))


def _change_job(spark: SparkSession, root: str, change, job: str) -> DataFrame:
    table, outcomes = change(read_docs(spark, root), _requests(spark, root))
    out = fresh_dir(spark, job)
    table.write.parquet(f"{out}/observation_table")
    outcomes.write.parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes")


def observation_insert_job(spark: SparkSession, root: str) -> DataFrame:
    return _change_job(spark, root, observation_insert, "observation_insert")


def observation_replace_job(spark: SparkSession, root: str) -> DataFrame:
    return _change_job(spark, root, observation_replace, "observation_replace")


def observation_delete_job(spark: SparkSession, root: str) -> DataFrame:
    return _change_job(spark, root, observation_delete, "observation_delete")


def observation_requests_apply_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_docs(spark, root)
    out = fresh_dir(spark, "observation_requests_apply")
    request_outcomes(docs, _requests(spark, root)).write.parquet(f"{out}/outcomes")
    changed_table(docs, spark.read.parquet(f"{out}/outcomes")).write.parquet(f"{out}/observation_table")
    return spark.read.parquet(f"{out}/observation_table").select(
        "_id", "countryCode", "locationName", "date", "water_squareMeters", "water_percentage")


def observation_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_dedup(read_docs(spark, root))


def observation_display_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_display(read_docs(spark, root))


def observations_in_area_job(spark: SparkSession, root: str) -> DataFrame:
    from littoral.operators.sites import search_area
    from littoral.sources.sites import site_scan
    boxes = search_area(site_scan(read_table(spark, root, "site_sheet")), size=10.0).select(
        F.col("site_code").alias("box_id"), "xmin", "ymin", "xmax", "ymax").distinct()
    return observations_in_area(read_docs(spark, root), boxes)


# Result of observation_list_job stated in SQL (DuckDB dialect).
OBSERVATION_LIST_SQL = r"""
SELECT _id, countryCode, locationName, geoPosition, date, land_squareMeters, land_percentage,
       water_squareMeters, water_percentage, Name
FROM observation_docs
"""

# Result of observation_get_job stated in SQL (DuckDB dialect).
OBSERVATION_GET_SQL = r"""
SELECT r.request_id, r.target_id,
       CASE WHEN d._id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       d.countryCode, d.locationName, d.date
FROM observation_requests r LEFT JOIN observation_docs d ON d._id = r.target_id
WHERE r.method = 'GET' AND r.target_id IS NOT NULL
"""

# Result of observation_delete_job stated in SQL (DuckDB dialect).
OBSERVATION_DELETE_SQL = r"""
SELECT r.request_id, r.target_id,
       CASE WHEN d._id IS NOT NULL
                 AND row_number() OVER (PARTITION BY r.target_id ORDER BY r.request_id) = 1
            THEN 'deleted' ELSE 'not_found' END AS outcome
FROM observation_requests r LEFT JOIN observation_docs d ON d._id = r.target_id
WHERE r.method = 'DELETE'
"""

# Result of observation_dedup_job stated in SQL (DuckDB dialect).
OBSERVATION_DEDUP_SQL = r"""
SELECT min(_id) AS _id, countryCode, locationName, date, count(*) AS copies
FROM observation_docs
GROUP BY countryCode, locationName, date
"""
