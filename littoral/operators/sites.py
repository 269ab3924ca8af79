"""Site-level operators: names, search boxes, request grids and their order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from littoral.functions import geo
from littoral.functions.dates import iso_date_text
from littoral.functions.text import clean_site_name
from littoral.sources.sites import NAME_POS, site_scan
from littoral.tables import read_table

# Product level switch: level 2A products exist from this date on.
LEVEL_2A_FROM = dt.date(2018, 12, 18)

# Bands that level 2A products only carry at 60 m, and those carried at 20 m
# but not at 10 m.
L2A_ONLY_60M = ("B01", "B09")
L2A_NOT_10M = ("B05", "B06", "B07", "B8A", "B11", "B12", "SCL")

# Default span of the request grid: the whole archive.
DEFAULT_FROM = dt.date(2018, 9, 1)
DEFAULT_TO = dt.date(2021, 12, 31)


def site_normalize(sheet: DataFrame) -> DataFrame:
    """Every sheet row with its raw name and the cleaned ``locationName``."""
    name = F.col(sheet.columns[NAME_POS])
    return sheet.select("site_code", name.alias("site_name"),
                        clean_site_name(name).alias("locationName"))


def search_area(sites: DataFrame, size: float = 2.0) -> DataFrame:
    """Search box of lon +- size/100 and lat +- size/200 around each valid site row."""
    w = size / 100.0
    h = w / 2.0
    lon, lat = F.col("lon"), F.col("lat")
    xmin, xmax, ymin, ymax = lon - w, lon + w, lat - h, lat + h
    ring = F.array(geo.point(xmin, ymax), geo.point(xmin, ymin), geo.point(xmax, ymin),
                   geo.point(xmax, ymax), geo.point(xmin, ymax))
    return (sites.filter("coords_valid")
            .select("site_code", "lon", "lat", xmin.alias("xmin"), ymin.alias("ymin"),
                    xmax.alias("xmax"), ymax.alias("ymax"), ring.alias("ring")))


def date_sequence(date_from, date_to, step: int = 5):
    """Dates from, from+step, ... up to and including to; empty when from > to."""
    start = F.lit(date_from).cast("date")
    stop = F.lit(date_to).cast("date")
    return F.when(start <= stop,
                  F.sequence(start, stop, F.expr(f"make_dt_interval({int(step)})"))
                  ).otherwise(F.array().cast("array<date>"))


def date_grid(sites: DataFrame, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
              step: int = 5) -> DataFrame:
    """One request per valid site row and grid date."""
    return (sites.filter("coords_valid")
            .select("site_code", F.explode(date_sequence(date_from, date_to, step)).alias("date")))


def product_level(date_col) -> F.Column:
    return F.when(date_col < F.lit(LEVEL_2A_FROM), F.lit("1C")).otherwise(F.lit("2A"))


def acquisition_window(requests: DataFrame, lookback: int = 5) -> DataFrame:
    """Look-back window [date - lookback, date) and product level of each request."""
    return requests.select(
        "*",
        F.date_sub(F.col("date"), lookback).alias("window_from"),
        F.col("date").alias("window_to"),
        product_level(F.col("date")).alias("level"))


def read_resolution(level, band, asked, derive: bool = True) -> F.Column:
    """Resolution in metres that is read for a band, level and asked resolution."""
    if not derive:
        return asked.cast("int")
    l2a = (F.when(band.isin(*L2A_ONLY_60M), F.lit(60))
           .when(band == "B08", F.lit(10))
           .when(band.isin(*L2A_NOT_10M) & (asked == 10), F.lit(20))
           .otherwise(asked))
    return F.when(level == "1C", F.lit(10)).otherwise(l2a).cast("int")


def band_resolution(requests: DataFrame, derive: bool = True) -> DataFrame:
    """Adds ``read_m`` to rows of (level, band, asked_m)."""
    return requests.withColumn(
        "read_m", read_resolution(F.col("level"), F.col("band"), F.col("asked_m"), derive))


def unit_bucket(key64, buckets: int) -> F.Column:
    """Order-preserving bucket 0..buckets-1 of a uniformly spread signed 64-bit hash."""
    unit = (key64.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.least(F.floor(unit * buckets), F.lit(buckets - 1)).cast("int")


def hash_rank(rows: DataFrame, key_col: str, buckets: int = 64) -> DataFrame:
    """Dense rank 1..n of rows by a uniformly spread 64-bit ``key_col``.

    The key space is cut into equal buckets, so the work spreads over
    ``buckets`` tasks without a global sort in one task: the per-bucket counts
    (``buckets`` rows) give each bucket its offset.
    """
    b = rows.withColumn("_bucket", unit_bucket(F.col(key_col), buckets))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
         ).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key_col, *[c for c in rows.columns if c != key_col])
    return (b.join(F.broadcast(offsets), "_bucket")
            .withColumn("rank", (F.coalesce(F.col("_offset"), F.lit(0))
                                 + F.row_number().over(within)).cast("int"))
            .drop("_bucket", "_offset"))


def site_shuffle(sites: DataFrame, seed: int = 0, quota: int | None = None,
                 buckets: int = 64) -> DataFrame:
    """Seeded pseudo-random order of the distinct site codes, ranked 1..n."""
    codes = sites.select("site_code").distinct().withColumn(
        "_key", F.xxhash64(F.lit(str(seed)), F.col("site_code")))
    ranked = hash_rank(codes, "_key", buckets).select("site_code", "rank")
    if quota is not None:
        ranked = ranked.filter(F.col("rank") <= quota)
    return ranked


def mask_file_path(country, name, date) -> F.Column:
    return F.concat(F.lit("processed/"), country, F.lit("-"), name, F.lit("-"),
                    iso_date_text(date), F.lit(".png"))


def skip_processed(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Requests whose mask file ``processed/{country}-{name}-{date}.png`` does not exist."""
    done = processed.select(F.col("path").alias("_path")).distinct()
    keyed = requests.withColumn(
        "_path", mask_file_path(F.col("countryCode"), F.col("locationName"), F.col("date")))
    return keyed.join(done, "_path", "left_anti").drop("_path")


def web_mercator(areas: DataFrame) -> DataFrame:
    """Site point and box corners in EPSG:3857, rounded to centimetres."""
    def r(c):
        return F.round(c, 2)
    return areas.select(
        "site_code",
        r(geo.mercator_x(F.col("lon"))).alias("x"), r(geo.mercator_y(F.col("lat"))).alias("y"),
        r(geo.mercator_x(F.col("xmin"))).alias("xmin"), r(geo.mercator_y(F.col("ymin"))).alias("ymin"),
        r(geo.mercator_x(F.col("xmax"))).alias("xmax"), r(geo.mercator_y(F.col("ymax"))).alias("ymax"))


def site_rows(spark: SparkSession, root: str, countries=None, table: str = "site_sheet") -> DataFrame:
    """Site rows with the cleaned name, one per distinct sheet row."""
    sites = site_scan(read_table(spark, root, table), countries)
    return sites.withColumn("locationName", clean_site_name(F.col("locationName")))


def site_boxes(sites: DataFrame, size: float = 2.0) -> DataFrame:
    """One search box per site code.

    A code listed on several valid rows takes the row that is least by
    (countryCode, locationName, lon, lat), so every later step sees one site.
    """
    pick = (sites.filter("coords_valid")
            .groupBy("site_code")
            .agg(F.min(F.struct("countryCode", "locationName", "lon", "lat")).alias("s"))
            .select("site_code", "s.*")
            .withColumn("coords_valid", F.lit(True)))
    boxes = search_area(pick, size)
    return boxes.join(pick.select("site_code", "countryCode", "locationName"), "site_code")


def site_requests(sites: DataFrame, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                  step: int = 5, lookback: int = 5, size: float = 2.0) -> DataFrame:
    """One request per site code and grid date, with its box, window and level."""
    boxes = site_boxes(sites, size)
    grid = boxes.select("*", F.explode(date_sequence(date_from, date_to, step)).alias("date"))
    return acquisition_window(grid, lookback)


# Jobs over the raw tables -------------------------------------------------------------

def site_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return site_normalize(read_table(spark, root, "site_sheet"))


def search_area_job(spark: SparkSession, root: str) -> DataFrame:
    return search_area(site_scan(read_table(spark, root, "site_sheet")))


def date_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return date_grid(site_scan(read_table(spark, root, "site_sheet")))


def acquisition_window_job(spark: SparkSession, root: str) -> DataFrame:
    grid = date_grid(site_scan(read_table(spark, root, "site_sheet")))
    return acquisition_window(grid).select("site_code", "date", "window_from", "window_to", "level")


def site_shuffle_job(spark: SparkSession, root: str) -> DataFrame:
    return site_shuffle(site_scan(read_table(spark, root, "site_sheet")), seed=42)


def skip_processed_job(spark: SparkSession, root: str) -> DataFrame:
    sites = site_rows(spark, root).filter("coords_valid")
    grid = sites.select("site_code", "countryCode", "locationName",
                        F.explode(date_sequence(DEFAULT_FROM, DEFAULT_TO, 5)).alias("date"))
    return skip_processed(grid, read_table(spark, root, "processed_files"))


def web_mercator_job(spark: SparkSession, root: str) -> DataFrame:
    return web_mercator(search_area(site_scan(read_table(spark, root, "site_sheet"))))


POLYGON_JSON = "type string, coordinates array<array<array<double>>>"


def polygon_mercator(polygons: DataFrame, json_col: str = "geojson") -> DataFrame:
    """GeoJSON polygons with their outer ring projected to EPSG:3857; holes are dropped."""
    g = F.from_json(F.col(json_col), POLYGON_JSON)
    ring = F.transform(g["coordinates"][0], lambda p: F.array(
        F.round(geo.mercator_x(p[0]), 2), F.round(geo.mercator_y(p[1]), 2)))
    out = F.to_json(F.struct(g["type"].alias("type"), F.array(ring).alias("coordinates")))
    return polygons.withColumn(json_col, F.when(g.isNotNull(), out))


_VALID_SITES_SQL = r"""
  SELECT site_code, CAST(trim(lon) AS DOUBLE) AS lon, CAST(trim(lat) AS DOUBLE) AS lat
  FROM (SELECT DISTINCT * FROM site_sheet)
  WHERE regexp_full_match(coalesce(lon, ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
    AND regexp_full_match(coalesce(lat, ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
"""

# Result of date_grid_job (2018-09-01 to 2021-12-31, step 5) stated in SQL (DuckDB dialect).
DATE_GRID_SQL = r"""
WITH sites AS (""" + _VALID_SITES_SQL + r""")
SELECT site_code, CAST(d AS DATE) AS date
FROM sites, generate_series(DATE '2018-09-01', DATE '2021-12-31', INTERVAL 5 DAY) t(d)
"""

# Result of acquisition_window_job stated in SQL (DuckDB dialect).
ACQUISITION_WINDOW_SQL = r"""
WITH sites AS (""" + _VALID_SITES_SQL + r"""),
grid AS (SELECT site_code, CAST(d AS DATE) AS date
         FROM sites, generate_series(DATE '2018-09-01', DATE '2021-12-31', INTERVAL 5 DAY) t(d))
SELECT site_code, date, CAST(date - INTERVAL 5 DAY AS DATE) AS window_from, date AS window_to,
       CASE WHEN date < DATE '2018-12-18' THEN '1C' ELSE '2A' END AS level
FROM grid
"""

# Result of web_mercator_job stated in SQL (DuckDB dialect).
WEB_MERCATOR_SQL = r"""
WITH sites AS (""" + _VALID_SITES_SQL + r""")
SELECT site_code,
       round(6378137 * radians(lon), 2) AS x,
       round(6378137 * ln(tan(pi() / 4 + radians(lat) / 2)), 2) AS y,
       round(6378137 * radians(lon - 0.02), 2) AS xmin,
       round(6378137 * ln(tan(pi() / 4 + radians(lat - 0.01) / 2)), 2) AS ymin,
       round(6378137 * radians(lon + 0.02), 2) AS xmax,
       round(6378137 * ln(tan(pi() / 4 + radians(lat + 0.01) / 2)), 2) AS ymax
FROM sites
"""
