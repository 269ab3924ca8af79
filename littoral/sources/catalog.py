"""The exported scene catalogue and its footprints."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from littoral.functions import geo
from littoral.functions.polygons import open_ring, ring_fault
from littoral.tables import read_table

PRODUCT_LEVELS = {"S2MSI1C": "1C", "S2MSI2A": "2A", "S2MSI2Ap": "2Ap"}

RING_TYPE = "array<struct<lon:double,lat:double>>"


def product_level_of(product_type) -> F.Column:
    expr = F.lit(None).cast("string")
    for ptype, level in PRODUCT_LEVELS.items():
        expr = F.when(product_type == ptype, F.lit(level)).otherwise(expr)
    return expr


def catalog_scan(catalog: DataFrame) -> DataFrame:
    """One typed row per product; repeated export rows collapse to one.

    Repeats of a product are identical rows, so a whole-row ``distinct`` gives
    one row per uuid and still lets later filters on any column reach the scan.
    """
    return (catalog.distinct()
            .select(F.col("uuid").alias("scene_id"),
                    "title",
                    F.col("platformname").alias("platform"),
                    F.col("producttype").alias("product_type"),
                    product_level_of(F.col("producttype")).alias("level"),
                    F.col("beginposition").alias("sensing_ts"),
                    F.col("ingestiondate").alias("ingestion_ts"),
                    F.col("cloudcoverpercentage").alias("cloud_pct"),
                    F.col("tileid").alias("tile"),
                    "status",
                    "gmlfootprint"))


def gml_rings(gml) -> F.Column:
    """Texts of every ``gml:coordinates`` element of a GML polygon."""
    return F.regexp_extract_all(gml, F.lit(r"<gml:coordinates>([^<]*)</gml:coordinates>"), 1)


def parse_coordinates(text) -> F.Column:
    """'lat,lon lat,lon ...' as an array of (lon, lat) points."""
    pairs = F.filter(F.split(F.trim(text), r"\s+"), lambda p: p != "")
    return F.transform(
        pairs,
        lambda p: geo.point((F.split(p, ",").getItem(1)).try_cast("double"),
                            (F.split(p, ",").getItem(0)).try_cast("double")))


def footprint_columns(gml) -> list[F.Column]:
    """``ring`` and ``ring_count`` of a GML footprint; anything but a single ring gives an empty ring."""
    rings = gml_rings(gml)
    count = F.when(gml.isNull(), F.lit(0)).otherwise(F.coalesce(F.size(rings), F.lit(0)))
    ring = F.when(count == 1, parse_coordinates(rings.getItem(0))).otherwise(F.array().cast(RING_TYPE))
    return [ring.alias("ring"), count.cast("int").alias("ring_count")]


def scene_footprints(scenes: DataFrame) -> DataFrame:
    """Footprint ring per scene; anything but a single ring gives an empty ring."""
    return scenes.select("scene_id", *footprint_columns(F.col("gmlfootprint")))


@F.pandas_udf(T.StringType())
def _ring_fault(rings: pd.Series) -> pd.Series:
    return pd.Series([ring_fault(open_ring([(p["lon"], p["lat"]) for p in ring])) for ring in rings], dtype=object)


def footprint_errors(scenes: DataFrame) -> DataFrame:
    """Scenes that no request can use for want of a usable footprint, with the reason.

    ``error`` is no_ring, several_rings, bad_coordinates (a corner that is not a
    pair of numbers), no_area or crosses_itself.
    """
    rings = scenes.select("scene_id", "title", *footprint_columns(F.col("gmlfootprint")))
    bad_corner = F.exists("ring", lambda p: p["lon"].isNull() | p["lat"].isNull())
    fault = (F.when(F.col("ring_count") == 0, "no_ring").when(F.col("ring_count") > 1, "several_rings")
             .when(bad_corner, "bad_coordinates"))
    known = rings.withColumn("fault", fault)
    shape = F.when(F.col("fault").isNull(), F.col("ring")).otherwise(F.array().cast(RING_TYPE))
    return (known.select("scene_id", "title", F.coalesce("fault", _ring_fault(unwrapped(shape))).alias("error"))
            .filter("error is not null"))


def ring_bounds(ring) -> dict[str, F.Column]:
    lons = F.transform(ring, lambda p: p["lon"])
    lats = F.transform(ring, lambda p: p["lat"])
    return {"xmin": F.array_min(lons), "ymin": F.array_min(lats),
            "xmax": F.array_max(lons), "ymax": F.array_max(lats)}


def area_envelope(footprints: DataFrame) -> DataFrame:
    """Bounding box and its WKT for every scene with a non-empty ring."""
    b = ring_bounds(F.col("ring"))
    boxed = footprints.filter(F.size("ring") > 0).select(
        "scene_id", *[v.alias(k) for k, v in b.items()])
    num = {k: F.col(k).cast("string") for k in ("xmin", "ymin", "xmax", "ymax")}
    wkt = F.concat(F.lit("POLYGON (("),
                   num["xmin"], F.lit(" "), num["ymin"], F.lit(", "),
                   num["xmax"], F.lit(" "), num["ymin"], F.lit(", "),
                   num["xmax"], F.lit(" "), num["ymax"], F.lit(", "),
                   num["xmin"], F.lit(" "), num["ymax"], F.lit(", "),
                   num["xmin"], F.lit(" "), num["ymin"], F.lit("))"))
    return boxed.withColumn("wkt", wkt)


def unwrapped(ring) -> F.Column:
    """A ring that crosses 180 degrees of longitude, with its western part beyond +180.

    No footprint is half as wide as the globe, so a ring that seems to be
    crosses that line.
    """
    b = ring_bounds(ring)
    east = F.transform(ring, lambda p: geo.point(F.when(p["lon"] < 0, p["lon"] + 360).otherwise(p["lon"]), p["lat"]))
    return F.when(b["xmax"] - b["xmin"] > 180, east).otherwise(ring)


def scenes_with_rings(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with their footprint ring and its bounding box; longitudes run on beyond 180."""
    scenes = catalog_scan(catalog)
    rings = scenes.select("*", *footprint_columns(F.col("gmlfootprint"))).drop("gmlfootprint")
    whole = rings.withColumn("ring", unwrapped(F.col("ring")))
    return whole.select("*", *[v.alias(k) for k, v in ring_bounds(F.col("ring")).items()])


def catalog_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_scan(read_table(spark, root, "scene_catalog")).drop("gmlfootprint")


def scene_footprints_job(spark: SparkSession, root: str) -> DataFrame:
    return scene_footprints(catalog_scan(read_table(spark, root, "scene_catalog")))


def area_envelope_job(spark: SparkSession, root: str) -> DataFrame:
    return area_envelope(scene_footprints(catalog_scan(read_table(spark, root, "scene_catalog"))))


def footprint_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return footprint_errors(catalog_scan(read_table(spark, root, "scene_catalog")))


# Result of catalog_scan_job stated in SQL (DuckDB dialect).
CATALOG_SCAN_SQL = r"""
SELECT DISTINCT uuid AS scene_id, title, platformname AS platform, producttype AS product_type,
       CASE producttype WHEN 'S2MSI1C' THEN '1C' WHEN 'S2MSI2A' THEN '2A'
                        WHEN 'S2MSI2Ap' THEN '2Ap' END AS level,
       beginposition AS sensing_ts, ingestiondate AS ingestion_ts,
       cloudcoverpercentage AS cloud_pct, tileid AS tile, status
FROM scene_catalog
"""
