"""Product manifests: band files, their resolution and the sensing date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.tables import read_table

IMAGE_FILE = r"<IMAGE_FILE>([^<]*)</IMAGE_FILE>"
START_TIME = r"<PRODUCT_START_TIME>([^<]*)</PRODUCT_START_TIME>"
# GRANULE/{granule}/IMG_DATA/[R{res}m/]{stem}_{band}[_{res}m]
IMAGE_PATH = r"^GRANULE/([^/]+)/IMG_DATA/(R([0-9]+)m/)?([^/]*)$"
BAND_OF_NAME = r"_([A-Z0-9]{3})(_[0-9]+m)?$"


def manifest_scan(manifests: DataFrame) -> DataFrame:
    """One row per image named in a manifest; an unusable manifest gives an error row."""
    docs = manifests.dropDuplicates(["path"])
    files = F.regexp_extract_all(F.col("xml"), F.lit(IMAGE_FILE), 1)
    start = F.regexp_extract(F.col("xml"), START_TIME, 1)
    start_date = F.try_to_date(F.substring(start, 1, 10), "yyyy-MM-dd")
    usable = (F.size(files) > 0) & (start != "") & start_date.isNotNull()
    base = docs.select("uuid", "path", files.alias("_files"), start_date.alias("sensing_date"),
                       usable.alias("_usable"))
    good = base.filter("_usable").select(
        "uuid", "path", "sensing_date", F.posexplode("_files").alias("_pos", "file"))
    name = F.regexp_extract(F.col("file"), IMAGE_PATH, 4)
    rows = good.select(
        "uuid", "path", (F.col("_pos") + 1).cast("int").alias("position"),
        F.regexp_extract(F.col("file"), IMAGE_PATH, 1).alias("granule"),
        "file",
        F.regexp_extract(name, BAND_OF_NAME, 1).alias("band"),
        F.when(F.regexp_extract(F.col("file"), IMAGE_PATH, 3) != "",
               F.regexp_extract(F.col("file"), IMAGE_PATH, 3).cast("int")).alias("resolution_m"),
        "sensing_date",
        F.lit(None).cast("string").alias("error"))
    errors = base.filter(~F.col("_usable")).select(
        "uuid", "path", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("granule"), F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("string").alias("band"), F.lit(None).cast("int").alias("resolution_m"),
        F.col("sensing_date"), F.lit("no_match").alias("error"))
    return rows.unionByName(errors)


def manifest_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return manifest_scan(read_table(spark, root, "manifests"))
