"""Mask messages: parsing, image decoding and the land and water measures.

A mask message is a JSON object with countryCode, locationName, geoPosition
{lon, lat}, date (yyyy-MM-dd) and image_bytes, the base64 text of a PNG in
which opaque black is land and opaque white is water.
"""

from __future__ import annotations

import base64
import binascii

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from littoral.functions.dates import parse_iso_date
from littoral.functions.png import PngError, color_counts, decode_many
from littoral.tables import read_table

RECORD_KEY = ["partition", "offset"]
DEFAULT_PIXEL_AREA = 10
LAND_RGBA = (0, 0, 0, 255)
WATER_RGBA = (255, 255, 255, 255)

# Every top-level field is read as text, so a JSON object never counts as corrupt.
_RAW_SCHEMA = ("countryCode string, locationName string, geoPosition string, date string, "
               "imageName string, image_bytes string, _corrupt string")
_POSITION_SCHEMA = "lon double, lat double"


def message_parse(records: DataFrame) -> DataFrame:
    """One row per record with the mask fields flattened and a corrupt marker."""
    text = F.col("value").cast("string")
    parsed = F.from_json(text, _RAW_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    rows = records.select(*RECORD_KEY, text.alias("value_text"), parsed.alias("m"))
    corrupt = (F.col("m").isNull() | F.col("m._corrupt").isNotNull()
               | ~F.col("value_text").rlike(r"^\s*\{"))
    pos = F.from_json(F.col("m.geoPosition"), _POSITION_SCHEMA)

    def field(expr: Column) -> Column:
        return F.when(~F.col("corrupt"), expr)

    return (rows.withColumn("corrupt", F.coalesce(corrupt, F.lit(True)))
            .select(*RECORD_KEY,
                    field(F.col("m.countryCode")).alias("countryCode"),
                    field(F.col("m.locationName")).alias("locationName"),
                    field(pos["lon"]).alias("lon"), field(pos["lat"]).alias("lat"),
                    field(parse_iso_date(F.col("m.date"))).alias("date"),
                    field(F.col("m.imageName")).alias("imageName"),
                    field(F.col("m.image_bytes")).alias("image_bytes"),
                    "corrupt",
                    field(F.col("m.date")).alias("date_text"),
                    "value_text"))


_HISTOGRAM_TYPE = T.StructType([
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("colors", T.ArrayType(T.StructType([
        T.StructField("color", T.ArrayType(T.IntegerType())),
        T.StructField("pixels", T.LongType())]))),
    T.StructField("error", T.StringType())])


def image_bytes_of(text: str | None) -> bytes | str | None:
    """Strict base64 decoding; 'bad_base64' for anything else, None for no text."""
    if text is None:
        return None
    try:
        return base64.b64decode(text.replace("\r", "").replace("\n", ""), validate=True)
    except (binascii.Error, ValueError):
        return "bad_base64"


def _summary(rgba) -> dict:
    colors, counts = color_counts(rgba)
    return {"width": int(rgba.shape[1]), "height": int(rgba.shape[0]),
            "colors": [{"color": [int(v) for v in c], "pixels": int(n)}
                       for c, n in zip(colors, counts)],
            "error": None}


def decode_histograms(texts: list[str | None]) -> list[dict]:
    """Width, height and per-colour pixel counts of base64 PNGs, or an error each."""
    raw = [image_bytes_of(t) for t in texts]
    blobs = [r if isinstance(r, bytes) else None for r in raw]
    out = []
    for r, img in zip(raw, decode_many(blobs)):
        if r is None:
            out.append({"width": None, "height": None, "colors": None, "error": "missing_image"})
        elif isinstance(r, str):
            out.append({"width": None, "height": None, "colors": None, "error": r})
        elif isinstance(img, PngError):
            out.append({"width": None, "height": None, "colors": None, "error": f"bad_image: {img}"})
        else:
            out.append(_summary(img))
    return out


def decode_histogram(b64: str | None) -> dict:
    """Summary of one base64 PNG (see ``decode_histograms``)."""
    return decode_histograms([b64])[0]


# Decoded images held at a time; only their colour counts are kept.
IMAGES_AT_ONCE = 64


@F.arrow_udf(_HISTOGRAM_TYPE)
def _histogram_udf(b64: pa.Array) -> pa.Array:
    colors = pa.list_(pa.struct([("color", pa.list_(pa.int32())), ("pixels", pa.int64())]))
    kind = pa.struct([("width", pa.int32()), ("height", pa.int32()), ("colors", colors), ("error", pa.string())])
    found = [pa.array(decode_histograms(b64.slice(at, IMAGES_AT_ONCE).to_pylist()), kind)
             for at in range(0, len(b64), IMAGES_AT_ONCE)]
    return pa.concat_arrays([pa.array([], kind), *found])


# Spark repeats a deterministic function in every filter on its result; images are decoded once.
_histogram_udf = _histogram_udf.asNondeterministic()


def spread(records: DataFrame) -> DataFrame:
    """Records over at least as many partitions as the cluster has cores.

    Image decoding is the costly Python step; a batch read from few large
    files would otherwise decode on a handful of cores. Inputs that already
    have enough partitions, and streams, are left as they are.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores)


def histogram(parsed: DataFrame) -> DataFrame:
    """Parsed records with their decoded image summary ``h`` (one Python pass)."""
    return spread(parsed).withColumn("h", _histogram_udf(F.col("image_bytes")))


def _pixels_of(colors: Column, rgba: tuple[int, ...]) -> Column:
    hit = F.filter(colors, lambda c: c["color"] == F.array(*[F.lit(v) for v in rgba]))
    return F.coalesce(F.aggregate(hit, F.lit(0).cast("long"), lambda acc, c: acc + c["pixels"]),
                      F.lit(0).cast("long"))


def measures(h: Column, pixel_area: int = DEFAULT_PIXEL_AREA) -> list[Column]:
    """Land and water area and share from a decoded image summary."""
    land = _pixels_of(h["colors"], LAND_RGBA)
    water = _pixels_of(h["colors"], WATER_RGBA)
    cells = (h["width"] * h["height"]).cast("double")
    return [(land * pixel_area).alias("land_squareMeters"),
            F.try_divide(land.cast("double"), cells).alias("land_percentage"),
            (water * pixel_area).alias("water_squareMeters"),
            F.try_divide(water.cast("double"), cells).alias("water_percentage")]


def color_histogram(parsed: DataFrame) -> DataFrame:
    """One row per record and distinct RGBA colour; an undecodable image gives one error row."""
    rows = histogram(parsed).select(*RECORD_KEY, "h.width", "h.height", "h.error", F.explode_outer("h.colors").alias("c"))
    return rows.select(*RECORD_KEY, "width", "height", F.col("c.color").alias("color"),
                       F.coalesce(F.col("c.pixels"), F.lit(0).cast("long")).alias("pixels"), "error")


def _decoded(parsed: DataFrame) -> DataFrame:
    return histogram(parsed).filter(F.col("h.error").isNull())


def land_area(parsed: DataFrame, pixel_area: int = DEFAULT_PIXEL_AREA) -> DataFrame:
    d = _decoded(parsed)
    land = _pixels_of(F.col("h.colors"), LAND_RGBA)
    return d.select(*RECORD_KEY, land.alias("land_pixels"),
                    (land * pixel_area).alias("land_squareMeters"))


def water_area(parsed: DataFrame, pixel_area: int = DEFAULT_PIXEL_AREA) -> DataFrame:
    d = _decoded(parsed)
    water = _pixels_of(F.col("h.colors"), WATER_RGBA)
    return d.select(*RECORD_KEY, water.alias("water_pixels"),
                    (water * pixel_area).alias("water_squareMeters"))


def cover_share(parsed: DataFrame) -> DataFrame:
    d = _decoded(parsed)
    m = measures(F.col("h"))
    return d.select(*RECORD_KEY, m[1], m[3])


def reject_reason(h: Column | None = None) -> Column:
    """First reason a parsed record cannot be measured, or NULL."""
    missing = (F.col("countryCode").isNull() | F.col("locationName").isNull()
               | F.col("date_text").isNull() | F.col("image_bytes").isNull())
    reason = (F.when(F.col("corrupt"), F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(F.col("date").isNull(), F.lit("bad_date")))
    if h is not None:
        reason = (reason.when(h["error"] == "bad_base64", F.lit("bad_base64"))
                  .when(h["error"].isNotNull(), F.lit("bad_image")))
    return reason


def analyze(records: DataFrame, pixel_area: int = DEFAULT_PIXEL_AREA) -> DataFrame:
    """Records with their decoded image and reject reason; works on a batch or a stream."""
    parsed = message_parse(spread(records))
    pre = reject_reason()
    decoded = parsed.withColumn(
        "h", F.when(pre.isNull(), _histogram_udf(F.col("image_bytes"))))
    return decoded.withColumn("reason", reject_reason(F.col("h")))


def observations(analyzed: DataFrame, pixel_area: int = DEFAULT_PIXEL_AREA) -> DataFrame:
    """One observation per measurable record; image fields dropped."""
    return analyzed.filter(F.col("reason").isNull()).select(
        *RECORD_KEY, "countryCode", "locationName",
        F.when(F.col("lon").isNotNull() | F.col("lat").isNotNull(),
               F.struct("lon", "lat")).alias("geoPosition"),
        "date", *measures(F.col("h"), pixel_area))


def rejects(analyzed: DataFrame) -> DataFrame:
    """The records that cannot be measured, with the reason and the value text."""
    return analyzed.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "reason", F.col("value_text").alias("value"))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mask_messages")


def message_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return message_parse(read_messages(spark, root)).drop("date_text", "value_text")


def color_histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return color_histogram(message_parse(read_messages(spark, root)))


def land_area_job(spark: SparkSession, root: str) -> DataFrame:
    return land_area(message_parse(read_messages(spark, root)))


def water_area_job(spark: SparkSession, root: str) -> DataFrame:
    return water_area(message_parse(read_messages(spark, root)))


def cover_share_job(spark: SparkSession, root: str) -> DataFrame:
    return cover_share(message_parse(read_messages(spark, root)))


def message_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return rejects(analyze(read_messages(spark, root)))


def analyzed_observations_job(spark: SparkSession, root: str) -> DataFrame:
    """The stream job's observations computed as one batch over the message table."""
    return observations(analyze(read_messages(spark, root)))
