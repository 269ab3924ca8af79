"""Spectral indices, the water mask and the visible-land share, in array form.

Indices are computed in double on raw band values and stored as float; a cell
is NULL where an input is no data (0 or NULL) or the denominator is 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.operators.raster import band_grids, dedupe_blocks, read_blocks, sample_onto

DEFAULT_NIR = "B08"

# Bands of each index, in formula order; NIR stands for the near-infrared band.
INDEX_BANDS = {
    "NDVI": ("NIR", "B04"),
    "NDWI": ("NIR", "B11"),
    "NDWI_MacFeeters": ("B03", "NIR"),
    "NDMI": ("B03", "B10"),
    "EVI": ("NIR", "B04", "B02"),
}

# Scene classification classes counted as visible land; class 10 is thin cirrus.
VISIBLE_CLASSES = (4, 5, 6, 11)
CIRRUS_CLASS = 10


def index_bands(name: str, nir: str = DEFAULT_NIR) -> tuple[str, ...]:
    if name not in INDEX_BANDS:
        raise ValueError(f"unknown index {name!r}")
    return tuple(nir if b == "NIR" else b for b in INDEX_BANDS[name])


def _valid(x: Column) -> Column:
    return x.isNotNull() & (x != 0)


def normalized_difference(a: Column, b: Column) -> Column:
    """Cell-wise (a - b) / (a + b) of two equal-length arrays, as float."""
    def f(x, y):
        xd, yd = x.cast("double"), y.cast("double")
        return F.when(_valid(x) & _valid(y) & (xd + yd != 0),
                      ((xd - yd) / (xd + yd)).cast("float"))
    return F.zip_with(a, b, f)


def enhanced_vegetation(nir: Column, red: Column, blue: Column) -> Column:
    """Cell-wise 2.5 (N - R) / (N + 6 R - 7.5 B + 1), as float."""
    z = F.arrays_zip(nir.alias("n"), red.alias("r"), blue.alias("b"))

    def f(c):
        n, r, b = c["n"].cast("double"), c["r"].cast("double"), c["b"].cast("double")
        den = n + F.lit(6.0) * r - F.lit(7.5) * b + F.lit(1.0)
        return F.when(_valid(c["n"]) & _valid(c["r"]) & _valid(c["b"]) & (den != 0),
                      (F.lit(2.5) * (n - r) / den).cast("float"))
    return F.transform(z, f)


def index_expr(name: str, arrays: list[Column]) -> Column:
    if name == "EVI":
        return enhanced_vegetation(*arrays)
    return normalized_difference(*arrays)


def index_cells(name: str, bands: list[np.ndarray]) -> np.ndarray:
    """The index of one chip from its bands' cells, NaN for no data; the same values as ``index_expr``."""
    known = np.all([b != 0 for b in bands], axis=0)
    a, b, *more = (band.astype(np.float64) for band in bands)
    if name == "EVI":
        above, below = 2.5 * (a - b), a + 6.0 * b - 7.5 * more[0] + 1.0
    else:
        above, below = a - b, a + b
    known &= below != 0
    return np.where(known, above / np.where(known, below, 1), np.nan).astype(np.float32)


def pivot_blocks(blocks: DataFrame, bands: tuple[str, ...], resolution_m: int = 10) -> DataFrame:
    """Blocks of one resolution holding every listed band, one column per band."""
    key = ["uuid", "block_x", "block_y"]
    aggs = []
    for band in dict.fromkeys(bands):
        hit = F.col("band") == band
        aggs.append(F.min_by(F.when(hit, F.col("cell_values")), F.when(hit, F.col("block_id")))
                    .alias(band))
    g = (blocks.filter(F.col("band").isin(*bands) & (F.col("resolution_m") == resolution_m))
         .groupBy(*key).agg(*aggs))
    for band in bands:
        g = g.filter(F.col(band).isNotNull())
    return g


def block_index(blocks: DataFrame, name: str, nir: str = DEFAULT_NIR) -> DataFrame:
    """Index per 10 m block whose bands are all stored at 10 m."""
    bands = index_bands(name, nir)
    p = pivot_blocks(blocks, bands)
    return p.select("uuid", "block_x", "block_y",
                    index_expr(name, [F.col(b) for b in bands]).alias("index_values"))


def block_index_resampled(blocks: DataFrame, band_a: str, band_b: str,
                          band_b_m: int | None = None) -> DataFrame:
    """(a - b) / (a + b) per 10 m block of band_a, band_b taken from the coarser grid.

    Each 10 m cell takes the band_b cell containing its centre; blocks with a
    cell centre outside every stored band_b block are left out.
    """
    a = dedupe_blocks(blocks.filter((F.col("band") == band_a) & (F.col("resolution_m") == 10)))
    src = blocks.filter(F.col("band") == band_b)
    grids = band_grids(src)
    if band_b_m is None:
        res = grids.groupBy("uuid").agg(F.min("resolution_m").alias("resolution_m"))
    else:
        res = grids.select("uuid", "resolution_m").distinct().filter(
            F.col("resolution_m") == band_b_m)
    targets = (a.drop("resolution_m").join(res, "uuid")
               .select("uuid", "block_x", "block_y", F.lit(band_b).alias("band"), "resolution_m",
                       F.col("x0").alias("tx0"), F.col("y0").alias("ty0"),
                       F.col("dx").alias("tdx"), F.col("dy").alias("tdy"),
                       F.col("width").alias("tw"), F.col("height").alias("th")))
    key = ["uuid", "block_x", "block_y"]
    sampled = sample_onto(targets.withColumnRenamed("block_x", "t_bx").withColumnRenamed("block_y", "t_by"),
                          ["uuid", "t_bx", "t_by"], dedupe_blocks(src), grids)
    sampled = sampled.withColumnRenamed("t_bx", "block_x").withColumnRenamed("t_by", "block_y")
    full = sampled.filter(F.forall("cells", lambda v: v.isNotNull()))
    return (a.select(*key, F.col("cell_values").alias("a_values")).join(full, key)
            .select(*key, normalized_difference(F.col("a_values"), F.col("cells"))
                    .alias("index_values")))


def water_mask(chips: DataFrame, mode: str = "relative", values: str = "values") -> DataFrame:
    """1 for water, 0 for land, NULL for no data, per chip cell.

    ``relative``: water when the cell lies in the top two fifths of the chip's
    own value range (5 (v - lo) / (hi - lo) >= 3); a constant chip is all land.
    ``absolute``: water when v > 0.6.
    """
    if mode not in ("relative", "absolute"):
        raise ValueError(f"unknown mask mode {mode!r}")
    v = F.col(values)
    if mode == "absolute":
        return chips.withColumn("mask", F.transform(
            v, lambda x: F.when(x.isNotNull(), F.when(x > 0.6, 1).otherwise(0))))
    ranged = chips.withColumn("_lo", F.array_min(v).cast("double")).withColumn(
        "_hi", F.array_max(v).cast("double"))

    def cls(x):
        xd = x.cast("double")
        water = F.lit(5.0) * ((xd - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) >= 3
        return F.when(x.isNotNull(),
                      F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
                      .when(water, F.lit(1)).otherwise(F.lit(0)))
    return ranged.withColumn("mask", F.transform(v, cls)).drop("_lo", "_hi")


def visible_ratio_expr(scl: Column, cirrus: bool = False) -> Column:
    classes = VISIBLE_CLASSES + ((CIRRUS_CLASS,) if cirrus else ())
    hits = F.size(F.filter(scl, lambda v: v.isNotNull() & v.cast("int").isin(*classes)))
    return F.try_divide(hits.cast("double"), F.size(scl).cast("double"))


def index_ndvi_job(spark: SparkSession, root: str) -> DataFrame:
    return block_index(read_blocks(spark, root), "NDVI")


def index_ndwi_mcfeeters_job(spark: SparkSession, root: str) -> DataFrame:
    return block_index(read_blocks(spark, root), "NDWI_MacFeeters")


def index_evi_job(spark: SparkSession, root: str) -> DataFrame:
    return block_index(read_blocks(spark, root), "EVI")


def index_ndwi_job(spark: SparkSession, root: str) -> DataFrame:
    return block_index_resampled(read_blocks(spark, root), DEFAULT_NIR, "B11")


def index_ndmi_job(spark: SparkSession, root: str) -> DataFrame:
    return block_index_resampled(read_blocks(spark, root), "B03", "B10")
