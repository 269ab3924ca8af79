"""Cloud-free pictures: the median water index of each site and year, cell by cell.

Every scene of a year adds its clear cells, so cloudy scenes help as well and
no single clear day is needed. Scenes are found through the blocks stored near
a site, and all of them are read on the site's Web Mercator grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from littoral.functions.dates import utc_date
from littoral.operators.indices import DEFAULT_NIR, VISIBLE_CLASSES, index_bands
from littoral.operators.raster import (GRID_KEY, MERCATOR_GRID, MercatorGrid, band_grids, chip_targets, cut_blocks,
                                       mercator_grid, utm_corners, utm_hull)
from littoral.operators.sites import search_area, site_rows
from littoral.sources.blocks import all_blocks
from littoral.sources.catalog import catalog_scan
from littoral.tables import read_table

WATER_BANDS = index_bands("NDWI_MacFeeters", DEFAULT_NIR)
BAND_METRES = {**dict.fromkeys(WATER_BANDS, 10), "SCL": 20}
BOX = ["xmin", "ymin", "xmax", "ymax"]
SITE_KEY = ["site_code", "lon", "lat"]

# Edge of the squares through which sites and blocks find each other.
SQUARE_M = 5_000
# Rows of a picture whose median is taken together, so a task never holds all pictures of a site whole.
STRIP_ROWS = 32


def scenes_near(boxes: DataFrame, blocks: DataFrame) -> DataFrame:
    """(box, scene_id) pairs for every scene with a stored block under the lon/lat box.

    Only the positions of blocks are read. Both sides are spread over the squares
    of their UTM zone; a box looks into its own zone and the one on either side.
    """
    def squares(lo, hi):
        return F.sequence(F.floor(lo / SQUARE_M), F.floor(hi / SQUARE_M))

    zone = F.floor((F.col("xmin") + 180) / 6).cast("int") + 32601
    near = boxes.withColumn("epsg", F.explode(F.array(zone - 1, zone, zone + 1))).filter("epsg between 32601 and 32660")
    near = near.select("*", *[v.alias(k) for k, v in utm_hull(utm_corners({k: F.col(k) for k in BOX}, F.col("epsg"))).items()])
    near = (near.withColumn("sx", F.explode(squares(F.col("hx0"), F.col("hx1"))))
            .withColumn("sy", F.explode(squares(F.col("hy0"), F.col("hy1")))))
    right, low = F.col("x0") + F.col("width") * F.col("dx"), F.col("y0") + F.col("height") * F.col("dy")
    held = (blocks.select("uuid", "epsg", "x0", right.alias("x1"), low.alias("y1"), "y0").distinct()
            .withColumn("sx", F.explode(squares(F.col("x0"), F.col("x1"))))
            .withColumn("sy", F.explode(squares(F.col("y1"), F.col("y0")))))
    return (near.join(held, ["epsg", "sx", "sy"])
            .filter("x0 <= hx1 and hx0 <= x1 and y1 <= hy1 and hy0 <= y0")
            .select(*boxes.columns, F.col("uuid").alias("scene_id")).distinct())


def clear_index(parts: pa.Array, grid: MercatorGrid) -> np.ndarray:
    """McFeeters index of one scene where its classification shows visible land or water; NaN elsewhere."""
    bands = {band: np.zeros(grid.shape) for band in BAND_METRES}
    for part in parts:
        grid.put(bands[part["band"].as_py()], part)
    green, nir = (bands[band] for band in WATER_BANDS)
    total = green + nir
    seen = np.isin(bands["SCL"], VISIBLE_CLASSES) & (green != 0) & (nir != 0) & (total != 0)
    return np.where(seen, (green - nir) / np.where(seen, total, 1), np.nan).astype(np.float32).ravel()


def _float_lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrow lists of floats; NaN becomes NULL."""
    flat = np.concatenate([np.zeros(0, np.float32), *rows])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                    pa.array(flat, pa.float32(), mask=np.isnan(flat)))


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _clear_index(parts: pa.Array, mx0: pa.Array, my1: pa.Array, mcs: pa.Array, mw: pa.Array, mh: pa.Array) -> pa.Array:
    grids = zip(*(c.to_pylist() for c in (mx0, my1, mcs, mw, mh)), strict=True)
    return _float_lists([clear_index(p.values, MercatorGrid(*g)) for p, g in zip(parts, grids, strict=True)])


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _median(pictures: pa.Array) -> pa.Array:
    """Median of each cell over the pictures that have it; the mean of the middle two."""
    rows = []
    for stack in pictures:
        cells = stack.values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(stack.values), -1)
        cells.sort(axis=0)  # NaN last
        n = np.count_nonzero(~np.isnan(cells), axis=0)
        column = np.arange(cells.shape[1])
        middle = (cells[np.maximum(n - 1, 0) // 2, column] + cells[np.minimum(n // 2, len(cells) - 1), column]) / 2
        rows.append(np.where(n > 0, middle, np.nan).astype(np.float32))
    return _float_lists(rows)


def clear_composite(boxes: DataFrame, scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Median picture of each site and calendar year (UTC) of sensing in which some cell was seen clearly.

    ``boxes`` holds site_code, lon, lat and the search box, ``scenes`` scene_id and
    sensing_ts of the scenes to use. ``scenes`` of the result is the number of
    scenes with a clear cell, ``clear_share`` the share of cells with a value.
    """
    blocks = blocks.filter(F.col("band").isin(*BAND_METRES))
    grids = band_grids(blocks)
    metres = F.create_map(*[F.lit(v) for pair in BAND_METRES.items() for v in pair])
    pairs = (scenes_near(boxes, blocks).join(scenes.select("scene_id", "sensing_ts"), "scene_id")
             .withColumn("year", F.year(utc_date(F.col("sensing_ts")))).drop("sensing_ts")
             .withColumn("band", F.explode(F.array(*[F.lit(b) for b in BAND_METRES])))
             .withColumn("read_m", metres[F.col("band")])
             .select("*", *mercator_grid()).filter("mw > 0 and mh > 0"))
    site = [*SITE_KEY, "year", *MERCATOR_GRID]
    targets = chip_targets(pairs, [*site, "scene_id", "band"], grids, margin=2).join(grids.drop("epsg"), GRID_KEY)
    parts = cut_blocks(targets, [*site, "scene_id", "band", "epsg"], blocks)
    # Marked so, the function runs once and not again for the filter on its result.
    clear_cells = _clear_index.asNondeterministic()("parts", *MERCATOR_GRID)
    seen = (parts.groupBy(*site, "scene_id").agg(F.collect_list(F.struct("band", "epsg", "part.*")).alias("parts"))
            .select(*site, clear_cells.alias("cells"))
            .filter(F.exists("cells", lambda v: v.isNotNull())))
    strip_cells = F.col("mw") * STRIP_ROWS
    strips = (seen.withColumn("strip", F.explode(F.sequence(F.lit(0), F.floor((F.col("mh") - 1) / STRIP_ROWS).cast("int"))))
              .withColumn("cells", F.slice("cells", F.col("strip") * strip_cells + 1, strip_cells))
              .groupBy(*site, "strip").agg(F.collect_list("cells").alias("pictures"), F.count(F.lit(1)).alias("scenes"))
              .select(*site, "scenes", F.struct("strip", _median("pictures").alias("cells")).alias("strip")))
    whole = strips.groupBy(*site, "scenes").agg(F.array_sort(F.collect_list("strip")).alias("strips"))
    values = F.flatten(F.col("strips")["cells"])
    clear = F.size(F.filter(values, lambda v: v.isNotNull()))
    return whole.select(*SITE_KEY, "year", F.col("mw").alias("width"), F.col("mh").alias("height"), values.alias("values"),
                        "scenes", (clear / F.size(values)).alias("clear_share"))


def clear_composite_job(spark: SparkSession, root: str) -> DataFrame:
    """Pictures of all sites, those beside a zone border included, from all level 2A scenes with blocks."""
    sites = site_rows(spark, root).unionByName(site_rows(spark, root, table="border_sites"))
    catalog = read_table(spark, root, "scene_catalog").unionByName(read_table(spark, root, "border_scenes"))
    return clear_composite(search_area(sites).select(*SITE_KEY, *BOX).distinct(),
                           catalog_scan(catalog).filter("level = '2A'"), all_blocks(spark, root))
