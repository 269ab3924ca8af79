"""Raster operators on band blocks and chips.

Band rasters are stored as blocks: one row per (uuid, band, resolution,
block_x, block_y) with a row-major ``cell_values`` array and its
georeferencing. A chip is the raster of one request, on a grid of its own.

Every operator that moves cells between grids uses the same plan: describe
each target grid by its origin, cell size and shape, compute the keys of the
source blocks that hold its cell centres, equi-join on the blocks' places, cut
each joined block to the cells under the target, group these per target and
sample them at the target cell centres with a vectorised NumPy helper. Blocks are never exploded to one row per cell, a
target only ever receives the few blocks under it, and no step depends on the
block size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from littoral.functions import geo
from littoral.functions.lists import float_rows, list_column, pieces
from littoral.tables import read_table

BLOCK_KEY = ["uuid", "band", "resolution_m", "block_x", "block_y"]
GRID_KEY = ["uuid", "band", "resolution_m"]
# Where a block lies; block stores are bucketed by it, so joins on it leave the blocks where they are.
PLACE_KEY = ["uuid", "block_x", "block_y"]
CHIP_TYPE = "array<float>"


def dedupe_blocks(blocks: DataFrame) -> DataFrame:
    """One block per (uuid, band, resolution, block_x, block_y): the least block_id.

    Repeats are found on the key columns alone, so cells move only if the
    repeats are too many to send to all tasks.
    """
    repeats = (blocks.groupBy(*BLOCK_KEY).agg(F.collect_set("block_id").alias("ids"))
               .filter(F.size("ids") > 1)
               .select(F.explode(F.array_remove("ids", F.array_min("ids"))).alias("block_id")))
    return blocks.join(repeats, "block_id", "left_anti")


def band_grids(blocks: DataFrame) -> DataFrame:
    """Origin, cell size and block size of every (uuid, band, resolution) grid."""
    return blocks.groupBy(*GRID_KEY).agg(
        F.first("epsg").alias("epsg"),
        F.first("dx").alias("sdx"), F.first("dy").alias("sdy"),
        F.max("width").alias("bw"), F.max("height").alias("bh"),
        F.min(F.col("x0") - F.col("block_x") * F.col("width") * F.col("dx")).alias("ox"),
        F.max(F.col("y0") - F.col("block_y") * F.col("height") * F.col("dy")).alias("oy"))


def spread_out(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows by key over all shuffle partitions, which Spark then does not merge for being small."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


NO_CELL = np.iinfo(np.int32).min


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _window(cells: pa.Array, width: pa.Array, height: pa.Array, r0: pa.Array, r1: pa.Array,
            c0: pa.Array, c1: pa.Array) -> pa.Array:
    """Rows r0 to r1 and columns c0 to c1 of each block; all NULL for a block without cells."""
    out = []
    for block, w, h, top, bottom, left, right in zip(
            cells, *(c.to_pylist() for c in (width, height, r0, r1, c0, c1)), strict=True):
        grid = np.full(w * h, NO_CELL, np.int32) if block.values is None else pc.fill_null(block.values, NO_CELL).to_numpy()
        out.append(grid.reshape(h, w)[top:bottom + 1, left:right + 1].ravel())
    return list_column(out, pa.int32(), lambda flat: flat == NO_CELL)


def cut_blocks(targets: DataFrame, key: list[str], blocks: DataFrame) -> DataFrame:
    """The cells of stored blocks under each target grid: ``key`` and one ``part`` for each block.

    ``targets`` carries ``key``, uuid, band, resolution_m, the grid tx0, ty0, tdx,
    tdy, tw, th and the columns of ``band_grids``. Blocks are joined by place
    and then by band.
    """
    cx_first = F.col("tx0") + F.lit(0.5) * F.col("tdx")
    cx_last = F.col("tx0") + (F.col("tw") - F.lit(0.5)) * F.col("tdx")
    cy_first = F.col("ty0") + F.lit(0.5) * F.col("tdy")
    cy_last = F.col("ty0") + (F.col("th") - F.lit(0.5)) * F.col("tdy")
    bw_m = F.col("bw") * F.col("sdx")
    bh_m = -F.col("bh") * F.col("sdy")
    ends = [cx_first.alias("cx_first"), cx_last.alias("cx_last"), cy_first.alias("cy_first"), cy_last.alias("cy_last")]
    wanted = F.array(F.struct("band", "resolution_m")).alias("wanted")
    under = (targets.withColumn("block_x", F.explode(F.sequence(
                 F.floor((cx_first - F.col("ox")) / bw_m).cast("int"),
                 F.floor((cx_last - F.col("ox")) / bw_m).cast("int"))))
             .withColumn("block_y", F.explode(F.sequence(
                 F.floor((F.col("oy") - cy_first) / bh_m).cast("int"),
                 F.floor((F.col("oy") - cy_last) / bh_m).cast("int"))))
             .select(F.struct(*key).alias("key"), *PLACE_KEY, wanted, *ends))
    stored = blocks.select(*BLOCK_KEY, "x0", "y0", "dx", "dy", "width", "height", "cell_values")
    # Blocks and targets are few and small next to the cells that come of them, so Spark would put too many in one task.
    cut = (spread_out(under, PLACE_KEY).hint("merge").join(stored, PLACE_KEY)
           .filter(F.array_contains("wanted", F.struct("band", "resolution_m")))
           .withColumn("c0", F.greatest(F.lit(0), F.floor((F.col("cx_first") - F.col("x0")) / F.col("dx"))).cast("int"))
           .withColumn("c1", F.least(F.col("width") - 1,
                                     F.floor((F.col("cx_last") - F.col("x0")) / F.col("dx"))).cast("int"))
           .withColumn("r0", F.greatest(F.lit(0), F.floor((F.col("cy_first") - F.col("y0")) / F.col("dy"))).cast("int"))
           .withColumn("r1", F.least(F.col("height") - 1,
                                     F.floor((F.col("cy_last") - F.col("y0")) / F.col("dy"))).cast("int"))
           .filter("c0 <= c1 and r0 <= r1"))
    # No condition on the cells themselves: Spark would read them again wherever it prefilters the join.
    columns = F.col("c1") - F.col("c0") + 1
    part = F.struct(
        (F.col("x0") + F.col("c0") * F.col("dx")).alias("x0"), (F.col("y0") + F.col("r0") * F.col("dy")).alias("y0"),
        "dx", "dy", columns.alias("width"), (F.col("r1") - F.col("r0") + 1).alias("height"),
        _window("cell_values", "width", "height", "r0", "r1", "c0", "c1").alias("cells"))
    return cut.select("key.*", part.alias("part"))


TARGET_GRID = ["tx0", "ty0", "tdx", "tdy", "tw", "th"]


def parts_under(targets: DataFrame, key: list[str], blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """The ``parts`` of stored blocks under each target grid, none if no block lies there (see ``sample_onto``)."""
    t = targets.join(grids.drop("epsg"), GRID_KEY).filter((F.col("tw") > 0) & (F.col("th") > 0))
    whole = [*key, *TARGET_GRID]
    # Every target also comes once without a part, so that it has a row in any case.
    parts = cut_blocks(t, whole, blocks).unionByName(t.select(*whole), allowMissingColumns=True)
    return spread_out(parts, whole).groupBy(*whole).agg(F.collect_list("part").alias("parts"))


def sample_onto(targets: DataFrame, key: list[str], blocks: DataFrame,
                grids: DataFrame | None = None) -> DataFrame:
    """Cell values of stored blocks at the centres of each target grid's cells.

    ``targets`` carries ``key`` columns plus uuid, band, resolution_m and the
    grid tx0, ty0 (upper-left corner), tdx (> 0), tdy (< 0), tw, th. The result
    has one row per target key with ``cells``: row-major values of the source
    cell containing each target cell centre, NULL where no stored block holds
    it (a stored 0 stays 0), next to the key and grid columns. A target without
    a grid gives no row; one on a grid without a stored block below is all NULL.
    """
    grids = grids if grids is not None else band_grids(blocks)
    return parts_under(targets, key, blocks, grids).select(
        *key, *TARGET_GRID, _sampled("parts", *TARGET_GRID).alias("cells"))


def sample_cells(parts, tx0: float, ty0: float, tdx: float, tdy: float, tw: int, th: int) -> np.ndarray:
    """Row-major values of the cell holding each target cell centre; -1 outside all parts."""
    out = np.full((th, tw), -1, dtype=np.int32)
    cols = tx0 + (np.arange(tw) + 0.5) * tdx
    rows = ty0 + (np.arange(th) + 0.5) * tdy
    for part in parts:
        x0, y0, dx, dy, width, height = (part[c].as_py() for c in ("x0", "y0", "dx", "dy", "width", "height"))
        j = np.floor((cols - x0) / dx).astype(np.int64)
        i = np.floor((rows - y0) / dy).astype(np.int64)
        to_col, to_row = np.flatnonzero((j >= 0) & (j < width)), np.flatnonzero((i >= 0) & (i < height))
        cells = pc.fill_null(part["cells"].values, -1).to_numpy().reshape(height, width)
        out[np.ix_(to_row, to_col)] = cells[np.ix_(i[to_row], j[to_col])]
    return out.ravel()


def _stacks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple]:
    """The parts and the grid of each target, one by one."""
    for parts, *grid in batches:
        yield from zip((p.values for p in parts), *(c.to_pylist() for c in grid), strict=True)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _sampled(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for rows in pieces((sample_cells(*one) for one in _stacks(batches)), len):
        yield list_column(rows, pa.int32(), lambda cells: cells < 0)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _chip_values(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """As ``_sampled``, with no data (0) as NULL too."""
    for rows in pieces((sample_cells(*one).astype(np.float32) for one in _stacks(batches)), len):
        yield list_column(rows, pa.float32(), lambda cells: cells <= 0)


def utm_corners(box_cols: dict, epsg) -> F.Column:
    """The four corners of a lon/lat box in UTM metres."""
    corners = []
    for lon, lat in ((box_cols["xmin"], box_cols["ymin"]), (box_cols["xmin"], box_cols["ymax"]),
                     (box_cols["xmax"], box_cols["ymin"]), (box_cols["xmax"], box_cols["ymax"])):
        e, n = geo.utm_forward(lon, lat, epsg)
        corners.append(F.struct(e.alias("e"), n.alias("n")))
    return F.array(*corners)


def utm_hull(corners: F.Column) -> dict[str, F.Column]:
    """Axis-aligned hull of projected corners."""
    es, ns = corners["e"], corners["n"]
    return {"hx0": F.array_min(es), "hx1": F.array_max(es),
            "hy0": F.array_min(ns), "hy1": F.array_max(ns)}


def chip_targets(pairs: DataFrame, key: list[str], grids: DataFrame,
                 cell_m: float | None = None, margin: int = 0) -> DataFrame:
    """Chip grid of each (request, scene, band): cells whose centres lie in the box's UTM hull.

    ``pairs`` carries ``key``, scene_id, band, read_m and the lon/lat box. The
    band is read from its grid at read_m, or from its finest stored grid when
    none is stored at read_m; the chip lies on the lattice of that grid, or
    on a lattice of ``cell_m`` metres anchored at the same origin. ``margin``
    adds that many cells on each side.
    """
    stored = grids.groupBy("uuid", "band").agg(F.array_sort(F.collect_set("resolution_m")).alias("_res"))
    read = F.col("read_m").cast("int")
    t = (pairs.withColumn("uuid", F.col("scene_id")).join(stored, ["uuid", "band"])
         .withColumn("resolution_m", F.when(F.array_contains("_res", read), read)
                     .otherwise(F.col("_res")[0]))
         .drop("_res")
         .join(grids, GRID_KEY))
    # Projecting the boxes costs far more than moving these narrow rows.
    t = spread_out(t, key)
    box = {k: F.col(k) for k in ("xmin", "ymin", "xmax", "ymax")}
    t = t.withColumn("_corners", utm_corners(box, F.col("epsg")))
    h = utm_hull(F.col("_corners"))
    t = t.select("*", *[v.alias(k) for k, v in h.items()])
    h = {k: F.col(k) for k in h}
    step = F.col("sdx") if cell_m is None else F.lit(float(cell_m))
    c0 = F.ceil((h["hx0"] - F.col("ox")) / step - F.lit(0.5)) - margin
    c1 = F.floor((h["hx1"] - F.col("ox")) / step - F.lit(0.5)) + margin
    r0 = F.ceil((F.col("oy") - h["hy1"]) / step - F.lit(0.5)) - margin
    r1 = F.floor((F.col("oy") - h["hy0"]) / step - F.lit(0.5)) + margin
    return t.select(
        *key, *[c for c in GRID_KEY if c not in key], "epsg",
        (F.col("ox") + c0 * step).alias("tx0"), (F.col("oy") - r0 * step).alias("ty0"),
        step.alias("tdx"), (-step).alias("tdy"),
        (c1 - c0 + 1).cast("int").alias("tw"), (r1 - r0 + 1).cast("int").alias("th"))


CHIP_KEY = ["site_code", "date", "scene_id", "band"]


def raster_crop(pairs: DataFrame, blocks: DataFrame, cell_m: float | None = None,
                grids: DataFrame | None = None) -> DataFrame:
    """Chip of each (site_code, date, scene_id, band) pair with a box and read_m.

    Cells are NULL for no data (0) and outside the stored blocks, even if that
    is all of them. A pair whose scene has no block of the band at all gives no
    row. A ``pick_order`` column of the pairs is carried to the chips.
    """
    grids = grids if grids is not None else band_grids(blocks)
    key = CHIP_KEY + [c for c in ("pick_order",) if c in pairs.columns]
    targets = chip_targets(pairs, key, grids, cell_m)
    return parts_under(targets, key + ["epsg"], blocks, grids).select(
        *key, "epsg", F.col("tx0").alias("x0"), F.col("ty0").alias("y0"), F.col("tdx").alias("dx"),
        F.col("tw").alias("width"), F.col("th").alias("height"), _chip_values("parts", *TARGET_GRID).alias("values"))


def by_request(chips: DataFrame) -> DataFrame:
    """The chips of each request in one partition, over all shuffle partitions.

    Chips shrink so much by compression that Spark would otherwise put far too many in one task.
    """
    return spread_out(chips, ["site_code", "date"])


CHIP_GRID = ["epsg", "x0", "y0", "dx", "width", "height"]


def merged_cells(chips: list[tuple[dict, np.ndarray]], grid: dict) -> np.ndarray:
    """Row-major cells on ``grid`` of (grid, values) chips, later ones over earlier ones; NaN without a value.

    Chips on another grid of the projection give the cell that holds each cell centre.
    """
    if len(chips) == 1 and chips[0][0] == grid:
        return chips[0][1]
    out = np.full((grid["height"], grid["width"]), np.nan, np.float32)
    x = grid["x0"] + (np.arange(grid["width"]) + 0.5) * grid["dx"]
    y = grid["y0"] - (np.arange(grid["height"]) + 0.5) * grid["dx"]
    for own, values in chips:
        j, i = (np.floor(d / own["dx"]).astype(np.int64) for d in (x - own["x0"], own["y0"] - y))
        columns, rows = np.flatnonzero((j >= 0) & (j < own["width"])), np.flatnonzero((i >= 0) & (i < own["height"]))
        found, under = values.reshape(own["height"], own["width"])[np.ix_(i[rows], j[columns])], np.ix_(rows, columns)
        out[under] = np.where(np.isnan(found), out[under], found)
    return out.ravel()


def merge_chips(chips: DataFrame, key: list[str], order: str = "last", bands: tuple[str, ...] = (),
                combine: Callable[[list[np.ndarray]], np.ndarray] = itemgetter(0)) -> DataFrame:
    """One chip per ``key`` on the grid of its last pick, from the merged cells of each of ``bands``.

    ``combine`` makes one chip of several bands. Keys that lack a band or whose
    chips differ in projection are left out. Python gets the chips of one key at
    a time; batches of many would take far more memory than their cells.
    """
    if order not in ("last", "first"):
        raise ValueError(f"unknown mosaic order {order!r}")
    kept = [*key, *CHIP_GRID]

    def merge(table: pa.Table) -> pa.Table:
        grids, picks = table.select(CHIP_GRID).to_pylist(), table["pick_order"].to_pylist()
        values = [v for chunk in table["values"].chunks for v in float_rows(chunk)]
        ranked = sorted(range(len(grids)), key=lambda r: (picks[r], *grids[r].values()))
        names = table["band"].to_pylist() if bands else None
        stacks = [[r for r in ranked if names[r] == b] for b in bands] if bands else [ranked]
        if not all(stacks) or len({g["epsg"] for g in grids}) > 1:
            return table.select(kept).slice(0, 0).append_column("values", list_column([], pa.float32()))
        last = stacks[0][-1]
        merged = [merged_cells([(grids[r], values[r]) for r in (s if order == "last" else s[::-1])], grids[last]) for s in stacks]
        return table.select(kept).slice(last, 1).append_column("values", list_column([combine(merged)], pa.float32(), np.isnan))

    columns = list(dict.fromkeys([*kept, *(["band"] if bands else []), "pick_order", "values"]))
    schema = T.StructType([*(chips.schema[c] for c in kept), T.StructField("values", T.ArrayType(T.FloatType()))])
    return by_request(chips.select(*columns)).groupBy(*key).applyInArrow(merge, schema)


def raster_mosaic(chips: DataFrame, order: str = "last") -> DataFrame:
    """Merge a request's chips; per cell the valid value of the last (or first) pick wins.

    The result lies on the grid of the last pick. Requests whose chips differ in
    projection are left out.
    """
    return merge_chips(chips, ["site_code", "date"] + (["band"] if "band" in chips.columns else []), order)


def raster_resample(blocks: DataFrame, target_m: int) -> DataFrame:
    """Each block on a grid of ``target_m`` cells anchored at its origin (nearest cell)."""
    tw = F.floor(F.col("width") * F.col("dx") / F.lit(float(target_m))).cast("int")
    th = F.floor(F.col("height") * (-F.col("dy")) / F.lit(float(target_m))).cast("int")
    b = blocks.withColumn("tw", tw).withColumn("th", th)

    def cell(k):
        c = k % F.col("tw")
        r = F.floor(k / F.col("tw"))
        j = F.floor((c + F.lit(0.5)) * F.lit(float(target_m)) / F.col("dx"))
        i = F.floor((r + F.lit(0.5)) * F.lit(float(target_m)) / (-F.col("dy")))
        return F.try_element_at(F.col("cell_values"), (i * F.col("width") + j + 1).cast("int"))

    # The cells are computed before the grid columns are renamed, so every name
    # inside the lambda refers to the source block.
    b = b.withColumn("_values", F.transform(F.sequence(F.lit(0), F.col("tw") * F.col("th") - 1), cell))
    return b.select(
        "block_id", "uuid", "band", "x0", "y0", F.lit(float(target_m)).alias("dx"),
        F.col("tw").alias("width"), F.col("th").alias("height"), F.col("_values").alias("values"))


def band_align(blocks: DataFrame, bands: list[str]) -> DataFrame:
    """Two or three bands of equal resolution side by side per block.

    The first band gives the georeferencing; a block missing a band is left
    out, and blocks whose shapes differ get status 'shape_mismatch'.
    """
    if not 2 <= len(bands) <= 3:
        raise ValueError("band_align takes two or three bands")
    key = ["uuid", "block_x", "block_y", "resolution_m"]
    aggs = []
    for i, band in enumerate(bands, start=1):
        hit = F.col("band") == band
        aggs.append(F.min_by(F.when(hit, F.struct("epsg", "x0", "y0", "dx", "dy", "width",
                                                   "height", "cell_values")),
                             F.when(hit, F.col("block_id"))).alias(f"b{i}"))
    g = blocks.filter(F.col("band").isin(*bands)).groupBy(*key).agg(*aggs)
    for i in range(1, len(bands) + 1):
        g = g.filter(F.col(f"b{i}").isNotNull())
    shape = lambda i: F.struct(F.col(f"b{i}.width"), F.col(f"b{i}.height"))
    same = F.lit(True)
    for i in range(2, len(bands) + 1):
        same = same & (shape(i) == shape(1))
    out = [F.when(same, F.col(f"b{i}.cell_values")).alias(f"band{i}") for i in range(1, len(bands) + 1)]
    if len(bands) == 2:
        out.append(F.lit(None).cast("array<int>").alias("band3"))
    return g.select("uuid", "block_x", "block_y",
                    *[F.col(f"b1.{c}").alias(c) for c in ("epsg", "x0", "y0", "dx", "dy", "width",
                                                         "height")],
                    *out,
                    F.when(same, F.lit("ok")).otherwise(F.lit("shape_mismatch")).alias("status"))


def border_clean(tci: DataFrame, dark_max: int = 15) -> DataFrame:
    """Clear the near-black border of true-colour blocks.

    A cell is dark when every channel is at most ``dark_max``. Cells outside
    the span of columns, or of rows, that hold a non-dark cell become NULL.
    """
    w = F.col("width")
    n = w * F.col("height")
    lit_cells = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda i: (F.element_at("red", i + 1) > dark_max) | (F.element_at("green", i + 1) > dark_max)
        | (F.element_at("blue", i + 1) > dark_max))
    spans = tci.withColumn("_lit", lit_cells).select(
        "*",
        F.array_min(F.transform("_lit", lambda i: i % w)).alias("_c0"),
        F.array_max(F.transform("_lit", lambda i: i % w)).alias("_c1"),
        F.array_min(F.transform("_lit", lambda i: F.floor(i / w))).alias("_r0"),
        F.array_max(F.transform("_lit", lambda i: F.floor(i / w))).alias("_r1"))

    def keep(ch):
        return F.transform(F.col(ch), lambda v, i: F.when(
            (i % w >= F.col("_c0")) & (i % w <= F.col("_c1"))
            & (F.floor(i / w) >= F.col("_r0")) & (F.floor(i / w) <= F.col("_r1")), v))
    return spans.select("uuid", "block_x", "block_y", keep("red").alias("red"),
                        keep("green").alias("green"), keep("blue").alias("blue"))


def mercator_grid(resolution_m: float = 10.0) -> list[Column]:
    """Web Mercator grid over the lon/lat box of a row: mx0, my1 (upper-left corner), mcs (cell), mw, mh.

    A cell is ``resolution_m / cos(latitude)`` Mercator metres wide, so a site
    keeps one grid across scenes, bands and dates.
    """
    x0, x1 = geo.mercator_x(F.col("xmin")), geo.mercator_x(F.col("xmax"))
    y0, y1 = geo.mercator_y(F.col("ymin")), geo.mercator_y(F.col("ymax"))
    cell = F.lit(float(resolution_m)) / F.cos(F.radians((F.col("ymin") + F.col("ymax")) / 2))
    return [x0.alias("mx0"), y1.alias("my1"), cell.alias("mcs"),
            F.ceil((x1 - x0) / cell).cast("int").alias("mw"), F.ceil((y1 - y0) / cell).cast("int").alias("mh")]


MERCATOR_GRID = ["mx0", "my1", "mcs", "mw", "mh"]


class MercatorGrid:
    """Cell centres of a Web Mercator grid in the UTM zones of the parts sampled onto it."""

    def __init__(self, mx0: float, my1: float, cell: float, width: int, height: int):
        self.shape = height, width
        self.lon = geo.mercator_lon(mx0 + (np.arange(width) + 0.5) * cell, np)[None, :]
        self.lat = geo.mercator_lat(my1 - (np.arange(height) + 0.5) * cell, np)[:, None]
        self.centres: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def put(self, out: np.ndarray, part) -> None:
        """Write the values of a part, other than no data (0 or NULL), to the cells whose centres it holds."""
        epsg, x0, y0, dx, dy, width, height = (
            part[c].as_py() for c in ("epsg", "x0", "y0", "dx", "dy", "width", "height"))
        if epsg not in self.centres:
            self.centres[epsg] = geo.utm_forward(self.lon, self.lat, epsg, np)
        east, north = self.centres[epsg]
        j, i = np.floor((east - x0) / dx).astype(np.int64), np.floor((north - y0) / dy).astype(np.int64)
        inside = (j >= 0) & (j < width) & (i >= 0) & (i < height)
        found = pc.fill_null(part["cells"].values, 0).to_numpy()[i[inside] * width + j[inside]]
        out[inside] = np.where(found != 0, found, out[inside])


def fill_cells(parts, *grid) -> np.ndarray:
    """Row-major values of a Web Mercator grid, later parts over earlier ones; 0 without a value."""
    target = MercatorGrid(*grid)
    out = np.zeros(target.shape, dtype=np.float32)
    for one in parts:
        target.put(out, one)
    return out.ravel()


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _filled(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for rows in pieces((fill_cells(*one) for one in _stacks(batches)), len):
        yield list_column(rows, pa.float32(), lambda cells: cells == 0)


def raster_reproject(pairs: DataFrame, blocks: DataFrame, grids: DataFrame | None = None,
                     resolution_m: float = 10.0, order: str = "last") -> DataFrame:
    """One Web Mercator chip per (site_code, date, band), filled from scenes of any UTM zone.

    ``pairs`` holds the selected scenes as for ``raster_crop``, with pick_order.
    Each cell takes the stored cell containing its centre (nearest neighbour);
    of several scenes with a value there the last pick wins, or the first if
    ``order`` is 'first'. Cells without a value are NULL.
    """
    if order not in ("last", "first"):
        raise ValueError(f"unknown mosaic order {order!r}")
    grids = grids if grids is not None else band_grids(blocks)
    key = ["site_code", "date", "band"]
    whole = [*key, *MERCATOR_GRID]
    gridded = pairs.select("*", *mercator_grid(resolution_m)).filter("mw > 0 and mh > 0")
    targets = (chip_targets(gridded, [*whole, "pick_order", "scene_id"], grids, margin=2)
               .join(grids.drop("epsg"), GRID_KEY))
    parts = cut_blocks(targets, [*whole, "pick_order", "scene_id", "epsg"], blocks)
    placed = F.struct("pick_order", "scene_id", "epsg", "part.*")
    stacked = (spread_out(parts.select(*whole, placed.alias("part"))
                          .unionByName(targets.select(*whole), allowMissingColumns=True), whole)
               .groupBy(*whole).agg(F.collect_list("part").alias("parts")))
    later = F.when(F.lit(order == "last"), 1).otherwise(-1)
    ranked = F.array_sort("parts", lambda a, b: later * F.signum(a["pick_order"] - b["pick_order"]).cast("int"))
    return stacked.select(
        *key, F.lit(3857).alias("epsg"), F.col("mx0").alias("x0"), F.col("my1").alias("y0"), F.col("mcs").alias("dx"),
        F.col("mw").alias("width"), F.col("mh").alias("height"), _filled(ranked, *MERCATOR_GRID).alias("values"))


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "band_blocks")


def raster_resample_job(spark: SparkSession, root: str) -> DataFrame:
    return raster_resample(dedupe_blocks(read_blocks(spark, root)), 10)


def band_align_job(spark: SparkSession, root: str) -> DataFrame:
    return band_align(read_blocks(spark, root), ["B03", "B08", "B04"])
