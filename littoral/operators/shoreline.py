"""Shorelines of sites by year, from the masks of all their dates.

Each mask votes on each of its cells: water, land or unknown. Votes are counted
in strips of rows and then joined, so no task holds all masks of a site's year.
Masks of a site share their upper-left corner but may differ in size; cells are
matched by column and row from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from littoral.functions.lists import list_column, pieces
from littoral.functions.png import PngError, decode_many
from littoral.operators.messages import (DEFAULT_PIXEL_AREA, IMAGES_AT_ONCE, LAND_RGBA, RECORD_KEY, WATER_RGBA,
                                         image_bytes_of, message_parse, read_messages, reject_reason, spread)

SITE_KEY = ["countryCode", "locationName"]
LAND, WATER, UNKNOWN = 0, 1, 2
STRIP_ROWS = 32
# Half the width and height in degrees of the box that a mask covers.
HALF_LON, HALF_LAT = 0.02, 0.01
# How far a forecast share must lie above one half to count as water.
SHARE_MARGIN = 1e-9

_CELLS = T.ArrayType(T.IntegerType())


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_MASK_TYPE = _struct(width=T.IntegerType(), height=T.IntegerType(), strips=T.ArrayType(T.BinaryType()))
_VOTE_TYPE = _struct(width=T.IntegerType(), water=_CELLS, known=_CELLS)
_MOVED_TYPE = _struct(compared=T.LongType(), flooded=T.LongType(), emerged=T.LongType())
_FORECAST_TYPE = _struct(cells=_CELLS, lost=T.LongType(), gained=T.LongType())
_LINES_TYPE = T.ArrayType(_struct(x1=T.IntegerType(), y1=T.IntegerType(), x2=T.IntegerType(), y2=T.IntegerType(),
                                  water_side=T.StringType()))


def mask_cells(rgba: np.ndarray) -> np.ndarray:
    """WATER, LAND or UNKNOWN for each pixel."""
    out = np.full(rgba.shape[:2], UNKNOWN, dtype=np.uint8)
    for colour, kind in ((LAND_RGBA, LAND), (WATER_RGBA, WATER)):
        out[(rgba == np.array(colour, dtype=np.uint8)).all(axis=2)] = kind
    return out


@F.arrow_udf(_MASK_TYPE)
def _mask_strips(images: pa.Array) -> pa.Array:
    """Size and compressed strips of each base64 PNG; NULL if it cannot be decoded."""
    out = []
    for at in range(0, len(images), IMAGES_AT_ONCE):
        blobs = [image_bytes_of(text) for text in images.slice(at, IMAGES_AT_ONCE).to_pylist()]
        for rgba in decode_many([b if isinstance(b, bytes) else None for b in blobs]):
            if rgba is None or isinstance(rgba, PngError):
                out.append(None)
                continue
            cells = mask_cells(rgba)
            out.append({"width": cells.shape[1], "height": cells.shape[0],
                        "strips": [zlib.compress(cells[r:r + STRIP_ROWS].tobytes(), 1)
                                   for r in range(0, len(cells), STRIP_ROWS)]})
    return pa.array(out, pa.struct([("width", pa.int32()), ("height", pa.int32()), ("strips", pa.list_(pa.binary()))]))


def dated_masks(records: DataFrame) -> DataFrame:
    """One decoded mask per site and date: that of the first measurable record by (partition, offset)."""
    parsed = message_parse(spread(records)).filter(reject_reason().isNull())
    # Marked so, the function runs once and not again for the filter on its result.
    decoded = _mask_strips.asNondeterministic()("image_bytes")
    masks = parsed.withColumn("mask", decoded).filter(F.col("mask").isNotNull())
    position = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.struct("lon", "lat"))
    return (masks.groupBy(*SITE_KEY, "date")
            .agg(F.min_by(F.struct("mask.*", position.alias("position")), F.struct(*RECORD_KEY)).alias("m"))
            .select(*SITE_KEY, "date", "m.*"))


def count_votes(stack: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Masks with water and masks with a known value in each cell of a strip, as wide as its widest mask."""
    cells = [np.frombuffer(zlib.decompress(s["cells"].as_py()), np.uint8).reshape(-1, s["width"].as_py()) for s in stack]
    water = np.zeros((max(map(len, cells)), max(c.shape[1] for c in cells)), dtype=np.int32)
    known = np.zeros_like(water)
    for mask in cells:
        water[:mask.shape[0], :mask.shape[1]] += mask == WATER
        known[:mask.shape[0], :mask.shape[1]] += mask != UNKNOWN
    return water, known


@F.arrow_udf(_VOTE_TYPE)
def _votes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    counted = (count_votes(stack.values) for strips in batches for stack in strips)
    for rows in pieces(counted, lambda votes: 2 * votes[0].size):
        yield pa.StructArray.from_arrays(
            [pa.array([water.shape[1] for water, _ in rows], pa.int32()),
             *(list_column([grid.ravel() for grid in grids], pa.int32()) for grids in zip(*rows, strict=True))],
            ["width", "water", "known"])


def yearly_votes(masks: DataFrame) -> DataFrame:
    """Votes of each site, calendar year and strip.

    The first strip, which every mask has, also tells the number of masks, their
    greatest width and height and the least position of the year.
    """
    pieces = masks.withColumn("year", F.year("date")).select(
        *SITE_KEY, "year", "width", "height", "position", F.posexplode("strips").alias("strip", "cells"))
    return (pieces.groupBy(*SITE_KEY, "year", "strip")
            .agg(F.count(F.lit(1)).alias("masks"), F.max("width").alias("width"), F.max("height").alias("height"),
                 F.min("position").alias("position"), F.collect_list(F.struct("width", "cells")).alias("pieces"))
            .select(*SITE_KEY, "year", "strip", "masks", "width", "height", "position", _votes("pieces").alias("votes")))


def joined_votes(strips: pa.Array, width: int, height: int) -> tuple[np.ndarray, np.ndarray]:
    """Water and known votes of all strips on one grid."""
    water, known = np.zeros((2, height, width), dtype=np.int64)
    for one in strips:
        votes, top = one["votes"], one["strip"].as_py() * STRIP_ROWS
        for name, grid in (("water", water), ("known", known)):
            part = votes[name].values.to_numpy().reshape(-1, votes["width"].as_py())
            grid[top:top + part.shape[0], :part.shape[1]] = part
    return water, known


def median_cells(water: np.ndarray, known: np.ndarray) -> np.ndarray:
    """WATER where more than half of the known votes are water, LAND for the rest, UNKNOWN without a vote."""
    return np.where(known == 0, UNKNOWN, np.where(2 * water > known, WATER, LAND)).astype(np.int32)


def _cell_lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrow lists of cells; UNKNOWN becomes NULL."""
    flat = np.concatenate([np.zeros(0, np.int32), *(r.ravel() for r in rows)])
    ends = np.cumsum([0, *(r.size for r in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32(), mask=flat == UNKNOWN))


def _grid(cells: pa.Scalar, width: int) -> np.ndarray:
    """Rows and columns of a list of cells; NULL becomes UNKNOWN."""
    return cells.values.fill_null(UNKNOWN).to_numpy().reshape(-1, width)


def _rows(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[tuple]:
    return (row for columns in batches for row in zip(*columns, strict=True))


@F.arrow_udf(_CELLS)
def _median(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    medians = (median_cells(*joined_votes(s.values, w.as_py(), h.as_py())) for s, w, h in _rows(batches))
    for rows in pieces(medians, np.size):
        yield _cell_lists(rows)


def shoreline_median(votes: DataFrame) -> DataFrame:
    """Median mask of each site and year: 1 for water, 0 for land (also at a tie), NULL where nothing is known.

    ``position`` is the least (lon, lat) among the year's masks, NULL if none has one.
    """
    frames = (votes.groupBy(*SITE_KEY, "year")
              .agg(F.max("masks").alias("masks"), F.max("width").alias("width"), F.max("height").alias("height"),
                   F.min("position").alias("position"), F.collect_list(F.struct("strip", "votes")).alias("strips"))
              .withColumn("median", _median("strips", "width", "height")))
    return frames.select(*SITE_KEY, "year", "masks", "width", "height", "median",
                         F.size(F.filter("median", lambda v: v == WATER)).cast("bigint").alias("water_cells"),
                         F.size(F.filter("median", lambda v: v == LAND)).cast("bigint").alias("land_cells"), "position")


@F.arrow_udf(_MOVED_TYPE)
def _moved(before: pa.Array, before_width: pa.Array, after: pa.Array, after_width: pa.Array) -> pa.Array:
    out = []
    for a, a_width, b, b_width in zip(before, before_width, after, after_width, strict=True):
        a, b = _grid(a, a_width.as_py()), _grid(b, b_width.as_py())
        rows, columns = np.minimum(a.shape, b.shape)
        a, b = a[:rows, :columns], b[:rows, :columns]
        out.append({"compared": np.count_nonzero((a != UNKNOWN) & (b != UNKNOWN)),
                    "flooded": np.count_nonzero((a == LAND) & (b == WATER)),
                    "emerged": np.count_nonzero((a == WATER) & (b == LAND))})
    return pa.array(out, pa.struct([(name, pa.int64()) for name in ("compared", "flooded", "emerged")]))


def shoreline_change(medians: DataFrame, pixel_area: int = DEFAULT_PIXEL_AREA) -> DataFrame:
    """Area flooded and emerged at each site since its latest earlier year with masks.

    Only cells that both medians know are compared. ``net_share`` is the share of
    them that was flooded less the share that emerged, NULL if none is compared.
    """
    site = Window.partitionBy(*SITE_KEY).orderBy("year")
    pairs = medians.select(*SITE_KEY, "year", "width", "median", *[
        F.lag(c).over(site).alias(f"prev_{c}") for c in ("year", "width", "median")]).filter("prev_year is not null")
    moved = pairs.withColumn("m", _moved("prev_median", "prev_width", "median", "width"))
    return moved.select(
        *SITE_KEY, "year", "prev_year", F.col("m.compared").alias("compared_cells"),
        (F.col("m.flooded") * pixel_area).alias("flooded_squareMeters"),
        (F.col("m.emerged") * pixel_area).alias("emerged_squareMeters"),
        F.try_divide((F.col("m.flooded") - F.col("m.emerged")).cast("double"), F.col("m.compared")).alias("net_share"))


def forecast_cells(years: dict[int, tuple[np.ndarray, np.ndarray]], year: int) -> np.ndarray:
    """Cells at ``year`` by the least-squares line through their yearly shares of water votes."""
    shape = next(iter(years.values()))[0].shape
    n, st, ss, stt, sts = np.zeros((5, *shape))
    for y, (water, known) in years.items():
        seen, t = known > 0, float(y - year)
        share = np.where(seen, water / np.maximum(known, 1), 0)
        n += seen
        st += seen * t
        stt += seen * t * t
        ss += share
        sts += share * t
    spread_t = n * stt - st * st
    # Years count from the forecast's, so the line's value there is its intercept.
    value = np.where(n > 1, (stt * ss - st * sts) / np.where(n > 1, spread_t, 1), 0)
    return np.where(n < 2, UNKNOWN, np.where(value > 0.5 + SHARE_MARGIN, WATER, LAND)).astype(np.int32)


def site_forecast(strips: pa.Array, width: int, height: int, ahead: int) -> tuple[np.ndarray, int, int]:
    """Cells of a site ``ahead`` years after its latest, with the numbers of those lost and gained until then."""
    numbers = strips.field("year").to_numpy()
    years = {int(y): joined_votes(strips.filter(pa.array(numbers == y)), width, height) for y in np.unique(numbers)}
    latest = max(years)
    now, then = median_cells(*years[latest]), forecast_cells(years, latest + ahead)
    return then, np.count_nonzero((now == LAND) & (then == WATER)), np.count_nonzero((now == WATER) & (then == LAND))


@F.arrow_udf(_FORECAST_TYPE)
def _forecast(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    forecasts = (site_forecast(s.values, *(c.as_py() for c in rest)) for s, *rest in _rows(batches))
    for rows in pieces(forecasts, lambda row: row[0].size):
        cells, lost, gained = zip(*rows, strict=True)
        yield pa.StructArray.from_arrays([_cell_lists(cells), pa.array(lost, pa.int64()), pa.array(gained, pa.int64())],
                                         ["cells", "lost", "gained"])


def shoreline_forecast(votes: DataFrame, ahead: int = 1, pixel_area: int = DEFAULT_PIXEL_AREA) -> DataFrame:
    """Expected mask of each site ``ahead`` years after its latest, with the land to be lost and gained until then.

    Sites need masks in two calendar years, and a cell known votes in two.
    """
    sites = (votes.groupBy(*SITE_KEY)
             .agg(F.max("year").alias("latest"), F.min("year").alias("first"), F.max("width").alias("width"),
                  F.max("height").alias("height"), F.collect_list(F.struct("year", "strip", "votes")).alias("strips"))
             .filter("first < latest")
             .withColumn("f", _forecast("strips", "width", "height", F.lit(ahead))))
    return sites.select(*SITE_KEY, (F.col("latest") + ahead).alias("year"), "width", "height",
                        F.col("f.cells").alias("forecast"), (F.col("f.lost") * pixel_area).alias("lost_squareMeters"),
                        (F.col("f.gained") * pixel_area).alias("gained_squareMeters"))


def straight_runs(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Runs of shoreline between cells and the cells after them, down each column of edges.

    Each is (column, first row, row after the last, whether the water lies before it).
    """
    side = np.where((before == WATER) & (after == LAND), 1, np.where((before == LAND) & (after == WATER), -1, 0))
    # An edge of no kind above and below each column ends its runs.
    padded = np.pad(side, ((1, 1), (0, 0))).T
    column, turn = np.nonzero(np.diff(padded, axis=1))
    starts = padded[column, turn + 1] != 0
    ends = padded[column, turn] != 0
    return np.stack([column[starts], turn[starts], turn[ends], padded[column[starts], turn[starts] + 1] == 1], axis=1)


def shore_lines(grid: np.ndarray) -> list[np.ndarray]:
    """x1, y1, x2, y2 and the water's side of each straight piece of a shoreline."""
    across, top, bottom, left = straight_runs(grid[:, :-1], grid[:, 1:]).T
    down, start, end, above = straight_runs(grid[:-1].T, grid[1:].T).T
    ends = [(across + 1, start), (top, down + 1), (across + 1, end), (bottom, down + 1)]
    return [*map(np.concatenate, ends), np.concatenate([np.where(left, "left", "right"), np.where(above, "above", "below")])]


@F.arrow_udf(_LINES_TYPE)
def _lines(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    found = (shore_lines(_grid(cells, w.as_py())) for cells, w in _rows(batches))
    for rows in pieces(found, lambda lines: 5 * len(lines[0])):
        *ends, sides = (np.concatenate(c) for c in zip(*rows, strict=True))
        lines = pa.StructArray.from_arrays([*(pa.array(c, pa.int32()) for c in ends), pa.array(sides, pa.string())],
                                           ["x1", "y1", "x2", "y2", "water_side"])
        yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(r[0]) for r in rows)]), pa.int32()), lines)


def shoreline_lines(medians: DataFrame) -> DataFrame:
    """Straight pieces of each yearly shoreline, in cells and in degrees.

    A piece runs between water and land cells as long as the water stays on one
    side. Without a position of the site, its degrees are NULL.
    """
    lines = medians.select(*SITE_KEY, "year", "width", "height", "position",
                           F.explode(_lines("median", "width")).alias("l"))

    def degrees(end: int) -> list:
        lon = F.col("position.lon") - HALF_LON + 2 * HALF_LON * F.col(f"l.x{end}") / F.col("width")
        lat = F.col("position.lat") + HALF_LAT - 2 * HALF_LAT * F.col(f"l.y{end}") / F.col("height")
        return [lon.alias(f"lon{end}"), lat.alias(f"lat{end}")]

    return lines.select(*SITE_KEY, "year", "l.*", *degrees(1), *degrees(2))


def _site_votes(spark: SparkSession, root: str) -> DataFrame:
    return yearly_votes(dated_masks(read_messages(spark, root)))


def shoreline_median_job(spark: SparkSession, root: str) -> DataFrame:
    return shoreline_median(_site_votes(spark, root)).drop("position")


def shoreline_change_job(spark: SparkSession, root: str) -> DataFrame:
    return shoreline_change(shoreline_median(_site_votes(spark, root)))


def shoreline_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return shoreline_forecast(_site_votes(spark, root))


def shoreline_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return shoreline_lines(shoreline_median(_site_votes(spark, root)))
