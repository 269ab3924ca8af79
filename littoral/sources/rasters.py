"""GeoTIFF rasters: one file per block written by executors, and folder scans.

Writing goes through a Spark data source with a commit step. Each task writes to
a folder of its own; only when all tasks are done do these folders become parts
of the output. A failed or repeated task therefore leaves nothing behind there.
The output folder must be shared by all executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from littoral.functions import geotiff
from littoral.operators.indices import block_index
from littoral.operators.raster import read_blocks
from littoral.session import fresh_dir

SCAN_BLOCK = 256
SINK_SCHEMA = "uuid string, block_x int, block_y int, path string, length bigint, valid_cells bigint"
SCAN_SCHEMA = ("path string, block_x int, block_y int, epsg int, x0 double, y0 double, dx double, "
               "dy double, width int, height int, values array<float>, error string")
_LISTING = pa.schema([("uuid", pa.string()), ("block_x", pa.int32()), ("block_y", pa.int32()), ("path", pa.string()),
                      ("length", pa.int64()), ("valid_cells", pa.int64())])


def storage(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a path or URI; a ValueError if its scheme is not supported."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(folder)


@dataclass
class TaskFolder(WriterCommitMessage):
    """The folder that one task has filled."""

    name: str


class GeoTiffWriter(DataSourceArrowWriter):
    """Writes each row as a GeoTIFF file, and beside the files of a task a Parquet list of them."""

    def __init__(self, folder: str):
        self.folder = folder
        self.unfinished = f"_unfinished-{uuid.uuid4().hex}"
        storage(folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFolder:
        files, base = storage(self.folder)
        name = f"part-{uuid.uuid4().hex}"
        target = f"{base}/{self.unfinished}/{name}"
        files.create_dir(target, recursive=True)
        listing = []
        for batch in iterator:
            cells = batch.column("index_values")
            for i, row in enumerate(batch.drop_columns(["index_values"]).to_pylist()):
                values = pc.fill_null(cells[i].values, np.nan).to_numpy().astype(np.float32)
                blob = geotiff.encode(values.reshape(row["height"], row["width"]), row["x0"], row["y0"], row["dx"],
                                      row["dy"], row["epsg"])
                file = f"{row['uuid']}_{row['block_x']}_{row['block_y']}.tif"
                with files.open_output_stream(f"{target}/{file}") as out:
                    out.write(blob)
                listing.append({**{k: row[k] for k in ("uuid", "block_x", "block_y")}, "length": len(blob),
                                "path": f"{self.folder.rstrip('/')}/{name}/{file}",
                                "valid_cells": int(np.count_nonzero(~np.isnan(values)))})
        pq.write_table(pa.Table.from_pylist(listing, _LISTING), f"{target}/files.parquet", filesystem=files)
        return TaskFolder(name)

    def commit(self, messages: list[TaskFolder | None]) -> None:
        files, base = storage(self.folder)
        files.create_dir(base, recursive=True)
        for message in messages:
            if message is not None:
                files.move(f"{base}/{self.unfinished}/{message.name}", f"{base}/{message.name}")
        self.clear()

    def abort(self, messages: list[TaskFolder | None]) -> None:
        self.clear()

    def clear(self) -> None:
        """Remove what this write has left unfinished."""
        files, base = storage(self.folder)
        left = f"{base}/{self.unfinished}"
        if files.get_file_info(left).type == pafs.FileType.Directory:
            files.delete_dir(left)


class GeoTiffSource(DataSource):
    """``df.write.format("geotiff").mode("append").save(folder)``; existing files stay."""

    @classmethod
    def name(cls) -> str:
        return "geotiff"

    def writer(self, schema, overwrite: bool) -> GeoTiffWriter:
        if overwrite:
            raise ValueError("GeoTIFF folders are only appended to")
        return GeoTiffWriter(self.options["path"])


def write_index_tiffs(rasters: DataFrame, out_dir: str) -> DataFrame:
    """One float32 GeoTIFF per (uuid, block_x, block_y) index raster; NULL is written as NaN.

    ``rasters`` carries uuid, block_x, block_y, epsg, x0, y0, dx, dy, width,
    height and index_values. Returns the list of all files in ``out_dir``.
    """
    storage(out_dir)
    spark = rasters.sparkSession
    spark.dataSource.register(GeoTiffSource)
    (rasters.select("uuid", "block_x", "block_y", "epsg", "x0", "y0", "dx", "dy", "width", "height", "index_values")
     .write.format("geotiff").mode("append").save(out_dir))
    return (spark.read.schema(SINK_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(out_dir))


def decode_blocks(path: str, blob: bytes, block: int = SCAN_BLOCK) -> list[dict]:
    """Blocks of at most ``block`` x ``block`` cells of one GeoTIFF file; 0 and NaN are NULL."""
    try:
        t = geotiff.decode(blob)
    except (geotiff.TiffError, ValueError, IndexError) as exc:
        return [{"path": path, "block_x": None, "block_y": None, "epsg": None, "x0": None,
                 "y0": None, "dx": None, "dy": None, "width": None, "height": None,
                 "values": None, "error": str(exc) or "unreadable"}]
    arr = t["values"].astype(np.float32)
    out = []
    for by in range(0, t["height"], block):
        for bx in range(0, t["width"], block):
            sub = arr[by:by + block, bx:bx + block]
            flat = sub.reshape(-1)
            vals = pa.array(flat, mask=(flat == 0) | np.isnan(flat)).to_pylist()
            out.append({"path": path, "block_x": bx // block, "block_y": by // block,
                        "epsg": t["epsg"], "x0": t["x0"] + bx * t["dx"], "y0": t["y0"] + by * t["dy"],
                        "dx": t["dx"], "dy": t["dy"], "width": sub.shape[1], "height": sub.shape[0],
                        "values": vals, "error": None})
    return out


def raster_scan(spark: SparkSession, folder: str, block: int = SCAN_BLOCK) -> DataFrame:
    """Blocks of every ``.tif`` file below a folder, decoded on the executors."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tif")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))

    def scan(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield pd.DataFrame(decode_blocks(path, bytes(content), block),
                                   columns=[f.split(" ")[0] for f in SCAN_SCHEMA.split(", ")])
    return files.mapInPandas(scan, SCAN_SCHEMA)


def raster_sink_job(spark: SparkSession, root: str) -> DataFrame:
    blocks = read_blocks(spark, root)
    index = block_index(blocks, "NDWI_MacFeeters")
    geo = (blocks.filter((F.col("band") == "B03") & (F.col("resolution_m") == 10))
           .groupBy("uuid", "block_x", "block_y")
           .agg(F.min_by(F.struct("epsg", "x0", "y0", "dx", "dy", "width", "height"),
                         F.col("block_id")).alias("g"))
           .select("uuid", "block_x", "block_y", "g.*"))
    return write_index_tiffs(index.join(geo, ["uuid", "block_x", "block_y"]), f"{fresh_dir(spark, 'raster_sink')}/tiff")
