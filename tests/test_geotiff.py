import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from littoral.functions import geotiff
from littoral.sources import rasters


def test_uint16_round_trip_raw_and_deflate():
    vals = np.arange(300 * 260, dtype=np.uint16).reshape(260, 300)
    for deflate in (False, True):
        t = geotiff.decode(geotiff.encode(vals, 600000.0, 6200000.0, 10.0, -10.0, 32632, deflate))
        assert np.array_equal(t["values"], vals)
        assert (t["x0"], t["y0"], t["dx"], t["dy"], t["epsg"]) == (600000.0, 6200000.0, 10.0, -10.0, 32632)


def test_float_round_trip_keeps_bits_and_nan():
    vals = np.array([[0.25, np.nan], [-1 / 3, 1e-7]], dtype=np.float32)
    back = geotiff.decode(geotiff.encode(vals, 0.0, 0.0, 20.0, -20.0, 32633))["values"]
    assert back.tobytes() == vals.astype("<f4").tobytes()


def test_scan_splits_blocks_and_reports_bad_files():
    vals = np.ones((300, 520), dtype=np.uint16)
    vals[0, 0] = 0
    blocks = rasters.decode_blocks("p", geotiff.encode(vals, 100.0, 900.0, 10.0, -10.0, 32632))
    assert sorted((b["block_x"], b["block_y"], b["width"], b["height"]) for b in blocks) == [
        (0, 0, 256, 256), (0, 1, 256, 44), (1, 0, 256, 256), (1, 1, 256, 44), (2, 0, 8, 256), (2, 1, 8, 44)]
    first = [b for b in blocks if (b["block_x"], b["block_y"]) == (0, 0)][0]
    assert first["values"][0] is None and first["values"][1] == 1.0
    assert [b for b in blocks if (b["block_x"], b["block_y"]) == (1, 1)][0]["x0"] == 100.0 + 2560.0
    bad = rasters.decode_blocks("q", b"II*\x00\x08\x00\x00\x00\x05")
    assert len(bad) == 1 and bad[0]["error"]


def test_row_differences_are_undone():
    """Files that store each cell as its difference from the one before (made up here)."""
    vals = np.array([[5, 3, 60000, 1], [0, 65535, 2, 2]], dtype=np.uint16)
    steps = np.diff(vals, axis=1, prepend=np.uint16(0)).astype(np.uint16)
    blob = geotiff.encode(steps, 0.0, 0.0, 10.0, -10.0, 32632, deflate=True)
    # The planar configuration is a tag that readers may do without; its place takes the predictor.
    planar, with_predictor = (struct.pack("<HHIHH", tag, 3, 1, value, 0) for tag, value in ((284, 1), (317, 2)))
    assert planar in blob
    assert np.array_equal(geotiff.decode(blob.replace(planar, with_predictor))["values"], vals)
    unknown = blob.replace(planar, struct.pack("<HHIHH", 317, 3, 1, 3, 0))
    with pytest.raises(geotiff.TiffError):
        geotiff.decode(unknown)


def index_rasters(spark, n):
    return spark.range(n).select(
        F.lit("u").alias("uuid"), F.col("id").cast("int").alias("block_x"), F.lit(0).alias("block_y"), F.lit(32632).alias("epsg"),
        (F.col("id") * 20.0).alias("x0"), F.lit(900.0).alias("y0"), F.lit(10.0).alias("dx"), F.lit(-10.0).alias("dy"),
        F.lit(2).alias("width"), F.lit(1).alias("height"),
        F.array(F.col("id").cast("float") / 3, F.lit(None).cast("float")).cast("array<float>").alias("index_values"))


def test_written_folder_is_listed_and_reads_back(spark, tmp_path):
    folder = f"{tmp_path}/out"
    listed = rasters.write_index_tiffs(index_rasters(spark, 9), folder).collect()
    assert sorted((r.block_x, r.valid_cells) for r in listed) == [(i, 1) for i in range(9)]
    assert all(os.path.getsize(r.path) == r.length for r in listed)
    assert not [name for name in os.listdir(folder) if name.startswith("_")]
    back = {r.x0: r["values"] for r in rasters.raster_scan(spark, folder).collect()}
    assert back[20.0] == [float(np.float32(1 / 3)), None] and len(back) == 9
    assert rasters.write_index_tiffs(index_rasters(spark, 9).limit(0), f"{tmp_path}/empty").count() == 0
    assert rasters.write_index_tiffs(index_rasters(spark, 2), f"file:{folder}").count() == 11


def test_a_failed_task_leaves_no_file(spark, tmp_path):
    """One raster has fewer cells than its grid, so its task fails after others have written files."""
    folder = f"{tmp_path}/out"
    broken = index_rasters(spark, 40).withColumn("height", F.when(F.col("block_x") == 39, 2).otherwise(1))
    with pytest.raises(Exception, match="reshape"):
        rasters.write_index_tiffs(broken, folder)
    assert not [name for _, _, names in os.walk(folder) for name in names]


def test_unknown_storage_is_an_error(spark):
    with pytest.raises(ValueError, match="nowhere"):
        rasters.write_index_tiffs(index_rasters(spark, 1), "nowhere://bucket/out")
