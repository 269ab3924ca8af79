"""A store of band blocks that jobs join without moving the blocks.

The store is a table of the session's catalogue, bucketed by the place of a
block (scene, block column and row). Chip and index jobs join and group by that
place, so only their small request side is shuffled. A store pays off as soon
as two jobs read the same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.operators.raster import BLOCK_KEY, PLACE_KEY
from littoral.session import fresh_dir
from littoral.tables import read_table

BLOCK_TABLES = ("band_blocks", "run_blocks", "border_blocks")


def write_block_store(blocks: DataFrame, name: str, folder: str | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Write ``blocks`` as the new table ``name`` and return it as read from there.

    Its files go to ``folder``, or to the session's warehouse.

    A block stored more than once under the same scene, band, resolution, column
    and row is kept once, the one with the least block_id. There is one file a
    bucket. Without ``buckets`` there are as many as the session has shuffle
    partitions; fewer would let Spark prefer to shuffle the blocks after all.
    """
    buckets = buckets or int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = [c for c in blocks.columns if c not in BLOCK_KEY]
    writer = (blocks.repartition(buckets, *PLACE_KEY)
              .groupBy(*BLOCK_KEY).agg(F.min_by(F.struct(*values), "block_id").alias("kept"))
              .select(*BLOCK_KEY, "kept.*").select(*blocks.columns)
              .write.bucketBy(buckets, *PLACE_KEY).sortBy(*PLACE_KEY))
    (writer.option("path", folder) if folder else writer).saveAsTable(name)
    return blocks.sparkSession.table(name)


def all_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The blocks of all tables that hold some."""
    first, *others = (read_table(spark, root, name) for name in BLOCK_TABLES)
    for other in others:
        first = first.unionByName(other)
    return first


def stored_bands(store: DataFrame) -> DataFrame:
    """What a store holds: blocks and cells with data of each scene, band and resolution."""
    cells = F.size(F.filter("cell_values", lambda v: v != 0))
    return store.groupBy("uuid", "band", "resolution_m").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum(cells.cast("bigint")).alias("cells"))


def block_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the blocks of all tables and list what the store holds."""
    folder = fresh_dir(spark, "block_store")
    return stored_bands(write_block_store(all_blocks(spark, root), f"blocks_{folder.rsplit('/', 1)[1]}", f"{folder}/blocks"))


# Result of block_store_job stated in SQL (DuckDB dialect).
BLOCK_STORE_SQL = """
WITH blocks AS (SELECT * FROM band_blocks UNION ALL SELECT * FROM run_blocks UNION ALL SELECT * FROM border_blocks),
kept AS (SELECT uuid, band, resolution_m, arg_min(cell_values, block_id) AS cell_values
         FROM blocks GROUP BY uuid, band, resolution_m, block_x, block_y)
SELECT uuid, band, resolution_m, count(*) AS blocks,
       CAST(sum(len(list_filter(cell_values, lambda v: v <> 0))) AS BIGINT) AS cells
FROM kept GROUP BY uuid, band, resolution_m
"""
