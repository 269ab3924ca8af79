"""Access to the raw input tables stored as Parquet below one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "site_sheet", "seed_lines", "scene_catalog", "manifests", "band_blocks",
    "mask_messages", "observation_docs", "observation_requests", "processed_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
