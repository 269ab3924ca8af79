"""Follow masks from the produced file over the message to the stored observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.functions.dates import parse_iso_date
from littoral.operators.messages import analyzed_observations_job
from littoral.operators.store import read_docs
from littoral.tables import read_table

KEY = ["countryCode", "locationName", "date"]
_MASK_FILE = r"^processed/([^-/]*)-([^/]*)-(\d{4}-\d{2}-\d{2})\.png$"


def delivery_audit(files: DataFrame, observations: DataFrame, docs: DataFrame) -> DataFrame:
    """Files, messages and documents of each site and date, and how far it came.

    ``files`` are produced-file listings, ``observations`` the measured messages
    and ``docs`` the stored documents. Entries without a valid date are left
    out. The status is stored, unstored (a message but no document) or
    unpublished (a file only).
    """
    path = F.col("path")
    listed = (files.filter(path.rlike(_MASK_FILE))
              .select(F.regexp_extract(path, _MASK_FILE, 1).alias("countryCode"),
                      F.regexp_extract(path, _MASK_FILE, 2).alias("locationName"),
                      parse_iso_date(F.regexp_extract(path, _MASK_FILE, 3)).alias("date"), "path", "host")
              .distinct().select(*KEY, F.lit("files").alias("source")))
    sent = (observations.select("countryCode", "locationName", F.col("date").cast("string"), "partition", "offset")
            .distinct().select("countryCode", "locationName", parse_iso_date(F.col("date")).alias("date"),
                               F.lit("messages").alias("source")))
    stored = docs.select("countryCode", "locationName", parse_iso_date(F.col("date")).alias("date"),
                         F.lit("documents").alias("source"))
    counts = (listed.unionByName(sent).unionByName(stored).dropna(subset=KEY).groupBy(*KEY)
              .agg(*[F.count(F.when(F.col("source") == s, 1)).alias(s) for s in ("files", "messages", "documents")]))
    return counts.withColumn("status", F.when(F.col("documents") > 0, "stored")
                             .when(F.col("messages") > 0, "unstored").otherwise("unpublished"))


def delivery_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_audit(read_table(spark, root, "processed_files"),
                          analyzed_observations_job(spark, root), read_docs(spark, root))
