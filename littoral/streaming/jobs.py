"""The mask stream: source, measuring job, de-duplication, sinks and archive.

Transport is a parameter. With ``kafka_servers`` the source subscribes to the
mask topic from the earliest offset; otherwise it tails a folder of Parquet
files holding records in the topic's shape (topic, partition, offset,
timestamp, key, value). Every query has its own fixed checkpoint folder, so a
restart resumes where the last run stopped, and scheduled runs use the
run-until-caught-up trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.functions.dates import utc_date
from littoral.operators import messages as msg
from littoral.operators.store import DOC_COLUMNS, read_docs, result_documents
from littoral.session import fresh_dir

MASK_TOPIC = "ndwi_images"
RESULT_TOPIC = "ndwi_results"
# Session settings with which a starting stream keeps its state on disk.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def mask_stream(spark: SparkSession, path: str | None = None, file_glob: str | None = None,
                kafka_servers: str | None = None, topic: str = MASK_TOPIC,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming mask records from the earliest one on, with their position."""
    if kafka_servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribe", topic)
               .option("startingOffsets", "earliest")
               .load())
        return raw.select(*RECORD_COLUMNS)
    if path is None:
        raise ValueError("give a source folder or Kafka servers")
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sample = spark.read
    if file_glob:
        sample = sample.option("pathGlobFilter", file_glob)
    schema = sample.parquet(path).schema
    return reader.schema(schema).parquet(path).select(*RECORD_COLUMNS)


def table_stream(spark: SparkSession, root: str, name: str = "mask_messages") -> DataFrame:
    """Streaming records of the table ``{root}/{name}.parquet``, be it one file or a folder of files."""
    # A streamed path must be a folder unless it is a pattern; this one matches the table alone.
    return mask_stream(spark, f"{root.rstrip('/')}/{{{name}}}.parquet")


def result_json(observations: DataFrame) -> DataFrame:
    """Each observation as one JSON object, NULL fields left out."""
    cols = [c for c in observations.columns if c not in msg.RECORD_KEY]
    return observations.select(F.to_json(F.struct(*cols)).alias("value"))


def _write_batch(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def analyze_stream(spark: SparkSession, records: DataFrame, out_dir: str,
                   checkpoint: str, kafka_servers: str | None = None,
                   pixel_area: int = msg.DEFAULT_PIXEL_AREA, available_now: bool = True):
    """Start the measuring job: observations, result messages and rejects per micro-batch.

    Each micro-batch is written under its batch id, so a batch retried after a
    failure replaces its own output and never duplicates it.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        analyzed = msg.analyze(batch, pixel_area).persist()
        try:
            obs = msg.observations(analyzed, pixel_area)
            _write_batch(obs, f"{out_dir}/observations/batch={batch_id}")
            _write_batch(msg.rejects(analyzed), f"{out_dir}/rejects/batch={batch_id}")
            results = result_json(obs)
            if kafka_servers:
                (results.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                 .option("kafka.acks", "all").option("topic", RESULT_TOPIC).save())
            else:
                results.write.mode("overwrite").text(f"{out_dir}/results/batch={batch_id}")
        finally:
            analyzed.unpersist()

    writer = (records.writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint)
              .queryName("analyze_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_until_caught_up(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, out_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", f"{out_dir}/{name}")
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{out_dir}/{name}/batch=*").drop("batch")


OBSERVATION_SCHEMA = ("partition int, offset bigint, countryCode string, locationName string, "
                      "geoPosition struct<lon:double,lat:double>, date date, "
                      "land_squareMeters bigint, land_percentage double, "
                      "water_squareMeters bigint, water_percentage double")
REJECT_SCHEMA = "partition int, offset bigint, reason string, value string"


DOCUMENT_SCHEMA = ("_id string, countryCode string, locationName string, geoPosition struct<lon:double,lat:double>, "
                   "date string, land_squareMeters bigint, land_percentage double, water_squareMeters bigint, "
                   "water_percentage double, Name string, bucket int")


class ResultTable:
    """The observation table as a folder of key buckets, to which a stream adds results batch by batch.

    A batch reads the ids of the buckets that it touches and appends what is new
    to them, one file a bucket; no stored file is ever rewritten. A batch that is
    repeated after a failure finds its own rows and adds only those missing. So
    of results with equal ids, the first batch wins, and the first by position
    within it.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return docs.select(*DOC_COLUMNS, F.pmod(F.xxhash64("_id"), F.lit(self.buckets)).cast("int").alias("bucket"))

    def _append(self, keyed: DataFrame) -> None:
        keyed.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(self.folder)

    def create(self, docs: DataFrame) -> None:
        """Write the stored documents to the new folder."""
        self._append(self._keyed(docs))

    def read(self) -> DataFrame:
        return self.spark.read.schema(DOCUMENT_SCHEMA).parquet(self.folder)

    def add(self, results: DataFrame, batch_id: int = 0) -> None:
        """Add the documents of measured results whose id is not stored yet."""
        keyed = self._keyed(result_documents(results)).persist()
        try:
            touched = [row.bucket for row in keyed.select("bucket").distinct().collect()]  # at most ``buckets``
            stored = self.read().filter(F.col("bucket").isin(touched)).select("bucket", "_id")
            self._append(keyed.join(stored, ["bucket", "_id"], "left_anti").select(*keyed.columns))
        finally:
            keyed.unpersist()

    def follow(self, measured: str, checkpoint: str, max_files_per_trigger: int | None = None):
        """Start adding the observations that the measuring job has written below ``measured``."""
        reader = self.spark.readStream.schema(OBSERVATION_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return (reader.parquet(f"{measured}/observations/batch=*").writeStream.foreachBatch(self.add)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_dedup(observations: DataFrame) -> DataFrame:
    """Each (countryCode, locationName, date) once; state lives in the checkpoint, no watermark."""
    return observations.dropDuplicates(["countryCode", "locationName", "date"])


def keep_distinct(observations: DataFrame, path: str, checkpoint: str):
    """Start appending to ``path`` the observations that ``stream_dedup`` lets pass.

    Old dates may come at any time, so the keys seen are kept for ever. RocksDB
    holds them on the executors' disks, and each batch adds only its changes to
    the checkpoint. A checkpoint begun with another state store goes on with that.
    """
    conf = observations.sparkSession.conf
    before = {name: conf.get(name, None) for name in DISK_STATE}
    try:
        for name, value in DISK_STATE.items():
            conf.set(name, value)
        return copy_stream(stream_dedup(observations), path, checkpoint)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def archive_records(records: DataFrame, archive: str, checkpoint: str):
    """Append raw records, unparsed, to a Parquet archive partitioned by arrival date."""
    rows = records.select(*RECORD_COLUMNS, utc_date(F.col("timestamp")).alias("arrival_date"))
    return (rows.writeStream.format("parquet").option("path", archive)
            .option("checkpointLocation", checkpoint).partitionBy("arrival_date")
            .trigger(availableNow=True).start())


def replay_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive as a stream."""
    schema = spark.read.parquet(archive).schema
    return spark.readStream.schema(schema).parquet(archive)


def copy_stream(rows: DataFrame, path: str, checkpoint: str, fmt: str = "parquet"):
    return (rows.writeStream.format(fmt).option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Jobs over the raw tables -------------------------------------------------------------

def _source(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root)


def _measured(spark: SparkSession, root: str) -> str:
    out = fresh_dir(spark, "analyze_stream")
    run_until_caught_up(analyze_stream(spark, _source(spark, root), out, f"{out}/_checkpoint"))
    return out


def analyze_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, _measured(spark, root), "observations", OBSERVATION_SCHEMA)


def message_rejects_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, _measured(spark, root), "rejects", REJECT_SCHEMA)


def result_stream_sink_job(spark: SparkSession, root: str) -> DataFrame:
    out = _measured(spark, root)
    return spark.read.text(f"{out}/results/batch=*")


def mask_stream_source_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "mask_stream_source")
    run_until_caught_up(copy_stream(_source(spark, root), f"{out}/records", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/records").select(*RECORD_COLUMNS)


def stream_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "stream_dedup")
    obs = msg.observations(msg.analyze(_source(spark, root)))
    columns = ["countryCode", "locationName", "date", "land_squareMeters", "water_squareMeters", "water_percentage"]
    run_until_caught_up(keep_distinct(obs.select(*columns), f"{out}/sites", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/sites")


def archive_replay_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "archive_replay")
    run_until_caught_up(archive_records(_source(spark, root), f"{out}/archive",
                                        f"{out}/_checkpoint_archive"))
    replay = replay_archive(spark, f"{out}/archive")
    run_until_caught_up(copy_stream(replay, f"{out}/replayed", f"{out}/_checkpoint_replay"))
    return spark.read.parquet(f"{out}/replayed").select(*RECORD_COLUMNS, "arrival_date")


def result_table_sink_job(spark: SparkSession, root: str) -> DataFrame:
    out = _measured(spark, root)
    table = ResultTable(spark, f"{out}/observation_table")
    table.create(read_docs(spark, root))
    run_until_caught_up(table.follow(out, f"{out}/_checkpoint_table"))
    return table.read().drop("bucket")
