import base64
import datetime as dt
import json

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from littoral.functions import png
from littoral.operators import messages as M
from littoral.streaming import jobs as S


def record(offset, name, day, partition=0):
    img = np.zeros((2, 2, 4), dtype=np.uint8)
    img[..., 3] = 255
    img[0] = 255
    value = json.dumps({"countryCode": "DK", "locationName": name, "geoPosition": {"lon": 1.0, "lat": 2.0},
                        "date": day, "image_bytes": base64.b64encode(png.encode_rgba(img)).decode()})
    return ("ndwi_images", partition, offset, dt.datetime(2021, 6, 1, 12), None, value.encode())


SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def test_restart_reads_only_new_records_and_dedups_across_runs(spark, tmp_path):
    inbox, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    dd_out, dd_ckpt = str(tmp_path / "dd"), str(tmp_path / "ddck")
    spark.createDataFrame([record(0, "a", "2021-05-01")], SCHEMA).write.parquet(inbox + "/run=1")

    def run():
        S.run_until_caught_up(S.analyze_stream(spark, S.mask_stream(spark, inbox), out, ckpt))
        obs = M.observations(M.analyze(S.mask_stream(spark, inbox)))
        S.run_until_caught_up(S.copy_stream(S.stream_dedup(obs), dd_out, dd_ckpt))

    run()
    spark.createDataFrame([record(1, "a", "2021-05-01"), record(2, "b", "2019-03-01")],
                          SCHEMA).write.parquet(inbox + "/run=2")
    run()
    run()
    measured = S.read_output(spark, out, "observations", S.OBSERVATION_SCHEMA)
    assert sorted(r.offset for r in measured.collect()) == [0, 1, 2]
    sites = spark.read.parquet(dd_out)
    assert sorted((r.locationName, str(r.date)) for r in sites.collect()) == [
        ("a", "2021-05-01"), ("b", "2019-03-01")]


def test_archive_replays_each_record_once(spark, tmp_path):
    inbox = str(tmp_path / "in")
    archive, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    spark.createDataFrame([record(i, "a", "2021-05-01") for i in range(3)], SCHEMA).write.parquet(inbox)
    for _ in range(2):
        S.run_until_caught_up(S.archive_records(S.mask_stream(spark, inbox), archive, ck))
    replayed = str(tmp_path / "replayed")
    S.run_until_caught_up(S.copy_stream(S.replay_archive(spark, archive), replayed, str(tmp_path / "ck2")))
    rows = spark.read.parquet(replayed).collect()
    assert sorted(r.offset for r in rows) == [0, 1, 2]
    assert {str(r.arrival_date) for r in rows} == {"2021-06-01"}


def test_result_values_parse_back(spark):
    df = spark.createDataFrame([record(0, "a", "2021-05-01")], SCHEMA)
    obs = M.observations(M.analyze(df))
    values = [json.loads(r.value) for r in S.result_json(obs).collect()]
    assert values[0]["date"] == "2021-05-01" and values[0]["water_squareMeters"] == 20
    assert "partition" not in values[0]


def test_result_table_resumes_and_leaves_stored_files_alone(spark, tmp_path):
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    for run, rows in enumerate(([record(0, "a", "2021-05-01"), record(1, "b", "2021-05-01")],
                                [record(2, "a", "2021-05-01"), record(3, "c", "2021-05-01")])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{inbox}/run={run}")
        S.run_until_caught_up(S.analyze_stream(spark, S.mask_stream(spark, inbox), out, f"{out}/_checkpoint"))
    docs = spark.createDataFrame([("old", "DK", "z", (1.0, 2.0), "2020-01-01", 1, 0.5, 1, 0.5, None)],
                                 S.DOCUMENT_SCHEMA.rsplit(",", 1)[0])

    class Stopping(S.ResultTable):
        """Fails after it has stored its first batch, before the stream notes that."""

        def add(self, results, batch_id=0):
            super().add(results, batch_id)
            raise RuntimeError("stopped")

    tables = []
    for name, first in (("whole", S.ResultTable), ("stopped", Stopping)):
        table = first(spark, str(tmp_path / name), 8)
        table.create(docs)
        before = {f: f.stat().st_mtime_ns for f in (tmp_path / name).rglob("*.parquet")}
        query = table.follow(out, str(tmp_path / f"{name}_checkpoint"), 1)
        if first is Stopping:
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
            table = S.ResultTable(spark, table.folder, 8)
            query = table.follow(out, str(tmp_path / f"{name}_checkpoint"), 1)
        S.run_until_caught_up(query)
        assert all(f.stat().st_mtime_ns == at for f, at in before.items())
        tables.append(sorted(tuple(r) for r in table.read().select("_id", "locationName", "date").collect()))
    assert tables[0] == tables[1]
    assert [name for _, name, _ in sorted(tables[0], key=lambda r: r[1])] == ["a", "b", "c", "z"]


def test_keys_seen_are_on_disk_and_outlive_a_restart(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    seen = []
    for run, rows in enumerate(([record(0, "a", "2021-05-01"), record(1, "b", "2021-05-01")],
                                [record(2, "a", "2021-05-01"), record(3, "a", "2019-05-01")])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{inbox}/run={run}")
        S.run_until_caught_up(S.keep_distinct(M.observations(M.analyze(S.mask_stream(spark, inbox))), out, checkpoint))
        keys = spark.read.format("statestore").load(checkpoint).select("key.locationName", "key.date").collect()
        seen.append(sorted((name, str(date)) for name, date in keys))
    assert seen == [[("a", "2021-05-01"), ("b", "2021-05-01")],
                    [("a", "2019-05-01"), ("a", "2021-05-01"), ("b", "2021-05-01")]]
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 1, 3]
    assert spark.conf.get(provider) == before
    assert any("changelog" in path.name for path in (tmp_path / "checkpoint" / "state").rglob("*"))


@pytest.fixture(scope="module")
def folder_table(spark, tmp_path_factory):
    """Tables of which the messages are a folder of two files, and the only stored document; all made up."""
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [record(0, "a", "2021-05-01"), record(1, "b", "2021-05-01"), record(2, "a", "2021-05-01"),
            (*record(3, "c", "2021-05-01")[:5], b"no json")]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{root}/mask_messages.parquet")
    spark.createDataFrame([("old", "DK", "z", (1.0, 2.0), "2020-01-01", 1, 0.5, 1, 0.5, None)],
                          S.DOCUMENT_SCHEMA.rsplit(",", 1)[0]).write.parquet(f"{root}/observation_docs.parquet")
    return root


@pytest.mark.parametrize(("job", "column", "expected"), [
    (S.analyze_stream_job, "offset", [0, 1, 2]),
    (S.mask_stream_source_job, "offset", [0, 1, 2, 3]),
    (S.archive_replay_job, "offset", [0, 1, 2, 3]),
    (S.message_rejects_stream_job, "offset", [3]),
    (S.result_stream_sink_job, "get_json_object(value, '$.locationName')", ["a", "a", "b"]),
    (S.result_table_sink_job, "locationName", ["a", "b", "z"]),
    (S.stream_dedup_job, "locationName", ["a", "b"]),
])
def test_jobs_stream_a_table_of_several_files(spark, folder_table, job, column, expected):
    assert sorted(r[0] for r in job(spark, folder_table).selectExpr(column).collect()) == expected
