"""Streaming hops on small, made-up landing files and topic folders."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from compare import assert_same_multiset

from tierflow.functions.payload import ENVELOPE_SCHEMA
from tierflow.functions.rides import RIDE_COLUMNS, RIDE_HEADER
from tierflow.operators import landing
from tierflow.operators import rides as ride_ops
from tierflow.operators import sensors as sensor_ops
from tierflow.plans import pipelines
from tierflow.plans.layers import query_layers
from tierflow.sources.files import read_ride_csv, stream_ride_csv
from tierflow.streaming import sensors as sensor_hops
from tierflow.streaming import tables
from tierflow.streaming.stage import Stage
from tierflow.workspace import new_workspace

# Made-up ride files. Odd rows: a byte-order mark, CRLF endings, a blank line,
# a quoted field holding ';', a short and a long line, a junk line, and a file
# without a header (its first ride is read as the header and skipped).
FILE_A = (
    "\ufeff" + RIDE_HEADER + "\r\n"
    "03-01-2024 7:05;03-01-2024 7:40;Negocio;A;B;5.0;Reuniao\r\n"
    "\r\n"
    '03-01-2024 09:00;03-01-2024 9:20;Negócio;"B; portão";C;2.5;Reunião\r\n'
)
FILE_B = (
    "03-01-2024 23:50;03-02-2024 0:15;Pessoal;C;A;10;Entregas\n"
    "03-02-2024 8:00;03-02-2024 8:30\n"
    "03-02-2024 9:00;03-02-2024 8:45;Negocio;B;A;1.01;;extra;fields\n"
    "garbage\n"
)
FILE_C = RIDE_HEADER + "\n13-45-2024 1:00;03-03-2024 1:30;Negocio;A;B;4;Reuniao\n"

EXPECTED_A = [
    ("03-01-2024 7:05", "03-01-2024 7:40", "Negocio", "A", "B", "5.0", "Reuniao", "a.csv"),
    ("03-01-2024 09:00", "03-01-2024 9:20", "Negócio", "B; portão", "C", "2.5", "Reunião", "a.csv"),
]
EXPECTED_B = [
    ("03-02-2024 8:00", "03-02-2024 8:30", None, None, None, None, None, "b.csv"),
    ("03-02-2024 9:00", "03-02-2024 8:45", "Negocio", "B", "A", "1.01", None, "b.csv"),
    ("garbage", None, None, None, None, None, None, "b.csv"),
]
EXPECTED_C = [("13-45-2024 1:00", "03-03-2024 1:30", "Negocio", "A", "B", "4", "Reuniao", "c.csv")]


def _land(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


@pytest.fixture()
def ws(spark):
    return new_workspace(spark, f"test-{uuid.uuid4().hex[:6]}")


def test_stage_runs_batch_and_stream_alike(spark, ws):
    ddl = "DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, DISTANCIA string, PROPOSITO string"
    rows = [("03-01-2024 7:05", "03-01-2024 7:40", "Negocio", "A", "B", "5.0", "Reuniao"), ("x", None, None, None, None, None, None)]
    source = ws.folder("source")
    spark.createDataFrame(rows, ddl).write.parquet(source)
    batch = Stage("silver", ws.table("batch"), ride_ops.bronze_to_silver, output_mode="overwrite")
    batch.run(spark.read.parquet(source))
    name = f"stage_silver_{uuid.uuid4().hex[:8]}"
    stream = Stage("silver", ws.table("stream"), ride_ops.bronze_to_silver, checkpoint=ws.checkpoint("stage"), name=name)
    stream.run(spark.readStream.schema(ddl).parquet(source))
    assert Counter(map(tuple, batch.read(spark).collect())) == Counter(map(tuple, stream.read(spark).collect()))
    assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n == len(rows)
    with pytest.raises(ValueError):
        Stage("silver", ws.table("x"), ride_ops.bronze_to_silver).run(spark.readStream.schema(ddl).parquet(source))


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _msg(key, value, partition, offset, second):
    ts = dt.datetime(2025, 6, 2, 10, 0, second)
    return (None if key is None else bytearray(key), None if value is None else bytearray(value),
            "sensor-telemetry", partition, offset, ts, 0)


def test_stream_dedup_and_latest_state(spark, ws):
    # Made-up messages: a redelivery, an exact replay, a NULL value and a NULL key.
    first = b'{"sensor_id": "1", "ts": "2025-06-02T10:00:00Z", "temperature": 20.0}'
    later = b'{"sensor_id": "1", "ts": "2025-06-02T11:00:00Z", "temperature": 21.0}'
    other = b'{"sensor_id": "2", "ts": "2025-06-02T09:00:00Z", "temperature": 19.0}'
    rows = [
        _msg(b"1", first, 0, 1, 1), _msg(b"1", first, 0, 2, 5), _msg(b"1", later, 0, 3, 6),
        _msg(b"2", other, 1, 1, 2), _msg(b"2", other, 1, 1, 2), _msg(b"2", None, 1, 2, 3),
        _msg(None, other, 1, 3, 4),
    ]
    topic = ws.folder("topic")
    _envelopes(spark, rows[:3]).write.parquet(topic)
    source = sensor_hops.TopicSource(topic="sensor-telemetry", folder=topic)
    table, cp = ws.table("dedup"), ws.checkpoint("dedup")
    tables.finish(sensor_hops.dedup_stream(spark, source, table, cp))
    _envelopes(spark, rows[3:]).write.mode("append").parquet(topic)
    tables.finish(sensor_hops.dedup_stream(spark, source, table, cp))
    kept = tables.read_table(spark, table, ENVELOPE_SCHEMA).select("topic", "key", "value").collect()
    as_bytes = Counter((r.topic, r.key and bytes(r.key), bytes(r.value)) for r in kept)
    assert as_bytes == Counter(
        [("sensor-telemetry", b"1", first), ("sensor-telemetry", b"1", later),
         ("sensor-telemetry", b"2", other), ("sensor-telemetry", None, other)]
    )

    latest_table, latest_cp = ws.table("latest"), ws.checkpoint("latest")
    silver = sensor_ops.bronze_to_silver(sensor_hops.topic_stream(spark, source, max_files_per_trigger=1))
    tables.finish(sensor_hops.latest_state_hop(spark, silver, latest_table, latest_cp))
    latest = {r.sensor_id: r.temperature for r in tables.read_latest(spark, latest_table).collect()}
    assert latest == {"1": 21.0, "2": 19.0}


def test_latest_state_takes_many_small_files_at_once(spark, ws, sf001, monkeypatch):
    data = ws.folder("data")
    messages = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet"))
    messages.repartition(12).write.parquet(os.path.join(data, "sensor_messages.parquet"))
    want = pipelines.sensor_latest_state_upsert(spark, sf001).collect()
    once = pipelines.sensor_latest_state_upsert(spark, data)
    assert_same_multiset(once.collect(), want)
    assert all("/v=0/" in file for file in once.inputFiles())
    size = sum(file.stat().st_size for file in Path(data).rglob("*.parquet") if file.is_file())
    monkeypatch.setattr(sensor_hops, "MERGE_BYTES", size // 3)
    merged = pipelines.sensor_latest_state_upsert(spark, data)
    assert_same_multiset(merged.collect(), want)
    assert all("/v=0/" not in file for file in merged.inputFiles())


def test_kafka_source_options():
    # Made-up credentials for the test.
    source = sensor_hops.TopicSource(
        topic="sensor-telemetry", servers="broker:9092",
        options=sensor_hops.sasl_plain_options("user", "secret"), max_offsets_per_trigger=1000,
    )
    opts = source.kafka_options()
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "sensor-telemetry" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user" password="secret"' in opts["kafka.sasl.jaas.config"]
    assert opts["kafka.ssl.endpoint.identification.algorithm"] == "https"
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_hourly_stats_stream_equals_batch(spark, ws, sf001):
    messages = spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet"))
    topic = ws.folder("topic")
    early, late = messages.randomSplit([0.5, 0.5], seed=4)
    source = sensor_hops.TopicSource(topic="sensor-telemetry", folder=topic)
    table, cp = ws.table("hourly"), ws.checkpoint("hourly")
    for part in (early, late):
        part.write.mode("append").parquet(topic)
        tables.finish(sensor_hops.hourly_stats_hop(spark, source, table, cp))
    got = tables.read_latest(spark, table)
    want = sensor_ops.hourly_stats(sensor_ops.silver_typed(messages))
    assert_same_multiset(got.select(*want.columns).collect(), want.collect())


def test_windowed_stats_first_batch_equals_batch_windows(spark, sf001):
    got = pipelines.sensor_windowed_stats_watermark(spark, sf001)
    typed = sensor_ops.silver_typed(spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet")))
    t = F.when(~F.isnan("temperature"), F.col("temperature"))
    h = F.when(~F.isnan("humidity"), F.col("humidity"))
    want = (
        typed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("sensor_id", F.window("event_time", "10 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(t).alias("mean_temperature"), F.avg(h).alias("mean_humidity"))
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "readings", "mean_temperature", "mean_humidity")
    )
    assert_same_multiset(got.select(*want.columns).collect(), want.collect())


@pytest.mark.parametrize("late_hours", [1, 96])
def test_session_windows_match_batch_sessions_once_closed(spark, sf001, late_hours):
    emitted = pipelines.sensor_session_windows_stream(spark, sf001, f"{late_hours} hours")
    got = {(r.sensor_id, r.session_start): tuple(r) for r in emitted.collect()}
    typed = sensor_ops.silver_typed(spark.read.parquet(os.path.join(sf001, "sensor_messages.parquet")))
    want = {(r.sensor_id, r.session_start): r for r in sensor_ops.sessions(typed).collect()}
    latest = typed.select(F.max("event_time")).first()[0]
    closed_before = latest - dt.timedelta(hours=late_hours, minutes=30)
    for key, row in got.items():
        batch = want[key]
        assert (row[2], row[3]) == (batch.session_end, batch.readings)
    for key, batch in want.items():
        if batch.session_end < closed_before:
            assert key in got


def test_published_stream_reaches_silver(spark, ws):
    # Made-up pending readings, including a NULL sensor id and a NaN temperature.
    ddl = ("reading_id long, sensor_id string, device_id string, location string, ts string, "
           "temperature double, humidity double, lat double, lon double")
    rows = [(1, "7", "d1", "São Paulo", "2025-06-02T10:00:00Z", 21.5, 60.0, -23.5, -46.6),
            (2, None, "d2", None, "soon", float("nan"), None, 0.0, 0.0)]
    pending = ws.folder("pending")
    spark.createDataFrame(rows, ddl).write.parquet(pending)
    topic = ws.folder("topic")
    stream = spark.readStream.schema(ddl).parquet(pending)
    tables.finish(sensor_hops.publish_stream(stream, ws.checkpoint("publish"), topic="sensor-telemetry", folder=topic))
    silver = sensor_ops.bronze_to_silver(tables.read_table(spark, topic, ENVELOPE_SCHEMA))
    got = {r.offset: r for r in silver.collect()}
    assert got[1].sensor_id == "7" and got[1].location == "São Paulo" and got[1].temperature == 21.5
    assert got[2].sensor_id is None and got[2].ts == "soon" and got[2].temperature != got[2].temperature


def test_sensor_layers_are_laid_out_by_day(spark, ws, sf001):
    paths = sensor_hops.SensorPaths(
        landing=ws.table("landing"), bronze=ws.table("bronze"), silver=ws.table("silver"),
        landing_checkpoint=ws.checkpoint("landing"), bronze_checkpoint=ws.checkpoint("bronze"),
        silver_checkpoint=ws.checkpoint("silver"),
    )
    source = sensor_hops.TopicSource(topic="sensor-telemetry", folder=pipelines.topic_files(sf001))
    silver = sensor_hops.run_pipeline(spark, source, paths)
    assert sensor_hops.DAY not in silver.columns
    folders = {name for name in os.listdir(paths.silver) if name.startswith("day=")}
    assert len(folders) > 1
    one_day = spark.read.parquet(paths.silver).where(F.col("day") == F.lit("2025-06-10").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_versioned_table_ignores_an_uncommitted_first_version(spark, ws):
    table = ws.table("versions")
    os.makedirs(os.path.join(table, "rows", "v=0", "_temporary"))
    assert tables.read_latest(spark, table) is None
    tables.write_version(spark.createDataFrame([(1,)], "n long"), table, 0)
    tables.write_version(spark.createDataFrame([(2,)], "n long"), table, 1)
    assert [r.n for r in tables.read_latest(spark, table).collect()] == [2]
    assert [r.n for r in tables.read_latest(spark, table, before=1).collect()] == [1]


def test_versioned_table_ignores_a_version_cut_short(spark, ws):
    table = ws.table("versions")
    tables.write_version(spark.range(10), table, 0)
    spark.range(4).write.parquet(os.path.join(table, "rows", "v=1"))
    assert tables.read_latest(spark, table).count() == 10
    assert tables.read_versions(spark, table).count() == 10
    tables.write_version(spark.range(12), table, 1)
    assert tables.read_latest(spark, table).count() == 12


def test_new_checkpoint_on_a_written_table_is_refused(spark, ws):
    source, table = ws.folder("source"), ws.table("numbers")
    spark.range(3).write.parquet(source)
    stream = spark.readStream.schema("id long").parquet(source)
    for _ in range(2):
        tables.finish(tables.append(stream, table, ws.checkpoint("numbers")))
    with pytest.raises(ValueError, match="another checkpoint"):
        tables.append(stream, table, ws.checkpoint("other"))
    assert spark.read.parquet(table).count() == 3


def test_layer_tables_take_their_format_as_a_setting(spark, ws):
    source = ws.folder("source")
    spark.createDataFrame([(1, "a"), (2, None)], "n long, s string").write.parquet(source)
    schema = spark.read.parquet(source).schema
    table, cp = ws.table("as_json"), ws.checkpoint("as_json")
    tables.finish(tables.append(spark.readStream.schema(schema).parquet(source), table, cp, fmt="json"))
    assert sorted(map(tuple, tables.read_table(spark, table, schema, fmt="json").collect())) == [(1, "a"), (2, None)]
    assert any(name.endswith(".json") for name in os.listdir(table))


def test_digest_dedup_keeps_the_same_messages(spark, ws, sf001):
    source = sensor_hops.TopicSource(topic="sensor-telemetry", folder=pipelines.topic_files(sf001))
    exact, hashed = ws.table("exact"), ws.table("hashed")
    tables.finish(sensor_hops.dedup_stream(spark, source, exact, ws.checkpoint("exact")))
    tables.finish(sensor_hops.dedup_stream(spark, source, hashed, ws.checkpoint("hashed"), exact=False))

    def kept(path):
        rows = tables.read_table(spark, path, ENVELOPE_SCHEMA).select("topic", "key", "value").collect()
        return Counter((r.topic, r.key and bytes(r.key), bytes(r.value)) for r in rows)

    assert kept(exact) == kept(hashed)


def test_files_with_old_modification_times_are_taken_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    target = (str(tmp_path / "table"), str(tmp_path / "checkpoint"))

    def land(name, age_days):
        file = landing / name
        file.write_text(f"{RIDE_HEADER}\n06-01-2025 8:00;06-01-2025 9:00;Negocio;A;B;3;{name}\n", encoding="utf-8")
        then = dt.datetime.now().timestamp() - age_days * 86_400
        os.utime(file, (then, then))
        tables.append(stream_ride_csv(spark, str(landing)), *target).awaitTermination()
        return sorted(r.PROPOSITO for r in spark.read.parquet(target[0]).collect())

    assert land("new.csv", 0) == ["new.csv"]
    assert land("old.csv", 30) == ["new.csv", "old.csv"]
    assert land("newer.csv", 0) == ["new.csv", "newer.csv", "old.csv"]


def test_day_replay_replaces_only_its_days(spark, ws, sf001):
    source = sensor_hops.TopicSource(pipelines.DEFAULT_TOPIC, folder=pipelines.topic_files(sf001))
    landing, silver = ws.table("landing"), ws.table("silver")
    tables.finish(sensor_hops.land(spark, source, landing, ws.checkpoint("landing")))
    right = sensor_hops.silver_by_day(spark, landing, F.lit(True))
    first, last, unlanded = dt.date(2025, 6, 29), dt.date(2025, 7, 2), dt.date(2025, 7, 1)
    wrong = right.where(F.col("day") == first)
    damaged = right.unionByName(wrong).unionByName(wrong.limit(3).withColumn("day", F.lit(unlanded)))
    damaged.withColumn("batch", F.lit("0")).write.partitionBy("day", "batch").parquet(silver)
    files = lambda: {row[0] for row in spark.read.parquet(silver).where(F.col("day") < first).select(F.input_file_name()).distinct().collect()}
    before = files()
    for _ in range(2):
        sensor_hops.replay_days(spark, landing, silver, first, last)
        stored = tables.read_table(spark, silver, sensor_hops.with_day(sensor_hops.SILVER_SCHEMA))
        assert_same_multiset(stored.collect(), right.select(stored.columns).collect())
    assert files() == before


def test_sql_over_stored_layers(spark, ws):
    ride = ("05-18-2025 9:07", "05-18-2025 9:30", "Negócio", "a", "b", "3.5", "Reunião")
    silver = ride_ops.bronze_to_silver(spark.createDataFrame([ride], list(RIDE_COLUMNS)))
    silver.write.parquet(ws.table("ride_silver"))
    tables.write_version(ride_ops.daily_summary(silver), ws.table("ride_gold"), 0)
    rows = query_layers(spark, ws, "SELECT s.LOCAL_FIM, g.DT_REFE FROM ride_silver s JOIN ride_gold g ON s.DATA_INICIO = g.DT_REFE")
    assert [tuple(row) for row in rows.collect()] == [("b", "2025-05-18")]


def test_files_and_line_tables_give_the_same_records(spark, tmp_path):
    """Made-up files with a blank first line, a line of blanks, odd quotes and a header only."""
    ride = "05-01-2025 8:00;05-01-2025 9:00;Negocio;A;B;3;x"
    files = {
        "blank.csv": ["", ride, "  ", "", ride + "\r"],
        "quotes.csv": [RIDE_HEADER, 'r;"a;b";"say ""hi"" ;";"";5";"open;c;d', '"', '"";x', ";", '"a"b;"c;d"'],
        "header.csv": [RIDE_HEADER],
    }
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("\n".join(lines).encode() + b"\n")
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    table = landing.lines_to_records(spark.createDataFrame(rows, "file_name string, line_no int, line string")).drop("field_count")
    found = Counter(map(tuple, read_ride_csv(spark, str(folder)).collect()))
    assert found == Counter(map(tuple, table.collect()))
    split = ("05-01-2025 8:00", "05-01-2025 9:00", "Negocio", "A", "B", "3", "x", "blank.csv")
    nothing = (None,) * 7
    assert found == {
        split: 2,
        ("  ", *nothing[1:], "blank.csv"): 1,
        ("r", "a;b", 'say "hi" ;', None, '5"', '"open', "c", "quotes.csv"): 1,
        ('"', *nothing[1:], "quotes.csv"): 1,
        (None, "x", *nothing[2:], "quotes.csv"): 1,
        (*nothing, "quotes.csv"): 1,
        ('"a"b', "c;d", *nothing[2:], "quotes.csv"): 1,
    }


def test_a_wrong_clock_does_not_end_the_windows_of_others(spark, ws):
    """Made-up readings, one of them dated 2099."""
    topic, table = ws.folder("topic"), ws.table("windows")
    source = sensor_hops.TopicSource(topic="t", folder=topic)

    def run(*times):
        rows = [(b"1", f'{{"sensor_id": "1", "ts": "{ts}", "temperature": 20.0}}'.encode(), "t", 0, i, dt.datetime(2025, 6, 3), 0) for i, ts in enumerate(times)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
        stats = sensor_hops.windowed_stats(sensor_ops.silver_typed(sensor_hops.topic_stream(spark, source)))
        write = sensor_hops.upsert_by_keys(spark, table, ("sensor_id", "window_start"))
        tables.finish(tables.replace_each_batch(stats, write, ws.checkpoint("windows"), table=table, output_mode="update"))
        return sum(r.readings for r in tables.read_latest(spark, table).collect())

    assert run("2025-06-02T10:00:00Z", "2099-01-01T00:00:00Z") == 1
    assert run("2025-06-02T10:01:00Z", "2025-05-31T10:00:00Z") == 3


def test_a_batch_writes_only_the_days_it_touches(spark, ws):
    table = ws.table("stats")
    keys = ("sensor_id", "hour")

    def merge(epoch, *rows):
        times = [(sensor, hour and dt.datetime.fromisoformat(hour), n) for sensor, hour, n in rows]
        tables.upsert_days(spark, spark.createDataFrame(times, "sensor_id string, hour timestamp, n int"), table, epoch, keys, "hour")
        latest = tables.read_latest(spark, table)
        return latest and sorted((r.sensor_id or "", r.hour.isoformat() if r.hour else "", r.n) for r in latest.collect())

    first, second = "2025-06-01T10:00:00", "2025-06-02T10:00:00"
    assert merge(0) is None
    assert merge(1, ("a", first, 1), ("b", first, 1), ("a", second, 1), (None, None, 1)) == [("", "", 1), ("a", first, 1), ("a", second, 1), ("b", first, 1)]
    expected = [("", "", 2), ("a", first, 1), ("a", second, 5), ("b", first, 1), ("c", second, 1)]
    assert merge(2, ("a", second, 5), ("c", second, 1), (None, None, 2)) == expected
    assert sorted(r.part for r in spark.read.parquet(f"{table}/rows/v=2").select(F.col("part").cast("string")).distinct().collect()) == ["2025-06-02", "none"]
    assert merge(2, ("a", second, 9)) == expected
    assert merge(3) == expected
    assert {r.n for r in tables.read_latest(spark, table, before=2).collect()} == {1}
    whole = ws.table("whole")
    tables.write_version(spark.range(3), whole, 0)
    with pytest.raises(ValueError, match="whole versions"):
        tables.upsert_days(spark, spark.createDataFrame([("a", None, 1)], "sensor_id string, hour timestamp, n int"), whole, 1, keys, "hour")
