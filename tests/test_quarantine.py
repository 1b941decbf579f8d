"""Typed silver and its quarantine, against payloads read with Python's JSON parser."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierflow.functions.payload import ENVELOPE_SCHEMA, MEASUREMENTS, PAYLOAD_FIELDS
from tierflow.operators import sensors
from tierflow.plans import pipelines
from tierflow.streaming import sensors as hops
from tierflow.streaming import tables
from tierflow.workspace import new_workspace

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
TIME = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def plainly_repaired(key, value):
    """The typed fields and the repaired names of a payload, or None where more than notation is wrong."""
    try:
        members = json.loads(value.decode("utf-8"), parse_int=lambda t: t, parse_float=lambda t: t) if value else None
    except ValueError:
        return None
    if not isinstance(members, dict):
        return None
    fields, repaired = {}, []
    for name in PAYLOAD_FIELDS:
        alike = [m for m in members if m.lower() == name]
        sent = members.get(name)
        if name not in members and len(alike) == 1:
            sent = members[alike[0]]
            if sent is not None:
                repaired.append(name)
        if name in MEASUREMENTS and sent is not None:
            is_text = isinstance(sent, str) and not re.search(rf'"{name}"\s*:\s*-?[\dN]', value.decode(), re.I)
            if is_text and not NUMBER.fullmatch(sent.strip(" ")):
                return None
            sent = float(sent)
            repaired += [name] if is_text and name not in repaired else []
        if name == "sensor_id" and sent is None and key is not None:
            sent = key.decode()
            repaired.append(name)
        if name == "ts" and sent is not None:
            match = TIME.fullmatch(sent)
            if not match:
                return None
            if (" " in sent or not match[4]) and name not in repaired:
                repaired.append(name)
            try:
                sent = dt.datetime.fromisoformat(f"{match[1]}T{match[2]}{(match[3] or '.0').ljust(7, '0')}{match[4] or 'Z'}").astimezone(dt.timezone.utc).replace(tzinfo=None)
            except ValueError:
                return None
        fields[name] = sent
    missing = any(fields[name] is None or (name in MEASUREMENTS and math.isnan(fields[name])) for name in ("sensor_id", "ts", *MEASUREMENTS))
    if missing or not (0 <= fields["humidity"] <= 100 and -90 <= fields["lat"] <= 90 and -180 <= fields["lon"] <= 180):
        return None
    return (*(fields[n] for n in ("sensor_id", "device_id")), fields["location"] or ("unknown" if fields["location"] is None else ""), fields["ts"], *(fields[n] for n in MEASUREMENTS), tuple(repaired))


GOOD = {"sensor_id": "7", "device_id": "d", "location": "Aé", "ts": "2025-06-02T04:17:11.5+00:00", "temperature": 20.5, "humidity": 50, "lat": 1.5, "lon": -2}


def made_up_messages():
    changes = [
        {"ts": "2025-06-02 04:17:11"}, {"ts": "2025-06-02T04:17:11.25"}, {"ts": "2025-06-02  04:17:11"}, {"ts": "soon"}, {"ts": "2025-06-31 04:17:11"}, {"temperature": " 2.5e1 "}, {"temperature": "hot"},
        {"temperature": "NaN"}, {"temperature": math.nan}, {"humidity": "150"}, {"lat": "-12,5"}, {"sensor_id": None}, {"location": None, "lon": "+3."}, {"Temperature": 3, "humidity": "40"},
    ]
    payloads = [json.dumps(GOOD | change) for change in changes[:-1]]
    renamed = {("Temperature" if k == "temperature" else "LAT" if k == "lat" else k): v for k, v in GOOD.items()}
    twice = {k: v for k, v in renamed.items()} | {"TEMPERATURE": 4}
    payloads += [json.dumps(renamed), json.dumps(renamed | {"LAT": "3"}), json.dumps(twice), json.dumps(GOOD | changes[-1]), json.dumps({k: v for k, v in GOOD.items() if k != "sensor_id"}), json.dumps(renamed) + " {}", "[]", "null", "", '{"sensor_id']
    keys = [b"9", None]
    return [(key and bytearray(key), bytearray(text.encode()), "t", 0, i * 2 + j, dt.datetime(2025, 6, 2 + i % 2), 0) for i, text in enumerate(payloads) for j, key in enumerate(keys)]


def test_releases_what_a_plain_reading_repairs(spark, odd_dir):
    stored = spark.read.parquet(f"{odd_dir}/sensor_messages.parquet").select(ENVELOPE_SCHEMA.names)
    messages = spark.createDataFrame(made_up_messages(), ENVELOPE_SCHEMA).unionByName(stored)
    rejected = sensors.quality_split(messages).where(F.size("reasons") > 0).select(ENVELOPE_SCHEMA.names)
    found = Counter()
    for r in sensors.repair_notation(rejected).where("released").collect():
        found[(r.partition, r.offset, r.sensor_id, r.device_id, r.location, r.event_time, r.temperature, r.humidity, r.lat, r.lon, tuple(r.repaired))] += 1
    expected = Counter()
    for r in rejected.collect():
        fields = plainly_repaired(r.key, r.value and bytes(r.value))
        if fields:
            expected[(r.partition, r.offset, *fields)] += 1
    assert found == expected
    assert len({repaired for *_, repaired in found}) >= 6


@pytest.fixture
def ws(spark):
    return new_workspace(spark, "quarantine-tests")


def _envelopes(df):
    return Counter((r.key and bytes(r.key), r.value and bytes(r.value), r.partition, r.offset) for r in df.collect())


def test_release_moves_each_message_once(spark, ws):
    topic, silver, quarantine = ws.folder("topic"), ws.table("silver"), ws.table("quarantine")
    rows = [*made_up_messages(), (bytearray(b"1"), bytearray(json.dumps(GOOD).encode()), "t", 0, 900, dt.datetime(2025, 6, 2), 0)]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)

    def run():
        tables.finish(hops.typed_silver_hop(spark, topic, silver, quarantine, ws.checkpoint("silver")))

    def state():
        held = tables.read_increments(spark, quarantine)
        return Counter(r.offset for r in tables.read_table(spark, silver, hops.TYPED_SCHEMA).collect()), _envelopes(held)

    messages.where("offset % 3 = 0").write.mode("append").parquet(topic)
    run()
    run()
    accepted, held = state()
    assert set(accepted) >= {900} and sum(accepted.values()) + sum(held.values()) == messages.where("offset % 3 = 0").count()
    hops.release_quarantined(spark, silver, quarantine)
    after = state()
    assert sum(after[0].values()) > sum(accepted.values()) and set(after[0].values()) == {1}
    hops.release_quarantined(spark, silver, quarantine)
    assert state() == after

    # A release that is cut short before quarantine has its new version is repeated without harm.
    messages.where("offset % 3 = 1").write.mode("append").parquet(topic)
    run()
    replace, tables.replace_increments = tables.replace_increments, lambda *_: None
    try:
        hops.release_quarantined(spark, silver, quarantine)
    finally:
        tables.replace_increments = replace
    messages.where("offset % 3 = 2").write.mode("append").parquet(topic)
    run()
    hops.release_quarantined(spark, silver, quarantine)
    in_silver, held = state()
    assert set(in_silver.values()) == {1}
    assert sum(in_silver.values()) + sum(held.values()) == len(rows)


def test_typed_silver_and_quarantine_hold_every_message(spark, ws, odd_dir):
    paths, quarantine = pipelines.sensor_paths(ws), ws.table("quarantine")
    source = hops.TopicSource(pipelines.DEFAULT_TOPIC, folder=pipelines.topic_files(odd_dir))
    for _ in range(2):
        silver = hops.run_typed_pipeline(spark, source, paths, quarantine)
    landed = tables.read_table(spark, paths.landing, ENVELOPE_SCHEMA)
    held = tables.read_increments(spark, quarantine)
    ids = lambda df: Counter((r.partition, r.offset) for r in df.select("partition", "offset").collect())
    assert ids(silver) + ids(held) == ids(landed)
    assert silver.where("sensor_id is null or event_time is null or temperature is null").isEmpty()
    assert held.where(F.array_contains("reasons", "sensor_id") & F.col("key").isNotNull()).isEmpty()


def test_checkpoints_stay_with_their_table(spark, ws, odd_dir):
    source = hops.TopicSource(pipelines.DEFAULT_TOPIC, folder=pipelines.topic_files(odd_dir))
    tables.finish(hops.land(spark, source, ws.table("a"), ws.checkpoint("a")))
    with pytest.raises(ValueError, match="belongs to"):
        hops.land(spark, source, ws.table("b"), ws.checkpoint("a"))
    with pytest.raises(ValueError, match="another checkpoint"):
        hops.land(spark, source, ws.table("a"), ws.checkpoint("b"))


def test_days_of_the_pipelines_silver_can_be_replayed(spark, ws, sf0001):
    paths = pipelines.sensor_paths(ws)
    topic = ws.folder("topic")
    source = hops.TopicSource(pipelines.DEFAULT_TOPIC, folder=topic)
    stored = spark.read.parquet(pipelines.topic_files(sf0001))
    stored.where("offset % 2 = 0").write.mode("append").parquet(topic)
    hops.run_pipeline(spark, source, paths)
    stored.where("offset % 2 = 1").write.mode("append").parquet(topic)
    tables.finish(hops.land(spark, source, paths.landing, paths.landing_checkpoint))
    hops.replay_pipeline_days(spark, paths, dt.date(2025, 6, 10), dt.date(2025, 6, 11))
    silver = hops.run_pipeline(spark, source, paths)
    digest = lambda df: Counter((r.partition, r.offset, r.sensor_id, r.ts) for r in df.collect())
    assert digest(silver) == digest(sensors.bronze_to_silver(stored))
