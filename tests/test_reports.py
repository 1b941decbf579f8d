"""Reports whose result is approximate, learned or written: checked by brute force."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import normalized
from tierflow.functions.payload import PAYLOAD_FIELDS, parse_event_time
from tierflow.functions.rides import RIDE_COLUMNS
from tierflow.functions.text import category_class, normalize_location
from tierflow.functions.timeparts import utc_date
from tierflow.operators import models, sensors
from tierflow.plans import pipelines, rides, sensors as sensor_jobs
from tierflow.sources.tables import ride_landing_lines, sensor_messages


def _ranks_ok(values, estimate, q):
    """The estimate is a data value whose rank lies within 0.01 n of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distance_quantiles_within_rank_error(spark, sf001):
    rows = rides.silver(spark, sf001).select(category_class(F.col("CATEGORIA")).alias("c"), "DISTANCIA").collect()
    by_category = {}
    for r in rows:
        if r.DISTANCIA is not None and math.isfinite(r.DISTANCIA):
            by_category.setdefault(r.c, []).append(r.DISTANCIA)
    got = rides.rides_distance_quantiles(spark, sf001).collect()
    assert {r.category for r in got} == set(by_category)
    for r in got:
        values = by_category[r.category]
        assert r.rides == len(values)
        assert _ranks_ok(values, r.p50, 0.5) and _ranks_ok(values, r.p90, 0.9)


def test_temperature_quantiles_within_rank_error(spark, sf001):
    typed = sensor_jobs.sensors_silver_typed(spark, sf001)
    rows = typed.select(normalize_location(F.col("location")).alias("l"), "temperature").collect()
    by_location = {}
    for r in rows:
        if r.temperature is not None and math.isfinite(r.temperature):
            by_location.setdefault(r.l, []).append(r.temperature)
    for r in sensor_jobs.sensor_temperature_quantiles(spark, sf001).collect():
        values = by_location[r.location]
        assert r.readings == len(values)
        for q, est in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _ranks_ok(values, est, q), (r.location, q)


def test_distinct_devices_within_five_percent(spark, sf001):
    silver = sensor_jobs.sensors_bronze_to_silver(spark, sf001).where(F.col("device_id").isNotNull())
    exact = {
        r.day: (r.n, r.d)
        for r in silver.groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("device_id").alias("d"))
        .collect()
    }
    got = sensor_jobs.sensor_approx_distinct_devices(spark, sf001).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        n, d = exact[r.day]
        assert r.messages == n and abs(r.distinct_devices - d) <= 0.05 * d


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", list: "array", dict: "object"}[type(v)]


def test_payload_field_report_matches_json_module(spark, sf001):
    want = Counter()
    for r in sensor_messages(spark, sf001).select("value").collect():
        if r.value is None:
            continue
        try:
            doc = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(doc, dict):
            for k, v in doc.items():
                want[(k, _json_type(v))] += 1
    got = sensor_jobs.sensor_payload_field_report(spark, sf001).collect()
    assert {(r.member, r.json_type): r.messages for r in got} == dict(want)
    assert all(r.declared == (r.member in PAYLOAD_FIELDS) for r in got)


def test_published_messages_parse_back_to_readings(spark, sf001):
    published = pipelines.sensor_publish(spark, sf001)
    readings = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    parsed = sensors.bronze_to_silver(
        published.select("key", "value", "topic", F.lit(0).alias("partition"), "offset",
                         F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    ).select(F.col("offset").alias("reading_id"), *PAYLOAD_FIELDS)
    assert normalized(parsed.collect()) == normalized(readings.collect())
    keys = published.select("offset", "key").collect()
    by_id = {r.reading_id: r.sensor_id for r in readings.select("reading_id", "sensor_id").collect()}
    for r in keys:
        assert (None if r.key is None else bytes(r.key).decode("utf-8")) == by_id[r.offset]


def test_daily_export_round_trips_and_reruns(spark, sf001, tmp_path):
    typed = sensor_jobs.sensors_silver_typed(spark, sf001)
    folder = str(tmp_path / "by_day")
    first = sensor_jobs.export_by_day(typed, folder)
    want = normalized(typed.collect())
    assert normalized(first.drop("day").collect()) == want
    again = sensor_jobs.export_by_day(typed, folder)
    assert normalized(again.drop("day").collect()) == want
    assert any(name == "day=__HIVE_DEFAULT_PARTITION__" for name in os.listdir(folder))


def _split(line):
    """Reference field splitter: ';' outside double quotes, enclosing quotes removed."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        out.append(f or None)
    return out


def test_file_audit_matches_line_by_line_count(spark, sf001):
    got = {r.file_name: r for r in rides.ride_file_audit(spark, sf001).collect()}
    lines = ride_landing_lines(spark, sf001).collect()
    per_file = {}
    for r in lines:
        per_file.setdefault(r.file_name, []).append(r)
    con = duckdb.connect()
    for name, rows in per_file.items():
        text = [(r.line_no, r.line[:-1] if r.line.endswith("\r") else r.line) for r in rows]
        records = [t for n, t in text if n > 1 and t != ""]
        fields = [_split(t) for t in records]
        g = got[name]
        assert g.lines == len(rows)
        assert g.records == len(records)
        assert g.blank_lines == sum(1 for n, t in text if n > 1 and t == "")
        assert g.bad_field_count == sum(1 for f in fields if len(f) != 7)
        starts = [f[0] for f in fields]
        bad = con.execute(
            "SELECT count(*) FILTER (WHERE NOT coalesce(regexp_full_match(s, '\\d{2}-\\d{2}-\\d{4} \\d{1,2}:\\d{2}')"
            " AND try_strptime(s, '%m-%d-%Y %H:%M') IS NOT NULL, false)) FROM unnest(?::VARCHAR[]) t(s)",
            [starts],
        ).fetchone()[0]
        assert g.bad_start == bad


def test_purpose_model_beats_majority_on_held_out_rides(spark):
    # Made-up rides whose purpose follows category and hour, with some noise.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        business = rng.random() < 0.5
        hour = int(rng.integers(7, 12)) if business else int(rng.integers(18, 23))
        purpose = ("Reunião" if rng.random() < 0.9 else "Visita") if business else (
            "Entregas" if rng.random() < 0.9 else "Reunião"
        )
        rows.append((f"03-{(i % 28) + 1:02d}-2025 {hour}:15", None, "Negócio" if business else "Pessoal",
                     f"place {i % 13}", f"place {i % 7}", f"{rng.uniform(1, 20):.2f}", purpose))
    ddl = ("DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, "
           "DISTANCIA string, PROPOSITO string")
    features = models.purpose_features(spark.createDataFrame(rows, ddl))
    train, test = features.randomSplit([0.8, 0.2], seed=3)
    model, labels = models.train_purpose_model(train)
    scored = models.predict_purposes(model, labels, test).select("purpose", "predicted_purpose").collect()
    accuracy = sum(r.purpose == r.predicted_purpose for r in scored) / len(scored)
    majority = max(Counter(r.purpose for r in scored).values()) / len(scored)
    assert accuracy > majority + 0.2


def test_forecast_extends_a_linear_trend(spark):
    # Made-up readings: temperature rising by exactly 0.5 degrees per hour.
    rows = [("s1", f"2025-06-02T{h:02d}:10:00Z", 20.0 + 0.5 * h) for h in range(10)] + [("s2", "2025-06-02T05:00:00Z", 18.0)]
    typed = spark.createDataFrame(rows, "sensor_id string, ts string, temperature double").select(
        "sensor_id", parse_event_time(F.col("ts")).alias("event_time"), "temperature"
    )
    got = {r.sensor_id: r for r in models.temperature_forecast(typed).collect()}
    assert math.isclose(got["s1"].forecast_temperature, 25.0) and got["s1"].hours_used == 10
    assert got["s2"].forecast_temperature == 18.0


def test_forecast_backtest_leaves_held_out_hours_out_of_the_fit(spark):
    # Made-up readings: ten hours on a line, of which the last two are held out and jump.
    steady = [20.0 + 0.5 * h for h in range(8)]
    rows = [("s1", h, t) for h, t in enumerate([*steady, 30.0, 20.0])] + [("few", h, 20.0) for h in range(4)] + [("flat", h * 3, 15.0) for h in range(5)]
    typed = spark.createDataFrame(rows, "sensor_id string, hour int, temperature double").select(
        "sensor_id", F.timestamp_seconds(F.col("hour") * 3600 + 1_750_000_000 // 3600 * 3600).alias("event_time"), "temperature"
    )
    got = {r.sensor_id: r for r in models.forecast_backtest(typed).collect()}
    assert set(got) == {"s1", "flat"}
    assert (got["flat"].test_hours, got["flat"].mean_abs_error, got["flat"].naive_abs_error) == (1, 0.0, 0.0)
    # The steady hours keep to their line, so the trend counts in full.
    slope, intercept = np.polyfit(range(9), [*steady, 30.0], 1)
    expected = (abs(24.0 - 30.0) + abs(intercept + 9 * slope - 20.0)) / 2
    assert got["s1"].test_hours == 2 and math.isclose(got["s1"].naive_abs_error, (6.5 + 10.0) / 2)
    assert math.isclose(got["s1"].mean_abs_error, expected, rel_tol=1e-9)


def test_anomaly_scores_flag_injected_faults(spark):
    # Made-up readings of two sensors with a few injected fault values.
    rng = np.random.default_rng(1)
    rows = []
    for sensor in ("a", "b"):
        for i in range(400):
            rows.append((sensor, i, float(rng.normal(25, 1)), float(rng.normal(60, 3))))
    faults = {("a", 400, -999.0, 60.0), ("b", 401, 25.0, 150.0)}
    rows += list(faults)
    typed = spark.createDataFrame(rows, "sensor_id string, offset long, temperature double, humidity double").select(
        "sensor_id", F.lit(None).cast("timestamp").alias("event_time"), F.lit(0).alias("partition"), "offset",
        "temperature", "humidity",
    )
    flagged = {(r.sensor_id, r.offset) for r in models.anomaly_scores(typed).where("is_anomaly").collect()}
    assert {("a", 400), ("b", 401)} <= flagged
    assert len(flagged) < 20


def test_profiles_separate_distinct_climates(spark):
    # Made-up per-sensor profiles: two clearly separated climates.
    rows = [(f"cold{i}", 100, 12.0 + i * 0.1, 80.0, 1.0, 2.0) for i in range(5)] + [
        (f"hot{i}", 100, 35.0 + i * 0.1, 30.0, 1.0, 2.0) for i in range(5)
    ]
    profiles = spark.createDataFrame(
        rows, "sensor_id string, readings long, mean_temperature double, mean_humidity double, "
        "temperature_stddev double, humidity_stddev double",
    )
    got = {r.sensor_id: r.profile for r in models.cluster_profiles(profiles, k=2).collect()}
    assert len({got[f"cold{i}"] for i in range(5)}) == 1
    assert len({got[f"hot{i}"] for i in range(5)}) == 1
    assert got["cold0"] != got["hot0"]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_late_files_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.file_name: (r.lag_days, r.days, r.earliest_day) for r in rides.rides_late_files(spark, data_dir).collect()}
    per_file = {}
    for r in ride_landing_lines(spark, data_dir).collect():
        per_file.setdefault(r.file_name, []).append(r)
    con = duckdb.connect()
    want = {}
    for name, rows in per_file.items():
        text = [(r.line[:-1] if r.line.endswith("\r") else r.line) for r in rows if r.line_no > 1]
        starts = [_split(t)[0] for t in text if t != ""]
        parsed = con.execute(
            "SELECT CASE WHEN regexp_full_match(s, '\\d{2}-\\d{2}-\\d{4} \\d{1,2}:\\d{2}') "
            "THEN try_strptime(s, '%m-%d-%Y %H:%M') END FROM unnest(?::VARCHAR[]) t(s)",
            [starts],
        ).fetchall()
        times = [p[0] for p in parsed if p[0] is not None]
        if not times:
            continue
        arrived = rows[0].arrived_at
        arrived = arrived.replace(tzinfo=None) if arrived.tzinfo is None else arrived.astimezone(dt.timezone.utc).replace(tzinfo=None)
        lag = (arrived - max(times)) // dt.timedelta(days=1)
        if lag > 7:
            days = sorted({t.date() for t in times})
            want[name] = (lag, len(days), days[0].isoformat())
    assert got == want


def test_purpose_accuracy_counts_only_held_out_rides(spark):
    # Made-up rides: purposes follow the category, except on the held-out 10th.
    ride = lambda day, category, purpose: (f"05-{day}-2025 9:00", f"05-{day}-2025 9:30", category, "a", "b", "2.0", purpose)
    rows = [ride("11", "Negocio", "Reunião")] * 5 + [ride("12", "Pessoal", "Lazer")] * 5
    rows += [ride("10", "Negocio", "reuniao "), ride("10", "Negocio", "Visita"), ride("10", "Pessoal", "Lazer"), ride("10", "outro", "Lazer")]
    rows += [ride("10", "Negocio", "12.5"), ride("10", "Negocio", "n/a"), ride("10", "Negocio", None)]
    found = models.purpose_accuracy(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RIDE_COLUMNS))).collect()
    by_category = {row.category: tuple(row)[1:] for row in found}
    assert by_category["negocio"] == (2, 1, 0.5, 0.5)
    assert by_category["pessoal"] == (1, 1, 1.0, 1.0)
    assert by_category["other"][0] == 1 and by_category["other"][3] == 0.0


def test_anomaly_scores_use_the_measurement_that_exists(spark):
    # Made-up readings of one sensor; the last three lack a measurement.
    rows = [("a", None, 0, i, 20.0 + i % 3, 50.0 + i % 5) for i in range(30)]
    rows += [("a", None, 0, 30, None, 500.0), ("a", None, 0, 31, 21.0, float("nan")), ("a", None, 0, 32, None, None)]
    typed = spark.createDataFrame(rows, "sensor_id string, event_time timestamp, partition int, offset long, temperature double, humidity double")
    got = {r.offset: r for r in models.anomaly_scores(typed).collect()}
    assert set(got) == set(range(32))
    assert got[30].is_anomaly and not got[31].is_anomaly
