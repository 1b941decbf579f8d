"""Column functions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierflow.functions.payload import encode_reading, is_json_object, parse_event_time, parse_payload
from tierflow.functions.rides import parse_distance, parse_ride_time, ride_day
from tierflow.functions.text import category_class, normalize_label, normalize_location, normalize_place
from tierflow.operators import sensors


def _one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_ride_time_is_strict(spark):
    cases = {
        "03-05-2024 7:05": "2024-03-05 07:05",
        "03-05-2024 07:05": "2024-03-05 07:05",
        "12-31-2024 23:59": "2024-12-31 23:59",
        "02-29-2024 0:00": "2024-02-29 00:00",
        "02-30-2024 7:05": None,
        "13-45-2025 1:00": None,
        "03-05-2024 24:00": None,
        "03-05-2024 7:60": None,
        "03-05-2024 7:05:09": None,
        "3-5-2024 7:05": None,
        "03-05-2024 7:5": None,
        " 03-05-2024 7:05": None,
        "2025-05-30 04:35": None,
        "": None,
        None: None,
    }
    df = _one_column(spark, list(cases)).select(
        "v", F.date_format(parse_ride_time(F.col("v")), "yyyy-MM-dd HH:mm").alias("t")
    )
    got = {r.v: r.t for r in df.collect()}
    assert got == cases


def test_ride_day_drops_time_of_day(spark):
    df = _one_column(spark, ["03-01-2024 23:50"]).select(ride_day(parse_ride_time(F.col("v"))).alias("d"))
    assert df.first().d == "2024-03-01"


def test_distance_accepts_decimal_point_only(spark):
    cases = {
        " 5.1 ": 5.1, "10": 10.0, "1.00": 1.0, "-8.8": -8.8, "+2": 2.0, "1e2": 100.0, ".5": 0.5,
        "99999": 99999.0, "5,1": None, "n/a": None, "": None, "NaN": None, "Infinity": None,
        "5d": None, "1_0": None, None: None,
    }
    df = _one_column(spark, list(cases)).select("v", parse_distance(F.col("v")).alias("d"))
    assert {r.v: r.d for r in df.collect()} == cases


def test_labels_ignore_case_blanks_and_accent_form(spark):
    decomposed = "Nego\u0301cio"  # 'o' followed by a combining acute accent
    cases = {
        "Negócio": "negocio", " negocio ": "negocio", "NEGÓCIO": "negocio", decomposed: "negocio",
        "Reunião": "reuniao", "Reuniao": "reuniao", "Çedilha": "cedilha", "   ": None, "": None, None: None,
        "Straße": "straße",
    }
    df = _one_column(spark, list(cases)).select("v", normalize_label(F.col("v")).alias("n"))
    assert {r.v: r.n for r in df.collect()} == cases


def test_category_classes(spark):
    cases = {"Negócio": "negocio", "pessoal ": "pessoal", "Outro": "other", " ": "none", None: "none"}
    df = _one_column(spark, list(cases)).select("v", category_class(F.col("v")).alias("c"))
    assert {r.v: r.c for r in df.collect()} == cases


def test_places_collapse_blanks_and_keep_accents(spark):
    cases = {"  Centro   Empresarial Alvorada ": "centro empresarial alvorada", "Vila Çoto 3": "vila çoto 3", None: None}
    df = _one_column(spark, list(cases)).select("v", normalize_place(F.col("v")).alias("p"))
    assert {r.v: r.p for r in df.collect()} == cases


def test_locations_fold_accents(spark):
    cases = {" Estância Quari 7": "estancia quari 7", "Estância Quari 7": "estancia quari 7", "unknown": "unknown"}
    df = _one_column(spark, list(cases)).select("v", normalize_location(F.col("v")).alias("l"))
    assert {r.v: r.l for r in df.collect()} == cases


def _parse(spark, payloads):
    rows = [(None if p is None else bytearray(p),) for p in payloads]
    df = spark.createDataFrame(rows, "value binary")
    return [r.p for r in df.select(parse_payload(F.col("value")).alias("p")).collect()]


def test_payload_fields_fail_one_at_a_time(spark):
    parsed = _parse(
        spark,
        [
            b'{"sensor_id": 417, "temperature": "23.5", "humidity": 50, "lat": NaN, "battery": 3}',
            b'{"Temperature": 3, "temperature": 1e2, "location": "S\\u00e3o"}',
            b'{"sensor_id": "7", "ts": "2025-06-02T17:15:38Z", "lon": -12.5}',
        ],
    )
    first, second, third = parsed
    assert first.sensor_id == "417" and first.temperature is None and first.humidity == 50.0
    assert math.isnan(first.lat)
    assert second.temperature == 100.0 and second.location == "São"
    assert third.sensor_id == "7" and third.ts == "2025-06-02T17:15:38Z" and third.lon == -12.5


def test_broken_payloads_give_null_fields(spark):
    # Made-up broken payloads: truncated, text after the object, plain text, JSON null, array, empty, invalid UTF-8.
    payloads = [b'{"sensor_id": "1"', b'{"sensor_id": "1"} xyz', b"hot", b"null", b"[]", b"", b'{"location": "S\xe3o"}', None]
    for p in _parse(spark, payloads):
        assert p is None or all(v is None for v in p)


def test_json_object_detection(spark):
    texts = ['{"a": 1}', '{"t": NaN, "u": 2}', "[]", "null", '{"a": 1', "", None]
    df = _one_column(spark, texts).select("v", is_json_object(F.col("v")).alias("o"))
    got = {r.v: r.o for r in df.collect()}
    assert got['{"a": 1}'] and got['{"t": NaN, "u": 2}']
    assert not any(got[t] for t in ["[]", "null", '{"a": 1', ""])


def test_event_time_forms(spark):
    cases = {
        "2025-06-02T17:15:38.935655+00:00": "2025-06-02 17:15:38.935655",
        "2025-06-19T22:52:42.655+02:00": "2025-06-19 20:52:42.655",
        "2025-06-23T11:39:16Z": "2025-06-23 11:39:16",
        "2025-06-23T11:39:16.1-03:00": "2025-06-23 14:39:16.1",
        "2025-06-23 11:39:16+00:00": None,
        "2025-06-23T11:39:16": None,
        "2025-02-30T11:39:16Z": None,
        "1750000000": None,
        "soon": None,
        "": None,
    }
    df = _one_column(spark, list(cases)).select(
        "v", F.date_format(parse_event_time(F.col("v")), "yyyy-MM-dd HH:mm:ss[.SSSSSS]").alias("t")
    )
    got = {r.v: r.t for r in df.collect()}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert got[text].rstrip("0").rstrip(".") == want.rstrip("0").rstrip("."), text


def test_encoding_round_trips_exactly(spark):
    rows = [
        ("417", "d-1", 'quote " and \\ back', "2025-06-02T17:15:38Z", 23.5, float("nan"), float("inf"), float("-inf")),
        (" 9", None, "São Paulo", None, None, 1e-7, -0.0, 180.0),
        ("1", "d-2", "x", "t", 0.1 + 0.2, 1e308, -90.0, 5e-324),
    ]
    ddl = (
        "sensor_id string, device_id string, location string, ts string, "
        "temperature double, humidity double, lat double, lon double"
    )
    df = spark.createDataFrame(rows, ddl)
    back = df.select(parse_payload(encode_reading()).alias("p")).select("p.*").collect()
    for want, got in zip(rows, back):
        for w, g in zip(want, got):
            if isinstance(w, float) and math.isnan(w):
                assert math.isnan(g)
            else:
                assert w == g
    text = df.select(encode_reading().cast("string").alias("j")).first().j
    assert '"humidity":NaN' in text and '"lat":Infinity' in text and '"lon":-Infinity' in text


def test_quoted_special_numbers_are_text(spark):
    # Made-up payloads: numbers given as the strings "NaN" and "Infinity".
    rows = [(bytearray(b"1"), bytearray(b'{"sensor_id": "1", "temperature": "NaN", "humidity": "Infinity", "lat": NaN}'),
             "t", 0, 1, None, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    silver = sensors.bronze_to_silver(df).first()
    assert silver.temperature is None and silver.humidity is None and math.isnan(silver.lat)
    checked = sensors.quality_split(df).first()
    assert "payload" in checked.reasons and checked.temperature is None


def _reference_fold(text):
    """Trim spaces, lower-case, decompose (NFD) and drop nonspacing marks."""
    decomposed = unicodedata.normalize("NFD", text.strip(" ").lower())
    folded = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    return folded or None


def test_label_folding_matches_unicode_decomposition(spark):
    letters = "".join(
        chr(cp) for cp in list(range(0x41, 0x5B)) + list(range(0xC0, 0x180)) + list(range(0x386, 0x3CF))
        if unicodedata.category(chr(cp)).startswith("L") and chr(cp).lower().upper() == chr(cp).upper()
        and len(chr(cp).lower()) == 1
    )
    marks = "".join(chr(cp) for cp in (0x300, 0x301, 0x302, 0x303, 0x308, 0x327))
    alphabet = st.sampled_from(list(letters + marks + "  "))
    samples = []

    @settings(max_examples=300, derandomize=True)
    @given(st.text(alphabet=alphabet, max_size=12))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in samples], "v string").select("v", normalize_label(F.col("v")).alias("n"))
    for r in df.collect():
        assert r.n == _reference_fold(r.v), repr(r.v)


def _reference_ride_time(text):
    match = re.fullmatch(r"(\d{2})-(\d{2})-(\d{4}) (\d{1,2}):(\d{2})", text or "")
    if not match:
        return None
    month, day, year, hour, minute = (int(g) for g in match.groups())
    try:
        return dt.datetime(year, month, day, hour, minute).strftime("%Y-%m-%d %H:%M")
    except ValueError:
        return None


def test_ride_time_matches_calendar_rules(spark):
    samples = []
    fields = st.tuples(
        st.integers(0, 14), st.integers(0, 33), st.integers(1999, 2101), st.integers(0, 25), st.integers(0, 61),
        st.booleans(), st.sampled_from(["", " ", "x", ":00"]),
    )

    @settings(max_examples=400, derandomize=True)
    @given(fields)
    def collect(parts):
        month, day, year, hour, minute, pad_hour, tail = parts
        hour_text = f"{hour:02d}" if pad_hour else str(hour)
        samples.append(f"{month:02d}-{day:02d}-{year:04d} {hour_text}:{minute:02d}{tail}")

    collect()
    df = _one_column(spark, samples).select(
        "v", F.date_format(parse_ride_time(F.col("v")), "yyyy-MM-dd HH:mm").alias("t")
    )
    for r in df.collect():
        assert r.t == _reference_ride_time(r.v), r.v


def _reference_distance(text):
    if text is None:
        return None
    trimmed = text.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", trimmed):
        return None
    return float(trimmed)


def test_distance_parsing_matches_a_decimal_reader(spark):
    samples = []
    pieces = st.sampled_from(["", " ", "-", "+", "1", "0", "9", ".", ",", "e", "E", "5", "n/a", "x", "00"])

    @settings(max_examples=400, derandomize=True)
    @given(st.lists(pieces, max_size=6))
    def collect(parts):
        samples.append("".join(parts))

    collect()
    df = _one_column(spark, samples).select("v", parse_distance(F.col("v")).alias("d"))
    for r in df.collect():
        assert r.d == _reference_distance(r.v), repr(r.v)


def test_payload_is_one_object_with_ids_as_written(spark):
    payload = '{"sensor_id": 4.17e2, "device_id": "a}b", "temperature": 2.50, "lat": NaN}'
    texts = [payload, payload + " ", payload + " {}", payload + "}", payload + "," + payload, "[" + payload + "]", '{"sensor_id": 1.50}', '{"sensor_id": 417}', '{"sensor_id": "1.50"}', '{"device_id": {"sensor_id": 2.50}, "sensor_id": 3.0}']
    df = spark.createDataFrame([(i, bytearray(t, "utf-8")) for i, t in enumerate(texts)], "offset long, value binary")
    envelope = df.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    ids = ["4.17e2", "4.17e2", None, None, None, None, "1.50", "417", "1.50", "3.0"]
    assert [r.sensor_id for r in sensors.bronze_to_silver(envelope).orderBy("offset").collect()] == ids
    checked = sensors.quality_split(envelope).orderBy("offset").collect()
    assert [r.sensor_id for r in checked] == ids
    assert ["payload" in r.reasons for r in checked] == [i is None for i in ids]
