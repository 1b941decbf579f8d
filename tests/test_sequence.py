"""Bucketed ordered computations against a plain in-memory pass.

The data is made up: one hot key with many rows spread over many buckets
(some empty, some holding fewer rows than the look-back), a few small keys,
and ties in the ordering value. Bucket widths are tiny so nearly every row
sits near a bucket edge.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tierflow.operators import sensors, sequence


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    out = []
    t = 0
    for i in range(600):  # hot key, irregular gaps including long silences
        t += rng.choice([0, 1, 1, 2, 3, 7, 40])
        out.append(("hot", t, i, rng.uniform(-5, 30)))
    for key in ("a", "b"):
        t = 0
        for i in range(25):
            t += rng.choice([1, 5, 60])
            out.append((key, t, i, rng.uniform(0, 10)))
    out.append(("single", 5, 0, 1.5))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, seq long, x double")


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=["k", "t", "seq", "x"]).sort_values(["k", "t", "seq"])
    return pdf


@pytest.mark.parametrize("width", [3, 10, 1000])
def test_rolling_mean_matches_sliding_window(frame, rows, width):
    got = sequence.rolling_mean(frame, ["k"], ["t", "seq"], F.col("t"), width, "x", 10)
    got = {(r.k, r.seq): (r.rolling_x, r.window_rows) for r in got.collect()}
    pdf = _expected(rows)
    pdf["mean"] = pdf.groupby("k")["x"].transform(lambda s: s.rolling(10, min_periods=1).mean())
    pdf["n"] = pdf.groupby("k")["x"].transform(lambda s: s.rolling(10, min_periods=1).count())
    assert len(got) == len(pdf)
    for r in pdf.itertuples():
        mean, n = got[(r.k, r.seq)]
        assert n == r.n and math.isclose(mean, r.mean, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("width", [3, 10, 1000])
def test_ewma_matches_recurrence(frame, rows, width):
    got = sequence.ewma(frame, ["k"], ["t", "seq"], F.col("t"), width, "x", 0.2)
    got = {(r.k, r.seq): r.ewma for r in got.collect()}
    pdf = _expected(rows)
    want = {}
    for key, group in pdf.groupby("k"):
        value = None
        for r in group.itertuples():
            value = r.x if value is None else 0.2 * r.x + 0.8 * value
            want[(key, r.seq)] = value
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), k


@pytest.mark.parametrize("width", [3, 1000])
def test_previous_and_carried_values(frame, rows, width):
    times = frame.select("k", "t").distinct()
    prev = sequence.with_previous(times, ["k"], "t", F.col("t"), width, "prev")
    got = {(r.k, r.t): r.prev for r in prev.collect()}
    want = {}
    for key, group in pd.DataFrame(rows, columns=["k", "t", "seq", "x"]).groupby("k"):
        distinct = sorted(set(group["t"]))
        for before, now in zip([None] + distinct[:-1], distinct):
            want[(key, now)] = before
    assert got == want

    starts = prev.withColumn("opens", F.when(F.col("prev").isNull() | (F.col("t") - F.col("prev") > 20), F.col("t")))
    carried = sequence.carry_latest(starts, ["k"], "t", F.col("t"), width, "opens", "start")
    got_start = {(r.k, r.t): r.start for r in carried.collect()}
    for key in {k for k, _ in want}:
        current = None
        for t in sorted(t for k, t in want if k == key):
            p = want[(key, t)]
            if p is None or t - p > 20:
                current = t
            assert got_start[(key, t)] == current


def test_sessions_and_silences_with_repeated_times(spark):
    # Made-up readings: repeated times on both sides of a long silence, tiny buckets.
    base = dt.datetime(2025, 6, 2, 0, 0, 0)
    seconds = [0, 0, 4000, 4000, 4000, 4100, 9000]
    rows = [("s", base + dt.timedelta(seconds=x), float(i)) for i, x in enumerate(seconds)]
    typed = spark.createDataFrame(rows, "sensor_id string, event_time timestamp, temperature double")
    for width in (60_000_000, 3_600_000_000):
        got = sorted((r.session_start, r.readings) for r in sensors.sessions(typed, width=width).collect())
        assert got == [(base, 2), (base + dt.timedelta(seconds=4000), 4), (base + dt.timedelta(seconds=9000), 1)]
        gaps = sorted((r.silent_from, r.silent_seconds) for r in sensors.silence_periods(typed, width=width).collect())
        assert gaps == [(base, 4000), (base + dt.timedelta(seconds=4100), 4900)]


def test_bucket_width_narrows_for_hot_keys(spark, frame):
    assert sequence.bucket_width(frame, ["k"], F.col("t"), 1000, max_rows=10_000) == 1000
    narrowed = sequence.bucket_width(frame, ["k"], F.col("t"), 1000, max_rows=60)
    assert 1 <= narrowed < 1000


def test_per_key_widths_narrow_only_the_hot_key(spark, frame, rows):
    widths = sequence.bucket_widths(frame, ["k"], F.col("t"), 1000, max_rows=60)
    narrowed = {r.k: r._width for r in widths.narrowed.collect()}
    assert set(narrowed) == {"hot"} and 1 <= narrowed["hot"] < 1000

    got = sequence.rolling_mean(frame, ["k"], ["t", "seq"], F.col("t"), widths, "x", 10)
    got = {(r.k, r.seq): (r.rolling_x, r.window_rows) for r in got.collect()}
    pdf = _expected(rows)
    pdf["mean"] = pdf.groupby("k")["x"].transform(lambda s: s.rolling(10, min_periods=1).mean())
    for r in pdf.itertuples():
        mean, n = got[(r.k, r.seq)]
        assert math.isclose(mean, r.mean, rel_tol=1e-9, abs_tol=1e-9)

    smoothed = {(r.k, r.seq): r.ewma for r in sequence.ewma(frame, ["k"], ["t", "seq"], F.col("t"), widths, "x", 0.2).collect()}
    for key, group in pdf.groupby("k"):
        value = None
        for r in group.itertuples():
            value = r.x if value is None else 0.2 * r.x + 0.8 * value
            assert math.isclose(smoothed[(key, r.seq)], value, rel_tol=1e-9, abs_tol=1e-9)
