"""Sensor message transforms: silver, typed silver, quality split and reports.

Inputs are DataFrames in the topic envelope schema (``key, value, topic,
partition, offset, timestamp, timestampType``). Parsing is one ``from_json``
per message; everything else is built-in expressions, aggregations with map-side
combine, and the skew-safe ordered helpers of ``tierflow.operators.sequence``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.payload import (
    ENVELOPE_COLUMNS,
    JSON_OPTIONS,
    MEASUREMENTS,
    PAYLOAD_FIELDS,
    PAYLOAD_SCHEMA,
    bare_numbers_as_zero,
    encode_reading,
    is_json_object,
    is_one_object,
    number_field,
    parse_event_time,
    parse_payload_text,
    payload_field,
    payload_text,
)
from tierflow.functions.rides import parse_distance
from tierflow.functions.text import normalize_location
from tierflow.functions.timeparts import seconds_between, utc_date, utc_hour_start
from tierflow.operators import sequence
from tierflow.operators.joins import join_per_key
from tierflow.workspace import checkpoint_root

# Normal operating ranges, inclusive.
TEMPERATURE_RANGE = (10.0, 40.0)
HUMIDITY_RANGE = (20.0, 95.0)
LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)
NORMAL_RANGES = {
    "temperature": TEMPERATURE_RANGE,
    "humidity": HUMIDITY_RANGE,
    "lat": LAT_RANGE,
    "lon": LON_RANGE,
}

# Ordered per-sensor work runs per sensor and bucket of event time: an hour by
# default, narrower when one sensor's hour would be too big for one task.
HOUR_MICROS = 3_600_000_000


def event_bucket_widths(messages: DataFrame) -> sequence.BucketWidths:
    """Event-time bucket widths per sensor for ordered per-sensor jobs over ``messages``.

    An hour for every sensor except those whose busiest hour would overload a
    task, which get proportionally narrower buckets. Sized from the raw
    envelopes (key text and message time stand in for sensor id and reading
    time), which needs no payload parsing: a scan of two small columns and
    one map-side combined count per key and hour.
    """
    return sequence.bucket_widths(
        messages,
        ["sensor_id"],
        F.unix_micros("timestamp"),
        HOUR_MICROS,
        key_columns=[F.col("key").cast("string").alias("sensor_id")],
    )


def _between(c: Column, bounds: tuple[float, float]) -> Column:
    return (c >= bounds[0]) & (c <= bounds[1])


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _not_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# --------------------------------------------------------------------- silver


def parsed_once(payload: Column) -> Column:
    """Evaluate an expensive per-row expression exactly once.

    Spark pushes filters below projections by inlining the projected
    expression into each predicate, so a filter on three payload fields would
    parse the JSON three more times. Exploding a one-element array yields the
    same single row but is a generator, which filters are not pushed through.
    """
    return F.explode(F.array(payload))


def bronze_to_silver(messages: DataFrame) -> DataFrame:
    """Flatten the JSON payload beside the envelope; ``value`` is dropped."""
    text = payload_text(F.col("value"))
    parsed = messages.select(
        "key",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        parsed_once(F.struct(text.alias("text"), parse_payload_text(text).alias("p"))).alias("_t"),
    )
    fields = [payload_field(F.col("_t.p"), F.col("_t.text"), f).alias(f) for f in PAYLOAD_FIELDS]
    return parsed.select("key", "topic", "partition", "offset", "timestamp", "timestampType", *fields)


def typed(silver: DataFrame, *more: str | Column) -> DataFrame:
    """Typed silver: key as text, payload time as a UTC instant, defaults filled.

    ``sensor_id`` falls back to the key text and ``location`` to 'unknown';
    measurements stay as parsed (NULL stays NULL). Columns named in ``more``
    follow.
    """
    key_text = F.col("key").cast("string")
    return silver.select(
        key_text.alias("key_text"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.coalesce(F.col("sensor_id"), key_text).alias("sensor_id"),
        "device_id",
        F.coalesce(F.col("location"), F.lit("unknown")).alias("location"),
        parse_event_time(F.col("ts")).alias("event_time"),
        *MEASUREMENTS,
        *more,
    )


def silver_typed(messages: DataFrame) -> DataFrame:
    return typed(bronze_to_silver(messages))


def distinct_readings(typed_rows: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """``columns`` of the readings that meet ``condition``, with repeated envelopes kept once.

    Topic, partition and offset name a message, so only they and the few typed
    columns are shuffled, never the payload.
    """
    named = list(dict.fromkeys(["topic", "partition", "offset", "timestamp", *columns]))
    return typed_rows.where(condition).select(*named).distinct().select(*columns)


_CORRUPT = "_corrupt"
_CHECKED_SCHEMA = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])


def quality_split(messages: DataFrame) -> DataFrame:
    """Silver columns, the raw value and ``reasons``: the data-contract rules broken.

    Rules in order: 'payload' (value NULL, empty, not valid UTF-8, not a JSON
    object, or text where a number belongs), 'sensor_id', 'ts' (no time under
    the typed-silver rule), 'temperature' (NULL or NaN), 'humidity' (NULL,
    NaN or outside 0-100) and 'coordinates' (NULL, NaN or outside the globe).
    """
    text = payload_text(F.col("value"))
    parsed = F.from_json(
        F.when(is_one_object(text), text),
        _CHECKED_SCHEMA,
        {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT},
    )
    base = messages.select(
        "key", "topic", "partition", "offset", "timestamp", "timestampType", "value",
        parsed_once(F.struct(text.alias("text"), parsed.alias("p"))).alias("_t"),
    ).select(
        "key", "topic", "partition", "offset", "timestamp", "timestampType", "value",
        F.col("_t.text").alias("_text"), F.col("_t.p").alias("_p"),
    ).select(
        "key", "topic", "partition", "offset", "timestamp", "timestampType",
        *[payload_field(F.col("_p"), F.col("_text"), f).alias(f) for f in PAYLOAD_FIELDS],
        "value", "_text", F.col(f"_p.{_CORRUPT}").alias(_CORRUPT),
        reduce(
            lambda a, b: a | b,
            [F.col(f"_p.{f}").isNotNull() & number_field(F.col(f"_p.{f}"), F.col("_text"), f).isNull() for f in MEASUREMENTS],
        ).alias("_quoted_special"),
    )

    def nan_or_null(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c)

    bad_payload = (
        F.col("_text").isNull() | ~is_one_object(F.col("_text")) | F.col(_CORRUPT).isNotNull() | F.col("_quoted_special")
    )
    bad_coordinates = (
        nan_or_null("lat") | nan_or_null("lon")
        | ~_between(F.col("lat"), LAT_RANGE) | ~_between(F.col("lon"), LON_RANGE)
    )
    rules = [
        ("payload", bad_payload),
        ("sensor_id", F.col("sensor_id").isNull()),
        ("ts", parse_event_time(F.col("ts")).isNull()),
        ("temperature", nan_or_null("temperature")),
        ("humidity", nan_or_null("humidity") | ~_between(F.col("humidity"), (0.0, 100.0))),
        ("coordinates", bad_coordinates),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules])
    )
    checked = base.select(*base.columns, parsed_once(reasons).alias("reasons"))
    return checked.drop("_text", _CORRUPT, "_quoted_special")


def typed_quality(messages: DataFrame, id_from_key: bool = True) -> DataFrame:
    """Typed silver beside the envelope, with the ``reasons`` of ``quality_split``.

    With ``id_from_key`` a missing sensor id is only a fault where the key is
    missing too.
    """
    reasons = F.col("reasons")
    if id_from_key:
        reasons = F.when(F.col("key").isNotNull(), F.array_remove(reasons, "sensor_id")).otherwise(reasons)
    return typed(quality_split(messages), "key", "value", "timestampType", reasons.alias("reasons"))


# The members of a payload as text, whatever their type.
_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])


def _only_alike(names: Column, field: str) -> Column:
    """The one member name that differs from ``field`` just in case; NULL if there are several, or ``field`` itself."""
    alike = F.filter(names, lambda name: F.lower(name) == field)
    return F.when(~F.array_contains(names, field) & (F.size(alike) == 1), alike[0])


def repair_notation(messages: DataFrame) -> DataFrame:
    """Read quarantined messages with allowance for their notation.

    Adds typed silver columns, ``repaired`` (the fields whose value needed it,
    in payload order) and ``released``: whether nothing else is wrong. Allowed
    are a member name in other case, if no other member has the field's name or
    a similar one, a measurement given as text, a space for the ``T`` of a time,
    a time without offset (UTC), and a missing sensor id where the key has it.
    """
    text = payload_text(F.col("value"))
    names = F.json_object_keys(bare_numbers_as_zero(F.when(is_one_object(text), text)))
    read = messages.select("*", parsed_once(F.struct(text.alias("text"), names.alias("names"))).alias("_r"))
    renamed, body = [], F.col("_r.text")
    for field in PAYLOAD_FIELDS:
        other = _only_alike(F.col("_r.names"), field)
        renamed.append(other.isNotNull().alias(field))
        member = F.concat(F.lit('"'), other, F.lit(r'"(?=\s*:)'))
        # Where nothing is renamed, the pattern matches nowhere.
        body = F.regexp_replace(body, F.coalesce(member, F.lit("(?!)")), F.lit(f'"{field}"'))
    body = F.when(F.col("_r.names").isNotNull(), body)
    named = read.select(messages["*"], parsed_once(F.struct(body.alias("text"), F.struct(*renamed).alias("renamed"))).alias("_n"))
    parsed = F.struct("_n.text", "_n.renamed", parse_payload_text(F.col("_n.text")).alias("p"), F.from_json("_n.text", _TEXT_SCHEMA, JSON_OPTIONS).alias("s"))
    rows = named.select(messages["*"], parsed_once(parsed).alias("_p"))

    key_text = F.col("key").cast("string")
    as_sent = {name: payload_field(F.col("_p.p"), F.col("_p.text"), name) for name in PAYLOAD_FIELDS}
    in_iso = F.regexp_replace("_p.p.ts", r"^(\d{4}-\d{2}-\d{2}) (?=\d)", "$1T")
    in_iso = F.when(in_iso.rlike(r"T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"), F.concat(in_iso, F.lit("Z"))).otherwise(in_iso)
    right = {name: F.coalesce(as_sent[name], parse_distance(F.col(f"_p.s.{name}"))) for name in MEASUREMENTS}
    right |= {"sensor_id": F.coalesce(as_sent["sensor_id"], key_text), "device_id": as_sent["device_id"], "location": as_sent["location"], "ts": parse_event_time(in_iso)}
    before = as_sent | {"ts": parse_event_time(F.col("_p.p.ts"))}
    changed = [F.when(right[name].isNotNull() & (F.col(f"_p.renamed.{name}") | before[name].isNull()), F.lit(name)) for name in PAYLOAD_FIELDS]
    repaired = rows.select(
        messages["*"], key_text.alias("key_text"), right["sensor_id"].alias("sensor_id"), right["device_id"].alias("device_id"),
        F.coalesce(right["location"], F.lit("unknown")).alias("location"), right["ts"].alias("event_time"), *(right[name].alias(name) for name in MEASUREMENTS),
        F.array_compact(F.array(*changed)).alias("repaired"), F.col("_p.text").isNotNull().alias("_object"),
    )
    complete = F.col("_object") & F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()
    in_bounds = (F.col("temperature").isNotNull() & ~F.isnan("temperature")) & _between(F.col("humidity"), (0.0, 100.0)) & _between(F.col("lat"), LAT_RANGE) & _between(F.col("lon"), LON_RANGE)
    return repaired.withColumn("released", complete & F.coalesce(in_bounds, F.lit(False))).drop("_object")


# ------------------------------------------------------------ deduplication


def redelivery_dedup(messages: DataFrame) -> DataFrame:
    """Keep the first delivery of every distinct (topic, key, value) message.

    Groups are single messages and their redeliveries, so grouping on the
    full payload never concentrates a hot sensor. "First" is the least
    (timestamp, partition, offset). Messages without a value are only
    collapsed with exact copies of their whole envelope.
    """
    with_value = messages.where(F.col("value").isNotNull())
    first = with_value.groupBy("topic", "key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset", "timestampType")).alias("_first")
    )
    kept = first.select("key", "value", "topic", "_first.*").select(*ENVELOPE_COLUMNS)
    without_value = messages.where(F.col("value").isNull()).dropDuplicates(list(ENVELOPE_COLUMNS))
    return kept.unionByName(without_value)


# -------------------------------------------------------------------- reports


def hourly_stats(typed_rows: DataFrame) -> DataFrame:
    """Readings and min/max/mean temperature and humidity per sensor and UTC hour."""
    t, h = _not_nan(F.col("temperature")), _not_nan(F.col("humidity"))
    return (
        typed_rows.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("sensor_id", utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(t).alias("min_temperature"),
            F.max(t).alias("max_temperature"),
            F.avg(t).alias("mean_temperature"),
            F.min(h).alias("min_humidity"),
            F.max(h).alias("max_humidity"),
            F.avg(h).alias("mean_humidity"),
        )
    )


def hourly_series(typed_rows: DataFrame, longest_gap: int = 24) -> DataFrame:
    """A regular hourly temperature series per sensor, from readings within the normal range.

    Hours without readings lie on the straight line between the means around
    them, if these are at most ``longest_gap`` hours apart; longer gaps stay.
    """
    usable = F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & _between(F.col("temperature"), TEMPERATURE_RANGE)
    hour = utc_hour_start(F.col("event_time"))
    hourly = typed_rows.where(usable).groupBy("sensor_id", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temperature"))
    # One row per sensor and hour, so the busiest sensor has no more than the others.
    order = Window.partitionBy("sensor_id").orderBy("hour_start")
    after = F.struct(F.lead("hour_start").over(order).alias("hour"), F.lead("temperature").over(order).alias("temperature"))
    ahead = hourly.withColumn("after", after).withColumn("hours", (seconds_between(F.col("hour_start"), F.col("after.hour")) / 3600).cast("int"))
    steps = F.when(F.col("hours").between(2, longest_gap), F.sequence(F.lit(0), F.col("hours") - 1)).otherwise(F.array(F.lit(0)))
    filled = ahead.withColumn("step", F.explode(steps))
    between = F.col("temperature") + (F.col("after.temperature") - F.col("temperature")) * F.col("step") / F.col("hours")
    return filled.select(
        "sensor_id",
        F.timestamp_micros(F.unix_micros("hour_start") + F.col("step") * F.lit(HOUR_MICROS)).alias("hour_start"),
        F.when(F.col("step") == 0, F.col("readings")).otherwise(0).alias("readings"),
        F.when(F.col("step") == 0, F.col("temperature")).otherwise(between).alias("temperature"),
    )


def _in_range(name: str) -> Column:
    c = F.col(name)
    return F.when(_between(c, NORMAL_RANGES[name]), c)


def daily_location_stats(typed_rows: DataFrame) -> DataFrame:
    """Messages, distinct sensors and in-range means per UTC day and location."""
    return (
        typed_rows.where(F.col("event_time").isNotNull())
        .groupBy(
            utc_date(F.col("event_time")).alias("day"),
            normalize_location(F.col("location")).alias("location"),
        )
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.avg(_in_range("temperature")).alias("mean_temperature"),
            F.avg(_in_range("humidity")).alias("mean_humidity"),
        )
    )


def offset_gaps(messages: DataFrame, width: int = 1 << 20) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets per partition."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    with_prev = sequence.with_previous(
        offsets, ["topic", "partition"], "offset", F.col("offset"), width, out="_prev"
    )
    return with_prev.where(F.col("offset") - F.col("_prev") > 1).select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def arrival_lag(typed_rows: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Per sensor: lag from device time to message time, and late/early counts."""
    lag = seconds_between(F.col("event_time"), F.col("timestamp"))
    return (
        typed_rows.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("_lag", lag)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("_lag").alias("mean_lag_seconds"),
            F.min("_lag").alias("min_lag_seconds"),
            F.max("_lag").alias("max_lag_seconds"),
            F.count_if(F.col("_lag") > late_after_seconds).alias("late_readings"),
            F.count_if(F.col("_lag") < 0).alias("ahead_readings"),
        )
    )


def out_of_range_alerts(typed_rows: DataFrame) -> DataFrame:
    """One row per measurement that is NaN or outside its normal range."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measurement"), F.col(m).alias("reading")) for m in MEASUREMENTS])
    )
    exploded = typed_rows.select("sensor_id", "event_time", "partition", "offset", cells.alias("_m")).select(
        "sensor_id", "event_time", "partition", "offset", "_m.measurement", "_m.reading"
    )
    outside = F.lit(False)
    for name, (low, high) in NORMAL_RANGES.items():
        outside = outside | ((F.col("measurement") == name) & ((F.col("reading") < low) | (F.col("reading") > high)))
    return exploded.where(F.col("reading").isNotNull() & (F.isnan("reading") | outside))


def silence_periods(
    typed_rows: DataFrame, min_seconds: int = 3600, width: int | sequence.BucketWidths | None = None
) -> DataFrame:
    """Gaps of more than ``min_seconds`` between a sensor's consecutive distinct times.

    Repeated readings at one time are consecutive rows with a zero gap, so each
    silence is reported once.
    """
    rows = typed_rows.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time"
    )
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    micros = F.unix_micros("event_time")
    width = width or sequence.bucket_widths(rows, ["sensor_id"], micros, HOUR_MICROS)
    with_prev = sequence.with_previous(rows, ["sensor_id"], "event_time", micros, width, out="_prev")
    gap = F.unix_micros("event_time") - F.unix_micros("_prev")
    return with_prev.where(gap > min_seconds * 1_000_000).select(
        "sensor_id",
        F.col("_prev").alias("silent_from"),
        F.col("event_time").alias("silent_until"),
        F.floor(gap / 1_000_000).cast("long").alias("silent_seconds"),
    )


def sessions(
    typed_rows: DataFrame, gap_seconds: int = 1800, width: int | sequence.BucketWidths | None = None
) -> DataFrame:
    """Activity sessions per sensor, split where readings are more than ``gap_seconds`` apart.

    A reading opens a session when it comes more than ``gap_seconds`` after
    the previous reading of its sensor; every reading then takes the latest
    opening time at or before its own, and sessions are ordinary groups
    aggregated with map-side combine.
    """
    rows = typed_rows.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", "temperature"
    )
    # The ordered passes read the readings several times; parse them once.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    micros = F.unix_micros("event_time")
    width = width or sequence.bucket_widths(rows, ["sensor_id"], micros, HOUR_MICROS)
    rows = sequence.with_previous(rows, ["sensor_id"], "event_time", micros, width, "_prev")
    opens = F.col("_prev").isNull() | (micros - F.unix_micros("_prev") > gap_seconds * 1_000_000)
    rows = rows.withColumn("_opens", F.when(opens, F.col("event_time")))
    rows = sequence.carry_latest(rows, ["sensor_id"], "event_time", micros, width, "_opens", "session_start")
    return rows.groupBy("sensor_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
        F.avg(_not_nan(F.col("temperature"))).alias("mean_temperature"),
    )


_READING_ORDER = ("event_time", "timestamp", "partition", "offset")


def _ordered_readings(messages: DataFrame) -> DataFrame:
    """Distinct readings with a sensor, a time and a finite temperature, checkpointed.

    The ordered helpers read their input several times (bucket tails,
    edges, the windows themselves); a checkpoint of these six narrow columns
    replaces repeated deduplication and payload parsing.
    """
    usable = F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & _finite(F.col("temperature"))
    readings = distinct_readings(
        silver_typed(messages), usable, "sensor_id", "event_time", "timestamp", "partition", "offset", "temperature"
    )
    checkpoint_root(readings.sparkSession)
    return readings.checkpoint()


def rolling_average(
    messages: DataFrame, rows: int = 10, width: int | sequence.BucketWidths | None = None
) -> DataFrame:
    """Per sensor, mean temperature of each reading and the ``rows - 1`` before it."""
    readings = _ordered_readings(messages)
    width = width or event_bucket_widths(messages)
    rolled = sequence.rolling_mean(
        readings, ["sensor_id"], _READING_ORDER, F.unix_micros("event_time"), width, "temperature", rows
    )
    return rolled.select(
        "sensor_id", "event_time", "partition", "offset", "temperature",
        F.col("rolling_temperature"), "window_rows",
    )


def temperature_ewma(
    messages: DataFrame, alpha: float = 0.2, width: int | sequence.BucketWidths | None = None
) -> DataFrame:
    """Per sensor, exponentially weighted moving average of temperature."""
    readings = _ordered_readings(messages)
    width = width or event_bucket_widths(messages)
    smoothed = sequence.ewma(
        readings, ["sensor_id"], _READING_ORDER, F.unix_micros("event_time"), width, "temperature", alpha
    )
    return smoothed.select("sensor_id", "event_time", "partition", "offset", "temperature", "ewma")


def zscore_anomalies(messages: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from their sensor's mean."""
    usable = F.col("sensor_id").isNotNull() & _finite(F.col("temperature"))
    rows = distinct_readings(
        silver_typed(messages), usable, "sensor_id", "event_time", "partition", "offset", "temperature"
    )
    # Statistics, their size check and the scoring all read these rows.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    stats = rows.groupBy("sensor_id").agg(
        F.avg("temperature").alias("sensor_mean"), F.stddev_pop("temperature").alias("sensor_stddev")
    )
    joined = join_per_key(rows, stats, ["sensor_id"])
    z = (F.col("temperature") - F.col("sensor_mean")) / F.col("sensor_stddev")
    return joined.where((F.col("sensor_stddev") > 0) & (F.abs(F.col("temperature") - F.col("sensor_mean")) > sigmas * F.col("sensor_stddev"))).select(
        "sensor_id", "event_time", "partition", "offset", "temperature", "sensor_mean", "sensor_stddev", z.alias("z")
    )


def heavy_hitters(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keys with the most messages, with their share of all messages."""
    counts = messages.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.select(F.sum("messages")).scalar()
    key_text = F.col("key").cast("string")
    order = [F.col("messages").desc(), key_text.asc_nulls_last()]
    best = counts.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key_text.alias("key_text"),
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def key_payload_mismatch(messages: DataFrame) -> DataFrame:
    """Messages whose key and payload sensor id are missing or differ."""
    text = payload_text(F.col("value"))
    payload = F.struct(is_json_object(text).alias("is_object"), payload_field(parse_payload_text(text), text, "sensor_id").alias("sensor_id"))
    parsed = messages.select("partition", "offset", F.col("key").cast("string").alias("key_text"), parsed_once(payload).alias("_p"))
    rows = parsed.where("_p.is_object").select("partition", "offset", "key_text", F.col("_p.sensor_id").alias("sensor_id"))
    reason = (
        F.when(F.col("key_text").isNull(), "no_key")
        .when(F.col("sensor_id").isNull(), "no_sensor_id")
        .otherwise("different")
    )
    matches = F.col("key_text").isNotNull() & F.col("sensor_id").isNotNull() & (F.col("key_text") == F.col("sensor_id"))
    return rows.where(~matches).withColumn("reason", reason)


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct keys, busiest-key share, offset and time ranges.

    One aggregation per (partition, key) with map-side combine, then one per
    partition over those partial rows.
    """
    per_key = messages.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("offset").alias("_min_offset"),
        F.max("offset").alias("_max_offset"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    keyed_n = F.when(F.col("key").isNotNull(), F.col("_n"))
    per_partition = per_key.groupBy("topic", "partition").agg(
        F.sum("_n").alias("messages"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.max(keyed_n), F.lit(0)).alias("top_key_messages"),
        F.min("_min_offset").alias("min_offset"),
        F.max("_max_offset").alias("max_offset"),
        F.min("_first").alias("first_timestamp"),
        F.max("_last").alias("last_timestamp"),
    )
    return per_partition.select(
        "topic", "partition", "messages", "distinct_keys", "top_key_messages",
        (F.col("top_key_messages") / F.col("messages")).alias("top_key_share"),
        "min_offset", "max_offset", "first_timestamp", "last_timestamp",
    )


def geo_grid(silver: DataFrame) -> DataFrame:
    """Readings, distinct sensors and in-range mean temperature per 1-degree cell."""
    valid = _between(F.col("lat"), LAT_RANGE) & _between(F.col("lon"), LON_RANGE)
    return (
        silver.where(valid)
        .groupBy(F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("sensor_id").alias("sensors"),
            F.avg(_in_range("temperature")).alias("mean_temperature"),
        )
    )


def temperature_histogram(typed_rows: DataFrame, bucket: float = 2.0) -> DataFrame:
    """Readings per normalized location and fixed-width temperature bucket."""
    low, high = TEMPERATURE_RANGE
    t = F.col("temperature")
    bucket_low = F.least(F.lit(low) + F.lit(bucket) * F.floor((t - low) / bucket), F.lit(high - bucket))
    return (
        typed_rows.where(_between(t, TEMPERATURE_RANGE))
        .groupBy(normalize_location(F.col("location")).alias("location"), bucket_low.cast("double").alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def temperature_quantiles(typed_rows: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per location.

    Rank error is at most ``n / accuracy`` per location (0.1% by default),
    and the per-location sketches stay small however many locations there are.
    """
    q = F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy)
    return (
        typed_rows.where(_finite(F.col("temperature")))
        .groupBy(normalize_location(F.col("location")).alias("location"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("location", "readings", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def humidity_regression(messages: DataFrame, min_rows: int = 30) -> DataFrame:
    """Least-squares line humidity ~ temperature per location, in-range readings only."""
    usable = _between(F.col("temperature"), TEMPERATURE_RANGE) & _between(F.col("humidity"), HUMIDITY_RANGE)
    rows = distinct_readings(silver_typed(messages), usable, "location", "temperature", "humidity")
    fit = rows.groupBy(normalize_location(F.col("location")).alias("location")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.var_pop("temperature").alias("_var_t"),
        F.regr_slope("humidity", "temperature").alias("slope"),
        F.regr_intercept("humidity", "temperature").alias("intercept"),
        F.covar_pop("temperature", "humidity").alias("_cov"),
        F.var_pop("humidity").alias("_var_h"),
    )
    r2 = F.when(F.col("_var_h") > 0, F.pow("_cov", 2) / (F.col("_var_t") * F.col("_var_h")))
    return fit.where((F.col("rows") >= min_rows) & (F.col("_var_t") > 0)).select(
        "location", "rows", "slope", "intercept", r2.alias("r2")
    )


def approx_distinct_devices(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Messages and approximate distinct device ids per UTC day of message time.

    HyperLogLog++ with relative standard deviation ``rsd``; its sketch is a
    few kilobytes per day whatever the traffic.
    """
    return (
        silver.where(F.col("device_id").isNotNull())
        .groupBy(utc_date(F.col("timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.approx_count_distinct("device_id", rsd).alias("distinct_devices"),
        )
    )


def location_conflicts(typed_rows: DataFrame, max_span: float = 1.0) -> DataFrame:
    """Sensors reporting several locations or coordinates spread over more than ``max_span`` degrees."""
    location = normalize_location(F.col("location"))
    valid = _between(F.col("lat"), LAT_RANGE) & _between(F.col("lon"), LON_RANGE)
    lat = F.when(valid, F.col("lat"))
    lon = F.when(valid, F.col("lon"))
    per_sensor = (
        typed_rows.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.count_distinct(F.when(location != "unknown", location)).alias("locations"),
            (F.max(lat) - F.min(lat)).alias("lat_span"),
            (F.max(lon) - F.min(lon)).alias("lon_span"),
        )
    )
    return per_sensor.where(
        (F.col("locations") >= 2) | (F.col("lat_span") > max_span) | (F.col("lon_span") > max_span)
    )


def daily_quality(messages: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Per UTC day of message time: arrivals, parse failures, rejects, duplicates, late readings."""
    checked = quality_split(messages).withColumn("event_time", parse_event_time(F.col("ts")))
    per_day = checked.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.array_contains("reasons", "payload")).alias("unparsable"),
        F.count_if(F.size("reasons") > 0).alias("rejected"),
        F.count_if(seconds_between(F.col("event_time"), F.col("timestamp")) > late_after_seconds).alias("late"),
    )
    kept = redelivery_dedup(messages).groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("_kept")
    )
    return (
        per_day.join(kept, "day", "left")
        .withColumn("duplicates", F.col("messages") - F.coalesce(F.col("_kept"), F.lit(0)))
        .select("day", "messages", "unparsable", "rejected", "duplicates", "late")
    )


def _json_type_name(schema: Column) -> Column:
    """JSON type name of a value from its variant schema (``schema_of_variant``)."""
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def payload_field_report(messages: DataFrame, declared: tuple[str, ...] = PAYLOAD_FIELDS) -> DataFrame:
    """How often each top-level member occurs in payloads, per JSON type.

    Payloads are parsed into Spark's VARIANT type (bare NaN and Infinity
    tokens, which sensors write, are read as numbers) and their top-level
    members are exploded with ``variant_explode``; payloads that are not
    valid UTF-8 or not a complete JSON object contribute nothing. All of it
    runs in the JVM, and counting uses map-side combine.
    """
    parsed = messages.select(F.try_parse_json(bare_numbers_as_zero(payload_text(F.col("value")))).alias("_v"))
    spark = messages.sparkSession
    members = parsed.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer())).where(F.col("key").isNotNull())
    typed_members = members.select(
        F.col("key").alias("member"), _json_type_name(F.schema_of_variant("value")).alias("json_type")
    )
    return typed_members.groupBy("member", "json_type").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "declared", F.col("member").isin(*declared)
    )


def publish_messages(readings: DataFrame, topic: str) -> DataFrame:
    """Encode readings as keyed topic messages, offsets following ``reading_id``."""
    return readings.select(
        F.col("sensor_id").cast("binary").alias("key"),
        encode_reading().alias("value"),
        F.lit(topic).alias("topic"),
        F.col("reading_id").alias("offset"),
    )


# Device members some sensors add to the payload beside the declared fields.
DEVICE_SCHEMA = T.StructType([T.StructField("battery", T.DoubleType()), T.StructField("fw", T.StringType())])


def device_health(messages: DataFrame) -> DataFrame:
    """Battery and firmware per sensor, from the optional ``battery`` and ``fw`` members.

    Sensors id as in typed silver (payload id, else key text). Per sensor:
    messages, messages reporting a battery level, the lowest and the latest
    level, how many firmware versions were seen and the latest one. "Latest"
    follows message time, then partition and offset. One parse per message;
    aggregation with map-side combine.
    """
    text = payload_text(F.col("value"))
    parsed = messages.select(
        "key", "partition", "offset", "timestamp",
        parsed_once(
            F.struct(
                parse_payload_text(text).alias("p"),
                F.from_json(text, DEVICE_SCHEMA, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}).alias("d"),
            )
        ).alias("_t"),
    )
    rows = parsed.select(
        F.coalesce(F.col("_t.p.sensor_id"), F.col("key").cast("string")).alias("sensor_id"),
        F.struct("timestamp", "partition", "offset").alias("_order"),
        F.col("_t.d.battery").alias("battery"),
        F.col("_t.d.fw").alias("fw"),
    ).where(F.col("sensor_id").isNotNull())
    battery = F.when(~F.isnan("battery"), F.col("battery"))
    return rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(battery).alias("battery_reports"),
        F.min(battery).alias("min_battery"),
        F.max_by(battery, F.when(battery.isNotNull(), F.col("_order"))).alias("latest_battery"),
        F.count_distinct("fw").alias("firmware_versions"),
        F.max_by("fw", F.when(F.col("fw").isNotNull(), F.col("_order"))).alias("latest_fw"),
    )
