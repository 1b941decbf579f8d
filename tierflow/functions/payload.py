"""Sensor message payloads: decoding, JSON parsing, time parsing and encoding.

A message is the standard topic envelope ``key, value, topic, partition,
offset, timestamp, timestampType`` whose ``value`` holds one JSON object with
eight declared fields. All functions are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Envelope columns in the order the topic delivers them.
ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The eight payload fields the sensor writes, with their declared types.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
PAYLOAD_FIELDS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)
MEASUREMENTS = ("temperature", "humidity", "lat", "lon")

# Payload time: ISO-8601 with 'T', optional 1-6 fraction digits and a zone.
_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def payload_text(value: Column) -> Column:
    """Message bytes as text; NULL when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(value: Column) -> Column:
    """Parse message bytes into the eight-field payload struct.

    Missing members, JSON null and text where a number belongs give NULL for
    that field only; unknown members are ignored; member names match case
    sensitively. Bytes that are not valid UTF-8, empty, truncated or not a JSON
    object give NULL in every field. Take the fields with ``payload_field``.
    """
    return parse_payload_text(payload_text(value))


def parse_payload_text(text: Column) -> Column:
    """``parse_payload`` for payload text already decoded by ``payload_text``."""
    return F.from_json(F.when(is_one_object(text), text), PAYLOAD_SCHEMA, JSON_OPTIONS)


def is_one_object(text: Column) -> Column:
    """False when more than one JSON object, or anything else, follows the first one.

    The JSON reader ignores what follows an object. With one closing brace, at
    the end, nothing can follow; other texts are read once more as the only
    element of an array.
    """
    braces = F.length(text) - F.length(F.replace(text, F.lit("}"), F.lit("")))
    in_array = F.concat(F.lit("["), bare_numbers_as_zero(text), F.lit("]"))
    return F.rtrim(text, F.lit(" \t\r\n")).endswith("}") & F.when(braces == 1, True).otherwise(F.coalesce(F.json_array_length(in_array) == 1, F.lit(False)))


def text_field(parsed: Column, text: Column, name: str) -> Column:
    """A text member as parsed, but a number with all its digits as written.

    The JSON reader rewrites numbers with a fraction or an exponent (``4.17e2``
    becomes ``417.0``), so these are taken from the payload's text.
    """
    written = F.regexp_extract(text, '"' + name + r'"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    rewritten = parsed.rlike(r"^-?\d+(\.\d+)?(E-?\d+)?$") & parsed.rlike("[.E]") & (written.try_cast("double") == parsed.try_cast("double"))
    return F.when(rewritten, written).otherwise(parsed)


def payload_field(parsed: Column, text: Column, name: str) -> Column:
    """Field ``name`` of a parsed payload, with what the JSON reader changes set right."""
    return (number_field if name in MEASUREMENTS else text_field)(parsed.getField(name), text, name)


def quoted_member(text: Column, name: str) -> Column:
    """True when member ``name`` of the JSON text holds a string."""
    return text.rlike('"' + name + r'"\s*:\s*"')


def number_field(parsed: Column, text: Column, name: str) -> Column:
    """A measurement as parsed, but NULL when the payload gave it as text.

    The JSON reader accepts the strings "NaN" and "Infinity" for numbers;
    such text is not a number, so it gives NULL like any other text. The
    text check only runs for NaN and infinite values, which are rare.
    """
    special = F.isnan(parsed) | (F.abs(parsed) == float("inf"))
    return F.when(special & quoted_member(text, name), F.lit(None).cast("double")).otherwise(parsed)


def bare_numbers_as_zero(text: Column) -> Column:
    """The JSON text with bare ``NaN``/``Infinity`` member values written as 0.

    Sensors write these tokens; strict JSON readers reject them. Replacing
    them keeps the document's shape and makes them plain numbers.
    """
    return F.regexp_replace(text, r"(?<head>:\s*-?)(NaN|Infinity)(?<tail>\s*[,}])", "${head}0${tail}")


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (NaN and Infinity tokens allowed)."""
    return F.json_object_keys(bare_numbers_as_zero(F.when(is_one_object(text), text))).isNotNull()


def parse_event_time(ts: Column) -> Column:
    """Read ISO-8601 payload time with a zone as a UTC instant, NULL otherwise."""
    return F.when(ts.rlike(_EVENT_TIME), F.try_to_timestamp(ts, F.lit(_EVENT_TIME_PATTERN)))


def _json_number(c: Column) -> Column:
    """A double as a JSON number token; NaN and infinities as bare tokens."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == float("inf"), F.lit("Infinity"))
        .when(c == float("-inf"), F.lit("-Infinity"))
        .otherwise(c.cast("string"))
    )


def encode_reading(text_fields: tuple[str, ...] = PAYLOAD_FIELDS[:4],
                   number_fields: tuple[str, ...] = MEASUREMENTS) -> Column:
    """One reading as the UTF-8 bytes of a JSON object.

    Text members are escaped by ``to_json``; numbers are written with Java's
    shortest round-trip form, so parsing the value gives back the exact
    doubles, and NaN and infinities are written as the bare tokens ``NaN``,
    ``Infinity`` and ``-Infinity``. NULLs are written as JSON null.
    """
    texts = F.to_json(F.struct(*text_fields), {"ignoreNullFields": "false"})
    numbers = [F.concat(F.lit(f',"{name}":'), _json_number(F.col(name))) for name in number_fields]
    # Drop the closing brace of the text object, append the numbers, close again.
    opened = F.left(texts, F.length(texts) - 1)
    return F.concat(opened, *numbers, F.lit("}")).cast("binary")
