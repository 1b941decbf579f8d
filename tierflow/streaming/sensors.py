"""The sensor pipeline as streaming hops: topic -> landing -> bronze -> silver.

Landing and bronze keep the raw message envelopes so any later layer can be
rebuilt from them; silver holds the parsed payload. Each hop has its own
checkpoint. Stateful stream operators here (deduplication, latest state per
sensor, windowed and session aggregates) keep their state in the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.payload import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tierflow.functions.timeparts import utc_date
from tierflow.operators import sensors
from tierflow.sources.files import ANY_AGE
from tierflow.streaming import tables

SILVER_SCHEMA = T.StructType(
    [f for f in ENVELOPE_SCHEMA.fields if f.name != "value"]
    + [
        T.StructField(n, T.StringType()) for n in ("sensor_id", "device_id", "location", "ts")
    ]
    + [T.StructField(n, T.DoubleType()) for n in ("temperature", "humidity", "lat", "lon")]
)


@dataclass(frozen=True)
class TopicSource:
    """Where sensor messages come from.

    With ``servers`` set, the topic is read through Spark's Kafka source from
    the earliest offsets, with any ``kafka.*`` security options passed
    through. Without it, ``folder`` is a folder (or glob) of Parquet files in
    the message-envelope schema, the offline form of the same topic.
    """

    topic: str
    servers: str | None = None
    folder: str | None = None
    options: tuple[tuple[str, str], ...] = ()
    max_offsets_per_trigger: int | None = None

    def kafka_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.servers or "",
            "subscribe": self.topic,
            "startingOffsets": "earliest",
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(dict(self.options))
        return opts


def sasl_plain_options(username: str, password: str) -> tuple[tuple[str, str], ...]:
    """Kafka client options for SASL/PLAIN over TLS with host-name verification."""
    jaas = (
        "org.apache.kafka.common.security.plain.PlainLoginModule required "
        f'username="{username}" password="{password}";'
    )
    return (
        ("kafka.security.protocol", "SASL_SSL"),
        ("kafka.sasl.mechanism", "PLAIN"),
        ("kafka.sasl.jaas.config", jaas),
        ("kafka.ssl.endpoint.identification.algorithm", "https"),
    )


def topic_stream(
    spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream of envelopes, from the earliest offset on.

    The limits size the batches of an offline topic; only one of them can be set.
    """
    if source.servers:
        return spark.readStream.format("kafka").options(**source.kafka_options()).load()
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source.folder).select(*ENVELOPE_COLUMNS).where(F.col("topic") == source.topic)


@dataclass(frozen=True)
class SensorPaths:
    """Tables and checkpoints of one sensor pipeline deployment."""

    landing: str
    bronze: str
    silver: str
    landing_checkpoint: str
    bronze_checkpoint: str
    silver_checkpoint: str


# Sensor layer tables are laid out by UTC day of message time, so jobs that
# read a range of days only list and read those folders.
DAY = "day"


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, utc_date(F.col("timestamp")))


def land(spark: SparkSession, source: TopicSource, landing: str, checkpoint: str, available_now: bool = True):
    """Append every new topic message, unchanged, to the landing table."""
    stream = _by_day(topic_stream(spark, source).select(*ENVELOPE_COLUMNS))
    return tables.append(stream, landing, checkpoint, available_now=available_now, partition_by=(DAY,))


def copy_to_bronze(spark: SparkSession, landing: str, bronze: str, checkpoint: str, available_now: bool = True):
    """Copy landing rows unchanged to bronze, so raw messages can be replayed."""
    stream = _by_day(tables.stream_table(spark, landing, ENVELOPE_SCHEMA))
    return tables.append(stream, bronze, checkpoint, available_now=available_now, partition_by=(DAY,))


def parse_to_silver(spark: SparkSession, bronze: str, silver: str, checkpoint: str, available_now: bool = False):
    """Parse bronze payloads into silver; by default keeps running until stopped."""
    stream = _by_day(sensors.bronze_to_silver(tables.stream_table(spark, bronze, ENVELOPE_SCHEMA)))
    return tables.append_batches(stream, silver, checkpoint, available_now=available_now, partition_by=(DAY,))


def run_pipeline(spark: SparkSession, source: TopicSource, paths: SensorPaths) -> DataFrame:
    """Topic to landing to bronze to silver, each hop over its backlog and awaited."""
    tables.finish(land(spark, source, paths.landing, paths.landing_checkpoint))
    tables.finish(copy_to_bronze(spark, paths.landing, paths.bronze, paths.bronze_checkpoint))
    tables.finish(parse_to_silver(spark, paths.bronze, paths.silver, paths.silver_checkpoint, available_now=True))
    return tables.read_table(spark, paths.silver, SILVER_SCHEMA)


def rebuild_from_landing(spark: SparkSession, paths: SensorPaths) -> DataFrame:
    """Rebuild bronze and silver from landing into fresh tables with fresh checkpoints.

    The target tables and checkpoints must be new: a file sink reused with a
    new checkpoint would skip batch numbers it already logged.
    """
    tables.finish(copy_to_bronze(spark, paths.landing, paths.bronze, paths.bronze_checkpoint))
    tables.finish(parse_to_silver(spark, paths.bronze, paths.silver, paths.silver_checkpoint, available_now=True))
    return tables.read_table(spark, paths.silver, SILVER_SCHEMA)


def with_day(schema: T.StructType) -> T.StructType:
    """``schema`` with the column that lays out the sensor tables."""
    return T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])


def silver_by_day(spark: SparkSession, landing: str, days: Column) -> DataFrame:
    """Silver rows, with their day, of the landing days that meet a condition; only those folders are read."""
    return _by_day(sensors.bronze_to_silver(tables.read_table(spark, landing, with_day(ENVELOPE_SCHEMA)).where(days)))


def replay_days(spark: SparkSession, landing: str, silver: str, first_day: date, last_day: date) -> None:
    """Parse the landing rows of a range of UTC days again and replace their silver partitions whole.

    Both days are included. Days without landing rows end empty, other days
    stay as they are, and a repeated replay gives the same rows. All landing
    rows of these days must have reached silver before, or the next run adds
    them a second time; ``replay_pipeline_days`` sees to that.
    """
    for day in (first_day + timedelta(n) for n in range((last_day - first_day).days + 1)):
        tables.replace_partition(silver_by_day(spark, landing, F.col(DAY) == day).drop(DAY), silver, f"{DAY}={day}")


def replay_pipeline_days(spark: SparkSession, paths: SensorPaths, first_day: date, last_day: date) -> None:
    """Bring the pipeline's silver up to date with landing, then replay a range of its days.

    Later runs of the pipeline go on where it stands. No other run may work on
    the same tables meanwhile.
    """
    tables.finish(copy_to_bronze(spark, paths.landing, paths.bronze, paths.bronze_checkpoint))
    tables.finish(parse_to_silver(spark, paths.bronze, paths.silver, paths.silver_checkpoint, available_now=True))
    replay_days(spark, paths.landing, paths.silver, first_day, last_day)


def quality_hop(
    spark: SparkSession,
    envelopes: DataFrame,
    silver: str,
    quarantine: str,
    checkpoint: str,
    quarantine_checkpoint: str,
    available_now: bool = True,
):
    """Accepted rows to silver, rejected rows (raw value and reasons) to quarantine."""
    checked = _by_day(sensors.quality_split(envelopes))
    accepted = checked.where(F.size("reasons") == 0)
    rejected = checked.where(F.size("reasons") > 0)
    return (
        tables.append(accepted, silver, checkpoint, available_now=available_now, partition_by=(DAY,)),
        tables.append(rejected, quarantine, quarantine_checkpoint, available_now=available_now, partition_by=(DAY,)),
    )


TYPED_SCHEMA = T.StructType(
    [
        T.StructField("key_text", T.StringType()),
        *(ENVELOPE_SCHEMA[name] for name in ("topic", "partition", "offset", "timestamp")),
        *(T.StructField(name, T.StringType()) for name in ("sensor_id", "device_id", "location")),
        T.StructField("event_time", T.TimestampType()),
        *(T.StructField(name, T.DoubleType()) for name in ("temperature", "humidity", "lat", "lon")),
    ]
)
REPAIRED_SCHEMA = T.StructType([*TYPED_SCHEMA.fields, T.StructField("repaired", T.ArrayType(T.StringType()))])


def typed_silver_hop(
    spark: SparkSession, bronze: str, silver: str, quarantine: str, checkpoint: str, *, id_from_key: bool = True, available_now: bool = True
):
    """Bronze to typed silver; messages that break the data contract go to quarantine, raw and with the reasons.

    A missing sensor id is no fault where the key has it, unless
    ``id_from_key`` is off. Every batch writes to both tables, in folders of its
    own, so that a repeated batch changes neither.
    """

    def write(messages: DataFrame, epoch: int) -> None:
        checked = sensors.typed_quality(messages, id_from_key)
        accepted = checked.where(F.size("reasons") == 0).select(TYPED_SCHEMA.names)
        tables.write_batch(_by_day(accepted), silver, str(epoch), (DAY,))
        rejected = checked.where(F.size("reasons") > 0).select(*ENVELOPE_COLUMNS, "reasons")
        tables.write_version(rejected, quarantine, epoch * tables.BETWEEN)

    stream = tables.stream_table(spark, bronze, ENVELOPE_SCHEMA)
    return tables.replace_each_batch(stream, write, checkpoint, table=quarantine, output_mode="append", available_now=available_now)


def run_typed_pipeline(spark: SparkSession, source: TopicSource, paths: SensorPaths, quarantine: str) -> DataFrame:
    """Topic to landing to bronze to typed silver (at ``paths.silver``), each hop over its backlog and awaited."""
    tables.finish(land(spark, source, paths.landing, paths.landing_checkpoint))
    tables.finish(copy_to_bronze(spark, paths.landing, paths.bronze, paths.bronze_checkpoint))
    tables.finish(typed_silver_hop(spark, paths.bronze, paths.silver, quarantine, paths.silver_checkpoint))
    return tables.read_table(spark, paths.silver, TYPED_SCHEMA)


def release_quarantined(spark: SparkSession, silver: str, quarantine: str) -> None:
    """Move the quarantined messages whose only fault is notation to typed silver.

    What came from one version of quarantine gets a batch folder of silver
    named after it, and only then a version without these messages replaces it.
    A run that is cut short can therefore be repeated: it writes the same
    folders again. Silver rows tell the repaired fields in ``repaired``.
    """
    held = tables.read_increments(spark, quarantine)
    if held is None:
        return
    repaired = sensors.repair_notation(held)
    released = repaired.where("released").withColumn(tables.BATCH, F.concat(F.lit("released-"), "v"))
    if released.isEmpty():
        return
    rows = _by_day(released.select(*REPAIRED_SCHEMA.names, tables.BATCH))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, tables.BATCH).parquet(silver)
    tables.replace_increments(repaired.where("not released").select(*ENVELOPE_COLUMNS, "reasons"), quarantine)


def publish(readings: DataFrame, folder: str, topic: str, partitions: int = 12) -> DataFrame:
    """Encode readings and append them to the offline topic folder.

    The message partition follows the key (a hash modulo ``partitions``), as a
    keyed producer would choose it; offsets follow ``reading_id``. Returns
    the published messages.
    """
    envelopes_of(readings, topic, partitions).write.mode("append").parquet(folder)
    return readings.sparkSession.read.schema(ENVELOPE_SCHEMA).parquet(folder)


def envelopes_of(readings: DataFrame, topic: str, partitions: int = 12) -> DataFrame:
    """Readings as topic envelopes: key, JSON value, key-hashed partition, offset = reading_id."""
    messages = sensors.publish_messages(readings, topic)
    return messages.select(
        "key",
        "value",
        "topic",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_stream(
    readings: DataFrame,
    checkpoint: str,
    *,
    topic: str,
    folder: str | None = None,
    servers: str | None = None,
    options: dict[str, str] | None = None,
    available_now: bool = True,
):
    """Publish a stream of readings as they arrive.

    With ``servers`` the messages go to Kafka (at-least-once, as Kafka writes
    are); otherwise they are appended exactly once to the offline topic folder.
    """
    envelopes = envelopes_of(readings, topic)
    if servers:
        writer = (
            envelopes.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .options(**(options or {})).option("checkpointLocation", checkpoint)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()
    return tables.append(envelopes, folder, checkpoint, available_now=available_now)


def kafka_publish(messages: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write key/value messages to a Kafka topic (needs Spark's Kafka connector)."""
    writer = messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    writer.option("topic", topic).options(**(options or {})).save()


# ------------------------------------------------------------ stateful hops


def dedup_stream(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    exact: bool = True,
):
    """Drop redelivered messages from the live stream: one row per (topic, key, value).

    The deduplication keys live in the checkpoint's state store with no
    expiry, so a copy arriving any time later, or after a restart, is
    dropped. Messages without a value are dropped. With ``exact=False`` the
    state keeps a SHA-256 digest and the length of each value instead of its
    bytes, which shrinks the state roughly tenfold for typical payloads at a
    collision risk of about 2^-128.
    """
    stream = topic_stream(spark, source).where(F.col("value").isNotNull())
    if exact:
        deduped = stream.dropDuplicates(["topic", "key", "value"])
    else:
        digest = stream.withColumn("_digest", F.sha2(F.col("value"), 256)).withColumn("_length", F.length("value"))
        deduped = digest.dropDuplicates(["topic", "key", "_digest", "_length"]).drop("_digest", "_length")
    return tables.append(
        _by_day(deduped.select(*ENVELOPE_COLUMNS)), table, checkpoint, available_now=available_now, partition_by=(DAY,)
    )


LATEST_COLUMNS = (
    "sensor_id", "event_time", "timestamp", "partition", "offset",
    "location", "temperature", "humidity", "lat", "lon",
)
_LATEST_ORDER = ("event_time", "timestamp", "partition", "offset")

# Every merge writes the whole state, so a batch takes many message files at once.
MERGE_BYTES = 256 << 20


def _latest_per_sensor(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in _LATEST_ORDER], *[F.col(c) for c in LATEST_COLUMNS if c not in _LATEST_ORDER and c != "sensor_id"]))
    return rows.groupBy("sensor_id").agg(best.alias("_b")).select("sensor_id", "_b.*").select(*LATEST_COLUMNS)


def merge_latest(spark: SparkSession, table: str):
    """A foreachBatch writer that merges a batch into the latest-state table.

    Batch ``epoch`` writes version ``v=<epoch>`` holding, for every sensor,
    the later of its stored row and the batch's latest row, so a stored row is
    only ever replaced by a later reading, the result does not depend on batch
    boundaries, and a replayed epoch rewrites the same version.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
        current = tables.read_latest(spark, table, before=epoch)
        if current is not None:
            rows = current.select(*LATEST_COLUMNS).unionByName(rows)
        tables.write_version(_latest_per_sensor(rows), table, epoch)

    return write


def latest_state_hop(spark: SparkSession, silver: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep the latest reading of every sensor, merged after each micro-batch."""
    typed = sensors.typed(silver).select(*LATEST_COLUMNS)
    write = merge_latest(spark, table)
    return tables.replace_each_batch(typed, write, checkpoint, table=table, output_mode="append", available_now=available_now)


# A reading dated later than this after its message comes from a wrong clock. It
# is left out of event-time windows: it would move the watermark past all others.
AHEAD = "1 day"


def _dated(typed_stream: DataFrame) -> DataFrame:
    in_time = F.col("event_time") <= F.col("timestamp") + F.expr(f"INTERVAL {AHEAD}")
    return typed_stream.where(F.col("sensor_id").isNotNull() & in_time)


def windowed_stats(typed_stream: DataFrame, window: str = "10 minutes", lateness: str = "4 days") -> DataFrame:
    """Per sensor and tumbling event-time window: readings, mean temperature and humidity.

    The watermark bounds the state: a window is final once event time has
    passed its end by ``lateness``; readings later than that are dropped.
    """
    t = F.when(~F.isnan("temperature"), F.col("temperature"))
    h = F.when(~F.isnan("humidity"), F.col("humidity"))
    return (
        _dated(typed_stream)
        .withWatermark("event_time", lateness)
        .groupBy("sensor_id", F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg(t).alias("mean_temperature"), F.avg(h).alias("mean_humidity"))
        .select(
            "sensor_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "mean_temperature",
            "mean_humidity",
        )
    )


def session_windows(typed_stream: DataFrame, gap: str = "30 minutes", lateness: str = "4 days") -> DataFrame:
    """Activity sessions per sensor, emitted once the watermark closes them.

    Readings up to ``lateness`` late still count, so the sessions of that time
    are the last ones to be emitted.
    """
    t = F.when(~F.isnan("temperature"), F.col("temperature"))
    return (
        _dated(typed_stream)
        .withWatermark("event_time", lateness)
        .groupBy("sensor_id", F.session_window("event_time", gap).alias("s"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("readings"),
            F.avg(t).alias("mean_temperature"),
        )
        .drop("s")
    )


def upsert_by_keys(spark: SparkSession, table: str, keys: tuple[str, ...]):
    """foreachBatch writer for update-mode aggregates: changed keys replace stored rows.

    The last of ``keys`` is a time. Only the days that a batch changes are
    written again, so a batch costs what it touches, however long the table's
    history is. A replayed epoch never double counts.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        tables.upsert_days(spark, batch, table, epoch, keys, keys[-1])

    return write


def hourly_stats_hop(spark: SparkSession, source: TopicSource, table: str, checkpoint: str, available_now: bool = True):
    """Per sensor and UTC hour statistics kept current by a stream in update mode.

    No watermark: a reading arriving days late still updates its hour. The
    aggregation state holds one row per (sensor, hour).
    """
    typed = sensors.silver_typed(topic_stream(spark, source))
    stats = sensors.hourly_stats(typed)
    write = upsert_by_keys(spark, table, ("sensor_id", "hour_start"))
    return tables.replace_each_batch(stats, write, checkpoint, table=table, output_mode="update", available_now=available_now)
