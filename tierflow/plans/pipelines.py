"""Layer jobs that write tables through streaming hops, as ``(spark, data_dir)`` functions.

Each job runs in a fresh workspace under the session's shared checkpoint
folder (see ``tierflow.workspace``), writes its tables and checkpoints
there, and returns the stored result table. The topic is read from the
message files in ``data_dir`` (its offline form); in production a
``TopicSource`` with Kafka servers takes its place.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.payload import ENVELOPE_SCHEMA
from tierflow.functions.rides import RIDE_COLUMNS
from tierflow.operators import landing, rides
from tierflow.operators import sensors as sensor_ops
from tierflow.plans.layers import query_layers
from tierflow.plans.sensors import DEFAULT_TOPIC
from tierflow.sources.tables import ride_bronze, ride_landing_lines, sensor_readings, table_path
from tierflow.streaming import rides as ride_hops
from tierflow.streaming import sensors as sensor_hops
from tierflow.streaming import tables
from tierflow.streaming.stage import Stage
from tierflow.workspace import Workspace, new_workspace


def topic_files(data_dir: str) -> str:
    """The offline topic: the message file(s) of ``data_dir`` as a glob."""
    return table_path(data_dir, "sensor_messages").replace(".parquet", "*.parquet")


def bronze_files(data_dir: str) -> str:
    """Existing ride bronze file(s) of ``data_dir`` as a glob."""
    return table_path(data_dir, "ride_bronze").replace(".parquet", "*.parquet")


def _source(data_dir: str) -> sensor_hops.TopicSource:
    return sensor_hops.TopicSource(topic=DEFAULT_TOPIC, folder=topic_files(data_dir))


# ------------------------------------------------------------------- rides


def rides_bronze_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver hop as a stream: bronze read as a stream, appended to silver."""
    ws = new_workspace(spark, "rides-silver")
    bronze = ride_hops.bronze_history(spark, bronze_files(data_dir))
    stream = rides.bronze_to_silver(bronze)
    tables.finish(tables.append(stream, ws.table("silver"), ws.checkpoint("silver")))
    return tables.read_table(spark, ws.table("silver"), ride_hops.SILVER_SCHEMA)


def rides_silver_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze; accepted rows to silver, rejected rows to quarantine.

    Returns every row with its failed rules: silver rows (with an empty
    list) together with the quarantined rows.
    """
    ws = new_workspace(spark, "rides-validated")
    bronze = ride_hops.bronze_history(spark, bronze_files(data_dir))
    accepted, rejected = ride_hops.validated_silver_hop(
        spark, bronze, ws.table("silver"), ws.table("quarantine"), ws.checkpoint("silver"), ws.checkpoint("quarantine")
    )
    tables.finish(accepted)
    tables.finish(rejected)
    silver = tables.read_table(spark, ws.table("silver"), ride_hops.SILVER_SCHEMA)
    quarantine = spark.read.parquet(ws.table("quarantine"))
    empty = F.array().cast("array<string>")
    return silver.withColumn("failed_rules", empty).unionByName(quarantine)


def rides_gold_upsert_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the days touched by newly landed rides into the stored gold table.

    Gold is first built from bronze; the days of the landed records are then
    recomputed over all their rides and only those days rewritten. Returns
    the rewritten rows.
    """
    ws = new_workspace(spark, "rides-upsert")
    gold = ws.table("gold")
    existing = rides.bronze_to_silver(ride_bronze(spark, data_dir))
    ride_hops.write_gold_days(rides.daily_summary(existing), gold)
    new_records = landing.lines_to_records(ride_landing_lines(spark, data_dir)).select(*RIDE_COLUMNS)
    new_silver = rides.bronze_to_silver(new_records)
    touched = ride_hops.upsert_gold_days(spark, existing.unionByName(new_silver), new_silver, gold)
    return touched.select(*rides.GOLD_COLUMNS)


def rides_swapped_columns_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze, repair files with distance and purpose swapped, and rebuild silver and gold; returns bronze."""
    ws = new_workspace(spark, "rides-repair")
    tables.write_version(ride_bronze(spark, data_dir), ws.table("bronze"), 0)
    for _ in range(2):
        repaired = ride_hops.repair_layers(spark, ws.table("bronze"), ws.table("silver"), ws.table("gold"))
    return repaired


def stage_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user transform run as a stage, in batch and as a stream, stored as tables.

    The example transform keeps validated rides with their start day and
    normalized route; the batch and streaming runs must store the same rows,
    and the streaming table is returned.
    """

    def routes(df: DataFrame) -> DataFrame:
        checked = rides.validate_rides(df)
        return checked.where(F.size("failed_rules") == 0).select(
            F.col("DATA_INICIO").alias("DT_REFE"),
            F.lower(F.trim("LOCAL_INICIO")).alias("start_place"),
            F.lower(F.trim("LOCAL_FIM")).alias("end_place"),
            "DISTANCIA",
        )

    ws = new_workspace(spark, "stage")
    batch_stage = Stage("silver", ws.table("routes_batch"), routes, output_mode="overwrite")
    batch_stage.run(ride_bronze(spark, data_dir))
    stream_stage = Stage("silver", ws.table("routes_stream"), routes, output_mode="append", checkpoint=ws.checkpoint("routes"))
    stream_stage.run(ride_hops.bronze_history(spark, bronze_files(data_dir)))
    return stream_stage.read(spark)


# Ride records and sensor messages per UTC day, side by side.
DAY_COUNTS = """
    WITH r AS (SELECT DATA_INICIO AS day, count(*) AS ride_records FROM ride_silver GROUP BY DATA_INICIO),
         s AS (SELECT CAST(day AS STRING) AS day, count(*) AS sensor_messages FROM sensor_landing GROUP BY day)
    SELECT coalesce(r.day, s.day) AS day, coalesce(ride_records, 0) AS ride_records,
           coalesce(sensor_messages, 0) AS sensor_messages
    FROM r FULL OUTER JOIN s ON r.day = s.day
"""


def layer_sql_query(spark: SparkSession, data_dir: str, statement: str = DAY_COUNTS) -> DataFrame:
    """Store ride silver and sensor landing, then answer a SQL statement over the stored tables."""
    ws = new_workspace(spark, "layers")
    silver = rides.bronze_to_silver(ride_hops.bronze_history(spark, bronze_files(data_dir)))
    tables.finish(tables.append(silver, ws.table("ride_silver"), ws.checkpoint("ride_silver")))
    tables.finish(sensor_hops.land(spark, _source(data_dir), ws.table("sensor_landing"), ws.checkpoint("sensor_landing")))
    return query_layers(spark, ws, statement)


# ------------------------------------------------------------------ sensors


def sensor_paths(ws: Workspace) -> sensor_hops.SensorPaths:
    return sensor_hops.SensorPaths(
        landing=ws.table("landing"),
        bronze=ws.table("bronze"),
        silver=ws.table("silver"),
        landing_checkpoint=ws.checkpoint("landing"),
        bronze_checkpoint=ws.checkpoint("bronze"),
        silver_checkpoint=ws.checkpoint("silver"),
    )


def sensors_topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every topic message unchanged, from the earliest offset."""
    ws = new_workspace(spark, "sensors-landing")
    tables.finish(sensor_hops.land(spark, _source(data_dir), ws.table("landing"), ws.checkpoint("landing")))
    return tables.read_table(spark, ws.table("landing"), ENVELOPE_SCHEMA)


def sensors_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the landing table to bronze as a run-once stream."""
    ws = new_workspace(spark, "sensors-bronze")
    tables.finish(sensor_hops.copy_to_bronze(spark, topic_files(data_dir), ws.table("bronze"), ws.checkpoint("bronze")))
    return tables.read_table(spark, ws.table("bronze"), ENVELOPE_SCHEMA)


def sensors_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The always-on silver hop, drained of everything available and stopped."""
    ws = new_workspace(spark, "sensors-silver")
    query = sensor_hops.parse_to_silver(spark, topic_files(data_dir), ws.table("silver"), ws.checkpoint("silver"))
    tables.drain(query)
    return tables.read_table(spark, ws.table("silver"), sensor_hops.SILVER_SCHEMA)


def sensors_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic to landing to bronze to silver in one job; returns silver."""
    ws = new_workspace(spark, "sensors-pipeline")
    return sensor_hops.run_pipeline(spark, _source(data_dir), sensor_paths(ws))


def sensors_replay_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver from an intact landing table after losing both.

    The first deployment's bronze and silver (and their checkpoints) are
    abandoned; the rebuild writes fresh tables with fresh checkpoints from
    landing alone, so nothing of the lost tables can leak into the result.
    """
    first = new_workspace(spark, "sensors-first")
    sensor_hops.run_pipeline(spark, _source(data_dir), sensor_paths(first))
    rebuilt = new_workspace(spark, "sensors-rebuilt")
    paths = sensor_paths(rebuilt)
    paths = sensor_hops.SensorPaths(
        landing=first.table("landing"),
        bronze=paths.bronze,
        silver=paths.silver,
        landing_checkpoint=first.checkpoint("landing"),
        bronze_checkpoint=paths.bronze_checkpoint,
        silver_checkpoint=paths.silver_checkpoint,
    )
    return sensor_hops.rebuild_from_landing(spark, paths)


def sensors_day_replay(spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 10), last_day: date = date(2025, 6, 12)) -> DataFrame:
    """Replay a range of UTC days of the pipeline's own silver from landing; returns all of silver with its days."""
    paths = sensor_paths(new_workspace(spark, "sensors-days"))
    tables.finish(sensor_hops.land(spark, _source(data_dir), paths.landing, paths.landing_checkpoint))
    sensor_hops.replay_pipeline_days(spark, paths, first_day, last_day)
    return tables.read_table(spark, paths.silver, sensor_hops.with_day(sensor_hops.SILVER_SCHEMA))


def sensors_typed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic to landing to bronze to typed silver, with a quarantine beside it; returns typed silver."""
    ws = new_workspace(spark, "sensors-typed")
    return sensor_hops.run_typed_pipeline(spark, _source(data_dir), sensor_paths(ws), ws.table("quarantine"))


def sensors_quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all messages that break the data contract, then release those whose notation can be repaired.

    Returns the released rows as they stand in typed silver; a second release
    finds nothing.
    """
    ws = new_workspace(spark, "sensors-release")
    silver, quarantine = ws.table("silver"), ws.table("quarantine")
    tables.finish(sensor_hops.typed_silver_hop(spark, topic_files(data_dir), silver, quarantine, ws.checkpoint("silver"), id_from_key=False))
    for _ in range(2):
        sensor_hops.release_quarantined(spark, silver, quarantine)
    stored = spark.read.schema(sensor_hops.REPAIRED_SCHEMA).parquet(silver)
    return stored.where(F.col(tables.BATCH).startswith("released-")).select(sensor_hops.REPAIRED_SCHEMA.names)


def sensors_quality_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows to silver and rejected rows to quarantine; returns both."""
    ws = new_workspace(spark, "sensors-quality")
    envelopes = sensor_hops.topic_stream(spark, _source(data_dir))
    accepted, rejected = sensor_hops.quality_hop(
        spark, envelopes, ws.table("silver"), ws.table("quarantine"), ws.checkpoint("silver"), ws.checkpoint("quarantine")
    )
    tables.finish(accepted)
    tables.finish(rejected)
    accepted_rows = spark.read.parquet(ws.table("silver")).drop(sensor_hops.DAY)
    return accepted_rows.unionByName(spark.read.parquet(ws.table("quarantine")).drop(sensor_hops.DAY))


def sensor_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending readings to the offline topic folder; returns what was published."""
    ws = new_workspace(spark, "sensors-publish")
    published = sensor_hops.publish(sensor_readings(spark, data_dir), ws.folder("topic"), DEFAULT_TOPIC)
    return published.select("key", "value", "topic", "offset")


def sensor_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplication of redelivered messages; returns (topic, key, value)."""
    ws = new_workspace(spark, "sensors-dedup")
    tables.finish(sensor_hops.dedup_stream(spark, _source(data_dir), ws.table("deduplicated"), ws.checkpoint("dedup")))
    return tables.read_table(spark, ws.table("deduplicated"), ENVELOPE_SCHEMA).select("topic", "key", "value")


def sensor_latest_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per sensor, merged batch by batch from the silver stream."""
    ws = new_workspace(spark, "sensors-latest")
    messages = sensor_hops.topic_stream(spark, _source(data_dir), max_bytes_per_trigger=sensor_hops.MERGE_BYTES)
    silver = sensor_ops.bronze_to_silver(messages)
    query = sensor_hops.latest_state_hop(spark, silver, ws.table("latest"), ws.checkpoint("latest"))
    tables.finish(query)
    schema = sensor_ops.typed(silver).select(*sensor_hops.LATEST_COLUMNS).schema
    return _newest(spark, ws.table("latest"), schema)


def sensor_windowed_stats_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute window statistics per sensor, kept current by an update-mode stream.

    Each batch rewrites the windows it changed; the watermark lets the state
    of windows older than the lateness limit go, and readings later than that
    are ignored.
    """
    ws = new_workspace(spark, "sensors-windows")
    typed = sensor_ops.silver_typed(sensor_hops.topic_stream(spark, _source(data_dir)))
    stats = sensor_hops.windowed_stats(typed)
    writer = sensor_hops.upsert_by_keys(spark, ws.table("windows"), ("sensor_id", "window_start"))
    query = tables.replace_each_batch(stats, writer, ws.checkpoint("windows"), table=ws.table("windows"), output_mode="update")
    tables.finish(query)
    return _newest(spark, ws.table("windows"), stats.schema)


def sensor_session_windows_stream(spark: SparkSession, data_dir: str, lateness: str = "4 days") -> DataFrame:
    """Per-sensor activity sessions, emitted once the watermark closes them; later readings are left out."""
    ws = new_workspace(spark, "sensors-sessions")
    typed = sensor_ops.silver_typed(sensor_hops.topic_stream(spark, _source(data_dir)))
    sessions = sensor_hops.session_windows(typed, lateness=lateness)
    tables.finish(tables.append(sessions, ws.table("sessions"), ws.checkpoint("sessions")))
    return spark.read.parquet(ws.table("sessions"))


def sensor_hourly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sensor statistics kept by an update-mode stream; each batch writes only the days it changes."""
    ws = new_workspace(spark, "sensors-hourly")
    query = sensor_hops.hourly_stats_hop(spark, _source(data_dir), ws.table("hourly"), ws.checkpoint("hourly"))
    tables.finish(query)
    schema = sensor_ops.hourly_stats(sensor_ops.silver_typed(spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_files(data_dir)))).schema
    return _newest(spark, ws.table("hourly"), schema)


def _newest(spark: SparkSession, table: str, schema) -> DataFrame:
    """The newest version of a versioned table, or no rows if nothing was written."""
    latest = tables.read_latest(spark, table)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.select(*schema.fieldNames())
