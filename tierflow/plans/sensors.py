"""Sensor jobs over stored tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``sensor_messages.parquet`` (the topic as landed) and
``sensor_readings.parquet`` (readings waiting to be published).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.timeparts import utc_date
from tierflow.operators import models, sensors
from tierflow.sources.tables import sensor_messages, sensor_readings
from tierflow.workspace import new_workspace

DEFAULT_TOPIC = "sensor-telemetry"


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver of the topic messages."""
    return sensors.silver_typed(sensor_messages(spark, data_dir))


def sensors_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: payload flattened beside the envelope (batch form of the hop)."""
    return sensors.bronze_to_silver(sensor_messages(spark, data_dir))


def sensors_silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver: key text, UTC event time from the payload, sensor id and location defaults."""
    return _typed(spark, data_dir)


def sensors_quality_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its silver fields, raw value and the data-contract rules it breaks."""
    return sensors.quality_split(sensor_messages(spark, data_dir))


def sensor_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with redeliveries and replays removed, keeping each payload's first delivery."""
    return sensors.redelivery_dedup(sensor_messages(spark, data_dir))


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and min/max/mean temperature and humidity per sensor and UTC hour."""
    return sensors.hourly_stats(_typed(spark, data_dir))


def sensor_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular hourly temperature series per sensor, short gaps filled."""
    return sensors.hourly_series(_typed(spark, data_dir))


def sensor_daily_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, distinct sensors and in-range means per UTC day and normalized location."""
    return sensors.daily_location_stats(_typed(spark, data_dir))


def sensor_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets per topic partition, to spot messages lost before landing."""
    return sensors.offset_gaps(sensor_messages(spark, data_dir))


def sensor_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: lag from reading time to message time, and late or early readings, to set lateness limits."""
    return sensors.arrival_lag(_typed(spark, data_dir))


def sensor_out_of_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per measurement that is NaN or outside its normal range."""
    return sensors.out_of_range_alerts(_typed(spark, data_dir))


def sensor_silence_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than an hour between a sensor's consecutive readings."""
    messages = sensor_messages(spark, data_dir)
    return sensors.silence_periods(sensors.silver_typed(messages), width=sensors.event_bucket_widths(messages))


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per sensor, split at gaps of more than thirty minutes."""
    messages = sensor_messages(spark, data_dir)
    return sensors.sessions(sensors.silver_typed(messages), width=sensors.event_bucket_widths(messages))


def sensor_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the mean temperature of each reading and the nine before it."""
    return sensors.rolling_average(sensor_messages(spark, data_dir))


def sensor_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, exponentially weighted moving average of temperature (smoothing 0.2)."""
    return sensors.temperature_ewma(sensor_messages(spark, data_dir))


def sensor_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their sensor's mean temperature."""
    return sensors.zscore_anomalies(sensor_messages(spark, data_dir))


def sensor_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest message keys and their share of all traffic, to spot hot sensors."""
    return sensors.heavy_hitters(sensor_messages(spark, data_dir))


def sensor_key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key and payload sensor id are missing or differ, for producer debugging."""
    return sensors.key_payload_mismatch(sensor_messages(spark, data_dir))


def sensor_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, distinct keys, busiest-key share, offset and time ranges."""
    return sensors.partition_skew(sensor_messages(spark, data_dir))


def sensor_geo_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, distinct sensors and in-range mean temperature per one-degree cell."""
    return sensors.geo_grid(sensors_bronze_to_silver(spark, data_dir))


def sensor_temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per normalized location and two-degree temperature bucket."""
    return sensors.temperature_histogram(_typed(spark, data_dir))


def sensor_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th temperature percentiles per normalized location."""
    return sensors.temperature_quantiles(_typed(spark, data_dir))


def sensor_humidity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares humidity-on-temperature line per location over in-range readings."""
    return sensors.humidity_regression(sensor_messages(spark, data_dir))


def sensor_approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and approximate distinct device ids per UTC day (HyperLogLog++, 1% error)."""
    return sensors.approx_distinct_devices(sensors_bronze_to_silver(spark, data_dir))


def sensor_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors reporting several locations or coordinates spread over more than a degree."""
    return sensors.location_conflicts(_typed(spark, data_dir))


def sensor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: messages, parse failures, rejects, redeliveries and late readings."""
    return sensors.daily_quality(sensor_messages(spark, data_dir))


def sensor_payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload members by JSON type and count, flagging drift from the declared fields."""
    return sensors.payload_field_report(sensor_messages(spark, data_dir))


def export_by_day(typed_rows: DataFrame, folder: str, max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write typed silver partitioned by UTC day of reading time and read it back.

    Dynamic partition overwrite replaces exactly the day partitions being
    written, so a rerun over the same input leaves the row multiset unchanged.
    Rows without a reading time land in one partition of their own. There is
    no shuffle by day: every task writes its own rows into the day folders
    they belong to (messages arrive roughly in time order, so a task touches
    few days), and files are capped at ``max_records_per_file`` rows.
    """
    out = typed_rows.withColumn("day", utc_date(F.col("event_time")))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("day")
        .parquet(folder)
    )
    return typed_rows.sparkSession.read.schema(out.schema).parquet(folder)


def sensor_silver_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed silver written to a folder partitioned by UTC day of reading time, read back."""
    folder = new_workspace(spark, "sensor-export").folder("silver_by_day")
    return export_by_day(_typed(spark, data_dir), folder)


def sensor_publish(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Readings encoded as keyed JSON messages for ``topic``, offsets in reading order."""
    return sensors.publish_messages(sensor_readings(spark, data_dir), topic)


def sensor_kmeans_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors grouped by their temperature and humidity profile (k-means)."""
    return models.cluster_profiles(models.sensor_profiles(_typed(spark, data_dir)))


def sensor_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour temperature per sensor from the trend of its recent hourly means."""
    return models.temperature_forecast(_typed(spark, data_dir))


def sensor_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, how far the temperature forecast misses on held-out hours, beside a naive forecast."""
    return models.forecast_backtest(_typed(spark, data_dir))


def sensor_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust unsupervised anomaly score for every reading."""
    columns = ("sensor_id", "event_time", "partition", "offset", "temperature", "humidity")
    return models.anomaly_scores(sensors.distinct_readings(_typed(spark, data_dir), F.lit(True), *columns))


def sensor_device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery and firmware state per sensor from the optional device members."""
    return sensors.device_health(sensor_messages(spark, data_dir))
