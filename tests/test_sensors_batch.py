"""Batch sensor jobs against their reference SQL at sf0.01 and on odd rows."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from tierflow.plans import pipelines as pipes
from tierflow.plans import sensors as jobs
from tierflow.plans import sensors_sql as sql

CASES = [
    (jobs.sensors_bronze_to_silver, sql.SENSORS_SILVER_SQL),
    (jobs.sensors_silver_typed, sql.SENSORS_SILVER_TYPED_SQL),
    (jobs.sensor_heavy_hitters, sql.SENSOR_HEAVY_HITTERS_SQL),
    (jobs.sensor_partition_skew, sql.SENSOR_PARTITION_SKEW_SQL),
    (jobs.sensor_offset_gaps, sql.SENSOR_OFFSET_GAPS_SQL),
    (jobs.sensor_redelivery_dedup, sql.SENSOR_REDELIVERY_DEDUP_SQL),
    (jobs.sensor_hourly_stats, sql.SENSOR_HOURLY_STATS_SQL),
    (jobs.sensor_arrival_lag, sql.SENSOR_ARRIVAL_LAG_SQL),
    (jobs.sensor_out_of_range_alerts, sql.SENSOR_OUT_OF_RANGE_ALERTS_SQL),
    (jobs.sensor_silence_detection, sql.SENSOR_SILENCE_DETECTION_SQL),
    (jobs.sensor_sessions, sql.SENSOR_SESSIONS_SQL),
    (jobs.sensor_key_payload_mismatch, sql.SENSOR_KEY_PAYLOAD_MISMATCH_SQL),
    (jobs.sensor_geo_grid, sql.SENSOR_GEO_GRID_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)

MORE_CASES = [
    (jobs.sensor_daily_location_stats, sql.SENSOR_DAILY_LOCATION_STATS_SQL),
    (jobs.sensor_temperature_histogram, sql.SENSOR_TEMPERATURE_HISTOGRAM_SQL),
    (jobs.sensor_location_conflicts, sql.SENSOR_LOCATION_CONFLICTS_SQL),
    (jobs.sensor_zscore_anomalies, sql.SENSOR_ZSCORE_ANOMALIES_SQL),
    (jobs.sensor_rolling_average, sql.SENSOR_ROLLING_AVERAGE_SQL),
    (jobs.sensor_humidity_regression, sql.SENSOR_HUMIDITY_REGRESSION_SQL),
]


@pytest.mark.parametrize("job,statement", MORE_CASES, ids=[c[0].__name__ for c in MORE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reports_match_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)


QUALITY_CASES = [
    (pipes.sensors_quality_silver, sql.SENSORS_QUALITY_SILVER_SQL),
    (jobs.sensor_daily_quality, sql.SENSOR_DAILY_QUALITY_SQL),
]


@pytest.mark.parametrize("job,statement", QUALITY_CASES, ids=[c[0].__name__ for c in QUALITY_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quality_matches_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)


STREAM_CASES = [
    (jobs.sensor_silver_daily_export, sql.SENSOR_SILVER_DAILY_EXPORT_SQL),
    (pipes.sensor_stream_dedup, sql.SENSOR_STREAM_DEDUP_SQL),
    (pipes.sensor_latest_state_upsert, sql.SENSOR_LATEST_STATE_UPSERT_SQL),
    (jobs.sensor_ewma, sql.SENSOR_EWMA_SQL),
    (jobs.sensor_temperature_forecast, sql.SENSOR_TEMPERATURE_FORECAST_SQL),
    (jobs.sensor_forecast_backtest, sql.SENSOR_FORECAST_BACKTEST_SQL),
    (jobs.sensor_payload_field_report, sql.SENSOR_PAYLOAD_FIELD_REPORT_SQL),
]


@pytest.mark.parametrize("job,statement", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_state_and_export_match_reference_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_device_health_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.sensor_device_health(spark, data_dir), data_dir, sql.SENSOR_DEVICE_HEALTH_SQL)
