"""Physical plans and row-count properties of the layer transforms."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.operators import rides, sensors
from tierflow.plans import rides as ride_jobs
from tierflow.plans import sensors as sensor_jobs
from tierflow.sources.tables import ride_bronze, sensor_messages

_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plans_stay_in_the_jvm_without_shuffles(spark, sf001):
    for df in (
        rides.bronze_to_silver(ride_bronze(spark, sf001)),
        sensors.silver_typed(sensor_messages(spark, sf001)),
        sensors.quality_split(sensor_messages(spark, sf001)),
    ):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert not any(node in plan for node in _PYTHON_NODES)


def test_gold_is_one_shuffle_over_four_columns(spark, sf001):
    gold = rides.daily_summary(rides.bronze_to_silver(ride_bronze(spark, sf001)))
    plan = _plan(gold)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    for column in ("DATA_INICIO", "CATEGORIA", "DISTANCIA", "PROPOSITO"):
        assert column in read_schema
    for column in ("DATA_FIM", "LOCAL_INICIO", "LOCAL_FIM", "source_file", "ingested_at"):
        assert column not in read_schema


def test_payload_is_parsed_once_per_row(spark, sf001):
    typed = sensors.silver_typed(sensor_messages(spark, sf001))
    filtered = typed.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & (F.col("lat") > 0))
    assert _plan(filtered).count("from_json(") == 1


def test_layer_row_counts_are_preserved(spark, odd_dir):
    bronze = ride_bronze(spark, odd_dir)
    n = bronze.count()
    assert rides.bronze_to_silver(bronze).count() == n
    gold = rides.daily_summary(rides.bronze_to_silver(bronze))
    assert gold.select(F.sum("QT_CORR")).first()[0] == n
    checked = rides.validate_rides(bronze)
    accepted = checked.where(F.size("failed_rules") == 0).count()
    rejected = checked.where(F.size("failed_rules") > 0).count()
    assert accepted + rejected == n

    messages = sensor_messages(spark, odd_dir)
    m = messages.count()
    assert sensors.bronze_to_silver(messages).count() == m
    split = sensors.quality_split(messages)
    assert split.where(F.size("reasons") == 0).count() + split.where(F.size("reasons") > 0).count() == m


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    jobs = [
        sensor_jobs.sensor_hourly_stats,
        sensor_jobs.sensor_daily_location_stats,
        ride_jobs.rides_late_files,
        ride_jobs.rides_overnight,
        sensor_jobs.sensor_approx_distinct_devices,
    ]

    def snapshot(job):
        df = job(spark, sf001)
        cols = [
            F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields
        ]
        return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())

    try:
        for job in jobs:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            in_utc = snapshot(job)
            spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
            assert snapshot(job) == in_utc, job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_per_sensor_statistics_are_broadcast_not_shuffled_by_sensor(spark, sf001):
    plan = _plan(sensor_jobs.sensor_zscore_anomalies(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_envelopes_are_removed_without_their_payload(spark, sf001):
    plan = sensor_jobs.sensor_humidity_regression(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert shuffles and not any("value#" in line for line in shuffles)


def test_ordered_windows_partition_by_sensor_and_bucket(spark, sf001):
    plan = _plan(sensor_jobs.sensor_rolling_average(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(sensor_id" in line]
    assert windows
    sliding = [line for line in windows if "-9" in line]
    assert sliding and all("_bucket" in line for line in sliding)
