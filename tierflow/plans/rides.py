"""Ride jobs over stored tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Silver is always
derived from bronze with the same transform the streaming hop uses, so batch
reports and the streaming pipeline agree row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import landing, models, rides
from tierflow.sources.tables import ride_bronze, ride_landing_lines
from tierflow.workspace import new_workspace


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rides typed from the bronze table."""
    return rides.bronze_to_silver(ride_bronze(spark, data_dir))


def rides_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rides typed from bronze (batch form of the silver hop)."""
    return silver(spark, data_dir)


def rides_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold metrics over all of bronze; the gold table is replaced whole.

    The aggregate is written to a fresh gold table and read back, so the
    returned DataFrame is the stored table rather than a re-computable plan.
    """
    gold = rides.daily_summary(silver(spark, data_dir))
    path = new_workspace(spark, "rides-gold").table("gold")
    gold.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rides_dedup_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily gold metrics after removing repeated seven-column ride records."""
    distinct = rides.distinct_rides(ride_bronze(spark, data_dir))
    return rides.daily_summary(rides.bronze_to_silver(distinct))


def rides_silver_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row with silver columns and the names of the rules it breaks."""
    return rides.validate_rides(ride_bronze(spark, data_dir))


def ride_label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw category and purpose spelling with its normalized form and ride count, to audit labels."""
    return rides.label_vocabulary(ride_bronze(spark, data_dir))


def rides_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, rides with a distance, total and mean distance per normalized (start, end) place pair."""
    return rides.route_summary(silver(spark, data_dir))


def rides_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest routes with both places known, ranked by rides then by place names."""
    return rides.top_routes(silver(spark, data_dir))


def rides_duration_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start day: rides whose start parses, rides with a valid duration, and min/max/mean minutes."""
    return rides.duration_daily(ride_bronze(spark, data_dir))


def rides_overnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides ending on a later calendar day than they start, with times and duration, to check day attribution."""
    return rides.overnight_rides(ride_bronze(spark, data_dir))


def rides_weekday_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides, rides with a distance and mean distance per ISO weekday and category class."""
    return rides.weekday_category(silver(spark, data_dir))


def rides_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and distance per day with month subtotals and a grand total (one rollup table)."""
    return rides.monthly_rollup(silver(spark, data_dir))


def rides_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride records present more than once in bronze, with copies, files and the first file name."""
    return rides.duplicate_report(ride_bronze(spark, data_dir))


def rides_start_place_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and business rides per normalized start place and start day."""
    return rides.start_place_daily(silver(spark, data_dir))


def rides_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rides and distance with running totals in day order."""
    return rides.running_totals(silver(spark, data_dir))


def rides_longest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each start day, every ride with that day's greatest distance (ties kept)."""
    return rides.longest_per_day(silver(spark, data_dir))


def rides_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per start hour and category class."""
    return rides.hourly_profile(ride_bronze(spark, data_dir))


def rides_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides more than three standard deviations from their category's mean distance."""
    return rides.distance_outliers(silver(spark, data_dir))


def rides_purpose_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category class, rides split into meetings, other purposes and none, as counts and shares."""
    return rides.purpose_share(silver(spark, data_dir))


def rides_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile distance per category class (rank error at most 0.1%)."""
    return rides.distance_quantiles(silver(spark, data_dir))


def rides_place_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places grouped into areas connected by rides, each labelled by its least place name."""
    return rides.place_components(silver(spark, data_dir))


def rides_purpose_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted purpose for every ride without one, learned from rides with one."""
    return models.purpose_predictions(ride_bronze(spark, data_dir))


def rides_purpose_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the purpose model per category, to track its quality between releases."""
    return models.purpose_accuracy(ride_bronze(spark, data_dir))


def rides_bronze_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingested file: rows, repeated rides and the span of start days."""
    return rides.bronze_file_summary(ride_bronze(spark, data_dir))


def ride_file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's header classified as ok, reordered or invalid, with its data line count."""
    return landing.header_check(ride_landing_lines(spark, data_dir))


def ride_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, records, blank lines and records breaking the field-count, start or distance rules."""
    return landing.file_audit(ride_landing_lines(spark, data_dir))


def rides_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived more than seven days after their latest ride, with the days they touch."""
    records = landing.lines_to_records(ride_landing_lines(spark, data_dir), keep=("arrived_at",))
    return rides.late_files(records)
