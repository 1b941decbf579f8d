"""Batch access to stored tables.

A table is a Parquet folder. Input tables given as ``<dir>/<name>.parquet``
are read with Spark's Parquet source, so filters and column pruning reach the
scan. Layer tables written by the streaming hops are folders of per-batch
sub-folders (see ``tierflow.streaming.tables``) and are read the same way
through ``read_layer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def ride_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_bronze")


def ride_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_landing_lines")


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")
