"""SQL over the stored layer tables, by name.

Names are either temporary views of one session, or lasting ones by schema and
name in the session catalog. Both lead to the stored files, so every query
finds what the last run has written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.functions.payload import ENVELOPE_SCHEMA
from tierflow.streaming import rides as ride_hops
from tierflow.streaming import sensors as sensor_hops
from tierflow.streaming import tables
from tierflow.workspace import Workspace

APPENDED = ("ride_bronze", "ride_silver", "sensor_landing", "sensor_bronze", "sensor_silver")
VERSIONED = ("ride_gold",)


def register_layers(spark: SparkSession, ws: Workspace) -> list[str]:
    """Make every layer table written in ``ws`` a temporary view; returns their names."""
    found = {name: tables.written(spark, ws.table(name)) for name in APPENDED}
    found |= {name: tables.read_latest(spark, ws.table(name)) for name in VERSIONED}
    found = {name: table for name, table in found.items() if table is not None}
    for name, table in found.items():
        table.createOrReplaceTempView(name)
    return list(found)


def query_layers(spark: SparkSession, ws: Workspace, statement: str) -> DataFrame:
    """The rows that a SQL statement asks for; it names layer tables such as ``ride_silver``."""
    register_layers(spark, ws)
    return spark.sql(statement)


@dataclass(frozen=True)
class LayerTable:
    """A stored layer table and the name it has in SQL."""

    schema: str
    name: str
    path: str
    columns: StructType
    versioned: bool = False


def ride_tables(paths: ride_hops.RidePaths, schema: str = "transports") -> list[LayerTable]:
    return [
        LayerTable(schema, "rides_bronze", paths.bronze, ride_hops.BRONZE_SCHEMA),
        LayerTable(schema, "rides_silver", paths.silver, ride_hops.SILVER_SCHEMA),
        LayerTable(schema, "rides_daily_info_gold", paths.gold, ride_hops.GOLD_SCHEMA, versioned=True),
    ]


def sensor_tables(paths: sensor_hops.SensorPaths, schema: str = "iot_sensors") -> list[LayerTable]:
    with_day = sensor_hops.with_day
    return [
        LayerTable(schema, "iot_messages_landing", paths.landing, with_day(ENVELOPE_SCHEMA)),
        LayerTable(schema, "iot_messages_bronze", paths.bronze, with_day(ENVELOPE_SCHEMA)),
        LayerTable(schema, "iot_messages_silver", paths.silver, with_day(sensor_hops.SILVER_SCHEMA)),
    ]


def name_in_catalog(spark: SparkSession, table: LayerTable) -> None:
    """Make a layer table readable as ``schema.name`` in SQL, for all sessions of the catalog.

    The name is a view of the table's folder. It is looked up by every query,
    so new batches and versions need no refresh. A table without data is empty.
    """
    columns = ", ".join(f"`{field.name}`" for field in table.columns)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.schema}`")
    rows, complete = (f"parquet.`{table.path}{folder}`" for folder in (("/rows", "/complete") if table.versioned else ("", "")))
    if tables.written(spark, f"{table.path}/complete" if table.versioned else table.path) is None:
        nothing = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in table.columns)
        query = f"SELECT {nothing} WHERE false"
    else:
        query = f"SELECT {columns} FROM {rows}" + (f" WHERE v = (SELECT max(v) FROM {complete})" if table.versioned else "")
    spark.sql(f"CREATE OR REPLACE VIEW `{table.schema}`.`{table.name}` AS {query}")


def row_counts(spark: SparkSession, named: list[LayerTable]) -> DataFrame:
    """``schema_name, table_name, row_count`` of layer tables, counted in SQL by their names."""
    counts = [f"SELECT '{t.schema}' AS schema_name, '{t.name}' AS table_name, count(*) AS row_count FROM `{t.schema}`.`{t.name}`" for t in named]
    return spark.sql(" UNION ALL ".join(counts))


def refresh_layers(
    spark: SparkSession,
    rides: ride_hops.RidePaths,
    topic: sensor_hops.TopicSource,
    sensors: sensor_hops.SensorPaths,
    history: str | None = None,
) -> DataFrame:
    """Bring all ride and sensor layers up to date, name them in the catalog and report their rows."""
    ride_hops.run_pipeline(spark, rides, history)
    sensor_hops.run_pipeline(spark, topic, sensors)
    named = [*ride_tables(rides), *sensor_tables(sensors)]
    for table in named:
        name_in_catalog(spark, table)
    return row_counts(spark, named)
