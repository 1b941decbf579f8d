"""Command line: run the ride or sensor pipeline once over its backlog, or query the stored tables.

    python -m tierflow rides   --landing DIR --root DIR [--history GLOB]
    python -m tierflow sensors --root DIR (--topic-folder GLOB | --servers HOSTS) [--topic NAME]
                              [--topic-options FILE]
    python -m tierflow sql     --root DIR [--output DIR] STATEMENT

``--root`` holds the layer tables and checkpoints (``tables/<name>`` and
``checkpoints/<name>``); it must be on storage every executor can reach.
"""

from __future__ import annotations

import argparse
import json
from pathlib import Path

from pyspark.sql import SparkSession

from tierflow.plans.layers import query_layers
from tierflow.streaming import rides as ride_hops
from tierflow.streaming import sensors as sensor_hops
from tierflow.workspace import Workspace


def _ride_paths(ws: Workspace, landing: str) -> ride_hops.RidePaths:
    return ride_hops.RidePaths(
        landing=landing,
        bronze=ws.table("ride_bronze"),
        silver=ws.table("ride_silver"),
        gold=ws.table("ride_gold"),
        bronze_checkpoint=ws.checkpoint("ride_bronze"),
        silver_checkpoint=ws.checkpoint("ride_silver"),
        gold_checkpoint=ws.checkpoint("ride_gold"),
    )


def _sensor_paths(ws: Workspace) -> sensor_hops.SensorPaths:
    return sensor_hops.SensorPaths(
        landing=ws.table("sensor_landing"),
        bronze=ws.table("sensor_bronze"),
        silver=ws.table("sensor_silver"),
        landing_checkpoint=ws.checkpoint("sensor_landing"),
        bronze_checkpoint=ws.checkpoint("sensor_bronze"),
        silver_checkpoint=ws.checkpoint("sensor_silver"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierflow")
    sub = parser.add_subparsers(dest="pipeline", required=True)
    rides = sub.add_parser("rides", help="landing files -> bronze -> silver -> gold")
    rides.add_argument("--landing", required=True)
    rides.add_argument("--root", required=True)
    rides.add_argument("--history", help="existing bronze Parquet files to import once")
    sensors = sub.add_parser("sensors", help="topic -> landing -> bronze -> silver")
    sensors.add_argument("--root", required=True)
    sensors.add_argument("--topic", default="sensor-telemetry")
    sensors.add_argument("--topic-folder")
    sensors.add_argument("--servers")
    sensors.add_argument("--topic-options", help="JSON file of Kafka source options, such as kafka.security.protocol and credentials")
    sql = sub.add_parser("sql", help="rows of a SQL statement over the stored tables, such as ride_silver")
    sql.add_argument("statement")
    sql.add_argument("--root", required=True)
    sql.add_argument("--output", help="new folder for all rows as Parquet; without it the first ones are printed")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tierflow-{args.pipeline}").getOrCreate()
    ws = Workspace(args.root.rstrip("/"))
    if args.pipeline == "rides":
        gold = ride_hops.run_pipeline(spark, _ride_paths(ws, args.landing), args.history)
        print(f"gold days: {gold.count()}")
    elif args.pipeline == "sql":
        rows = query_layers(spark, ws, args.statement)
        if args.output:
            rows.write.parquet(args.output)
        else:
            rows.show(truncate=False)
    else:
        if not (args.topic_folder or args.servers):
            parser.error("give --topic-folder or --servers")
        options = json.loads(Path(args.topic_options).read_text()) if args.topic_options else {}
        source = sensor_hops.TopicSource(args.topic, args.servers, args.topic_folder, tuple(options.items()))
        silver = sensor_hops.run_pipeline(spark, source, _sensor_paths(ws))
        print(f"silver rows: {silver.count()}")


if __name__ == "__main__":
    main()
