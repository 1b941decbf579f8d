"""Layer tables written and read by streaming hops.

A layer table is a Parquet folder appended by Spark's file sink. The sink's
commit log (``_spark_metadata``) makes every micro-batch visible exactly once,
for batch readers and for downstream streams alike, and a restarted query
replays an unfinished batch without duplicating it. Each table has exactly
one writer query and that query's checkpoint; a different checkpoint on the
same folder would restart batch numbering and silently skip or replace data.
A checkpoint therefore remembers its table, and a new one on a written table,
or one of another table, is refused.

Tables whose rows are replaced later are written by ``append_batches`` instead,
in a folder per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.sources.files import ANY_AGE

# Storage format of layer tables. Parquet works everywhere; where a table
# format such as Delta is deployed, pass its name to get transactional tables.
DEFAULT_FORMAT = "parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Batch read of a layer table's ``schema`` columns; an unwritten table reads as empty.

    Partition columns of the folder (such as ``day``) are left out unless the
    schema names them; filters on them still prune folders.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Stream a layer table's ``schema`` columns: existing rows first, then every later append."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == DEFAULT_FORMAT:
        reader = reader.options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(*schema.fieldNames())


def append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    partition_by: tuple[str, ...] = (),
    fmt: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Start appending ``stream`` to the table at ``path``.

    ``available_now`` processes the backlog present at start (in as many
    batches as the source limits allow) and then stops; otherwise the query
    keeps running on the default micro-batch trigger until stopped.
    ``partition_by`` lays the table out in folders by those columns.
    """
    if fmt == DEFAULT_FORMAT:
        _bind(stream.sparkSession, path, path, checkpoint)
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


BATCH = "batch"


def write_batch(rows: DataFrame, path: str, name: str, partition_by: tuple[str, ...]) -> None:
    """Write the rows of one batch to folders of their own; written again, it replaces itself."""
    named = rows.withColumn(BATCH, F.lit(name))
    writer = named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by, BATCH).parquet(path)


def append_batches(
    stream: DataFrame, path: str, checkpoint: str, *, partition_by: tuple[str, ...], available_now: bool = True
) -> StreamingQuery:
    """Append ``stream`` to a table whose partitions may be replaced between runs.

    Every batch fills ``<partition>/batch=<number>`` folders, so a repeated one
    adds nothing. Readers list the folders, with no log in between.
    """
    _bind(stream.sparkSession, path, path, checkpoint)
    write = lambda rows, epoch: write_batch(rows, path, str(epoch), partition_by)
    return replace_each_batch(stream, write, checkpoint, output_mode="append", available_now=available_now)


def replace_partition(rows: DataFrame, path: str, partition: str) -> None:
    """Replace a partition such as ``day=2025-06-10``, with all of its batches, by ``rows``."""
    rows.withColumn(BATCH, F.lit("replaced")).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH).parquet(f"{path}/{partition}")


def replace_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    table: str | None = None,
    output_mode: str = "complete",
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``write_batch(batch, epoch)`` on every micro-batch of an aggregate.

    Used for tables that are replaced (complete mode) or merged (update mode)
    rather than appended. ``write_batch`` must be idempotent per epoch,
    because a restart replays the last unfinished epoch. Name the versioned
    ``table`` it writes, if any, to have its checkpoint checked.
    """
    if table:
        _bind(stream.sparkSession, table, _complete(table), checkpoint)
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where no file was committed."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def _text(spark: SparkSession, path: str) -> str | None:
    """The first line of a small text file or folder, or None where there is none."""
    try:
        row = spark.read.text(path).first()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    return row and row[0]


def _bind(spark: SparkSession, table: str, rows: str, checkpoint: str) -> None:
    """Note in ``checkpoint`` that it belongs to ``table``; raise where either has another partner.

    ``rows`` is the folder that is not empty once the table has been written.
    """
    bound = _text(spark, f"{checkpoint}/table")
    if bound == table:
        return
    if bound is not None:
        raise ValueError(f"{checkpoint} belongs to the table {bound}; {table} would miss what that one has")
    if _text(spark, f"{checkpoint}/metadata") is None and written(spark, rows) is not None:
        raise ValueError(f"{table} was written with another checkpoint than {checkpoint}; its batches would be skipped")
    spark.createDataFrame([(table,)], "value string").coalesce(1).write.mode("overwrite").text(f"{checkpoint}/table")


def finish(query: StreamingQuery) -> None:
    """Wait for a run-once query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def drain(query: StreamingQuery) -> None:
    """Process everything available to a continuous query, then stop it."""
    query.processAllAvailable()
    query.stop()


# ---------------------------------------------------------- versioned tables
#
# Tables that a stream replaces or merges after every micro-batch are kept as
# versions: batch ``epoch`` writes the whole new state to
# ``<table>/rows/v=<epoch>`` and then a marker to ``<table>/complete/v=<epoch>``.
# Readers take the newest version with a marker, so they never see one whose
# write was cut short.


def _rows(table: str) -> str:
    return f"{table}/rows"


def _complete(table: str) -> str:
    return f"{table}/complete"


def newest_version(spark: SparkSession, table: str) -> int | None:
    """The number of the newest complete version, None if there is none."""
    complete = written(spark, _complete(table))
    return None if complete is None else complete.agg(F.max("v")).first()[0]


def write_version(df: DataFrame, table: str, epoch: int, replace: bool = False) -> None:
    """Write ``df`` as version ``epoch`` of ``table``; a complete version stays as it is, unless ``replace`` is set."""
    spark = df.sparkSession
    complete = None if replace else written(spark, _complete(table))
    if complete is not None and not complete.where(F.col("v") == epoch).isEmpty():
        return
    df.write.mode("overwrite").parquet(f"{_rows(table)}/v={epoch}")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{_complete(table)}/v={epoch}")


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """One complete version of a versioned table, with the columns it was written with."""
    return spark.read.parquet(f"{_rows(table)}/v={version}")


def read_versions(spark: SparkSession, table: str) -> DataFrame | None:
    """All complete versions of a versioned table, their number in column ``v``; None if none exist."""
    complete = written(spark, _complete(table))
    if complete is None:
        return None
    return spark.read.parquet(_rows(table)).join(F.broadcast(complete.select("v")), "v", "left_semi")


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table, optionally the newest older than ``before``.

    Only the folder of the newest version is listed and read, however many
    there are. Of a table merged by days, the newest files of every day are read.
    """
    complete = written(spark, _complete(table))
    if complete is None:
        return None
    if before is not None:
        complete = complete.where(F.col("v") < before)
    if PART in complete.columns:
        return _read_parts(spark, table, _parts(complete))
    newest = complete.agg(F.max("v")).first()[0]
    return None if newest is None else read_version(spark, table, newest)


# ------------------------------------------------------ tables merged by days
#
# A batch that changes a few rows of a large table should not write all others
# again. Version ``epoch`` of such a table holds only the days that the batch
# touched, and its marker lists for every day the version with its rows. There
# are as many entries as days, so the list is small however many rows they have.

PART = "part"

# A day's rows are written to files of about this many.
ROWS_PER_FILE = 1_000_000


def _parts(complete: DataFrame) -> dict[str, int]:
    """For every day of the newest version the version that holds its rows."""
    newest = complete.select(F.max("v")).scalar()
    return {row[PART]: row.written for row in complete.where(F.col("v") == newest).select(PART, "written").collect()}


def _read_parts(spark: SparkSession, table: str, parts: dict[str, int]) -> DataFrame | None:
    if not parts:
        return None
    paths = [f"{_rows(table)}/v={version}/{PART}={part}" for part, version in sorted(parts.items())]
    return spark.read.option("basePath", _rows(table)).parquet(*paths).drop("v", PART)


def upsert_days(spark: SparkSession, batch: DataFrame, table: str, epoch: int, keys: tuple[str, ...], time: str) -> None:
    """Replace the stored rows that have the keys of ``batch`` by those of ``batch``, as version ``epoch``.

    ``time`` names the key whose day a row belongs to; rows without one form a
    part of their own. Days that the batch does not touch keep their files. A
    complete version stays as it is, so a repeated batch changes nothing.
    """
    if time not in keys:
        raise ValueError(f"{time} must be one of the keys {keys}: rows could change their day otherwise")
    complete = written(spark, _complete(table))
    if complete is not None and PART not in complete.columns:
        raise ValueError(f"{table} holds whole versions and cannot be merged by days")
    if complete is not None and not complete.where(F.col("v") == epoch).isEmpty():
        return
    parts = {} if complete is None else _parts(complete.where(F.col("v") < epoch))
    part = F.coalesce(F.to_date(time).cast("string"), F.lit("none"))
    # The batch comes out of the stream's state, which should be read once.
    batch = batch.persist()
    try:
        counts = dict(map(tuple, batch.groupBy(part).count().collect()))
        touched, n_rows = list(counts), sum(counts.values())
        merged = batch
        stored = _read_parts(spark, table, {day: parts[day] for day in touched if day in parts})
        if stored is not None:
            changed = batch.select(*(F.col(key).alias(f"new_{key}") for key in keys))
            same = [F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in keys]
            merged = stored.join(changed, same, "left_anti").unionByName(batch)
            n_rows += stored.count()
        files = 1 + n_rows // (ROWS_PER_FILE * max(1, len(touched)))
        spread = merged.withColumn(PART, part).repartition(PART, F.pmod(F.xxhash64(*keys), F.lit(files)))
        spread.write.mode("overwrite").partitionBy(PART).parquet(f"{_rows(table)}/v={epoch}")
    finally:
        batch.unpersist()
    listed = sorted({**parts, **dict.fromkeys(touched, epoch)}.items())
    marker = spark.createDataFrame(listed, f"{PART} string, written long")
    marker.coalesce(1).write.mode("overwrite").parquet(f"{_complete(table)}/v={epoch}")


# ------------------------------------------------------- tables of increments
#
# A table that grows by batches, and from which rows are taken out now and then,
# is a versioned table whose versions add up: batch ``epoch`` is version
# ``epoch * BETWEEN``. What is left after rows were taken out is written as a
# version in between, which replaces all versions before it.

BETWEEN = 1 << 20


def read_increments(spark: SparkSession, table: str) -> DataFrame | None:
    """The current rows of a table of increments, with their version ``v``; None if nothing was written."""
    versions = read_versions(spark, table)
    if versions is None:
        return None
    complete = written(spark, _complete(table))
    base = complete.select(F.max(F.when(F.col("v") % BETWEEN != 0, F.col("v")))).scalar()
    return versions.where(F.col("v") >= F.coalesce(base, F.lit(0)))


def replace_increments(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the contents of a table of increments."""
    write_version(rows, table, newest_version(rows.sparkSession, table) + 1)
