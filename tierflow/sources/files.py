"""Landed ride files, read as lines.

Files are UTF-8 text of any size, which Spark may read in pieces. Every line
comes with the name of its file, and the first one of each file is marked; how
lines become ride records is told in ``tierflow.operators.landing``, for files
and for tables of lines alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierflow.operators.landing import lines_to_records

# Files count as new whatever their modification time: copies keep old times,
# and Spark's own limit would skip them a week after the newest file.
ANY_AGE = {"maxFileAge": "36500d"}

_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("is_first", T.BooleanType()),
    ]
)


def _marked(text: DataFrame) -> DataFrame:
    """``file_name, file_path, line, is_first`` of a text source.

    The rows of a file arrive in order, so its first line is the first row of
    the piece that starts at its beginning.
    """
    rows = text.select("_metadata.file_name", "_metadata.file_path", "value", "_metadata.file_block_start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            first = []
            for piece in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
                first.append(piece[1] == 0 and piece != before)
                before = piece
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(first, pa.bool_())], _LINES.names)

    return rows.mapInArrow(run, _LINES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of landed files (a folder or glob)."""
    return _marked(spark.read.option("lineSep", "\n").text(path))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of newly landed files as a stream; the checkpoint remembers files already taken."""
    reader = spark.readStream.option("lineSep", "\n").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _marked(reader.text(path))


def read_ride_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ride records of landed files (a folder or glob), with the name of their file."""
    return lines_to_records(read_lines(spark, path)).drop("field_count")


def stream_ride_csv(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ride records of newly landed files as a stream."""
    return lines_to_records(stream_lines(spark, path, max_files_per_trigger)).drop("field_count")
