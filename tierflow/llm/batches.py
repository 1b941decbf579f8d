"""Adding columns that Python computes from Arrow batches of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


# Batches are worked on in pieces of about this size, as Python objects take several times as much.
PIECE_BYTES = 4_000_000


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in pieces of a bounded size, one row at least; an empty batch stays."""
    rows = max(1, len(batch) * PIECE_BYTES // max(batch.nbytes, 1))
    for start in range(0, max(1, len(batch)), rows):
        yield batch.slice(start, rows)


def append_columns(df: DataFrame, fields: Sequence[T.StructField], compute: Callable[[pa.RecordBatch], Sequence]) -> DataFrame:
    """``df`` with new columns; ``compute`` returns one list of values per field for each batch.

    A column of ``df`` that has the name of a new one is replaced.
    """
    taken = {field.name.lower() for field in fields}
    kept = df.select([df[f"`{name}`"] for name in df.columns if name.lower() not in taken]) if taken & {c.lower() for c in df.columns} else df
    return replace_columns(kept, T.StructType([*kept.schema.fields, *fields]), lambda batch: [*batch.columns, *compute(batch)])


def replace_columns(df: DataFrame, schema: T.StructType, compute: Callable[[pa.RecordBatch], Sequence]) -> DataFrame:
    """Rows of ``schema`` that ``compute`` makes from each batch, one list or array per column."""
    names = [field.name for field in schema.fields]
    kinds = [to_arrow_type(field.dataType) for field in schema.fields]

    def run(batches):
        for batch in (piece for whole in batches for piece in pieces(whole)):
            columns = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names
            )

    return df.mapInArrow(run, schema)


def utf8(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; NULL counts as empty."""
    column = batch.column(batch.schema.get_field_index(name))
    if pa.types.is_null(column.type):
        return [b""] * len(column)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    return [text or b"" for text in column.cast(pa.large_binary() if wide else pa.binary()).to_pylist()]
