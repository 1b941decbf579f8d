"""A pipeline stage: a user transform applied to a layer and stored as a table.

The transform is a plain ``DataFrame -> DataFrame`` function with no I/O of
its own, so the same function runs on a batch DataFrame or a streaming one.
The stage decides how the result is stored:

* ``append`` - batch rows are appended; a stream is appended through the file
  sink with the stage's checkpoint (exactly once);
* ``overwrite`` / ``complete`` - the table is replaced whole; for a stream the
  aggregate is written in complete mode and replaced after each batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierflow.streaming import tables


@dataclass(frozen=True)
class Stage:
    """``transform`` applied to a layer's rows and stored at ``table`` (a path).

    With ``name`` set, the stored table is also registered under that name in
    the session catalog, so SQL can query it by name.
    """

    layer: str
    table: str
    transform: Callable[[DataFrame], DataFrame]
    output_mode: str = "append"
    checkpoint: str | None = None
    available_now: bool = True
    name: str | None = None

    def run(self, source: DataFrame) -> None:
        """Transform ``source`` and store the result; streams run to completion."""
        result = source.transform(self.transform)
        if not result.isStreaming:
            mode = "append" if self.output_mode == "append" else "overwrite"
            result.write.mode(mode).parquet(self.table)
            self._register(source.sparkSession)
            return
        if not self.checkpoint:
            raise ValueError(f"stage {self.layer}:{self.table} needs a checkpoint to run as a stream")
        if self.output_mode == "append":
            query = tables.append(result, self.table, self.checkpoint, available_now=self.available_now)
        else:
            table = self.table

            def replace(batch: DataFrame, epoch: int) -> None:
                batch.write.mode("overwrite").parquet(table)

            query = tables.replace_each_batch(result, replace, self.checkpoint, available_now=self.available_now)
        if self.available_now:
            tables.finish(query)
            self._register(source.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.table)

    def _register(self, spark: SparkSession) -> None:
        if self.name and not spark.catalog.tableExists(self.name):
            spark.catalog.createTable(self.name, path=self.table, source="parquet")
        elif self.name:
            spark.catalog.refreshTable(self.name)
