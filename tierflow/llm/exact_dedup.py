"""Exact deduplication by deterministic naming of text blocks.

A text is cut into blocks of a fixed size. Sorting the blocks gives equal ones
the same integer name and different ones different names. Adjacent names are
then paired and the pairs named alike, level by level, until one name stands
for the whole text. Two texts have the same level and name exactly when they
are identical: no digest decides, so nothing can collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.text_columns import lower_ascii
from tierflow.sources.tables import read_table
from tierflow.workspace import Workspace, new_workspace

BLOCK_BYTES = 8192

# Values on more rows than this are named from a dictionary, so that their
# rows need not meet in one task.
FREQUENT_ROWS = 2_000

# Dictionaries of at most this many values are broadcast (32 MB of blocks).
BROADCAST_VALUES = 4_000

# Values are ranked within this many ranges of their hash.
NAME_RANGES = 1 << 20

_ROW = ["doc_id", "text_sha256"]


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, frequent_rows: int = FREQUENT_ROWS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty. Of equal texts the row with the largest ``doc_id`` stays, NULL ids
    coming last; where that row itself is repeated, one copy stays. An empty
    table gives an empty result, and other columns are ignored.
    """
    work = new_workspace(docs.sparkSession, "exact-dedup")
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text"))
    rows = _blocks(texts, block_bytes)
    level, done = 0, None
    while True:
        named = _saved(_named(rows, frequent_rows, work, level), work, f"names-{level}")
        single = named.where("n_parts = 1").select(*_ROW, "copies", F.lit(level).alias("level"), "name")
        done = single if done is None else done.unionByName(single)
        longer = named.where("n_parts > 1")
        if longer.isEmpty():
            return _groups(done, work)
        rows, level = _pairs(longer), level + 1


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block: ``doc_id, text_sha256, copies, n_parts, part, value``.

    ``text_sha256`` only tells apart rows that share a ``doc_id``.
    """
    n_parts = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes).cast("int"))
    # The inner function sees the bytes as one value, made once per text.
    blocks = F.flatten(
        F.transform(
            F.array(F.col("text").cast("binary")),
            lambda data: F.transform(
                F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.octet_length(data) / block_bytes).cast("int")) - 1),
                lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)),
            ),
        )
    )
    return texts.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.lit(1).cast("long").alias("copies"), n_parts.alias("n_parts"), F.posexplode(blocks).alias("part", "value")
    )


def _pairs(named: DataFrame) -> DataFrame:
    """Adjacent names of a text as one value; the last stays alone where their number is odd."""
    first = F.col("part") % 2 == 0
    return (
        named.groupBy(*_ROW, F.floor(F.col("part") / 2).cast("int").alias("pair"))
        .agg(
            F.sum(F.when(first, F.col("copies"))).alias("copies"),
            F.ceil(F.max("n_parts") / 2).cast("int").alias("n_parts"),
            F.max(F.when(first, F.col("name"))).alias("left"),
            F.max(F.when(~first, F.col("name"))).alias("right"),
        )
        .select(*_ROW, "copies", "n_parts", F.col("pair").alias("part"), F.struct("left", "right").alias("value"))
    )


def _named(rows: DataFrame, frequent_rows: int, work: Workspace, level: int) -> DataFrame:
    """``rows`` with the integer ``name`` of ``value`` in its place."""
    rows = rows.withColumn("hash", F.xxhash64("value"))
    hashes = _saved(rows.groupBy("hash").count().where(F.col("count") > frequent_rows).select("hash"), work, f"frequent-hashes-{level}")
    n_frequent = hashes.count()
    if n_frequent:
        small = F.broadcast if n_frequent <= BROADCAST_VALUES else lambda df: df
        values = rows.join(small(hashes), "hash", "left_semi").select("hash", "value").distinct()
        dictionary = _saved(values.select("hash", "value", (-_rank(F.pmod("hash", F.lit(NAME_RANGES)))).alias("known")), work, f"frequent-names-{level}")
        rows = rows.join(small(dictionary), ["hash", "value"], "left")
    else:
        rows = rows.withColumn("known", F.lit(None).cast("long"))
    # Rows whose name is known go anywhere, and without their value.
    known = F.col("known").isNotNull()
    rows = rows.withColumn("range", F.pmod(F.when(known, F.xxhash64(*_ROW, "part")).otherwise(F.col("hash")), F.lit(NAME_RANGES))).withColumn(
        "value", F.when(~known, F.col("value"))
    )
    return rows.select(*_ROW, "copies", "n_parts", "part", F.coalesce("known", _rank(F.col("range"))).alias("name"))


def _rank(range_):
    """Distinct positive integers for distinct values, by their order within a range of hashes."""
    return F.dense_rank().over(Window.partitionBy(range_).orderBy("value")).cast("long") * NAME_RANGES + range_


def _groups(identities: DataFrame, work: Workspace) -> DataFrame:
    identities = _saved(identities.groupBy(*_ROW, "level", "name").agg(F.sum("copies").alias("copies")), work, "identities")
    groups = _saved(identities.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")), work, "groups")
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return (
        identities.join(groups, ["level", "name"])
        .select("doc_id", "keep_id", "group_size", "text_sha256", copy)
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
    )


def _saved(df: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that its size is known and lost executors cost little."""
    df.write.parquet(work.table(name))
    return df.sparkSession.read.schema(df.schema).parquet(work.table(name))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``exact_duplicates`` keeps.

    Where a kept row is repeated with the same id and text, one of the copies
    stays, whatever the other columns hold.
    """
    row = lambda sha: F.concat_ws(":", F.col("doc_id").cast("string"), sha)
    kept = exact_duplicates(docs).where("kept").select(row(F.col("text_sha256")).alias("_row"))
    named = docs.withColumn("_row", row(F.sha2(lower_ascii(F.col("text")), 256)))
    order = Window.partitionBy("_row").orderBy("_row")
    return named.join(kept, "_row", "left_semi").withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_row", "_copy")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, to drop repeated texts before training."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
