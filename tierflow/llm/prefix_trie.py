"""The trie of conversation beginnings: what a cache of shared prefixes would save.

1. Every conversation becomes a path, one digest per turn. Equal paths are
   counted once, with the ids of their conversations.
2. Paths are sorted and cut into parts of a bounded size. A part also sees the
   path before its first and the one after its last.
3. Within a part, the common length of neighbouring paths (LCP) goes into a
   sparse table of range minima. Every beginning of a path then finds how far
   it reaches to the left and to the right by binary search, on its own, and
   running sums over that interval give its measures.
4. Only beginnings that reach over the end of a part are added up across parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.workspace import new_workspace

# Bytes of a turn's digest.
DIGEST = 16

# Turns of one part, about; a part takes some 300 bytes for each in its task.
PART_TURNS = 500_000

# Ids of equal conversations are joined in pieces: a piece covers this range of
# ids, so it never has more of them.
ID_RANGE = 1 << 16

_NO_ID = np.iinfo(np.int64).max
_NODES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("parent_key", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        T.StructField("ends_sha256", T.StringType()),
    ]
)
_NOTHING = hashlib.sha256(b"").hexdigest()


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``ids`` may name conversations
    (``conv_id``) that have no turns. Turns are ordered by ``turn``, NULL first,
    equal numbers by role and the beginning of the text, and repeated rows all count. NULL roles and
    texts are empty. Rows without a ``conv_id`` form one conversation, whose id
    appears nowhere. No conversations give no rows. Other columns are ignored.

    ``conv_id`` is the smallest conversation with the beginning, ``depth`` its
    turns and ``parent_conv_id`` the ``conv_id`` of the beginning one turn
    shorter. ``n_convs`` conversations have it, ``n_children`` beginnings are
    one turn longer, and ``n_leaves`` of those that continue it (itself
    included) are not continued. ``saved_tokens`` is what need not be processed
    again, in UTF-8 bytes of the last text of each beginning that continues it
    (itself included). ``ends_sha256`` digests the ids, ascending and joined by
    commas, of the conversations that end there.
    """
    spark = turns.sparkSession
    work = new_workspace(spark, "prefix-trie")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(work.table(name))
        return spark.read.parquet(work.table(name))

    paths = saved(_distinct_paths(_paths(turns, ids)), "paths")
    n_turns = paths.select(F.sum(F.length("path") / DIGEST + 1)).first()[0] or 0
    n_parts = math.ceil(n_turns / part_turns) or 1
    ordered = saved(paths.repartitionByRange(n_parts, "path").withColumn("part", F.spark_partition_id()), "ordered-paths")
    nodes = saved(_nodes(_with_neighbours(ordered), n_parts), "nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = nodes.where("key is not null").groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    across = saved(across, "nodes-across-parts")
    within = nodes.where("key is null").drop("key")
    named = within.where("parent_key is not null").drop("parent_conv_id").unionByName(across.drop("key"))
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    complete = within.where("parent_key is null").unionByName(named.join(parents, "parent_key", "left"))
    return complete.select(*(name for name in _NODES.names[2:-1]), F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"))


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Per conversation, the digests of its turns and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.md5(content.cast("binary"))).alias("digest"), F.octet_length(text).cast("long").alias("size"), text.alias("text"))
    # Texts are ordered by their first characters, then by digest, so that they need not travel whole.
    rows = rows.withColumn("text", F.substring("text", 1, 32))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "digest").select("conv_id", "digest", "size")
    schema = T.StructType([T.StructField("conv_id", T.LongType()), T.StructField("path", T.BinaryType()), T.StructField("sizes", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, path, sizes = None, [], []
        for batch in batches:
            done = []
            for conv_id, digest, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current != (conv_id,):
                    done += [(*current, b"".join(path), np.array(sizes, "<i8").tobytes())] if current else []
                    current, path, sizes = (conv_id,), [], []
                if digest is not None:
                    path.append(digest)
                    sizes.append(size)
            yield _batch(done, schema)
        if current:
            yield _batch([(*current, b"".join(path), np.array(sizes, "<i8").tobytes())], schema)

    return rows.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = {T.LongType(): pa.int64(), T.BinaryType(): pa.binary(), T.StringType(): pa.string()}
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[f.dataType]) for c, f in zip(columns, schema, strict=True)], schema.names)


def _distinct_paths(paths: DataFrame) -> DataFrame:
    """Per path: how many conversations have it, the smallest, and the digest of all their ids."""
    piece = F.floor(F.col("conv_id") / ID_RANGE)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = paths.groupBy("path", piece.alias("piece")).agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    pieces = pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "sizes", "n_convs", "conv_id", "ids")
    schema = T.StructType([*pieces.schema.fields[:4], T.StructField("ends_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, empty = None, None, True
        for batch in batches:
            done = []
            for path, sizes, n_convs, conv_id, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current[0] != path:
                    done += [(*current, digest.hexdigest())] if current else []
                    current, digest, empty = [path, sizes, 0, None], hashlib.sha256(), True
                current[2] += n_convs
                current[3] = conv_id if current[3] is None else current[3]
                if ids:
                    digest.update(ids.encode() if empty else b"," + ids.encode())
                    empty = False
            yield _batch(done, schema)
        if current:
            yield _batch([(*current, digest.hexdigest())], schema)

    return pieces.mapInArrow(run, schema)


def _with_neighbours(ordered: DataFrame) -> DataFrame:
    """The paths of all parts, each part with the last path before it and the first one after it.

    Neighbours count no conversations. There is one pair per part, so they fit
    in a window of their own.
    """
    ends = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    beside = ends.select("part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("paths"))
    beside = beside.select("part", F.explode("paths").alias("path")).where("path is not null")
    return ordered.unionByName(beside.withColumn("n_convs", F.lit(0).cast("long")), allowMissingColumns=True)


def _nodes(paths: DataFrame, n_parts: int) -> DataFrame:
    rows = paths.select("part", "path", "sizes", "n_convs", "conv_id", "ends_sha256").repartition(n_parts, "part").sortWithinPartitions("part", "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            numbers = batch.column("part").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    if held and numbers[start] != part:
                        yield from _part_nodes(pa.Table.from_batches(held))
                        held = []
                    part = numbers[start]
                    held.append(batch.slice(start, end - start))
        if held:
            yield from _part_nodes(pa.Table.from_batches(held))

    return rows.mapInArrow(run, _NODES)


class SortedPaths:
    """Sorted paths and the range minima of their common lengths.

    ``lcp[i]`` is how many first turns path ``i`` has in common with the one before it.
    """

    def __init__(self, paths: list[bytes]):
        self.lengths = np.array([len(p) // DIGEST for p in paths], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])
        digests = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
        self.lcp = np.zeros(len(paths), np.int64)
        self.lcp[0] = -1
        same, depth = np.arange(1, len(paths)), 0
        while len(same):
            same = same[np.minimum(self.lengths[same], self.lengths[same - 1]) > depth]
            same = same[(digests[self.starts[same] + depth] == digests[self.starts[same - 1] + depth]).all(axis=1)]
            depth += 1
            self.lcp[same] = depth
        self.minima = range_minima(self.lcp)

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last path that share the first ``depth`` turns of path ``at``, by binary search in the minima."""
        left, right = at.copy(), at.copy()
        for level in reversed(range(len(self.minima))):
            width, least = 1 << level, self.minima[level]
            fits = left - width >= 0
            left -= width * (fits & (least[np.where(fits, left - width + 1, 0)] >= depth))
            fits = right + width < len(self.lcp)
            right += width * (fits & (least[np.where(fits, right + 1, 0)] >= depth))
        return left, right


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """A sparse table: entry ``i`` of level ``k`` is the least of ``2 ** k`` values from ``i`` on."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def least_between(minima: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least value from ``start`` up to ``end``, which is not included."""
    level = np.frexp(end - start)[1] - 1
    out = np.empty(len(start), minima[0].dtype)
    for k in np.unique(level):
        some = level == k
        out[some] = np.minimum(minima[k][start[some]], minima[k][end[some] - (1 << k)])
    return out


def _part_nodes(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The nodes of one part; those that reach over its ends have a ``key``, their children a ``parent_key``."""
    paths = table.column("path").to_pylist()
    n_convs = table.column("n_convs").to_numpy()
    own = np.flatnonzero(n_convs)
    if not len(own):
        return
    first, end = own[0], own[-1] + 1
    known = SortedPaths(paths)
    lengths, lcp = known.lengths, known.lcp
    sizes = np.frombuffer(b"".join(s if s is not None else bytes(8 * n) for s, n in zip(table.column("sizes").to_pylist(), lengths, strict=True)), "<i8")
    before = np.concatenate([[0], np.cumsum(sizes)])  # bytes of all turns before a turn
    total = before[known.starts[1:]] - before[known.starts[:-1]]

    # Each path brings the beginnings that the path before it lacks; the first one stands for all of its own.
    least = np.where(np.arange(len(paths)) == first, 0, lcp + 1)
    count = np.where((np.arange(len(paths)) >= first) & (np.arange(len(paths)) < end), lengths - least + 1, 0)
    at = np.repeat(np.arange(len(paths)), count)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + least[at]
    left, right = known.extents(at, depth)
    across = (left < first) | (right >= end)
    begins = left >= first
    start, stop = np.maximum(left, first), np.minimum(right + 1, end)

    def between(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[stop] - running[start]

    ids = range_minima(table.column("conv_id").fill_null(_NO_ID).to_numpy())
    members = between(n_convs, start, stop)
    leaf = lengths > np.append(lcp[1:], -1)
    # Beginnings one turn longer start where the common length is exactly this depth.
    by_lcp = np.sort((lcp + 1) * len(lcp) + np.arange(len(lcp)))
    later = start + begins
    branches = np.searchsorted(by_lcp, (depth + 1) * len(lcp) + stop) - np.searchsorted(by_lcp, (depth + 1) * len(lcp) + later)
    shorter = before[known.starts[at] + np.maximum(depth - 1, 0)] - before[known.starts[at]]
    new = total - (before[known.starts[:-1] + np.maximum(lcp, 0)] - before[known.starts[:-1]])
    distinct = between(new, later, stop) + np.where(begins, total[start] - shorter, 0)
    saved = between(n_convs * total, start, stop) - members * shorter - distinct

    parent_left, parent_right = known.extents(at, np.maximum(depth - 1, 0))
    parent_across = (depth > 0) & ((parent_left < first) | (parent_right >= end))
    parent_id = least_between(ids, np.maximum(parent_left, first), np.minimum(parent_right + 1, end))

    keys: dict[tuple[int, int], bytes] = {}

    def key(i: int, turns: int) -> bytes:
        if (i, turns) not in keys:
            keys[i, turns] = hashlib.md5(paths[i][: turns * DIGEST]).digest()
        return keys[i, turns]

    # A beginning that reaches over an end belongs to the first or the last path, which keeps the keys few.
    edge = np.where(left < first, first, end - 1)
    parent_edge = np.where(parent_left < first, first, end - 1)
    own_keys = [key(i, d) if a else None for i, d, a in zip(edge.tolist(), depth.tolist(), across.tolist(), strict=True)]
    parent_keys = [key(i, d - 1) if a else None for i, d, a in zip(parent_edge.tolist(), depth.tolist(), parent_across.tolist(), strict=True)]
    ends = table.column("ends_sha256").combine_chunks().take(pa.array(np.where(begins & (lengths[start] == depth), start, -1), mask=~(begins & (lengths[start] == depth))))
    conv_id = least_between(ids, start, stop)
    number = lambda values, missing: pa.array(values, pa.int64(), mask=missing)
    columns = [
        pa.array(own_keys, pa.binary()),
        pa.array(parent_keys, pa.binary()),
        number(conv_id, conv_id == _NO_ID),
        pa.array(depth, pa.int64()),
        number(parent_id, parent_across | (depth == 0) | (parent_id == _NO_ID)),
        pa.array(members, pa.int64()),
        pa.array(branches + (begins & (lengths[start] > depth)), pa.int64()),
        pa.array(between(leaf, start, stop), pa.int64()),
        pa.array(saved, pa.int64()),
        ends,
    ]
    whole = pa.RecordBatch.from_arrays(columns, _NODES.names)
    for offset in range(0, len(at), 50_000):
        yield whole.slice(offset, 50_000)
