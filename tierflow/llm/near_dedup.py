"""Near-duplicate documents: banded set sketches propose, full shingle sets decide.

1. Every text becomes the set of its word shingles and a sketch of it. Texts
   with the same set form one class and are represented by one of them.
2. Classes that share a band of registers are linked to the least of their
   band. The connected neighbourhoods contain every similar pair.
3. Within a neighbourhood, pairs that the joint likelihood does not rule out
   are compared by their full sets. Pairs already known to belong together are
   left out, so a group of copies costs about one comparison per member.
4. A large neighbourhood is compared in parts that share some members. What
   then lies outside its largest group is compared with all parts, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.batches import pieces, replace_columns, utf8
from tierflow.llm.set_sketch import BAND_REGISTERS, bands_for, may_reach, shingles, sketch
from tierflow.operators.graph import connected_components
from tierflow.sources.tables import read_table
from tierflow.workspace import new_workspace

# Documents are linked from this percentage of common shingles on.
PERCENT = 85

# A corpus keeps one of the documents linked from this percentage on: a few
# changed words already cost a short text many of its shingles.
CORPUS_PERCENT = 80

# Classes compared in one task at a time.
PART_CLASSES = 500

# Members of a large neighbourhood that every part has, on average.
SHARED_CLASSES = 50

# Up to this many representatives are broadcast to find their texts (16 bytes each).
BROADCAST_CLASSES = 1_000_000

_SKETCHES = [
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_id", T.BinaryType()),
    T.StructField("registers", T.BinaryType()),
]
_LINK = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])


def near_duplicates(docs: DataFrame, percent: int = PERCENT, part_classes: int = PART_CLASSES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept, row_key``.

    Two documents are linked when at least ``percent`` (80 or more) of the
    shingles of both are common. ``component_id`` is the smallest ``doc_id``
    that links reach, and ``kept`` marks the document that has it. NULL and
    empty texts have no shingles and are linked with nothing. NULL ids count
    only where a component has no other. Repeated rows all appear, with the
    same result. Other columns are ignored. ``row_key`` hashes id and text.
    """
    bands = bands_for(percent)
    work = new_workspace(docs.sparkSession, "near-dedup")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(work.table(name))
        return df.sparkSession.read.parquet(work.table(name))

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sketches = saved(_sketched(keyed, bands), "sketches")
    classes = saved(
        sketches.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.max("registers").alias("registers"))
        .withColumn("node", F.monotonically_increasing_id()),
        "classes",
    )
    near = saved(_neighbourhoods(classes, bands, saved), "neighbourhoods")
    sets = saved(_full_sets(keyed, near.join(classes.select("node", "row_key", "set_id"), "node"), bands), "sets")
    links = saved(_links_in_parts(sets, percent, part_classes), "links")
    groups = saved(connected_components(near.select("node"), links), "groups")
    rest = _outside_largest(sets, groups, part_classes)
    if not rest.isEmpty():
        more = saved(_links_to_rest(sets, saved(rest, "rest"), groups, percent, part_classes), "more-links")
        groups = saved(connected_components(near.select("node"), links.unionByName(more)), "all-groups")
    member = classes.select("set_id", "doc_id", "node").join(groups.select("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    components = saved(saved(member.select("set_id", "component"), "members").join(saved(smallest, "smallest"), "component").select("set_id", "component_id"), "components")
    found = sketches.select("doc_id", "row_key", "n_shingles", "set_id").join(components, "set_id", "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"), "row_key")


def _sketched(keyed: DataFrame, bands: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> list:
        sizes, ids, registers = [], [], []
        for text in utf8(batch, "text"):
            hashes = shingles(text)
            sizes.append(len(hashes))
            ids.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            registers.append(sketch(hashes, bands).tobytes() if len(hashes) else b"")
        return [batch.column("doc_id"), batch.column("row_key"), sizes, ids, registers]

    return replace_columns(keyed, T.StructType([keyed.schema["doc_id"], keyed.schema["row_key"], *_SKETCHES]), run)


def _neighbourhoods(classes: DataFrame, bands: int, saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node, component, component_size`` of the classes that share a band with another."""
    width = 2 * BAND_REGISTERS
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))
    banded = saved(classes.select("node", F.explode(keys).alias("band")), "bands")
    shared = saved(banded.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").select("band", "least"), "shared-bands")
    links = saved(banded.join(shared, "band").where("node <> least").select(F.col("node").alias("src"), F.col("least").alias("dst")).distinct(), "band-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, links)


def _full_sets(keyed: DataFrame, members: DataFrame, bands: int) -> DataFrame:
    """The shingle sets and sketches of the representatives, made from their texts again."""
    members = members.select("row_key", "node", "component", "component_size", F.col("set_id").alias("expected"))
    if members.count() <= BROADCAST_CLASSES:
        members = F.broadcast(members)
    rows = keyed.select("row_key", "text").join(members, "row_key").drop("row_key")

    def run(batch: pa.RecordBatch) -> list:
        sets = [shingles(text) for text in utf8(batch, "text")]
        right = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == e for s, e in zip(sets, batch.column("expected").to_pylist(), strict=True)]
        return [
            *(batch.column(name) for name in ("node", "component", "component_size")),
            [s.tobytes() if ok else None for s, ok in zip(sets, right, strict=True)],
            [sketch(s, bands).tobytes() if ok else None for s, ok in zip(sets, right, strict=True)],
        ]

    schema = T.StructType([*(rows.schema[name] for name in ("node", "component", "component_size")), T.StructField("shingles", T.BinaryType()), T.StructField("registers", T.BinaryType())])
    return replace_columns(rows, schema, run).where(F.col("shingles").isNotNull())


def _parts(size, part_classes: int):
    return F.ceil(size / part_classes).cast("long")


def _links_in_parts(sets: DataFrame, percent: int, part_classes: int) -> DataFrame:
    """Links within parts of each neighbourhood; some members of a large one are in all its parts."""
    parts = _parts(F.col("component_size"), part_classes)
    shared = (parts > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), F.col("component_size")) < SHARED_CLASSES)
    own = F.array(F.pmod(F.xxhash64("node"), parts))
    placed = sets.withColumn("part", F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(own)))
    return _compare(placed.withColumns({"block": F.lit(0).cast("long"), "asks": F.lit(True), "label": F.col("node")}), percent)


def _outside_largest(sets: DataFrame, groups: DataFrame, part_classes: int) -> DataFrame:
    """Members of large neighbourhoods outside the largest group found there."""
    large = sets.where(F.col("component_size") > part_classes).select("node", F.col("component").alias("near"))
    grouped = large.join(groups.select("node", "component"), "node")
    sizes = grouped.groupBy("near", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("near").agg(F.max(F.struct("n", "component")).alias("top")).select("near", F.col("top.component").alias("component"))
    return grouped.join(largest, ["near", "component"], "left_anti").select("near", "node").distinct()


def _links_to_rest(sets: DataFrame, rest: DataFrame, groups: DataFrame, percent: int, part_classes: int) -> DataFrame:
    """Compare the rest of each neighbourhood, in blocks, with all its parts."""
    blocks = rest.groupBy(F.col("near").alias("component")).agg(_parts(F.count(F.lit(1)), part_classes).alias("blocks"))
    labelled = sets.join(groups.select("node", F.col("component").alias("label")), "node").join(blocks, "component")
    parts = _parts(F.col("component_size"), part_classes)
    count = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    everyone = labelled.withColumns({"part": F.pmod(F.xxhash64("node"), parts), "asks": F.lit(False)}).withColumn("block", F.explode(count(F.col("blocks"))))
    asking = labelled.join(rest.select("node"), "node", "left_semi").withColumns({"block": F.pmod(F.xxhash64("node"), F.col("blocks")), "asks": F.lit(True)}).withColumn("part", F.explode(count(parts)))
    return _compare(everyone.unionByName(asking), percent)


def _compare(placed: DataFrame, percent: int) -> DataFrame:
    """Links between members of the same component, part and block, enough to connect what is similar.

    Rows that ask are compared with all rows of their block. Members with the
    same label are connected already.
    """
    keys = ["component", "part", "block"]
    rows = placed.select(*keys, "node", "asks", "label", "shingles", "registers").repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, {}
        for batch in (piece for whole in batches for piece in pieces(whole)):
            links = []
            columns = [batch.column(name).to_pylist() for name in (*keys, "node", "asks", "label", "shingles", "registers")]
            for *place, node, asks, label, hashes, registers in zip(*columns, strict=True):
                if place != key:
                    links += _links(members, percent)
                    key, members = place, {}
                if asks or node not in members:
                    members[node] = (asks, label, hashes, registers)
            yield _link_batch(links)
        yield _link_batch(_links(members, percent))

    return rows.mapInArrow(run, _LINK)


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["src", "dst"])


def _links(members: dict[int, tuple], percent: int) -> list[tuple[int, int]]:
    if len(members) < 2:
        return []
    nodes = list(members)
    asks, labels, hashes, registers = zip(*members.values(), strict=True)
    sets = [np.frombuffer(h, np.uint64) for h in hashes]
    sizes = np.array(list(map(len, sets)))
    table = np.frombuffer(b"".join(registers), "<u2").reshape(len(nodes), -1)
    group = np.unique(np.array(labels), return_inverse=True)[1]
    order = np.arange(len(nodes))
    asking = np.array(asks)
    links = []
    for i in np.flatnonzero(asking):
        others = np.flatnonzero((group != group[i]) & ((order > i) | ~asking))
        if not len(others):
            continue
        others = others[may_reach(percent / 100, int(sizes[i]), table[i], sizes[others], table[others])]
        for j in others:
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return links


def drop_near_duplicates(docs: DataFrame, percent: int = CORPUS_PERCENT) -> DataFrame:
    """The rows of ``docs``, with all columns, that ``near_duplicates`` keeps; of repeated rows one stays.

    Documents without any words are linked with nothing and all stay.
    """
    kept = near_duplicates(docs, percent).where("kept").select(F.col("row_key").alias("_row")).distinct()
    named = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    order = Window.partitionBy("_row").orderBy("_row")
    return named.join(kept, "_row", "left_semi").withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_row", "_copy")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, to train on one of each."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("row_key")
