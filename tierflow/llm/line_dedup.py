"""Repeated lines across documents, also with a few characters changed.

Lines are cut into ``edits + AGREEING`` segments, of which ``edits`` edits leave
at least ``AGREEING`` as they were, up to a small shift. Every line therefore has
a key for each choice of segments that may have stayed. Lines that share one, are
about as long and have about the same letters are candidates, and a banded edit
distance decides.

Lines that share a key are first compared with the most frequent of them, so the
many variants of one line cost one comparison each. Those it does not match are
compared with the others. Where many lines share a key, only those are that
depart from the most frequent one at the same place: others have their changes
in different places, which makes too many for two lines within ``edits`` edits.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.graph import connected_components
from tierflow.sources.tables import read_table
from tierflow.workspace import new_workspace

MAX_EDITS = 2

# Shorter lines, such as menu entries, repeat only equal ones: a few edits make
# another word of them.
LEAST_CHARACTERS = 20

# Segments that must agree in lines that are compared.
AGREEING = 2

# Up to this many lines of a key are compared wherever they differ.
FEW_LINES = 100

# Tables of at most this many keys are broadcast (16 bytes each).
BROADCAST_KEYS = 500_000


def segment_choices(edits: int) -> list[list[int]]:
    """For each key of a line, the segments in it: the number of each, how far it is moved and how much shorter it is.

    With at most as many edits before a segment as segments left out before
    it, it has moved by no more than that. Two lines that each take it from all
    places up to there have one in common. Segments after all edits are counted
    from the end (-1 is the last one) and stay in place.
    """
    n = edits + AGREEING
    choices = []
    for kept in combinations(range(n), AGREEING):
        before = [i - k for k, i in enumerate(kept)]
        moving = sorted({b for b in before if b < edits})
        for moved in product(*(range(b + 1) for b in moving)):
            shifts = dict(zip(moving, moved, strict=True))
            choices.append([x for i, b in zip(kept, before, strict=True) for x in ((i, shifts[b], b) if b < edits else (i - n, 0, 0))])
    return choices


def segment_width(length: Column, n: int) -> Column:
    """The width of ``n`` segments, the same for lines of about one length: its first three binary digits."""
    width = F.floor(length / n)
    return (width - width % F.greatest(F.pow(F.lit(2), F.floor(F.log2(width)) - 2), F.lit(1))).cast("int")


def with_keys(lines: DataFrame, edits: int) -> DataFrame:
    """The columns of ``lines`` but ``line``, with each ``key`` of the line.

    ``first`` marks one key of every line. Lines little longer than those of a
    smaller width have the keys of that width too. The choices are rows, not
    columns, which keeps the compiled code small. Segments are cut from four
    bytes a character, so that none has to be counted to find one.
    """
    n = edits + AGREEING
    named = [name for name in lines.columns if name != "line"]
    units = lines.select(*named, F.encode("line", "UTF-32").alias("units"), F.length("line").alias("length"))
    widths = F.array_distinct(F.array(segment_width(F.col("length"), n), segment_width(F.greatest(F.col("length") - edits, F.lit(0)), n)))
    sized = units.select("*", F.posexplode(widths).alias("smaller", "width"))
    chosen = sized.select("*", F.posexplode(F.lit(segment_choices(edits))).alias("number", "choice"))
    width, choice = F.col("width"), F.col("choice")
    parts = [width]
    for k in range(0, 3 * AGREEING, 3):
        start = width * choice[k] + choice[k + 1] + F.when(choice[k] < 0, F.col("length")).otherwise(0)
        parts += [choice[k], F.substring("units", start * 4 + 1, (width - choice[k + 2]) * 4)]
    return chosen.select(*named, F.xxhash64(*parts).alias("key"), (F.col("smaller") + F.col("number") == 0).alias("first"))


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, row_key, n_lines, repeated``.

    ``repeated`` lists the lines, counted from 0, that repeat one elsewhere
    with at most ``edits`` characters changed, directly or through further
    lines. Lines under ``least_characters`` repeat only equal ones, and empty
    lines never repeat. Of repeated lines the first one stays, by ``doc_id`` and
    place. Spaces around a line do not count. NULL texts have no lines, and
    repeated rows are equal documents of which one is first. Other columns are
    ignored.
    """
    work = new_workspace(docs.sparkSession, "line-dedup")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(work.table(name))
        return df.sparkSession.read.parquet(work.table(name))

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if df.count() <= BROADCAST_KEYS else df

    split = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.split("text", "\n").alias("lines"))
    placed = split.select("doc_id", "row_key", F.posexplode("lines").alias("place", "line")).withColumn("line", F.trim("line"))
    placed = placed.where("line <> ''").withColumns({"line_id": F.xxhash64("line"), "short": F.length("line") < least_characters})
    # Every line has the first key. Where the line stands is stored with that key alone.
    # Short lines have only this row, without a key.
    keyed = with_keys(placed, edits).where("first or not short")
    keyed = saved(keyed.select("line_id", F.when(~F.col("short"), F.col("key")).alias("key"), "first", *(F.when(F.col("first"), F.col(name)).alias(name) for name in ("doc_id", "row_key", "place"))), "keys")
    links = _near_lines(placed.where("not short").select("line_id", "line"), keyed.where("key is not null"), edits, saved, small)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = saved(connected_components(nodes, links).select(F.col("node").alias("line_id"), "component"), "groups")
    places = keyed.where("first").select("doc_id", "row_key", "place", "line_id").join(small(groups), "line_id", "left")
    places = saved(places.select("doc_id", "row_key", "place", F.coalesce("component", "line_id").alias("component")), "places")
    # The first document, then the first place in it: minima of numbers need no sorting.
    documents = saved(places.groupBy("component").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-documents")
    in_first = places.join(small(documents), (places.component == documents.component) & places.doc_id.eqNullSafe(documents.least))
    first = saved(in_first.groupBy(places.component).agg(F.min(F.struct("row_key", "place")).alias("first")), "first-places")
    later = places.join(small(first), "component").where(F.struct("row_key", "place") != F.struct("first.row_key", "first.place"))
    dropped = saved(later.groupBy("row_key").agg(F.array_sort(F.collect_set("place")).alias("repeated")), "repeated")
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    counted = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.coalesce(breaks + 1, F.lit(0)).alias("n_lines"))
    none = F.array().cast("array<int>")
    return counted.join(dropped, "row_key", "left").select("doc_id", "row_key", "n_lines", F.coalesce("repeated", none).alias("repeated"))


def _near_lines(lines: DataFrame, keyed: DataFrame, edits: int, saved, small) -> DataFrame:
    """Links (src, dst) between different lines, enough to connect all within ``edits`` edits.

    All lines of a key are compared with the most frequent one, and those it does not match with the others.
    """
    shared = saved(keyed.groupBy("key").agg(F.min("line_id").alias("least"), F.max("line_id").alias("most")).where("least <> most").select("key"), "shared-keys")
    sharing = saved(keyed.join(small(shared), "key").groupBy("key", "line_id").agg(F.count(F.lit(1)).alias("copies")), "sharing-lines")
    ids = saved(sharing.select("line_id").distinct(), "candidates")
    texts = lines.join(small(ids), "line_id", "left_semi").groupBy("line_id").agg(F.min("line").alias("line"))
    texts = saved(texts.withColumns({"length": F.length("line"), "letters": odd_letters("line")}), "texts")

    def near(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(texts.select(F.col("line_id").alias("src"), F.col("line").alias("one")), "src").join(texts.select(F.col("line_id").alias("dst"), F.col("line").alias("other")), "dst")
        return sides.where(F.levenshtein("one", "other", edits) >= 0).select("src", "dst")

    members = saved(by_length(sharing.join(texts.drop("line"), "line_id"), edits), "members")
    usual = members.groupBy("key").agg(F.max(F.struct("copies", "line_id", "length", "letters")).alias("usual"), F.count(F.lit(1)).alias("n")).where("n > 1")
    others = saved(members.drop("copies").join(usual, "key").where("line_id <> usual.line_id"), "others")
    starts = others.where(alike("length", "letters", "usual.length", "usual.letters", edits))
    links = saved(near(starts.select(F.col("line_id").alias("src"), F.col("usual.line_id").alias("dst")).distinct()), "links")
    matched = links.select(F.col("src").alias("line_id"), F.col("dst").alias("first"), F.lit(True).alias("matched"))
    others = others.withColumn("first", F.col("usual.line_id")).join(matched, ["line_id", "first"], "left")
    others = saved(others.select("key", "way", "line_id", "length", "letters", "first", "n", F.coalesce("matched", F.lit(False)).alias("matched")), "compared")

    many = others.where(F.col("n") > FEW_LINES)
    compared = many.select("line_id", "first").distinct()
    # Stored apart, the few texts that many lines are compared with can be broadcast.
    firsts = saved(texts.select(F.col("line_id").alias("first"), F.col("line").alias("usual")).join(compared.select("first").distinct(), "first", "left_semi"), "usual-lines")
    placed = compared.join(texts.select("line_id", "line"), "line_id").join(firsts, "first")
    placed = saved(with_places(placed, edits).select("line_id", "first", "places"), "departures")
    many = saved(by_departure(many.join(placed, ["line_id", "first"])), "many-lines")
    few = others.where(F.col("n") <= FEW_LINES)
    return links.unionByName(saved(near(alike_pairs(few.unionByName(many), edits)), "more-links"))


def with_places(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` with ``places``: where ``line`` departs from ``usual`` first, and where once up to ``edits`` edits have mended that.

    Lines within ``edits`` edits have a place in common. Read both along
    ``usual``: if they depart from it at different places, the earlier one is
    where they differ, and an edit that brings them nearer follows ``usual``
    there. After all edits they are equal and depart at the same place.
    """
    length, places = F.col("usual_length"), []
    reached = F.array(F.struct(F.lit(0).alias("place"), F.lit(0).alias("shift")))
    for _ in range(edits + 1):
        ends = F.transform(reached, lambda at: F.struct((at["place"] + agreeing(at["place"], at["shift"], length)).alias("place"), at["shift"].alias("shift")))
        places.append(F.transform(ends, lambda at: at["place"]))
        # A character changed, left out or put in.
        edited = F.transform(F.filter(ends, lambda at: at["place"] < length), lambda at: F.array(*(F.struct((at["place"] + x).alias("place"), (at["shift"] + y).alias("shift")) for x, y in ((1, 0), (0, 1), (1, -1)))))
        reached = F.array_distinct(F.flatten(edited))
    units = lines.withColumns({"units": F.encode("line", "UTF-32"), "usual_units": F.encode("usual", "UTF-32"), "usual_length": F.length("usual")})
    return units.withColumn("places", F.array_distinct(F.concat(*places))).drop("units", "usual_units", "usual_length")


def agreeing(place: Column, shift: Column, length: Column) -> Column:
    """How many characters of ``usual_units`` from ``place`` on are those of ``units``, ``shift`` further on: by halving steps."""

    def further(n: Column, power: Column) -> Column:
        step, start = F.call_function("shiftleft", F.lit(1), power), place + n
        same = F.substring("usual_units", start * 4 + 1, step * 4) == F.substring("units", (start + shift) * 4 + 1, step * 4)
        return F.when((start + step <= length) & same, n + step).otherwise(n)

    return F.aggregate(F.sequence(F.floor(F.log2(length)).cast("int"), F.lit(0), F.lit(-1)), F.lit(0), further)


def by_departure(lines: DataFrame) -> DataFrame:
    """``lines`` with each ``key`` parted by ``places``: lines that have one in common are together."""
    return lines.select("*", F.explode("places").alias("place")).withColumn("key", F.xxhash64("key", "place")).drop("place", "places")


def odd_letters(line: str) -> Column:
    """The characters that stand an odd number of times in a line, as bits. An edit changes at most two."""
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))


def length_span(length: str, edits: int) -> Column:
    return F.floor(F.col(length) / (2 * edits + 1))


def by_length(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` with each ``key`` parted by ``length``, in two ways: lengths within ``edits`` are together in one of them."""
    spans = F.array(length_span("length", edits), F.floor((F.col("length") + edits) / (2 * edits + 1)))
    return lines.select("*", F.posexplode(spans).alias("way", "span")).withColumn("key", F.xxhash64("key", "way", "span")).drop("span")


def alike(length: str, letters: str, other_length: str, other_letters: str, edits: int) -> Column:
    """Whether lines of these lengths and letters can be within ``edits`` edits."""
    return (F.abs(F.col(length) - F.col(other_length)) <= edits) & (F.bit_count(F.col(letters).bitwiseXOR(F.col(other_letters))) <= 2 * edits)


def alike_pairs(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs (src, dst) of ``lines`` that share a key and can be within ``edits`` edits, but for pairs of ``matched`` lines.

    Each pair of a key is met once: in one order, and in the second way of
    parting lengths only if the first has parted it.
    """
    once = ~F.col("a.matched") & (F.col("b.matched") | (F.col("a.line_id") < F.col("b.line_id"))) & (F.col("a.line_id") != F.col("b.line_id"))
    once &= (F.col("a.way") == 0) | (length_span("a.length", edits) != length_span("b.length", edits))
    same_key = F.col("a.key") == F.col("b.key")
    pairs = lines.alias("a").join(lines.alias("b"), same_key & once & alike("a.length", "a.letters", "b.length", "b.letters", edits))
    return pairs.select(F.least("a.line_id", "b.line_id").alias("src"), F.greatest("a.line_id", "b.line_id").alias("dst")).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, in column ``text``."""
    found = repeated_lines(docs).select(F.col("row_key").alias("_row"), "repeated").distinct().withColumnRenamed("repeated", "_repeated")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated", i))
    joined = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(found, "_row", "left")
    return joined.withColumn("text", F.when(F.col("text").isNotNull(), F.array_join(kept, "\n"))).select(docs.columns)


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that other lines of the corpus repeat, such as menus and notices."""
    return repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", F.size("repeated").alias("n_repeated"), "repeated")
