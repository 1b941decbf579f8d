"""Quality rules for texts, among them how well an n-gram model of their language predicts them.

The model counts the n-grams of characters (bytes of UTF-8) of all documents
and smooths them by modified Kneser-Ney. Documents are halved by their text,
and each half is scored by the counts of the other one: no text vouches for
itself, and neither does a copy of it. Every n-gram that occurs gets its
probability in Spark. The n-grams, packed into integers, and their logarithms
then go to the tasks as sorted arrays, in slices of a bounded size.

In every language, documents far below the usual perplexity (repetition) or
far above it (tables, symbols, another language) are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.batches import utf8
from tierflow.sources.tables import read_table
from tierflow.workspace import new_workspace

# Bytes of an n-gram; eight at most, as they are packed into 64 bits.
ORDER = 5

# Texts of fewer words fail, as do those of which more than this percentage repeats.
LEAST_WORDS = 50
MOST_REPEATED = 50

# The band of a language reaches this many times the distance of its quartiles
# beyond them. Surprise is averaged over the bytes of a text, so it varies with
# the root of their number, up to this length. Quartiles closer than the least
# distance (in nats at one byte) count as that far apart.
BAND_WIDTH = 2.5
STEADY_BYTES = 10_000
LEAST_DISTANCE = 0.5

# A task holds at most this many n-grams of the model (12 bytes each).
SLICE_NGRAMS = 8_000_000

# Bytes of text whose n-grams are looked at together (some 40 bytes for each).
PIECE_BYTES = 1 << 21

# Distinct n-grams that a task counts before it passes them on (16 bytes each).
COUNTED_NGRAMS = 4_000_000

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_LATER_BYTES = bytes(range(0x80, 0xC0))
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

_RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(docs: DataFrame, order: int = ORDER, slice_ngrams: int = SLICE_NGRAMS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lang``, the counts of the rules, ``base_failed, surprise, lowest, highest, kept``.

    Words are separated by ASCII white space. ``word_chars`` are the characters
    in words, ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that repeat an earlier one, and ``n_repeat_words`` the words in
    runs of three words that occur again. ``base_failed`` marks texts with too
    few words or too many repeated ones. ``surprise`` is the logarithm of the
    perplexity per byte; for a text of this length, the band of the language
    reaches from ``lowest`` to ``highest``, and only texts within it are ``kept``.

    NULL and empty texts have no words and fail. Rows without a language are
    one language of their own. Repeated rows get the same result and copies
    count once for a band. Other columns are ignored.
    """
    spark = docs.sparkSession
    work = new_workspace(spark, "perplexity")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(work.table(name))
        return spark.read.parquet(work.table(name))

    rows = docs.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("row_key"), F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"), "text")
    counts = saved(_counted(rows, order).groupBy("lang", "ngram").agg(*(F.sum(F.when(F.col("half") == half, F.col("n")).otherwise(0)).alias(f"n{half}") for half in (0, 1))), "counts")
    model = saved(_kneser_ney(counts, order, saved), "model")
    slices = -(-model.count() // slice_ngrams) or 1
    part = F.pmod(F.xxhash64("ngram"), F.lit(slices))
    scored = saved(_scored(rows, model.where(part == 0), order, True), "scores")
    for number in range(1, slices):
        more = saved(_scored(rows, model.where(part == number), order, False).distinct(), f"scores-{number}")
        scored = scored.join(more.withColumnRenamed("log_sum", "more"), "row_key").withColumn("log_sum", F.col("log_sum") + F.col("more")).drop("more")

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = scored.select("doc_id", "lang", *_RULES, failed.alias("base_failed"), (-F.col("log_sum") / F.nullif("n_bytes", F.lit(0))).alias("surprise"), F.sqrt(1 / F.greatest("n_bytes", F.lit(1)) + 1 / STEADY_BYTES).alias("varies"))
    bands = saved(_bands(judged.where("not base_failed"), saved), "bands")
    placed = _of_language(judged, bands)
    placed = placed.withColumns({end: F.col("middle") + F.col(end) * F.col("varies") for end in ("lowest", "highest")}).drop("middle", "varies")
    inside = F.coalesce(F.col("surprise").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return placed.withColumn("kept", ~F.col("base_failed") & inside)


def _of_language(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of their language."""
    return rows.join(table.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")


def _bands(judged: DataFrame, saved) -> DataFrame:
    """``lang, middle, lowest, highest``: the usual surprise in a language, and how far a text of one byte may be from it.

    Different texts count once each, however many copies they have.
    """
    texts = saved(judged.select("lang", "surprise", "varies").distinct(), "different-texts")
    middles = saved(texts.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("middle")), "middles")
    away = (F.col("surprise") - F.col("middle")) / F.col("varies")
    quartiles = _of_language(texts, middles).groupBy("lang").agg(F.first("middle").alias("middle"), F.percentile_approx(away, [0.25, 0.75], 10_000).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    reach = BAND_WIDTH * F.greatest(high - low, F.lit(LEAST_DISTANCE))
    return quartiles.select("lang", "middle", (low - reach).alias("lowest"), (high + reach).alias("highest"))


# ------------------------------------------------------------------ n-grams


def ngrams(texts: list[bytes], order: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The packed n-grams that end at each byte of the texts, in pieces of a bounded size.

    Yields the numbers of texts, how many n-grams each of them has here, and all
    n-grams. The first bytes of a text follow zeros.
    """
    held, whose, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), PIECE_BYTES):
            before = text[start - order + 1 : start] if start else bytes(order - 1)
            held.append(before + text[start : start + PIECE_BYTES])
            whose.append(i)
            size += len(held[-1])
            if size >= PIECE_BYTES:
                yield whose, *_packed(held, order)
                held, whose, size = [], [], 0
    if held:
        yield whose, *_packed(held, order)


def _packed(pieces: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array(list(map(len, pieces)))
    n = len(data) - order + 1
    packed = np.zeros(n, np.uint64)
    for i in range(order):
        packed <<= np.uint64(8)
        packed |= data[i : n + i]
    inside = np.ones(n, bool)
    # Drop the n-grams that reach from one piece into the next.
    inside[(np.cumsum(sizes)[:-1, None] - np.arange(1, order)).ravel()] = False
    return sizes - order + 1, packed[inside]


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str | None, int], np.ndarray]]:
    """Row numbers of a batch by language and half."""
    found: dict[tuple[str | None, int], list[int]] = {}
    for i, key in enumerate(zip(batch.column("lang").to_pylist(), batch.column("half").to_pylist(), strict=True)):
        found.setdefault(key, []).append(i)
    yield from found.items()


def _counted(rows: DataFrame, order: int) -> DataFrame:
    """``lang, half, ngram, n``: the counts of each task."""
    schema = T.StructType([rows.schema["lang"], T.StructField("half", T.IntegerType()), T.StructField("ngram", T.LongType()), T.StructField("n", T.LongType())])

    def merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, places = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
        return keys, np.bincount(places, np.concatenate([n for _, n in counts])).astype(np.int64)

    def passed_on(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, half), counts in held.items():
            keys, n = merged(counts)
            for start in range(0, len(keys), 100_000):
                part = slice(start, start + 100_000)
                size = len(keys[part])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * size, pa.string()), pa.array(np.full(size, half), pa.int32()), pa.array(keys[part].astype(np.int64)), pa.array(n[part])], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str | None, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            texts = utf8(batch, "text")
            for key, members in _groups(batch):
                for _, _, found in ngrams([texts[i] for i in members], order):
                    counts = held.setdefault(key, [])
                    counts.append(np.unique(found, return_counts=True))
                    if len(counts) > 8:
                        held[key] = [merged(counts)]
                if sum(len(keys) for counts in held.values() for keys, _ in counts) > COUNTED_NGRAMS:
                    yield from passed_on(held)
                    held = {}
        yield from passed_on(held)

    return rows.select("lang", "half", "text").mapInArrow(run, schema)


# -------------------------------------------------------------------- model


def _kneser_ney(counts: DataFrame, order: int, saved) -> DataFrame:
    """``lang, half, ngram, log_p``: for the n-grams of each half, their chance by the counts of the other one.

    Every n-gram of a language is in the table of both halves, with a count of
    zero where it is new there, so lower orders need not be looked up later.
    """
    halves = F.explode(F.array(*(F.struct(F.lit(half).alias("half"), F.col(f"n{1 - half}").alias("c"), (F.col(f"n{half}") > 0).alias("asked")) for half in (0, 1))))
    # Languages are joined as text that is never NULL.
    named = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    longest = counts.select(named.alias("lang"), "ngram", halves.alias("h")).select("lang", "ngram", "h.*")
    tables = {order: longest.select("lang", "half", "ngram", "c")}
    for n in range(order - 1, 0, -1):
        # How many different bytes come before the shorter n-gram.
        shorter = F.col("ngram").bitwiseAND((1 << 8 * n) - 1)
        tables[n] = saved(tables[n + 1].groupBy("lang", "half", shorter.alias("ngram")).agg(F.count_if(F.col("c") > 0).alias("c")), f"counts-{n}")
    chances = None
    for n in range(1, order + 1):
        chances = saved(_smoothed(tables[n], chances, n), f"chances-{n}")
    found = longest.where("asked").join(chances, ["lang", "half", "ngram"])
    lang = F.when(F.col("lang") != "", F.substring("lang", 2, 1 << 30))
    return found.select(lang.alias("lang"), "half", "ngram", F.log("p").cast("float").alias("log_p"))


def discounts(n1: Column, n2: Column, n3: Column, n4: Column) -> list[Column]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more, from how many n-grams have each count."""
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    # Small texts lack some of the counts; then half of a count is taken off.
    return [F.least(F.greatest(F.coalesce(d, F.lit(0.5)), F.lit(0.1)), F.lit(float(i + 1)) * 0.9) for i, d in enumerate(found)]


def _smoothed(table: DataFrame, shorter: DataFrame | None, n: int) -> DataFrame:
    """``lang, half, ngram, p``: discounted shares in each context, and the rest by the shorter n-gram."""
    number = lambda count: F.nullif(F.count_if(F.col("c") == count), F.lit(0))
    taken = table.groupBy("lang", "half").agg(*(d.alias(f"d{i + 1}") for i, d in enumerate(discounts(*(number(i) for i in (1, 2, 3, 4))))))
    c = F.col("c")
    discounted = table.join(taken, ["lang", "half"]).withColumn("d", F.when(c == 0, 0.0).when(c == 1, F.col("d1")).when(c == 2, F.col("d2")).otherwise(F.col("d3")))
    # A context is followed by at most 256 different bytes.
    context = Window.partitionBy("lang", "half", F.shiftright("ngram", 8))
    shares = discounted.select("lang", "half", "ngram", (c - F.col("d")).alias("share"), F.sum("c").over(context).alias("total"), F.sum("d").over(context).alias("left"))
    if shorter is None:
        rest, joined = F.lit(1 / 256), shares
    else:
        rest = F.col("p")
        joined = shares.withColumn("end", F.col("ngram").bitwiseAND((1 << 8 * (n - 1)) - 1)).join(shorter.withColumnRenamed("ngram", "end"), ["lang", "half", "end"])
    return joined.select("lang", "half", "ngram", F.when(F.col("total") > 0, (F.col("share") + F.col("left") * rest) / F.col("total")).otherwise(rest).alias("p"))


# ------------------------------------------------------------------ scoring


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines and words in repeated runs of three words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        hashes = hash_array(np.array(words, dtype=object), categorize=False)
        runs = hashes[:-2] * _SPREAD[0] + hashes[1:-1] * _SPREAD[1] + hashes[2:] * _SPREAD[2]
        _, places, counts = np.unique(runs, return_inverse=True, return_counts=True)
        again = np.zeros(len(words) + 2, bool)
        again[2:-2] = counts[places] > 1
        repeated = int((again[2:] | again[1:-1] | again[:-2]).sum())
    return len(words), len(text.translate(None, _SPACES + _LATER_BYTES)), len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated


def _scored(rows: DataFrame, model: DataFrame, order: int, with_rules: bool) -> DataFrame:
    """``row_key, log_sum`` of every row by a slice of the model, with the row's ids and counts if asked for."""
    # The n-grams of a language and half stand together, so only their numbers and logarithms become arrays.
    order_of = ["lang", "half"]
    sizes = model.groupBy(order_of).agg(F.count(F.lit(1)).alias("n")).sort(order_of).collect()
    table = model.sort(*order_of, "ngram").select(F.col("ngram"), F.col("log_p")).toArrow()
    grams, logs = table.column("ngram").to_numpy().view(np.uint64), table.column("log_p").to_numpy()
    ends = np.cumsum([r.n for r in sizes])
    shared = rows.sparkSession.sparkContext.broadcast({(r.lang, r.half): (grams[end - r.n : end], logs[end - r.n : end]) for r, end in zip(sizes, ends, strict=True)})
    nothing = np.empty(0, np.uint64), np.empty(0, np.float32)
    long = lambda name: T.StructField(name, T.LongType())
    fields = [long("row_key"), T.StructField("log_sum", T.DoubleType())]
    schema = T.StructType([*fields, rows.schema["doc_id"], rows.schema["lang"], long("n_bytes"), *map(long, _RULES)] if with_rules else fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch, "text")
            sums = np.zeros(len(texts))
            for key, members in _groups(batch):
                known, log_p = shared.value.get(key, nothing)
                if not len(known):
                    continue
                for whose, sizes, found in ngrams([texts[i] for i in members], order):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    values = np.where(known[at] == found, log_p[at], 0).astype(np.float64)
                    np.add.at(sums, np.array(members)[whose], np.add.reduceat(values, np.cumsum(sizes) - sizes))
            columns = [batch.column("row_key"), pa.array(sums)]
            if with_rules:
                counts = np.array([rule_counts(text) for text in texts], np.int64).reshape(-1, len(_RULES))
                columns += [batch.column("doc_id"), batch.column("lang"), pa.array(list(map(len, texts)), pa.int64()), *map(pa.array, counts.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(run, schema)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the rules it breaks, to train on fluent text only."""
    return judge_documents(read_table(spark, data_dir, "documents"))
