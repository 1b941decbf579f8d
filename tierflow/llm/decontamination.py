"""Finding benchmark questions and answers inside documents.

Every run of ``window`` consecutive words of a benchmark item is a pattern of
one Aho-Corasick automaton. A document is folded to the same form, byte for
byte, and scanned once, whatever the number of patterns; since folding keeps
byte positions, every match maps back to a span of the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.batches import append_columns, utf8
from tierflow.sources.tables import read_table

WINDOW_WORDS = 13

# A document is contaminated when at least one word in this many is hit.
WORDS_PER_HIT = 20

# Patterns of one automaton take about this many bytes, and the automaton itself
# some forty times as much in every Python worker. Texts are scanned with
# several automata, one after the other, where the benchmark is larger.
AUTOMATON_BYTES = 8_000_000

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_FOLD = bytes.maketrans(_UPPER + _SEPARATORS, _UPPER.lower() + b" " * len(_SEPARATORS))

_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("word_spans", T.ArrayType(_SPAN)),
    T.StructField("char_spans", T.ArrayType(_SPAN)),
]

# The automaton last used by this Python worker, by the name of its patterns.
_built: dict[str, ahocorasick.Automaton] = {}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages found in column ``text``.

    Added columns: ``n_words``; ``n_hit``, the words inside any passage;
    ``item_ids``, the items with passages, as sorted text; ``word_spans`` and
    ``char_spans``, the passages merged, as half-open positions in words and
    in characters of the original text; ``contaminated``. Columns of ``docs``
    with these names are replaced.

    An item shorter than the window is one passage as a whole; one without
    words never occurs. NULL and empty texts have no words and are clean, and
    an empty benchmark leaves every document clean. Repeated rows each get
    their own result.
    """
    spark = docs.sparkSession
    found, again = docs, False
    for patterns in _pattern_shares(benchmark, window, automaton_bytes):
        found = append_columns(found, _FIELDS, _scanner(spark.sparkContext.broadcast(patterns), uuid.uuid4().hex, again)) if not again else _scan_again(found, spark.sparkContext.broadcast(patterns))
        again = True
    hit = F.col("n_hit")
    return found.withColumn("contaminated", (hit > 0) & (hit * WORDS_PER_HIT >= F.col("n_words")))


def _scan_again(found: DataFrame, patterns) -> DataFrame:
    earlier = found.withColumnsRenamed({"item_ids": "_item_ids", "word_spans": "_word_spans"})
    return append_columns(earlier, _FIELDS, _scanner(patterns, uuid.uuid4().hex, True)).drop("_item_ids", "_word_spans")


def _pattern_shares(benchmark: DataFrame, window: int, most_bytes: int) -> Iterator[list[tuple[str, int, tuple[str, ...]]]]:
    """Distinct passages as (folded text, words, items), in shares of a bounded size; at least one share."""
    items: dict[bytes, set[str]] = {}
    size = 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")).toLocalIterator():
        words = bytes(row.text or b"").translate(_FOLD).split()
        for start in range(max(1, len(words) - window + 1) if words else 0):
            passage = b" %s " % b" ".join(words[start : start + window])
            size += len(passage) if passage not in items else 0
            items.setdefault(passage, set()).add(row.item or "")
        if size >= most_bytes:
            yield _patterns(items)
            items, size = {}, 0
    if items or not size:
        yield _patterns(items)


def _patterns(items: dict[bytes, set[str]]) -> list[tuple[str, int, tuple[str, ...]]]:
    return [(passage.decode("latin-1"), passage.count(b" ") - 1, tuple(sorted(ids))) for passage, ids in items.items()]


def _automaton(name: str, patterns) -> ahocorasick.Automaton | None:
    if name not in _built:
        automaton = ahocorasick.Automaton()
        for passage, n_words, ids in patterns.value:
            automaton.add_word(passage, (len(passage), n_words, ids))
        automaton.make_automaton()
        _built.clear()
        _built[name] = automaton
    return _built[name] if len(_built[name]) else None


def _scanner(patterns, name: str, again: bool):
    def scan(batch: pa.RecordBatch) -> list[list]:
        automaton = _automaton(name, patterns)
        texts = utf8(batch, "text")
        earlier = zip(batch.column("_item_ids").to_pylist(), batch.column("_word_spans").to_pylist(), strict=True) if again else [((), ())] * len(texts)
        rows = [_passages(text, automaton, ids, spans) for text, (ids, spans) in zip(texts, earlier, strict=True)]
        return [list(column) for column in zip(*rows, strict=True)] or [[] for _ in _FIELDS]

    return scan


def _passages(text: bytes, automaton: ahocorasick.Automaton | None, ids, spans) -> tuple:
    folded = text.translate(_FOLD)
    words = folded.split()
    found = list(automaton.iter((b" %s " % b" ".join(words)).decode("latin-1"))) if automaton and words else []
    if not found and not spans:
        return len(words), 0, [], [], []
    # Each word follows one blank, so blanks up to a match count the words before it.
    blanks = np.cumsum([0, *(len(word) + 1 for word in words)])
    hits = [(span["start"], span["end"]) for span in spans]
    for (end, (length, n_words, _)) in found:
        first = int(np.searchsorted(blanks, end + 1 - length))
        hits.append((first, first + n_words))
    merged: list[list[int]] = []
    for first, last in sorted(hits):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return (
        len(words),
        sum(last - first for first, last in merged),
        sorted({*ids, *(item for _, (_, _, items) in found for item in items)}),
        [{"start": first, "end": last} for first, last in merged],
        _in_characters(text, folded, merged),
    )


def _in_characters(text: bytes, folded: bytes, word_spans: list[list[int]]) -> list[dict[str, int]]:
    inside = np.frombuffer(folded, np.uint8) != ord(" ")
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # Continuation bytes of UTF-8 do not begin a character.
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"start": int(characters[starts[first]]), "end": int(characters[ends[last - 1]])} for first, last in word_spans]


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages per document: how many words they cover, from which items, and the verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "char_spans",
    )
