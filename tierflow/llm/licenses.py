"""Finding license statements in documents by diagonal voting.

Two consecutive words of a document that also stand in a license template vote
for the diagonal on which both lie: the document position minus the position
in the template. A full diagonal is an exact occurrence. Votes on neighbouring
diagonals belong to one occurrence of a license text with words added or left
out; it counts when enough of the text and the words that identify the license
were found. A license that is only named needs its whole name, outside a longer
one and not denied just before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.license_texts import COMMON_WORDS, DENIALS, EXACT_PHRASES, NAMES, STATEMENTS, TEXTS
from tierflow.llm.text_columns import words
from tierflow.sources.tables import read_table

# Share of a license text's word pairs that must be found.
LEAST_COVERAGE = 0.7

# What a name counts in the score, where a whole sentence or text counts 1.
NAME_SCORE = 0.9

# Occurrences of a text may be this many words out of line between two votes.
NEAR_DIAGONALS = 3

# A denial reaches names that begin at most this many words after it.
DENIED_WORDS = 6

_DOCUMENT = ["doc_id", "text_hash"]


def find_licenses(docs: DataFrame) -> DataFrame:
    """License statements per row of ``docs``.

    Columns: ``doc_id``; ``n_words``; ``n_base``, the places of exact phrases;
    ``first_word`` and ``last_word``, the smallest and largest start of these,
    counted from 0, else NULL; ``base_labels``; ``labels`` with those of named
    and quoted licenses too; ``score``, the largest share of a template that
    was found.

    NULL and empty texts have no words and no statements. Repeated rows each
    get their own, equal result. Other columns are ignored, and an empty table
    gives an empty result.
    """
    templates, pairs = _templates(docs.sparkSession)
    diagonals = Window.partitionBy(*_DOCUMENT, "phrase").orderBy("diagonal")
    reach = F.when(F.col("inexact"), NEAR_DIAGONALS).otherwise(0)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(diagonals) > reach, F.lit(True))
    places = (
        _votes(docs, pairs)
        .withColumn("place", F.sum(apart.cast("int")).over(diagonals))
        .groupBy(*_DOCUMENT, "phrase", "place")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sum("votes").alias("votes"),
            F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("found"),
            F.min("diagonal").alias("first"),
            F.max("diagonal").alias("last"),
        )
        .join(F.broadcast(templates), "phrase", "left")
    )
    share = F.size("found") / F.col("n_pairs")
    complete = (share >= F.col("least")) & (F.size(F.array_except("required", "found")) == 0)
    spans = places.where((F.col("phrase") == -1) | complete).select(
        *_DOCUMENT, "phrase", "n_words", "votes", "kind", "label", "first",
        (share * F.col("worth")).alias("share"),
        (F.col("first") + F.array_min("found")).alias("start"),
        (F.col("last") + F.array_max("found") + 2).alias("end"),
    )
    before = Window.partitionBy(*_DOCUMENT).orderBy("start", F.desc("end"), "phrase").rowsBetween(Window.unboundedPreceding, -1)
    kind = F.col("kind")
    within = F.max(F.when(kind == "name", F.col("end"))).over(before) >= F.col("end")
    denied = F.col("start") - F.max(F.when(kind == "denial", F.col("end"))).over(before) <= DENIED_WORDS
    judged = spans.withColumn("aside", kind.isin("name", "statement") & (F.coalesce(within & (kind == "name"), F.lit(False)) | F.coalesce(denied, F.lit(False))))
    base = kind == "exact"
    counted = base | (kind.isin("name", "statement", "text") & ~F.col("aside"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (
        judged.groupBy(*_DOCUMENT)
        .agg(
            F.max("n_words").alias("n_words"),
            F.max(F.when(F.col("phrase") == -1, F.col("votes"))).alias("copies"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("first"))).alias("first_word"),
            F.max(F.when(base, F.col("first"))).alias("last_word"),
            joined(F.when(base, F.col("label"))).alias("base_labels"),
            joined(F.when(counted, F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(counted, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .drop("text_hash", "copies", "copy")
    )


def _templates(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """All templates, and every two consecutive words of each with their position."""
    listed = [("exact", label, phrase, "", 1.0, 1.0) for label, phrase in EXACT_PHRASES]
    listed += [("name", label, phrase, "", 1.0, NAME_SCORE) for label, phrase in NAMES]
    listed += [("statement", label, phrase, "", 1.0, 1.0) for label, phrase in STATEMENTS]
    listed += [("denial", None, phrase, "", 1.0, 0.0) for phrase in DENIALS]
    listed += [("text", label, text, required, LEAST_COVERAGE, 1.0) for label, required, text in TEXTS]
    templates, pairs = [], []
    for number, (kind, label, text, required, least, worth) in enumerate(listed):
        split, needed = text.split(), required.split()
        telling = [i for i in range(len(split) - 1) if kind != "text" or not {split[i], split[i + 1]} <= set(COMMON_WORDS)]
        at = next(i for i in range(len(split)) if split[i : i + len(needed)] == needed)
        templates.append((number, kind, label, len(telling), list(range(at, at + len(needed) - 1)), least, worth))
        pairs += [(number, kind == "text", i, split[i], split[i + 1]) for i in telling]
    return (
        spark.createDataFrame(templates, "phrase int, kind string, label string, n_pairs int, required array<int>, least double, worth double"),
        spark.createDataFrame(pairs, "phrase int, inexact boolean, pair int, word string, next string").withColumn("hash", F.xxhash64("word", "next")),
    )


def _votes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per document, template and diagonal the word pairs found; phrase -1 has one vote per row of the document."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    # Each word is paired with the next one. The pair before the first word stands for the document itself.
    rolling = F.arrays_zip(F.concat(F.array(F.lit("")), "words").alias("word"), F.col("words").alias("next"))
    rolled = texts.select(*_DOCUMENT, F.size("words").cast("long").alias("n_words"), F.posexplode(rolling).alias("position", "at"))
    rolled = rolled.select(*_DOCUMENT, "n_words", "position", F.col("at")["word"].alias("this"), F.col("at")["next"].alias("following"))
    same = (F.xxhash64("this", "following") == F.col("hash")) & (F.col("this") == F.col("word")) & (F.col("following") == F.col("next"))
    matched = rolled.join(F.broadcast(pairs), same, "left").where((F.col("position") == 0) | F.col("phrase").isNotNull())
    diagonal = (F.col("position") - 1 - F.coalesce("pair", F.lit(0))).cast("long")
    return (
        matched.groupBy(*_DOCUMENT, F.coalesce("phrase", F.lit(-1)).alias("phrase"), diagonal.alias("diagonal"))
        .agg(F.max("n_words").alias("n_words"), F.max("inexact").alias("inexact"), F.collect_set("pair").alias("pairs"), F.count(F.lit(1)).alias("votes"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements of every document, to keep only texts that may be used."""
    return find_licenses(read_table(spark, data_dir, "documents"))
