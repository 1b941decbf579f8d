"""Toxicity by a weighted finite-state grammar over clauses.

Words fall into classes: insults and threats, whose weights are learned from
labelled documents, and the closed classes of people addressed, negations and
verbs of saying. Small transducers, one per construction, read the classes of
a clause; their product reads all constructions in one pass. An insult thus
counts by its context: aimed at someone, denied, or only reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.batches import append_columns, utf8
from tierflow.llm.logistic import fit_logistic, probability
from tierflow.llm.text_columns import words
from tierflow.sources.tables import read_table

# Weights are learned from at most this many labelled documents.
TRAINING_DOCUMENTS = 20_000

# A stem is learned when its share in toxic documents is this surprising
# (a likelihood ratio on the scale of chi square) and this much higher.
LEAST_SURPRISE = 20.0
LEAST_LOG_ODDS = 2.0

# Stems are whole words and beginnings of these lengths.
STEM_LENGTHS = (4, 5, 6)

TOXIC_FROM = 0.3

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your he she they them him her this these du dich dir ihr er sie tu toi vous il elle ils tú te él ella ellos usted"
NEGATIONS = "not never no without nicht nie kein keine ne pas jamais non nunca sin"
REPORTS = "said says say told wrote claims called sagte sagt schrieb dit disait écrit dijo dice escribió"
THREATS = "kill hurt destroy burn beat shoot töten zerstören verletzen tuer détruire frapper matar destruir golpear"

_CLAUSE = re.compile(rb"[.!?;:\n\r]+")
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_FOLD = bytes.maketrans(_UPPER + _SEPARATORS, _UPPER.lower() + b" " * len(_SEPARATORS))

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)
_CLASSES = {word.encode(): kind for kind, text in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)) for word in text.split()}

# Each transducer maps a state and a word class to the next state; the state
# in which an insult or a threat is read tells its context. Missing entries
# keep the state.
AIMED = {("none", TARGET): "aimed"}
DENIED = {
    ("none", NEGATION): "denied-3",
    **{(f"denied-{n}", kind): f"denied-{n - 1}" if n > 1 else "none" for n in (3, 2, 1) for kind in (INSULT, THREAT, TARGET, REPORT, OTHER)},
}
REPORTED = {("none", REPORT): "reported"}

CONTEXTS = ["insult", "aimed insult", "denied", "reported", "threat", "aimed threat"]

# What a unit of each context is worth before any labels are seen.
PRIOR_WEIGHTS = np.array([1.0, 1.5, 0.2, 0.2, 0.3, 1.0])


def _compose(*machines: dict) -> dict[tuple, tuple]:
    """The product of transducers, as a table from (states, class) to states."""
    states = [sorted({"none", *machine.values()}) for machine in machines]
    return {
        (at, kind): tuple(machine.get((state, kind), state) for machine, state in zip(machines, at, strict=True))
        for at in product(*states)
        for kind in range(6)
    }


_GRAMMAR = _compose(AIMED, DENIED, REPORTED)
_BEGIN = ("none",) * 3


def _context(states: tuple[str, ...], kind: int) -> int:
    aimed, denied, reported = (state != "none" for state in states)
    if denied or reported:
        return 2 if denied else 3
    return (4 if kind == THREAT else 0) + aimed


@dataclass
class ToxicityGrammar:
    """Learned stems with their weights, and the weights of contexts."""

    stems: dict[bytes, float]
    weights: np.ndarray | None = None
    _known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def insult(self, word: bytes) -> float:
        """The weight of the strongest stem of a word, 0 for harmless words."""
        weight = self._known.get(word)
        if weight is None:
            if len(self._known) >= 300_000:
                self._known.clear()
            weight = self._known[word] = max((self.stems.get(stem, 0.0) for stem in stems(word)), default=0.0)
        return weight

    def features(self, text: bytes) -> list[float]:
        """The weight of matched clauses by context."""
        found = [0.0] * len(CONTEXTS)
        marked = {word for word in set(text.translate(_FOLD).split()) if self.insult(word) or _CLASSES.get(word) == THREAT}
        if marked:
            for clause in _CLAUSE.split(text):
                clause = clause.translate(_FOLD).split()
                if not marked.isdisjoint(clause):
                    self._read(clause, found)
        return [float(np.log1p(weight)) for weight in found]

    def _read(self, clause: Iterable[bytes], found: list[float]) -> None:
        states = _BEGIN
        for word in clause:
            weight = self.insult(word)
            kind = INSULT if weight else _CLASSES.get(word, OTHER)
            if kind in (INSULT, THREAT):
                found[_context(states, kind)] += weight or 1.0
            states = _GRAMMAR[states, kind]

    def score(self, features: np.ndarray) -> np.ndarray:
        return probability(features @ self.weights[:-1] + self.weights[-1])

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "weights": self.weights, "_known": {}}


def stems(word: bytes) -> list[bytes]:
    """A word, marked as whole, and its beginnings in characters."""
    text = word.decode("utf-8", "replace")
    return [b"=" + word, *(text[:n].encode() for n in STEM_LENGTHS if len(text) >= n)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityGrammar:
    """Learn from up to ``most`` documents with a label in ``toxic``, chosen by a hash of their id.

    Without labels of both kinds the grammar knows no insults and gives every
    document the same score.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    grammar = ToxicityGrammar(_learned_stems(sample))
    kind = T.StructField("features", T.ArrayType(T.DoubleType()))
    rows = append_columns(sample, [kind], lambda batch: [[grammar.features(t) for t in utf8(batch, "text")]]).select("features", "toxic").orderBy("features", "toxic").limit(most).collect()
    known = np.array([row.toxic for row in rows], float)
    features = np.array([row.features for row in rows]).reshape(len(rows), len(CONTEXTS))
    grammar.weights = fit_logistic(features, known, PRIOR_WEIGHTS, strength=0.1) if len(rows) else np.append(PRIOR_WEIGHTS, -2.0)
    return grammar


def _learned_stems(sample: DataFrame) -> dict[bytes, float]:
    """Stems that are much more frequent in toxic documents, with their log odds."""
    totals = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return {}
    beginnings = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS]
    counted = (
        sample.select("toxic", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .select("t", "c", F.explode(F.array(F.concat(F.lit("="), F.col("word")), *beginnings)).alias("stem"))
        .where(F.col("stem").isNotNull())
        .groupBy("stem")
        .agg(F.least(F.sum("t"), F.lit(toxic)).alias("t"), F.least(F.sum("c"), F.lit(clean)).alias("c"))
    )
    share = toxic / (toxic + clean)
    t, c = F.col("t"), F.col("c")
    surprise = 2 * (t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0.0))
    odds = F.log((t + 0.5) / (toxic + 1)) - F.log((c + 0.5) / (clean + 1))
    found = counted.where(t > 0).select("stem", surprise.alias("surprise"), odds.alias("odds")).where((F.col("surprise") >= LEAST_SURPRISE) & (F.col("odds") >= LEAST_LOG_ODDS))
    return {row.stem.encode(): row.odds for row in found.orderBy("stem").collect()}


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``TOXIC_FROM`` on.

    Only column ``text`` is read; NULL counts as empty and has the score of a
    text without matches. Columns with the added names are replaced.
    """

    def score(batch: pa.RecordBatch) -> list:
        features = np.array([grammar.features(text) for text in utf8(batch, "text")])
        scores = grammar.score(features) if len(features) else np.empty(0)
        return [scores.tolist(), (scores >= TOXIC_FROM).astype(int).tolist()]

    return append_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grammar = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs.withColumn("held_out", held_out), grammar).select("doc_id", "held_out", "score", "predicted")
