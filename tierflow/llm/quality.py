"""Document quality by hierarchical empirical Bayes.

A classifier trained on labelled documents gives each text its own evidence.
Sites matter too: a host whose documents look good makes the next one more
credible, and so does a section of the host. The expected number of good
documents is summed by section and by host. Each section's rate is drawn
towards its host's and each host's towards the global one, the more the fewer
documents it has and the less sites differ at all; both are measured from the
sums. Document evidence then updates the section's rate, from which the document
itself is left out: it would count twice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.batches import append_columns, utf8
from tierflow.llm.logistic import fit_logistic, probability
from tierflow.sources.tables import read_table
from tierflow.workspace import new_workspace

# The classifier is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 20_000

# Documents at or above this probability of being good are kept.
LEAST_QUALITY = 0.5

# Probabilities are kept this far from 0 and 1.
MARGIN = 1e-6

_BINS = 8
_LETTERS = bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
_COUNTED = {"capitals": _LETTERS[0], "digits": b"0123456789", "stops": b".,;:?", "shouts": b"!", "columns": b"|\t", "marks": b"#$%&*+=<>@\\^_{}~[]/"}


def text_features(text: bytes) -> list[float]:
    """What shows prose from tables, repetition and debris, whatever the language."""
    words = text.split()
    n_words, n_bytes = max(1, len(words)), max(1, len(text))
    shares = [(len(text) - len(text.translate(None, characters))) / n_bytes for characters in _COUNTED.values()]
    repeated = sum(map(bytes.__eq__, words, words[1:])) / n_words
    return [*shares, repeated, len(set(words)) / n_words**0.8, n_bytes / n_words, float(np.log1p(len(words)))]


@dataclass(frozen=True)
class TextClassifier:
    """Additive logistic model over features cut into bins."""

    edges: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> TextClassifier:
        edges = np.quantile(features, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0).T
        return cls(edges, fit_logistic(_binned(features, edges), labels), float(np.clip(labels.mean(), 0.01, 0.99)))

    def predict(self, features: np.ndarray) -> np.ndarray:
        return probability(_binned(features, self.edges) @ self.weights[:-1] + self.weights[-1])


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A column for each edge of each feature, telling whether the value lies beyond it."""
    return (features[:, :, None] > edges[None]).reshape(len(features), edges.size).astype(float)


def fit_text_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_DOCUMENTS) -> TextClassifier | None:
    """A classifier fitted on up to ``most`` labelled documents, chosen by a hash of their id.

    None where the labels that meet a document do not hold both classes.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    chosen = chosen.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    kind = T.StructField("features", T.ArrayType(T.DoubleType()))
    sample = append_columns(texts, [kind], lambda batch: [[text_features(t) for t in utf8(batch, "text")]]).select("features", "label")
    rows = sample.orderBy("features", "label").limit(most).collect()
    known = np.array([row.label for row in rows])
    if len(set(known)) < 2:
        return None
    return TextClassifier.fit(np.array([row.features for row in rows]), known)


def score_quality(docs: DataFrame, classifier: TextClassifier | None, host: str = "source", section: str = "lang") -> DataFrame:
    """``docs`` with ``text_quality``, ``site_quality``, ``quality`` and ``accepted``.

    ``text_quality`` is what the classifier makes of the text alone,
    ``site_quality`` the shrunken rate of the other documents of its section,
    ``quality`` both combined. Columns of ``docs`` with these names are replaced. NULL
    hosts and sections form sites of their own, NULL texts count as empty.
    Without a classifier every text and site has quality 1 and is accepted.
    """
    kind = [T.StructField("text_quality", T.DoubleType())]
    docs = docs.drop("site_quality", "quality", "accepted")
    if classifier is None:
        good = F.lit(1.0)
        return docs.withColumns({"text_quality": good, "site_quality": good, "quality": good, "accepted": F.lit(True)})

    def classify(batch: pa.RecordBatch) -> list:
        features = np.array([text_features(text) for text in utf8(batch, "text")])
        return [classifier.predict(features).tolist() if len(features) else []]

    site = lambda prefix: [F.coalesce(F.col(f"{prefix}`{name}`").cast("string"), F.lit("")) for name in (host, section)]
    only_sites = docs.select(*(part.alias(name) for part, name in zip(site(""), ("_host", "_section"), strict=True)), "text")
    sites = site_rates(append_columns(only_sites, kind, classify), classifier.base_rate).alias("site")
    same = [part == F.col(f"site.{name}") for part, name in zip(site("doc."), ("_host", "_section"), strict=True)]
    scored = append_columns(docs, kind, classify).alias("doc").join(sites, same)
    own = F.col("doc.text_quality")
    scored = scored.select("doc.*", _site_quality(own, 1, "site.").alias("site_quality"))
    evidence = _logit(F.col("text_quality")) - float(np.log(classifier.base_rate / (1 - classifier.base_rate)))
    quality = 1 / (1 + F.exp(-(_logit(F.col("site_quality")) + evidence)))
    return scored.withColumn("quality", quality).withColumn("accepted", F.col("quality") >= LEAST_QUALITY)


def site_rates(scored: DataFrame, base_rate: float) -> DataFrame:
    """The shrunken rate of good documents of every ``_host`` and ``_section``, with the sums behind it.

    The sums are written to the shared folder, so that texts are classified
    once for them and the join knows their size.
    """
    path = new_workspace(scored.sparkSession, "site-rates").table("sections")
    scored.groupBy("_host", "_section").agg(F.count(F.lit(1)).alias("n"), F.sum("text_quality").alias("good")).write.parquet(path)
    sections = scored.sparkSession.read.parquet(path)
    hosts = sections.groupBy("_host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0] or base_rate
    host_strength = _strength(hosts, F.col("host_n"), F.col("host_good") / F.col("host_n"), total)
    host_rate = (F.col("host_good") + host_strength * total) / (F.col("host_n") + host_strength)
    joined = sections.join(hosts, "_host")
    strength = _strength(joined, F.col("n"), F.col("good") / F.col("n"), total, host_rate)
    # Classifier and labels may disagree on the overall rate; documents are judged by that of the labels.
    shift = float(np.log(base_rate / (1 - base_rate)) - np.log(max(total, MARGIN) / max(1 - total, MARGIN)))
    known = {"total": total, "host_strength": host_strength, "strength": strength, "shift": shift}
    rates = joined.withColumns({name: F.lit(float(value)) for name, value in known.items()})
    return rates.withColumn("site_quality", _site_quality(F.lit(0.0), 0))


def _site_quality(good: Column, n: int, prefix: str = "") -> Column:
    """The rate of a site without ``n`` of its documents, of which ``good`` are expected to be good."""
    of = lambda name: F.col(prefix + name)
    host_rate = (of("host_good") - good + of("host_strength") * of("total")) / (of("host_n") - n + of("host_strength"))
    rate = (of("good") - good + of("strength") * host_rate) / (of("n") - n + of("strength"))
    return 1 / (1 + F.exp(-(_logit(rate) + of("shift"))))


def _strength(sites: DataFrame, n: Column, rate: Column, total: float, expected: Column | None = None) -> float:
    """How many documents the rate above is worth, from how much sites differ beyond chance."""
    centre = F.lit(total) if expected is None else expected
    row = sites.agg(F.sum(n * (rate - centre) ** 2).alias("spread"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("sites")).first()
    if not row.n:
        return 1.0
    chance = total * (1 - total)
    between = (row.spread - row.sites * chance) / row.n
    return float(np.clip(chance / between - 1, 1.0, 1e6)) if between > 0 else 1e6


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(MARGIN)), F.lit(1 - MARGIN))
    return F.log(p / (1 - p))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and whether training should use it."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_text_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier).select("doc_id", "source", "lang", "text_quality", "site_quality", "quality", "accepted")
