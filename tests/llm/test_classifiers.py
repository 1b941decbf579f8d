"""Held-out accuracy of the quality and toxicity scores, and their odd cases."""

from __future__ import annotations

import zlib

import numpy as np

from tierflow.llm.quality import document_quality, fit_text_classifier, score_quality, site_rates
from tierflow.llm.toxicity import ToxicityGrammar, document_toxicity, fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, source string, lang string, quality string, score int"


def ranking(positive, negative):
    """The chance that a positive scores above a negative, ties counting half."""
    positive, negative = np.array(positive)[:, None], np.array(negative)[None]
    return (positive > negative).mean() + 0.5 * (positive == negative).mean()


def test_toxicity_held_out(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    rows = document_toxicity(spark, sf_dir).collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(r, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert ranking([r.score for r, toxic in held if toxic], [r.score for r, toxic in held if not toxic]) > 0.95
    assert np.mean([r.predicted == toxic for r, toxic in held]) > 0.95


def test_context_changes_the_weight():
    grammar = ToxicityGrammar({b"=fool": 3.0})
    plain, aimed, denied, reported, two = (
        grammar.features(text) for text in (b"what a fool", b"You are a FOOL!", b"no fool here", b"he said fool", b"you. fool")
    )
    assert [int(np.argmax(f)) for f in (plain, aimed, denied, two)] == [0, 1, 2, 0]
    assert reported[3] > 0 and not any(reported[:3])
    assert not any(grammar.features(b"foolish")) and not any(grammar.features(b""))


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, "x", 1), (1, "", None, "en", "x", 1), (None, "a b", "s", None, "x", 1), (None, "a b", "s", None, "x", 1)], DOCS)
    labels = spark.createDataFrame([(1, 1, 1), (1, None, None), (None, 0, 0)], "doc_id long, quality int, toxic int")
    grammar = fit_toxicity(docs, labels)
    assert len({r.score for r in score_toxicity(docs, grammar).collect()}) == 1
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, labels.limit(0))).count() == 0
    assert fit_text_classifier(docs, labels) is None
    assert [r.accepted for r in score_quality(docs, None).collect()] == [True] * 4
    classifier = fit_text_classifier(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int").unionByName(labels.select("doc_id", "quality")))
    assert classifier is None


def test_quality_held_out(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    classifier = fit_text_classifier(docs, labels.where("doc_id % 2 = 0"))
    held = score_quality(docs, classifier).withColumnRenamed("quality", "p").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert ranking([r.p for r in held if r.quality], [r.p for r in held if not r.quality]) > 0.95
    good = [r.accepted for r in held if r.quality]
    assert np.mean(good) > 0.98
    assert np.mean([r.accepted for r in held if not r.quality]) < 0.3
    assert document_quality(spark, sf_dir).count() == docs.count()


def test_sparse_sites_are_drawn_to_their_host(spark):
    rows = [("good", "a", 0.95)] * 200 + [("bad", "a", 0.1)] * 200 + [("bad", "b", 0.9)] + [("new", "a", 0.1)]
    rates = {(r._host, r._section): r.site_quality for r in site_rates(spark.createDataFrame(rows, "_host string, _section string, text_quality double"), 0.5).collect()}
    assert rates["good", "a"] > 0.9 and rates["bad", "a"] < 0.15
    assert rates["bad", "b"] < 0.7
    assert rates["bad", "a"] < rates["new", "a"] < rates["good", "a"]


def test_site_rates_against_sums_without_the_document(spark):
    """Every document's site is judged by the others alone, whatever else the table holds."""
    texts = ["good words in a plain sentence.", "$$$ ### 1234 | 99 | 12", "another plain sentence of words.", "!!! %% 7 7 7 7 7"]
    rows = [(i, texts[i % 4], f"s{i % 3}" if i else None, "en" if i % 2 else None, "x", i) for i in range(40)] + [(99, texts[1], "alone", "en", "x", 0)]
    docs = spark.createDataFrame([(*row, "kept") for row in rows], DOCS + ", _host string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    classifier = fit_text_classifier(docs, labels)
    scored = score_quality(docs, classifier).collect()
    assert len(scored) == len(rows) and {r._host for r in scored} == {"kept"}
    sums = spark.createDataFrame([(r.source or "", r.lang or "", r.text_quality) for r in scored], "_host string, _section string, text_quality double")
    known = site_rates(sums, classifier.base_rate).first()
    logit = lambda p: np.log(np.clip(p, 1e-6, 1 - 1e-6) / (1 - np.clip(p, 1e-6, 1 - 1e-6)))
    for r in scored:
        host = [o.text_quality for o in scored if o is not r and o.source == r.source]
        section = [o.text_quality for o in scored if o is not r and (o.source, o.lang) == (r.source, r.lang)]
        host_rate = (sum(host) + known.host_strength * known.total) / (len(host) + known.host_strength)
        rate = (sum(section) + known.strength * host_rate) / (len(section) + known.strength)
        assert np.isclose(r.site_quality, 1 / (1 + np.exp(-(logit(rate) + known.shift))), atol=1e-9)
        expected = 1 / (1 + np.exp(-(logit(r.site_quality) + logit(r.text_quality) - logit(classifier.base_rate))))
        assert np.isclose(r.quality, expected, atol=1e-9)
