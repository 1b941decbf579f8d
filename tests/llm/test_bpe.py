"""The merge automaton against the tokenizers library, and round trips."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tierflow.llm.bpe import decode_documents, document_tokens, encode_documents, vocabulary_path
from tierflow.llm.merge_automaton import MergeAutomaton

PIECES = ["a", "aa", "ab", "th", "ing", " ", "\n", "é", "é", "Σ", "İ", "<|endoftext|>", "<|start", "oftext|>", "12", "'s", "'ll", "!!!", "\x1c", "\x85", "　", "中", "🙂", "‍", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def automaton():
    return MergeAutomaton.from_file(vocabulary_path())


def test_small_merge_table():
    vocabulary = {s: i for i, s in enumerate(["a", "b", "a</w>", "b</w>", "aa", "aab</w>"])}
    automaton = MergeAutomaton(vocabulary, [("a", "a"), ("aa", "b</w>")], {})
    assert automaton.decode(automaton.encode(b"aaa aab aaaab")) == "aa a</w> aab</w> aa aab</w>"


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(max_size=6), max_size=12).map("".join))
def test_same_tokens_as_library(library, automaton, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert automaton.encode(text.encode()) == ids
    assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_runs(library, automaton):
    for text in ["a" * 5000, "the" * 3000, "!" * 2000, "7" * 999]:
        assert automaton.encode(text.encode()) == library.encode(text, add_special_tokens=False).ids


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "the end", "z"), (None, "the end", "z")], "doc_id long, text string, n_tokens string")
    path = os.path.abspath(vocabulary_path())
    rows = decode_documents(encode_documents(docs, path), path).orderBy("n_tokens").collect()
    assert [(r.n_tokens, r.decoded) for r in rows] == [(0, ""), (0, ""), (2, "the</w> end</w>"), (2, "the</w> end</w>")]
    assert encode_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_documents(spark, data_root, library, folder):
    texts = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [b"".join(i.to_bytes(4, "little") for i in ids), library.decode(ids, skip_special_tokens=False).encode()]
        expected.append((doc_id, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    assert sorted(map(tuple, document_tokens(spark, f"{data_root}/{folder}").collect()), key=str) == sorted(expected, key=str)
