"""Encoding documents to token ids and decoding ids to text, without training a tokenizer."""

from __future__ import annotations

import hashlib
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierflow.llm.batches import append_columns, replace_columns, utf8
from tierflow.llm.merge_automaton import MergeAutomaton
from tierflow.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@lru_cache(maxsize=1)
def _automaton(path: str) -> MergeAutomaton:
    return MergeAutomaton.from_file(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of column ``text``.

    ``path`` names a tokenizer file that every executor has. NULL and empty
    texts have no tokens; columns with the added names are replaced.
    """

    def encode(batch: pa.RecordBatch) -> list:
        tokens = [array("i", _automaton(path).encode(text)) for text in utf8(batch, "text")]
        ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        values = np.concatenate([np.empty(0, np.int32), *(np.frombuffer(t, np.int32) for t in tokens)])
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), np.diff(ends).astype(np.int64).tolist()]

    return append_columns(docs, [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())], encode)


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``token_ids`` stand for; NULL ids give an empty text."""

    def decode(batch: pa.RecordBatch) -> list:
        return [[_automaton(path).decode(ids or []) for ids in batch.column("token_ids").to_pylist()]]

    return append_columns(encoded, [T.StructField("decoded", T.StringType())], decode)


_DIGESTS = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` with the number of tokens and digests of the ids and of the text they decode to.

    Ids and decoded texts are several times as large as the texts, so both
    stay in the task that makes them.
    """

    def digest(batch: pa.RecordBatch) -> list:
        automaton, counts, ids, texts = _automaton(path), [], [], []
        for text in utf8(batch, "text"):
            tokens = automaton.encode(text)
            counts.append(len(tokens))
            ids.append(hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest())
            texts.append(hashlib.sha256(automaton.decode(tokens).encode()).hexdigest())
        return [batch.column("doc_id"), counts, ids, texts]

    rows = docs.select("doc_id", "text")
    return replace_columns(rows, T.StructType([rows.schema["doc_id"], *_DIGESTS]), digest)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, to compare encodings between releases."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary_path())
