"""Formatted conversations can be read back exactly. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tierflow.llm.chat import INSTRUCTIONS, ChatTemplate, conversation_digests, format_conversations

TEXTS = st.lists(st.sampled_from([*INSTRUCTIONS.controls, "\\", "[", "<", "/", "s>", "INST]", "[\\INST]", "é", "\n"]), max_size=10).map("".join)
TURNS = st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "", "tool", "[TEXT]"]), TEXTS), max_size=6)


@given(TURNS)
def test_round_trip(turns):
    pieces = [piece for role, text in turns for piece in INSTRUCTIONS.segments(role, text)]
    formatted = "".join(text for text, _ in pieces)
    assert list(INSTRUCTIONS.read(formatted)) == turns
    assert [INSTRUCTIONS.unescape(text) for text, learned in pieces if learned] == [text for role, text in turns if role == "assistant"]


def test_template_must_be_reversible():
    with pytest.raises(ValueError):
        ChatTemplate(around={"user": ("<<", ">>")}, follows={})
    with pytest.raises(ValueError):
        ChatTemplate(around={"user": ("[A]", "[B]"), "assistant": ("[A]", "[C]")}, follows={})


SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def test_turn_order_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "hi", 0), (1, 0, "user", "hello", 0), (2, 0, "assistant", "early", 0), (2, 1, None, None, 0)]
    turns = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "turn").collect()
    assert [t.in_order for t in turns] == [True, True, False, False]
    assert [[tuple(s) for s in t.segments] for t in turns[:2]] == [
        [("[INST]", False), ("hello", False), ("[/INST]", False)],
        [("<s>", False), ("hi", True), ("</s>", False)],
    ]


def expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text, *_ in rows:
        conversations.setdefault(conv_id, []).append(((turn is not None, turn or 0), role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    out = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        out[conv_id] = (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), digest(learned))
    return out


def test_odd_rows(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "user", control, 0), (1, 1, "assistant", control, 0), (1, 1, "assistant", control, 0), (None, None, None, None, 0), (None, 3, "tool", "é🙂", 0), (3, 0, "assistant", "x" * 2_000_000, 0)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(frame).collect()}
    assert found == expected_digests(rows)
    assert conversation_digests(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, data_root, folder):
    stored = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(stored).collect()}
    assert found == expected_digests([tuple(r) for r in stored.collect()])
