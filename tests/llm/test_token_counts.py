"""Counts after edits equal those of encoding the whole text again."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tierflow.llm.token_counts import _encoding, SegmentTree, _counted, apply_edit, count_document_tokens, count_tokens, cut, ranks_path, recount_edited

PIECES = st.lists(st.sampled_from(["the", "The", " ", "  ", "\n", "'s", "it's", "12", ".", "!?", "é", "中文", "🙂", "\t", " x", "word word word", " "]), max_size=60).map("".join)


@settings(max_examples=300, deadline=None)
@given(PIECES, st.integers(1, 20))
def test_pieces_add_up(text, size):
    pieces = cut(text, size)
    assert "".join(pieces) == text
    assert sum(count_tokens(piece, ranks_path()) for piece in pieces) == count_tokens(text, ranks_path())


@settings(max_examples=300, deadline=None)
@given(PIECES, st.lists(st.tuples(st.integers(0, 150), st.integers(0, 40), PIECES), max_size=5))
def test_edits_match_a_new_count(text, edits):
    tree = SegmentTree(_counted(cut(text, 5), ranks_path()))
    for start, length, inserted in edits:
        expected = text[:start] + inserted + text[start + length :]
        text, tree, _ = apply_edit(text, tree, start, start + length, inserted, ranks_path())
        assert text == expected
        assert tree.total == count_tokens(text, ranks_path())
        assert tree.leaves[:, 0].sum() == len(text)


def test_only_touched_leaves_are_encoded():
    text = "some words in a row " * 5000
    tree = SegmentTree(_counted(cut(text), ranks_path()))
    edited, tree, encoded = apply_edit(text, tree, 50_000, 50_005, "other", ranks_path())
    assert encoded < 3000
    assert tree.total == count_tokens(edited, ranks_path())


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a b", "z"), (None, "a b", "z")], "doc_id long, text string, n_tokens string")
    counted = count_document_tokens(docs, ranks_path())
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 2, 2]
    edits = "array(named_struct('start', 99L, 'end', 100L, 'inserted', ' c'), named_struct('start', 0L, 'end', 1L, 'inserted', cast(null as string)))"
    edited = recount_edited(counted.selectExpr("*", f"if(text = 'a b', {edits}, null) as edits"), ranks_path())
    assert sorted((r.text, r.tokens_before, r.n_tokens) for r in edited.collect()) == [("", 0, 0), ("", 0, 0), (" b c", 2, 2), (" b c", 2, 2)]
    assert recount_edited(counted.limit(0).selectExpr("*", f"{edits} as edits"), ranks_path()).count() == 0


def test_very_long_white_space():
    path = ranks_path()
    for blank in (" " * 20_000, "\n" * 20_001, " \n\t" * 7_000, "\r\n" * 9_000 + " "):
        for text in (blank, "a" + blank, blank + "b", f"one{blank}two{blank}.", f"x {blank}\n"):
            assert count_tokens(text, path) == len(_encoding(path).encode_ordinary(text))
    assert count_tokens("a" + " " * 2_000_000 + "b" + "\n" * 2_000_000, path) > 2
