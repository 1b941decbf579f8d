"""Token counts that follow edits without encoding whole texts again.

A text is cut where a blank or line break follows a visible character: the
tokenizer never joins anything across such a place. The pieces are the leaves
of a segment tree that holds their lengths and token counts and, above them,
the sums. An edit touches a few leaves. These and the one before, whose last
characters may join what was inserted, are encoded again, and the sums on
their way to the root are updated.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.llm.batches import append_columns

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The tokenizer's own rule for splitting text before any merge.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Leaves have about this many characters.
LEAF_CHARACTERS = 512

# White space of this length is counted apart.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")

_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, path: str) -> int:
    """The tokens of a text.

    The splitting rule gives up on very long white space. There the text is
    taken apart by hand, as the rule would do it: white space is a token group of
    its own, but for the last character before a word, which goes with the word.
    """
    encoding, n, start = _encoding(path), 0, 0
    for blank in _LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        n += len(encoding.encode_ordinary(text[start : blank.start()])) + len(encoding._encode_single_piece(text[blank.start() : end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def cut(text: str, leaf_characters: int = LEAF_CHARACTERS) -> list[str]:
    """Pieces of about ``leaf_characters`` that are encoded apart with the same result."""
    pieces, start = [], 0
    while len(text) - start > leaf_characters:
        place = _CUT.search(text, start + leaf_characters)
        if place is None:
            break
        pieces.append(text[start : place.start()])
        start = place.start()
    return [*pieces, text[start:]]


class SegmentTree:
    """Lengths and token counts of the leaves and, in ``sums``, of every subtree.

    Node ``i`` has the children ``2 i`` and ``2 i + 1``; the root is node 1.
    """

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.n_leaves = len(leaves)
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(leaves)] = leaves
        for node in range(self.width - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self.width : self.width + self.n_leaves]

    @property
    def total(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character and where that leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if position >= begin + self.sums[node, 0] and node + 1 < 2 * self.width and self.sums[node + 1, 0] > 0:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.width, begin

    def replace(self, first: int, last: int, leaves: np.ndarray) -> SegmentTree:
        """The tree with leaves ``first`` to ``last`` replaced; sums are updated in place where their number stays."""
        if len(leaves) != last - first + 1:
            return SegmentTree(np.concatenate([self.leaves[:first], leaves, self.leaves[last + 1 :]]))
        self.sums[self.width + first : self.width + last + 1] = leaves
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for node in range(low, high + 1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
            low, high = low // 2, high // 2
        return self


def _counted(pieces: list[str], path: str) -> np.ndarray:
    return np.array([(len(piece), count_tokens(piece, path)) for piece in pieces], np.int64).reshape(len(pieces), 2)


def apply_edit(text: str, tree: SegmentTree, start: int, end: int, inserted: str, path: str) -> tuple[str, SegmentTree, int]:
    """Replace ``text[start:end]``; returns the text, its tree and how many characters were encoded."""
    start = min(max(0, start), len(text))
    end = min(max(start, end), len(text))
    first, begin = tree.find(max(0, start - 1))
    last, last_begin = tree.find(end)
    if first:
        first -= 1
        begin -= int(tree.leaves[first, 0])
    # The following leaf gives context too: what it begins with may have lost its neighbour.
    finish = last_begin + int(tree.leaves[last, 0])
    if last + 1 < tree.n_leaves:
        last += 1
        finish += int(tree.leaves[last, 0])
    region = text[begin:start] + inserted + text[end:finish]
    # An edge that is no cut any more would change the neighbours' tokens.
    edited = text[:start] + inserted + text[end:]
    stop = begin + len(region)
    if (begin and not _CUT.match(edited, begin)) or (stop < len(edited) and not _CUT.match(edited, stop)):
        pieces = cut(edited)
        return edited, SegmentTree(_counted(pieces, path)), len(edited)
    return edited, tree.replace(first, last, _counted(cut(region), path)), len(region)


_STATE = [T.StructField("n_tokens", T.LongType()), T.StructField("leaf_chars", T.ArrayType(T.LongType())), T.StructField("leaf_tokens", T.ArrayType(T.LongType()))]


def count_document_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and the leaves of the segment tree of ``text``.

    NULL and empty texts have no tokens. Columns with the added names are
    replaced; repeated rows each get their own tree.
    """

    def count(batch: pa.RecordBatch) -> list:
        leaves = [_counted(cut(text or ""), path) for text in batch.column("text").to_pylist()]
        return [[int(x[:, 1].sum()) for x in leaves], [x[:, 0].tolist() for x in leaves], [x[:, 1].tolist() for x in leaves]]

    return append_columns(docs, _STATE, count)


def recount_edited(counted: DataFrame, path: str) -> DataFrame:
    """Apply ``edits`` to the documents of ``count_document_tokens`` and update their counts.

    ``edits`` is an array of structs ``start, end, inserted`` in characters of
    the text as the edits before it leave it; places beyond the text mean its
    end, and NULL stands for no edits. Returns the rows with the edited
    ``text``, its counts and leaves, ``tokens_before`` and
    ``encoded_chars``, the characters that had to be encoded again.
    """
    before = counted.withColumn("tokens_before", F.col("n_tokens")).withColumnsRenamed({"text": "_text", "leaf_chars": "_chars", "leaf_tokens": "_tokens"})

    def recount(batch: pa.RecordBatch) -> list:
        rows = []
        for text, chars, tokens, edits in zip(*(batch.column(c).to_pylist() for c in ("_text", "_chars", "_tokens", "edits")), strict=True):
            text, tree, encoded = text or "", SegmentTree(np.array([chars, tokens], np.int64).T), 0
            for edit in edits or []:
                text, tree, n = apply_edit(text, tree, edit["start"], edit["end"], edit["inserted"] or "", path)
                encoded += n
            rows.append((text, tree.total, tree.leaves[:, 0].tolist(), tree.leaves[:, 1].tolist(), encoded))
        return [list(column) for column in zip(*rows, strict=True)] or [[] for _ in range(5)]

    fields = [T.StructField("text", T.StringType()), *_STATE, T.StructField("encoded_chars", T.LongType())]
    return append_columns(before, fields, recount).drop("_text", "_chars", "_tokens")
