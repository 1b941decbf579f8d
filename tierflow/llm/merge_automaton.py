"""A deterministic automaton over the tokens of a byte-pair encoding.

Its arcs are labelled with tokens, and the sequences it accepts are exactly
the encodings that the merge rules produce. It starts with the base symbols,
each of which may follow any other, and takes in the merges in order of
priority. The gadget for a merge ``u v -> w`` removes the arc ``v`` after
``u`` and adds a state for ``w``: what led to ``u`` leads to ``w``, and what
followed ``v`` follows ``w``. A gadget stores only this inheritance, so
compiling takes one step per merge.

Every text has exactly one accepted encoding, and so has every prefix. A word
is therefore read left to right: at each position one token, and only one,
ends there and may follow what precedes it. Which one depends only on the
part of the word that may still grow into a token. These parts are the states
of a transition table over symbols, whose entries are compiled when first
used.
"""

from __future__ import annotations

import json
import unicodedata

import regex
from tokenizers import Tokenizer

WORD_END = "</w>"

# Stands for the end of a word while it is read; no byte symbol.
END = "\n"

# The first character after the Latin letters.
LATIN_END = "\u0250"

# Reading states and known words that are kept; a full table starts anew.
MAX_STATES = 150_000
MAX_WORDS = 300_000

_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Encodes words by table-driven transitions and decodes by emitting arc labels."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int], splitter: Tokenizer | None = None):
        self.labels = {i: label for label, i in (vocabulary | special).items()}
        self.special = special
        self._splitter = splitter
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._symbols = _byte_symbols()
        self._born: dict[int, int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._removed: dict[tuple[int, int], int] = {}
        self._words: dict[bytes, tuple[list[int], str]] = {}
        made = {u + v for u, v in merges}
        states = {label: i for label, i in vocabulary.items() if label not in made}
        for step, (u, v) in enumerate(merges):
            first, second = vocabulary[u], vocabulary[v]
            reached = u in states and v in states and self._arc(first, second, step)
            self._removed[first, second] = step
            if reached:
                token = vocabulary[u + v]
                self._born[token], self._parts[token] = step, (first, second)
                states[u + v] = token
        self._tokens = {label.removesuffix(WORD_END) + END if label.endswith(WORD_END) else label: i for label, i in states.items()}
        self._begun = {spelled[:n] for spelled in self._tokens for n in range(len(spelled))}
        self._states: dict[tuple, dict] = {}

    @classmethod
    def from_file(cls, path: str) -> MergeAutomaton:
        """Read vocabulary, merges and special tokens from a tokenizer's JSON file."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        return cls(stored["model"]["vocab"], merges, special, Tokenizer.from_file(path))

    def _arc(self, x: int, y: int, step: int) -> bool:
        """Whether ``y`` may follow ``x`` after the merges before ``step``."""
        while True:
            removed = self._removed.get((x, y))
            if removed is not None and removed < step:
                return False
            born_x, born_y = self._born.get(x, -1), self._born.get(y, -1)
            if born_x == born_y == -1:
                return True
            if born_x == born_y:
                x, y, step = self._parts[x][1], self._parts[y][0], born_x
            elif born_x > born_y:
                x, step = self._parts[x][1], born_x
            else:
                # The merge itself comes first: in "u u u" the left pair is taken.
                y, step = self._parts[y][0], born_y + 1

    def _state(self, begun: str, before: tuple[int | None, ...]) -> dict:
        """The reading state after a prefix: its end that may still grow into a token.

        ``before`` has the token that precedes each position of ``begun`` from
        which a token may still grow, -1 at the start of the word.
        """
        key = (begun, before)
        if key not in self._states:
            if len(self._states) >= MAX_STATES:
                self._states.clear()
            self._states[key] = {None: key}
        return self._states[key]

    def _read(self, state: dict, symbol: str) -> tuple[dict, int, int]:
        """Compile one transition: the next state, the token that ends here and its length."""
        begun, before = state[None]
        text = begun + symbol
        for start, last in enumerate(before):
            token = self._tokens.get(text[start:])
            if token is not None and (last == -1 or self._arc(last, token, len(self._removed) + 1)):
                break
        growing = [text[i:] in self._begun for i in range(len(text) + 1)]
        first = growing.index(True)
        after = tuple(last if grows else None for last, grows in zip((*before, token), growing, strict=True))[first:]
        step = state[symbol] = (self._state(text[first:], after), token, len(text) - start)
        return step

    def encode_symbols(self, word: str) -> list[int]:
        """Tokens of one pre-split word, given as byte symbols."""
        state, steps = self._state("", (-1,)), []
        for symbol in word + END:
            step = state.get(symbol) or self._read(state, symbol)
            steps.append(step)
            state = step[0]
        path, end = [], len(steps)
        while end:
            _, token, length = steps[end - 1]
            path.append(token)
            end -= length
        path.reverse()
        return path

    def _split(self, text: str) -> list[str]:
        """Lower-cased words as byte symbols.

        Latin text is split here. What counts as a letter elsewhere depends on
        the Unicode version, so there the tokenizer file's own rules decide.
        """
        if text.isascii():
            text = text.lower()
        elif self._splitter is None or max(text) < LATIN_END:
            text = unicodedata.normalize("NFC", text).lower()
        else:
            return [word for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(self._splitter.normalizer.normalize_str(text))]
        # Printable ASCII characters are their own byte symbols.
        return [
            word if word.isascii() and word.isprintable() else "".join(map(self._symbols.__getitem__, word.encode()))
            for word in _PRE_TOKEN.findall(text)
        ]

    def _encode_part(self, text: str) -> list[int]:
        return [token for word in self._split(text) for token in self.encode_symbols(word)]

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        text = chunk.decode("utf-8", "replace")
        if not self._special or "<" not in text:
            return self._encode_part(text)
        tokens, done = [], 0
        for match in self._special.finditer(text):
            tokens += [*self._encode_part(text[done : match.start()]), self.special[match[0]]]
            done = match.end()
        return tokens + self._encode_part(text[done:])

    def encode(self, text: bytes) -> list[int]:
        """Tokens of a whole text in UTF-8.

        Pre-split words never cross white space, so stretches between ASCII
        white space are encoded one by one and frequent ones remembered.
        """
        tokens: list[int] = []
        words = self._words
        for chunk in text.split():
            known = words.get(chunk)
            if known is None:
                known = self._encode_chunk(chunk)
                if len(chunk) <= 64:
                    if len(words) >= MAX_WORDS:
                        words.clear()
                    words[chunk] = known
            tokens += known
        return tokens

    def decode(self, tokens: list[int]) -> str:
        """The labels along the path, separated by blanks, word ends and special tokens included."""
        return " ".join(map(self.labels.__getitem__, tokens))
