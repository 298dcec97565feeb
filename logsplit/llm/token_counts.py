"""Count the tokens of documents without building their ids.

A byte-level BPE tokenizer cuts a text into words and merges the bytes of each. Most
words of real text are themselves strings of the vocabulary, but that alone doesn't
make them one token: the merges must arrive at it. ``whole_tokens`` finds out once,
on Spark's driver, for every vocabulary string. While counting, a word among them
counts as one, and only the others are merged.

The tokenizer must cut between a visible character and a space before a visible one,
as byte-level vocabularies do. A text then counts as the sum of its pieces between
such cuts, and a piece that was counted before is looked up. Texts that spell an added
token, such as an end mark, go through the whole tokenizer instead.
A null or empty text has no tokens.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logsplit.llm.rows import add_columns, texts

#: Pieces whose counts a worker remembers before it starts afresh.
CACHED_PIECES = 1_000_000

_AFTER_VISIBLE = re.compile(r"(?<=\S) (?=\S)")


def whole_tokens(tokenizer_json: str) -> list[str]:
    """The vocabulary strings that, as a word of their own, encode as exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    merged = tokenizer.model.tokenize
    return [word for word in tokenizer.get_vocab(with_added_tokens=False) if len(merged(word)) == 1]


class TokenCounter:
    """Counts tokens by looking up pieces of text, and the words in new pieces."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._words = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._merged = self._tokenizer.model.tokenize
        self._whole = frozenset(whole)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[str, int] = {}  # by what follows a space

    def count(self, text: str) -> int:
        if any(token in text for token in self._added):
            return len(self._tokenizer.encode(text, add_special_tokens=False))
        first, *parts = text.split(" ")
        found = list(map(self._known.get, parts))
        if None in found:
            new = [at for at, n in enumerate(found) if n is None]
            if any(not parts[at] or parts[at][0].isspace() for at in new):
                # White space beside the cut: a word could span it.
                return sum(map(self._piece, self._cut(text)))
            if len(self._known) > CACHED_PIECES:
                self._known.clear()
            for at in new:
                found[at] = self._known[parts[at]] = self._piece(" " + parts[at])
        return self._piece(first) + sum(found)

    @staticmethod
    def _cut(text: str) -> list[str]:
        first, *later = _AFTER_VISIBLE.split(text)
        return [first, *(" " + piece for piece in later)]

    def _piece(self, piece: str) -> int:
        return sum(1 if word in self._whole else len(self._merged(word)) for word, _ in self._words(piece))


def count_tokens(docs: DataFrame, tokenizer_json: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's ``text``.

    ``tokenizer_json`` is the content of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    def start():
        counter = TokenCounter(*shared.value)

        def measure(batch):
            held = [text or "" for text in texts(batch)]
            return [[len(text.encode()) for text in held], [counter.count(text) for text in held]]

        return measure

    return add_columns(docs.select(*{*keep, "text"}), keep, start, "n_bytes long, n_tokens long")
