"""Score documents for toxicity, also where words are written to slip past a filter.

Disguised words are treated as the output of a noisy channel: letters replaced by
look-alikes (``1d10t``), repeated (``looooser``) or set apart (``t r a s h``,
``t.r.a.s.h``). Each such word becomes a lattice of the letters that it may stand for,
and Viterbi finds the likeliest path under a character model (trigrams counted over all
documents). Where letters are set apart a word may also end, so a run of them can hold
several words; as the model can miss an end, any of the letters counts as the start of a
word whose first four letters or more are a mark. The restored words are scored with the
rest of the text. A number without any letter stays a number.

The scorer learns from labelled documents which word beginnings mark a toxic text,
by being there at all or by being frequent. A mark must be much more common in toxic
documents than chance allows, counting near copies once. A document scores as its
strongest mark.
A null text counts as empty and gets the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsplit.llm.arrays import ALNUM, NOT_SPACE, TextBuffer, buffers, byte_table
from logsplit.llm.rows import add_columns, texts

#: Labelled documents that the marks are learnt from at most.
MAX_LABELLED = 10_000
#: Bytes of the word beginnings that can be marks.
PREFIXES = (3, 4, 5, 6, 7)
#: Added to a mark for a beginning that is frequent in its document: twice and once in 200 words at least.
FREQUENT = 8
#: Log-likelihood ratio and share of toxic documents that a mark needs.
LEAST_EVIDENCE, LEAST_SHARE = 12.0, 0.9
UNMARKED_SCORE = 0.02

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
_SEPARATORS = " .-_*"
_APART = NOT_SPACE & ~byte_table(_SEPARATORS.encode())
_GAP = re.compile(r"[\s.\-_*]+")
_REPEATED = re.compile(r"(.)\1{3,}")
#: Longer disguises are restored in pieces of so many characters, each half over the one before.
PIECE = 80
_LETTERS = byte_table(b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
_DISGUISES = byte_table("".join(LOOKALIKES).encode())
#: Classes of the character model: 0 for white space and punctuation, a to z, and 27 for any other letter.
_CLASS = np.where(_LETTERS, 27, 0)
_CLASS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_N = 28


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a character class after the two before it, from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_N**3, np.int64)
        for batch in batches:
            for _, buffer in buffers(texts(batch), lower=True):
                codes = _CLASS[buffer.data]
                total += np.bincount(codes[:-2] * _N * _N + codes[1:-1] * _N + codes[2:], minlength=_N**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])

    counts = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()  # at most 28**3 rows
    table = np.full(_N**3, 0.1)
    table[counts["code"].to_numpy(np.int64)] += counts["n"].to_numpy(float)
    table = table.reshape(_N, _N, _N)
    return np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Viterbi over the lattice of letters that a disguised word may stand for."""

    def __init__(self, model: np.ndarray):
        self._model = model
        self._restored = lru_cache(100_000)(self._restore)

    def restore(self, text: str) -> str:
        """The likeliest plain words, and all of a short text as one word."""
        first, *later = self._pieces(text)
        # A later piece may start inside a word, which the piece before it holds from its start.
        words = [first, *(piece.partition(" ")[2] for piece in later)]
        if " " in first:
            words.append(self._restored(_GAP.sub("", text)[: PIECE // 2]))
            words.append(words[-1][1:])  # the first letter may be a word of its own, such as an article
        return " ".join(words)

    def starts(self, text: str) -> str:
        """What follows each letter of the restored text, as far as marks go."""
        pieces = [piece.replace(" ", "") for piece in self._pieces(text)]
        return " ".join(piece[at : at + PREFIXES[-1]] for piece in pieces for at in range(len(piece)))

    def _pieces(self, text: str) -> list[str]:
        text = _REPEATED.sub(r"\1\1\1", _GAP.sub(" ", text).strip())
        return [self._restored(text[at : at + PIECE]) for at in range(0, max(len(text) - PIECE // 2, 1), PIECE // 2)]

    def _restore(self, word: str) -> str:
        """The likeliest path. States are the last two classes, with the best path to each."""
        best = {(0, 0): (0.0, "")}
        previous = ""
        for char in word.strip():
            if char == " ":  # a word may end here
                for (a, b), (score, text) in list(best.items()):
                    _offer(best, (b, 0), score + self._model[a, b, 0], text + " ")
                continue
            choices = LOOKALIKES.get(char, char)
            after: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, text) in best.items():
                if char == previous and text and text[-1] != " ":  # a repeated letter may be one letter
                    _offer(after, (a, b), score - 1.0, text)
                for letter in choices:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0
                    _offer(after, (b, code), score + self._model[a, b, code], text + letter)
            best, previous = after, char
        return max((score + self._model[a, b, 0], text) for (a, b), (score, text) in best.items())[1]


def _offer(states: dict, state: tuple[int, int], score: float, text: str) -> None:
    if state not in states or states[state][0] < score:
        states[state] = score, text


def disguised(buffer: TextBuffer) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """Words with look-alikes or tripled letters, and runs of letters set apart, each with its document."""
    data = buffer.data
    starts, ends, owners = buffer.runs(NOT_SPACE)
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
    alike = np.concatenate([[0], np.cumsum(_DISGUISES[data])])
    triple = np.zeros(len(data) + 1, np.int64)
    triple[3:] = np.cumsum((data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & _LETTERS[data[2:]])[: len(data) - 2]
    triple[:3] = 0
    n_letters, n_alike = letters[ends] - letters[starts], alike[ends - 1] - alike[starts]
    odd = (n_letters > 0) & ((n_alike > 0) | (triple[ends] > triple[np.minimum(starts + 2, ends)]))
    words = [(owners[at], _text(data, starts[at], ends[at])) for at in np.flatnonzero(odd)]
    # Four or more single letters in a row, with any separators between them and any signs after the last.
    starts, ends, owners = buffer.runs(_APART)
    inside = np.concatenate([[0], np.cumsum(ALNUM[data])])
    single = (_LETTERS | _DISGUISES)[data[starts]] & (inside[ends] == inside[starts + 1])
    same = np.diff(owners, prepend=-1) == 0
    run = np.cumsum(~(single & same & np.concatenate([[False], single[:-1]])))[single]
    at = np.flatnonzero(single)
    first = np.flatnonzero(np.diff(run, prepend=-1))
    last = np.flatnonzero(np.diff(run, append=-1))
    long = [(a, b) for a, b in zip(at[first], at[last], strict=True) if b - a >= 3 and letters[ends[b]] > letters[starts[a]]]
    return words, [(owners[a], _text(data, starts[a], starts[b] + 1)) for a, b in long]


def _text(data: np.ndarray, start: int, end: int) -> str:
    return data[start:end].tobytes().decode("utf-8", "replace")


def word_marks(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of word beginnings, with their length in the lowest three bits, and their documents."""
    starts, ends, owners = buffer.runs(_LETTERS)
    marks, of = [], []
    for size in PREFIXES:
        long = ends - starts >= size
        values = buffer.hash.slices(starts[long], starts[long] + size)
        marks.append(values >> np.uint64(36) << np.uint64(4) | np.uint64(size))
        of.append(owners[long])
    return np.concatenate(marks).astype(np.int64), np.concatenate(of)


def with_frequent(marks: np.ndarray, owners: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's marks once, and once more as ``FREQUENT`` where they are."""
    pairs, counts = np.unique(owners << 32 | marks, return_counts=True)
    owners, marks = pairs >> 32, pairs & (2**32 - 1)
    often = (counts > 1) & (200 * counts >= n_words[owners])
    return np.concatenate([marks, marks[often] + FREQUENT]), np.concatenate([owners, owners[often]])


def restored_marks(restorer: Restorer, batch: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each buffer the marks of its plain and restored words, their documents, and each document's words."""
    for _, buffer in buffers(batch, lower=True):
        words, runs = disguised(buffer)
        marks, owners = word_marks(buffer)
        more, of = _marks_once([*words, *runs], restorer.restore, PREFIXES[0])
        inner, within = _marks_once(runs, restorer.starts, PREFIXES[1])
        n_words = buffer.per_text(owners[marks & 7 == PREFIXES[0]])
        yield np.concatenate([marks, more, inner]), np.concatenate([owners, of, within]), n_words


def _marks_once(
    found: list[tuple[int, str]], restore: Callable[[str], str], least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Marks of ``least`` bytes or more in restored texts, each once for a text, and their documents."""
    marks, of = word_marks(TextBuffer([restore(text).encode("utf-8", "replace") for _, text in found]))
    long = marks & 7 >= least
    pairs = np.unique(of[long] << 32 | marks[long])
    return pairs & (2**32 - 1), np.array([owner for owner, _ in found], np.int64)[pairs >> 32]


def learn_marks(found: DataFrame, usual: float) -> tuple[np.ndarray, np.ndarray]:
    """Marks in ascending order and the score of each, from documents with ``label`` and ``marks``.

    ``usual`` is the share of toxic ones among the documents. Near copies mostly share
    their least mark, and count once. Spark counts, and only the marks that are chosen
    leave it: there is no more than one for each few marks of the toxic documents.
    """
    group = F.shiftright(F.array_min("marks"), 1).alias("group")
    counts = found.select("label", group, F.explode("marks").alias("mark")).distinct()
    counts = counts.groupBy("mark").agg(F.sum("label").alias("hits"), F.count("*").alias("seen")).where("hits > 0")
    share = (F.col("hits") + 0.5) / (F.col("seen") + 1)
    evidence = F.col("hits") * F.log(share / max(usual, 0.05))
    chosen = counts.select("mark", share.alias("share")).where((evidence >= LEAST_EVIDENCE) & (share >= LEAST_SHARE))
    chosen = chosen.toPandas().sort_values("mark")
    return chosen["mark"].to_numpy(np.int64), chosen["share"].to_numpy(float)


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``score`` for every row; ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean)."""
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(character_model(docs))

    def find():
        restorer = Restorer(model.value)

        def marks(batch):
            out = []
            for found in restored_marks(restorer, texts(batch)):
                names, owners = with_frequent(*found)
                order = np.argsort(owners, kind="stable")
                edges = np.searchsorted(owners[order], np.arange(1, len(found[2])))
                out += np.split(names[order], edges)
            return [out]

        return marks

    known = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    sample = known.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    sample = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    usual = sample.agg(F.avg("label")).head()[0] or 0.0
    names, scores = learn_marks(add_columns(sample, ["label"], find, "marks array<long>"), usual)

    def start():
        restorer = Restorer(model.value)
        return lambda batch: [np.concatenate([np.zeros(0), *_scores(restorer, texts(batch), names, scores)])]

    return add_columns(docs.select(*{*keep, "text"}), keep, start, "score double")


def _scores(restorer: Restorer, batch: list[str | None], names: np.ndarray, scores: np.ndarray) -> Iterator[np.ndarray]:
    plain = np.unique(names & ~FREQUENT)
    for found, owners, n_words in restored_marks(restorer, batch):
        best = np.full(len(n_words), UNMARKED_SCORE)
        if len(names):
            known = plain[np.minimum(np.searchsorted(plain, found), len(plain) - 1)] == found
            found, owners = with_frequent(found[known], owners[known], n_words)
            at = np.minimum(np.searchsorted(names, found), len(names) - 1)
            hit = names[at] == found
            np.maximum.at(best, owners[hit], scores[at[hit]])
        yield best
