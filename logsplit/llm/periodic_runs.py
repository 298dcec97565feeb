"""Find stretches of text that repeat with a period, and collapse each to one period.

A *run* is a stretch of consecutive words in which words ``period`` apart are equal,
for the smallest such period. It holds at least four periods and six words, and the
words beside it don't continue it. Words are separated by ASCII white space.

Every word of a run occurs in it four times or more. So a word that is rarer than that
within its segment of the text (at first the whole text) belongs to no run and splits
the segment. That makes further words rare in what is left, and so on until nothing
changes. Ordinary prose vanishes after a few rounds. The segments that survive are
compared with themselves at each lag at which one of their windows recurs.

A null or empty text has no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from logsplit.llm.arrays import RunningHash, covered, mix
from logsplit.llm.rows import add_columns, texts

#: Periods and words that a run holds at least.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Bytes of text that are looked at together; a longer text is looked at alone.
BYTES_AT_ONCE = 2 << 20

COLUMNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def split_at_rare_words(codes: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may lie in a run, and each one's segment.

    ``codes`` numbers the words; consecutive positions with equal ``segments`` may share a run.
    """
    at = np.arange(len(codes))
    while len(at):
        _, words = np.unique(segments * (codes.max() + 1) + codes[at], return_inverse=True)
        keep = np.bincount(words)[words] >= LEAST_PERIODS
        starts = np.flatnonzero(_breaks(at[keep], segments[keep]))
        lengths = np.diff(starts, append=np.count_nonzero(keep))
        long = np.repeat(lengths >= LEAST_WORDS, lengths)
        left = at[keep][long]
        if len(left) == len(at):
            break
        at, segments = left, np.repeat(np.arange(len(starts)), lengths)[long]
    return at, segments


def _breaks(at: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Marks the positions that don't continue the one before them."""
    return (np.diff(at, prepend=-2) != 1) | (np.diff(segments, prepend=-1) != 0)


def recurring_lags(codes: np.ndarray) -> np.ndarray:
    """Every lag that is the period of a run in ``codes``, and few others, ascending.

    For periods above half of ``size`` and up to it, a run holds one of the windows of that
    size that start at multiples of half of it, with its next copy one period later.
    """
    names = mix(codes.astype(np.uint64) + np.uint64(1))
    hashed = RunningHash(names)
    found = []
    size = 1
    while LEAST_PERIODS * (size // 2 + 1) <= len(codes):
        windows = hashed.windows(size)
        order = np.argsort(windows, kind="stable")
        lag = np.diff(order)
        lag = lag[(windows[order[1:]] == windows[order[:-1]]) & (order[:-1] % max(size // 2, 1) == 0)]
        found.append(np.unique(lag[(lag > size // 2) & (lag <= size)]))
        size *= 2
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def scan(codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The runs of one segment as start, length and period."""
    seen = set()
    for period in recurring_lags(codes).tolist():
        marks = np.diff((codes[period:] == codes[:-period]).view(np.int8), prepend=0, append=0)
        starts = np.flatnonzero(marks == 1)
        lengths = np.flatnonzero(marks == -1) - starts + period
        long = lengths >= max(LEAST_WORDS, LEAST_PERIODS * period)
        for run in zip(starts[long].tolist(), lengths[long].tolist(), strict=True):
            if run not in seen:  # else it has a smaller period
                seen.add(run)
                yield *run, period


def find_runs(words: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as its words, the runs by start and then period."""
    sizes = np.array([len(own) for own in words], np.int64)
    codes = pd.factorize(np.array([word for own in words for word in own], object))[0].astype(np.int64)
    first = np.cumsum(sizes) - sizes
    at, segments = split_at_rare_words(codes, np.repeat(np.arange(len(words)), sizes))
    found: list[list[tuple[int, int, int]]] = [[] for _ in words]
    starts = np.flatnonzero(_breaks(at, segments))
    for start, end in zip(starts, np.append(starts[1:], len(at)), strict=False):
        text = int(np.searchsorted(first, at[start], side="right")) - 1
        offset = int(at[start] - first[text])
        found[text] += [(offset + run, length, period) for run, length, period in scan(codes[at[start:end]])]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those after the first period of a run."""
    if runs:
        starts, lengths, periods = np.array(runs).T
        repeats = covered(len(words), starts + periods, starts + lengths)
        words = [word for word, dropped in zip(words, repeats.tolist(), strict=True) if not dropped]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``COLUMNS`` for every row.

    ``runs`` count words from 0. ``collapsed`` is the text with one period left of each run,
    its words joined by single spaces.
    """

    def measure(batch):
        n_words, runs, left = [], [], []
        for group in _groups(texts(batch)):
            words = [text.split() for text in group]
            found = find_runs(words)
            n_words += map(len, words)
            runs += [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in found]
            left += [collapse(*own).decode() for own in zip(words, found, strict=True)]
        return [n_words, runs, left]

    return add_columns(docs.select(*{*keep, "text"}), keep, lambda: measure, COLUMNS)


def _groups(batch: list[str | None]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in batch:
        raw = (text or "").encode()
        if held and size + len(raw) > BYTES_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held
