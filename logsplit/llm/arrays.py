"""Text as numpy arrays: words, lines and their fingerprints without a loop per word.

Documents of one Arrow batch are laid out in one byte buffer, a newline between
them. Fingerprints of all words, lines or windows of the buffer then come from
one running polynomial hash (modulo 2**64).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\v\f\r"
#: Text laid out at once. The arrays made from it take up to a hundred times as much memory.
BUFFER_BYTES = 256 << 10

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest buffer seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(size + size // 4, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


class RunningHash:
    """Fingerprints of any slice of a sequence of bytes or 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _Powers.of(len(values) + 1)
        values = _BYTE_VALUES[values] if values.dtype == np.uint8 else values
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One fingerprint per slice ``[start, end)``; its length counts too."""
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all slices of one size, by start."""
        count = len(self._sums) - size
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count] + np.uint64(size))


class TextBuffer:
    """The bytes of some documents, a newline after each; ``starts`` has one entry more."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.count = len(texts)
        self.starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(text) + 1 for text in texts], out=self.starts[1:])
        self._hash: RunningHash | None = None

    @property
    def hash(self) -> RunningHash:
        if self._hash is None:
            self._hash = RunningHash(self.data)
        return self._hash

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes whose entry in the 256-entry table is true: start, end, document."""
        marks = np.diff(inside[self.data].astype(np.int8), prepend=0, append=0)
        starts, ends = np.flatnonzero(marks == 1), np.flatnonzero(marks == -1)
        return starts, ends, self.owner(starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The document of each position; positions ascend."""
        edges = np.searchsorted(positions, self.starts)
        return np.repeat(np.arange(self.count), np.diff(edges))

    def per_text(self, owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        sums = np.bincount(owners, weights, minlength=self.count)
        return sums.astype(np.int64) if weights is None else sums


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_table(SPACES)
CHAR_START = np.arange(256) & 0xC0 != 0x80
#: Letters and digits; every byte of a non-ASCII character counts as one.
ALNUM = byte_table(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


def buffers(texts: list[str | None], lower: bool = False) -> Iterator[tuple[slice, TextBuffer]]:
    """Cut a batch into buffers of bounded size; a text longer than that has its own."""
    first, held, size = 0, [], 0
    for at, text in enumerate(texts):
        raw = ((text or "").lower() if lower else (text or "")).encode("utf-8", "replace")
        if held and size + len(raw) > BUFFER_BYTES:
            yield slice(first, at), TextBuffer(held)
            first, held, size = at, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield slice(first, len(texts)), TextBuffer(held)


def ngrams(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of ``size`` consecutive words within one document, and each one's first word."""
    values = RunningHash(words).windows(size)
    at = np.flatnonzero(owners[: len(values)] == owners[size - 1 :]) if len(values) else np.zeros(0, np.int64)
    return values[at], at


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks each value that occurs more than once."""
    ordered = np.sort(values)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(values), bool)
    found = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[found] == values


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Marks the positions inside any slice ``[start, end)``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
