"""Find documents that hold items of a benchmark, such as test questions copied into web pages.

An item counts as leaked into a document when the document holds at least 80% of
the item's distinct five-word shingles, however long the document is. Words are
lower-cased runs of letters and digits, so punctuation and line breaks don't hide
a copy. In scripts that don't put spaces between words, each character is a word.
An item of fewer than five words is a single shingle if it has enough letters; a
shorter one is too common a phrase to tell a copy by, and matches nothing.

Items are partitioned by size, each partition up to twice as large as the one
before. A partition sets the length of its items' MinHash sketches: their smallest
shingle fingerprints, one more than may be missing from its largest item, so that a
document with enough of an item can't avoid its sketch. Documents are streamed past
the sketches, and those that hit a partition are verified against it by exact containment.
Sketches of at most ``BLOCK_ITEMS`` items are held at a time; a
larger benchmark is taken in several blocks.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.llm.arrays import ALNUM, RunningHash, TextBuffer, buffers, ngrams
from logsplit.llm.rows import add_columns, texts

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_ITEMS = 50_000
#: Letters and digits, in bytes, that an item of fewer than five words needs.
SHORT_BYTES = 20

#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
_SIGNS = re.compile("[" + "".join(chr(x) for x in range(128, 1 << 16) if unicodedata.category(chr(x))[0] in "PSZ") + "]")


@dataclass(frozen=True)
class SizePartition:
    """Items with about equally many shingles: what finds them, and what verifies them."""

    #: The smallest shingles of each item, as many as its partition takes, ascending.
    sketch: np.ndarray
    #: All shingles ascending, with the item that holds each.
    values: np.ndarray
    items: np.ndarray

    def held(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The items that have enough of their shingles among those of a document."""
        own = shingles[_among(self.values, shingles)]
        first, last = np.searchsorted(self.values, own), np.searchsorted(self.values, own, "right")
        found = np.concatenate([np.zeros(0, np.int64), *(self.items[a:b] for a, b in zip(first, last, strict=True))])
        items, counts = np.unique(found, return_counts=True)
        return items[counts >= CONTAINMENT * sizes[items] - 1e-9]


class ItemIndex:
    """Some items in partitions by size, each twice as large as the one before."""

    def __init__(self, item_ids: list[int], item_texts: list[str | None], least_letters: int = SHORT_BYTES):
        values, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        self._short: set[int] = set()
        for part, buffer in buffers(spaced(item_texts), lower=True):
            shingles, owners = shingles_of(buffer)
            whole, short, n_words = short_items(buffer, least_letters)
            self._short.update(n_words.tolist())
            shingles, owners = np.concatenate([shingles, whole]), np.concatenate([owners, short])
            pairs = np.unique(np.rec.fromarrays([owners + part.start, shingles]))
            items.append(pairs.f0)
            values.append(pairs.f1)
        values, items = np.concatenate(values), np.concatenate(items)
        self.ids = np.array(item_ids, np.int64)
        self.sizes = np.bincount(items, minlength=len(item_ids))
        # Pairs are in order of item and value, so an item's sketch is the head of its part.
        rank = np.arange(len(items)) - (np.cumsum(self.sizes) - self.sizes)[items]
        partition = np.log2(self.sizes[items]).astype(np.int64)
        self.partitions = [self._partition(at, values, items, rank, partition == at) for at in np.unique(partition)]
        self._near = np.zeros(1 << 22, bool)
        for part in self.partitions:
            self._near[part.sketch >> np.uint64(42)] = True

    @staticmethod
    def _partition(at: int, values: np.ndarray, items: np.ndarray, rank: np.ndarray, own: np.ndarray) -> SizePartition:
        # A document that holds an item lacks no more of it than this, so it can't miss a longer sketch.
        spare = math.floor((1 - CONTAINMENT) * (2 << int(at)) + 1e-9)
        sketch = np.unique(values[own & (rank <= spare)])
        order = np.argsort(values[own], kind="stable")
        return SizePartition(sketch, values[own][order], items[own][order])

    def search(self, buffer: TextBuffer) -> list[list[int]]:
        """For each document the ids of the items that it holds, ascending."""
        found: list[list[int]] = [[] for _ in range(buffer.count)]
        shingles, owners = shingles_of(buffer, SHINGLE_WORDS, *sorted(self._short))
        near = np.flatnonzero(self._near[shingles >> np.uint64(42)])
        for part in self.partitions if len(near) else []:
            for doc in np.unique(owners[near[_among(part.sketch, shingles[near])]]):
                own = np.unique(shingles[slice(*np.searchsorted(owners, [doc, doc + 1]))])
                found[doc] += self.ids[part.held(own, self.sizes)].tolist()
        return [sorted(ids) for ids in found]


def spaced(batch: list[str | None]) -> list[str | None]:
    """The texts with spaces for signs beyond ASCII, and around characters that are words."""
    return [text if not text or text.isascii() else _UNSPACED.sub(r" \1 ", _SIGNS.sub(" ", text)) for text in batch]


def shingles_of(buffer: TextBuffer, *sizes: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of so many words in a row (five by default) and their documents, in order of document."""
    starts, ends, owners = buffer.runs(ALNUM)
    words = buffer.hash.slices(starts, ends)
    found = [ngrams(words, owners, size) for size in sizes or [SHINGLE_WORDS]]
    values, of = np.concatenate([values for values, _ in found]), np.concatenate([owners[at] for _, at in found])
    order = np.argsort(of, kind="stable") if len(found) > 1 else slice(None)
    return values[order], of[order]


def short_items(buffer: TextBuffer, least_letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of whole items of fewer than five words but enough letters, the items, and their numbers of words."""
    starts, ends, owners = buffer.runs(ALNUM)
    n_words, size = buffer.per_text(owners), buffer.per_text(owners, ends - starts)
    items = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS) & (size >= least_letters))
    first = np.searchsorted(owners, items)
    words = RunningHash(buffer.hash.slices(starts, ends))
    return words.slices(first, first + n_words[items]), items, n_words[items]


def _among(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values


def skipped_items(items: DataFrame, least_letters: int = SHORT_BYTES) -> DataFrame:
    """``item_id`` of the items that no search can find, as they have too few words and letters."""

    def searched(batch):
        found = batch.column("text").to_pylist()
        return [ItemIndex(list(range(len(found))), found, least_letters).sizes > 0]

    rows = add_columns(items.select("item_id", "text"), ["item_id"], lambda: searched, "searched boolean")
    return rows.where("item_id IS NOT NULL AND NOT searched").select("item_id")


def find_leaks(docs: DataFrame, items: DataFrame, keep: list[str], least_letters: int = SHORT_BYTES) -> DataFrame:
    """The ``keep`` columns of every document and ``leaked_items array<long>``, empty for a clean one.

    ``items`` has ``item_id`` and ``text``; rows without an id are ignored. An item of fewer than
    five words is searched as one phrase if it has ``least_letters``; ``skipped_items`` lists the others.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    found = docs.select(*{*keep, "text"}).withColumn("leaked_items", F.array().cast("array<long>"))
    for block in range(blocks):
        rows = items.where(_block(blocks) == block).toPandas()
        index = found.sparkSession.sparkContext.broadcast(ItemIndex(rows["item_id"].tolist(), rows["text"].tolist(), least_letters))

        def search(index=index):
            return lambda batch: [[x for _, part in buffers(spaced(texts(batch)), lower=True) for x in index.value.search(part)]]

        found = add_columns(found, found.columns, search, "more array<long>")
        found = found.withColumn("leaked_items", F.array_sort(F.array_union("leaked_items", "more"))).drop("more")
    return found.select(*keep, "leaked_items")


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("item_id"), F.lit(blocks))
