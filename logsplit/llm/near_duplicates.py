"""Group documents that are near copies of each other.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; classes are the connected components of the links.
Words are split at white space. A text of one to four words is a single shingle;
exact copies, also of empty texts, always share a class.

1. ProbMinHash gives each document 80 registers. Every distinct shingle arrives
   again and again, at exponential intervals, each time at a random register; a
   register keeps its earliest arrival. A shingle stops once its next arrival is
   later than all registers. How often a text repeats a shingle plays no part, so
   two texts agree on a register as often as their sets are similar.
2. Documents that agree on all four registers of one of 20 bands share a bucket,
   which a pair at the least similarity misses three times in 100,000.
3. Within a bucket, members are compared with a centre, not with each other.
   Buckets whose members aren't all connected go on to the next round with new
   centres, as long as rounds link many of the pairs that they compare.
4. An exact join finds every link that is left between members of the buckets
   that still hold several classes. It puts each set's rarest shingles first: the
   place of the first shingle that two sets share limits how many they can share.

Identical texts are one node throughout, named by the digest of the text.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.llm.arrays import NOT_SPACE, RunningHash, TextBuffer, buffers, mix, ngrams
from logsplit.llm.rows import add_columns, new_folder, texts, written
from logsplit.operators.components import connected

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
#: Rounds go on while they link more than one in so many pairs.
PAIRS_PER_LINK = 50
#: Shingles are counted by so many of their hashes; the counts only set an order.
SLOTS = 1 << 20


def shingles_of(buffer: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Shingle fingerprints of all documents and the document of each, in order of document."""
    starts, ends, owners = buffer.runs(NOT_SPACE)
    words = buffer.hash.slices(starts, ends)
    values, at = ngrams(words, owners, SHINGLE_WORDS)
    n_words = buffer.per_text(owners)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    first = np.searchsorted(owners, short)
    whole = RunningHash(words).slices(first, first + n_words[short])
    values, owners = np.concatenate([values, whole]), np.concatenate([owners[at], short])
    order = np.argsort(owners, kind="stable")
    return values[order], owners[order]


def signatures(buffer: TextBuffer) -> np.ndarray:
    """A row of registers for each document: the shingle that arrived first at each, 0 where there is none."""
    values, owners = shingles_of(buffer)
    salted = values ^ mix(owners.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(salted, return_index=True)
    values, owners = values[first], owners[first]
    earliest = np.full(buffer.count * REGISTERS, np.inf)
    winner = np.zeros(buffer.count * REGISTERS, np.uint64)
    times = np.zeros(len(values))
    for arrival in count(1):
        if not len(values):
            return winner.reshape(-1, REGISTERS)
        bits = mix(values + np.uint64(arrival * 0xD1B54A32D192ED03 % 2**64))
        times = times - np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        at = owners * REGISTERS + (mix(bits) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, at, times)
        won = times == earliest[at]
        winner[at[won]] = values[won]
        going = times < earliest.reshape(-1, REGISTERS).max(axis=1)[owners]
        values, owners, times = values[going], owners[going], times[going]


def band_keys(buffer: TextBuffer) -> list[np.ndarray]:
    """For each document one key per band; none for a text without words."""
    rows = signatures(buffer)
    parts = mix(rows + np.arange(REGISTERS, dtype=np.uint64)).reshape(-1, BANDS, ROWS)
    keys = np.zeros(parts.shape[:2], np.uint64)
    for row in range(ROWS):
        keys = mix(keys + parts[..., row])
    keys = keys.view(np.int64)
    return [key if row.any() else key[:0] for key, row in zip(keys, rows, strict=True)]


def _digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, class_size`` for every row; ``class_id`` is the least ``doc_id`` of its class."""
    rows = _classified(docs)
    classes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, that with the least ``doc_id``, with all columns."""
    rows = _classified(docs)
    chosen = rows.groupBy("class").agg(F.min(F.struct("doc_id", "node")).alias("chosen")).select("chosen.*")
    keyed = docs.withColumn("__node", _digest()).join(
        chosen.select(F.col("doc_id").alias("__id"), F.col("node").alias("__node")), "__node"
    )
    return keyed.where(F.col("doc_id").eqNullSafe(F.col("__id"))).dropDuplicates(["__node"]).select(*docs.columns)


def _classified(docs: DataFrame) -> DataFrame:
    """``doc_id, node, class`` for every row."""
    path = new_folder(docs.sparkSession, "near-duplicates")

    def sketch():
        return lambda batch: [[key for _, part in buffers(texts(batch)) for key in band_keys(part)]]

    plain = docs.select(F.col("doc_id").cast("long"), _digest(), "text")
    sketches = written(add_columns(plain, ["doc_id", "node"], sketch, "bands array<long>"), f"{path}/sketches")
    bands = sketches.groupBy("node").agg(F.first("bands").alias("bands"))
    bands = bands.select("node", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bands = written(bands.join(crowded, "band"), f"{path}/bands")

    shingles = _shingle_sets(plain, bands.select("node").distinct())
    shingles = written(shingles, f"{path}/shingles")
    labels = _components(bands, shingles, path)
    rows = sketches.select("doc_id", "node").join(labels, "node", "left")
    return rows.select("doc_id", "node", F.coalesce("class", "node").alias("class"))


def _shingle_sets(plain: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` of the given nodes, one row each."""

    def sets():
        def of(batch):
            out = []
            for _, buffer in buffers(texts(batch)):
                values, owners = shingles_of(buffer)
                edges = np.searchsorted(owners, np.arange(buffer.count + 1))
                short = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
                out += [np.unique(short[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            return [out]

        return of

    needed = plain.select("node", "text").join(nodes, "node", "left_semi").dropDuplicates(["node"])
    return add_columns(needed, ["node"], sets, "shingles array<int>")


def _components(bands: DataFrame, shingles: DataFrame, path: str) -> DataFrame:
    """``node, class`` of all nodes that share a bucket with another."""
    members = bands.withColumn("class", F.col("node"))
    nodes = shingles.select("node", F.col("node").alias("class"))
    for turn in count():
        pairs = written(_pairs(members, turn), f"{path}/pairs-{turn}")
        found = written(_similar(pairs, shingles), f"{path}/links-{turn}")
        merged = connected(found, f"{path}/merged-{turn}").toDF("class", "merged")
        members, nodes = _renamed(members, merged), _renamed(nodes, merged)
        # Only buckets that still hold several classes go on.
        mixed = members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
        members = members.join(mixed.where("low != high").select("band"), "band", "left_semi")
        members = written(members, f"{path}/members-{turn}")
        if found.count() * PAIRS_PER_LINK <= pairs.count():
            break
    apart = shingles.join(members.select("node", "class").distinct(), "node")
    pairs = written(_close_pairs(apart, _shingle_counts(shingles), path), f"{path}/pairs-left")
    found = written(_similar(pairs, shingles), f"{path}/links-left")
    return _renamed(nodes, connected(found, f"{path}/merged-left").toDF("class", "merged"))


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows with each merged class under its new name."""
    named = rows.join(merged, "class", "left").withColumn("class", F.coalesce("merged", "class"))
    return named.select(*rows.columns)


def _pairs(members: DataFrame, turn: int) -> DataFrame:
    """``a, b, class_a, class_b``: which members to compare in this round.

    The largest class of a bucket is its core. Every member outside it meets one
    member of the core and one of the other classes, so the pairs are at most
    twice the members that are still apart, however large the core is. The first
    round takes the same centre in all buckets of a group; later ones draw anew
    in every bucket, as a copy at the edge of a group is linked to some members only.
    """
    order = F.xxhash64("node") if turn == 0 else F.xxhash64(F.lit(turn), "band", "node")
    drawn = F.min(F.struct(order.alias("order"), "node")).alias("drawn")
    groups = members.groupBy("band", "class").agg(F.count("*").alias("n"), drawn)
    member = F.struct("n", "drawn.order", "drawn.node", "class")
    core = groups.groupBy("band").agg(F.max(member).alias("core"), F.min(member).alias("other"))
    apart = members.join(core.where("core.class != other.class"), "band").where("class != core.class")
    centres = F.array("core") if turn == 0 else F.array("core", "other")
    pairs = apart.select("node", "class", F.explode(centres).alias("centre")).where("class != centre.class")
    return pairs.select(
        F.col("node").alias("a"), F.col("centre.node").alias("b"), F.col("class").alias("class_a"), "centre.class"
    ).toDF("a", "b", "class_a", "class_b").distinct()


def _enough(shared: Column, left: Column, right: Column) -> Column:
    """Whether sets of two sizes with so many shared shingles are similar enough."""
    return shared >= SIMILARITY * (left + right - shared)


def _shingle_counts(shingles: DataFrame) -> np.ndarray:
    """In how many sets the shingles of each slot are."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("shingles").flatten().to_numpy() & (SLOTS - 1), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    sums = shingles.select("shingles").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    sums = sums.toArrow()  # at most one row per slot
    counts = np.zeros(SLOTS, np.int64)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return counts


def _close_pairs(sets: DataFrame, counts: np.ndarray, path: str) -> DataFrame:
    """``a, b, class_a, class_b``: all pairs of different classes that can be similar enough.

    All sets list their shingles in one order, the rarest first. If the first one
    that two sets share is at some place in each, they share no more than what
    follows it in either. Similar sets so meet at a shingle near the start of both,
    and for the smaller set, within the first ninth.
    """
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def order():
        def starts(batch):
            values = batch.column("shingles").flatten().to_numpy()
            sizes = batch.column("shingles").value_lengths().to_numpy().astype(np.int64)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            values = values[np.lexsort((values, shared.value[values & (SLOTS - 1)], owners))]
            left = np.cumsum(sizes)[owners] - np.arange(len(values))
            near = left >= SIMILARITY * sizes[owners]
            edges = np.cumsum(np.bincount(owners[near], minlength=len(sizes)))
            return [sizes, np.split(values[near], edges[:-1]) if len(sizes) else []]

        return starts

    ordered = written(add_columns(sets, ["node", "class"], order, "size long, rarest array<int>"), f"{path}/rarest")
    places = ordered.select("node", "class", "size", F.posexplode("rarest").alias("at", "shingle"))
    places = places.select("shingle", "node", "class", "size", (F.col("size") - F.col("at")).alias("rest"))
    # Members of a shingle's largest class needn't meet each other, however many they are.
    held = places.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
    held = held.agg(F.max_by("class", F.struct("n", "class")).alias("core"), F.count("*").alias("classes"))
    places = places.join(held.where("classes > 1").select("shingle", "core"), "shingle")
    places = places.withColumn("outside", F.col("class") != F.col("core")).drop("core")
    one, other = places.where("outside").alias("one"), places.alias("other")
    smaller = F.struct("one.size", "one.node") < F.struct("other.size", "other.node")
    early = F.when(smaller, _enough(F.col("one.rest"), F.col("one.size"), F.col("one.size")))
    early = early.otherwise(_enough(F.col("other.rest"), F.col("other.size"), F.col("other.size")))
    close = _enough(F.least("one.rest", "other.rest"), F.col("one.size"), F.col("other.size"))
    apart = (F.col("one.class") != F.col("other.class")) & (smaller | ~F.col("other.outside"))
    pairs = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & apart & early & close)
    return pairs.select("one.node", "other.node", "one.class", "other.class").toDF("a", "b", "class_a", "class_b").distinct()


def _similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The classes of those pairs whose shingle sets are similar enough."""
    left = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("left", "right")))
    similar = _enough(F.col("shared"), F.size("left"), F.size("right"))
    return both.where(similar).select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct()
