"""Remove every passage of at least 400 bytes that occurs more than once.

A byte goes when it lies in a 400-byte string that also starts somewhere else, in
another document or the same one; every copy goes, the first included. Texts are
UTF-8 bytes, matches never cross documents, and strings are judged on the input.

A suffix array over all bytes would sort one row per byte. Here consecutive
400-byte windows whose smallest 32-byte gram is the same form a run, which is
about one run per 100 bytes, and equal windows always lie in runs led by the same
gram. The suffixes that start at runs are sorted by two leading tokens, the gram
and then the fingerprint of the whole run:

1. Spark samples splitters and range-partitions the suffixes by their tokens, so
   a very frequent passage is spread over several buckets. Each bucket is sorted
   and neighbours are compared; buckets' first and last rows are compared across
   boundaries afterwards.
2. Equal neighbours repeat as a whole. Neighbours that share only the gram
   differ somewhere, mostly at the edge of a repeated passage: their bytes are
   fetched, dealt out in the same order, and compared window by window. Windows that
   another task may repeat are led by a slightly shorter string inside them, and only
   those whose leading string occurs again are compared across tasks.
3. The repeated windows of each document are joined to its text and cut out.

A null text counts as empty. Rows are told apart by ``doc_id`` and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsplit.llm.arrays import RunningHash, covered, repeated
from logsplit.llm.rows import add_columns, new_folder, written

WINDOW = 400
GRAM = 32
#: The gram lies in the first half of its window.
REACH = 200
#: Windows left open are led by the smallest of so many strings inside them, each as long as fits.
INNER = 20
KEY = ["id", "crc"]


def window_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows led by one gram: gram, fingerprint, first and last window, and whether it repeats inside."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 5
    hashes = RunningHash(data)
    grams = hashes.windows(GRAM)[: count + REACH - 1]
    lead = _sliding(np.minimum, grams, REACH, np.uint64(2**64 - 1))
    first = np.flatnonzero(np.concatenate([[True], lead[1:] != lead[:-1]]))
    last = np.concatenate([first[1:], [count]]) - 1
    # Only a gram that occurs at two places can lead two equal windows of one run.
    around = np.pad(lead, REACH - 1)
    places = np.flatnonzero(_sliding(np.maximum, around, REACH, np.uint64(0)) == grams)
    order = np.lexsort((places, grams[places]))
    places, values = places[order], grams[places[order]]
    names = np.unique(values)
    keys = np.searchsorted(names, values) * len(data) + places
    own = np.searchsorted(names, lead[first]) * len(data)
    inside = np.searchsorted(keys, own + last + REACH) - np.searchsorted(keys, own + first)
    return lead[first].view(np.int64), hashes.slices(first, last + WINDOW).view(np.int64), first, last, inside > 1


def _sliding(extreme: np.ufunc, values: np.ndarray, size: int, filler: np.uint64) -> np.ndarray:
    """Least or greatest of every ``size`` neighbours, from running extremes within blocks."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, filler)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(behind[:count], ahead[size - 1 : size - 1 + count])


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, kept binary, n_bytes long, removed array<struct<start, end>>`` for every row."""
    path = new_folder(docs.sparkSession, "repeated-passages")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    keyed = keyed.withColumns({"id": F.coalesce("doc_id", F.lit(-(2**63))), "crc": F.hash("data")})

    rows = _compared(_suffixes(keyed), path)
    whole = rows.where("whole").select(*KEY, "first", "last")
    pieces = _pieces(keyed, rows.where("mixed OR within"))
    windows = written(_compare_windows(pieces), f"{path}/windows")
    found = whole.unionByName(windows.where("inner IS NULL").select(*KEY, "first", "last"))
    found = found.unionByName(_across_tasks(windows.where("inner IS NOT NULL")))
    spans = found.groupBy(KEY).agg(F.collect_set(F.struct("first", "last")).alias("windows"))
    joined = keyed.join(spans, KEY, "left")
    return add_columns(
        joined, ["doc_id"], lambda: _cut, "kept binary, n_bytes long, removed array<struct<start:long,end:long>>"
    )


def _suffixes(keyed: DataFrame) -> DataFrame:
    """One row per run of windows."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [window_runs(np.frombuffer(text.as_py(), np.uint8)) for text in batch.column("data")]
            of = np.repeat(np.arange(len(runs)), [len(run[0]) for run in runs])
            gram, run, first, last, within = (np.concatenate(column) for column in zip(*runs, strict=True))
            own = [batch.column(name).take(pa.array(of)) for name in KEY]
            values = [gram, run, *own, first.astype(np.int32), last.astype(np.int32), within.astype(bool)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], NAMES)

    NAMES = ["gram", "run", *KEY, "first", "last", "within"]
    return keyed.select(*KEY, "data").mapInArrow(
        suffixes, "gram long, run long, id long, crc int, first int, last int, within boolean"
    )


def _flags(gram, run, gram_after, run_after):
    """For a row and the next: equal as a whole, and equal in the gram alone."""
    return (gram == gram_after) & (run == run_after), (gram == gram_after) & (run != run_after)


def _compared(suffixes: DataFrame, path: str) -> DataFrame:
    """Suffixes that repeat as a whole (``whole``) or share only their gram with a neighbour (``mixed``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opening = None, True
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if len(held) > 2:
                yield marked(held, opening, False)
                held, opening = held.slice(len(held) - 2), False
        if held is not None:
            yield marked(held, opening, True)

    def marked(rows: pa.Table, opening: bool, closing: bool) -> pa.RecordBatch:
        # Unless the bucket opens or closes here, the outer rows only serve as neighbours.
        gram, run = (rows.column(name).to_numpy() for name in ("gram", "run"))
        flags = [np.concatenate([[False], x, [False]]) for x in _flags(gram[:-1], run[:-1], gram[1:], run[1:])]
        whole, mixed = (x[1:] | x[:-1] for x in flags)
        edge = np.zeros(len(rows), bool)
        edge[0], edge[-1] = opening, closing or edge[-1]
        keep = whole | mixed | edge | rows.column("within").to_numpy()
        keep[0] &= opening
        keep[-1] &= closing
        rows = rows.append_column("whole", pa.array(whole)).append_column("mixed", pa.array(mixed))
        rows = rows.append_column("edge", pa.array(edge)).filter(pa.array(keep))
        return rows.combine_chunks().to_batches()[0] if len(rows) else pa.RecordBatch.from_pylist([], rows.schema)

    order = ["gram", "run", "id", "first"]
    buckets = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = suffixes.schema.add("whole", "boolean").add("mixed", "boolean").add("edge", "boolean")
    rows = written(buckets.mapInArrow(compare, schema), f"{path}/suffixes")

    # Two rows per bucket at most. All rows between two equal ones are equal, so any two edges may be compared.
    line = Window.orderBy(*order)
    after = [F.lead(name).over(line) for name in ("gram", "run")]
    edges = rows.where("edge").withColumns(dict(zip(("w", "m"), _flags(F.col("gram"), F.col("run"), *after))))
    before = {x: F.coalesce(F.lag(x).over(line), F.lit(False)) | F.coalesce(x, F.lit(False)) for x in ("w", "m")}
    edges = edges.withColumns(before).withColumns({"whole": F.expr("whole OR w"), "mixed": F.expr("mixed OR m")})
    return rows.where("NOT edge").unionByName(edges.drop("w", "m"))


def _pieces(keyed: DataFrame, rows: DataFrame) -> DataFrame:
    """The bytes under some runs: ``gram, id, crc, first, piece``."""
    wanted = rows.groupBy(KEY).agg(F.collect_set(F.struct("gram", "first", "last")).alias("runs"))
    found = keyed.join(wanted, KEY).select(*KEY, "data", F.explode("runs").alias("run"))
    piece = F.substring("data", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + WINDOW)
    return found.select("run.gram", *KEY, "run.first", piece.alias("piece"))


def _compare_windows(pieces: DataFrame) -> DataFrame:
    """Repeated windows as ranges, and ranges led by one ``inner`` string whose ``values`` other batches may repeat."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [RunningHash(np.frombuffer(x.as_py(), np.uint8)) for x in batch.column("piece")]
            values = [x.windows(WINDOW) for x in hashes]
            sizes = np.array([len(x) for x in values])
            values = np.concatenate(values)
            of = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            twice = repeated(values)
            starts = np.flatnonzero(twice & ~(np.concatenate([[False], twice[:-1]]) & (at > 0)))
            ends = np.flatnonzero(twice & ~(np.concatenate([twice[1:], [False]]) & (np.append(at[1:], 0) > 0)))
            # Pieces under one gram may go on in another batch or bucket; one of each value stands for the others.
            gram = batch.column("gram").to_numpy()
            outer = (gram == gram[0]) | (gram == gram[-1])
            open_ = np.flatnonzero(outer[of])
            inner = np.concatenate([inner_strings(hashes[piece]) for piece in np.flatnonzero(outer)])
            chosen = np.sort(np.unique(values[open_], return_index=True)[1])
            open_, inner = open_[chosen], inner[chosen]
            apart = (np.diff(open_) > 1) | (np.diff(of[open_]) > 0) | (inner[1:] != inner[:-1])
            begin = np.flatnonzero(np.append(True, apart))
            end = np.append(begin[1:], len(open_))
            rows = np.concatenate([of[starts], of[open_[begin]]])
            first = batch.column("first").to_numpy()[rows]
            low = np.concatenate([at[starts], at[open_[begin]]]) + first
            high = np.concatenate([at[ends], at[open_[end - 1]]]) + first
            mask = np.arange(len(rows)) < len(starts)
            lead = np.concatenate([np.zeros(len(starts), np.int64), inner[begin].view(np.int64)])
            edges = np.concatenate([np.zeros(len(starts), np.int32), begin, end[-1:]]).astype(np.int32)
            held = pa.ListArray.from_arrays(pa.array(edges), pa.array(values[open_].view(np.int64)))
            own = [batch.column(name).take(pa.array(rows)) for name in KEY]
            span = [pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))]
            columns = [*own, *span, pa.array(lead, mask=mask), held]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "first", "last", "inner", "values"])

    ordered = pieces.repartitionByRange("gram", "id", "first").sortWithinPartitions("gram")
    return ordered.mapInArrow(compare, "id long, crc int, first int, last int, inner long, values array<long>")


def inner_strings(hashes: RunningHash) -> np.ndarray:
    """For each window the smallest fingerprint of the strings in it that are ``INNER - 1`` bytes shorter."""
    return _sliding(np.minimum, hashes.windows(WINDOW - INNER + 1), INNER, np.uint64(2**64 - 1))


def _across_tasks(ranges: DataFrame) -> DataFrame:
    """The windows whose value occurs in several ranges: ``id, crc, first, last``."""
    led = ranges.groupBy("inner").agg(F.count("*").alias("n")).where("n > 1").select("inner")
    single = ranges.join(led, "inner").select(*KEY, "first", F.posexplode("values").alias("at", "value"))
    again = single.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    place = (F.col("first") + F.col("at")).alias("first")
    return single.join(again, "value").select(*KEY, place, place.alias("last"))


def _cut(batch: pa.RecordBatch) -> list[list]:
    kept, sizes, removed = [], [], []
    for text, windows in zip(batch.column("data"), batch.column("windows"), strict=True):
        data = np.frombuffer(text.as_py(), np.uint8)
        inside = np.zeros(len(data), bool)
        if windows.is_valid:
            first, last = (windows.values.field(name).to_numpy() for name in ("first", "last"))
            inside = covered(len(data), first, last + WINDOW)
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
        kept.append(data[~inside].tobytes())
        sizes.append(len(data))
        removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
    return [kept, sizes, removed]


def removed_bytes() -> Column:
    """Sum of the lengths of ``removed``."""
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
