"""Delete runs of lines that already occurred earlier in the corpus.

A run counts when it holds at least 50 words and the same lines follow each other
somewhere earlier, in a document with a smaller ``doc_id`` or further up in the same
one. All longest such runs are deleted; the earliest copy stays. Lines without words
are skipped when lines are compared, and are never deleted.

The lines of all documents form one sequence of line ids, whose suffixes are ranked by
prefix doubling: suffixes get their rank by their first line, then by the ranks of the two
halves of their first 2, 4, 8 lines and so on. A suffix whose start is unique has no equal
anywhere and leaves at once, so each round only moves what still repeats. Suffixes that
share their first lines have equal ranks and form an interval of the suffix array. The
interval of any other length is that of the two powers of two that cover it.

As every line holds a word, 50 words take 50 lines at most, and doubling ends there. A
longest repeated run is the union of the shortest runs of 50 words inside it that start or
end at one of its lines. In the interval of each such run, all but the earliest are deleted.

A null text has no lines. Rows that share ``doc_id`` and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsplit.llm.arrays import NOT_SPACE, TextBuffer, covered
from logsplit.llm.rows import add_columns, new_folder, texts, written

LEAST_WORDS = 50
KEY = ["id", "node"]
#: What names an interval: the lines that its suffixes share, and the ranks of their halves.
RUN = ["size", "head", "tail"]


def lines_of(batch: list[str | None]) -> list[list[np.ndarray]]:
    """For each text the ids of its lines with words, and how many words each has."""
    ids, words = [], []
    for text in batch:
        buffer = TextBuffer([line.encode("utf-8", "replace") for line in _full_lines(text)])
        _, _, owners = buffer.runs(NOT_SPACE)
        ids.append(buffer.hash.slices(buffer.starts[:-1], buffer.starts[1:] - 1).view(np.int64))
        words.append(buffer.per_text(owners))
    return [ids, words]


def _full_lines(text: str | None) -> list[str]:
    return [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]


def shortest_runs(words: np.ndarray) -> np.ndarray:
    """First line and end of each shortest run with enough words that starts or ends at a line."""
    upto = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(upto, upto[:-1] + LEAST_WORDS)
    forward = np.column_stack([np.arange(len(words)), ends])[ends <= len(words)]
    starts = np.searchsorted(upto, upto[1:] - LEAST_WORDS, "right") - 1
    backward = np.column_stack([starts, np.arange(1, len(words) + 1)])[starts >= 0]
    return np.unique(np.concatenate([forward, backward]).astype(np.int64).reshape(-1, 2), axis=0)


def _ranked(suffixes: DataFrame, by: list[str], path: str) -> DataFrame:
    """The suffixes that are equal in ``by`` to another, with its place in order as their ``rank``."""
    groups = suffixes.groupBy(by).count().where("count > 1").orderBy(by)
    groups = written(groups.select(*by, F.monotonically_increasing_id().alias("place")), f"{path}-order")
    return written(suffixes.join(groups, by).select(*KEY, "at", F.col("place").alias("rank")), path)


def suffix_ranks(lines: DataFrame, path: str) -> list[DataFrame]:
    """For 1, 2, 4, ... lines the rank of every suffix whose first lines occur again, up to ``LEAST_WORDS``."""
    ranks = [_ranked(lines.select(*KEY, F.posexplode("ids").alias("at", "line")), ["line"], f"{path}/1")]
    size = 1
    while 2 * size <= LEAST_WORDS:
        second = F.max("rank").over(Window.partitionBy(KEY).orderBy("at").rangeBetween(size, size))
        halves = ranks[-1].withColumn("second", second).where("second IS NOT NULL")
        size *= 2
        ranks.append(_ranked(halves, ["rank", "second"], f"{path}/{size}"))
    return ranks


def _intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shortest runs of each document that may repeat, with what names their interval."""
    for batch in batches:
        rows = []
        for at, (words, ranks) in enumerate(zip(batch.column("words"), batch.column("ranks"), strict=True)):
            runs = shortest_runs(words.values.to_numpy())
            level, start, rank = (ranks.values.field(name).to_numpy() for name in ("level", "at", "rank"))
            table = np.full((int(level.max()) + 1, len(words)), -1)
            table[level, start] = rank
            size = runs[:, 1] - runs[:, 0]
            power = np.log2(size).astype(np.int64)
            runs, size, power = (own[power < len(table)] for own in (runs, size, power))
            head, tail = table[power, runs[:, 0]], table[power, runs[:, 1] - (1 << power)]
            found = np.column_stack([np.full(len(runs), at), size, head, tail, runs])
            rows.append(found[(head >= 0) & (tail >= 0)])
        of, *columns = np.concatenate([np.zeros((0, 6), np.int64), *rows]).T
        own = [batch.column(name).take(pa.array(of)) for name in KEY]
        yield pa.RecordBatch.from_arrays([*own, *map(pa.array, columns)], [*KEY, *RUN, "first", "last"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_lines`` and ``n_removed`` (lines) for every row."""
    path = new_folder(docs.sparkSession, "line-runs")
    node = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("node")
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), node)
    lines = add_columns(keyed, KEY, lambda: lambda batch: lines_of(texts(batch)), "ids array<long>, words array<long>")
    lines = written(lines.dropDuplicates(KEY), f"{path}/lines")

    levels = [ranks.withColumn("level", F.lit(level)) for level, ranks in enumerate(suffix_ranks(lines, path))]
    ranks = reduce(DataFrame.unionByName, levels).groupBy(KEY)
    ranks = ranks.agg(F.collect_list(F.struct("level", "at", "rank")).alias("ranks"))
    whole = lines.join(ranks, KEY).select(*KEY, "words", "ranks")
    columns = ", ".join(f"{name} long" for name in [*RUN, "first", "last"])
    runs = written(whole.mapInArrow(_intervals, f"id long, node binary, {columns}"), f"{path}/runs")

    place = F.struct(*KEY, "first")
    earliest = runs.groupBy(RUN).agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    earliest = earliest.where("earliest != latest").select(*RUN, "earliest")
    later = runs.join(earliest, RUN).where(place > F.col("earliest"))
    spans = later.groupBy(KEY).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    added = "text string, n_lines long, n_removed long"
    joined = keyed.join(spans, KEY, "left").select("doc_id", "text", "runs")
    return add_columns(joined, ["doc_id"], lambda: _without, added)


def _without(batch: pa.RecordBatch) -> list[list]:
    kept, sizes, removed = [], [], []
    for text, runs in zip(texts(batch), batch.column("runs"), strict=True):
        lines = text.split("\n") if text else []
        full = np.array([at for at, line in enumerate(lines) if line.strip(" \t\n\v\f\r")], np.int64)
        gone = np.zeros(0, np.int64)
        if runs.is_valid:
            first, last = (runs.values.field(name).to_numpy() for name in ("first", "last"))
            gone = full[covered(len(full), first, last)]
        left = np.delete(np.arange(len(lines)), gone)
        kept.append("\n".join([lines[at] for at in left]))
        sizes.append(len(lines))
        removed.append(len(gone))
    return [kept, sizes, removed]
