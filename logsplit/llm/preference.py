"""Score documents for quality with a Bradley-Terry model of preferences.

A labelled good document is preferred to a labelled bad one. The model learns a
weight for each feature of a text such that the better text of a pair gets the
higher sum, by logistic loss on the difference of the two texts' features. Every
labelled document is dealt into a small group and compared with those of the other
label there. The cut between good and bad is the quantile of all labelled documents'
scores that matches the share of bad ones, and scores are scaled so that the cut is ``CUT``.

Features are counts and shares of the text alone. A null text counts as empty and
gets a score like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsplit.llm import repetition
from logsplit.llm.arrays import NOT_SPACE, TextBuffer, buffers, byte_table
from logsplit.llm.rows import add_columns, new_folder, texts, written

CUT = 0.3
#: Labelled documents in a group of comparisons: of the more frequent label, and at least of the other on average.
GROUP_MANY, GROUP_FEW = 32, 16

_UPPER = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = byte_table(b"0123456789")
_CLASSES = (_UPPER, _DIGIT, byte_table(b"!?"), byte_table(b".,;:"), byte_table(b"|"), byte_table(b"#*$%&<>=_~^"))
N_FEATURES = 17


def text_features(batch: list[str | None]) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per text."""
    measured = repetition.measure(batch)
    n_words, chars, _, dup_lines, repeat_words, line_share, run_share = (np.asarray(x, float) for x in measured[:7])
    shares = [_shares(buffer) for _, buffer in buffers(batch)]
    words = np.maximum(n_words, 1)
    own = [
        np.log1p(n_words),
        n_words < 5,
        n_words < 10,
        n_words < 20,
        n_words < 40,
        chars / words / 10,
        np.sqrt(repeat_words / words),
        np.sqrt(line_share),
        np.sqrt(run_share),
        np.minimum(dup_lines, 5) / 5,
    ]
    return np.column_stack([*own, np.concatenate(shares) if shares else np.zeros((0, 7))])


def _shares(buffer: TextBuffer) -> np.ndarray:
    """Characters of each class per word, and the share of words that repeat the one before."""
    starts, ends, owners = buffer.runs(NOT_SPACE)
    words = np.maximum(buffer.per_text(owners), 1)
    shares = [buffer.per_text(buffer.owner(np.flatnonzero(table[buffer.data]))) / words for table in _CLASSES]
    values = buffer.hash.slices(starts, ends)
    same = np.flatnonzero((values[1:] == values[:-1]) & (owners[1:] == owners[:-1]))
    return np.sqrt(np.column_stack([*shares, buffer.per_text(owners[same]) / words]))


def fit_preferences(labelled: DataFrame, folder: str) -> tuple[np.ndarray, float]:
    """Weights of the features, and the score that cuts good from bad, from all rows of ``label, drawn, features``.

    Both are rounded, so that they don't depend on the order in which Spark adds up.
    """
    counts = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    weights = np.zeros(N_FEATURES)
    if len(counts) < 2:
        return weights, 0.0 if 1 in counts else 1.0
    groups = written(comparison_groups(labelled, counts[1], counts[0]), f"{folder}/groups")
    for _ in range(25):  # Newton steps on the logistic loss with a small penalty
        parts = groups.mapInArrow(_loss_sums(weights), "sums array<double>").collect()
        sums = np.sum([row["sums"] for row in parts], axis=0)
        slope = sums[1 : N_FEATURES + 1] / sums[0] - 1e-3 * weights
        curve = sums[N_FEATURES + 1 :].reshape(N_FEATURES, -1) / sums[0] + 1e-3 * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    weights = weights.round(6)
    return weights, _quantile(labelled.select(_above(weights, 0.0).alias("score")), counts[0] / sum(counts.values()))


def comparison_groups(labelled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Deal all labelled documents into small groups: the features of the good and the bad ones of each.

    Each good document of a group is compared with each bad one. A document of the rarer
    label is in several groups if there would be groups without one.
    """
    n_groups = -(-max(n_good, n_bad) // GROUP_MANY)
    copies = min(n_groups, max(1, -(-GROUP_FEW * n_groups // min(n_good, n_bad))))
    rare = F.col("label") == (1 if n_good < n_bad else 0)
    places = F.sequence(F.lit(0), F.when(rare, copies - 1).otherwise(0))
    dealt = labelled.select("label", "features", "drawn", F.explode(places).alias("copy"))
    dealt = dealt.withColumn("group", F.pmod(F.pmod("drawn", F.lit(n_groups)) + F.col("copy"), F.lit(n_groups)))
    good, bad = (F.collect_list(F.when(F.col("label") == label, F.col("features"))) for label in (1, 0))
    return dealt.groupBy("group").agg(good.alias("good"), bad.alias("bad")).select("good", "bad")


def _loss_sums(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task the number of pairs, and the sums of the loss's slope and curvature over them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, slope, curve = 0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
        for batch in batches:
            for good, bad in zip(_matrices(batch.column("good")), _matrices(batch.column("bad")), strict=True):
                pairs = (good[:, None] - bad[None]).reshape(-1, N_FEATURES)
                lost = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
                count += len(pairs)
                slope += pairs.T @ lost
                curve += (pairs * (lost * (1 - lost))[:, None]).T @ pairs
        sums = [float(count), *slope.tolist(), *curve.ravel().tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(pa.float64()))], ["sums"])

    return run


def _matrices(groups: pa.ListArray) -> list[np.ndarray]:
    """The features of each group, one row per document."""
    ends = np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False))
    rows = groups.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
    return np.split(rows, ends[:-1])


def _quantile(scores: DataFrame, share: float) -> float:
    """The score that this share of all rows lies below, rounded down to eight decimals."""
    below, found = share * scores.count(), 0
    for digits in (2, 5, 8):  # coarse scores first, so that few counts leave Spark
        coarse = F.floor(F.col("score") * 10**digits)
        for found, count in sorted(map(tuple, scores.groupBy(coarse).count().collect())):
            if count > below:
                break
            below -= count
        scores = scores.where(coarse == found)
    return found / 10**digits


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row; ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad)."""

    def start():
        return lambda batch: [list(text_features(texts(batch)))]

    folder = new_folder(docs.sparkSession, "quality")
    rows = add_columns(docs.select("doc_id", "text"), ["doc_id"], start, "features array<double>")
    rows = written(rows, f"{folder}/features")
    known = labels.where(F.col("label").isin(0, 1)).dropDuplicates(["doc_id"]).select("doc_id", "label")
    labelled = rows.join(known, "doc_id").select("label", F.xxhash64("doc_id").alias("drawn"), "features")
    weights, cut = fit_preferences(written(labelled, f"{folder}/labelled"), folder)
    return rows.select("doc_id", (1 / (1 + F.exp(-_above(weights, cut)) * (1 - CUT) / CUT)).alias("score"))


def _above(weights: np.ndarray, cut: float) -> Column:
    """How far the weighted sum of the features lies above the cut."""
    products = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, weight: x * weight)
    return F.aggregate(products, F.lit(-cut), lambda total, x: total + x)
