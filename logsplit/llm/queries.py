"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and works on every row and whole text
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsplit.llm import (
    decontaminate,
    line_runs,
    mixing,
    near_duplicates,
    personal_data,
    preference,
    repeated_passages,
    repetition,
    token_counts,
    token_store,
    toxicity,
)
from logsplit.llm.rows import new_folder
from logsplit.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Longest document, in tokens, that fits a training sequence.
MAX_TOKENS = 1024


def tokenizer_json() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back, and give each one's place and checksum."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_json())
    return token_store.read_tokens(spark, path, with_ids=False)


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure repeated word runs and lines in each document, and decide which documents stay."""
    return repetition.measure_repetition(read_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the benchmark items that it holds."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.find_leaks(docs, items, ["doc_id"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left without it."""
    cut = repeated_passages.cut_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        repeated_passages.removed_bytes().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mixture uses each document, by its source's weight."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.with_copies(docs).select("doc_id", "source", "mix_weight", "mix_copies")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def _held_out(folds: int, fold: int) -> Column:
    """Documents whose labels are kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _predicted() -> Column:
    return (F.col("score") >= 0.3).cast("int").alias("predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _held_out(5, 0)
    labels = labels.where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return preference.score_quality(docs, labels).select("doc_id", held_out.alias("held_out"), "score", _predicted())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _held_out(4, 2)
    labels = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, labels, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", _predicted())


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and the digest of what is left."""
    left = line_runs.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and tokens each document has, and whether it is too long for one training sequence."""
    counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json(), ["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
