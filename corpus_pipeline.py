"""Turn raw documents into training data: token ids of clean, distinct, well-mixed texts.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps,
with the columns of ``documents``; the last returns the written token ids' places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsplit.llm import decontaminate, mixing, near_duplicates, token_store, toxicity
from logsplit.llm.queries import tokenizer_json
from logsplit.llm.rows import new_folder, set_aside, written
from logsplit.sources.tables import read_table

#: Documents that score as high are rejected.
TOXIC_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled examples in ``labels`` don't mark as toxic."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    plain, columns = set_aside(docs, ["doc_id", "text"])
    scored = toxicity.score_toxicity(plain, labels, plain.columns)
    return scored.where(F.col("score") < TOXIC_SCORE).select(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    plain, columns = set_aside(docs, ["doc_id", "text"])
    found = decontaminate.find_leaks(plain, read_table(spark, data_dir, "benchmark"), plain.columns)
    return found.where(F.size("leaked_items") == 0).select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and those of rarer sources partly again."""
    return mixing.mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in binary form; returns each document's place and checksum."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(docs, path, tokenizer_json())
    return token_store.read_tokens(spark, path, with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaked),
    ("source mixture", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on what the one before it wrote."""
    folder = new_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
