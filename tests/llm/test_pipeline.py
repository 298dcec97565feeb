import posixpath
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsplit.llm.rows import new_folder

#: Names that the operators behind the stages use themselves.
CLASHING = ["score", "more", "leaked_items", "epochs", "until", "mix_weight", "mix_copies", "mix_source", "node", "class", "label"]
FILTERS = corpus_pipeline.STAGES[:-1]


@pytest.fixture(scope="module")
def tables(spark, prose):
    """Labels and benchmark items of a folder: documents that say "idiot" are toxic."""
    folder = new_folder(spark, "test-pipeline")
    labels = [(at, int(at < 150)) for at in range(100, 300)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(posixpath.join(folder, "labels.parquet"))
    items = [(1, prose(900, 30)), (2, None), (None, "no id")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(posixpath.join(folder, "benchmark.parquet"))
    return folder


@pytest.fixture(scope="module")
def docs(spark, odd_docs, prose):
    """Odd rows, labelled ones, near copies and a leaked item, with columns of clashing names."""
    # Made up for the test: an insult marks the toxic texts.
    toxic = [(at, prose(at, 40) + " you idiot " + prose(-at, 40), "a") for at in range(100, 150)]
    clean = [(at, prose(at, 80), "a") for at in range(150, 300)]
    copies = [(at, prose(500, 300) + f" {at}", "b") for at in range(500, 520)]
    leaked = [(900, prose(901, 50) + " " + prose(900, 30) + " " + prose(902, 50), "b")]
    more = spark.createDataFrame([*toxic, *clean, *copies, *leaked], "doc_id long, text string, source string")
    rows = odd_docs.select("doc_id", "text", "source").unionByName(more)
    return rows.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in CLASHING])


def _ids(frame):
    return Counter(row["doc_id"] for row in frame.select("doc_id").collect())


@pytest.mark.parametrize(("name", "stage"), FILTERS)
def test_stages_keep_whole_rows_whatever_their_columns_are_called(spark, tables, docs, name, stage):
    left = stage(spark, docs, tables)
    assert left.columns == docs.columns
    rows = left.collect()
    assert rows and set(rows) <= set(docs.collect())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, tables, docs, name, stage):
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_each_stage_drops_what_it_is_for_and_nothing_else(spark, tables, docs):
    before = _ids(docs)
    assert before - _ids(corpus_pipeline.drop_toxic(spark, docs, tables)) == Counter(range(100, 150))
    assert before - _ids(corpus_pipeline.drop_leaked(spark, docs, tables)) == Counter([900])
    # The two texts 1 and 2 are copies of each other, and so are the two rows without a text.
    gone = before - _ids(corpus_pipeline.drop_near_copies(spark, docs, tables))
    assert gone == Counter([2, 2, 4, *range(501, 520)])
    assert before - _ids(corpus_pipeline.mix_sources(spark, docs, tables)) == Counter()
