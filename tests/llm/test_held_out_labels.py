"""The labels that scores are measured on play no part in training."""

import pytest
from pyspark.sql import functions as F

from logsplit.llm.queries import document_quality, document_toxicity
from logsplit.sources.tables import read_table


@pytest.mark.parametrize("score, label, folds, fold", [(document_quality, "quality", 5, 0), (document_toxicity, "toxic", 4, 2)])
def test_turning_held_out_labels_round_changes_no_score(spark, sf_mid, scratch, score, label, folds, fold):
    read_table(spark, sf_mid, "documents").write.parquet(f"{scratch}/documents.parquet")
    labels = read_table(spark, sf_mid, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    assert labels.where(held_out).count() > 0
    turned = labels.withColumn(label, F.when(held_out, 1 - F.col(label)).otherwise(F.col(label)))
    turned.write.parquet(f"{scratch}/labels.parquet")

    def scores(data_dir):
        rows = score(spark, data_dir).collect()
        assert {row["doc_id"] for row in rows if row["held_out"]} >= {row["doc_id"] for row in labels.where(held_out).collect()}
        return {row["doc_id"]: row["score"] for row in rows}

    before = scores(sf_mid)
    assert len(set(before.values())) > 1 and scores(scratch) == pytest.approx(before, abs=1e-9)
