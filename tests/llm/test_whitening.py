import numpy as np
import pytest

from logsplit.llm.whitening import whiten

SCHEMA = "id long, vector array<double>, number string, block string"


def _expected(vectors):
    """Component values up to their sign, and shares of the variance, of distinct vectors."""
    distinct = np.unique(vectors, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    order = np.argsort(-variances)
    return np.abs((vectors - distinct.mean(axis=0)) @ axes[:, order] / np.sqrt(variances[order])), variances[order] / variances.sum()


@pytest.mark.parametrize("offset", [0, 1_000_000])
def test_components_equal_those_of_a_local_decomposition(spark, offset, monkeypatch):
    monkeypatch.setattr("logsplit.llm.whitening.BLOCK_VALUES", 100)  # many blocks
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(700, 5)) * [9, 5, 3, 2, 1] + offset).round(3)
    vectors[:300] = vectors[0]  # copies count once in the fit
    rows = [(at, vector.tolist(), "x", None) for at, vector in enumerate(vectors)]
    whitened, fit = whiten(spark.createDataFrame(rows, SCHEMA), "vector", ["id", "number", "block"], 3)
    found = {row["id"]: row["whitened"] for row in whitened.collect()}
    values, explained = _expected(vectors)
    assert np.allclose(np.abs([found[at] for at in range(700)]), values[:, :3], atol=1e-6)
    assert fit.count == 401 and np.allclose(fit.explained, explained[:3]) and fit.identity_error < 1e-6


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [2.0, 1.0], [5.0, 5.0]]
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")], [1.0, 2.0, 3.0]]
    frame = spark.createDataFrame([(at, vector, None, None) for at, vector in enumerate(good + bad)], SCHEMA)
    whitened, fit = whiten(frame, "vector", ["id"])
    rows = dict(whitened.collect())
    assert sorted(rows) == [0, 1, 2, 3] and rows[1] == rows[2] and len(rows[0]) == 2 and fit.count == 3


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None), (1, [1.0, 2.0], None, None)], SCHEMA)
    whitened, fit = whiten(same, "vector", ["id"])
    assert [tuple(row) for row in whitened.collect()] == [(1, []), (1, [])] and fit.count == 1
    whitened, fit = whiten(same.limit(0), "vector", ["id"])
    assert whitened.collect() == [] and fit is None
