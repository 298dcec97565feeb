import random

from logsplit.llm.periodic_runs import find_periodic_runs, find_runs


def _all_runs(words):
    """Every lag over the whole text, smallest first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def _made(draw):
    """Words of small alphabets, partly periodic, so that runs touch and overlap."""
    words, letters = [], draw.choice(["a", "ab", "abc", "abcdefgh"])
    for _ in range(draw.randint(0, 6)):
        part = [draw.choice(letters).encode() for _ in range(draw.randint(1, 8))]
        words += part * draw.choice([1, 1, 3, 4, 5, 9]) + part[: draw.randint(0, len(part))]
    return words


def test_runs_equal_those_found_at_every_lag():
    draw = random.Random(5)
    texts = [_made(draw) for _ in range(3_000)]
    assert find_runs(texts) == [_all_runs(words) for words in texts]


def test_long_periods_are_found():
    part = [str(at % 700).encode() for at in range(1_000)]
    assert find_runs([[b"x", *part * 4, *part[:10], b"y"]]) == [[(1, 4_010, 1_000)]]
    assert find_runs([part * 3]) == [[]]


def test_odd_rows(odd_docs, no_docs):
    rows = {(row["doc_id"], row["text"]): row for row in find_periodic_runs(odd_docs, ["doc_id", "text", "node"]).collect()}
    assert len(rows) == odd_docs.distinct().count()
    assert [tuple(run) for run in rows[6, "The " * 30_000]["runs"]] == [(0, 30_000, 1)]
    assert rows[6, "The " * 30_000]["collapsed"] == "The"
    for text in (None, ""):
        row = next(row for (_, own), row in rows.items() if own == text)
        assert (row["n_words"], row["runs"], row["collapsed"]) == (0, [], "")
    # Only ASCII white space separates words.
    assert next(row for (_, own), row in rows.items() if own and "€" in own)["n_words"] == 7
    assert find_periodic_runs(no_docs, ["doc_id"]).collect() == []
