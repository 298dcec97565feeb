"""Line runs and benchmark items against plain searches over small made-up texts."""

import random
import re

from logsplit.llm.decontaminate import find_leaks, skipped_items
from logsplit.llm.line_runs import drop_repeated_lines


def _left(docs):
    """Each text without the lines of runs of 50 words that occur at an earlier place."""
    lines = [(doc, [line for line in text.split("\n") if line.strip()]) for doc, text in sorted(docs)]
    left = {}
    for at, (doc, own) in enumerate(lines):
        gone = set()
        for start in range(len(own)):
            for earlier in range(at + 1):
                other = lines[earlier][1]
                for first in range(len(other) if earlier < at else start):
                    size = 0
                    while start + size < len(own) and first + size < len(other) and own[start + size] == other[first + size]:
                        size += 1
                    if sum(len(line.split()) for line in own[start : start + size]) >= 50:
                        gone.update(range(start, start + size))
        left[doc] = [line for number, line in enumerate(own) if number not in gone]
    return left


def test_line_runs_equal_a_search_from_every_line(spark, prose):
    draw = random.Random(4)
    pool = [prose(at, draw.choice([1, 5, 20, 60])) for at in range(7)]
    docs = [(doc, "\n".join(draw.choice([*pool, ""]) for _ in range(draw.randint(0, 25)))) for doc in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {row["doc_id"]: [line for line in row["text"].split("\n") if line] for row in drop_repeated_lines(frame).collect()}
    assert found == _left(docs) and any(found.values())


def _shingles(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {tuple(words[at : at + 5]) for at in range(len(words) - 4)}


def test_items_of_all_sizes_are_found_where_enough_of_them_is(spark, prose):
    draw = random.Random(6)
    items = [(at, prose(at, size)) for at, size in enumerate([5, 6, 9, 12, 20, 36, 37, 70, 300] * 3)]
    docs = []
    for doc in range(150):
        words = draw.choice(items)[1].split()
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "changed"
        docs.append((doc, f"{prose(1_000 + doc, 50)} {' '.join(words)}. {draw.choice(items)[1]} {prose(-doc, 90)}"))
    want = {
        doc: [item for item, own in items if len(_shingles(own) & _shingles(text)) >= 0.8 * len(_shingles(own)) - 1e-9]
        for doc, text in docs
    }
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert dict(map(tuple, find_leaks(*frames, ["doc_id"]).collect())) == want


def test_items_that_are_too_short_are_listed(spark):
    items = spark.createDataFrame([(1, "yes"), (2, "extraordinarily incomprehensible"), (3, None), (None, "no")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes, an extraordinarily incomprehensible text")], "doc_id long, text string")
    assert sorted(row[0] for row in skipped_items(items).collect()) == [1, 3]
    assert find_leaks(docs, items, ["doc_id"]).head()["leaked_items"] == [2]
    assert find_leaks(docs, items, ["doc_id"], least_letters=3).head()["leaked_items"] == [1, 2]
