"""Operators that compare documents with each other or with a benchmark."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsplit.llm.decontaminate import find_leaks
from logsplit.llm.line_runs import drop_repeated_lines
from logsplit.llm.mixing import mix_sources, source_weights, with_copies
from logsplit.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from logsplit.llm.repeated_passages import WINDOW, _compare_windows, cut_repeated_passages


def _without_repeated_windows(texts):
    """What is left of each text, from a count of all windows."""
    windows = Counter(text[at : at + WINDOW] for _, text in texts for at in range(len(text) - WINDOW + 1))
    expected = Counter()
    for doc, text in texts:
        gone = set()
        for at in range(len(text) - WINDOW + 1):
            if windows[text[at : at + WINDOW]] > 1:
                gone.update(range(at if at - 1 not in gone else at + WINDOW - 1, at + WINDOW))
        expected[doc, bytes(byte for at, byte in enumerate(text) if at not in gone)] += 1
    return expected


def test_repeated_passages_match_a_count_of_all_windows(odd_docs, no_docs, texts_of):
    expected = _without_repeated_windows([(doc, text.encode()) for doc, text in texts_of(odd_docs)])
    rows = cut_repeated_passages(odd_docs).collect()
    assert Counter((row["doc_id"], bytes(row["kept"])) for row in rows) == expected
    assert cut_repeated_passages(no_docs).collect() == []


@pytest.fixture
def near_copies(spark, prose):
    """Texts that differ from each other in two words, read a few at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    words = prose(1, 300).split()
    texts = []
    for at in range(40):
        text = list(words)
        text[at * 7], text[(at * 7 + 83 + at % 9) % 300] = f"first{at}", f"second{at}"
        texts.append((at, " ".join(text)))
    yield texts
    spark.conf.set(name, before)


def test_passages_that_only_other_batches_repeat_are_found(spark, near_copies):
    rows = cut_repeated_passages(spark.createDataFrame(near_copies, "doc_id long, text string")).collect()
    expected = _without_repeated_windows([(doc, text.encode()) for doc, text in near_copies])
    assert Counter((row["doc_id"], bytes(row["kept"])) for row in rows) == expected


def test_near_copies_dont_make_a_row_per_window(spark, near_copies):
    pieces = [(1, doc, 0, 0, bytearray(text.encode())) for doc, text in near_copies]
    schema = "gram long, id long, crc int, first int, piece binary"
    windows = {text[at : at + WINDOW] for _, text in near_copies for at in range(len(text) - WINDOW + 1)}
    assert _compare_windows(spark.createDataFrame(pieces, schema)).count() < len(windows) / 3


def test_later_copies_of_long_line_runs_go(spark, prose, odd_docs, no_docs):
    run = "\n".join(prose(at, 20) for at in range(3))
    short = prose(9, 20)
    rows = [(3, f"{run}\n{short}"), (1, f"start\n\n{run}\nend"), (2, f"{short}\n{run}\n{run}"), (4, short)]
    left = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["text"] for row in left} == {1: rows[1][1], 2: short, 3: short, 4: short}
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert drop_repeated_lines(no_docs).collect() == []


def test_near_copies_share_a_class(spark, prose, odd_docs, no_docs):
    words = prose(1, 300).split()
    edited = [words[:at] + ["edited"] + words[at + 1 :] for at in (50, 150, 250)]
    half = words[:150] + prose(2, 150).split()
    rows = [(at, " ".join(text), at) for at, text in enumerate([*edited, words, half, words])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class int")
    classes = {row["doc_id"]: row["class_id"] for row in near_duplicate_classes(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 0}
    assert sorted(row["doc_id"] for row in drop_near_duplicates(docs).collect()) == [0, 4]
    # Rows 1, 2 and 2 again are copies, and so are a null and an empty text.
    assert near_duplicate_classes(odd_docs).count() == odd_docs.count()
    assert drop_near_duplicates(odd_docs).count() == odd_docs.count() - 3
    assert near_duplicate_classes(no_docs).collect() == []


def test_copies_that_repeat_a_line_more_often_share_a_class(spark, prose):
    pairs = [(prose(at, 300), "\n" + prose(-at, 12)) for at in range(1, 11)]
    rows = [(at * 2 + more, text + line * (200 if more else 2)) for at, (text, line) in enumerate(pairs) for more in (0, 1)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == {at: at // 2 * 2 for at in range(20)}


def test_copies_at_the_edge_of_a_large_group_are_linked(spark, prose):
    base = prose(1, 200).split()

    def edited(doc, places):
        return " ".join(f"edit{doc}x{at}" if at in places else word for at, word in enumerate(base))

    # Each later row is similar enough to one of the first 500 only, whose edit it keeps.
    rows = [(doc, edited(doc, {10 + doc % 180})) for doc in range(500)]
    for doc in range(30):
        own = rows[doc][1].split()
        for at in (50, 80, 110, 140):
            own[at + doc % 7] = f"edge{doc}x{at}"
        rows.append((500 + doc, " ".join(own)))
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row["class_id"], row["class_size"]) for row in found} == {(0, 530)}


def test_items_are_found_inside_long_documents(spark, prose, odd_docs):
    item, other = prose(1, 30), prose(2, 30)
    cut = " ".join(item.split()[:20])
    docs = [(1, f"{prose(3, 5_000)}\n{item.upper()}!\n{prose(4, 5_000)}"), (2, cut), (3, f"{item} {other}"), (4, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    rows = [(7, item), (8, other), (9, "too short"), (10, None), (None, prose(5, 30)), (11, "")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    found = {row["doc_id"]: row["leaked_items"] for row in find_leaks(docs, items, ["doc_id"]).collect()}
    assert found == {1: [7], 2: [], 3: [7, 8], 4: []}
    assert find_leaks(odd_docs, items.limit(0), odd_docs.columns).count() == odd_docs.count()


def test_short_items_and_scripts_without_spaces_are_found(spark, prose):
    items = [(1, "床前明月光，疑是地上霜。举头望明月"), (2, "Photosynthesis, chlorophyll?"), (3, "one of")]
    docs = [
        (1, "唐诗：床前明月光\n疑是地上霜，举头望明月，低头思故乡。"),
        (2, f"{prose(1, 50)} photosynthesis “chlorophyll” {prose(2, 50)}"),
        (3, "one of 明月光"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {row["doc_id"]: row["leaked_items"] for row in find_leaks(docs, items, ["doc_id"]).collect()}
    assert found == {1: [1], 2: [2], 3: []}


def test_mixture_keeps_every_document_and_meets_its_budgets(spark, prose, odd_docs, no_docs):
    rows = [(at, "one two three four", "large" if at % 10 else "small") for at in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = with_copies(docs, max_epochs=1.5, max_entropy=1.0)
    sums = copies.groupBy("source").agg(F.avg("mix_copies").alias("epochs"), F.min("mix_copies").alias("least"))
    sums = {row["source"]: row for row in sums.collect()}
    assert sums["large"]["epochs"] == 1 and sums["small"]["least"] == 1
    assert sums["small"]["epochs"] == pytest.approx(1.5, abs=0.01)
    assert mix_sources(docs, max_epochs=1.5).columns == docs.columns
    assert {row["text"] for row in mix_sources(odd_docs).collect()} == {row["text"] for row in odd_docs.collect()}
    assert mix_sources(no_docs).collect() == []


def test_a_tiny_source_does_not_hold_back_the_mixture(spark):
    sizes = [("large", 330_000), *((f"usual {at}", 33_500) for at in range(20))]
    words = spark.createDataFrame([*sizes, ("tiny", 100)], "source string, words long")
    weights = {row["source"]: row for row in source_weights(words).collect()}
    assert weights["large"]["epochs"] == 1 and weights["tiny"]["epochs"] == 4
    assert weights["large"]["weight"] < 0.2
    assert sum(row["weight"] for row in weights.values()) == pytest.approx(1)
