"""Operators that judge each document by itself."""

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from logsplit.llm import personal_data, preference, toxicity
from logsplit.llm.queries import personal_data_spans
from logsplit.llm.repetition import measure_repetition
from logsplit.sources.tables import read_table


def _base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[at : at + 8]) for at in range(len(words) - 7))
    inside = set()
    for at in range(len(words) - 7):
        if runs[tuple(words[at : at + 8])] > 1:
            inside.update(range(at, at + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_repetition_counts_match_a_plain_count(odd_docs, no_docs, texts_of):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = measure_repetition(odd_docs).collect()
    assert Counter((row["doc_id"], *(row[x] for x in names)) for row in rows) == Counter(
        (doc, *_base_counts(text)) for doc, text in texts_of(odd_docs)
    )
    kept = {row["doc_id"]: row["kept"] for row in rows}
    assert kept[1] and kept[7] and not kept[6] and not kept[3] and not kept[4]
    assert measure_repetition(no_docs).collect() == []


def test_touching_numbers_are_found_beside_the_patterns_spans():
    # Made up for the test: invented numbers that no one has.
    text = "mail a.b@mail.example.com or +1 (201) 555-0143 4539148803436467 now, 10.1.2.3 300.1.1.1"
    base = personal_data.pattern_spans(text)
    assert [text[a:b] for a, b, _ in base] == ["a.b@mail.example.com", "10.1.2.3"]
    [spans] = personal_data.add_field_spans(personal_data.ShapeField(), [text], [base])
    assert set(base) < set(spans)
    assert {(kind, text[a:b]) for a, b, kind in spans} - {(kind, text[a:b]) for a, b, kind in base} == {
        ("phone", "+1 (201) 555-0143"),
        ("card", "4539148803436467"),
    }


def test_phones_without_a_country_code_are_found():
    # Made up for the test: invented numbers that no one has.
    phones = ["(212) 555-0187", "212-555-0187", "212.555.0187", "212 555 0187", "(212)555-0187"]
    others = ["2023-11-02 2023-11-03", "1699999999", "978-1-4028-9462-6", "300 500 700 900", "20231102101112"]
    batch = [f"reach us at {text}, or write" for text in [*phones, *others]]
    spans = personal_data.add_field_spans(personal_data.ShapeField(), batch, [personal_data.pattern_spans(x) for x in batch])
    found = [[text[a:b] for a, b, kind in own if kind == "phone"] for text, own in zip(batch, spans, strict=True)]
    assert found == [*([phone] for phone in phones), *([] for _ in others)]


@pytest.mark.parametrize("text", ["a@b@c.d", "a@b.c@d.e.f", "@x.y", "1.2.3.4.5.6.7.8", "x@y", "+" * 50_000, "1" * 200_000, "a" * 200_000])
def test_addresses_match_the_plain_pattern(text):
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    expected = [m.span() for m in plain.finditer(text)] if len(text) < 1_000 else []
    assert [(a, b) for a, b, kind in personal_data.pattern_spans(text) if kind == "email"] == expected
    personal_data.add_field_spans(personal_data.ShapeField(rounds=1), [text], [[]])


def test_personal_data_gives_one_row_for_each_document(odd_docs, no_docs):
    rows = personal_data.find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(row["spans"] for row in rows)
    assert personal_data.find_personal_data(no_docs).collect() == []


def test_personal_data_query_counts_and_joins_the_spans(spark, sf_small):
    rows = personal_data_spans(spark, sf_small).collect()
    texts = {row["doc_id"]: row["text"] for row in read_table(spark, sf_small, "documents").collect()}
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        base = personal_data.pattern_spans(texts[row["doc_id"]] or "")
        joined = ",".join(f"{kind}:{start}:{end}" for start, end, kind in base)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [
            sum(span[2] == kind for span in base) for kind in personal_data.KINDS
        ]


def test_quality_scores_tell_prose_from_junk_on_unseen_documents(spark, prose, odd_docs):
    good = [(at, prose(at, 80)) for at in range(200)]
    bad = [(at, " | ".join(prose(at, 60).upper().split())) for at in range(200, 400)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(at, int(at < 200)) for at in range(400) if at % 2], "doc_id long, label int")
    scores = {row["doc_id"]: row["score"] for row in preference.score_quality(docs, labels).collect()}
    unseen = [at for at in range(400) if at % 2 == 0]
    assert np.mean([(scores[at] >= preference.CUT) == (at < 200) for at in unseen]) > 0.95
    scored = preference.score_quality(odd_docs, labels.limit(0)).collect()
    assert len(scored) == odd_docs.count() and all(0 <= row["score"] <= 1 for row in scored)


def test_quality_cut_matches_the_share_of_bad_among_all_labelled_documents(spark):
    # Made-up words; longer texts are mostly labelled good.
    word = "substring(sha2(string(1000 * doc_id + at), 256), 1, 2 + int(pmod(hash(doc_id, at), 7)))"
    text = f"concat_ws(' ', transform(sequence(1, 20 + pmod(hash(doc_id), 40)), at -> {word}))"
    docs = spark.range(30_000).toDF("doc_id").selectExpr("doc_id", f"{text} AS text")
    labels = docs.selectExpr("doc_id", "int(pmod(hash(doc_id), 40) + pmod(hash(doc_id, 1), 20) > 20) AS label")
    bad = labels.where("label = 0").count()
    judged_bad = preference.score_quality(docs, labels).where(f"score < {preference.CUT}").count()
    assert bad > 5_000 and abs(judged_bad - bad) <= 3


def test_comparisons_leave_no_labelled_document_out(spark):
    for n_good, n_bad in ((3, 900), (700, 650), (40, 1)):
        rows = spark.range(n_good + n_bad).selectExpr("int(id < %d) AS label" % n_good, "xxhash64(id) AS drawn", "array(double(id)) AS features")
        groups = preference.comparison_groups(rows, n_good, n_bad).collect()
        assert all(group["good"] and group["bad"] for group in groups)
        compared = {int(features[0]) for group in groups for features in group["good"] + group["bad"]}
        assert compared == set(range(n_good + n_bad))


def test_disguised_words_are_restored_and_scored(spark, prose, no_docs):
    # Made up for the test: insults, plain in training and disguised afterwards.
    insults = ["idiot", "loser", "trash"]
    train = [(at, prose(at, 50) + f" you {insults[at % 3]} " + prose(-at, 50)) for at in range(90)]
    clean = [(at, prose(at, 100)) for at in range(90, 290)]
    tests = [(1_000, "1d10t"), (1_001, "looooser"), (1_002, "t r a s h"), (1_003, "plain")]
    tests = [(at, prose(at, 40) + f" what a {word} " + prose(-at, 40)) for at, word in tests]
    docs = spark.createDataFrame([*train, *clean, *tests, (2_000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(at, int(at < 90)) for at in range(290)], "doc_id long, label int")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(docs, labels, ["doc_id"]).collect()}
    assert [scores[at] >= 0.3 for at in (1_000, 1_001, 1_002, 1_003, 2_000)] == [True, True, True, False, False]
    assert toxicity.score_toxicity(no_docs, labels, ["doc_id"]).collect() == []


def test_a_large_batch_takes_little_memory(prose):
    restorer = toxicity.Restorer(np.zeros((28, 28, 28)))
    batch = [prose(1, 10_000)] * 100
    tracemalloc.start()
    words = sum(n_words.sum() for _, _, n_words in toxicity.restored_marks(restorer, batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 100 * sum(len(word) > 2 for word in batch[0].split())
    assert peak < 10 * sum(map(len, batch))


def test_disguises_of_any_length_and_separator_are_restored(spark, prose):
    # Made up for the test: insults, plain in training and disguised afterwards.
    insults = ["you idiot", "you loser", "you trash"]
    train = [(at, prose(at, 50) + f" {insults[at % 3]} " + prose(-at, 50)) for at in range(90)]
    clean = [(at, prose(at, 100)) for at in range(90, 290)]
    long = " ".join("you " * 20 + "idiot").replace("   ", " ")
    forms = ["y o u i d i o t", "i.d.i.o.t", "i-d-i-o-t!", "1d107", "l" + "o" * 60 + "ser", long, "4 5 5 1 0 7", "plain"]
    tests = [(1_000 + at, prose(at, 40) + f" {form} " + prose(-at, 40)) for at, form in enumerate(forms)]
    docs = spark.createDataFrame([*train, *clean, *tests], "doc_id long, text string")
    labels = spark.createDataFrame([(at, int(at < 90)) for at in range(290)], "doc_id long, label int")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score_toxicity(docs, labels, ["doc_id"]).collect()}
    assert [form for at, form in enumerate(forms) if scores[1_000 + at] >= 0.3] == forms[:-2]
