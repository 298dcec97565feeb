import random

import pytest
from tokenizers import Tokenizer

from logsplit.llm import queries, token_counts


@pytest.fixture(scope="module")
def counter():
    text = queries.tokenizer_json()
    return token_counts.TokenCounter(text, token_counts.whole_tokens(text))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(queries.tokenizer_json())


def _count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_equal_those_of_the_tokenizer_for_random_text(counter, tokenizer):
    draw = random.Random(11)
    letters = "abst   \n\t'll é漢1 2.,!😀\x1c\x85　"
    made = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(5_000)]
    assert [counter.count(text) for text in made] == [_count(tokenizer, text) for text in made]


def test_an_added_token_inside_a_text_is_one_token(counter, tokenizer):
    text = "the end<|endoftext|> and on"
    assert counter.count(text) == _count(tokenizer, text) == counter.count("the end") + 1 + counter.count(" and on")


def test_a_vocabulary_string_that_no_merge_reaches_is_not_whole(tokenizer):
    assert "ab" in token_counts.whole_tokens(_small([["a", "b"]]))
    assert "ab" not in token_counts.whole_tokens(_small([]))


def _small(merges):
    from tokenizers import models

    return Tokenizer(models.BPE(vocab={"a": 0, "b": 1, "ab": 2}, merges=[tuple(pair) for pair in merges])).to_str()


def test_every_row_is_counted_whole(odd_docs, no_docs, texts_of, tokenizer):
    counted = token_counts.count_tokens(odd_docs.withColumnRenamed("node", "n_tokens_of"), queries.tokenizer_json(), ["doc_id"])
    want = [(doc, len(text.encode()), _count(tokenizer, text)) for doc, text in texts_of(odd_docs)]
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(no_docs, queries.tokenizer_json(), ["doc_id"]).collect() == []
