import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logsplit.llm import token_store
from logsplit.llm.queries import tokenizer_json
from logsplit.llm.rows import new_folder
from logsplit.llm.token_store import PieceEncoder, pack, read_tokens, unpack, write_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")


def test_packed_ranks_come_back_at_every_width():
    ranks = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1, 7, 1], np.uint32)
    for count in range(len(ranks) + 1):
        assert np.array_equal(unpack(*pack(ranks[:count]), count), ranks[:count])


def test_store_holds_the_ids_of_each_whole_text_in_order(spark, odd_docs, texts_of):
    path = new_folder(spark, "test-tokens")
    write_tokens(odd_docs, path, tokenizer_json())
    rows = sorted(read_tokens(spark, path).collect(), key=lambda row: row["start"])
    whole = Tokenizer.from_str(tokenizer_json())
    expected = {(doc, *whole.encode(text, add_special_tokens=False).ids, 0) for doc, text in texts_of(odd_docs)}
    assert {(row["doc_id"], *row["ids"]) for row in rows} == expected
    ids = [-1 if row["doc_id"] is None else row["doc_id"] for row in rows]
    assert ids == sorted(ids) and len(ids) == odd_docs.count()
    start = 0
    for row in rows:
        assert row["start"] == start and row["n_tokens"] == len(row["ids"])
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        start += row["n_tokens"]


def test_texts_that_spell_an_added_token_get_its_id():
    # Made up for the test: an end mark inside a text.
    text = "one page <|endoftext|> another  page<|endoftext|>"
    ids = np.frombuffer(PieceEncoder(tokenizer_json(), "<u4").encode(text), "<u4").tolist()
    whole = Tokenizer.from_str(tokenizer_json())
    assert ids == whole.encode(text, add_special_tokens=False).ids
    assert ids.count(whole.token_to_id("<|endoftext|>")) == 2


def test_words_met_before_are_cut_as_in_the_whole_text():
    draw = random.Random(3)
    encoder, whole = PieceEncoder(tokenizer_json(), "<u4"), Tokenizer.from_str(tokenizer_json())
    parts = [" ", "  ", "\n", "\t", "\x1c", "\xa0", "it", "'s", "'", "'ll", "12", "é", "€", "😀", "!", ",", "word", "Word", "\r\n", "\u3000", "中文"]
    for _ in range(4_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("share", [token_store.BYTES_AT_ONCE, 50])
def test_a_batch_mixes_texts_of_every_kind(monkeypatch, share):
    monkeypatch.setattr(token_store, "BYTES_AT_ONCE", share)
    draw = random.Random(5)
    encoder, whole = PieceEncoder(tokenizer_json(), "<u4"), Tokenizer.from_str(tokenizer_json())
    # Made up for the test, with end marks and odd white space inside texts.
    parts = [" ", " ", " ", "  ", "\n", "it's", "word", "Word,", "中文", "12", "<|endoftext|>"]
    drawn = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(2_000)]
    for texts in ([], [""], ["", ""], [" "], ["<|endoftext|>"], drawn):
        found = encoder.encode_all(pa.array(["before", *texts], pa.string())[1:]).to_pylist()
        expected = [whole.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected


def test_new_words_of_a_batch_are_merged_together(prose):
    encoder = PieceEncoder(tokenizer_json(), "<u4")
    merge, calls = encoder._model.tokenize, []
    encoder._model = SimpleNamespace(tokenize=lambda letters: calls.append(letters) or merge(letters))
    texts = [prose(seed, 500) for seed in range(4)]
    encoder.encode_all(pa.array(texts))
    different = {word for text in texts for word in text.split()}
    assert len(different) > 1_000 and len(calls) < len(different) / 10


def test_no_documents_make_an_empty_store(spark, no_docs):
    path = new_folder(spark, "test-tokens")
    write_tokens(no_docs, path, tokenizer_json())
    assert read_tokens(spark, path).collect() == []
