"""Write documents as token ids in a compact binary form, and read them back.

Ids are replaced by their frequency rank over the whole corpus, so the commonest
256 take one byte. A document is stored as two byte strings: ``control`` holds
two bits per id (its number of bytes less one), ``data`` holds the rank bytes,
little-endian. A reader finds all lengths by one table lookup per control byte.

The store is a folder with two Parquet tables that any Spark job can read:

* ``documents``: ``shard, doc_id, at, n_tokens, control, data`` in ascending
  ``doc_id`` order; ``at`` counts the ids before the document in its shard.
* ``ranks``: ``rank, token_id``.

The tokenizer must be a byte-level BPE whose words carry their leading space.
Cutting a text at single spaces then never changes its ids, so each different
piece of a batch is encoded once. A text that spells one of the tokenizer's
added tokens, such as an end mark, goes through the whole tokenizer instead.
A null text counts as empty, and every document ends with ``end_id``. Rows with
a null ``doc_id`` come first, and rows that share one lie next to each other.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsplit.llm.rows import add_columns, written

#: Bytes of text whose pieces are held at once; a longer text has its own share.
BYTES_AT_ONCE = 16 << 20
#: Words that one call of the tokenizer's model merges.
WORDS_AT_ONCE = 16

#: How byte-level BPE vocabularies of this family cut a text into words.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {**{byte: chr(byte) for byte in plain}, **{byte: chr(256 + at) for at, byte in enumerate(rest)}}


_BYTE_LETTERS = _byte_letters()
#: No UTF-8 text holds this byte, so no merge does either, and words on both sides of it stay apart.
_APART = b"\xff"
_ID = attrgetter("id")


class PieceEncoder:
    """Encodes batches of texts. Each different piece is cut into words once, and each different word merged once."""

    _loaded: dict[str, PieceEncoder] = {}

    def __init__(self, tokenizer_json: str, width: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer, self._model, self._width = tokenizer, tokenizer.model, width
        self._added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self._apart = tokenizer.token_to_id(_BYTE_LETTERS[_APART[0]])

    @classmethod
    def of(cls, tokenizer_json: str, width: str) -> PieceEncoder:
        """One encoder per worker process, so that later tasks needn't load the tokenizer again."""
        if tokenizer_json not in cls._loaded:
            cls._loaded[tokenizer_json] = cls(tokenizer_json, width)
        return cls._loaded[tokenizer_json]

    @classmethod
    def forget(cls) -> None:
        """Give back the worker's memory once all texts are encoded."""
        cls._loaded.clear()

    def encode(self, text: str) -> bytes:
        """The text's ids as integers of the numpy type ``width``."""
        return self.encode_all(pa.array([text]))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as ``encode`` gives them."""
        if not len(texts):
            return pa.array([], pa.large_binary())
        share = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self._encode_share(texts[a:b]) for a, b in pairwise(edges)])

    def _encode_share(self, texts: pa.Array) -> pa.Array:
        cut = pc.split_pattern(texts, " ")
        parts = cut.flatten().dictionary_encode()
        at, edges = parts.indices.to_numpy().astype(np.int64), np.append(0, np.cumsum(pc.list_value_length(cut)))
        pieces, first = _strings(parts.dictionary), edges[:-1]

        # White space beside a cut: a word could span it, so these texts stay whole.
        blank = np.array([not piece or piece[0].isspace() for piece in pieces])
        beside = blank[at]
        beside[first] = False
        whole = np.add.reduceat(beside, first, dtype=np.int64) > 0
        special = np.zeros(len(texts), bool)
        for token in self._added:
            special |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        starts = [pieces[piece] for piece in at[first].tolist()]
        for row in np.flatnonzero(whole | special).tolist():
            starts[row] = "" if special[row] else texts[row].as_py()

        for piece in np.flatnonzero(blank).tolist():
            pieces[piece] = "."  # never looked up, as its texts stay whole
        found = self._ids(pieces, [*starts, ""])
        at[np.repeat(whole | special, np.diff(edges))] = len(found) - 1
        at[first] = len(pieces) + np.arange(len(texts))
        if special.any():
            rows = np.flatnonzero(special)
            encoded = [self._tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids for row in rows.tolist()]
            at[first[rows]] = len(found) + np.arange(len(rows))
            own = pa.array([np.array(ids, self._width).tobytes() for ids in encoded], pa.large_binary())
            found = pa.concat_arrays([found, own])
        return _joined(found.take(pa.array(at)), edges)

    def _ids(self, pieces: list[str], starts: list[str]) -> pa.Array:
        """The ids of each piece after a space, then those of each start of a text."""
        after_space = _WORDS.findall("".join([" " + piece for piece in pieces]))
        others = [_WORDS.findall(start) for start in starts]
        words = pa.array([*after_space, *chain.from_iterable(others)], pa.large_string())
        # The only spaces among the pieces are those before them.
        begins = pc.starts_with(words.slice(0, len(after_space)), " ").to_numpy(zero_copy_only=False)
        edges = np.cumsum([len(after_space), *map(len, others)])
        words = words.dictionary_encode()
        found = self._merged(_strings(words.dictionary)).take(words.indices)
        return _joined(found, np.append(np.flatnonzero(begins), edges))

    def _merged(self, words: list[str]) -> pa.Array:
        """The ids of each word."""
        ids = [np.zeros(0, self._width)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            raw = b"".join([word.encode("utf-8", "replace") + _APART for word in words[at : at + WORDS_AT_ONCE]])
            tokens = self._model.tokenize(raw.decode("latin-1").translate(_BYTE_LETTERS))
            ids.append(np.array(list(map(_ID, tokens)), self._width))
        ids = np.concatenate(ids)
        ends = np.flatnonzero(ids == self._apart) - np.arange(len(words))
        return _binary(np.append(0, ends) * ids.itemsize, pa.py_buffer(ids[ids != self._apart]))


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _binary(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _joined(values: pa.Array, edges: np.ndarray) -> pa.Array:
    """The values between neighbouring edges, put together."""
    _, offsets, data = values.buffers()
    return _binary(np.frombuffer(offsets, np.int64)[values.offset :][edges], data)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of some ranks."""
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), raw[np.arange(4) <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` was given."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    raw = np.zeros((count, 4), np.uint8)
    raw[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").reshape(-1)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every text once and write the store at ``path``, a new folder in shared storage.

    ``tokenizer_json`` is the content of a tokenizer file.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    narrow = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True) <= 1 << 16
    width = "<u2" if narrow else "<u4"

    def encode():
        encoder = PieceEncoder.of(shared.value, width)
        end = np.array([end_id], width).tobytes()
        return lambda batch: [[ids + end for ids in encoder.encode_all(batch.column("text").fill_null("")).to_pylist()]]

    staged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    staged = written(add_columns(staged, ["doc_id"], encode, "ids binary"), posixpath.join(path, "staged"))

    by_rank = _ids_by_frequency(staged, width)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    ranks = pd.DataFrame({"rank": np.arange(len(by_rank)), "token_id": by_rank})
    spark.createDataFrame(ranks, "rank long, token_id long").coalesce(1).write.parquet(posixpath.join(path, "ranks"))

    def store():
        PieceEncoder.forget()
        held = 0

        def rows(batch):
            nonlocal held
            out = []
            for raw in batch.column("ids").to_pylist():
                ids = np.frombuffer(raw, width)
                out.append((held, len(ids), *pack(rank_of[ids])))
                held += len(ids)
            return list(zip(*out, strict=True)) or [[]] * 4

        return rows

    ordered = staged.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.withColumn("shard", F.spark_partition_id().cast("long"))
    added = "at long, n_tokens long, control binary, data binary"
    written(add_columns(ordered, ["shard", "doc_id"], store, added), posixpath.join(path, "documents"))


def _ids_by_frequency(staged: DataFrame, width: str) -> np.ndarray:
    """The ids in use, commonest first: no longer than the vocabulary, however large the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), width)
            seen = np.bincount(ids, minlength=len(total))
            seen[: len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])

    counts = staged.select("ids").mapInArrow(count, "token_id long, n long")
    counts = counts.groupBy("token_id").agg(F.sum("n").alias("n")).toPandas()
    return counts.sort_values(["n", "token_id"], ascending=[False, True])["token_id"].to_numpy(np.int64)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The store's documents: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before this one. ``ids_crc32`` is
    taken over the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(posixpath.join(path, "documents"))
    ranks = spark.read.parquet(posixpath.join(path, "ranks")).toPandas().sort_values("rank")
    token_of = ranks["token_id"].to_numpy("<u4")

    def decode():
        def rows(batch):
            coded = zip(*(batch.column(name).to_pylist() for name in ("control", "data", "n_tokens")), strict=True)
            ids = [token_of[unpack(*row)] for row in coded]
            return [[zlib.crc32(x.tobytes()) for x in ids], *[ids] * with_ids]

        return rows

    # One row per shard, so the ordered window is as small as the list of files.
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    added = "ids_crc32 long" + ", ids array<long>" * with_ids
    rows = add_columns(stored, ["shard", "doc_id", "at", "n_tokens"], decode, added).join(shards, "shard")
    start = (F.col("before") + F.col("at")).alias("start")
    return rows.select("doc_id", start, "n_tokens", "ids_crc32", *["ids"] * with_ids)
