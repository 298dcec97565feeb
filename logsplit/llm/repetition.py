"""Drop documents that repeat themselves, by the share of text inside repeated word runs and lines.

For several lengths of word run (5 to 10) the filter measures the characters of
words inside runs that occur more than once in the same document, and the
characters of lines that repeat an earlier line. A document goes when any share
passes its limit, when it is very short, or when repeated 8-word runs hold over
30% of its words. A null or empty text has no words and is dropped.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from logsplit.llm.arrays import CHAR_START, NOT_SPACE, TextBuffer, buffers, byte_table, covered, mix, ngrams, repeated
from logsplit.llm.rows import add_columns, texts

#: Largest share of word characters inside repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
BASE_RUN = 8
SYMBOLS = byte_table(b"#*$%&|<>")

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_run_share double, base_failed boolean, kept boolean"
)


def measure_repetition(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``COLUMNS`` for every document; ``dup_run_share`` is that of 5-word runs."""
    return add_columns(docs.select("doc_id", "text"), ["doc_id"], lambda: lambda batch: measure(texts(batch)), COLUMNS)


def measure(batch: list[str | None]) -> list[np.ndarray]:
    parts = [_measure(buffer) for _, buffer in buffers(batch)]
    return [np.concatenate(column) for column in zip(*parts, strict=True)] or [np.zeros(0)] * 9


def _measure(buffer: TextBuffer) -> list[np.ndarray]:
    starts, ends, owners = buffer.runs(NOT_SPACE)
    chars = np.zeros(len(buffer.data) + 1, np.int64)
    np.cumsum((CHAR_START & NOT_SPACE)[buffer.data], out=chars[1:])
    word_chars = chars[ends] - chars[starts]
    total_chars = buffer.per_text(owners, word_chars)
    n_words = buffer.per_text(owners)
    salt = mix(np.arange(1, buffer.count + 1, dtype=np.uint64))

    symbols = np.flatnonzero(SYMBOLS[buffer.data])
    n_symbols = buffer.per_text(buffer.owner(symbols))

    line_ends = np.flatnonzero(buffer.data == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    line_chars = chars[line_ends] - chars[line_starts]
    full = np.flatnonzero(line_chars > 0)
    line_owners = buffer.owner(line_starts)[full]
    lines = buffer.hash.slices(line_starts[full], line_ends[full]) ^ salt[line_owners]
    order = np.argsort(lines, kind="stable")
    later = order[1:][lines[order[1:]] == lines[order[:-1]]]
    n_dup_lines = buffer.per_text(line_owners[later])
    dup_line_chars = buffer.per_text(line_owners[later], line_chars[full][later])

    least = np.maximum(total_chars, 1)
    shares, n_repeat_words = {}, np.zeros(buffer.count, np.int64)
    words = buffer.hash.slices(starts, ends)
    # A repeated run holds only repeated shorter runs, so each length looks at what the last one left.
    held = np.ones(len(words) + 1, bool)
    for size in RUN_LIMITS:
        values, at = ngrams(words, owners, size)
        near = held[at] & held[at + 1] if size > min(RUN_LIMITS) else np.ones(len(at), bool)
        at = at[near][repeated(values[near] ^ salt[owners[at[near]]])]
        held = np.zeros(len(words) + 1, bool)
        held[at] = True
        inside = covered(len(words), at, at + size)
        shares[size] = buffer.per_text(owners[inside], word_chars[inside]) / least
        if size == BASE_RUN:
            n_repeat_words = buffer.per_text(owners[inside])

    dup_line_share = dup_line_chars / least
    base_failed = (n_words < 20) | (100 * n_repeat_words > 30 * n_words)
    over = np.any([share > RUN_LIMITS[size] for size, share in shares.items()], axis=0) | (dup_line_share > LINE_LIMIT)
    counts = [n_words, total_chars.astype(np.int64), n_symbols, n_dup_lines, n_repeat_words]
    return [*counts, dup_line_share, shares[min(RUN_LIMITS)], base_failed, ~base_failed & ~over]
