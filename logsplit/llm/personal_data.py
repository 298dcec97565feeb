"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Patterns find the spans that stand alone. They lose numbers that touch, such as a
phone number followed by a card number, since a pattern takes both as one run of
digits and then rejects its length. They also lose usual forms that they don't
describe, such as a phone number without a country code. A linear-chain conditional
random field recovers those: it labels words by their shapes and their neighbours' shapes, is
trained here from a small table of labelled lines, and decodes many short runs of
words at once with Viterbi. Only words with a digit or an ``@`` can be part of a
span, so only runs of such words are decoded. Spans that the field proposes must
pass the same checks of digit count, checksum and address range as the patterns',
but need not have a pattern's form. They never replace a pattern's span.

Offsets are code points, ends exclusive. A null text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from logsplit.llm.rows import add_columns, texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PATTERNS = {
    # A number is tried from its first digit only, which finds the same matches in linear time.
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: What the field's spans may consist of.
_FORMS = {
    "ip": _PATTERNS["ip"],
    "card": re.compile(r"[0-9][\x20.0-9-]+[0-9]"),
    "phone": re.compile(r"[+(]?[0-9][\x20()./0-9-]+[0-9]"),
}
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Invented lines, each with its spans marked as {kind:text}.
LABELLED_LINES = (
    "call {phone:+1 (201) 555-0143} {card:4539148803436467} today",
    "{phone:+1 (305) 555-0199} {phone:+1 (412) 555-0121}",
    "{phone:+44 20 7946 0958} {card:4539 1488 0343 6467}",
    "{card:4539148803436467} {card:6011000990139424} paid",
    "{card:4539 1488 0343 6467} {card:6011-0009-9013-9424}",
    "{phone:+49 30 901820} {ip:10.20.30.40}",
    "{phone:+1 (201) 555-0143} {ip:192.168.10.7} {card:4539148803436467}",
    "{ip:192.168.10.7} {ip:10.20.30.40} {phone:+1 (201) 555-0143}",
    "{card:4539148803436467} {ip:172.16.254.1}",
    "{email:ann.lee@mail.example.com} {phone:+1 (917) 555-0155} {card:6011000990139424}",
    "{ip:10.20.30.40} {email:bob42@example.org} {ip:172.16.254.1}",
    "{card:378282246310005} {phone:+33 1 99 00 12 34}",
    "{card:4539148803436467} {email:ann.lee@mail.example.com}",
    "{phone:+1-201-555-0143} {card:4539148803436467}",
    "{card:4539148803436467} {phone:+1-201-555-0143}",
    "order 1234567 of 2024-05-17 at 10:45 cost 19.99",
    "2024 12 31 and 7 8 9 10 or 3.14 and 1.2.3 2.0",
    "{phone:+1 (201) 555-0143} 12 {card:4539148803436467} 7",
    "version 4.0 build 20240517 id 99120 {card:6011000990139424} 3",
    "{card:6011000990139424} 20240517 {phone:+1 (201) 555-0143} 2024",
    "call {phone:(201) 555-0143} today",
    "{phone:(305) 555-0199} {phone:(412) 555-0121}",
    "{phone:(201) 555-0143} {card:4539148803436467}",
    "{card:4539 1488 0343 6467} {phone:(201) 555-0143}",
    "call {phone:(201)555-0143} or {phone:201-555-0143} today",
    "call {phone:201.555.0143} or {phone:201 555 0143} today",
    "{phone:201-555-0143} {phone:305-555-0199}",
    "{phone:1-201-555-0143} or {phone:1 201 555 0143} or {phone:1 (201) 555-0143}",
    "{phone:020 7946 0958} or {phone:030 9018 2000} or {phone:01632 960 123}",
    "{ip:10.20.30.40} {phone:201-555-0143} {email:bob42@example.org}",
    "isbn 978-0-306-40615-7 and 9780306406157 or 0-306-40615-2 and 0306406152",
    "from 2024-05-17 2024-05-18 to 2024-05-17 1030 or 17.05.2024 18.05.2024",
    "at 1715939445 and 1715939445123 or 20240517103045 and 2024-05-17-10-30-45",
    "sums 100 200 300 400 and 1200 1300 1400 and 120 340 5600 780 and 1234567890",
    "counts 110 220 330 440 550 and 125 250 375 500 or 101 202 303 404 in all",
    "1990 1991 1992 and 10 20 30 40 50 and 100-200 300-400 and 1234.5678 9012.3456",
)
_MARK = re.compile(r"\{(\w+):([^}]*)\}")
_WORD = re.compile(r"(?<!\S)\S*[0-9@]\S*(?:\x20\S*[0-9@]\S*)*")
#: Outside, then the first and the later words of each kind.
_STATES = ("", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
_START_OK = np.array([not state.startswith("I") for state in _STATES])
_STEP_OK = np.array([[after[:1] != "I" or before[2:] == after[2:] for after in _STATES] for before in _STATES])


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def _valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [x if at % 2 == 0 else x * 2 - 9 * (x > 4) for at, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that pass its check, in order of start and kind."""
    spans, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _NAME_CHARS:
            start -= 1
        host = _EMAIL_HOST.match(text, at) if start < at else None
        if host:
            spans.append((start, host.end(), "email"))
            after = host.end()
        at = text.find("@", max(at + 1, after))
    for kind, pattern in _PATTERNS.items():
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def _shape(word: str) -> list[str]:
    """What the field sees of a word."""
    word = word[:64].rstrip(".,;:!?") or word[:64]
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))
    n = len(_digits(word))
    size = "0" if not n else "1-2" if n < 3 else "3-5" if n < 6 else "6-13" if n < 14 else "14-19" if n < 20 else "20+"
    return [shape, re.sub(r"9+", "9", shape), f"digits {size}", f"first {shape[:1]}", f"@ {'@' in word}"]


class ShapeField:
    """The conditional random field: weights of features by state, and of steps between states."""

    def __init__(self, lines: tuple[str, ...] = LABELLED_LINES, rounds: int = 300, rate: float = 0.5, decay: float = 1e-3):
        runs, labels = [], []
        for line in lines:
            for words, states in _labelled_runs(line):
                runs.append(words)
                labels.append(states)
        self.names: dict[str, int] = {}
        for words in runs:
            for features in _features(words):
                for name in features:
                    self.names.setdefault(name, len(self.names))
        self.weights = np.zeros((len(self.names) + 1, len(_STATES)))
        self.steps = np.zeros((len(_STATES), len(_STATES)))
        coded = [self._coded(words) for words in runs]
        for _ in range(rounds):
            change, step_change = -decay * self.weights, -decay * self.steps
            for features, states in zip(coded, labels, strict=True):
                expected, pairs = self._expected(features)
                for at, state in enumerate(states):
                    expected[at, state] -= 1
                    np.subtract.at(change, features[at], expected[at] / len(runs))
                    if at:
                        pairs[states[at - 1], state] -= 1
                step_change -= pairs / len(runs)
            self.weights += rate * change
            self.steps += rate * step_change
        self.weights[-1] = 0

    def _coded(self, words: list[str]) -> list[list[int]]:
        """Feature numbers of each word; unknown ones share a number without weight."""
        unknown = len(self.names)
        return [[self.names.get(name, unknown) for name in features] for features in _features(words)]

    def _scores(self, features: list[list[int]]) -> np.ndarray:
        return self.weights[np.array(features)].sum(axis=1)

    def _expected(self, features: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Expected states by word and steps in all, by the forward-backward sums."""
        scores = np.exp(self._scores(features))
        steps = np.exp(self.steps) * _STEP_OK
        ahead, behind = np.zeros_like(scores), np.ones_like(scores)
        for at in range(len(scores)):
            ahead[at] = scores[at] * (ahead[at - 1] @ steps if at else _START_OK)
            ahead[at] /= ahead[at].sum()
        for at in range(len(scores) - 2, -1, -1):
            behind[at] = steps @ (scores[at + 1] * behind[at + 1])
            behind[at] /= behind[at].sum()
        each = ahead * behind
        pairs = np.zeros_like(self.steps)
        for at in range(1, len(scores)):
            both = ahead[at - 1][:, None] * steps * (scores[at] * behind[at])
            pairs += both / both.sum()
        return each / each.sum(axis=1, keepdims=True), pairs

    def decode(self, runs: list[list[str]]) -> list[list[int]]:
        """The likeliest states of each run; runs of similar length go through Viterbi together."""
        out: list[list[int]] = [[]] * len(runs)
        order = sorted(range(len(runs)), key=lambda at: len(runs[at]))
        for first in range(0, len(order), 256):
            some = order[first : first + 256]
            sizes = np.array([len(runs[at]) for at in some])
            scores = np.zeros((len(some), sizes.max(), len(_STATES)))
            for row, at in enumerate(some):
                scores[row, : sizes[row]] = self._scores(self._coded(runs[at]))
            steps = np.where(_STEP_OK, self.steps, -np.inf)
            best = np.where(_START_OK, scores[:, 0], -np.inf)
            back = np.zeros(scores.shape, np.int8)
            back[:, 0] = np.arange(len(_STATES))
            for at in range(1, scores.shape[1]):
                paths = best[:, :, None] + steps
                going = (at < sizes)[:, None]
                back[:, at] = np.where(going, paths.argmax(axis=1), np.arange(len(_STATES)))
                best = np.where(going, paths.max(axis=1) + scores[:, at], best)
            state = best.argmax(axis=1)
            path = np.zeros(scores.shape[:2], np.int64)
            for at in range(scores.shape[1] - 1, -1, -1):
                path[:, at] = state
                state = back[np.arange(len(some)), at, state]
            for row, at in enumerate(some):
                out[at] = path[row, : sizes[row]].tolist()
        return out


def _features(words: list[str]) -> Iterator[list[str]]:
    shapes = [_shape(word) for word in words]
    for at, own in enumerate(shapes):
        before = shapes[at - 1] if at else ["start"] * 3
        after = shapes[at + 1] if at + 1 < len(shapes) else ["end"] * 3
        yield [*own, *(f"before {shape}" for shape in before[:3]), *(f"after {shape}" for shape in after[:3])]


def _labelled_runs(line: str) -> Iterator[tuple[list[str], list[int]]]:
    text, spans = "", []
    for part in re.split(r"(\{\w+:[^}]*\})", line):
        mark = _MARK.fullmatch(part)
        if mark:
            spans.append((len(text), len(text) + len(mark[2]), mark[1]))
        text += mark[2] if mark else part
    for run in _WORD.finditer(text):
        words = [(run.start() + m.start(), m.group()) for m in re.finditer(r"\S+", run.group())]
        states = []
        for start, _ in words:
            kind = next((kind for a, b, kind in spans if a <= start < b), None)
            first = any(start == a for a, _, _ in spans)
            states.append(_STATES.index(f"{'B' if first else 'I'}-{kind}") if kind else 0)
        yield [word for _, word in words], states


def add_field_spans(field: ShapeField, batch: list[str], found: list[list[Span]]) -> list[list[Span]]:
    """The patterns' spans of each text and those that the field finds beside them."""
    runs, places = [], []
    for at, text in enumerate(batch):
        for run in _WORD.finditer(text):
            # A run with too few digits and no address, or that one span fills, has nothing left to find.
            long = len(_digits(run.group())) >= 10 or " " in run.group() and ("@" in run.group() or "." in run.group())
            if long and not any(a <= run.start() and run.end() <= b for a, b, _ in found[at]):
                words = [(run.start() + m.start(), m.group()) for m in re.finditer(r"\S+", run.group())]
                runs.append([word for _, word in words])
                places.append((at, words))
    spans = [list(own) for own in found]
    for (at, words), states in zip(places, field.decode(runs), strict=True):
        for start, end, kind in _joined(words, states):
            while end > start and not (batch[at][end - 1].isalnum()):
                end -= 1
            free = all(end <= a or b <= start for a, b, _ in spans[at])
            text = batch[at][start:end]
            if free and _fits(kind, text) and _valid(kind, text):
                spans[at].append((start, end, kind))
    return [sorted(own, key=_order) for own in spans]


def _joined(words: list[tuple[int, str]], states: list[int]) -> Iterator[Span]:
    current: Span | None = None
    for (start, word), state in zip(words, states, strict=True):
        name = _STATES[state]
        if current and name[:1] == "I":
            current = (current[0], start + len(word), current[2])
            continue
        if current:
            yield current
        current = (start, start + len(word), name[2:]) if name else None
    if current:
        yield current


def _fits(kind: str, text: str) -> bool:
    if kind == "email":
        return [(0, len(text), "email")] == [span for span in pattern_spans(text) if span[2] == "email"]
    return bool(_FORMS[kind].fullmatch(text))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row: the patterns' spans, and all with the field's."""

    trained = docs.sparkSession.sparkContext.broadcast(ShapeField())

    def start():
        field = trained.value

        def find(batch):
            own = [text or "" for text in texts(batch)]
            base = [pattern_spans(text) for text in own]
            rows = [[dict(zip(("start", "end", "kind"), span, strict=True)) for span in spans] for spans in base]
            both = add_field_spans(field, own, base)
            return [rows, [[dict(zip(("start", "end", "kind"), span, strict=True)) for span in spans] for spans in both]]

        return find

    kind = "array<struct<start:long,end:long,kind:string>>"
    return add_columns(docs.select("doc_id", "text"), ["doc_id"], start, f"base {kind}, spans {kind}")
