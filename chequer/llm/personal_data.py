"""Find personal data: e-mail and IP addresses, payment cards, phone numbers.

Patterns find the clear cases. A skip-chain conditional random field adds the
unclear ones, such as a phone number repeated without its country code. Its
nodes are the tokens of a document that hold a digit or an at sign. Potentials
join each token to its own shape, to the token before it, and to the last
similar token however far back; loopy message passing then makes the labels
of a document agree. The potentials are learned piece by piece, by counting
how the patterns label a sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
SAMPLE_ROWS = 20_000
SURE = 0.9
ROUNDS = 10

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Matches begin only where no digit stands before, which changes no match and keeps long numbers cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s0-9@]*+[0-9@]\S*+")
_HINT = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, end, kind


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def clear_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and then kind. Kinds are found
    independently and may overlap."""
    spans = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            spans.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append((*m.span(), 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


@dataclass(frozen=True)
class Tokens:
    """Tokens with a digit or an at sign: bounds, shapes, the last similar
    token before each (or -1) and the label the patterns give."""

    bounds: list[tuple[int, int]]
    shapes: list[str]
    similar: list[int]
    labels: list[int]


_SHAPE = str.maketrans("0123456789", "9" * 10)


def _shape(token: str) -> str:
    """The token with digits as 9 and runs of letters as one a."""
    return re.sub(r"[^\W\d_]+", "a", token[:40].translate(_SHAPE))


def read_tokens(text: str, spans: list[Span]) -> Tokens:
    bounds, shapes, similar, labels, last = [], [], [], [], {}
    spans, near = sorted(spans), 0
    for m in _TOKEN.finditer(text):
        start, end = m.start(), m.start() + len(m.group().rstrip(".,;:!?"))
        if start >= end:
            continue
        while near < len(spans) and spans[near][1] <= start:
            near += 1
        inside = near < len(spans) and spans[near][0] < end
        token = text[start:end]
        digits = re.sub(r"[^0-9]", "", token)
        key = digits[-7:] if len(digits) >= 7 else token.lower()
        similar.append(last.get(key, -1))
        last[key] = len(bounds)
        bounds.append((start, end))
        shapes.append(_shape(token))
        labels.append(spans[near][2] if inside else NONE)
    return Tokens(bounds, shapes, similar, labels)


@dataclass(frozen=True)
class Field:
    """Log potentials: of a label given the token's shape, of neighbouring
    labels, and of the labels of similar tokens."""

    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities of every token. Tokens that the patterns
        label keep their label."""
        count, labels = len(tokens.bounds), np.array(tokens.labels)
        own = np.array([self.shapes.get(s, self.unknown) for s in tokens.shapes])
        fixed = np.flatnonzero(labels != NONE)
        own[fixed] = -50.0
        own[fixed, labels[fixed]] = 0.0
        back = np.array(tokens.similar)
        linked = np.flatnonzero(back >= 0)
        first = np.concatenate([np.arange(count - 1), back[linked]])
        second = np.concatenate([np.arange(1, count), linked])
        pair = np.concatenate([np.repeat(self.chain[None], count - 1, 0), np.repeat(self.skip[None], len(linked), 0)])
        source, target = np.concatenate([first, second]), np.concatenate([second, first])
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        reverse = np.roll(np.arange(len(source)), len(first))
        messages = np.zeros((len(source), NONE + 1))
        total = own.copy()
        for _ in range(ROUNDS):
            sent = total[source] - messages[reverse]
            new = np.logaddexp.reduce(sent[:, :, None] + pair, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            messages = (messages + new) / 2
            total = own.copy()
            np.add.at(total, target, messages)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def _learn(texts: Iterator[str]) -> Field:
    shapes: dict[str, np.ndarray] = {}
    seen, chain, skip = np.ones(NONE + 1), np.ones((NONE + 1, NONE + 1)), np.eye(NONE + 1) * 9 + 1
    for text in texts:
        tokens = read_tokens(text, clear_spans(text))
        for i, (shape, label) in enumerate(zip(tokens.shapes, tokens.labels)):
            shapes.setdefault(shape, np.full(NONE + 1, 0.1))[label] += 1
            seen[label] += 1
            if i:
                chain[tokens.labels[i - 1], label] += 1
            if tokens.similar[i] >= 0:
                skip[tokens.labels[tokens.similar[i]], label] += 1
    share = seen / seen.sum()

    def affinity(pairs: np.ndarray) -> np.ndarray:
        joint = (pairs + pairs.T) / (2 * pairs.sum())
        margin = joint.sum(axis=1)
        return np.log(joint / np.outer(margin, margin))

    known = {s: np.log(c / c.sum()) for s, c in shapes.items() if c.sum() >= 5}
    return Field(known, np.log(share * 0.1 + np.eye(NONE + 1)[NONE] * 0.9), affinity(chain), affinity(skip))


def fit_field(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Field:
    """Learn from at most ``sample_rows`` texts with a digit or an at sign,
    picked by a hash of the text; only the parts around those are read."""
    around = F.regexp_extract_all("text", F.lit(r"(?:\S{1,40}\s){0,2}\S{0,40}[0-9@]\S{0,40}(?:\s\S{1,40}){0,3}"), F.lit(0))
    some = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("turn"), "text")
    picked = some.orderBy("turn").limit(sample_rows).select(F.array_join(around, "\n"))
    return _learn(row[0] for row in picked.toLocalIterator())


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The clear spans, and those together with the ones the field adds."""
    clear = clear_spans(text)
    tokens = read_tokens(text, clear)
    if NONE not in tokens.labels:
        return clear, clear
    added: list[Span] = []
    sure = field.beliefs(tokens)
    for (start, end), label, belief in zip(tokens.bounds, tokens.labels, sure):
        kind = int(belief.argmax())
        if label == NONE and kind != NONE and belief[kind] >= SURE:
            if added and added[-1][2] == kind and text[added[-1][1] : start] == " ":
                added[-1] = (added[-1][0], end, kind)
            else:
                added.append((start, end, kind))
    return clear, sorted(clear + added, key=lambda s: (s[0], s[2]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def personal_data(field: Field, text: Column) -> Column:
    """Spans of personal data in whole texts (null: none), as a struct:
    ``counts`` of the clear spans by kind, ``clear`` and ``spans`` as
    ``kind:start:end`` joined by commas. Places count code points."""

    @pandas_udf("counts array<long>, clear string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if not text or not _HINT.search(text):
                rows.append(([0] * len(KINDS), "", ""))
                continue
            clear, spans = all_spans(text, field)
            kinds = Counter(kind for _, _, kind in clear)
            rows.append(([kinds[k] for k in range(len(KINDS))], _written(clear), _written(spans)))
        return pd.DataFrame(rows, columns=["counts", "clear", "spans"])

    return find(text)
