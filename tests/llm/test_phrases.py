"""Phrase scores against counts of every phrase."""

from __future__ import annotations

import re
from collections import Counter

from chequer.llm import phrases
from tests.conftest import data_dir


def counted_plainly(rows: list[tuple], least: int, count: int, longest: int = 5) -> set[tuple]:
    found, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(parts)
            found.update((lang, *parts[i : i + k]) for k in range(1, longest + 1) for i in range(len(parts) - k + 1))
    long = {key: a for key, a in found.items() if a >= least and len(key) > 2}
    covered = {
        (lang, *parts[i : i + k])
        for (lang, *parts), a in long.items()
        for k in range(2, len(parts))
        for i in range(len(parts) - k + 1)
        if a >= found[(lang, *parts[i : i + k])]
    }
    scored: dict[str, list] = {}
    for (lang, *parts), a in long.items():
        if (lang, *parts) not in covered:
            cuts = [(found[(lang, *parts[:k])], found[(lang, *parts[k:])]) for k in range(1, len(parts))]
            score, k = min((1000 * a * words[lang] // (left * right), k) for k, (left, right) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(parts).encode(), *cuts[k]))
    return {
        (lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
        for lang, rows in scored.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:count], 1)
    }


def test_phrases_of_all_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = {tuple(r) for r in phrases.top_phrases(phrases.collocations(docs, least=8), 300).collect()}
    assert found == counted_plainly([(r.lang, r.text) for r in docs.collect()], 8, 300)
    assert len(found) > 300


def test_odd_texts_small_chunks_and_hot_words(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 50)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 500)
    texts = ["a b a b a b a b", "New\tYork, new york! NEW  YORK\r\nnew york", None, "", " ,.\n", "É é é", "the the the the the", "one"]
    rows = [(["en", None, "fr"][i % 3], text, "x") for i, text in enumerate(texts * 9)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string")
    found = {tuple(r) for r in phrases.top_phrases(phrases.collocations(docs, least=3), 50).collect()}
    assert found == counted_plainly([row[:2] for row in rows], 3, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_past_64_bits(spark):
    rows = [(10**12 + 7, 3 * 10**14 + 1, 10**12 + 9, 10**13 + 3), (100, 10**15, 100, 100), (5 * 10**9, 10**10, 10**10, 5 * 10**9)]
    table = spark.createDataFrame(rows, "a long, n long, l long, r long")
    scores = [r[0] for r in table.select(phrases.association("a", "n", "l", "r")).collect()]
    assert scores == [1000 * a * n // (left * right) for a, n, left, right in rows]
