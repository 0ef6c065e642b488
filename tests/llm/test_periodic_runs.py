"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chequer.llm.jobs import run_digests
from chequer.llm.periodic_runs import find_runs, lyndon_lengths, periodic_runs


def every_run(codes: list, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    found, covered = [], set()
    for period in range(1, len(codes) // repeats + 1):
        differ = [-1, *(i for i in range(len(codes) - period) if codes[i] != codes[i + period]), len(codes) - period]
        for before, after in zip(differ, differ[1:]):
            start, length = before + 1, after - before - 1 + period
            if length >= max(least, repeats * period) and (start, length) not in covered:
                covered.add((start, length))
                found.append((start, length, period))
    return sorted(found)


periodic = st.builds(
    lambda head, part, times, tail: head + part * times + tail,
    *(st.lists(st.integers(0, 2), max_size=5), st.lists(st.integers(0, 2), min_size=1, max_size=4)),
    *(st.integers(1, 8), st.lists(st.integers(0, 2), max_size=5)),
)


@settings(max_examples=400, deadline=None)
@given(periodic)
def test_runs_and_lyndon_words_equal_a_plain_search(codes):
    assert find_runs(np.array(codes)) == every_run(codes)
    ends = [next((j for j in range(i + 1, len(codes)) if codes[j:] < codes[i:]), len(codes)) for i in range(len(codes))]
    assert lyndon_lengths(codes) == [end - i for i, end in enumerate(ends)]


def test_odd_texts_and_tables(spark):
    texts = [None, "", " \t\n", "x " * 5, "x " * 6, "say it again " * 4 + "now", "a b " * 4 + "c " * 7, "é è " * 6]
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(4, texts[4], "other"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = every_run(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    assert sorted(found, key=str) == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
    longest = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(docs).collect()}
    assert longest[0] == (0, None, None, None, None)
    assert longest[5] == (1, 0, 12, 3, 4000)
    assert longest[6] == (2, 0, 8, 2, 4000)


def test_a_long_text_of_many_repeats(spark):
    words = [f"w{i % 3000}" for i in range(60_000)]
    found = periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(run) for run in found.runs] == [(0, 60_000, 3000)]
    assert found.collapsed == " ".join(words[:3000])
