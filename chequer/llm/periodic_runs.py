"""Periodic runs of words in texts, such as a phrase printed over and over.

A run is a stretch of words that repeats with some period and can be extended
on neither side. Every run holds a Lyndon word as long as its period (a word
smaller than all of its own suffixes) under one of the two orders of the
alphabet. So the longest Lyndon word at each place, under both orders, names
all candidates; each is then extended as far as words one period apart agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chequer.llm.words import text_chunks

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    This is the first phase of Baier's suffix sorter. Suffixes are grouped by
    a shared prefix, at first one letter. Groups are handled from the highest
    down: each member extends the nearest earlier suffix of a lower group by
    its own prefix, and extended suffixes move to a new group just above their
    old one. When a group's turn comes, its prefix is the Lyndon word sought.
    """
    n, by_code = len(codes), defaultdict(list)
    for i, code in enumerate(codes):
        by_code[code].append(i)
    groups = [by_code[code] for code in sorted(by_code)]
    group = [0] * n
    for g, members in enumerate(groups):
        for i in members:
            group[i] = g
    prefix = [1] * len(groups)
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    lengths, g = [1] * n, len(groups) - 1
    while g >= 0:
        times: dict[int, int] = {}
        size = prefix[g]
        for i in groups[g]:
            if group[i] != g:
                continue
            lengths[i] = size
            j, k = left[i], right[i]
            if k < n:
                left[k] = j
            if j >= 0:
                right[j] = k
                times[j] = times.get(j, 0) + 1
        moved = defaultdict(list)
        for j, count in times.items():
            moved[-count, group[j]].append(j)
        for (count, low), members in sorted(moved.items()):
            new, high = len(groups), above[low]
            groups.append(sorted(members))
            prefix.append(prefix[low] - count * size)
            below.append(low)
            above.append(high)
            above[low] = below[high] = new
            for j in members:
                group[j] = new
        g = below[g]
    return lengths


def find_runs(codes: np.ndarray, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` words and ``repeats`` periods, as
    (start, length, period) in ascending order; ``repeats`` is 3 or more."""
    n, found = len(codes), set()
    for order in (codes, -codes):
        lengths = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        places = np.flatnonzero((np.arange(n) + lengths < n) & (repeats * lengths <= n))
        # In a run of three periods and more, two such words follow each other.
        places = places[lengths[places + lengths[places]] == lengths[places]]
        for period in np.unique(lengths[places]).tolist():
            differ = np.flatnonzero(codes[period:] != codes[:-period])
            closed = np.concatenate([[-1], differ, [n - period]])
            after = np.searchsorted(differ, places[lengths[places] == period]) + 1
            for start, end in set(zip((closed[after - 1] + 1).tolist(), (closed[after] + period).tolist())):
                if end - start >= max(least, repeats * period):
                    found.add((start, end - start, period))
    return sorted(found)


def repetitive_stretches(codes: np.ndarray, first: np.ndarray, least: int = 6, repeats: int = 4) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which no run can have a word.

    Text ``d`` has the words ``first[d]`` to ``first[d + 1]``. Each word of a
    run stands again within one period, so within a ``repeats``-th of any
    stretch that holds the run. Words without such a neighbour cut the
    stretches until none is left to cut.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((codes, text))
    same = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    gaps = np.where(same, np.diff(order), len(codes) + 1)
    nearest = np.full(len(codes), len(codes) + 1)
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    places = np.arange(len(codes))
    while len(places):
        cut = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) > 0)) + 1
        starts, ends = np.concatenate([[0], cut]), np.concatenate([cut, [len(places)]])
        size = ends - starts
        kept = np.repeat(size, size) >= np.maximum(least, repeats * nearest[places])
        if kept.all():
            return list(zip(places[starts].tolist(), (places[ends - 1] + 1).tolist()))
        places = places[kept]
    return []


def collapse(texts: pa.Array, least: int = 6, repeats: int = 4) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repeats of any run."""
    words = [text.split() for text in texts.fill_null("").cast(pa.binary()).to_pylist()]
    first = np.cumsum([0, *map(len, words)])
    flat = pa.array([word for text in words for word in text], pa.binary()).dictionary_encode()
    codes = flat.indices.to_numpy().astype(np.int64)
    runs: list[list[dict]] = [[] for _ in words]
    for start, end in repetitive_stretches(codes, first, least, repeats):
        text = int(np.searchsorted(first, start, side="right")) - 1
        for place, length, period in find_runs(codes[start:end], least, repeats):
            runs[text].append({"start": start - int(first[text]) + place, "length": length, "period": period})
    for text, found in enumerate(runs):
        if found:
            kept = np.ones(len(words[text]), dtype=bool)
            for run in found:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words[text] = [words[text][i] for i in np.flatnonzero(kept)]
    return runs, [b" ".join(text) for text in words]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", repeats: int = 4) -> DataFrame:
    """The periodic runs of every text, and the text without their repeats.

    Returns one row per row of ``docs``: its id as ``doc_id``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``, the words that stand in no run after its first period,
    joined by one space each. Words are what ASCII white space separates. A
    run has ``repeats`` periods and six words at least. A null text is empty:
    no runs, and an empty collapsed text. Each text is handled alone, so hot
    ids, repeated rows and other columns do not matter.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text", 1 << 20):
                runs, collapsed = collapse(rows.column("text"), repeats=repeats)
                columns = [rows.column("doc_id"), pa.array(runs, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
