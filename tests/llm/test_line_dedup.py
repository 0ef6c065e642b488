"""Repeated runs of lines against a plain search over all earlier places."""

from __future__ import annotations

import random

from chequer.llm.line_dedup import repeated_lines


def plain_search(texts):
    """Lines in a run of two or more that stands earlier, by document and place."""
    seen, found = set(), {}
    for doc_id, text in sorted(texts):
        lines = [(i, line.rstrip("\r")) for i, line in enumerate((text or "").split("\n")) if line.strip()]
        found[doc_id] = set()
        for (i, one), (j, two) in zip(lines, lines[1:]):
            if (one, two) in seen:
                found[doc_id] |= {i, j}
            seen.add((one, two))
    return {doc_id: sorted(numbers) for doc_id, numbers in found.items()}


def test_repeated_runs_equal_a_plain_search(spark):
    draw = random.Random(11)
    texts = [
        (i, draw.choice(["\n", "\r\n"]).join(draw.choices([*"abcdefghijklmnop", "", " "], k=draw.randrange(12))))
        for i in range(300)
    ]
    texts += [(300, "z\nz\nz\nz"), (301, "\r\n\r\n\r\n"), (302, None), (303, "\n".join(f"line {i % 4000}" for i in range(9000)))]
    docs = spark.createDataFrame([(*row, 0, "x") for row in texts], "doc_id long, text string, row int, fingerprint string")
    rows = repeated_lines(docs.repartition(5)).collect()
    assert {r["doc_id"]: r["repeated"] for r in rows} == plain_search(texts)
    assert {r["doc_id"]: r["n_lines"] for r in rows if r["doc_id"] >= 300} == {300: 4, 301: 0, 302: 0, 303: 9000}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert repeated_lines(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a\nb"), (1, "a\nb"), (1, "a\nb")]  # the row without an id comes first
    found = repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["repeated"]) for r in found) == [(0, []), (1, [0, 1]), (1, [0, 1])]
