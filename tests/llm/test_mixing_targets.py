"""Shares that a caller asks for are met, by either way of scaling."""

from __future__ import annotations

import pytest

from chequer.llm import mixing


def test_given_shares_are_met(spark):
    cells = [(s, lang, t, 100 + 37 * i % 90) for i, (s, lang, t) in enumerate(
        (s, lang, t) for s in ("web", "books", None) for lang in ("en", "de") for t in ("0", "1")
    )]
    table = spark.createDataFrame(cells, "source string, lang string, topic string, n_words long")
    words = {cell[:3]: cell[3] for cell in cells}
    targets = {"lang": {"en": 0.7, "unseen": 0.0}, "source": {None: 0.2}}
    found = []
    for local_cells in (12, 11):
        chances = {tuple(r)[:3]: r[3] for r in mixing.cell_chances(table, 0.3, 0.7, local_cells, targets).collect()}
        kept = {cell: chance * words[cell] for cell, chance in chances.items()}
        total = sum(kept.values())
        assert total == pytest.approx(0.3 * sum(words.values()), rel=1e-4)
        assert sum(n for cell, n in kept.items() if cell[1] == "en") / total == pytest.approx(0.7, abs=1e-4)
        assert sum(n for cell, n in kept.items() if cell[0] is None) / total == pytest.approx(0.2, abs=1e-4)
        found.append(chances)
    assert found[0] == pytest.approx(found[1], abs=1e-4)
