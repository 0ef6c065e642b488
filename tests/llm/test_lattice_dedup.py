"""Near-copies among vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from chequer.llm import lattice_dedup
from chequer.llm.lattice_dedup import near_vectors, nearest_lattice_points


def all_pairs(rows: list[tuple], cosine: float) -> dict:
    """Links and smallest reachable id of every vector."""
    sound = {i: np.array(v, dtype=float) for i, v, label in rows if v and label is not None and None not in v}
    sound = {i: v / np.linalg.norm(v) for i, v in sound.items() if np.isfinite(v).all() and v.any()}
    labels = {i: label for i, _, label in rows}
    near = {
        i: {j for j in sound if j != i and labels[i] == labels[j] and len(v) == len(sound[j]) and v @ sound[j] >= cosine}
        for i, v in sound.items()
    }
    found = {}
    for i in labels:
        reached, new = {i}, {i}
        while new:
            new = {k for j in new for k in near.get(j, ())} - reached
            reached |= new
        found[i] = (len(near.get(i, ())), min(reached))
    return found


def test_lattice_points_are_the_nearest():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(500, 8)) * 2
    point = nearest_lattice_points(x)
    assert ((2 * point) % 2 == (2 * point[:, :1]) % 2).all() and (point.sum(axis=1) % 2 == 0).all()
    others = point[:, None] + lattice_dedup.AROUND
    assert (((x[:, None] - others) ** 2).sum(axis=2).min(axis=1) >= ((x - point) ** 2).sum(axis=1) - 1e-9).all()


@pytest.mark.parametrize("width, cosine, members", [(64, 0.98, 1000), (8, 0.9, 7), (100, 0.7, 20)])
def test_links_equal_all_pairs(spark, monkeypatch, width, cosine, members):
    monkeypatch.setattr(lattice_dedup, "CELL_MEMBERS", members)
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(12, width))
    spread = np.sqrt(1 / cosine - 1) * draw.uniform(0.3, 1.4, size=(150, 1))
    noise = draw.normal(size=(150, width)) * spread
    vectors = (centres[draw.integers(12, size=150)] + noise).tolist()
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[1]], [0.0] * width, [None] * width, None, [], [1.0, 2.0]]
    vectors += [[float("nan")] * width, [float("inf")] + vectors[2][1:]]
    rows = [(7 * i % 1009, v, [0, 0, 0, 1, None][i % 5] if i > 20 else 0) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, cosine).collect()}
    assert found == all_pairs(rows, cosine)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, [1.0, 0.0], "a", 9), (1, [1.0, 0.0], "a", 9), (2, [1.0, 0.0], "a", 9), (None, [1.0, 0.0], "a", 9)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label string, copies int")
    found = near_vectors(table).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1), (2, 1, 1), (None, 0, None)]
    assert near_vectors(table.limit(0)).count() == 0
