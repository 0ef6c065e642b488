"""Near-copies among vectors, found through cells of the E8 lattice.

A fixed random rotation is cut into four tables of sixteen directions each.
If two unit vectors are within some distance, then in at least one table
their projections are within half of it. There, a projection is hashed by
the lattice points nearest to its two halves of eight numbers, and also by
those of all neighbouring cells within a quarter of the distance. The two
vectors so meet in the cell that holds the midpoint of their projections: no
pair is missed, and each is counted in one cell only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.llm.components import connected_components
from chequer.llm.storage import saved
from chequer.llm.words import scramble

TABLES = 4
CELL_MEMBERS = 1_000  # compared in one block; fuller cells are cut into slices
BUCKET_ROWS = 50_000  # cells that one call compares, together
SKETCH = 127  # projections are first compared as whole numbers of this many steps


def _short_lattice_vectors() -> np.ndarray:
    """The 2,400 E8 vectors of length up to 2: whole numbers or all halves, with even sum."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) in (2, 4)]
    single = [tuple(2 * sign * (i == j) for i in range(8)) for j in range(8) for sign in (-1, 1)]
    halves = [v for v in product((-0.5, 0.5), repeat=8)]
    longer = [tuple(x * (3 if i == j else 1) for i, x in enumerate(v)) for v in halves for j in range(8)]
    return np.array([*whole, *single, *(v for v in [*halves, *longer] if sum(v) % 2 == 0)])


AROUND = _short_lattice_vectors()
_LENGTHS = np.sqrt((AROUND**2).sum(axis=1))


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        off = x - near
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(off[odd]).argmax(axis=1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _points_within(x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row the lattice points whose cells may lie within ``reach``
    (below 0.44): the row, the point, and a lower bound of the distance."""
    centre = nearest_lattice_points(x)
    away = _LENGTHS / 2 - (x - centre) @ (AROUND / _LENGTHS[:, None]).T
    row, other = np.nonzero(away <= reach)
    rows = np.concatenate([np.arange(len(x)), row])
    order = np.argsort(rows, kind="stable")
    points = np.concatenate([centre, centre[row] + AROUND[other]])
    return rows[order], points[order], np.concatenate([np.zeros(len(x)), np.maximum(away[row, other], 0)])[order]


@dataclass(frozen=True)
class LatticeTables:
    """Hash tables for unit vectors whose cosine is at least ``cosine``.

    ``reach`` is how far around a projection cells are probed, in lattice
    units: the larger, the finer the cells."""

    width: int
    cosine: float
    reach: float

    @property
    def near(self) -> float:
        """Two such vectors are this near in one table at least."""
        return float(np.sqrt((2 - 2 * self.cosine) / TABLES)) + 1e-9

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Projections by table: rows, tables, sixteen numbers each."""
        draw = np.random.default_rng(8)
        turned = np.linalg.qr(draw.normal(size=(self.width, min(self.width, 16 * TABLES))))[0]
        padded = np.zeros((self.width, 16 * TABLES))
        padded[:, : turned.shape[1]] = turned
        return np.einsum("ij,jk->ik", vectors, padded).reshape(-1, TABLES, 16)

    def _scaled(self, part: np.ndarray) -> np.ndarray:
        return part * (2 * self.reach / self.near) + np.linspace(0.1, 0.9, 16)

    def _key(self, table: int, points: np.ndarray) -> np.ndarray:
        """A 62-bit hash of each cell; its lowest two bits are the table."""
        key = np.full(len(points), table, dtype=np.uint64)
        for column in (2 * points).astype(np.int64).T:
            key = scramble(key * np.uint64(3) + column.astype(np.uint64))
        return ((key >> np.uint64(2)) & ~np.uint64(3) | np.uint64(table)).astype(np.int64)

    def cell(self, table: int, part: np.ndarray) -> np.ndarray:
        """The cell that holds each projection."""
        x = self._scaled(part)
        return self._key(table, np.hstack([nearest_lattice_points(x[:, :8]), nearest_lattice_points(x[:, 8:])]))

    def cells_around(self, table: int, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cells within reach of each projection: its row, and the cell."""
        x, reach = self._scaled(part), self.reach + 1e-6
        row, point, away = _points_within(x[:, :8], reach)
        other_row, other_point, other_away = _points_within(x[:, 8:], reach)
        first = np.searchsorted(other_row, np.arange(len(x) + 1))
        times = np.diff(first)[row]
        left = np.repeat(np.arange(len(row)), times)
        right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + first[row[left]]
        met = away[left] ** 2 + other_away[right] ** 2 <= reach**2
        left, right = left[met], right[met]
        return row[left], self._key(table, np.hstack([point[left], other_point[right]]))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def _segments(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the runs of equal keys, longer than one row."""
    changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    cuts = np.concatenate([[0], np.flatnonzero(changed) + 1, [len(keys[0])]])
    for i in np.flatnonzero(np.diff(cuts) > 1):
        yield int(cuts[i]), int(cuts[i + 1])


def near_pairs(vectors: np.ndarray, side: np.ndarray, cell: int, tables: LatticeTables) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that link and whose place to be counted is ``cell``.
    With two values in ``side``, only pairs across them."""
    parts, left, right = tables.project(vectors), [], []
    table, across = cell & 3, side.min() != side.max()
    for start in range(0, len(vectors), 64):
        rough = vectors[start : start + 64] @ vectors[start:].T
        a, b = np.nonzero(np.triu(rough >= tables.cosine - 1e-9, 1))
        a, b = a + start, b + start
        if across:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        apart = np.einsum("ijk,ijk->ij", parts[a] - parts[b], parts[a] - parts[b]) <= tables.near**2
        here = (apart.argmax(axis=1) == table) & (np.einsum("ij,ij->i", vectors[a], vectors[b]) >= tables.cosine)
        a, b = a[here], b[here]
        here = tables.cell(table, (parts[a, table] + parts[b, table]) / 2) == cell
        left.append(a[here])
        right.append(b[here])
    return np.concatenate(left), np.concatenate(right)


def _smallest_linked(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through the pairs."""
    low = ids.copy()
    while True:
        before = low.copy()
        both = np.minimum(low[left], low[right])
        np.minimum.at(low, left, both)
        np.minimum.at(low, right, both)
        if (low == before).all():
            return low


def _links(rows: DataFrame, tables: LatticeTables) -> DataFrame:
    """Links of distinct vectors (``vec_id``, ``label``, ``vector``,
    ``copies``): rows of ``vec_id``, a number of linked ``others`` and a linked
    id ``low``. The numbers of a vector add up; its lows connect its group."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                parts = tables.project(_unit(part.column("vector")))
                for table in range(TABLES):
                    row, cell = tables.cells_around(table, parts[:, table])
                    sketch = np.rint(parts[:, table] * SKETCH).astype(np.int8)
                    sketches = pa.array([s.tobytes() for s in sketch], pa.binary())
                    named = part.select(["vec_id", "label"]).take(pa.array(row))
                    columns = [*named.columns, pa.array(cell), sketches.take(pa.array(row))]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "cell", "sketch"])

    def with_neighbours(table: pa.Table) -> pa.Table:
        """Members of a cell whose sketch is near another one's."""
        table = table.sort_by([("label", "ascending"), ("cell", "ascending")])
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.int8).reshape(-1, 16).astype(np.float64)
        labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        limit, kept = (SKETCH * tables.near + 4) ** 2 + 1e-6, np.zeros(len(table), dtype=bool)
        square = np.einsum("ij,ij->i", sketch, sketch)
        for start, end in _segments(labels, table.column("cell").to_numpy()):
            own = sketch[start:end]
            apart = square[start:end, None] + square[start:end] - 2 * own @ own.T
            kept[start:end] = (apart <= limit).sum(axis=1) > 1
        return table.filter(pa.array(kept)).select(["vec_id", "label", "cell"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("label", "cell", "low", "high")])
        labels = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
        cell, low, high, side, ids, copies = (table.column(n).to_numpy() for n in ("cell", "low", "high", "slice", "vec_id", "copies"))
        vectors, out = _unit(table.column("vector").combine_chunks()), [np.zeros((3, 0), dtype=np.int64)]
        for start, end in _segments(labels, cell, low, high):
            if low[start] != high[start] and side[start:end].min() == side[start:end].max():
                continue
            left, right = near_pairs(vectors[start:end], side[start:end], int(cell[start]), tables)
            others = np.zeros(end - start, dtype=np.int64)
            np.add.at(others, left, copies[start:end][right])
            np.add.at(others, right, copies[start:end][left])
            linked = others > 0
            smallest = _smallest_linked(ids[start:end], left, right)
            out.append(np.stack([ids[start:end][linked], others[linked], smallest[linked]]))
        return pa.table(dict(zip(("vec_id", "others", "low"), np.concatenate(out, axis=1))))

    kind = rows.schema["label"].dataType.simpleString()
    hashed = saved(rows.select("vec_id", "label", "vector").mapInArrow(hash_vectors, f"vec_id long, label {kind}, cell long, sketch binary"), "lattice-cells")
    members = hashed.groupBy("label", "cell").agg(F.count("*").alias("members")).where("members > 1")
    full = saved(members.where(F.col("members") > CELL_MEMBERS), "full-cells")
    buckets = 1 + hashed.count() // BUCKET_ROWS
    rest = hashed.join(full, ["label", "cell"], "left_anti")
    found = rest.groupBy(F.pmod(F.xxhash64("label", "cell"), F.lit(buckets))).applyInArrow(with_neighbours, f"vec_id long, label {kind}, cell long")
    met = found.withColumn("members", F.lit(1).cast("long")).union(
        hashed.join(full, ["label", "cell"]).select("vec_id", "label", "cell", "members")
    )
    # Each slice of a full cell meets every other slice in a block of its own.
    slices = F.ceil(F.col("members") / CELL_MEMBERS)
    met = met.withColumn("slice", F.pmod(F.xxhash64("vec_id"), slices))
    met = saved(met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))).drop("members"), "lattice-blocks")
    blocks = met.select("*", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))
    buckets = 1 + met.count() // (2 * CELL_MEMBERS)
    placed = blocks.join(rows.select("vec_id", "vector", "copies"), "vec_id")
    return placed.groupBy(F.pmod(F.xxhash64("label", "cell", "low", "high"), F.lit(buckets))).applyInArrow(
        compare, "vec_id long, others long, low long"
    )


def near_vectors(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the vectors of one label whose cosine is at least ``cosine``.

    ``rows`` has ``vec_id``, ``vector`` and ``label``. Returns one row for each
    ``vec_id``: ``n_links``, the other vectors linked to it, and
    ``component_id``, the smallest id that links reach, its own included. All
    links are found. Equal vectors are compared once and count each. Vectors
    without an id or label, that are null, zero, hold null or non-finite
    numbers, or differ in length from most others link with nothing. Of rows
    that share an id, one counts.
    """
    sound = F.expr("forall(vector, x -> x is not null and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)")
    single = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    single = single.select("vec_id", "row.*")
    sound = F.coalesce(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.lit(False))
    hashes = [F.xxhash64("label", "vector").alias("one"), F.xxhash64("vector", "label", F.lit(1)).alias("two")]
    single = saved(single.select("*", sound.alias("sound"), *hashes), "vectors")
    width = single.where("sound").agg(F.mode(F.size("vector"), True)).first()[0] or 1
    sound: Column = F.col("sound") & (F.size("vector") == width)
    equal = single.where(sound).groupBy("one", "two").agg(
        F.min(F.struct("vec_id", "label", "vector")).alias("first"), F.count("*").alias("copies")
    )
    equal = saved(equal.select("one", "two", "first.*", "copies"), "distinct-vectors")
    # Cells shrink as vectors grow in number, so that their members stay about as many.
    reach = min(0.4, 0.1 * max(1.0, equal.count() / 50_000) ** (1 / 16))
    links = saved(_links(equal, LatticeTables(width, cosine, reach)), "vector-links")
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    numbers = links.groupBy("vec_id").agg(F.sum("others").alias("others"))
    known = equal.select("one", "two", "vec_id", "copies").join(numbers, "vec_id", "left")
    known = known.join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "one", "two", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    linked = single.where(sound).select("vec_id", "one", "two").join(known, ["one", "two"]).drop("one", "two")
    alone = single.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone)
