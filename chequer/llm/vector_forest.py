"""Nearest neighbours by inner product, from a forest of random-projection trees.

Each tree halves the vectors again and again by a random direction. A query
walks all trees with one priority queue: it always opens the node whose
cutting planes it has crossed by the smallest margin, whichever tree it
belongs to, until it has reached a fixed number of leaves. That number is
measured on the sample that the trees are fitted on: the more the vectors
cluster, the fewer leaves are needed. Queries and vectors then meet leaf by
leaf, and the vectors there are ranked by their exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

TREES = 2
LEAF_VECTORS = 2_000
SLICE_VECTORS = 32_000
SAMPLE_ROWS = 20_000
PROBES = 200
MOST_VISITS = 64


@dataclass(frozen=True)
class Forest:
    """``planes[t]`` and ``heights[t]`` cut the nodes of tree ``t``; node
    ``k`` has the children ``2k + 1`` and ``2k + 2``. ``reach`` is the
    largest vector length."""

    planes: np.ndarray
    heights: np.ndarray
    depth: int
    reach: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add a coordinate that gives all vectors one length, so that the
        largest inner product is also the smallest angle."""
        rest = self.reach**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over all trees."""
        lifted, out = self.lift(vectors), []
        for tree, (planes, heights) in enumerate(zip(self.planes, self.heights)):
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", lifted, planes[node]) >= heights[node]
                node = 2 * node + 1 + side
            out.append(node - (2**self.depth - 1) + tree * 2**self.depth)
        return np.stack(out, axis=1)

    def search(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves, of all trees, that the query is nearest to."""
        inner = 2**self.depth - 1
        margins = (self.planes[:, :, :-1] @ query - self.heights).tolist()
        queue, found = [(0.0, tree, 0) for tree in range(len(self.planes))], []
        while queue and len(found) < count:
            crossed, tree, node = heappop(queue)
            if node >= inner:
                found.append(node - inner + tree * (inner + 1))
                continue
            margin = margins[tree][node]
            heappush(queue, (max(crossed, margin), tree, 2 * node + 1))
            heappush(queue, (max(crossed, -margin), tree, 2 * node + 2))
        return found


def fit_forest(sample: np.ndarray, rows: int, reach: float, seed: int = 7) -> Forest:
    """Trees for ``rows`` vectors whose cuts are medians of a sample."""
    deepest = max(0, int(np.log2(max(1, len(sample) / 16))))
    depth = min(deepest, max(0, int(np.ceil(np.log2(max(1, rows / LEAF_VECTORS))))))
    draw, width = np.random.default_rng(seed), sample.shape[1] + 1
    planes = np.zeros((TREES, 2**depth - 1, width))
    heights = np.zeros((TREES, 2**depth - 1))
    lifted = Forest(planes, heights, depth, reach).lift(sample)
    for tree in range(TREES):
        parts = {0: lifted}
        for node in range(2**depth - 1):
            here = parts.pop(node)
            plane = draw.normal(size=width)
            if len(here) > 1:
                a, b = here[draw.integers(len(here), size=2)]
                plane = a - b if (a != b).any() else plane
            planes[tree, node] = plane / np.linalg.norm(plane)
            side = here @ planes[tree, node]
            heights[tree, node] = np.median(side) if len(side) else 0
            parts[2 * node + 1] = here[side < heights[tree, node]]
            parts[2 * node + 2] = here[side >= heights[tree, node]]
    return Forest(planes, heights, depth, reach)


def plan_visits(forest: Forest, sample: np.ndarray, k: int, recall: float) -> tuple[Forest, int]:
    """How many leaves to visit so that ``recall`` of the ``k`` nearest are found.

    Vectors of the sample look for their neighbours in the sample; those are
    further away than the neighbours among all rows, and so harder to find.
    Where this takes more than ``MOST_VISITS`` leaves, the trees are cut lower
    down: larger leaves find as much, and fewer copies of a query travel.
    """
    probes = sample[:PROBES]
    scores = probes @ sample.T
    scores[np.arange(len(probes)), np.arange(len(probes))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    for depth in range(forest.depth, -1, -1):
        cut = Forest(forest.planes[:, : 2**depth - 1], forest.heights[:, : 2**depth - 1], depth, forest.reach)
        leaves = len(cut.planes) * 2**depth
        homes, turn, turns = cut.leaves(sample), np.zeros(leaves, dtype=np.int64), []
        for probe, neighbours in zip(probes, near):
            turn[cut.search(probe, leaves)] = np.arange(1, leaves + 1)
            turns.append(turn[homes[neighbours]].min(axis=1))
        found = np.concatenate(turns) if turns else np.zeros(0)
        visits = int(np.quantile(found, recall, method="higher")) if len(found) else leaves
        if visits <= MOST_VISITS:
            break
    return cut, visits


def _matrix(vectors) -> np.ndarray:
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors])


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _column_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, without nulls, as rows."""
    numbers = pa.concat_arrays([chunk.flatten() for chunk in vectors.chunks])
    return numbers.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def nearest_in_leaf(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of the ``k`` nearest of ``vectors``, itself left out."""
    ids, asking = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    stored, asked = _column_matrix(vectors.column("vector")), _column_matrix(queries.column("vector"))
    for start in range(0, len(asked), 128):
        part = slice(start, start + 128)
        for query_id, query, rough in zip(asking[part].tolist(), asked[part], asked[part] @ stored.T):
            rough[ids == query_id] = -np.inf
            if len(rough) > k:
                # Products of one pair can differ in the last bits; keep all that may belong to the best.
                limit = np.partition(rough, -k)[-k]
                near = np.flatnonzero(rough >= limit - 1e-9 * max(1.0, abs(limit)))
            else:
                near = np.arange(len(rough))
            near = near[np.isfinite(rough[near])]
            exact = (stored[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            yield query_id, ids[near][best], exact[best]


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest vectors found for every query row.

    ``rows`` has ``vec_id`` and ``vector``; queries are the rows where
    ``is_query`` holds. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the inner product; equal scores go to the smaller id. The
    forest is fitted on at most ``SAMPLE_ROWS`` rows and indexes every row; it
    is searched as far as that sample needs to find ``recall`` of its nearest.
    Vectors that are null, zero, hold null or non-finite numbers, or differ in
    length from most others take no part, nor do rows without an id.
    """
    usable = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).select("vec_id", "vector", is_query.alias("asks"))
    length = usable.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    usable = usable.where(F.size("vector") == length)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, reach = usable.agg(F.count("*"), F.max(norm)).first()
    picked = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample = _matrix([r[0] for r in picked]) if picked else np.zeros((0, length))
    forest, visits = plan_visits(fit_forest(sample, count, reach or 0.0), sample, k, recall)
    shared = rows.sparkSession.sparkContext.broadcast(forest)  # at most SAMPLE_ROWS / 16 planes for each tree
    # Large leaves are searched in slices.
    slices = max(1, -(-count // (2**forest.depth * SLICE_VECTORS)))

    @pandas_udf("array<long>")
    def leaves_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.leaves(_matrix(vectors))))

    @pandas_udf("array<long>")
    def leaves_near(vectors: pd.Series) -> pd.Series:
        return pd.Series([shared.value.search(v, visits) for v in _matrix(vectors)])

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    index = distinct.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"), F.explode(leaves_of("vector")).alias("leaf")
    )
    queries = usable.where("asks").select("vec_id", "vector", F.explode(leaves_near("vector")).alias("leaf"))
    queries = queries.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))))

    def search(asking: pa.Table, stored: pa.Table) -> pa.Table:
        found = list(nearest_in_leaf(asking, stored, k)) if asking.num_rows and stored.num_rows else []
        bounds = np.cumsum([0, *(len(ids) for _, ids, _ in found)])
        order = -np.concatenate([np.zeros(0), *(scores for _, _, scores in found)])
        ids = np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in found)])
        near = pa.StructArray.from_arrays([pa.array(order), pa.array(ids)], ["order", "vec_id"])
        near = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), near)
        return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()), "near": near})

    met = queries.groupBy("leaf", "slice").cogroup(index.groupBy("leaf", "slice"))
    near = met.applyInArrow(search, "query_id long, near array<struct<order: double, vec_id: long>>")
    merged = near.groupBy("query_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))).alias("near"))
    return merged.select("query_id", F.posexplode(F.slice("near", 1, k))).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.order")).alias("score")
    )
