"""Nearest neighbours against a full search, and the pipeline end to end."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from tests.conftest import data_dir

from chequer.llm import vector_forest


def test_forest_finds_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(9000, 16)).round(2)
    vectors[100:3000:10] = vectors[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [None, *[1.0] * 15]), (9060, [float("nan")] * 16), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd + [(None, [1.0] * 16)], "vec_id long, vector array<double>")
    found: dict[int, list] = {}
    for r in vector_forest.nearest_vectors(table, F.col("vec_id") % 500 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 9000, 500))
    hits = 0
    for query, near in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(9000), -scores))[:5].tolist()) & set(near))
    assert hits >= 0.9 * 5 * len(found)
    assert vector_forest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_clustered_vectors_need_few_leaves():
    draw = np.random.default_rng(3)
    loose = draw.normal(size=(8000, 32))
    tight = np.repeat(draw.normal(size=(20, 32)), 400, axis=0) + draw.normal(scale=0.01, size=(8000, 32))
    read = []
    for vectors in (loose, draw.permutation(tight)):
        forest = vector_forest.fit_forest(vectors, 64_000, np.linalg.norm(vectors, axis=1).max())
        forest, visits = vector_forest.plan_visits(forest, vectors, k=5, recall=0.95)
        assert 0 < visits <= vector_forest.MOST_VISITS  # copies of a query don't grow with the table
        read.append(visits / 2**forest.depth)
    assert read[1] < 0.5 * read[0]


def test_pipeline_keeps_clean_documents(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.5 * docs.count(), name
    packed = corpus_pipeline.run(spark, root)
    assert 0 < packed.count() < docs.count()
    assert packed.count() == packed.select("start").distinct().count()
