"""From raw documents to packed token ids, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return documents with their own columns; the last returns where each document
stands in the packed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.llm import decontaminate, jobs, mixing, ngram_join, packed_ids, quality
from chequer.llm.storage import saved, small_text_batches
from chequer.session import work_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    small_text_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~jobs.held_out())
    score = quality.quality_score(quality.fit_quality(docs, labels), F.col("text"))
    return docs.where(score >= jobs.GOOD_SCORE)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    small_text_batches(spark)
    groups = ngram_join.similar_documents(docs, n=5, percent=80)
    copies = saved(groups.where("component_id <> doc_id").select("doc_id").distinct(), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    small_text_batches(spark)
    found = decontaminate.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = saved(found.where("n_hit > 0").select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample four fifths of the words, with small sources, languages and
    topics lifted."""
    small_text_batches(spark)
    return mixing.mixing_chances(docs, keep=0.8).where("kept").select("document.*")


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as packed token ids; return their places and checksums."""
    small_text_batches(spark)
    path = work_folder(spark, "token-ids")
    packed_ids.write_packed_ids(docs, path, jobs.tokenizer_file(jobs.WORD_END_TOKENIZER), jobs.END_ID)
    return packed_ids.read_checksums(spark, path)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" / ", " ").replace(" ", "-").lower())
    return docs
