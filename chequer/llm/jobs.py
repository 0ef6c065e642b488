"""One ``(spark, root)`` entry point per operator, over the whole tables in
``root`` and with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.llm import (
    decontaminate,
    lattice_dedup,
    line_dedup,
    mixing,
    ngram_join,
    packed_ids,
    periodic_runs,
    personal_data,
    phrases,
    quality,
    sharding,
    token_counts,
    vector_forest,
)
from chequer.session import work_folder

WORD_END_TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
END_ID = 2
GOOD_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token ids and return each document's
    place and checksum as read back from the files."""
    path = work_folder(spark, "token-ids")
    packed_ids.write_packed_ids(
        _table(spark, root, "documents"), path, tokenizer_file(WORD_END_TOKENIZER), END_ID
    )
    return packed_ids.read_checksums(spark, path)


def held_out() -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality with a model learned from the labels
    of the documents that are not held out; 0.3 and above counts as good."""
    docs = _table(spark, root, "documents")
    model = quality.fit_quality(docs, _table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report the benchmark items that stand in each document."""
    found = decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share nine tenths of their three-word runs."""
    return ngram_join.similar_documents(_table(spark, root, "documents"), n=3, percent=90)


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into eight shards of nearly equal bytes and return
    where each one stands."""
    path = work_folder(spark, "shards")
    sharding.write_shards(_table(spark, root, "documents"), path, shards=8)
    return sharding.read_shards(spark, path).select(
        "doc_id",
        "size",
        F.crc32(F.encode(F.coalesce("document.text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = _table(spark, root, "embeddings").select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    return vector_forest.nearest_vectors(rows, F.col("vec_id") % 20 == 0, k=20)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the clear spans,
    and all spans with those added from context."""
    docs = _table(spark, root, "documents")
    found = personal_data.personal_data(personal_data.fit_field(docs), F.col("text"))
    counts = [F.col("found.counts")[i].alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", *counts, F.sha2("found.clear", 256).alias("base_sha256"), "found.spans"
    )


def repeated_line_runs(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every document that repeat an earlier run of lines."""
    return line_dedup.repeated_lines(_table(spark, root, "documents"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = token_counts.read_pieces(tokenizer_file(PIECES))
    return token_counts.text_token_counts(_table(spark, root, "documents"), pieces)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance in a mix of half the words, and the draw."""
    mixed = mixing.mixing_chances(_table(spark, root, "documents"), keep=0.5)
    return mixed.select(
        "document.doc_id", "document.source", "document.lang", "topic", "n_words", "probability", "kept"
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group the embeddings of each label that are nearly equal; the one with
    the smallest id of each group is kept."""
    rows = _table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    return lattice_dedup.near_vectors(rows, cosine=0.98).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def telling_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return phrases.top_phrases(phrases.collocations(_table(spark, root, "documents")), 2000)


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of periodic runs, the longest one, and
    digests of all runs and of the text without their repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs.periodic_runs(docs).select("*", longest.alias("longest"))
    start, length, period = -F.col("longest")["col2"], F.col("longest")["length"], F.col("longest")["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
