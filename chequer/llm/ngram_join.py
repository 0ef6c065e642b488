"""Link documents whose sets of word n-grams are similar, and group them.

All n-grams get one global order, rare ones first. Two similar sets must
share an n-gram among the first few of each, so only documents that do are
compared. They meet in blocks: an n-gram's block is named after one document
that has it, so near copies, which share most of their n-grams, meet in few
blocks and not in one for each n-gram. Documents that meet only in n-grams of
few documents must share enough of those to be compared at all. In a block the ordered sets of one
side form a prefix tree. It is walked once for all sets of the other side
together, sharing the overlap counted so far between all sets below a node,
and left where too few n-grams remain to reach the threshold.

Documents with equal sets are one document until the end. Every pair in a
block is compared exactly; what leaves a block is not the pairs but as many
links as connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequer.llm.components import connected_components
from chequer.llm.storage import saved
from chequer.llm.words import NON_SPACE, find_words, sequence_hashes, text_chunks

ORDER_BITS = 18
BLOCK_NGRAMS = 1 << 18
BLOCK_SETS = 512
PAIRED_DOCS = 64
MARK_WORDS = 1 << 18


def _ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of every text, in text order, and where each
    text's start. A text of fewer words has one n-gram, all its words."""
    found = find_words(texts, NON_SPACE)
    sizes = np.diff(found.first)
    hashes = sequence_hashes(found.hashes, n)
    room = np.minimum(np.repeat(found.first[1:], sizes) - np.arange(len(found.hashes)), n)
    whole = room[: len(hashes)] == n
    counts = np.maximum(sizes - n + 1, 0)
    out = hashes[whole]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    starts = np.cumsum(counts) - counts
    extra = [sequence_hashes(found.hashes[found.first[i] : found.first[i + 1]], int(sizes[i]))[0] for i in short]
    out = np.insert(out, starts[short], np.array(extra, dtype=np.uint64))
    counts[short] = 1
    return out, np.concatenate([[0], np.cumsum(counts)])


def ngram_order(docs: DataFrame, n: int) -> np.ndarray:
    """Rank of each group of n-grams, groups with fewer occurrences first.

    N-grams fall into ``2 ** ORDER_BITS`` groups by hash. A group with a very
    common n-gram stands out, so common n-grams come last in the order.
    """
    groups = 1 << ORDER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(groups, dtype=np.int64)
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                hashes, _ = _ngrams(rows.column("text"), n)
                total += np.bincount((hashes % np.uint64(groups)).astype(np.int64), minlength=groups)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"group": seen, "times": total[seen]})

    counted = docs.select("text").mapInArrow(count, "group long, times long").groupBy("group").agg(F.sum("times"))
    times = np.zeros(groups, dtype=np.int64)
    for group, total in counted.collect():  # at most 2 ** ORDER_BITS rows
        times[group] = total
    ranks = np.empty(groups, dtype=np.uint64)
    ranks[np.argsort(times, kind="stable")] = np.arange(groups, dtype=np.uint64)
    return ranks


def _ordered_sets(texts: pa.Array, n: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams, as numbers that sort in the global order."""
    hashes, starts = _ngrams(texts, n)
    rank = ranks[hashes % np.uint64(len(ranks))] << np.uint64(64 - ORDER_BITS)
    ordered = rank | hashes >> np.uint64(ORDER_BITS)
    for start, end in zip(starts.tolist(), starts[1:].tolist()):
        yield np.unique(ordered[start:end])


def _describe_sets(docs: DataFrame, n: int, percent: int, ranks) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and
    ``head``, the n-grams of which any similar set must have one."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                sizes, names, heads = [], [], []
                for ngrams in _ordered_sets(rows.column("text"), n, ranks.value):
                    size = len(ngrams)
                    sizes.append(size)
                    names.append(blake2b(ngrams.tobytes(), digest_size=16).digest())
                    heads.append(ngrams[: size + 1 + -percent * size // 100 if size else 0].view(np.int64))
                bounds = np.cumsum([0, *map(len, heads)])
                flat = np.concatenate(heads) if heads else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(names, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)),
                    ],
                    ["doc_id", "n_shingles", "set_id", "head"],
                )

    schema = "doc_id long, n_shingles long, set_id binary, head array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _likely_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Blocks for documents that meet only in rare n-grams and share enough of
    them to be similar. Past the first few n-grams of the longer set, fewer
    remain than the threshold asks for; the rest must be shared among those.

    Each such pair meets in the block of its smaller document or, if both have
    the same smallest partner, in that one's. A group of near copies then is
    one block, and not one for each of its members."""
    groups = members.groupBy("ngram").agg(F.sort_array(F.collect_list(F.struct("doc_id", "n_shingles"))).alias("docs"))
    pairs = F.flatten(
        F.transform(
            "docs",
            lambda a, i: F.transform(F.slice("docs", i + 2, PAIRED_DOCS), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    counted = groups.select(F.inline(pairs)).groupBy("a", "b").agg(F.count("*").alias("shared"))
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    needed = F.ceil(percent * (a + b) / (100 + percent)) - F.ceil(percent * F.greatest(a, b) / 100) + 1
    alike = (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (F.col("shared") >= needed)
    likely = saved(counted.where(alike).select("a", "b"), "likely-pairs")
    smallest = likely.select(F.col("a.doc_id").alias("partner"), F.explode(F.array("a.doc_id", "b.doc_id")).alias("id"))
    smallest = saved(smallest.groupBy("id").agg(F.min("partner").alias("partner")), "smallest-partners")
    of_a, of_b = (smallest.select(F.col("id").alias(f"{x}_id"), F.col("partner").alias(f"{x}_partner")) for x in "ab")
    met = likely.join(of_a, F.col("a.doc_id") == F.col("a_id")).join(of_b, F.col("b.doc_id") == F.col("b_id"))
    block = F.when(F.col("a_partner") == F.col("b_partner"), F.col("a_partner")).otherwise(F.col("a.doc_id"))
    return met.select(block.alias("block"), F.explode(F.array("a", "b")).alias("doc"))


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Which documents are compared where: ``block``, ``left``, ``right``,
    ``own`` and ``doc_id``. A large block is cut into slices, and every two
    slices meet."""
    heads = sets.select("doc_id", "n_shingles", F.explode("head").alias("ngram"))
    same = Window.partitionBy("ngram")
    named = heads.select("*", F.count("*").over(same).alias("docs"), F.min(F.xxhash64("doc_id")).over(same).alias("block"))
    members = saved(named.where("docs > 1"), "shared-ngrams")
    pairs = _likely_pairs(members.where(F.col("docs") <= PAIRED_DOCS), percent)
    members = members.where(F.col("docs") > PAIRED_DOCS).select("block", "doc_id", "n_shingles")
    members = saved(members.union(pairs.select("block", "doc.*")).distinct(), "block-members")
    slices = members.groupBy("block").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS), F.ceil(F.count("*") / BLOCK_SETS))
        .cast("int")
        .alias("slices")
    )
    own = F.pmod(F.xxhash64("doc_id", F.lit("slice")), "slices").cast("int")
    each = members.join(slices, "block").select(
        "block", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    )
    return each.select(
        "block", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "doc_id"
    )


def with_marks(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Add ``marked`` to rows: true if ``wanted`` has their ``key``, and for a few others.

    The keys are marked in ``MARK_WORDS`` words of 64 bits, which every task
    gets. Rows that are not marked need no join on the key, so what is large in
    them stays where it is read; a join of the others settles them."""
    word = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {MARK_WORDS})")
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    placed = rows.withColumn("word", word).join(F.broadcast(marks), "word", "left")
    return placed.select(*rows.columns, (F.coalesce("marks", F.lit(0)).bitwiseAND(bit) != 0).alias("marked"))


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size


def join_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set on the right that has similar sets on the left: its place
    and theirs. Sets are ascending arrays; similar means that the shared
    part is at least ``percent`` of all their n-grams."""
    sizes = np.array([len(s) for s in left])
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    has = np.zeros((len(known) + 1, len(left)), dtype=np.uint8)  # the last row is for n-grams that the left lacks
    for i, ngrams in enumerate(left):
        has[np.searchsorted(known, ngrams[np.isin(ngrams, known, assume_unique=True)]), i] = 1
    order = sorted(range(len(right)), key=lambda i: right[i].byteswap().tobytes())
    path, before = [(0, np.zeros(len(left), dtype=np.int64))], np.zeros(0, np.uint64)
    for i in order:
        ngrams = right[i]
        rows = np.searchsorted(known, ngrams)
        if len(known):
            rows[known[np.minimum(rows, len(known) - 1)] != ngrams] = len(known)
        shared = _common_length(before, ngrams)
        before = ngrams
        while path[-1][0] > shared:
            path.pop()
        depth, overlap = path[-1]
        if depth < shared:
            overlap = overlap + has[rows[depth:shared]].sum(axis=0, dtype=np.int64)
            depth = shared
            path.append((depth, overlap))
        needed = -(-percent * (sizes + len(ngrams)) // (100 + percent))
        while depth < len(ngrams) and (overlap + len(ngrams) - depth >= needed).any():
            step = min(len(ngrams), 2 * depth + 32)
            overlap = overlap + has[rows[depth:step]].sum(axis=0, dtype=np.int64)
            depth = step
        if depth == len(ngrams) and len(similar := np.flatnonzero(overlap >= needed)):
            yield i, similar


def _links_of_block(ids: list[int], own: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar documents of two slices."""
    first = min(own)
    left = [i for i, s in enumerate(own) if s == first]
    right = [i for i, s in enumerate(own) if s != first] or left
    group = np.arange(len(ids))
    for place, similar in join_sets([sets[i] for i in left], [sets[i] for i in right], percent):
        one = right[place]
        for other in np.array(left)[similar].tolist():
            if group[other] != group[one]:
                group[group == group[other]] = group[one]
                yield ids[one], ids[other]


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by similar texts.

    ``docs`` has ``doc_id`` and ``text``. A text's set holds its distinct runs
    of ``n`` words (all its words, if fewer), A-Z in lower case. Two documents
    are linked when the n-grams they share are at least ``percent`` in a
    hundred of all they have. Returns one row per document row: ``doc_id``,
    ``n_shingles`` (the size of the set) and ``component_id``, the smallest id
    reachable by links. A document without words is linked with nothing; a
    row without an id has no component; rows with one id are one document.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(ngram_order(docs, n))
    sets = saved(_describe_sets(docs, n, percent, ranks), "ngram-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    copied = filled.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    copied = saved(copied.drop("rows"), "copied-sets")
    filled = with_marks(filled, copied, "set_id")
    settled = filled.where("marked").join(copied, "set_id", "left").withColumn("node", F.coalesce("first", "doc_id"))
    filled = filled.where("not marked").withColumn("node", F.col("doc_id")).unionByName(settled.drop("first"))
    blocks = saved(_blocks(filled.where("doc_id = node"), percent), "blocks")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                ngrams = [s.tobytes() for s in _ordered_sets(rows.column("text"), n, ranks.value)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(ngrams, pa.binary())], ["doc_id", "ngrams"]
                )

    def compare(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(s, np.uint64) for s in group.column("ngrams").to_pylist()]
        links = _links_of_block(group.column("doc_id").to_pylist(), group.column("own").to_pylist(), found, percent)
        a, b = zip(*links) if (links := list(links)) else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    compared = with_marks(docs.select(F.col("doc_id").cast("long"), "text"), blocks, "doc_id").where("marked")
    loaded = compared.select("doc_id", "text").mapInArrow(load, "doc_id long, ngrams binary")
    links = blocks.join(loaded, "doc_id").groupBy("block", "left", "right").applyInArrow(compare, "a long, b long")

    reached = connected_components(links)
    grouped = filled.select("doc_id", "n_shingles", "node").join(reached, "node", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")).union(
        sets.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id"))
    )
