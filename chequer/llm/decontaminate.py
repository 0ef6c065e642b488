"""Find benchmark texts inside documents.

A benchmark item counts as found where a window of its words stands in a
document word for word. Each window is looked up by its rarest shingle (a run
of five words) alone: a document without it cannot hold the window. The
steps:

1. Documents are read once. Shingles that the benchmark has too are spotted
   by a bitmap of fixed size, and the passages around them are kept.
2. Shingles are ordered by how often they occur in those passages, and every
   window keeps its rarest one as join key.
3. Where a passage has the key, its position and the window's length say
   where the window would stand; the words there must equal the window's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.llm.storage import saved
from chequer.llm.words import ALPHANUMERIC, find_words, sequence_hashes, text_chunks

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
SLOTS = 1 << 23

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_WORD), F.lit(0))


def _shingle(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, size), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every run of ``window`` words of each item (``item_id``, ``text``), or
    all words of a shorter item: ``item_id``, ``words``. An item without
    words has no window."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    size = F.least(F.size("all"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(0), F.size("all") - size))
    placed = items.select("item_id", "all", size.alias("size"), starts.alias("start"))
    return placed.select("item_id", F.slice("all", F.col("start") + 1, F.col("size")).alias("words")).distinct()


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmap slots of the shingles of each window, by shingle length."""
    for batch in batches:
        found = find_words(batch.column("words"), ALPHANUMERIC)
        counts = np.diff(found.first)
        for size in range(1, SHINGLE_WORDS + 1):
            slots = sequence_hashes(found.hashes, size) % np.uint64(SLOTS)
            room = np.repeat(found.first[1:], counts)[: len(slots)] - np.arange(len(slots))
            owner = np.repeat(np.minimum(counts, SHINGLE_WORDS), counts)[: len(slots)]
            kept = np.unique(slots[(owner == size) & (room >= size)]).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(kept), pa.int32()), "slot": kept})


def shared_passages(docs: DataFrame, windows: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``row`` (unique), ``doc_id``, ``n_words`` and
    ``passages``, the parts of the text (``first`` word and ``words``) that
    have a shingle of the benchmark, with as many words on either side as a
    window may need."""
    texts = windows.select(F.array_join("words", " ").alias("words"))
    marked = texts.mapInArrow(_slots, "size int, slot long").distinct().collect()  # at most SLOTS for each size
    bitmaps = {}
    for size in {r["size"] for r in marked}:
        bitmaps[size] = np.zeros(SLOTS, dtype=bool)
        bitmaps[size][[r["slot"] for r in marked if r["size"] == size]] = True
    shared = docs.sparkSession.sparkContext.broadcast({k: np.packbits(v) for k, v in bitmaps.items()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {size: np.unpackbits(bits).view(bool) for size, bits in shared.value.items()}
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                found = find_words(rows.column("text"), ALPHANUMERIC)
                count = len(found.hashes)
                change = np.zeros(count + 1, dtype=np.int32)
                for size, bitmap in marks.items():
                    hits = np.flatnonzero(bitmap[sequence_hashes(found.hashes, size) % np.uint64(SLOTS)])
                    np.add.at(change, np.maximum(hits - window, 0), 1)
                    np.add.at(change, np.minimum(hits + size + window, count), -1)
                near = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                edges = np.flatnonzero(near[1:] != near[:-1]).reshape(-1, 2)
                passages: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                for start, end in edges.tolist():
                    text = int(np.searchsorted(found.first, start, "right")) - 1
                    while start < end:
                        stop = min(end, int(found.first[text + 1]))
                        if start < stop:
                            first = start - int(found.first[text])
                            passages[text].append({"first": first, "words": found.text(start, stop)})
                        start, text = stop, text + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row"),
                        rows.column("doc_id"),
                        pa.array(np.diff(found.first).astype(np.int64)),
                        pa.array(passages, pa.list_(pa.struct([("first", pa.int64()), ("words", pa.string())]))),
                    ],
                    ["row", "doc_id", "n_words", "passages"],
                )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = "row long, doc_id long, n_words long, passages array<struct<first: long, words: string>>"
    return numbered.mapInArrow(scan, schema)


def _shingles_around(words: Column, size: int, window: int) -> Column:
    """Shingles of a passage, each with its place and the words around it."""

    def at(i: Column) -> Column:
        lead = F.least(i, F.lit(window))
        return F.struct(
            _shingle(words, i, F.lit(size)).alias("key"),
            i.alias("place"),
            lead.alias("lead"),
            F.slice(words, i - lead + 1, lead + size + window).alias("around"),
        )

    count = F.size(words) - size
    return F.when(count >= 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(0))), at))


def find_windows(scanned: DataFrame, windows: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Places where a window stands in a document: ``row``, ``start``,
    ``size`` and ``words``, the window."""
    distinct = windows.select("words").distinct()
    passages = scanned.select("row", F.inline("passages")).withColumn("words", F.split("words", " "))
    sizes = [r[0] for r in distinct.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    around = F.concat(*(F.coalesce(_shingles_around(F.col("words"), s, window), F.array()) for s in sizes or [1]))
    shingles = passages.select("row", "first", F.inline(around))

    size = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    keys = F.transform(
        F.sequence(F.lit(0), F.size("words") - size),
        lambda i: F.struct(_shingle(F.col("words"), i, size).alias("key"), i.alias("offset")),
    )
    by_rarity = (
        distinct.select("words", F.inline(keys))
        .join(shingles.groupBy("key").agg(F.count("*").alias("times")), "key", "left")
        .groupBy("words")
        .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "key", "offset")).alias("rarest"))
        .where("rarest.times > 0")  # a window with an unseen shingle is nowhere
        .select(F.col("words").alias("window_words"), "rarest.key", "rarest.offset")
    )
    length = F.size("window_words")
    skip = F.col("lead") - F.col("offset")
    fits = (skip >= 0) & (skip + length <= F.size("around"))
    same = F.slice("around", F.greatest(skip, F.lit(0)) + 1, length) == F.col("window_words")
    return (
        shingles.join(saved(by_rarity, "rare-shingles"), "key")
        .where(fits & same)
        .select(
            "row",
            (F.col("first") + F.col("place") - F.col("offset")).alias("start"),
            length.alias("size"),
            F.col("window_words").alias("words"),
        )
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside an occurring window) and ``items``, the sorted ids, as text, of the
    items found.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and
    ``text``. Null and empty texts have no words and hold nothing. Repeated
    rows are reported one by one.
    """
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    scanned = saved(shared_passages(docs, windows, window), "shared-passages")
    found = saved(find_windows(scanned, windows, window).distinct(), "benchmark-hits")
    end = F.col("start") + F.col("size")
    earlier = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max(end).over(earlier), F.lit(0))
    hit_words = (
        found.select("row", "start", "size")
        .distinct()
        .select("row", F.greatest(end - F.greatest(F.col("start"), covered_to), F.lit(0)).alias("new"))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"))
    )
    items = (
        found.join(windows, "words")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(hit_words.join(items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
