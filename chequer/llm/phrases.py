"""Phrases whose words stand together more often than chance would have it.

Word sequences are counted with weighted acyclic automata: each word leads
from a state to a next one, whose weight is how often the sequence up to it
occurs. Every task sorts the sequences of its texts into such automata and
sends them off by the range of their first words; the automata of one range are
united, which adds up their weights. Sequences of three words and more are
counted only where all their neighbouring words are frequent pairs. Last,
the parts of each frequent phrase are composed with the automata for their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chequer.llm.storage import saved
from chequer.llm.words import scramble

BREAK = "\n"
# Bytes as they count for phrases: A-Z as a-z, tabs as spaces, marks and line ends as breaks.
CLASSES = bytes(
    c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if 10 <= c <= 13 or c in b".,;:!?" else c for c in range(256)
)
CHUNK_BYTES = 8 << 20  # of text in one automaton, or one longer text
RANGE_BYTES = 16 << 20  # of text for each range of automata
SLOTS = 1 << 26  # bits of the filter of frequent pairs, 8 MB at any size of the input
SLOTS_A_ROW = 1 << 16

Level = tuple[np.ndarray, pa.Array, np.ndarray]
"""Arcs to all states at one depth: the state each comes from, by its place in the
level above, the arc's word, and the weight of the state reached."""


def united(levels: list[Level], roots: int = 1) -> list[Level]:
    """Unite equal arcs level by level and add up the weights of their
    states. States come out sorted by the state they follow."""
    out, state = [], np.arange(roots)
    for parent, word, weight in levels:
        coded = word if isinstance(word, pa.DictionaryArray) else word.dictionary_encode()
        origin = state[parent]
        key = origin * max(1, len(coded.dictionary)) + coded.indices.to_numpy()
        keys, first, state = np.unique(key, return_index=True, return_inverse=True)
        total = np.zeros(len(keys), dtype=np.int64)
        np.add.at(total, state, weight)
        out.append((origin[first], coded.take(pa.array(first)), total))
    return out


def pair_hashes(first: np.ndarray, second: np.ndarray, lang: str) -> np.ndarray:
    return scramble(first * np.uint64(3) + scramble(second + np.uint64(xxh3_64_intdigest(lang))))


def text_automata(texts: list[bytes], lang: str, ranges: int, longest: int, pairs: np.ndarray | None) -> list[Level]:
    """The automata of some texts of one language, one for each range.

    Without ``pairs`` they count single words and all longer sequences. With
    it, the bits of frequent pairs, they count those of three words and more
    that hold no other pair."""
    data = b"\n".join([*texts, b""]).translate(CLASSES).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([data], pa.large_binary()).cast(pa.large_string()), " ").flatten()
    coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
    codes, spelled = coded.indices.to_numpy(), coded.dictionary
    hashes = np.array([xxh3_64_intdigest(word) for word in spelled.to_pylist()], dtype=np.uint64)
    real = codes != pc.index(spelled, pa.scalar(BREAK, pa.large_string())).as_py()
    hashed = pair_hashes(hashes[codes[:-1]], hashes[codes[1:]], lang)
    linked = real[:-1] & real[1:]
    if pairs is not None:
        slot = hashed % np.uint64(SLOTS)
        linked &= (pairs[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    ends = np.append(np.flatnonzero(~linked), len(linked))
    reach = ends[np.searchsorted(ends, np.arange(len(linked)))] - np.arange(len(linked)) + 1

    def arcs(places: np.ndarray) -> pa.Array:
        return pa.DictionaryArray.from_arrays(pa.array(codes[places]), spelled)

    here = np.flatnonzero(reach >= (2 if pairs is None else 3))
    parent, word = (hashed[here] % np.uint64(ranges)).astype(np.int64), codes[here]
    weight = np.zeros(len(here), dtype=np.int64)
    before = 0
    if pairs is None:  # Single words have ranges of their own.
        single, times = np.unique(codes[real], return_counts=True)
        parent = np.concatenate([(hashes[single] % np.uint64(ranges)).astype(np.int64), parent])
        word, weight, before = np.concatenate([single, word]), np.concatenate([times, weight]), len(single)
    levels = [(parent, pa.DictionaryArray.from_arrays(pa.array(word), spelled), weight)]
    for size in range(2, longest + 1):
        longer = reach[here] >= size
        parent = np.flatnonzero(longer) + (before if size == 2 else 0)
        here = here[longer]
        weight = np.full(len(here), int(pairs is None or size > 2))
        levels.append((parent, arcs(here + size - 1), weight))
    return united(levels, ranges)


def _columns(depth: int) -> list[str]:
    return [f"{name}_{level}" for level in range(depth) for name in ("parent", "word", "weight")]


def packed_ranges(levels: list[Level], lang: str, ranges: int) -> pa.RecordBatch:
    """One row for each range: its automaton as lists, level by level."""
    columns, above = [pa.array([lang] * ranges), pa.array(np.arange(ranges))], np.arange(ranges)
    starts = np.zeros(ranges, dtype=np.int64)
    for parent, word, weight in levels:
        above = above[parent]
        bounds = np.searchsorted(above, np.arange(ranges + 1))
        offsets = pa.array(bounds, pa.int32())
        inside = parent - starts[above] if columns[2:] else np.zeros(len(parent), dtype=np.int64)
        text = word.dictionary.cast(pa.string()).take(word.indices)
        columns += [pa.ListArray.from_arrays(offsets, v) for v in (pa.array(inside, pa.int32()), text, pa.array(weight))]
        starts = bounds[:-1]
    return pa.RecordBatch.from_arrays(columns, ["lang", "range", *_columns(len(levels))])


def stacked(table: pa.Table) -> list[Level]:
    """The automata in the rows of a table, laid side by side."""
    levels, starts = [], None
    for level in range((table.num_columns - 2) // 3):
        parent, word, weight = (table.column(f"{n}_{level}").combine_chunks() for n in ("parent", "word", "weight"))
        sizes = pc.list_value_length(parent).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = parent.flatten().to_numpy().astype(np.int64)
        levels.append((flat if starts is None else flat + np.repeat(starts, sizes), word.flatten(), weight.flatten().to_numpy()))
        starts = np.cumsum(sizes) - sizes
    return levels


def frequent_sequences(levels: list[Level], least: int) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each length the sequences, joined by spaces, that weigh ``least`` and more, with their weights."""
    for depth, (_, _, weight) in enumerate(levels):
        chosen = np.flatnonzero(weight >= least)
        at, parts = chosen, []
        for parent, word, _ in reversed(levels[: depth + 1]):
            parts.append(word.dictionary.take(word.indices.take(pa.array(at))).cast(pa.string()))
            at = parent[at]
        yield depth + 1, pc.binary_join_element_wise(*reversed(parts), " "), weight[chosen]


def _counted(docs: DataFrame, least: int, ranges: int, longest: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase``, ``size``, ``count`` and, for pairs, the filter
    ``slot`` of every sequence found at least ``least`` times. A row without a
    phrase holds a number of words; a language's rows add up to all its words."""
    shared = None if pairs is None else docs.sparkSession.sparkContext.broadcast(pairs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
                waiting.setdefault(lang, []).append(text.as_py())
                size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
                if sum(size.values()) >= CHUNK_BYTES:
                    fullest = max(size, key=size.get)
                    size.pop(fullest)
                    yield automata(waiting.pop(fullest), fullest)
        for lang, texts in waiting.items():
            yield automata(texts, lang)

    def automata(texts: list[bytes], lang: str) -> pa.RecordBatch:
        levels = text_automata(texts, lang, ranges, longest, shared and shared.value)
        return packed_ranges(levels, lang, ranges)

    def unite(table: pa.Table) -> pa.Table:
        lang, levels = table.column("lang")[0].as_py(), united(stacked(table))
        rows = [pa.table({"phrase": pa.array([None], pa.string()), "size": [0], "count": [int(levels[0][2].sum())], "slot": pa.array([None], pa.int64())})]
        for size, phrases, counts in frequent_sequences(levels, least):
            slots = pa.nulls(len(phrases), pa.int64())
            if size == 2 and len(phrases):
                first, second = (
                    np.array([xxh3_64_intdigest(p.split(" ")[i]) for p in phrases.to_pylist()], dtype=np.uint64) for i in (0, 1)
                )
                slots = pa.array((pair_hashes(first, second, lang) % np.uint64(SLOTS)).astype(np.int64))
            rows.append(pa.table({"phrase": phrases, "size": np.full(len(phrases), size), "count": counts, "slot": slots}))
        found = pa.concat_tables(rows)
        return found.add_column(0, "lang", pa.array([lang] * len(found), pa.string()))

    kinds = ("array<int>", "array<string>", "array<long>")
    schema = ", ".join(f"{name} {kinds[i % 3]}" for i, name in enumerate(_columns(longest)))
    shards = docs.mapInArrow(read, f"lang string, range long, {schema}").where("size(word_0) > 0")
    return shards.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, size long, count long, slot long")


def _pair_filter(counted: DataFrame) -> np.ndarray:
    """A bit for the slot of every frequent pair, packed in tasks."""

    def pack(table: pa.Table) -> pa.Table:
        row = table.column("slot")[0].as_py() // SLOTS_A_ROW
        bits = np.zeros(SLOTS_A_ROW, dtype=np.uint8)
        bits[table.column("slot").to_numpy() % SLOTS_A_ROW] = 1
        return pa.table({"row": [row], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    slots = counted.where("slot is not null").select("slot").distinct()
    packed = np.zeros((SLOTS // SLOTS_A_ROW, SLOTS_A_ROW // 8), dtype=np.uint8)
    grouped = slots.groupBy(F.floor(F.col("slot") / SLOTS_A_ROW)).applyInArrow(pack, "row long, bits binary")
    for row, bits in grouped.collect():  # 8 MB at most
        packed[row] = np.frombuffer(bits, dtype=np.uint8)
    return packed.ravel()


def composed_counts(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """Run the ``part`` of each asked row through the automaton of the counted phrases for its count."""
    arcs: dict[tuple[int, str], int] = {}
    weights = [0]
    for phrase, count in zip(counted.column("counted").to_pylist(), counted.column("weight").to_pylist()):
        state = 0
        for word in phrase.split(" "):
            state = arcs.setdefault((state, word), len(weights))
            if state == len(weights):
                weights.append(0)
        weights[state] = count
    found = []
    for part in asked.column("part").to_pylist():
        state = 0
        for word in part.split(" "):
            state = arcs[state, word]
        found.append(weights[state])
    return asked.select(["lang", "phrase", "a", "cut", "side"]).append_column("found", pa.array(found, pa.int64()))


def association(both: str, words: str, left: str, right: str) -> Column:
    """How many thousand times more often two parts stand ``both`` together
    than by chance, rounded down. Exact for products of over 64 bits."""
    both, words, left, right = (F.col(name).cast("decimal(19,0)") for name in (both, words, left, right))
    return F.call_function("div", both * 1000 * words, left * right)


def _part(first: object, size: object) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, share: int = 100, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Phrases of two to ``longest`` words, by language, with how much more
    often they occur than their parts would meet by chance.

    Texts are cut into pieces at line ends and ``.,;:!?``, and pieces into
    words at spaces and tabs; A-Z count as a-z. A phrase counts wherever it
    stands in a piece, overlaps included. Returns ``lang`` (``und`` where it is
    null), ``phrase``, its count ``a`` (``least`` at least), the counts ``l``
    and ``r`` of the two parts at the cut with the lowest score, the language's
    words ``n``, and ``score``, a thousand times a * n / (l * r), rounded down. A
    phrase is left out when some longer one that holds it has ``share`` percent
    of its count. Null and empty texts hold no words. Repeated rows count each time.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text")
    ).where("text <> ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    short = saved(_counted(texts, least, ranges, 2), "phrases")
    totals = short.where("phrase is null").groupBy("lang").agg(F.sum("count").alias("n"))
    longer = _counted(texts, least, ranges, longest, _pair_filter(short)) if longest > 2 else short.limit(0)
    phrases = saved(short.union(longer).where("phrase is not null").select("lang", "phrase", "size", "count"), "phrases")

    found = phrases.where("size > 1").withColumnRenamed("count", "a")
    inner = found.where("size > 2").select("lang", "a", "phrase", "size", F.explode(F.sequence(F.lit(2), F.col("size").cast("int") - 1)).alias("words"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - F.col("words") + 1)).alias("first"))
    inner = inner.groupBy("lang", _part(F.col("first"), F.col("words")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = found.join(inner, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * share, F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size").cast("int") - 1)).alias("cut"))
    sides = cuts.select("*", F.explode(F.array(F.lit("l"), F.lit("r"))).alias("side"))
    part = F.when(F.col("side") == "l", _part(F.lit(1), F.col("cut"))).otherwise(_part(F.col("cut") + 1, F.col("size").cast("int")))

    def ranged(rows: DataFrame, lang: str, phrase: str):
        return rows.groupBy(lang, F.pmod(F.xxhash64(F.substring_index(phrase, " ", 2)), F.lit(ranges)))

    schema = "lang string, phrase string, a long, cut int, side string, found long"
    counted = phrases.select(F.col("lang").alias("of"), F.col("phrase").alias("counted"), F.col("count").alias("weight"))
    asked = ranged(sides.withColumn("part", part), "lang", "part").cogroup(ranged(counted, "of", "counted"))
    asked = asked.applyInArrow(composed_counts, schema)
    both = asked.groupBy("lang", "phrase", "a", "cut").agg(
        *(F.max(F.when(F.col("side") == side, F.col("found"))).alias(side) for side in "lr")
    )
    scored = both.join(totals, "lang").withColumn("score", association("a", "n", "l", "r"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def top_phrases(phrases: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest phrases of each language with their ``rank``:
    by score, then count, then the order of their UTF-8 bytes."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
