"""Sample documents so that sources, languages and topics get target shares.

Iterative proportional fitting scales the sampling probability of every
combination of source, language and topic, one margin after the other, until
the expected words match all targets. Each document is then kept or left by
the probability of its combination.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.llm.storage import saved
from chequer.llm.words import NON_SPACE, find_words, text_chunks

log = logging.getLogger(__name__)

Targets = Mapping[str, Mapping[str | None, float]]  # wanted shares by margin and value

MARGINS = ("source", "lang", "topic")
LOCAL_CELLS = 50_000  # up to so many combinations are scaled in one process, more as Spark tables
PROFILE_WIDTH = 64
TOPICS = 8
PROFILE_UNIT = 10_000  # profiles are kept as whole numbers, whose sums come out the same in any order


def word_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words, and how its words spread over
    ``PROFILE_WIDTH`` groups, as a vector of length 1 (0 without words)."""
    found = find_words(texts, NON_SPACE)
    counts = np.diff(found.first)
    group = (found.hashes % np.uint64(PROFILE_WIDTH)).astype(np.int64)
    cell = np.repeat(np.arange(len(counts)), counts) * PROFILE_WIDTH + group
    spread = np.sqrt(np.bincount(cell, minlength=len(counts) * PROFILE_WIDTH).reshape(-1, PROFILE_WIDTH))
    return counts, spread / np.maximum(np.linalg.norm(spread, axis=1, keepdims=True), 1e-12)


def _text_profiles(docs: DataFrame) -> DataFrame:
    """The ``profile`` of every text with words, and its ``turn``, a hash."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch, "text"):
                counts, vectors = word_profiles(rows.column("text"))
                whole = np.rint(vectors * PROFILE_UNIT).astype(np.int16)[counts > 0]
                turns = rows.column("turn").filter(pa.array(counts > 0))
                packed = pa.array([row.tobytes() for row in whole], pa.binary())
                yield pa.RecordBatch.from_arrays([turns, packed], names=["turn", "profile"])

    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("turn"))
    return saved(texts.mapInArrow(profile, "turn long, profile binary"), "text-profiles")


def _unpacked(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), dtype=np.int16).reshape(-1, PROFILE_WIDTH)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _next_centre(profiles: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """A text drawn with a chance that grows with its distance from the
    centres so far. Copies of a text count once, as they share their hash."""

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            nearest = (_unit(_unpacked(batch.column("profile"))) @ centres.T).max(axis=1, initial=0)
            turns = batch.column("turn").to_numpy().view(np.uint64) >> np.uint64(11)
            far = 1 - nearest > 1e-9
            score = np.where(far, -np.log((turns + 1.0) / 2.0**53) / np.where(far, 1 - nearest, 1), np.inf)
            best = int(score.argmin())
            if far[best]:
                yield pa.RecordBatch.from_pydict({"score": [float(score[best])], "profile": [batch.column("profile")[best].as_py()]})

    found = profiles.mapInArrow(race, "score double, profile binary").agg(F.min(F.struct("score", "profile"))).first()[0]
    return None if found is None else _unit(_unpacked(pa.array([bytes(found["profile"])])))


def _sums_by_centre(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sum of the profiles nearest to each centre."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), PROFILE_WIDTH), dtype=np.int64)
        for batch in batches:
            vectors = _unpacked(batch.column("profile"))
            nearest = (_unit(vectors) @ centres.T).argmax(axis=1)
            for i in range(len(centres)):
                sums[i] += vectors[nearest == i].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size), "total": sums.ravel()})

    parts = profiles.mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros(centres.size)
    for place, total in parts.collect():  # one row for each number of the centres
        sums[place] = total
    return sums.reshape(centres.shape)


def fit_topics(docs: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of ``topics`` groups of texts with like words: k-means over
    all texts."""
    profiles = _text_profiles(docs)
    centres = np.zeros((0, PROFILE_WIDTH))
    while len(centres) < topics and (centre := _next_centre(profiles, centres)) is not None:
        centres = np.vstack([centres, centre])
    if not len(centres):
        return np.zeros((1, PROFILE_WIDTH))
    for _ in range(20):
        sums = _sums_by_centre(profiles, centres)
        moved = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def topic_and_words(centres: np.ndarray, text: Column) -> Column:
    """Struct of a text's ``topic`` and ``n_words`` (null: none)."""

    @F.arrow_udf("topic int, n_words long")
    def describe(texts: pa.Array) -> pa.Array:
        topics, words = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for rows in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            counts, vectors = word_profiles(rows.column("text"))
            topics.append((vectors @ centres.T).argmax(axis=1))
            words.append(counts)
        columns = [pa.array(np.concatenate(topics), pa.int32()), pa.array(np.concatenate(words), pa.int64())]
        return pa.StructArray.from_arrays(columns, ["topic", "n_words"])

    return describe(text)


def tempered(words: np.ndarray, power: float = 0.7) -> np.ndarray:
    """Target shares that lift small groups and lower large ones."""
    raised = np.where(words > 0, words, 0.0) ** power
    return raised / max(raised.sum(), 1e-12)


def target_shares(values: list[str | None], words: np.ndarray, power: float, given: Mapping[str | None, float]) -> np.ndarray:
    """Target share of every value of a margin: the ``given`` one, or else its
    tempered part of what those leave over. Shares are scaled to add up to 1,
    as a given value may not occur at all."""
    if not given:
        return tempered(words, power)
    named = np.array([value in given for value in values], dtype=bool)
    shares = tempered(np.where(named, 0, words), power) * max(0.0, 1 - sum(given.values()))
    shares[named] = [given[value] for value in values if value in given]
    return shares / max(shares.sum(), 1e-12)


def rake(words: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Sampling probability of each cell.

    Cell ``i`` has ``words[i]`` words and the value ``codes[m, i]`` of margin
    ``m``. The expected words come to ``keep`` of all, shared out by
    ``targets[m]`` over each margin's values, as far as probabilities of at
    most 1 allow.
    """
    chance = np.full(len(words), keep)
    for _ in range(500):
        before = chance
        for code, target in zip(codes, targets):
            expected = np.bincount(code, words * chance, minlength=len(target))
            factor = keep * words.sum() * target / np.maximum(expected, 1e-12)
            chance = np.minimum(1.0, chance * factor[code])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    else:
        log.warning("the mix still moved after 500 rounds; some targets are met only nearly")
    return chance


def _scaled_locally(cells: DataFrame, keep: float, power: float, wanted: Targets) -> DataFrame:
    rows = cells.collect()
    words = np.array([float(r["n_words"]) for r in rows])
    codes, targets = [], []
    for margin in MARGINS:
        place: dict[str | None, int] = {}
        code = np.array([place.setdefault(r[margin], len(place)) for r in rows], dtype=np.int64)
        codes.append(code)
        sizes = np.bincount(code, words, minlength=len(place))
        targets.append(target_shares(list(place), sizes, power, wanted.get(margin, {})))
    chances = rake(words, np.array(codes), targets, keep) if rows else words
    return cells.sparkSession.createDataFrame(
        [(*(r[m] for m in MARGINS), float(c)) for r, c in zip(rows, chances)],
        "source string, lang string, topic string, probability double",
    )


def _share_table(cells: DataFrame, margin: str, power: float, given: Mapping[str | None, float]) -> DataFrame:
    """What ``target_shares`` does, as a table of ``value`` and ``share``."""
    asked = cells.sparkSession.createDataFrame([(v, float(s)) for v, s in given.items()], "asked string, given double")
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("n_words").alias("words"))
    sums = sums.join(asked, F.col("value").eqNullSafe(F.col("asked")), "left")
    raised = F.when(F.col("given").isNull(), F.pow("words", F.lit(power))).otherwise(0.0)
    left_over = max(0.0, 1 - sum(given.values())) / max(sums.agg(F.sum(raised)).first()[0] or 0.0, 1e-12)
    shares = sums.select("value", F.coalesce("given", raised * left_over).alias("share"))
    total = max(shares.agg(F.sum("share")).first()[0] or 0.0, 1e-12)
    return saved(shares.withColumn("share", F.col("share") / total), "mixing-shares")


def _scaled_as_tables(cells: DataFrame, keep: float, power: float, wanted: Targets) -> DataFrame:
    """What ``rake`` does, with a grouped sum and a join for every margin."""
    total = cells.agg(F.sum("n_words")).first()[0]
    shares = {margin: _share_table(cells, margin, power, wanted.get(margin, {})) for margin in MARGINS}
    chances = cells.withColumn("probability", F.lit(float(keep)))
    for _ in range(500):
        chances = chances.withColumn("before", F.col("probability"))
        for margin in MARGINS:
            expected = F.sum(F.col("n_words") * F.col("probability")).alias("expected")
            sums = chances.groupBy(F.col(margin).alias("cell")).agg(expected)
            factor = F.col("share") * (keep * total) / F.greatest("expected", F.lit(1e-12))
            factors = sums.join(shares[margin], F.col("cell").eqNullSafe(F.col("value"))).select("value", factor.alias("factor"))
            joined = chances.join(factors, F.col(margin).eqNullSafe(F.col("value")))
            scaled = F.least(F.lit(1.0), F.col("probability") * F.col("factor")).alias("probability")
            chances = saved(joined.select(*MARGINS, "n_words", "before", scaled), "mixing-chances")
        if chances.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] < 1e-6:
            break
    else:
        log.warning("the mix still moved after 500 rounds; some targets are met only nearly")
    return chances.select(*MARGINS, "probability")


def cell_chances(cells: DataFrame, keep: float, power: float, local_cells: int = LOCAL_CELLS, targets: Targets | None = None) -> DataFrame:
    """Sampling ``probability`` of every combination of source, language and
    topic in ``cells`` (one row each, with ``n_words``). Each value of a margin,
    null among them, has a target of its own, however many there are: its share
    in ``targets``, or else its tempered one."""
    if cells.count() > local_cells:
        return _scaled_as_tables(cells, keep, power, targets or {})
    return F.broadcast(_scaled_locally(cells, keep, power, targets or {}))


def mixing_chances(docs: DataFrame, keep: float = 0.5, power: float = 0.7, targets: Targets | None = None) -> DataFrame:
    """Decide which of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``) to
    keep. Returns one row each: ``document`` (all its columns), ``topic``,
    ``n_words``, the ``probability`` to be kept and whether it is ``kept``.

    About ``keep`` of all words are kept. ``targets`` gives wanted shares of
    them, as in ``{"lang": {"en": 0.6, "de": 0.2}}``. Every other source,
    language and topic gets its tempered part of the rest; a missing source or language counts as a
    value of its own. The draw depends on the id and text alone, so rows
    repeated in both are kept or left together.
    """
    centres = fit_topics(docs)
    described = docs.select(
        F.struct("*").alias("document"),
        F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"),
        topic_and_words(centres, F.col("text")).alias("read"),
    ).select("document", "source", "lang", F.col("read.topic").cast("string").alias("topic"), "read.n_words")
    cells = saved(described.groupBy(*MARGINS).agg(F.sum("n_words").alias("n_words")), "mixing-cells")
    table = cell_chances(cells, keep, power, targets=targets).toDF(*(f"cell_{m}" for m in MARGINS), "cell_probability")
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    draw = F.pmod(F.xxhash64("document.doc_id", "document.text", F.lit("mixing")), F.lit(1 << 53)) / float(1 << 53)
    chance = F.coalesce("cell_probability", F.lit(keep))
    return described.join(table, same, "left").select(
        "document",
        F.col("topic").cast("int").alias("topic"),
        "n_words",
        chance.alias("probability"),
        (draw < chance).alias("kept"),
    )
