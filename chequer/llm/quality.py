"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad text. A
text that compresses better with the good dictionary than with the bad one
resembles good text. A logistic curve over the normalised difference of the
two sizes, the compressed share and the length turns this into the
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LEVEL = 3
DICTIONARY_BYTES = 112_640
EXCERPT_CHARS = 1_000
SAMPLE_ROWS = 12_000


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries and curve; without examples of both kinds ``weights`` is
    empty and every text scores ``share``, the share of good examples."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]
    share: float


def _dictionary(excerpts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, excerpts).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: use them as they are
        return b"\n".join(excerpts)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _size_reader(bad: bytes, good: bytes):
    """Reads the compressed sizes of texts: (bytes, with bad, with good)."""
    compressors = _compressor(bad), _compressor(good)

    def sizes(texts: pd.Series) -> np.ndarray:
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            rows.append([len(data), *(len(c.compress(data)) for c in compressors)])
        return np.array(rows, dtype=float).reshape(-1, 3)

    return sizes


def _features(sizes: np.ndarray) -> np.ndarray:
    length, bad, good = (sizes + 1).T
    difference = np.clip(30 * (bad - good) / (bad + good), -10, 10)
    share = np.clip(3 * good / length - 1, -3, 3)
    size = np.log(length) / 2 - 3.5
    columns = [difference, share, size]
    products = [columns[i] * columns[j] for i in range(3) for j in range(i, 3)]
    return np.stack([np.ones(len(sizes)), *columns, *products], axis=1)


def _probability(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def _fit_curve(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by damped Newton steps."""

    def loss(w: np.ndarray) -> float:
        margin = np.where(good, 1, -1) * (features @ w)
        return float(np.logaddexp(0, -margin).mean() + penalty * (w @ w) / 2)

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        p = _probability(features @ weights)
        slope = features.T @ (p - good) / len(good) + penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features / len(good) + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> CompressionModel:
    """Learn from labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; others are ignored). At most ``sample_rows``
    labelled documents of each kind are used, picked by a hash of their id:
    excerpts of half of them build the dictionaries, and the whole texts of
    the other half fit the curve.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.select("doc_id", "quality", F.xxhash64(F.lit("quality"), "doc_id").alias("turn"))
    picked = None
    for quality in (0, 1):
        some = marked.where(F.col("quality") == quality).orderBy("turn", "doc_id").limit(sample_rows)
        picked = some if picked is None else picked.union(some)
    examples = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most 2 * sample_rows ids
    excerpts: dict[int, list[bytes]] = {0: [], 1: []}
    first_half = examples.where((F.col("turn") % 2 == 0) & (F.length("text") > 0))
    for quality, text in first_half.orderBy("turn").select("quality", F.left("text", F.lit(EXCERPT_CHARS))).collect():
        excerpts[quality].append(text.encode("utf-8", "replace"))
    bad, good = excerpts[0], excerpts[1]
    if not bad or not good:
        return CompressionModel(b"", b"", (), 0.5 if not good and not bad else float(bool(good)))
    bad, good = _dictionary(bad), _dictionary(good)

    @pandas_udf("array<double>")
    def compressed_sizes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = _size_reader(bad, good)
        for texts in batches:
            yield pd.Series(list(sizes(texts)))

    second_half = examples.where(F.col("turn") % 2 != 0)
    rows = second_half.select("turn", "quality", compressed_sizes("text").alias("sizes")).orderBy("turn").collect()
    quality = np.array([r["quality"] for r in rows])
    if len(set(quality.tolist())) < 2:
        return CompressionModel(b"", b"", (), float(quality.mean()) if len(quality) else 0.5)
    weights = _fit_curve(_features(np.array([r["sizes"] for r in rows])), quality == 1)
    return CompressionModel(bad, good, tuple(weights.tolist()), float(quality.mean()))


def quality_score(model: CompressionModel, text: Column) -> Column:
    """Probability that the whole text is good; a null text counts as empty."""

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = _size_reader(model.bad, model.good) if model.weights else None
        for texts in batches:
            if sizes is None:
                yield pd.Series(np.full(len(texts), model.share))
            else:
                yield pd.Series(_probability(_features(sizes(texts)) @ np.array(model.weights)))

    return score(text)
