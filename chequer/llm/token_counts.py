"""Token counts under a unigram vocabulary, without tokenising any text twice.

The distinct words of many texts are walked in sorted order, which is a walk
through their trie: a word starts from the scores of the prefix it shares with
the word before it. Each end of a word stores how many tokens its best split
has, and a text's count is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chequer.llm.words import text_chunks

WORD_START = "▁"
UNKNOWN = -25.0  # score of each byte that no piece covers
CACHED_WORDS = 1 << 19
READ_BYTES = 8 << 20


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary file with log probabilities.

    The file lists pieces by falling frequency; the probability follows
    Zipf's law in the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = [model.id_to_piece(i) for i in range(len(model)) if i not in special]
    total = log(sum(1 / (rank + 3) for rank in range(len(pieces))))
    return {piece: -log(rank + 3) - total for rank, piece in enumerate(pieces)}


def count_tokens(words: list[str], pieces: dict[str, float]) -> dict[str, int]:
    """Tokens in the best split of each word, a word-start mark put before it.

    The best split has the largest sum of scores, and among equals the
    longest last token. Characters that no piece covers count one token a byte.
    """
    longest = max(map(len, pieces), default=1)
    score, tokens, before, counts = [0.0], [0], "", {}
    find = pieces.get
    for word in sorted(set(words)):
        text = WORD_START + word
        shared = len(commonprefix((before, text)))
        del score[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            size = len(text[end - 1].encode("utf-8", "replace"))
            best, number = score[end - 1] + size * UNKNOWN, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                piece = find(text[start:end])
                if piece is not None and score[start] + piece > best:
                    best, number = score[start] + piece, tokens[start] + 1
            score.append(best)
            tokens.append(number)
        before = text
        counts[word] = tokens[-1]
    return counts


def text_token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document row. Words
    are parted by white space; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for rows in text_chunks(batch, "text", READ_BYTES):
                lists = pc.utf8_split_whitespace(pc.fill_null(rows.column("text").cast(pa.string()), ""))
                words = lists.flatten().dictionary_encode()
                names = words.dictionary.to_pylist()
                if len(known) > CACHED_WORDS:
                    known = {}
                known.update(count_tokens([w for w in names if w and w not in known], shared.value))
                known[""] = 0
                sizes = np.array([known[w] for w in names], dtype=np.int64)
                filled = np.array([bool(w) for w in names], dtype=np.int64)
                places, bounds = words.indices.to_numpy(), lists.offsets.to_numpy()
                bounds = bounds - bounds[0]
                sums = [np.concatenate([[0], np.cumsum(values[places])])[bounds] for values in (filled, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *(pa.array(np.diff(s)) for s in sums)], ["doc_id", "n_words", "n_tokens"]
                )

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long"
    )
