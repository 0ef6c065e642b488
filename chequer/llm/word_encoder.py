"""Token ids of whole texts, each distinct part of a word encoded once."""

from __future__ import annotations

import os
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

CACHED_BYTES = 24 << 20  # of units and their ids
UNITS_A_CALL = 1 << 8
# Letters below U+0130; above, lower-casing can turn one letter into several characters.
LETTERS = "".join(chr(c) for c in range(0x130) if chr(c).isalpha())


def _packed(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Ids as one binary value for each word, of little-endian 32-bit integers."""
    offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and never forms
    a token across it, so the ids of a text are those of its words in turn.

    Words of Latin letters are one unit for the tokenizer; many are encoded
    in one call and told apart by the mark that ends a unit. The ASCII
    punctuation that closes such a word is a unit of its own. All other words
    count as one unit here and go through the tokenizer one by one. Units are
    remembered for the next chunks of text.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_str(tokenizer_json)
        self.plain = Tokenizer(self.full.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {ord(c): in_bytes.pre_tokenize_str(c)[0][0] for c in LETTERS} | {ord(" "): " "}
        suffix = self.full.model.end_of_word_suffix
        if not suffix:
            raise ValueError("the tokenizer must mark word ends")
        self.ends_word = np.zeros(self.full.get_vocab_size(), dtype=bool)
        for token, i in self.full.get_vocab().items():
            self.ends_word[i] = token.endswith(suffix)
        self.units, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _encode_one_by_one(self, units: pa.Array) -> pa.Array:
        found = [e.ids for e in self.full.encode_batch_fast(units.to_pylist(), add_special_tokens=False)]
        ends = np.cumsum([len(ids) for ids in found], dtype=np.int64)
        return _packed(np.array([i for ids in found for i in ids], dtype="<u4"), ends)

    def _encode_letters(self, units: pa.Array) -> pa.Array:
        found = [np.zeros(0, dtype="<u4")]
        for start in range(0, len(units), UNITS_A_CALL):
            joined = " ".join(units[start : start + UNITS_A_CALL].to_pylist()).translate(self.byte_letters)
            found.append(np.array(self.plain.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype="<u4"))
        ids = np.concatenate(found)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(units):
            raise ValueError("the tokenizer splits words of letters")
        return _packed(ids, ends)

    def _encode_new(self, units: pa.Array) -> pa.Array:
        letters = pc.and_(pc.equal(pc.utf8_ltrim(units, characters=LETTERS), ""), pc.not_equal(units, ""))
        others = pc.invert(letters)
        encoded = [self._encode_letters(units.filter(letters)), self._encode_one_by_one(units.filter(others))]
        first = letters.to_numpy(zero_copy_only=False)
        place = np.where(first, np.cumsum(first), len(encoded[0]) + np.cumsum(~first)) - 1
        return pa.concat_arrays(encoded).take(pa.array(place))

    def _unit_ids(self, units: pa.Array) -> pa.Array:
        """Ids of distinct units."""
        place = pc.index_in(units, value_set=self.units)
        known = place.is_valid()
        unknown = pc.invert(known)
        new = units.filter(unknown)
        at = np.cumsum(unknown.to_numpy(zero_copy_only=False)) - 1 + len(self.ids)
        all_ids = pa.concat_arrays([self.ids, self._encode_new(new)])
        found = all_ids.take(pc.if_else(known, place.cast(pa.int64()), pa.array(at)))
        all_units = pa.concat_arrays([self.units, new])
        if all_units.nbytes + all_ids.nbytes > CACHED_BYTES:
            self.units, self.ids = units.filter(known), found.filter(known)  # those that came again
        else:
            self.units, self.ids = all_units, all_ids
        return found

    def word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words."""
        marks = pc.utf8_ltrim(words, characters=LETTERS)
        plain = pc.equal(pc.utf8_ltrim(marks, characters=punctuation), "")
        letters = pc.utf8_lower(pc.if_else(plain, pc.utf8_rtrim(words, characters=punctuation), ""))
        units = pa.concat_arrays([letters, pc.if_else(plain, marks, words)]).dictionary_encode()
        ids = self._unit_ids(units.dictionary).take(units.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (null: empty) in one array, and where each
        text's ids start, with a closing entry."""
        spaced = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), "\n", " ")
        lists = pc.split_pattern(spaced, " ")
        words = lists.flatten().dictionary_encode()
        in_order = self.word_ids(words.dictionary).take(words.indices)
        starts = np.frombuffer(in_order.buffers()[1], np.int32)[in_order.offset :][: len(in_order) + 1] // 4
        ids = np.frombuffer(in_order.buffers()[2] or b"", "<u4")[starts[0] : starts[-1]] if len(in_order) else np.zeros(0, "<u4")
        offsets = lists.offsets.to_numpy()
        return ids, (starts[offsets - offsets[0]] - starts[0]).astype(np.int64)
