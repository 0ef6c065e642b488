"""Text operators against brute-force versions on small made-up tables with
odd rows: nulls, empty and long texts, repeated rows, clashing column names."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir

from chequer.llm import (
    decontaminate,
    jobs,
    line_dedup,
    mixing,
    ngram_join,
    packed_ids,
    personal_data,
    quality,
    sharding,
    token_counts,
    word_encoder,
)
from chequer.llm.word_encoder import WordEncoder
from chequer.session import work_folder

COLUMNS = "doc_id long, text string, source string, lang string, size string, row string, key string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(5)
    words = [a + b for a in "abcdefgh" for b in ("na", "ro", "Ti", "é")]
    base = [" ".join(draw.choices(words, k=40)) for _ in range(12)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(base))
    for i in range(12, 40):
        copy = draw.choice(base[:4]).split(" ")
        copy[draw.randrange(40)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(40, None), (41, ""), (42, "  \n\t "), (43, "one"), (44, "one two"), (45, base[0] * 60), (46, base[0])]
    return rows + [(46, base[0]), (None, base[1]), (None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s" if i else None, "x", "a", "b", "c") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def words(text: str | None, pattern: str) -> list[str]:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return re.findall(pattern, (text or "").translate(str.maketrans(upper, upper.lower())))


def test_packed_ids_equal_plain_encoding(spark, docs, no_docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    path = work_folder(spark, "test-ids")
    packed_ids.write_packed_ids(docs, path, TOKENIZER, end_id=2)
    found = packed_ids.read_documents(spark, path).orderBy("start").collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = [(i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in order]
    assert [(r["doc_id"], r["ids"]) for r in found] == expected
    starts = np.cumsum([0, *(len(ids) for _, ids in expected)])[:-1]
    assert [r["start"] for r in found] == starts.tolist()
    sums = {r["start"]: r["ids_crc32"] for r in packed_ids.read_checksums(spark, path).collect()}
    assert sums[0] == crc32(np.array(expected[0][1], dtype="<u4").tobytes())
    empty = work_folder(spark, "test-ids")
    packed_ids.write_packed_ids(no_docs, empty, TOKENIZER, end_id=2)
    assert packed_ids.read_documents(spark, empty).count() == 0


def test_word_parts_are_encoded_once(monkeypatch):
    encoder = WordEncoder(Path(TOKENIZER).read_text(encoding="utf-8"))
    encoded = []
    encode = encoder._encode_letters
    monkeypatch.setattr(encoder, "_encode_letters", lambda units: encoded.extend(units.to_pylist()) or encode(units))
    for text in ("Harbour lights", "harbour, lights.%%%", "LIGHTS!! élan", "Élan***"):
        encoder.encode(pa.array([text]))
    assert sorted(encoded) == ["harbour", "lights", "élan"]


@pytest.mark.parametrize("cached_bytes", [0, 200, 1 << 20])
def test_odd_words_get_the_ids_of_the_whole_text(monkeypatch, cached_bytes):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_encoder, "CACHED_BYTES", cached_bytes)
    encoder = WordEncoder(Path(TOKENIZER).read_text(encoding="utf-8"))
    plain = Tokenizer.from_file(TOKENIZER)
    odd = ["don't", "dogs'", "'s", "a'S!", "***", "x<|endoftext|>!!", "<|endoftext|>", "e\u0301te\u0301.", "İl"]
    odd += ["ªº,", "a\tb", "ÀÉß%%", "10.5", "(word)", "汉字。", "", "a\u0338", "<\u0338"]
    for start in range(0, len(odd), 3):
        texts = [" ".join(odd[start:]), "\n".join(odd[:start]), None, "Again again."]
        ids, starts = encoder.encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_packing_gives_any_part_back():
    for width in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64)
        packed = packed_ids.pack(ids, width)
        assert (packed_ids.unpack(packed, width, 0, 1000) == ids).all()
        assert (packed_ids.unpack(packed, width, 333, 777) == ids[333:777]).all()


def test_shards_are_near_equal_and_gapless(spark, docs, rows):
    many = spark.createDataFrame([(i, "same text" if i % 3 else f"text {i}") for i in range(3000)], "doc_id long, text string")
    for table, count in ((docs, len(rows)), (many, 3000)):
        path = work_folder(spark, "test-shards")
        sharding.write_shards(table, path, shards=4)
        found = sharding.read_shards(spark, path).collect()
        assert len(found) == count
        shards = {s: [r for r in found if r["shard"] == s] for s in range(4)}
        for members in shards.values():
            assert sorted(r["slot"] for r in members) == list(range(len(members)))
        sizes = [sum(r["size"] for r in members) for members in shards.values()]
        assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)


def test_contamination_equals_direct_search(spark, docs, rows):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    base = (rows[0][1] or "").split(" ")
    items = [(1, " ".join(base[5:20])), (2, "one, TWO"), (3, None), (4, "..."), (5, "not there at all"), (6, base[7])]
    windows = {}
    for item, text in items:
        w = words(text, pattern)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected = []
    for doc_id, text in rows:
        w, hit, found = words(text, pattern), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        expected.append((str(doc_id), len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(str(r[0]), r[1], r[2], r[3]) for r in decontaminate.contamination(docs, benchmark).collect()]
    assert sorted(got) == sorted(expected)
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(docs, no_docs, rows, n, percent):
    sets, parent = {}, {}
    for doc_id, text in rows:
        if doc_id is not None:
            w = words(text, r"[^\x20\x09-\x0D]+")
            sets[doc_id] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
            parent[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    found = ngram_join.similar_documents(docs, n, percent).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), parent[r["doc_id"]])
    assert ngram_join.similar_documents(no_docs, n, percent).count() == 0


def test_near_copies_meet_in_one_block(spark):
    sets = [(i, 40, [1000 + i, *range(1, 9)]) for i in range(30)]  # 30 sets that share eight rare n-grams
    sets = spark.createDataFrame(sets, "doc_id long, n_shingles long, head array<long>")
    placed = ngram_join._blocks(sets, 90).collect()
    assert sorted(r["doc_id"] for r in placed) == list(range(30))
    assert len({r["block"] for r in placed}) == 1


def test_large_columns_stay_in_place_when_rows_are_marked(spark, capsys):
    rows = spark.range(-500, 5000).selectExpr("id as doc_id", "repeat('word ', 50) as text")
    found = ngram_join.with_marks(rows, rows.where("doc_id % 10 = 0"), "doc_id")
    marked = [r["doc_id"] for r in found.where("marked").collect()]
    assert set(range(-500, 5000, 10)) <= set(marked)
    assert len(marked) < 600 and found.count() == 5500
    found.explain(mode="formatted")
    moved = [block for block in capsys.readouterr().out.split("\n\n") if "Exchange" in block.split("\n")[0]]
    assert moved and not any("text" in block for block in moved)


def test_quality_on_held_out_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = jobs.text_quality(spark, root).where("held_out").join(labels, "doc_id").groupBy("quality")
    right = {r["quality"]: r["p"] for r in found.agg({"predicted": "avg"}).toDF("quality", "p").collect()}
    assert right[1] > 0.98
    assert right[0] < 0.15


def test_quality_without_labels(docs, no_docs, spark, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality_score(model, docs["text"])).collect()]
    assert scores == [0.5] * len(rows)


def test_unigram_counts_equal_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer, models

    pieces = {"▁": -3.0, "▁o": -4.0, "one": -5.0, "▁one": -6.5, "n": -4.0, "na": -4.5, "a": -4.0, "e": -4.0, "t": -4.0}
    plain = Tokenizer(models.Unigram([("<unk>", -50.0), *pieces.items()], 0, False))
    covered = ["one", "nana", "tea", "anne", "onetoone"[:3] + "t"]
    assert token_counts.count_tokens(covered, pieces) == {w: len(plain.encode("▁" + w).ids) for w in covered}
    assert token_counts.count_tokens(["é"], pieces) == {"é": 3}
    found = token_counts.text_token_counts(docs, pieces).collect()
    assert sorted(r["n_words"] for r in found) == sorted(len((t or "").split()) for _, t in rows)


def test_later_line_runs_are_deleted(spark):
    long_line = "a long line of text " * 12
    texts = [(1, "a\nb\nc\n\nd"), (2, "x\na\nb\nc\ny"), (3, None), (4, ""), (5, f"p\n{long_line}"), (6, f"{long_line}\nq"), (7, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    runs = line_dedup.repeated_lines(docs)
    assert {r["doc_id"]: r["repeated"] for r in runs.collect() if r["repeated"]} == {2: [1, 2, 3], 6: [0]}
    cleaned = docs.join(runs, "doc_id").select("doc_id", line_dedup.without_lines(docs["text"], runs["repeated"]))
    assert dict(cleaned.collect())[2] == "x\ny"


def test_every_repeated_run_of_lines_is_deleted(spark):
    texts = [(i, f"before {i}\nfirst of {i % 40}\nsecond of {i % 40}\nafter {i}") for i in range(80)]
    short_words = " ".join("abc"[i % 3] for i in range(51))
    texts += [(80, f"{short_words}\np"), (81, f"q\n{short_words}")]
    # The middle pair of the last text first stands among other lines.
    texts += [(82, "k\nB\nC\nl"), (83, "A\nB\nC\nD"), (84, "m\nA\nB\nC\nD\nn")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["doc_id"]: r["repeated"] for r in line_dedup.repeated_lines(docs).collect()}
    expected = {i: [1, 2] if 40 <= i < 80 else [] for i in range(80)}
    assert found == expected | {80: [], 81: [1], 82: [], 83: [1, 2], 84: [1, 2, 3, 4]}


def test_personal_data_patterns_equal_plain_expressions():
    plain = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        r"[0-9](?:[ -]?[0-9])+",
        r"\+[0-9][ ().0-9-]+[0-9]",
    ]
    draw = random.Random(3)
    texts = ["".join(draw.choices("0123459+-. @ab_()", k=60)) for _ in range(3000)]
    texts += ["4111 1111 1111 1111 a@b.c_x@d.e 1.2.3.4.5.6.7.8 300.1.1.1", "1" * 50_000, "a" * 50_000, ""]  # made-up numbers
    for text in texts:
        expected = []
        for kind, pattern in enumerate(plain):
            for m in re.finditer(pattern, text) if len(text) < 1000 else ():
                digits = re.sub("[^0-9]", "", m.group())
                fits = (
                    True,
                    all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True,
                    14 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                    10 <= len(digits) <= 15,
                )
                if fits[kind]:
                    expected.append((*m.span(), kind))
        assert personal_data.clear_spans(text) == sorted(expected, key=lambda s: (s[0], s[2]))


def test_context_adds_a_repeated_number(spark):
    # Made-up phone numbers.
    texts = [f"call +1 (212) 555-{i:04d} today or (212) 555-{i:04d} later" for i in range(1000, 1200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(-1, None)], "doc_id long, text string")
    field = personal_data.fit_field(docs)
    clear, spans = personal_data.all_spans(texts[0], field)
    assert set(clear) <= set(spans)
    found = docs.select(personal_data.personal_data(field, docs["text"]).alias("f")).select("f.*").collect()
    assert found[-1]["spans"] == "" and found[0]["counts"] == [0, 0, 0, 1]


def test_context_is_learned_from_whole_texts(spark):
    # Made-up text whose last places have a shape of their own.
    text = " ".join(["some words between and then 12 more of them"] * 30 + ["some words between and then x-77 more of them"] * 10)
    field = personal_data.fit_field(spark.createDataFrame([(text,)], "text string"))
    assert "a-99" in field.shapes


def test_raking_meets_all_margins():
    draw = np.random.default_rng(1)
    sizes, codes = draw.integers(50, 100, 60).astype(float), np.stack([np.arange(60) % 3, np.arange(60) // 3 % 4])
    targets = [np.array([0.3, 0.3, 0.4]), np.array([0.2, 0.3, 0.25, 0.25])]
    chance = mixing.rake(sizes, codes, targets, keep=0.4)
    assert chance.max() <= 1
    for code, target in zip(codes, targets):
        assert np.allclose(np.bincount(code, sizes * chance) / (0.4 * sizes.sum()), target, atol=1e-6)


def test_mixing_keeps_whole_rows(docs, no_docs, rows):
    found = mixing.mixing_chances(docs, keep=0.5).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["probability"] <= 1 and r["document"]["size"] == "a" for r in found)
    assert mixing.mixing_chances(no_docs).count() == 0


def test_every_source_has_its_own_target(spark):
    sizes = {f"site {i}": 1 + i % 7 for i in range(400)}
    texts = [(i, "word " * 10 * size, source, "x") for i, (source, size) in enumerate(sizes.items())]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    found = {r["document"]["source"]: r["probability"] for r in mixing.mixing_chances(docs, keep=0.2).collect()}
    total, raised = sum(sizes.values()), sum(size**0.7 for size in sizes.values())
    for source, size in sizes.items():
        assert np.isclose(found[source] * size, 0.2 * total * size**0.7 / raised)


def test_chances_as_tables_equal_those_of_one_process(spark):
    draw = np.random.default_rng(4)
    values = [(f"s{i % 9}" if i % 9 else None, "xyz"[i // 9 % 3], str(i // 27), int(draw.integers(1, 900))) for i in range(81)]
    cells = spark.createDataFrame(values, "source string, lang string, topic string, n_words long")
    near, far = ({r[:3]: r[3] for r in mixing.cell_chances(cells, 0.5, 0.7, n).collect()} for n in (81, 80))
    assert near.keys() == far.keys() and len(near) == 81
    assert all(abs(near[k] - far[k]) < 1e-4 for k in near)


def test_topics_are_fitted_over_all_texts(spark):
    # One text repeated more often than all others together, whose hash comes first, and three kinds of texts.
    kinds = ["apple pear plum fig", "bolt nut screw nail", "rain snow hail fog"]
    others = [f"{kind} {kind} {kind} {i}" for kind in kinds for i in range(100)]
    hashed = spark.createDataFrame([(f"copied text {i}",) for i in range(2000)], "text string")
    copied = hashed.orderBy(F.xxhash64("text")).first()[0]
    docs = spark.createDataFrame([(t,) for t in others], "text string").union(
        spark.range(6000).select(F.lit(copied).alias("text"))
    )
    centres = mixing.fit_topics(docs, topics=4)
    topic = mixing.topic_and_words(centres, F.col("text"))["topic"]
    found = docs.distinct().select("text", topic.alias("topic")).collect()
    groups = [{r["topic"] for r in found if r["text"].startswith(start)} for start in (*kinds, copied)]
    assert sorted(min(g) for g in groups) == [0, 1, 2, 3]
    assert all(len(g) == 1 for g in groups)
