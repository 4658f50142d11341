"""Operators that compare documents, against brute force on small invented corpora."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarterline.llm import bit_filter, decontaminate, graph, jaccard_join, line_dedup, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts):
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, size):
    """Invented words."""
    return [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice("aeiou") for _ in range(size)]


@pytest.fixture(scope="module")
def copies():
    """Invented groups of near copies with more and more edits, exact copies, short and odd texts."""
    rng = random.Random(5)
    texts = [None, "", " ", "one", "One", "two words", "two  words"]
    for size in (8, 30, 90, 200):
        base = sentence(rng, size)
        texts += [" ".join(base)] * 3
        for edits in range(1, 12):
            changed = list(base)
            for place in rng.sample(range(size), min(size, edits)):
                changed[place] = sentence(rng, 1)[0]
            texts.append(" ".join(changed).capitalize())
    return texts + [" ".join(sentence(rng, 60)) for _ in range(20)]


def shingles(text):
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark, copies):
    sets = [shingles(text) for text in copies]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_documents(frame(spark, copies)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("limit", [0, 10, 1000])
def test_near_copies_do_not_depend_on_the_light_limit(spark, copies, limit, monkeypatch):
    expected = sorted(map(tuple, jaccard_join.link_documents(frame(spark, copies)).collect()))
    monkeypatch.setattr(jaccard_join, "light_limit", lambda *_: limit)
    assert sorted(map(tuple, jaccard_join.link_documents(frame(spark, copies)).collect())) == expected


def test_sketches_never_differ_in_more_bits_than_sets_in_values():
    rng = np.random.default_rng(3)
    for size in (1, 20, 400, 3000):
        values = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        for changed in {0, 1, size // 3}:
            other = np.concatenate([values[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)])
            both = np.concatenate([values, other])
            a, b = jaccard_join.sketches(np.repeat([0, 1], [len(values), len(other)]), both, 2).reshape(2, -1)
            differ = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
            assert differ <= 2 * changed and (differ > 0 or not changed)


def test_wide_sketches_tell_large_sets_apart():
    rng = np.random.default_rng(4)
    shared, own, other = (rng.integers(0, 2**63, size, dtype=np.uint64) for size in (6000, 2000, 5000))
    sets = [np.concatenate([shared, own]), np.concatenate([shared, other]), shared[:100]]
    sizes = np.array([len(x) for x in sets])
    longs = jaccard_join.wide_longs(sizes)
    bits = jaccard_join.drawn_bits(np.repeat(np.arange(3), sizes), np.concatenate(sets), longs)
    a, b, small = np.split(bits, np.cumsum(longs)[:-1])
    assert (len(a), len(b), len(small)) == (128, 256, 0)
    # The two share less than half of their values, so they must not pass for similar at 80 %.
    total, differ = len(sets[0]) + len(sets[1]), jaccard_join.differing_bits(a, b)
    assert total - 8 * total // 9 < differ <= 7000
    assert jaccard_join.differing_bits(a, a) == jaccard_join.differing_bits(a, small) == 0


def test_bit_filter_keeps_other_values_out_however_many_are_in(spark, monkeypatch):
    monkeypatch.setattr(bit_filter, "BITS", 1 << 10)
    values = spark.range(8000).select(F.xxhash64("id").alias("v"))
    row = bit_filter.build(values, "v", bit_filter.bits_for(8000))
    known = values.toArrow()["v"].to_numpy()
    assert bit_filter.may_hold(row, known).all()
    others = np.random.default_rng(5).integers(-(2**63), 2**63, 8000)
    assert bit_filter.may_hold(row, others).mean() < 0.1


def test_near_copies_of_an_empty_table(spark):
    assert jaccard_join.link_documents(frame(spark, ["x"]).limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 103), (101, 103)]
    got = dict(graph.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 103: 100} | {101: 100}


def plain_lines(texts, min_chars=40, min_documents=5):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    shared = {k: max(ids) for k, ids in holders.items() if len(k) >= min_chars and len(ids) >= min_documents}
    kept = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        left = [line for line in lines if shared.get(key(line), i) == i]
        kept[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return kept


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 80])
def test_shared_lines_match_brute_force(spark, broadcast_bytes, monkeypatch):
    # Few lines a shard, so that a small index makes several passes.
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    rng = random.Random(6)
    pool = [" ".join(sentence(rng, size)) for size in (3, 7, 8, 9, 12, 30)] + ["é" * 39, "é" * 40, ""]
    texts = [None, "", "\n", "\n\n"]
    for _ in range(60):
        lines = [rng.choice(pool) for _ in range(rng.randint(0, 6))] + [" ".join(sentence(rng, 9))] * rng.randint(0, 1)
        texts.append("\n".join(rng.choice(["", " ", "\t"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) for x in lines))
    docs = frame(spark, texts).withColumnRenamed("source", "n_lines")
    got = line_dedup.drop_shared_lines(docs, broadcast_bytes=broadcast_bytes).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got} == plain_lines(texts)


def test_several_passes_keep_each_text_under_a_repeated_id(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 1)
    # Invented lines; two of them stand in six documents, two texts share an id.
    shared = ["a line that many documents of this test share", "another line that many documents of it share"]
    rows = [(i, f"own {i}\n{shared[0]}\n{shared[1]}") for i in range(5)] + [(3, f"{shared[1]}\nother text"), (9, "\n".join(shared))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (1, line_dedup.BROADCAST_BYTES):
        got = sorted((r["doc_id"], r["text"], r["n_dropped"]) for r in line_dedup.drop_shared_lines(docs, broadcast_bytes=size).collect())
        assert got == sorted([(i, f"own {i}", 2) for i in range(5)] + [(3, "other text", 1), (9, "\n".join(shared), 0)])


def test_benchmark_passages_are_found_with_substitutions(spark):
    rng = random.Random(7)
    items = [" ".join(sentence(rng, size)) for size in (15, 30, 60)] + [None, "", "too short"]
    texts, expected = [None, "", "too short"], {(2, 5)}
    for number, item in enumerate(items[:3]):
        for changed in (0, 1, 2, 3):
            words = item.split()
            for place in rng.sample(range(len(words)), changed):
                words[place] = "xx"
            expected.add((len(texts), number))
            texts.append(" ".join([*sentence(rng, 20), *words, *sentence(rng, 20)]))
    texts += [" ".join(sentence(rng, 80)) for _ in range(20)] + [" ".join(items[2].split()[:8])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == expected
    assert all(r["n_equal"] >= 0.8 * r["n_words"] for r in got)
    assert decontaminate.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(frame(spark, texts).limit(0), benchmark).count() == 0


def longest_alike(doc, item):
    """Longest stretch with four of five words equal, by trying all of them."""
    best = 0
    for shift in range(1 - len(item), len(doc)):
        same = [doc[i] == item[i - shift] for i in range(max(0, shift), min(len(doc), shift + len(item)))]
        for i in range(len(same)):
            best = max([best, *(j - i for j in range(i + 1, len(same) + 1) if 5 * sum(same[i:j]) >= 4 * (j - i))])
    return best


def test_benchmark_items_of_any_length_match_trying_all_stretches(spark):
    rng = random.Random(17)
    items = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(size)] for size in range(1, 19)]
    docs = []
    for item in items * 4:
        changed = rng.sample(range(len(item)), min(len(item), len(item) // 5 + rng.randrange(2)))
        docs.append(sentence(rng, rng.randrange(9)) + ["xx" if i in changed else w for i, w in enumerate(item)] + sentence(rng, rng.randrange(9)))
    docs.append(docs[-1] * 40 + items[9])
    # Two texts under one id, the first far shorter.
    rows = [(i, " ".join(doc)) for i, doc in enumerate(docs)] + [(len(docs) - 1, "short text")]
    want = {(d, i): size for d, doc in enumerate(docs[:-1]) for i, item in enumerate(items) if (size := longest_alike(doc, item)) >= min(13, len(item))}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["n_words"] for r in decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert (len(docs) - 1, 9) in got
    assert {pair: size for pair, size in got.items() if pair[0] < len(docs) - 1} == want


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repeated_passages_match_brute_force(spark, batch):
    rng = random.Random(8)
    shared = [sentence(rng, size) for size in (49, 50, 51, 75, 160)]
    texts = [None, "", "short"]
    for i in range(40):
        texts.append(" ".join(sentence(rng, rng.randint(0, 90)) + shared[i % 5] + sentence(rng, rng.randint(0, 90))))
    texts += [texts[-1], " ".join(shared[3] * 2), " ".join(sentence(rng, 5) + (shared[4] + ["between"]) * 6)]
    words = [(text or "").split() for text in texts]
    holders = {}
    for i, own in enumerate(words):
        for j in range(len(own) - 49):
            holders.setdefault(tuple(own[j : j + 50]), set()).add(i)
    covered = {(i, j + k) for i, own in enumerate(words) for j in range(len(own) - 49) if len(holders[tuple(own[j : j + 50])]) > 1 for k in range(50)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = passages.repeated_passages(frame(spark, texts)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r["doc_id"], r["start_word"] + k) for r in got for k in range(r["n_words"])} == covered


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(9)
    # Invented prose with common words, so that it resembles one language.
    clean = [" ".join(w for x in sentence(rng, 60) for w in (x, rng.choice(["the", "of", "and", "to"]))) for _ in range(12)]
    item = " ".join(sentence(rng, 30))
    texts = [*clean, clean[0], f"{clean[1]} end", f"{' '.join(sentence(rng, 40))} {item}", "too short", None]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(12))
    assert all(r["lossless"] and r["n_pieces"] for r in got)


def test_pipeline_stages_with_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(10)
    # Invented texts; the last one without an id holds the benchmark item.
    first, second, third, item = (" ".join(sentence(rng, 40)) for _ in range(4))
    rows = [(1, first), (1, first), (2, f"{first} end"), (3, second), (None, third), (None, f"{third} {item}")]
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(1, first), (3, second), (0, third), (0, f"{third} {item}")]
    )
    clean = corpus_pipeline.drop_leaks(spark, kept, str(tmp_path))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in clean.collect()) == sorted([(1, first), (3, second), (0, third)])


def test_pipeline_keeps_clean_texts_under_a_repeated_id(spark, tmp_path):
    rng = random.Random(11)
    # Invented texts: a clean one shares its id with a near copy, another with a text that holds the item.
    first, second, third, item = (" ".join(sentence(rng, 40)) for _ in range(4))
    rows = [(1, first), (2, f"{first} end"), (2, second), (3, third), (3, f"{third[::-1]} {item}")]
    docs = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], SCHEMA)
    # An item of one word does not make a document a leak.
    spark.createDataFrame([(1, item), (2, first.split()[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path))
    assert {r["text"] for r in kept.collect()} == {first, *(text for _, text in rows[2:])}
    clean = corpus_pipeline.drop_leaks(spark, kept, str(tmp_path))
    assert {r["text"] for r in clean.collect()} == {first, second, third}
