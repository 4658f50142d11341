"""Per-document operators against plain Python on small invented texts, odd ones included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterline.llm import jobs, language_id, pieces, quality, token_counts, transcripts, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Invented texts: null, empty, blank, one letter, repeats, odd characters and a long one.
ODD = [None, "", " \n\t ", "x", "a b c d e " * 9, "é漢\u00a0\u2003x\x85y \x1cz", "#1 $2 <|endoftext|> &&",
       "same line\nsame line\n\nsame line ", "▁ marks ▁▁ and\r\n  blanks  ", "word " * 30_000]


def frame(spark, texts):
    """Texts with ids and an extra column whose name clashes with results."""
    rows = [(i, text, "en", "kept?") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")


def repeated_words(words):
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
    return len(covered)


def test_quality_counts_match_plain_python(spark):
    texts = ODD[:-1]
    got = {r["doc_id"]: r for r in jobs.quality_scores(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert got[i]["n_words"] == len(words)
        assert got[i]["word_chars"] == sum(map(len, words))
        assert got[i]["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[i]["n_repeat_words"] == repeated_words(words)
        assert got[i]["base_failed"] == (len(words) < 10 or 100 * repeated_words(words) > 20 * len(words))


def test_quality_rejects_what_no_language_resembles(spark):
    # Invented: plain sentences, and one text of symbols and capitals.
    rng = random.Random(1)
    plain = [" ".join(rng.choice(["the", "cat", "of", "house", "and", "runs", "to", "sea"]) for _ in range(120)) for _ in range(30)]
    junk = " ".join(f"{rng.choice('ABCDEF')}{rng.choice('XYZ')}%%$$" for _ in range(150))
    docs = frame(spark, [*plain, junk])
    found = docs.select("doc_id", quality.assess(F.col("text"), quality.fit_references(docs)).alias("s")).collect()
    assert {r["doc_id"] for r in found if r["s"]["diverges"]} == {30}


def test_quality_of_an_empty_table(spark):
    assert jobs.quality_scores(frame(spark, ["x"]).limit(0)).collect() == []


def test_distance_is_a_bounded_metric():
    a, b = np.array([[4, 0, 0], [1, 1, 2], [0, 0, 0]]), np.array([0, 3, 0])
    assert np.allclose(quality.distance(a, b)[[0, 2]], [1, 0])
    assert np.isclose(quality.distance(np.array([[0, 9, 0]]), b)[0], 0)


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    noise = ["".join(rng.choice("aab 's\n\t1é漢-_!\u0301\U0001f600") for _ in range(40)) for _ in range(200)]
    texts = [*ODD, *noise]
    got = dict(frame(spark, texts).select("doc_id", token_counts.count_tokens(F.col("text"), path)).collect())
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_new_words_of_many_texts_are_merged_together(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    # Invented: each text brings a word of its own; some texts are null, empty or repeated.
    texts = [*(f"unheard{i * 7919} of <|endoftext|>" for i in range(300)), None, "", "of of", "of of"]
    library = Tokenizer.from_str(vocabulary)
    expected = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    merge, merged = token_counts.MergeTable.merge, []
    monkeypatch.setattr(token_counts.MergeTable, "merge", lambda self, tokens: merged.append(len(tokens)) or merge(self, tokens))
    table = token_counts.MergeTable(vocabulary)
    assert table.count(texts) == expected
    assert len(merged) == 1
    # Few words are remembered and few texts cut together: the counts stay the same.
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    monkeypatch.setattr(token_counts, "BATCH_CHARACTERS", 64)
    assert table.count([*texts, *texts]) == expected * 2


def test_pieces_round_trip_and_vary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = frame(spark, [*ODD, "an unremarkable sentence about merging pieces, repeated nowhere."])
    plain = docs.select("text", pieces.encode_pieces(F.col("text"), F.lit(0), path, dropout=0.0).alias("e")).collect()
    assert all(r["e"]["pieces"] == library.encode(r["text"] or "") for r in plain if "▁" not in (r["text"] or ""))
    cuts = []
    for variant in range(4):
        encoded = docs.select("doc_id", "text", pieces.encode_pieces(F.col("text"), F.lit(variant), path, dropout=0.3).alias("e"))
        rows = encoded.withColumn("back", pieces.decode_pieces(F.col("e.pieces"), path)).collect()
        assert all(r["back"] == (r["text"] or "") and r["e"]["lossless"] for r in rows)
        cuts.append(tuple(max(rows, key=lambda r: r["doc_id"])["e"]["pieces"]))
    assert len(set(cuts)) > 1


def test_every_occurrence_of_a_word_is_cut_on_its_own(spark):
    # Invented: one sentence over and over, in documents that differ only by their id.
    docs = frame(spark, ["an unremarkable sentence about segmentation " * 50] * 40)
    got = [r["pieces"] for r in jobs.encode_texts(docs).collect()]
    assert len(set(map(tuple, got))) == 40
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    word = codec.encode(["unremarkable " * 300], [1], 0.1)[0]
    starts = [i for i, x in enumerate(np.frombuffer(word, np.int32)) if codec.content[codec.starts[x]] == ord(" ")]
    cuts = {word[4 * i : 4 * j] for i, j in zip(starts, starts[1:], strict=False)}
    assert len(cuts) > 4


def test_merging_units_together_equals_merging_each(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    words = [" sentence", " unremarkable", "x", "  ", " aaaaaaaa", " segmentation", " of", " theretherethe"]
    for dropout in (0.0, 0.1, 0.6):
        for word in words:
            keys = np.arange(200, dtype=np.uint32) * np.uint32(0x9E3779B1)
            letters = codec._letters(word.replace(" ", pieces.BLANK))
            cuts, _ = codec._cut_together([letters] * 200, len(word), keys, dropout)
            assert cuts == [codec._ids(codec.cut(word.replace(" ", pieces.BLANK), int(key), dropout)) for key in keys]


def test_units_of_odd_texts_are_cut_as_the_agenda_says():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    # Invented texts: stops, marks, runs of blanks, characters without a piece, words beyond the widest array.
    parts = ["the", "segmentation", "e.g.", "end.", "x,y", "\u2581", "\n", " ", "   ", "\t", "é.", "漢字", "\U0001f600", "</s>", "ab" * 30]
    rng = random.Random(3)
    texts = ["", *("".join(rng.choice(parts) + " " * rng.randrange(2) for _ in range(rng.randrange(1, 30))) for _ in range(60))]
    for dropout in (0.0, 0.3):
        for key, (text, got) in enumerate(zip(texts, codec.encode(texts, list(range(len(texts))), dropout), strict=True)):
            units = re.findall(r" *[^\W\d_]+(?=[.,])| *[^ \n\u2581]+| +|\n|\u2581", f" {text}") if text else []
            seeds = pieces.mix(np.full(len(units), key, np.uint64)) + np.arange(len(units), dtype=np.uint64)
            keys = (pieces.mix(seeds) >> np.uint64(32)).tolist()
            cuts = [codec.cut(unit.replace(" ", pieces.BLANK), k, dropout) for unit, k in zip(units, keys, strict=True)]
            marks = np.array([codec.of_byte[b] for b in pieces.BLANK.encode()], np.int32).tobytes()
            assert got == b"".join(marks if unit == pieces.BLANK else codec._ids(cut) for unit, cut in zip(units, cuts, strict=True))


def test_encoding_keeps_no_words_in_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    codec.encode(["warm up"], [0], 0.1)
    tracemalloc.start()
    try:
        # Invented: words that all differ.
        codec.encode([" ".join(f"{i:x}word{i * i:x}" for i in range(20_000))], [1], 0.1)
        assert tracemalloc.get_traced_memory()[0] < 500_000
    finally:
        tracemalloc.stop()


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = jobs.languages(spark, os.path.join(data_root, "sf0.01")).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held_out]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in held_out)


def bundle(text):
    """Bound and bundled trigrams of one text, letter by letter."""
    slots = [int(language_id._slot_table()[ord(c)]) for c in f" {text.lower()} "]
    slots = [slot for i, slot in enumerate(slots) if slot or not i or slots[i - 1]]
    vectors = language_id._VECTORS.astype(int)
    grams = zip(slots, slots[1:], slots[2:])
    return sum((vectors[a] * np.roll(vectors[b], 1) * np.roll(vectors[c], 2) for a, b, c in grams), np.zeros(language_id.DIMENSIONS, int))


def test_language_bundles_match_letter_by_letter(monkeypatch):
    # Invented texts, some from a script of many letters; small slices make every text cross several.
    rng = random.Random(5)
    texts = ["", "Ab, cé  d", "x"] + ["".join(chr(0x4E00 + rng.randrange(900)) for _ in range(40)) for _ in range(60)]
    for size in (4096, 64):
        monkeypatch.setattr(language_id, "GRAMS_AT_ONCE", size)
        vectors, has_letter = language_id.bundles(texts)
        assert has_letter.tolist() == [bool(text) for text in texts]
        assert all((vectors[i] == bundle(text)).all() for i, text in enumerate(texts))


def test_language_without_letters_or_prototypes(spark):
    docs = frame(spark, [None, "", "123 !?", "hello"])
    prototypes = language_id.fit_prototypes(docs)
    got = [r["x"]["lang"] for r in docs.orderBy("doc_id").select(language_id.identify(F.col("text"), prototypes).alias("x")).collect()]
    assert got == ["und", "und", "und", "en"]
    assert docs.select(language_id.identify(F.col("text"), {}).alias("x")).where("x.lang != 'und'").count() == 0


def test_url_rules_match_plain_python(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/e", "block"), ("net", "allow")]
    urls = [None, "", "no scheme.com/en/", "http://", "HTTP://WWW.Example.COM/en/1?q#f", "x://example.com/en", "x://a.example.com/en//",
            "x://badexample.com/EN/", "x://a.net/es/1/2", "x://net", "x://a.net?x://b.com/", "x://com", "x://com/", "x://a..com/", "x://com/"]

    def plain(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [(len(r), r, a) for r, a in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[len(r.split("/")[0]) :])]
        return (host, path, *(max(fits)[1:] if fits and host else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "rule string, action string"))
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()} == {i: plain(u) for i, u in enumerate(urls)}
    nothing = url_rules.judge_urls(pages, spark.createDataFrame([], "rule string, action string"))
    assert nothing.where("verdict = 'allow' AND rule IS NULL").count() == len(urls)


def test_transcripts_recover_roles(spark):
    # Invented chat turns, marked as a transcript would mark them.
    chats = [[("user", "User: how are you?"), ("assistant", "Bot: fine.\nthank you"), ("user", "User: good")]] * 20
    known = spark.createDataFrame([(chat,) for chat in chats], "turns array<struct<role: string, text: string>>")
    model = transcripts.fit_roles(known)
    texts = ["Human: hi there?\nAI: hello\nsecond line\n\nHuman: bye", None, " \n ", "no marks at all"]
    parsed = frame(spark, texts).orderBy("doc_id").select(transcripts.parse_transcripts(F.col("text"), model).alias("turns"))
    rows = parsed.withColumn("chat", transcripts.render_turns(F.col("turns"))).collect()
    assert [tuple(t) for t in rows[0]["turns"]] == [("user", "hi there?"), ("assistant", "hello\nsecond line"), ("user", "bye")]
    assert rows[0]["chat"].startswith("<|user|>\nhi there?\n<|end|>\n<|assistant|>\n")
    assert rows[1]["turns"] == rows[2]["turns"] == [] and rows[1]["chat"] == ""
    assert len(rows[3]["turns"]) == 1


def test_turns_keep_their_content(spark):
    # Invented chat with code, blank lines and tags inside turns.
    code = "try this:\n    if x:\n\n        return 1"
    known = [("user", "User: please?"), ("assistant", f"Bot: {code}"), ("user", "\nUser: thanks\na lot\nreally")]
    model = transcripts.fit_roles(spark.createDataFrame([(known,)] * 20, "turns array<struct<role: string, text: string>>"))
    tags = "so <|end|>\n<\\|user|> and\n<|end|>\nmore <\\\\| $1"
    docs = frame(spark, [f"\nHuman: why?\n\nAI: {code}\n\nHuman: {tags}\n\n"])
    parsed = docs.select(transcripts.parse_transcripts(F.col("text"), model).alias("turns"))
    row = parsed.withColumn("back", transcripts.read_turns(transcripts.render_turns(F.col("turns")))).first()
    assert [tuple(t) for t in row["turns"]] == [("user", "why?"), ("assistant", code), ("user", tags)]
    assert row["back"] == row["turns"]
    odd = spark.createDataFrame([([("user", ""), ("assistant", "<|"), ("user", "\n")],), ([],), (None,)], "turns array<struct<role: string, text: string>>")
    for r in odd.withColumn("back", transcripts.read_turns(transcripts.render_turns(F.col("turns")))).collect():
        assert r["back"] == r["turns"]


@pytest.mark.parametrize("line,kind", [("User: x", 2), ("[AI] x", 3), ("### Instructions:", 1), ("Speaker 2: x", 4), ("Note: x", 0), ("", 0)])
def test_speaker_marks(line, kind):
    assert transcripts.speaker_mark(line)[0] == kind
