"""Packing of documents into sequences: exact round trips and laws, on invented texts and lengths."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarterline.llm import packing

# Invented texts: null, empty, blank, a special string, odd characters, repeats and long ones.
TEXTS = [None, "", " \n\t ", "a<|endoftext|>b", "é漢  x\x85y \x1cz '1 it's", "same text", "same text",
         "word " * 5000, "x" * 3000, "one two three " * 700]


def test_pieces_have_the_vocabulary_librarys_ids_and_fill_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, offset int")
    rows = packing.pack(packing.token_pieces(docs, path)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(TEXTS):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((r.ids for r in own), []) == ids
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert len(own) == -(-len(ids) // 2048) and all(r.length == 2048 for r in own[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def one_by_one(lengths, limit):
    """Best-two-fit on single pieces instead of counts."""
    left, bins = sorted(lengths), []
    while left:
        content, gap = [], limit
        while fits := [x for x in left if x <= gap]:
            content.append(fits[-1])
            left.remove(fits[-1])
            gap -= fits[-1]
        shortest = content[-1]
        pairs = [(a + b, b) for i, a in enumerate(left) for b in left[i + 1 :] if shortest < a + b <= gap + shortest]
        if gap and pairs:
            total, b = max(pairs)
            content = content[:-1] + [b, total - b]
            left.remove(b)
            left.remove(total - b)
            left = sorted([*left, shortest])
        bins.append(tuple(sorted(content, reverse=True)))
    return Counter(bins)


def test_patterns_equal_packing_piece_by_piece():
    for seed in range(60):
        rng = random.Random(seed)
        limit = rng.choice([7, 20, 50])
        lengths = [rng.randint(1, limit) for _ in range(rng.randint(1, 90))]
        found = Counter()
        for content, times in packing.best_two_fit(Counter(lengths), limit):
            found[tuple(content)] += times
        assert found == one_by_one(lengths, limit)


def test_a_pair_replaces_the_shortest_piece():
    assert packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10) == [([6, 2, 2], 1), ([3], 1)]


def test_one_length_over_many_tasks_and_an_empty_table(spark):
    pieces = spark.range(0, 1000, 1, 7).select("id", F.expr("if(id % 10 = 0, 4, 3)").alias("length"))
    rows = packing.pack(pieces, 10).collect()
    places = defaultdict(int)
    for r in rows:
        places[r.sequence_id] += r.length
    assert len({(r.sequence_id, r.offset) for r in rows}) == 1000
    # A hundred sequences of 4 + 3 + 3, and the other 700 pieces by threes.
    assert Counter(places.values()) == {10: 100, 9: 233, 3: 1}
    assert packing.pack(pieces.where("id < 0"), 10).collect() == []
