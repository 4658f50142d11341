"""Ranked search against brute force over invented texts, in one shard and in many."""

from __future__ import annotations

import math
import random
import re

import pytest

from quarterline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def brute_force(docs, queries, k):
    bags = [(i, terms(text)) for i, text in docs]
    n, total = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    result = []
    for query, text in queries:
        scores = []
        for i, bag in bags:
            score, m = 0, 50 + 50 * len(bag) * n // total
            for term in set(terms(text)):
                df, tf = sum(term in b for _, b in bags), bag.count(term)
                if tf:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            scores += [(-score, i)] if score else []
        result += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 24])
def test_ranking_matches_brute_force(spark, monkeypatch, shard_bytes):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "A1", "a1"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(64)], k=rng.choice([1, 5, 40, 300]))) for _ in range(500)]
    texts += [None, "", "?! \n", texts[3], texts[3], "w1 " * 9000, "été-w5_w5"]
    docs = [(1000 - i, text) for i, text in enumerate(texts)]
    queries = [(1, "w1 w1 W2? w40"), (2, texts[7]), (3, texts[3]), (4, "nothing here"), (5, None), (6, "ÉTÉ été a1 漢字"), (7, "w0 w3 w50 w59")]
    monkeypatch.setattr(lexical_search, "QUERIES", 3)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([(*q, "x") for q in queries], "query_id long, text string, rank string")
    got = lexical_search.search(lexical_search.build_index(table, shard_bytes), asked, 20).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, queries, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "query_id long, text string")
    index = lexical_search.build_index(docs)
    assert lexical_search.search(index, queries.where("false"), 5).collect() == []
    assert lexical_search.search(lexical_search.build_index(docs.where("false")), queries, 5).collect() == []
    assert len(lexical_search.search(index, queries, 5).collect()) == 1
