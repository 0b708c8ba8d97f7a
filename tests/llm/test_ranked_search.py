"""Ranked search against scoring every document. The texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loom.llm import ranked_search


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t)
            for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _plain_search(docs, items, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    some = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            size = 100 - 50 + 50 * c.total() * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * size)) for t in set(_terms(text)) if c[t])
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id))
        rows += [(item_id, rank, None if doc_id == math.inf else doc_id, -score)
                 for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_terms_of_long_texts(monkeypatch):
    monkeypatch.setattr(ranked_search, "_PIECE", 50)
    text = "The naïve_x1,漢字--" * 100
    assert [word.decode() for words in ranked_search.terms(text) for word in words] == _terms(text)


def test_best_documents(spark):
    rng = random.Random(2)
    words = ["the", "The", "of", "été", "漢字", "x1"] * 6 + [f"w{i}" for i in range(60)]
    docs = [(i, rng.choice([" ", "-", "_\n"]).join(rng.choices(words, k=rng.randrange(1, 80)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (5, docs[5][1]), (None, "w1 w2"), (-4, "w1 w2"), (303, "of " * 5000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(30)]
    items += [(30, None), (31, "nowhere"), (32, "w1 w2 w2"), (3, items[3][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").select("*", F.lit(1).alias("score")).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(_plain_search(docs, items[:-1], 7), key=str)
    assert sorted(map(tuple, ranked_search.search(table, queries, k=7).collect()), key=str) == want
    assert sorted(map(tuple, ranked_search.search(table, queries, k=7, block_items=10).collect()), key=str) == want
    assert ranked_search.search(table.where("false"), queries).count() == 0
    assert ranked_search.search(table, queries.where("false")).count() == 0


def test_skipping_loses_nothing(spark):
    import numpy as np
    rng = np.random.default_rng(4)
    for _ in range(300):
        lists = []
        for _ in range(rng.integers(0, 9)):
            docs = np.flatnonzero(rng.random(60) < rng.choice([.02, .1, .8]))
            if len(docs):
                lists.append((docs, rng.integers(0, rng.choice([3, 50]), len(docs))))
        total = np.zeros(60, np.int64)
        for docs, scores in lists:
            total[docs] += scores
        least = int(rng.integers(1, 80))
        docs, scores = ranked_search.best_in_stretch(lists, int(rng.integers(0, 20)), least)
        assert docs.tolist() == np.flatnonzero(total >= least).tolist()
        assert scores.tolist() == total[total >= least].tolist()
