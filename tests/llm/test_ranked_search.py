"""Ranked search against scoring every document in full."""

import math
import random
import re
from collections import Counter

import pytest

from feedlens.llm import ranked_search

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"  # names that the operator uses itself


def terms(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_search(docs, items, top):
    found = [(key, Counter(terms(text))) for key, text in docs]
    found = [(key, c, sum(c.values())) for key, c in found if c]
    total, n_docs = sum(n for *_, n in found), len(found)
    df = Counter(t for _, c, _ in found for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in df}
    rows = []
    for item, text in items:
        scores = []
        for key, c, n in found:
            m = 75 + 25 * n * n_docs // total
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0 and key is not None:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block", [ranked_search.BLOCK_POSTINGS, 300])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    rng = random.Random(51)
    vocabulary = [f"t{i}" for i in range(150)] + ["Ärger", "ärger", "The", "the"] * 4
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    text = lambda n: "".join(w + rng.choice([" ", "-", ".\n"]) for w in rng.choices(vocabulary, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)] + [(5, docs[5][1]), (5, "the t1"), (2000, None), (2001, "-- !"), (None, text(50))]
    rng.shuffle(docs)
    items = [(i, text(rng.choice([1, 2, 7, 30]))) for i in range(25)] + [(90, docs[3][1]), (91, "unknown"), (92, None), (93, "")]
    found = ranked_search.search(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(5),
                                 spark.createDataFrame([(*i, "x") for i in items], ITEMS), 7)
    assert sorted(tuple(r) for r in found.collect()) == brute_search(docs, items, 7)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b", None)], DOCS), spark.createDataFrame([(1, "a", None)], ITEMS)
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0
    assert [tuple(r)[:3] for r in ranked_search.search(docs, items.union(items)).collect()] == [(1, 1, 1)]


def test_pairs_tighten_the_bounds():
    import numpy as np
    weights, alone = np.array([1, 2, 3]), np.array([10, 20, 30])
    plan = lambda both: ranked_search.plan_query(np.array([0, 1, 2]), np.array([1, 2, 1]), weights, alone, both).bounds.tolist()
    assert plan({}) == [0, 10, 40, 70]           # never in one document
    assert plan({(0, 1): 25}) == [0, 10, 45, 75]  # together 25, and the repeat 20
    assert plan({(0, 1): 30}) == [0, 10, 50, 80]  # as the terms alone
