"""Runs of repeated words against a search that tries every period at every place."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedlens.llm import periodic_runs, queries

SCHEMA = "doc_id long, text string, runs string"  # runs: a name that the operator uses itself


def brute_runs(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for q in range(1, len(w) // 3 + 1):
        i = q
        while i < len(w):
            if w[i] != w[i - q]:
                i += 1
                continue
            end = i
            while end < len(w) and w[end] == w[end - q]:
                end += 1
            if end - i + q >= max(24, 3 * q):
                found.setdefault((i - q, end - i + q), q)  # periods ascend, so the first is the smallest
            i = end
    runs = sorted((start, length, q) for (start, length), q in found.items())
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return len(w), runs, " ".join(x for i, x in enumerate(w) if i not in dropped)


def random_text(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices(["a", "A", "b", "é", "cc"], k=rng.randint(0, 12))
        unit = rng.choices(["a", "b", "cc"], k=rng.randint(1, 14))
        words += (unit * rng.randint(1, 30))[:rng.randint(1, 200)]
    return "".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return [None, "", " \n", "x", "a " * 23, "a " * 24, "a b " * 12, "a b c " * 7 + "a b"] + [random_text(rng) for _ in range(400)]


def test_runs_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[-1], None)], SCHEMA)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[-1 if r.doc_id is None else r.doc_id]
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == brute_runs(text)


def test_strongest_run_has_the_greatest_exact_exponent(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    for r in queries.text_runs(docs).collect():
        runs = brute_runs(texts[r.doc_id])[1]
        assert r.n_runs == len(runs)
        top = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == top
        assert r.exponent_milli == (1000 * top[1] // top[2] if runs else None)


def test_one_word_a_million_times(spark):
    row = periodic_runs.periodic_runs(spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("no "), 1_000_000).alias("text"))).first()
    assert (row.n_words, [tuple(x) for x in row.runs], row.collapsed) == (1_000_000, [(0, 1_000_000, 1)], "no")
    assert periodic_runs.periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
