"""Source mixing: targets by weight against reshaping them step by step, and whole mixes on rows made up for the tests."""

import random
from collections import defaultdict

import pytest

from feedlens.llm import source_mixing

SCHEMA = "doc_id long, text string, source string, size string"  # size: a name that the operator uses itself
WEIGHTS = (5, 2, 1)


def brute_targets(sizes, share):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    capped, wanted = set(), share * sum(sizes.values())
    while True:
        free = sum(weight[s] for s in names if s not in capped)
        rest = wanted - sum(2 * sizes[s] for s in capped)
        over = {s for s in names if s not in capped and weight[s] * rest / free > 2 * sizes[s]}
        if not over:
            return {s: 2 * sizes[s] if s in capped else weight[s] * rest / free for s in names}
        capped |= over


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(41)
    length = lambda: rng.choice([1, 3, 20, 100, rng.randint(1, 4000)])
    rows = [(i, "w " * length(), rng.choice(["a", "B", "é", "", None, "hot", "hot", "hot"])) for i in range(500)]
    return rows + [(1, None, "a"), (None, "x y", "B"), (7, "", "none"), rows[0], rows[0], (9, "one", "tiny")]


def test_every_source_reaches_its_target(spark, docs):
    table = spark.createDataFrame([(*d, "x") for d in docs], SCHEMA)
    measured = source_mixing.measure(table)
    targets = source_mixing.share_by_weight(measured, WEIGHTS, 1.5)
    sizes, rows = defaultdict(int), defaultdict(int)
    for _, text, source in docs:
        sizes[source] += len((text or "").split())
    expected = brute_targets(sizes, 1.5)
    named = {r.source[1:] if r.source else None: r for r in targets.collect()}
    assert {s: (r.source_size, r.target) for s, r in named.items()} == {s: (sizes[s], pytest.approx(expected[s])) for s in sizes}
    mix = source_mixing.mix_sources(measured, targets)
    found = mix.collect()
    assert len(found) == len(docs) and sorted(found, key=str) == sorted(mix.collect(), key=str)
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.taken <= 2 * r.size and r.copies * r.size <= r.taken or not r.size
        taken[(r.source_size, r.target)] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= 3  # repeated documents share what is missing, rounded down


def test_rates_change_as_little_as_possible(spark):
    # of one source: the rates solve sum(size * exp(m * size)) = target
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "a", None) for i in range(90)], SCHEMA)
    measured = source_mixing.measure(docs)
    rates = {r.size: r.rate for r in source_mixing.mix_sources(measured, source_mixing.share_by_weight(measured, (1,), 0.5)).collect()}
    assert sum(n * r * 10 for n, r in rates.items()) == pytest.approx(225, rel=1e-5)
    assert all(rates[n] == pytest.approx(rates[1] ** n) for n in rates)


def test_mix_of_nothing(spark):
    for rows in ([], [(1, None, "a", None), (2, " ", None, None)]):
        measured = source_mixing.measure(spark.createDataFrame(rows, SCHEMA))
        mix = source_mixing.mix_sources(measured, source_mixing.share_by_weight(measured, WEIGHTS, 1.5)).collect()
        assert [(r.size, r.taken) for r in mix] == [(0, 0)] * len(rows)
