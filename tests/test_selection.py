"""The value at a rank against sorting, with ties, weights and more values than ranges."""

import random

from feedlens.operators.selection import value_at_rank

SCHEMA = "name string, value double, weight long"


def test_value_at_rank_equals_sorting(spark):
    rng = random.Random(31)
    groups = {
        "many": [(rng.gauss(0, 1), 1) for _ in range(6000)],
        "ties": [(float(rng.randrange(4)), rng.randrange(1, 9)) for _ in range(500)],
        "equal": [(7.0, 1)] * 300,
        "one": [(-1.5, 3)],
    }
    rows = [(name, v, w) for name, values in groups.items() for v, w in values]
    rng.shuffle(rows)
    ranks = []
    for name, values in groups.items():
        total = sum(w for _, w in values)
        ranks += [(name, r) for r in {1, 2, total // 2 or 1, total - 1 or 1, total, total + 1}]
    found = value_at_rank(spark.createDataFrame(rows, SCHEMA), ["name"], spark.createDataFrame(ranks, "name string, rank long")).collect()
    expected = set()
    for name, rank in ranks:
        seen = 0
        for value in sorted({v for v, _ in groups[name]}):
            tied = sum(w for v, w in groups[name] if v == value)
            if seen < rank <= seen + tied:
                expected.add((name, rank, value, seen, tied))
            seen += tied
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert value_at_rank(spark.createDataFrame([], SCHEMA), ["name"], spark.createDataFrame(ranks, "name string, rank long")).count() == 0
