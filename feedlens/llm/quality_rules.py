"""Quality filter learned as a decision list over text statistics.

Sequential covering: grow one conjunction of thresholds that singles out poor texts, prune it on rows
kept aside, take away what it covers and go on. The list becomes one ordered Spark conditional, so it
can be read, reviewed and pushed into any job. All work is in DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

LEAST_WORDS = 50
WINDOW = 3
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    """``feature`` lies above ``cut``, or else at or below it."""

    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut


Rules = Sequence[Sequence[Condition]]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found more than once in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(ordered, lambda all_: F.filter(all_, lambda x, i: (
            x["h"] == F.get(all_, i - 1)["h"]) | (x["h"] == F.get(all_, i + 1)["h"])))
        places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda s, i: F.struct(
            i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")), lambda s: s["n"])

    none = F.lit(0).cast("long")
    return F.when(F.size(words) <= WINDOW, none).otherwise(_let(
        windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(covered(hashes))))


def text_statistics(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return (*keys, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, n_upper,
    n_marks) for each row of ``docs`` (*keys, text).

    Words are runs of characters other than space and the control characters 9 to 13. A null
    text has no words and counts 0 throughout. Repeated rows are kept, other columns left out."""
    text = F.col("text")
    long = lambda value: value.cast("long")
    lines = _let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")), lambda found: F.struct(
        long(F.size(found)).alias("n_lines"), long(F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    words = _let(F.array_remove(F.split(text, r"[ \t-\r]+"), ""), lambda found: F.struct(
        long(F.size(found)).alias("n_words"), long(F.length(F.array_join(found, ""))).alias("word_chars"),
        _repeat_words(found).alias("n_repeat_words")))
    count = lambda pattern: long(F.regexp_count(text, F.lit(pattern)))
    return (docs.select(*keys, F.coalesce("text", F.lit("")).alias("text"))
            .select(*keys, words.alias("words"), lines.alias("lines"), count("[#*$%&|<>]").alias("n_symbols"),
                    count("[A-Z]").alias("n_upper"), count("[!?]").alias("n_marks"))
            .select(*keys, "words.n_words", "words.word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines",
                    "words.n_repeat_words", "n_upper", "n_marks"))


def _cuts(rows: DataFrame, steps: int) -> dict[str, list[float]]:
    """Thresholds that rules can use for each feature: halfway between its distinct quantiles."""
    shares = [k / steps for k in range(1, steps)]
    found = rows.agg(*[F.percentile_approx(F.expr(value), shares, 10_000).alias(name) for name, value in FEATURES.items()]).first()
    values = {name: sorted(set(found[name] or [])) for name in FEATURES}
    return {name: [(a + b) / 2 for a, b in zip(v, v[1:])] for name, v in values.items()}


def _cuts_below(value: Column, cuts: Sequence[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value))


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """FOIL's gain: poor rows kept times the rise of their share, in bits."""
    poor, good = after
    return poor * (math.log2(poor / (poor + good)) - math.log2(before[0] / sum(before))) if poor else 0.0


def learn_rules(labelled: DataFrame, most_rules: int = 6, most_conditions: int = 3, steps: int = 48,
                least_precision: float = 0.8, least_rows: int = 5) -> Rules:
    """Learn conjunctions that mark poor texts from ``labelled`` (text statistics and ``quality``, 1 for good).

    A third of the rows, chosen by a hash of their statistics, prunes each rule; one that isn't right there for
    ``least_precision`` of at least ``least_rows`` rows ends the list. Rows without a label are ignored,
    and without any poor rows the list is empty."""
    labelled = labelled.where("quality is not null")
    cuts = _cuts(labelled, steps)
    names = [name for name in FEATURES if cuts[name]]
    if not names:
        return []
    bins = F.array(*[_cuts_below(F.expr(FEATURES[name]), cuts[name]) for name in names])
    # rows with the same bins are alike to every rule: only their counts are kept
    rows = materialize(labelled.select(bins.alias("bins"), (F.col("quality") == 0).cast("long").alias("poor"),
                                       (F.pmod(F.xxhash64("n_words", "word_chars", "n_upper"), F.lit(3)) == 0).alias("aside"))
                       .groupBy("bins", "aside").agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")))

    def holds(rule: Sequence[tuple[int, bool, int]]) -> Column:
        out = F.lit(True)
        for place, above, cut in rule:
            value = F.col("bins")[place]
            out = out & ((value > cut) if above else (value <= cut))
        return out

    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < most_rules:
        rule: list[tuple[int, bool, int]] = []
        for _ in range(most_conditions):
            table = (left.where(~F.col("aside") & holds(rule)).select("poor", "good", F.posexplode("bins").alias("place", "bin"))
                     .groupBy("place", "bin").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).collect())
            all_ = tuple(sum(r[c] for r in table if r["place"] == 0) for c in ("poor", "good"))
            if not all_[0] or not all_[1]:
                break
            best = (0.0, None)
            for place, name in enumerate(names):
                below = [0, 0]
                for r in sorted((r for r in table if r["place"] == place), key=lambda r: r["bin"]):
                    below = [below[0] + r["poor"], below[1] + r["good"]]
                    sides = ((False, tuple(below)), (True, (all_[0] - below[0], all_[1] - below[1])))
                    if r["bin"] < len(cuts[name]):
                        best = max([best, *[(_gain(all_, side), (place, above, r["bin"])) for above, side in sides]],
                                   key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        if not rule:
            break
        parts = [rule[:k] for k in range(1, len(rule) + 1)]
        sums = left.where("aside").agg(*[F.sum(F.when(holds(p), F.col(c)).otherwise(0)).alias(f"{c}{k}")
                                         for k, p in enumerate(parts) for c in ("poor", "good")]).first()
        worth = [((sums[f"poor{k}"] or 0) - (sums[f"good{k}"] or 0)) / max(1, (sums[f"poor{k}"] or 0) + (sums[f"good{k}"] or 0)) for k in range(len(parts))]
        k = max(range(len(parts)), key=lambda k: (worth[k], -k))
        poor, good = sums[f"poor{k}"] or 0, sums[f"good{k}"] or 0
        if poor + good < least_rows or poor < least_precision * (poor + good):
            break
        rules.append([Condition(names[place], above, cuts[names[place]][cut]) for place, above, cut in parts[k]])
        left = left.where(~holds(parts[k]))
    return rules


def verdict(rules: Rules) -> Column:
    """The list as one conditional over text statistics: false at the first rule that holds, else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        out = F.when(test, F.lit(False)).otherwise(out)
    return out


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
