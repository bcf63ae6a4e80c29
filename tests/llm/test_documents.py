"""Corpus operators on small tables made up for the tests, with nulls, ties, repeated rows and long texts."""

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import (decontamination, jaccard_join, language_id, language_model, piece_tokenizer, quality_rules,
                          secret_ledger, token_counts, toxicity)
from feedlens.llm.components import connected_components
from feedlens.session import fresh_run_id, job_dir

ENGLISH = "the and that with this from have they which their would there been when were what your said".split()
GERMAN = "der und die nicht auch wird eine sich oder mehr über werden können schon durch wieder zwischen".split()
SCHEMA = "doc_id long, text string, node string"  # node: a name that the operators use themselves


def words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def prose(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, (ENGLISH, GERMAN)[i % 2], 40), ("en", "de")[i % 2]) for i in range(80)]
    model = language_id.train_language_filter(spark.createDataFrame(rows + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    docs = [(1, prose(rng, ENGLISH, 9), "a"), (2, prose(rng, GERMAN, 30_000), "b"), (3, None, None), (4, "123 ...", "c"), (None, prose(rng, GERMAN, 9), "d"), (1, "the", "a")]
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify_language(spark.createDataFrame(docs, SCHEMA), model).collect()]
    assert Counter(found) == Counter([(1, "en"), (2, "de"), (3, "und"), (4, "und"), (None, "de"), (1, "en")])


def test_more_languages_than_bits_in_a_word(spark):
    # invented languages, each with letters that no other one combines
    letters = "abcdefghijkl"
    name = lambda i: letters[i // 12] + letters[i % 12]
    rows = [(i, " ".join([name(i) * 3] * 5), f"lang{i:03}") for i in range(140) for _ in range(2)]
    model = language_id.train_language_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(i, name(i) * 3, None) for i in range(140) if i // 12 < i % 12], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in language_id.identify_language(docs, model).collect()}
    assert len(model.languages) == 140 and found == {i: f"lang{i:03}" for i in found}


def test_texts_of_two_bytes_have_a_language(spark):
    labelled = spark.createDataFrame([(i, "a dog and a cat", "en") for i in range(9)], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "A.", None), (2, "", None), (3, "a", None)], SCHEMA)
    found = language_id.identify_language(docs, language_id.train_language_filter(labelled)).collect()
    assert {r.doc_id: (r.lang_pred, r.coverage > 0.9) for r in found} == {1: ("en", True), 2: ("und", False), 3: ("en", True)}


def test_language_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train_language_filter(empty)
    docs = spark.createDataFrame([(1, "words", None)], SCHEMA)
    assert [tuple(r) for r in language_id.identify_language(docs, model).collect()] == [(1, "und", 0.0, 0.0)]


def test_secret_spans_and_incremental_ledger(spark):
    # these credentials are made up for the test
    texts = {"a": 'é API_KEY = "abcdef123" AKIA' + "Q" * 16, "b": "token: abc password=" + "0" * 24, "c": None, "d": "plain", "e": "ſecret=abcdefg"}
    rows = [(p, t) for p, t in texts.items()] + [("copy", texts["a"])]
    ledger = job_dir(spark, "test/ledger", fresh_run_id())
    versions = spark.createDataFrame(rows, "path string, text string")

    def spans(rules):
        found = secret_ledger.scan_versions(versions, ledger, rules=rules)
        return {r.path: r.s for r in found.select("path", secret_ledger.span_list(F.col("findings"), rules).alias("s")).collect()}

    expected = {"a": "assign:2:22,access:24:44", "b": "assign:11:44,hex:20:44", "c": "", "d": "", "e": "", "copy": "assign:2:22,access:24:44"}
    assert spans(secret_ledger.BASE_RULES) == expected
    scans = spark.read.parquet(ledger).count()
    assert scans == 5  # the copy is not scanned again
    assert spans(secret_ledger.BASE_RULES) == expected
    assert spark.read.parquet(ledger).count() == scans
    newer = (*secret_ledger.BASE_RULES[:2], secret_ledger.BASE_RULES[2]._replace(version=2, least=25))
    assert spans(newer)["b"] == "assign:11:44"
    assert {tuple(r.scanned) for r in spark.read.parquet(ledger).collect()} >= {("hex@2",)}


def test_redaction_covers_overlapping_findings(spark):
    found = secret_ledger.scan_versions(spark.createDataFrame([("p", "é token=" + "a1" * 12 + " end")], "path string, text string"),
                                        job_dir(spark, "test/ledger", fresh_run_id()), ["path", "text"])
    assert found.select(secret_ledger.redact(F.col("text"), F.col("findings"))).first()[0] == "é [secret] end"


def brute_statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_statistics_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "x\nx\n\n x\nx", "a\x0bb\x0c#|é"]
    texts += ["".join(rng.choice("ab \n#é") for _ in range(rng.randint(1, 300))) for _ in range(60)]
    stats = quality_rules.text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in stats.collect()}
    assert got == {i: brute_statistics(t) for i, t in enumerate(texts)}


def test_rules_separate_noisy_texts(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, ENGLISH, 80) + (" ###" * 30 if i % 4 == 0 else ""), int(i % 4 != 0)) for i in range(160)]
    stats = quality_rules.text_statistics(spark.createDataFrame(rows, "doc_id int, text string, quality int"), ["doc_id", "quality"])
    rules = quality_rules.learn_rules(stats.cache())
    assert rules and all((r.quality == 1) == r.kept for r in stats.select("quality", quality_rules.verdict(rules).alias("kept")).collect())
    assert quality_rules.learn_rules(stats.where("false")) == []


def test_rules_are_learned_on_all_partitions(spark, monkeypatch):
    plans = []
    materialize = quality_rules.materialize
    monkeypatch.setattr(quality_rules, "materialize", lambda df: plans.append(df._jdf.queryExecution().logical().toString()) or materialize(df))
    docs = spark.createDataFrame([(i, "some words " * (i + 1), i % 2) for i in range(20)], "doc_id int, text string, quality int")
    quality_rules.learn_rules(quality_rules.text_statistics(docs, ["doc_id", "quality"]))
    assert plans and "Repartition 1," not in plans[0]


def test_likelihood_base_equals_brute_force(spark):
    rng = random.Random(5)
    texts = [prose(rng, ENGLISH, rng.randint(0, 60)) for _ in range(50)] + [None, "", "unseen words here"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1, texts[1])], "doc_id int, text string")
    tokens = lambda t: [*words(t), None]
    counts = Counter(w for t in texts[:40] for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, docs.where("doc_id < 40").distinct()).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + .5) / (total + .5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(base, rel=0.2)


def test_rare_words_depend_on_the_word_before(spark):
    rng = random.Random(12)
    common = [f"c{i}" for i in range(1100)]
    rare = {"east": [f"e{i}" for i in range(60)], "west": [f"w{i}" for i in range(60)]}
    texts = []
    for i in range(1200):
        side = ("east", "west")[i % 2]
        texts.append(" ".join([*rng.sample(common, 30), side, rng.choice(rare[side])]))
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    pairs = [(f"{side} {word}", side) for side in rare for word in rare["east"] + rare["west"]]
    found = {r.text: r.score for r in language_model.score_texts(spark.createDataFrame(pairs, "text string, side string"), training, "text").collect()}
    gains = [found[f"east {e}"] - found[f"east {w}"] - found[f"west {e}"] + found[f"west {w}"] for e, w in zip(rare["east"], rare["west"])]
    assert sum(gains) / len(gains) > 0.1


def test_word_probabilities_add_up_to_one(spark):
    rng = random.Random(13)
    vocabulary = [f"v{i}" for i in range(3000)]
    docs = spark.createDataFrame([(prose(rng, vocabulary, 60),) for _ in range(200)], "text string")
    lexicon = language_model.build_lexicon(language_model.word_counts(docs))
    shared = spark.sparkContext.broadcast(lexicon)
    model = language_model.train_model(docs, shared)
    words, inner = language_model.train_words(docs, shared, model)
    near, far = model.terms()
    assert lexicon.shared > 1
    for a, b in ((0, 0), (5, 9), (len(near) - 1, 3)):
        classes = [math.exp(x) for x in (near[a] + far[b] - model.norm[a, b]).tolist()]
        assert sum(classes) == pytest.approx(1, rel=1e-3)
        weights = [0.5] * lexicon.shared
        for r in words.collect():
            dot = sum(x * y for x, y in zip(r.vector, inner.contexts[a].tolist()))
            weights[(r.word >> 40) % lexicon.shared] += (r.n + 0.5) * math.exp(dot - sum(x * x for x in r.vector) / 2)
        assert weights == pytest.approx([math.exp(x) for x in inner.norm[:, a].tolist()], rel=1e-3)


def test_pieces_equal_the_library_and_round_trip(spark):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = piece_tokenizer.load_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = ["", " ", "international " * 40, "a" * 3000] + ["".join(rng.choice("  aabcdeth\n\té日ſ0😀.<>") for _ in range(rng.randint(1, 50))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "▁ a▁")], "doc_id int, text string")
    rows = piece_tokenizer.decode_tokens(piece_tokenizer.encode_texts(docs, model), model).collect()
    assert all(r.decoded == (r.text or "") for r in rows)
    assert all(r.token_ids == library.encode(r.text) for r in rows if r.doc_id >= 0)


def test_unigram_pieces_take_the_best_path():
    pieces = {"▁a": (1, -1.0), "a": (2, -2.0), "b": (3, -2.0), "ab": (4, -2.5), "▁": (5, -3.0), "ba": (6, -1.0)}
    encoder = piece_tokenizer.Encoder(piece_tokenizer.PieceModel(pieces, tuple(range(10, 266)), (), False))
    assert encoder.encode("aba") == [1, 6]
    assert encoder.encode("é") == [5, 10 + 0xC3, 10 + 0xA9]


def brute_components(texts):
    sets = {}
    for key, text in texts:
        w = words(text)
        sets[key] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {key: (len(sets[key]), label[key]) for key in sets}


@pytest.mark.parametrize("block,wide", [(jaccard_join.BLOCK_SHINGLES, jaccard_join.WIDE), (400, jaccard_join.WIDE), (400, 2)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block, wide):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(jaccard_join, "WIDE", wide)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = prose(rng, vocabulary, 20)
    texts = [None, "", "a b", "A  b", "a b c"]
    for _ in range(8):
        base = prose(rng, vocabulary, rng.randint(6, 90)).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + (" " + shared if rng.random() < .4 else ""))
    for n in range(4, 130, 6):  # texts just at, and just below, the least similarity: a part of another text, or as long as it
        base = prose(rng, vocabulary, n + 4).split()
        for size in (-(-3 * n // 4), 3 * n // 4 - 1):
            texts.append(" ".join(base[:size + 4] if n % 4 else base[n - size:]))
        texts += [" ".join(base), " ".join(base[n // 7:] + prose(rng, vocabulary, n // 7).split())]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = jaccard_join.similar_documents(spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_components(rows)


def test_common_tokens_give_few_pairs():
    token = lambda name, late: 2 * name + late
    rows = ([(token(1, 0), g) for g in range(3000)] + [(token(1, 1), g) for g in range(2990, 3010)]  # early in many groups
            + [(token(2, 1), g) for g in range(3000)]  # late in all: no two of them can be linked by it
            + [(token(k, g != 5), g) for k in (3, 4) for g in range(4, 8)])
    batch = pa.record_batch([pa.array(c) for c in zip(*rows)], ["token", "node"])
    pairs = Counter()
    for found in jaccard_join._shared_tokens([batch], 100):
        for r in found.to_pylist():
            pairs[r["a"], r["b"]] += r["shared"]
    few = {pair: n for pair, n in pairs.items() if n < jaccard_join.ENOUGH}
    assert few == {(4, 5): 2, (5, 6): 2, (5, 7): 2}
    assert pairs.keys() - few.keys() == {(0, g) for g in range(1, 3010)}


def test_near_duplicates_are_dropped_by_row(spark):
    rng = random.Random(15)
    a, b, c = (" ".join(f"{name}{rng.randrange(10**6)}" for _ in range(60)) for name in "abc")
    docs = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string"), "").collect()
    assert len(kept) == 4 and {(1, a), (2, b), (None, "x")} < {tuple(r) for r in kept}


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 160)] + [(200, 200), (300, 299)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{k: 100 for k in range(100, 160)}, 200: 200, 299: 299, 300: 299}


def test_toxicity_learns_planted_insults(spark):
    # the insults are invented words
    rng = random.Random(8)
    toxic = lambda i: i % 4 == 0
    make = lambda i: prose(rng, ENGLISH, 60) + (f" {rng.choice(['grobnik', 'zlatfek'])} {rng.choice(['grobnik', 'zlatfek'])}s" if toxic(i) else "")
    model = toxicity.train_toxicity(spark.createDataFrame([(i, make(i), int(toxic(i))) for i in range(240)], "doc_id int, text string, toxic int"))
    docs = [(i, make(i), "x") for i in range(1000, 1060)] + [(1, None, None), (5, "", "x")]
    scores = toxicity.score_toxicity(spark.createDataFrame(docs, SCHEMA), model).collect()
    assert len(scores) == len(docs)
    assert all((r.score >= 0.7) == (r.doc_id >= 1000 and toxic(r.doc_id)) for r in scores)


def test_toxicity_of_phrases_made_of_ordinary_words(spark):
    # made up: both kinds of text have the same words, the toxic ones in fixed pairs
    rng = random.Random(14)
    toxic = lambda i: i % 3 == 0

    def make(i):
        pairs = list(zip(ENGLISH[::2], ENGLISH[1::2])) * 4
        rng.shuffle(pairs)
        found = [w for pair in pairs for w in pair]
        if not toxic(i):
            rng.shuffle(found)
        return " ".join(found)

    model = toxicity.train_toxicity(spark.createDataFrame([(i, make(i), int(toxic(i))) for i in range(240)], "doc_id int, text string, toxic int"))
    scores = toxicity.score_toxicity(spark.createDataFrame([(i, make(i), None) for i in range(60)], SCHEMA), model).collect()
    assert all((r.score >= 0.5) == toxic(r.doc_id) for r in scores)


def test_edit_distance_equals_brute_force():
    rng = random.Random(9)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, 12))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.best_match(item, text) == (min(row), row.index(min(row)))


def test_leaks_with_typing_differences(spark):
    rng = random.Random(10)
    item = prose(rng, ENGLISH, 30)
    typo = item[:40] + "#" + item[42:]
    docs = [(1, f"x {item.upper()} y", "n"), (2, f"xx\n{typo}", "n"), (3, prose(rng, ENGLISH, 500), "n"), (4, None, None), (5, item[: len(item) // 2], "n")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id int, text string")
    found = {tuple(r) for r in decontamination.find_leaks(spark.createDataFrame(docs, SCHEMA), benchmark).collect()}
    assert found == {(1, 7, 0, 2, 2 + len(item)), (2, 7, 2, 3, 3 + len(typo))}


def test_context_limits_equal_brute_force(spark):
    rng = random.Random(11)
    lengths = [0, 0, 5000] + [rng.randint(0, 3000) for _ in range(200)]
    histogram = spark.createDataFrame(list(Counter(lengths).items()), "length long, docs long")
    rows = token_counts.context_limits(histogram).collect()
    assert len(rows) == len(set(lengths))
    for r in rows:
        within = [n for n in lengths if n <= r.length]
        assert (r.docs_within, r.docs_longer, r.tokens_within) == (len(within), len(lengths) - len(within), sum(within))
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)
        assert r.quantile == pytest.approx(len(within) / len(lengths))


def test_length_histogram_counts_every_text(spark):
    ranks = token_counts.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " the"), (3, " the")], "doc_id int, text string")
    assert {tuple(r) for r in token_counts.length_histogram(docs, ranks).collect()} == {(0, 2), (1, 2)}
