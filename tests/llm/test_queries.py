"""The corpus queries and the stages of the pipeline on small tables, every column against a plain computation."""

import random
import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import language_id, queries, toxicity

ENGLISH = "the and that with this from have they which their would there been when were what your said".split()
GERMAN = "der und die nicht auch wird eine sich oder mehr über werden können schon durch wieder zwischen".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


def fold(key, parts):
    return zlib.crc32(str(key).encode()) % parts


@pytest.fixture
def tables(spark, monkeypatch):
    """Gives the queries small tables by name instead of those of a folder."""
    made = {}
    monkeypatch.setattr(queries, "_table", lambda _spark, _folder, name: made[name])
    return made


def test_document_languages(spark, tables):
    # all German texts are equal, and still German is learned
    rng = random.Random(61)
    rows = [(i, prose(rng, ENGLISH, 30) if i % 3 else " ".join(GERMAN), "en" if i % 3 else "de", "s", 1) for i in range(300)] + [(900, None, None, None, None), (901, "123", None, None, None)]
    tables["documents"] = spark.createDataFrame(rows, DOCS)
    found = queries.document_languages(spark, "").collect()
    assert {r.doc_id: (r.held_out, r.lang_pred) for r in found} == {key: (fold(key, 5) == 0, lang or "und") for key, _, lang, *_ in rows}
    assert all(0 <= r.score <= 1 for r in found)


def test_a_language_of_one_repeated_text_is_sampled(spark):
    labelled = spark.createDataFrame([(i, "ein und derselbe satz", "de") for i in range(900)] + [(i, "another one", "en") for i in range(900)], "doc_id long, text string, lang string")
    model = language_id.train_language_filter(labelled, docs_per_language=100)
    docs = spark.createDataFrame([(1, "derselbe satz"), (2, "another")], "doc_id long, text string")
    assert {tuple(r)[:2] for r in language_id.identify_language(docs, model).collect()} == {(1, "de"), (2, "en")}


def brute_spans(text):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    found = [(m.start(), k, m.end(), name) for k, (name, (pattern, group, least)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return {name: sum(x[3] == name for x in found) for name in kinds}, ",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(found))


def test_document_secrets(spark, tables):
    # credentials made up for the test, in random order
    rng = random.Random(62)
    parts = ["é", "token=", "PASSWORD: '", "api_key", "=", "abc", "deadbeef" * 3, "AKIA" + "Z9" * 8, " ", "\n", "secret", ":", "0" * 30, "😀"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 25))), None, None, None) for i in range(200)] + [(500, None, None, None, None)]
    tables["documents"] = spark.createDataFrame(rows, DOCS)
    for r in queries.document_secrets(spark, "").collect():
        counts, spans = brute_spans(dict((k, t) for k, t, *_ in rows)[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts.values())
        assert r.base_sha256 == sha256(spans.encode()).hexdigest()


def test_document_toxicity(spark, tables):
    # the insult is an invented word; all toxic texts but the held-out ones are equal
    rng = random.Random(63)
    rows = [(i, "you grobnik " * 9 if i % 4 == 0 else prose(rng, ENGLISH, 40), None, None, None) for i in range(400)] + [(999, None, None, None, None)]
    tables["documents"] = spark.createDataFrame(rows, DOCS)
    tables["labels"] = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(1, 1, None), (None, 1, 1)], "doc_id long, quality long, toxic long")
    found = queries.document_toxicity(spark, "").collect()
    assert {r.doc_id: (r.held_out, r.predicted) for r in found} == {i: (fold(i, 3) == 1, int(i % 4 == 0 and i < 400)) for i, *_ in rows}
    assert all((r.score >= 0.7) == (r.predicted == 1) for r in found)


def test_labelled_sample_is_bounded_and_takes_one_text_per_id(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)] + [(5, "text 5b")] * 50, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(3000)] + [(5, 1)] * 9, "doc_id long, toxic long")
    rows = toxicity.labelled_sample(docs, labels, docs_per_class=200).collect()
    assert sum(r.toxic for r in rows) == 40 and 100 < sum(1 - r.toxic for r in rows) < 320
    assert len({r.doc_id for r in rows}) == len(rows)


def test_components_of_repeated_ids(spark, tables):
    # every id names two texts, and each text has one near copy under another id
    rng = random.Random(64)
    rows, expected = [], {}
    for k in range(120):
        text = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(40))
        for key, copy in ((k, text), ((k + 37) % 120, text + " end")):
            rows.append((key, copy, None, None, None))
            expected[key, copy.endswith("end"), len(rows)] = min(k, (k + 37) % 120)
    tables["documents"] = spark.createDataFrame(rows, DOCS)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in queries.document_components(spark, "").collect())
    assert found == sorted((key, 36 + longer, component) for (key, longer, _), component in expected.items())


def test_an_empty_benchmark_leaks_nowhere(spark, tables):
    tables["documents"] = spark.createDataFrame([(1, "some text", None, None, None)], DOCS)
    for items in ([], [(1, None), (2, " ")]):
        tables["benchmark"] = spark.createDataFrame(items, "item_id long, text string")
        assert queries.document_leaks(spark, "").count() == 0


def test_token_counts_of_very_many_blanks(spark, tables):
    rows = [(1, "a" + " " * 1_000_000 + "b", None, None, None), (2, "\n" * 1_200_000, None, None, None)]
    tables["documents"] = spark.createDataFrame(rows, DOCS)
    assert sum(r.docs for r in queries.document_context_limits(spark, "").collect()) == 2


STAGE_COLUMNS = DOCS + ", row string, blob string, findings string, doc string, digest string"  # names that the stages use themselves


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    rng = random.Random(65)
    text = lambda: " ".join(f"{rng.choice(ENGLISH)}{rng.randrange(1000)}" for _ in range(60))
    item, first, second = text(), text(), text()
    secret = "my token=" + "abc123" * 4  # made up
    docs = [(1, first), (2, first + " end"), (None, first), (3, f"x {item} y"), (3, second), (None, f"{item} z"), (4, secret), (5, None), (6, text())]
    table = spark.createDataFrame([(k, t, None, "s", len(t or ""), "r", "b", "f", "d", "g") for k, t in docs], STAGE_COLUMNS)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = lambda name, rows=table: sorted(((r.doc_id, r.text) for r in stages[name](spark, rows, str(tmp_path)).collect()), key=str)
    everything = sorted(docs, key=str)
    assert kept("near_duplicates") == [d for d in everything if d not in ((2, first + " end"), (None, first), (None, f"{item} z"))]
    assert kept("benchmark") == [d for d in everything if item not in (d[1] or "")]
    assert kept("secrets") == sorted([d for d in docs if d[0] != 4] + [(4, "my [secret]")], key=str)
    for name in ("near_duplicates", "benchmark", "secrets"):
        assert stages[name](spark, table, str(tmp_path)).columns == table.columns


def test_language_stage_fills_in_missing_languages(spark):
    rng = random.Random(66)
    rows = [(i, prose(rng, (ENGLISH, GERMAN)[i % 2], 40), ("en", "de")[i % 2] if i % 5 else None, "s", 1) for i in range(80)] + [(100, "123 ...", None, None, None)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "").select("doc_id", "lang").collect()
    assert {tuple(r) for r in found} == {(i, ("en", "de")[i % 2]) for i in range(80)}


def test_token_stage_encodes_every_document(spark):
    docs = spark.createDataFrame([(1, "a text", "en", "s", 6), (2, None, None, None, None)], DOCS)
    found = {r.doc_id: r for r in corpus_pipeline.encode_documents(spark, docs, "").collect()}
    assert found[1].n_tokens == len(found[1].token_ids) > 0 and found[2].n_tokens == 0
