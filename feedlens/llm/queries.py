"""The operators applied to the tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (decontamination, jaccard_join, language_id, language_model, periodic_runs, piece_tokenizer,
                          quality_rules, ranked_search, secret_ledger, source_mixing, token_counts, toxicity, web_archive)
from feedlens.llm.storage import stored
from feedlens.session import fresh_run_id, job_dir, materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    model = language_id.train_language_filter(docs.where(_fold(5) != 0))
    return language_id.identify_language(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "coverage")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of those found by the three base rules.

    The ledger is a new one, so every distinct text is scanned once."""
    docs = _table(spark, folder, "documents")
    found = secret_ledger.scan_versions(docs, job_dir(spark, "corpus/secret_ledger", fresh_run_id()), ["doc_id"])
    count = lambda name: F.size(F.filter("findings", lambda x: x["rule"] == name)).cast("long")
    return found.select(
        "doc_id", *[count(rule.name).alias(f"n_{rule.name}") for rule in secret_ledger.BASE_RULES],
        F.sha2(secret_ledger.span_list(F.col("findings"), secret_ledger.BASE_RULES), 256).alias("base_sha256"),
        secret_ledger.span_list(F.col("findings"), secret_ledger.RULES).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether to keep it, by rules learned from the quality labels."""
    stats = materialize(quality_rules.text_statistics(_table(spark, folder, "documents")))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(stats.where(~quality_rules.base_failed()).join(labels, "doc_id"))
    failed = quality_rules.base_failed()
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of those outside the held-out fifth."""
    docs = _table(spark, folder, "documents")
    return language_model.score_texts(docs, docs.where(_fold(5) != 1)).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_fold(3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(toxicity.labelled_sample(docs, labels)))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, each named by its smallest id."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the text.

    ``tokenizers`` is the folder of the vocabularies, by default that of the variable TOKENIZER_DIR."""
    model = piece_tokenizer.load_pieces(f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    encoded = piece_tokenizer.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = piece_tokenizer.decode_tokens(encoded, model)
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in the documents."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_context_limits(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens within, beyond and cut off at every context limit, over all documents."""
    ranks = token_counts.load_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return token_counts.context_limits(stored(token_counts.length_histogram(_table(spark, folder, "documents"), ranks), "token_lengths"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back: size and digest of its payload, and which page it revisits."""
    path = job_dir(spark, "corpus/archives", fresh_run_id())
    web_archive.write_archives(_table(spark, folder, "pages"), path)
    records = stored(web_archive.read_archives(spark, path).select(
        "id", "type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest"), "archive_records")
    responses = records.where("type = 'response'")
    revisited = responses.select(F.col("id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("type = 'revisit'").drop("payload_bytes", "payload_digest").join(revisited, "refers_to", "left")
    page = lambda c: web_archive.page_of(F.col(c)).cast("long")
    return responses.unionByName(revisits).select(
        page("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def text_runs(docs: DataFrame) -> DataFrame:
    """Passages that repeat themselves in each of ``docs`` (doc_id, text): how many, the one with the most periods, and digests
    of all of them and of the text without the repeats."""
    found = periodic_runs.periodic_runs(docs).withColumn("top", periodic_runs.strongest_run(F.col("runs")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(periodic_runs.run_list(F.col("runs")), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that favours every third source and has one and a half times the words of all."""
    measured = source_mixing.measure(_table(spark, folder, "documents"))
    targets = source_mixing.share_by_weight(measured, weights=(5, 2, 1), share=1.5)
    return source_mixing.mix_sources(measured, targets).select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest in terms to each item of the benchmark."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
