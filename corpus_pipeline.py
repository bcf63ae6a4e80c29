"""Prepares a corpus for training: ``STAGES`` in order, each written out before the next one reads it.

A stage is a function of (spark, docs, folder): ``docs`` is what the stage before has kept, with the
columns of the table ``documents``; ``folder`` holds the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import decontamination, jaccard_join, language_id, piece_tokenizer, secret_ledger
from feedlens.llm.storage import stored
from feedlens.session import fresh_run_id, job_dir

LEAST_COVERAGE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those in none of the labelled languages, of whose n-grams the nearest one
    has less than a quarter. A missing language is filled in with the predicted one."""
    model = language_id.train_language_filter(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    found = language_id.identify_language(docs.select(others, "text"), model, "doc", keep_text=True)
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("coverage") >= LEAST_COVERAGE))
    changed = {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred")}
    return kept.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of equal rows. A document without an id
    stays only if its group has none with one.

    An id can repeat with other texts, so a row is known by its id and a digest of its text."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest")).alias("row")
    copies = jaccard_join.similar_documents(docs.select(row, "text"), "row").where("row != component_id").select("row")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row)
    return rows.join(copies, "row", "left_anti").select("doc.*").distinct()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop every document whose text holds an item of the benchmark."""
    digest = F.xxhash64("text").alias("digest")
    leaks = decontamination.find_leaks(docs.select(digest, "text"), spark.read.parquet(f"{folder}/benchmark.parquet"), "digest")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), digest)
    return rows.join(leaks.select("digest").distinct(), "digest", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by ``[secret]``; the documents stay."""
    ledger = job_dir(spark, "corpus/secret_ledger", fresh_run_id())
    found = secret_ledger.scan_versions(docs.select(F.struct(*docs.columns).alias("doc"), "text"), ledger, ["doc"])
    text = F.when(F.size("findings") > 0, secret_ledger.redact(F.col("doc.text"), F.col("findings"))).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return found.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each text by the ids of its SentencePiece pieces, with the vocabulary in TOKENIZER_DIR."""
    model = piece_tokenizer.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = piece_tokenizer.encode_texts(docs.select("doc_id", "lang", "source", "text"), model)
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage_{name}")
    return docs
