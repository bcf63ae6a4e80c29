"""Secret scanning of versioned content with a ledger of what has been scanned.

Every version of every file is addressed by the SHA-256 of its content, its blob. The ledger, a Parquet
table, has a row for each scan of a blob: the rules applied, with their versions, and the findings.
A run scans only pairs of blob and rule version that the ledger lacks, once for all copies, and
then joins the findings to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches, stored


class Rule(NamedTuple):
    """Leftmost matches of ``pattern`` that don't overlap; those whose ``group`` has fewer than
    ``least`` characters are dropped afterwards. Raise ``version`` with any change."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_FINDING = pa.struct([("rule", pa.string()), ("version", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_LEDGER = "blob binary, scanned array<string>, findings array<struct<rule:string,version:int,start:bigint,end:bigint>>"


def _screen(rule: Rule) -> str:
    """A pattern for the linear-time engine that holds in every text with a finding of the rule."""
    return f"{rule.pattern[:-1]}{{{rule.least}}}" if rule.group == 0 and rule.least > 1 and rule.pattern.startswith("[") else rule.pattern


def _scan(batches: Iterable[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    patterns = [(rule, _screen(rule), re.compile(rule.pattern, re.ASCII)) for rule in rules]
    for batch, _, _ in T.chunks(batches):
        texts, pending = batch.column("text"), batch.column("pending").to_pylist()
        findings: list[list[dict]] = [[] for _ in pending]
        for rule, screen, pattern in patterns:
            for row in pc.indices_nonzero(pc.match_substring_regex(texts, screen)).to_pylist():
                if rule.key in pending[row]:
                    findings[row] += [
                        {"rule": rule.name, "version": rule.version, "start": m.start(), "end": m.end()}
                        for m in pattern.finditer(texts[row].as_py()) if len(m[rule.group]) >= rule.least]
        yield pa.RecordBatch.from_arrays(
            [batch.column("blob"), batch.column("pending"), pa.array(findings, pa.list_(_FINDING))],
            ["blob", "scanned", "findings"])


def scan_versions(versions: DataFrame, ledger: str, keys: Sequence[str] = ("path",),
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return (*keys, blob, findings) for every row of ``versions`` (*keys, text).

    ``ledger`` is the folder of the ledger, made if there is none; the run adds its scans to it. A
    finding has the rule, its version and a span of code points, the end exclusive. A null text counts as
    empty, repeated rows each get their findings, and other columns are left out."""
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    text = F.coalesce("text", F.lit(""))
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    scans = spark.read.schema(_LEDGER).parquet(ledger)
    known = scans.groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("scanned"))
    pending = F.array_except(wanted, F.coalesce("scanned", F.array().cast("array<string>")))
    # a text is as good as any other with the same digest, so each task sends on one per blob
    new = (versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
           .groupBy("blob").agg(F.any_value("text").alias("text"))
           .join(known, "blob", "left").select("blob", "text", pending.alias("pending"))
           .where(F.size("pending") > 0))
    map_batches(new, lambda batches: _scan(batches, rules), _LEDGER).write.mode("append").parquet(ledger)
    current = F.filter(F.array_distinct(F.flatten(F.collect_list("findings"))),
                       lambda x: F.array_contains(wanted, F.concat(x["rule"], F.lit("@"), x["version"].cast("string"))))
    found = stored(spark.read.schema(_LEDGER).parquet(ledger).where(F.size("findings") > 0)
                   .groupBy("blob").agg(current.alias("findings")).where(F.size("findings") > 0), "secret_findings")
    return (versions.select(*keys, F.unhex(F.sha2(text, 256)).alias("blob"))
            .join(found, "blob", "left")
            .select(*keys, "blob", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings")))


def span_list(findings: Column, rules: Sequence[Rule]) -> Column:
    """Findings of ``rules`` as ``rule:start:end``, by start and then in the order of the rules."""
    names = F.array(*[F.lit(rule.name) for rule in rules])
    chosen = F.filter(findings, lambda x: F.array_contains(names, x["rule"]))
    ordered = F.array_sort(F.transform(chosen, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(names, x["rule"]).alias("place"), x["end"].alias("end"), x["rule"].alias("rule"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["rule"], x["start"], x["end"])), ",")


def redact(text: Column, findings: Column) -> Column:
    """The text with the characters of every finding replaced by one ``[secret]``; overlapping findings
    count as one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    ordered = F.array_sort(F.transform(findings, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))))
    return F.aggregate(
        ordered, start,
        lambda s, x: F.struct(
            F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
                s["out"], F.substring(text, s["at"].cast("int") + 1, (x["start"] - s["at"]).cast("int")), F.lit("[secret]"))).alias("out"),
            F.greatest(s["at"], x["end"]).alias("at")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"].cast("int") + 1, F.lit((1 << 31) - 1))))
