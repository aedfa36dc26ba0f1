"""Finding secrets in every version of every text, scanning each content once.

Versions are addressed by the hash of their content.  A ledger records which contents were scanned
under which version of the rules, with what was found.  A run scans only the pairs of content and
rules that the ledger lacks, and joins the findings back to all rows that hold the content."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbyrank.llm.common import join_checked, text_slices
from lobbyrank.session import cut_lineage, list_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that must have ``least`` characters, and plain
    lower-case texts of which one must occur for the pattern to be tried (none: always)."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hints: tuple[str, ...] = ()


BASE_RULES = (
    Rule("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6, ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hints=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", r"(?s:-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:(?!-----BEGIN ).)+?"
                        r"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----)",
         hints=("private key",)),
)
_FOUND = "array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for exactly these rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and then the order of the rules; positions count
    code points, end exclusive."""
    lower, found = text.lower(), []
    for i, rule in enumerate(rules):
        if not rule.hints or any(h in lower for h in rule.hints):
            found += [(m.start(), i, m.end()) for m in re.finditer(rule.pattern, text, re.ASCII)
                      if len(m[rule.group]) >= rule.least]
    return [(rules[i].kind, start, end) for start, i, end in sorted(found)]


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in all texts of ``versions`` (doc_id, text), keeping the ledger at the path
    ``ledger`` up to date.  Returns one row per row of ``versions``: ``doc_id``, ``content``
    (SHA-256 of the text) and ``found``, an array of (kind, start, end).

    A null text counts as empty.  Repeated rows each get the findings.  doc_id only has to name one
    content: rows with a null doc_id, or one that repeats with other texts, are scanned too."""
    spark, version = versions.sparkSession, rules_version(rules)
    schema = f"content string, rules string, found {_FOUND}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = versions.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content"))
    seen = (spark.read.schema(schema).parquet(ledger) if list_dir(spark, ledger)
            else spark.createDataFrame([], schema)).where(F.col("rules") == version)
    contents = docs.groupBy("content").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("at"))
    # One row for each new content; its hash is checked again, as a doc_id may repeat.
    new = cut_lineage(contents.join(seen, "content", "left_anti").select(
        F.xxhash64("content", "at").alias("pick")))
    at = F.xxhash64("content", F.coalesce("doc_id", F.lit(-1)))
    todo = join_checked(docs.withColumn("pick", at), new, "pick", "left_semi")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in text_slices(batches):
            found = [[dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t, rules)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], pa.array([version] * len(found)),
                 pa.array(found, pa.list_(item))], ["content", "rules", "found"])

    todo.select("content", "text").mapInArrow(scan, schema).write.mode("append").parquet(ledger)
    findings = cut_lineage(
        spark.read.schema(schema).parquet(ledger)
        .where((F.col("rules") == version) & (F.size("found") > 0))
        .select("content", "found").dropDuplicates(["content"]))
    return join_checked(docs.drop("text"), findings, "content", "left").select(
        "doc_id", "content", F.coalesce("found", F.array().cast(_FOUND)).alias("found"))
